"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from tickvault.execution import materialize
from tickvault.functions.times import floor_time

# At eight bytes each, this many key hashes are safe to broadcast.
MAX_BROADCAST_KEYS = 1_000_000
_MAX_IN_LIST_VALUES = 1000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 2**20


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, using null-safe equality.

    Adaptive execution splits a skewed key only if both sides come directly from a shuffle, and an aggregate
    already partitioned by the join key is not reshuffled. The null-safe comparison forces that shuffle.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def prune_to_batch_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune most ``target`` rows whose key is absent from ``batch``, which must be materialized.

    Joining a small batch to a large table would shuffle the whole table, so it is filtered in the scan stage by the
    batch's key hashes. If the first key has low cardinality, an IN predicate also lets Parquet skip row groups. If
    the batch is too large for either filter, ``target`` is returned unchanged.
    """
    if batch.count() > MAX_BROADCAST_KEYS:
        return target
    first_key_values = [
        value
        for (value,) in batch.select(keys[0]).distinct().take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(first_key_values) <= _MAX_IN_LIST_VALUES:
        target = target.where(col(keys[0]).isin(first_key_values))
    key_hashes = broadcast(batch.select(xxhash64(*keys).alias("_hash")))
    return target.join(key_hashes, xxhash64(*keys) == col("_hash"), "semi")


def split_by_bloom_filter(
    df: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    also: Column | bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible key matches in ``build_side`` and definite non-matches.

    Keys are hashed into a broadcast Bloom filter of bounded size, so their types must match on both sides. The
    false positive rate grows with the key count, reaching about 5 percent at ten million keys. Rows that satisfy
    ``also`` go to the first DataFrame regardless of their key.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 18), {_SIEVE_WORDS})").alias(
        "_word"
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = materialize(
        build_side.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    )
    joined = df.select("*", word_index, mask.alias("_mask")).join(
        broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = expr("(_bits & _mask) <=> _mask") | lit(also).eqNullSafe(True)
    return joined.where(is_candidate).select(df.columns), joined.where(
        ~is_candidate
    ).select(df.columns)


def range_join_gaps(
    events: DataFrame,
    gaps: DataFrame,
    keys: Sequence[str],
    time_column: str,
    bucket_width: timedelta,
) -> DataFrame:
    """Return events that fall strictly inside a gap for their key, adding its ``gap_start`` and ``gap_end``.

    Each gap is exploded into the time buckets it overlaps, which turns the range join into an equi-join. A
    key's gaps do not overlap and have a minimum length, so each event is compared with only a few candidates.
    """
    buckets = sequence(
        floor_time("gap_start", bucket_width), col("gap_end"), lit(bucket_width)
    )
    return (
        events.withColumn("_bucket", floor_time(time_column, bucket_width))
        .join(
            gaps.select(
                *keys, "gap_start", "gap_end", explode(buckets).alias("_bucket")
            ),
            [*keys, "_bucket"],
        )
        .where(
            (col(time_column) > col("gap_start")) & (col(time_column) < col("gap_end"))
        )
        .drop("_bucket")
    )
