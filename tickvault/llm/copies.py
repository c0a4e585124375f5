"""Drop or replicate rows to match a target count per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from tickvault.execution import lookup, get_shuffle_partitions
from tickvault.llm.tasks import row_struct

_REPEATS_PER_RUN = 2**14


def digest(column: Column) -> Column:
    """Return a 128-bit digest of a string column. A 64-bit hash would collide across billions of rows."""
    return unhex(substring(sha2(column, 256), 1, 32))


def row_key(columns: Sequence[Column]) -> Column:
    """Return a null-safe digest of multiple columns."""
    return digest(
        to_json(
            struct(*(column.alias(str(index)) for index, column in enumerate(columns)))
        )
    )


def repeat_rows(df: DataFrame, key: Column, counts_df: DataFrame) -> DataFrame:
    """Return ``copies`` rows for each key in ``counts_df``, and all other rows once.

    ``counts_df`` has the columns ``(key, rows, copies)``, where ``rows`` is the key's input row count. If a key has
    several rows, the smallest when cast to a string is used for every copy. The input is not shuffled if ``counts_df``
    is small enough to broadcast.
    """
    counts_df = lookup(
        counts_df.where("rows != 1 OR copies != 1").select("key", "rows", "copies")
    )
    keyed_df = df.select(key.alias("key"), row_struct(df))
    single_rows_df = keyed_df.join(counts_df, "key", "left").where(
        "rows IS NULL OR rows = 1"
    )
    copies = explode(array_repeat(lit(True), coalesce("copies", lit(1)).cast("int")))
    result_df = single_rows_df.select("row", copies).select("row")
    if not (duplicate_keys_df := counts_df.where("rows > 1 AND copies > 0")).isEmpty():
        min_row = min_by("row", col("row").cast("string")).alias("row")
        deduplicated_df = (
            keyed_df.join(duplicate_keys_df, "key")
            .groupBy("key", "copies")
            .agg(min_row)
        )
        result_df = result_df.union(
            explode_repeats(deduplicated_df, "copies").select("row")
        )
    return result_df.select("row.*")


def explode_repeats(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row, identified by ``key``, ``count_col`` times and add a zero-based index, ``place``.

    Counts must be positive. A single count may be a large fraction of the table, so it is split into bounded ranges
    that are distributed across tasks to avoid skew.
    """
    last_index = col(count_col).cast("long") - 1
    ranges_df = df.withColumn(
        "place", explode(sequence(lit(0), last_index, lit(_REPEATS_PER_RUN)))
    )
    indices = sequence("place", least(col("place") + _REPEATS_PER_RUN - 1, last_index))
    # Each range is one small row, so AQE would coalesce the partitions without an explicit partition count.
    repartitioned_df = ranges_df.repartition(
        get_shuffle_partitions(df.sparkSession), "key", "place"
    )
    return repartitioned_df.withColumn("place", explode(indices))
