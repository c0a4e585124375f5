"""Quote table repairs: remove duplicates, replace placeholder identities and restore rows from the lake."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)

from tickvault.execution import lookup, materialize
from tickvault.functions.text import placeholder_symbol
from tickvault.operators.conversion import (
    accepted,
    quotes_from_lake,
    find_rejected_positions,
)
from tickvault.operators.joins import split_by_bloom_filter
from tickvault.operators.quotes import LOAD_ORDER, TIME_COLUMN, filter_asset_quotes
from tickvault.operators.ranking import last_per_group, with_running_total
from tickvault.operators.series import slice_evenly, mark_runs
from tickvault.schemas import QUOTE_VALUE_COLUMNS

_DEDUP_KEYS = ["asset_id", TIME_COLUMN]


class DeduplicationSplit(NamedTuple):
    """Deduplication result. Kept quotes are ``undisturbed`` (in their input partitions) or ``compared`` (joined)."""

    undisturbed: DataFrame
    compared: DataFrame
    removed: DataFrame
    set_aside: DataFrame

    @property
    def kept(self) -> DataFrame:
        return self.undisturbed.union(self.compared)


def split_copies(
    quotes: DataFrame, set_aside: Column | bool = False
) -> DeduplicationSplit:
    """Split quotes into one kept row per asset and timestamp, and duplicates that reference it by ``kept_id``.

    The most recently loaded row is kept, and rows with a null asset id are never duplicates. Only the keys are shuffled
    to find duplicate keys, and only the rows that match a Bloom filter of those keys are joined with them, once.

    Rows matching the ``set_aside`` condition are excluded from deduplication and returned separately. They come from
    the same scan that finds the duplicates, so using them does not read ``quotes`` again.
    """
    is_excluded = lit(set_aside).eqNullSafe(True)
    duplicate_keys = lookup(
        filter_asset_quotes(quotes.where(~is_excluded))
        .groupBy(*_DEDUP_KEYS)
        .agg(F.min("id").alias("first_id"), F.max("id").alias("kept_id"))
        .where((col("first_id") < col("kept_id")) & col(TIME_COLUMN).isNotNull())
        .drop("first_id")
    )
    candidates, unique_quotes = split_by_bloom_filter(
        quotes, duplicate_keys, _DEDUP_KEYS, also=is_excluded
    )
    joined = materialize(
        candidates.join(duplicate_keys, _DEDUP_KEYS, "left").select(
            *quotes.columns, "kept_id"
        )
    )
    is_duplicate = (col("id") != col("kept_id")).eqNullSafe(True)
    return DeduplicationSplit(
        undisturbed=unique_quotes,
        compared=joined.where(~is_excluded & ~is_duplicate).drop("kept_id"),
        removed=joined.where(~is_excluded & is_duplicate),
        set_aside=joined.where(is_excluded).drop("kept_id"),
    )


def with_copy_counts(quotes: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add a ``copies`` count to each kept quote: itself plus all duplicates ever removed for its asset and timestamp.

    Only the quotes that match a Bloom filter of the duplicate keys are joined with the counts.
    """
    duplicate_counts = lookup(
        duplicates.groupBy(*_DEDUP_KEYS).agg(count("*").alias("others"))
    )
    candidates, unique_quotes = split_by_bloom_filter(
        quotes, duplicate_counts, _DEDUP_KEYS
    )
    with_counts = candidates.join(duplicate_counts, _DEDUP_KEYS, "left").unionByName(
        unique_quotes, allowMissingColumns=True
    )
    copy_count = coalesce("others", lit(0)) + 1
    return with_counts.select(*quotes.columns, copy_count.alias("copies"))


def is_backfill() -> Column:
    has_zero_metrics = (col("market_cap_usd") == 0) & (col("volume_24h_usd") == 0)
    return has_zero_metrics & (col("symbol") == placeholder_symbol("asset_id"))


def get_latest_identities(quotes: DataFrame) -> DataFrame:
    """Return a lookup table of each asset's latest provider-supplied symbol and name, as ``identity``."""
    return lookup(
        last_per_group(
            _filter_identified_quotes(quotes), ["asset_id"], LOAD_ORDER
        ).select("asset_id", "identity")
    )


def repair_backfill_identities(quotes: DataFrame, identities: DataFrame) -> DataFrame:
    """Set the symbol and name of backfill rows from ``get_latest_identities``, adding ``old_symbol`` and ``changed``."""
    current_identity = struct("symbol", "name")
    repaired_identity = coalesce(when(is_backfill(), col("identity")), current_identity)
    return (
        quotes.join(identities, "asset_id", "left")
        .withColumns(
            {
                "old_symbol": col("symbol"),
                "changed": repaired_identity != current_identity,
                "symbol": repaired_identity["symbol"],
                "name": repaired_identity["name"],
            }
        )
        .drop("identity")
    )


def build_identity_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each asset's symbol and name, with each version's validity range and quote count.

    Renames are rare, so days with a single identity are pre-aggregated to one row. Individual quotes are sorted
    only for days with multiple identities.
    """
    day_keys = ["asset_id", "day"]
    identified_quotes = _filter_identified_quotes(quotes).withColumn(
        "day", to_date(TIME_COLUMN)
    )
    agg_exprs = (
        F.min(TIME_COLUMN).alias(TIME_COLUMN),
        F.min("id").alias("id"),
        count("*").alias("quotes"),
    )
    daily_identities = materialize(
        identified_quotes.groupBy(*day_keys, "identity").agg(*agg_exprs)
    )
    multi_identity_days = lookup(
        daily_identities.groupBy(*day_keys)
        .count()
        .where(col("count") > 1)
        .select(*day_keys)
    )
    observations = daily_identities.join(
        multi_identity_days, day_keys, "anti"
    ).unionByName(
        identified_quotes.join(multi_identity_days, day_keys, "semi").withColumn(
            "quotes", lit(1)
        )
    )
    runs = mark_runs(
        *slice_evenly(observations, ["asset_id"], LOAD_ORDER),
        "identity",
        begins=lambda previous, current: ~current.eqNullSafe(previous),
    )

    # Emit each row for the previous version too, so that its run start becomes that version's ``valid_to``.
    is_own_version = col("version") == col("run_number")
    return (
        runs.withColumn("version", explode(array("run_number", col("run_number") - 1)))
        .where(col("version") > 0)
        .groupBy("asset_id", "version")
        .agg(
            F.max(when(is_own_version, col("identity.symbol"))).alias("symbol"),
            F.max(when(is_own_version, col("identity.name"))).alias("name"),
            F.max(when(is_own_version, col("run_start"))).alias("valid_from"),
            F.max(when(~is_own_version, col("run_start"))).alias("valid_to"),
            F.sum(when(is_own_version, col("quotes"))).alias("quotes"),
        )
        .withColumn("version", col("version").cast("int"))
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return a materialized header per non-empty document, with its ``elements`` count and ``rejected`` positions.

    ``raw_data`` is retained only for documents with at least one rejected position.
    """
    headers = documents.where(array_size("raw_data") > 0).withColumn(
        "rejected", find_rejected_positions()
    )
    return materialize(
        headers.select(
            "doc_id",
            "fetched_at",
            array_size("raw_data").alias("elements"),
            "rejected",
            when(array_size("rejected") > 0, col("raw_data")).alias("raw_data"),
        )
    )


def extract_lake_quotes_with_ids(documents: DataFrame, headers: DataFrame) -> DataFrame:
    """Extract the lake's valid quotes and assign a gapless ``id`` from 1, ordered by document and position.

    Only the headers from ``validate_documents`` are sorted: an id is the number of quotes accepted in earlier
    documents, plus the quote's 1-based position, minus the number of rejected positions before it.
    """
    counts = headers.select(
        "doc_id",
        "rejected",
        (col("elements") - array_size("rejected")).alias("accepted"),
    )
    offsets = with_running_total(counts, "last_id", "accepted", ["doc_id"]).select(
        "doc_id", "rejected", (col("last_id") - col("accepted") + 1).alias("first_id")
    )
    quotes = accepted(
        quotes_from_lake(
            documents.join(lookup(offsets), "doc_id"), keep=["first_id", "rejected"]
        )
    )
    skipped_count = array_size(
        F.filter("rejected", lambda position: position < col("pos"))
    )
    return quotes.withColumn("id", col("first_id") + col("pos") - skipped_count).drop(
        "first_id", "rejected"
    )


def find_lake_corrections(
    quotes: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the lake quotes that differ from at least one stored row with the same key, and those with no stored row.

    For each asset and timestamp, the last element of the latest document is used. Stored rows are aggregated to
    hashes of their values before the shuffle, regardless of how many duplicates a key has.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*QUOTE_VALUE_COLUMNS, *map(isnull, QUOTE_VALUE_COLUMNS))
    lake_quotes = last_per_group(
        filter_asset_quotes(accepted(quotes_from_lake(documents))),
        _DEDUP_KEYS,
        ["doc_id", "pos"],
    )
    stored_hashes = quotes.groupBy(*_DEDUP_KEYS).agg(
        F.min(row_hash).alias("least"), F.max(row_hash).alias("greatest")
    )
    hashes_match = row_hash.eqNullSafe(col("least")) & (col("least") == col("greatest"))
    corrections = materialize(
        lake_quotes.join(stored_hashes, _DEDUP_KEYS, "left").where(~hashes_match)
    )
    is_missing = col("least").isNull()
    return corrections.where(~is_missing).select(
        lake_quotes.columns
    ), corrections.where(is_missing).select(lake_quotes.columns)


def apply_corrections(quotes: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite quote values with any correction for the same asset and timestamp, and add a ``changed`` flag."""
    value_struct = struct(*QUOTE_VALUE_COLUMNS)
    joined = quotes.join(
        lookup(corrections.select(*_DEDUP_KEYS, value_struct.alias("restored"))),
        _DEDUP_KEYS,
        "left",
    )
    passthrough_cols = [
        column for column in quotes.columns if column not in QUOTE_VALUE_COLUMNS
    ]
    merged = joined.withColumn("restored", coalesce("restored", value_struct))
    return merged.select(
        *passthrough_cols,
        "restored.*",
        (col("restored") != value_struct).alias("changed"),
    )


def _filter_identified_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a provider-supplied symbol and name, as ``identity``. The market cap filter drops backfills."""
    return (
        filter_asset_quotes(quotes, "market_cap_usd")
        .where(col("symbol").isNotNull() & col("name").isNotNull())
        .select("asset_id", *LOAD_ORDER, struct("symbol", "name").alias("identity"))
    )
