"""Plans that build, validate and maintain the quote table. Jobs that modify a table run on a copy."""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit, to_date, when

from tickvault.execution import run_concurrently, lookup, work_folder
from tickvault.jobs import bars, maintenance, retention
from tickvault.operators import quality, repairs
from tickvault.operators.quotes import TIME_COLUMN
from tickvault.plans.clock import RESUMED_AT
from tickvault.schemas import QUOTE_VALUE_COLUMNS
from tickvault.sources.datasets import read_rows, read_table, resolve_table_location
from tickvault.sources.lake import import_documents
from tickvault.sources.tables import (
    LoadId,
    Table,
    get_companion_location,
    overwrite_table,
)
from tickvault.sources.warehouse import open_quote_table


def publish_quote_table(
    spark: SparkSession, data_dir: str, view: str = "published_quotes"
) -> DataFrame:
    """Append the quotes to a new table in two loads, register it as a SQL view, and return daily statistics."""
    location = work_folder(spark, "quotes")
    for load_id, quotes in _split_into_loads(read_table(spark, data_dir, "quotes"), 2):
        open_quote_table(spark, location).append(quotes, load_id)
    open_quote_table(spark, location).expose(view)
    return (
        spark.table(view)
        .groupBy("day")
        .agg(
            F.count("*").alias("quotes"),
            count_distinct(TIME_COLUMN).alias("snapshots"),
            count_distinct("symbol").alias("symbols"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum("price_usd").alias("price_sum"),
        )
    )


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily price bars incrementally over three loads and return the stored bars."""
    location = work_folder(spark, "daily-bars")
    for load_id, quotes in _split_into_loads(read_table(spark, data_dir, "quotes"), 3):
        bars.update_daily_bars(quotes, location, load_id)
    return bars.read_bars(spark, location)


def rebuild_quotes_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the quote table from the lake and return each row with its source document and position."""
    location = work_folder(spark, "quotes")
    maintenance.rebuild_quotes(read_table(spark, data_dir, "lake_documents"), location)
    return read_rows(spark, location).select(
        "doc_id", "pos", "id", *QUOTE_VALUE_COLUMNS, TIME_COLUMN
    )


def merge_lake_into_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lake's quotes into the quote table and return each row with its merge action."""
    location = _copy_quote_table(spark, data_dir)
    changes = maintenance.merge_lake(
        read_table(spark, data_dir, "lake_documents"), location
    )
    merged = (
        read_rows(spark, location)
        .join(lookup(changes), "id", "left")
        .fillna({"action": "unchanged"})
    )
    old_id = when(col("action") != "inserted", col("id"))
    return merged.select(
        old_id.alias("old_id"), "action", *QUOTE_VALUE_COLUMNS, TIME_COLUMN
    )


def deduplicate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes by asset and timestamp, returning each key's original row count as ``copies``."""
    location = work_folder(spark, "quotes")
    maintenance.deduplicate(
        spark, resolve_table_location(spark, data_dir, "quotes"), location
    )
    return maintenance.read_deduplicated(spark, location).select(
        "id", *QUOTE_VALUE_COLUMNS, TIME_COLUMN, "copies"
    )


def repair_backfill_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update backfill rows with their asset's actual symbol and name, and return those rows."""
    return maintenance.repair_backfill_symbols(
        spark, _copy_quote_table(spark, data_dir)
    )


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid quotes and return one row per rule violation."""
    location = work_folder(spark, "quotes")
    maintenance.validate(
        spark, resolve_table_location(spark, data_dir, "quotes"), location
    )
    return read_rows(spark, get_companion_location(location, "invalid")).select(
        "id", explode("rules").alias("rule"), "asset_id"
    )


def maintain_quote_table(
    spark: SparkSession, data_dir: str, now: datetime = RESUMED_AT
) -> DataFrame:
    """Append the quotes in two loads, run maintenance after each, and return every row with its final destination."""
    table_location = work_folder(spark, "quotes")
    loaded_count = 0
    for load_id, quotes in _split_into_loads(read_table(spark, data_dir, "quotes"), 2):
        loaded_count += open_quote_table(spark, table_location).append(quotes, load_id)
        maintenance.maintain(spark, table_location, now, loaded_count)
    destination_dfs = (
        read_rows(spark, location).select(
            "id",
            lit(destination).alias("place"),
            *QUOTE_VALUE_COLUMNS,
            TIME_COLUMN,
            "doc_id",
        )
        for destination, location in maintenance.get_maintenance_paths(
            table_location
        ).items()
    )
    return reduce(DataFrame.union, destination_dfs)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, zeros and negative values in each column of the quote table."""
    return quality.profile_columns(read_table(spark, data_dir, "quotes"))


def asset_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each asset's symbol and name."""
    return overwrite_table(
        repairs.build_identity_history(read_table(spark, data_dir, "quotes")),
        work_folder(spark, "identities"),
    )


def apply_retention(
    spark: SparkSession, data_dir: str, now: datetime = RESUMED_AT
) -> DataFrame:
    """Archive expired documents and quotes, and return daily statistics for the live and archived tables."""
    lake_location = work_folder(spark, "lake")
    archive_location = work_folder(spark, "archive")
    _, quotes_location = run_concurrently(
        spark,
        lambda: import_documents(
            read_table(spark, data_dir, "lake_documents"), lake_location
        ),
        lambda: _copy_quote_table(spark, data_dir),
    )
    retention.apply_retention(
        spark, lake_location, quotes_location, archive_location, now
    )
    daily_summaries = [
        _summarize_table_by_day(Table(spark, lake_location), "raw", "kept"),
        _summarize_table_by_day(
            Table(spark, f"{archive_location}/raw"), "raw", "archived"
        ),
        _summarize_table_by_day(Table(spark, quotes_location), "structured", "kept"),
        _summarize_table_by_day(
            Table(spark, f"{archive_location}/structured"), "structured", "archived"
        ),
    ]
    return reduce(DataFrame.union, daily_summaries)


def _copy_quote_table(spark: SparkSession, data_dir: str) -> str:
    location = work_folder(spark, "quotes")
    open_quote_table(spark, location).append(read_table(spark, data_dir, "quotes"))
    return location


def _split_into_loads(
    quotes: DataFrame, count: int
) -> Iterator[tuple[LoadId, DataFrame]]:
    """Split quotes into ``count`` loads by equal-width id ranges, preserving the original load order."""
    min_id, max_id = (
        bound or 0 for bound in quotes.agg(F.min("id"), F.max("id")).first()
    )
    lower_bounds = [
        min_id + (max_id - min_id) * index // count for index in range(count)
    ]
    for index, (start_id, end_id) in enumerate(pairwise([*lower_bounds, None])):
        remaining = quotes.where(col("id") >= start_id)
        yield LoadId("history", index), (
            remaining if end_id is None else remaining.where(col("id") < end_id)
        )


def _summarize_table_by_day(
    table: Table, layer: str, retention_status: str
) -> DataFrame:
    time_column = table.layout.day_of
    return (
        table.read()
        .groupBy(
            lit(layer).alias("layer"),
            lit(retention_status).alias("place"),
            to_date(time_column).alias("day"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min(time_column).alias("oldest"),
            F.max(time_column).alias("newest"),
        )
    )
