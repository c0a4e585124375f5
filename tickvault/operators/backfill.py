"""Detect gaps in the quote table and build backfill envelopes from price history."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct

from tickvault.functions.text import (
    placeholder_name,
    placeholder_symbol,
    string_array_literal,
)
from tickvault.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    to_timestamp_column,
    periods_between,
)
from tickvault.operators.gaps import find_gaps
from tickvault.operators.joins import range_join_gaps
from tickvault.operators.ranking import last_per_group
from tickvault.schemas import QUOTE_FIELDS

# Backfill defaults: the assets to backfill, the time without quotes beyond which a gap is reported, and the
# maximum number of days of history to fetch.
DEFAULT_ASSETS = ("bitcoin", "ethereum", "solana")
GAP_THRESHOLD = 15 * MINUTE
MAX_DAYS = 30


def find_table_gap(
    quotes: DataFrame,
    now: datetime,
    threshold: timedelta = GAP_THRESHOLD,
    max_days: int = MAX_DAYS,
) -> DataFrame:
    """Return one row if the table's latest quote is strictly older than ``threshold``. An empty table has no gap."""
    return (
        quotes.agg(F.max("ingestion_timestamp").alias("high_water_mark"))
        .where(col("high_water_mark") < to_timestamp_column(now - threshold))
        .select(
            "high_water_mark",
            *_gap_size_columns(
                col("high_water_mark"), to_timestamp_column(now), max_days
            )
        )
    )


def plan_backfill(
    quotes: DataFrame, now: datetime, assets: Sequence[str] = DEFAULT_ASSETS
) -> DataFrame:
    """Return the history requests needed to fill the table's gap: one row per asset, or none if there is no gap."""
    return find_table_gap(quotes, now).select(
        explode(string_array_literal(assets)).alias("asset_id"), "*"
    )


def find_asset_gaps(
    quotes: DataFrame, threshold: timedelta = GAP_THRESHOLD, max_days: int = MAX_DAYS
) -> DataFrame:
    """Find gaps within each asset's history, which ``find_table_gap`` misses while other assets still get quotes."""
    gaps = find_gaps(
        quotes.where(col("asset_id").isNotNull()),
        ["asset_id"],
        "ingestion_timestamp",
        threshold,
    )
    return gaps.select(
        "*", *_gap_size_columns(col("gap_start"), col("gap_end"), max_days)
    )


def filter_points_in_last_days(
    points: DataFrame, end: datetime | Column, days: int
) -> DataFrame:
    """Return the history points between ``end - days`` and ``end``, inclusive."""
    return points.where(
        col("ts").between(
            to_timestamp_column(end) - lit(days * DAY), to_timestamp_column(end)
        )
    )


def filter_points_in_asset_gaps(points: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one price per asset and timestamp within that asset's gaps.

    Deduplicates by keeping the last entry of the latest response.
    """
    gap_points = range_join_gaps(
        points.where(col("price").isNotNull()),
        find_asset_gaps(quotes),
        ["asset_id"],
        "ts",
        DAY,
    )
    return last_per_group(gap_points, ["asset_id", "ts"], ["response_id", "pos"])


def build_backfill_envelopes(points: DataFrame, source: str) -> DataFrame:
    """Wrap each history point in a single-quote envelope that uses the point's timestamp.

    History contains only prices, so symbol and name are placeholders, market cap and volume are 0, and the
    remaining fields are null.
    """
    populated_fields = {
        "id": col("asset_id"),
        "symbol": placeholder_symbol("asset_id"),
        "name": placeholder_name("asset_id"),
        "current_price": col("price"),
        "market_cap": lit(0),
        "total_volume": lit(0),
    }
    quote_cols = [
        populated_fields.get(field.wire, lit(None))
        .cast(field.wire_type)
        .alias(field.wire)
        for field in QUOTE_FIELDS
    ]
    return points.select(
        "response_id",
        "pos",
        lit(source).alias("source"),
        col("ts").alias("fetched_at"),
        array(struct(*quote_cols, col("ts").alias("ingestion_timestamp"))).alias(
            "raw_data"
        ),
    )


def _gap_size_columns(start: Column, end: Column, max_days: int) -> list[Column]:
    days = least(periods_between(start, end, DAY) + 1, lit(max_days))
    return [
        periods_between(start, end, SECOND).alias("gap_seconds"),
        days.cast("int").alias("days_to_fetch"),
    ]
