"""Dashboard queries for the current market state."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickvault.execution import work_folder
from tickvault.jobs import dashboard
from tickvault.operators import panels
from tickvault.plans.clock import LAST_CHECK
from tickvault.sources.datasets import read_table, resolve_table_location
from tickvault.sources.warehouse import QuoteSnapshot, read_recent_quotes

WATCHED_SYMBOLS = ("btc", "eth", "sol")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six panels and return the quotes they display."""
    output_path = work_folder(spark, "dashboard")
    dashboard.refresh(
        spark, resolve_table_location(spark, data_dir, "quotes"), output_path
    )
    return dashboard.read_displayed_quotes(spark, output_path)


def current_price(
    spark: SparkSession,
    data_dir: str,
    symbols: Collection[str] | None = WATCHED_SYMBOLS,
) -> DataFrame:
    """Return prices for the given symbols from the latest snapshot."""
    return panels.current_price(_read_latest_snapshot(spark, data_dir), symbols)


def price_history(
    spark: SparkSession,
    data_dir: str,
    symbols: Collection[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return price series for the given symbols, defaulting to all symbols over the table's last three hours."""
    snapshot = QuoteSnapshot(spark, resolve_table_location(spark, data_dir, "quotes"))
    return dashboard.price_history(snapshot, symbols, start, end).drop("asset_id")


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest market caps in the latest snapshot."""
    return panels.market_dominance(_read_latest_snapshot(spark, data_dir)).drop("id")


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest 24-hour changes in the latest snapshot."""
    return panels.top_gainers(_read_latest_snapshot(spark, data_dir)).drop("id")


def top_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest 24-hour changes in the latest snapshot."""
    return panels.top_losers(_read_latest_snapshot(spark, data_dir)).drop("id")


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes in the latest snapshot, ordered by rank."""
    return panels.market_overview(_read_latest_snapshot(spark, data_dir))


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct symbols from the full quote history."""
    return panels.get_distinct_symbols(read_table(spark, data_dir, "quotes"))


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each asset, with a price crash flag."""
    return panels.get_latest_quotes(read_table(spark, data_dir, "quotes"))


def last_known_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each key metric per asset."""
    return panels.get_last_known_metrics(read_table(spark, data_dir, "quotes"))


def warehouse_freshness(
    spark: SparkSession, data_dir: str, now: datetime = LAST_CHECK
) -> DataFrame:
    """Return the quote table's high-water mark and row count for the last ten minutes."""
    return panels.compute_freshness(read_table(spark, data_dir, "quotes"), now)


def _read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.get_latest_snapshot(
        read_recent_quotes(spark, resolve_table_location(spark, data_dir, "quotes"))
    )
