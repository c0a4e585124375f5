"""Publish the dashboard as one result table per panel, replacing all tables atomically."""

from collections.abc import Collection
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tickvault.execution import run_concurrently, materialize
from tickvault.operators import panels
from tickvault.operators.quotes import TIME_COLUMN
from tickvault.sources.versions import VersionedFolder, get_qualified_path
from tickvault.sources.warehouse import QuoteSnapshot

_DAYS_FILE = "days.json"

# Panel name -> (label column, value column).
PANEL_COLUMNS = {
    "current_price": ("symbol", "price_usd"),
    "history": ("metric", "value"),
    "dominance": ("name", "market_cap_usd"),
    "gainers": ("name", "change_percent_24h"),
    "losers": ("name", "change_percent_24h"),
    "overview": ("name", "rank"),
}


def refresh(
    spark: SparkSession,
    table: str,
    dashboard_path: str,
    symbols: Collection[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Publish the six panels for the selected symbols, plus a ``symbols`` table listing all symbols.

    The history panel covers ``start`` to ``end`` and defaults to the table's last three hours. All panels read the same
    snapshot of the quote table, so they stay consistent during concurrent loads.
    """
    quotes = QuoteSnapshot(spark, table)
    versions = VersionedFolder(spark, dashboard_path)
    snapshot = materialize(panels.get_latest_snapshot(quotes.newest()))
    with versions.next_version() as staging_path:
        panel_builders = {
            "current_price": partial(panels.current_price, snapshot, symbols),
            "history": partial(price_history, quotes, symbols, start, end),
            "dominance": partial(panels.market_dominance, snapshot),
            "gainers": partial(panels.top_gainers, snapshot),
            "losers": partial(panels.top_losers, snapshot),
            "overview": partial(panels.market_overview, snapshot),
            "symbols": lambda: panels.get_distinct_symbols(
                _symbols_by_day(quotes, versions, staging_path)
            ),
        }

        def write_panel(name: str) -> None:
            panel_builders[name]().write.parquet(f"{staging_path}/{name}")

        run_concurrently(
            spark, *(partial(write_panel, name) for name in panel_builders)
        )


def price_history(
    quotes: QuoteSnapshot,
    symbols: Collection[str] | None,
    start: datetime | None,
    end: datetime | None,
) -> DataFrame:
    """Run ``panels.get_price_history`` on only the date partitions that cover the requested range."""
    pruned_df = (
        quotes.covering(start or end - panels.HISTORY_RANGE, end)
        if start or end
        else quotes.newest()
    )
    return panels.get_price_history(pruned_df, symbols, start, end)


def read_panel(spark: SparkSession, dashboard_path: str, name: str) -> DataFrame:
    """Read a panel's result table from the latest refresh."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, dashboard_path).current}/{name}"
    )


def read_displayed_quotes(spark: SparkSession, dashboard_path: str) -> DataFrame:
    """Return all quotes displayed by the latest refresh, as ``panel``, ``id``, ``label`` and ``value`` columns."""
    version_path = VersionedFolder(spark, dashboard_path).current

    def read_panel_quotes(panel: str) -> DataFrame:
        label_col, value_col = PANEL_COLUMNS[panel]
        return spark.read.parquet(f"{version_path}/{panel}").select(
            lit(panel).alias("panel"),
            "id",
            col(label_col).alias("label"),
            col(value_col).cast("decimal(30, 8)").alias("value"),
        )

    return reduce(DataFrame.union, map(read_panel_quotes, PANEL_COLUMNS))


def _symbols_by_day(
    quotes: QuoteSnapshot, versions: VersionedFolder, staging_path: str
) -> DataFrame:
    """Return the table's symbols, caching them per day so that the next refresh scans only changed partitions."""
    table, spark = quotes.table, quotes.table.spark
    if table.layout.day_of != TIME_COLUMN:
        return quotes.all()
    location = get_qualified_path(spark, table.location)
    cache_keys = {
        day: f"{location} {day} {version}"
        for day, version in table.day_versions().items()
    }
    metadata_files = versions.find(f"{versions.current}/{_DAYS_FILE}")
    previous_keys = set(
        versions.read_json(metadata_files[0])["states"] if metadata_files else []
    )
    unchanged_days = [day for day, key in cache_keys.items() if key in previous_keys]

    symbols = (
        table.read(cache_keys.keys() - unchanged_days)
        .select(to_date(TIME_COLUMN).alias("day"), "symbol")
        .distinct()
    )
    if unchanged_days:
        cached_symbols = spark.read.parquet(f"{versions.current}/symbols_by_day")
        symbols = symbols.union(
            cached_symbols.where(col("day").isin(unchanged_days))
        ).hint("rebalance")
    symbols.write.parquet(f"{staging_path}/symbols_by_day")
    versions.write_json(
        f"{staging_path}/{_DAYS_FILE}", {"states": list(cache_keys.values())}
    )
    return spark.read.schema(symbols.schema).parquet(f"{staging_path}/symbols_by_day")
