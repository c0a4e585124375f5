"""Dashboard panel queries and other current-state views of the quote table.

Nulls sort as the largest values, as in the SQL databases that usually back dashboards, so they come first in
descending order unless ``drop_nulls`` is set. Quotes are not deduplicated.
"""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_first,
    lit,
    when,
)

from tickvault.functions.text import matches_selection
from tickvault.functions.times import HOUR, to_timestamp_column
from tickvault.operators.quotes import (
    LOAD_ORDER,
    TIME_COLUMN,
    high_water_mark,
    filter_asset_quotes,
)
from tickvault.operators.ranking import (
    last_non_null,
    last_per_group,
    top_n,
    with_position,
)
from tickvault.rules import PRICE_CRASH, STALL_LOOKBACK

HISTORY_RANGE = 3 * HOUR
HEADLINE_METRICS = (
    "price_usd",
    "market_cap_usd",
    "change_percent_24h",
    "total_supply",
    "rank",
)
OVERVIEW_COLUMNS = (
    "rank",
    "name",
    "symbol",
    "price_usd",
    "high_24h",
    "low_24h",
    "ath",
    "ath_change_percentage",
    "market_cap_usd",
    "volume_24h_usd",
    "change_percent_24h",
)


def get_latest_snapshot(quotes: DataFrame) -> DataFrame:
    """Return the rows of the latest poll. Assets missing from it are excluded, even if they have older quotes."""
    return quotes.where(col(TIME_COLUMN) == high_water_mark(quotes))


def get_recent_quotes(
    quotes: DataFrame, lookback: timedelta = HISTORY_RANGE
) -> DataFrame:
    """Return the rows within ``lookback`` of the latest poll, inclusive."""
    return quotes.where(
        col(TIME_COLUMN) >= quotes.agg(F.max(TIME_COLUMN) - lit(lookback)).scalar()
    )


def current_price(
    snapshot: DataFrame, symbols: Collection[str] | None = None
) -> DataFrame:
    """List the selected prices by symbol, flagging the last non-null one as ``displayed`` for the stat panel."""
    selected = snapshot.where(matches_selection("symbol", symbols)).select(
        "id", "symbol", "price_usd"
    )
    ranked = with_position(selected, [asc_nulls_last("symbol"), "id"])
    last_priced_position = (
        ranked.where(col("price_usd").isNotNull()).agg(F.max("position")).scalar()
    )
    return ranked.select(
        "id",
        "position",
        "symbol",
        "price_usd",
        col("position").eqNullSafe(last_priced_position).alias("displayed"),
    )


def get_price_history(
    quotes: DataFrame,
    symbols: Collection[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return prices from ``start`` to ``end`` inclusive, in time order. Defaults to the table's last three hours."""
    if end is not None:
        in_range = quotes.where(
            col(TIME_COLUMN).between(
                to_timestamp_column(start or end - HISTORY_RANGE),
                to_timestamp_column(end),
            )
        )
    elif start is not None:
        in_range = quotes.where(col(TIME_COLUMN) >= to_timestamp_column(start))
    else:
        in_range = get_recent_quotes(quotes)
    return (
        in_range.where(matches_selection("symbol", symbols))
        .selectExpr(
            "id",
            "asset_id",
            f"{TIME_COLUMN} AS time",
            "price_usd AS value",
            "symbol AS metric",
        )
        .orderBy("time", "id")
    )


def market_dominance(
    snapshot: DataFrame, count: int = 5, drop_nulls: bool = False
) -> DataFrame:
    """Return the quotes with the largest market caps."""
    return _top_n_by_metric(
        snapshot, "market_cap_usd", count, drop_nulls, descending=True
    )


def top_gainers(
    snapshot: DataFrame, count: int = 5, drop_nulls: bool = False
) -> DataFrame:
    """Return the quotes with the highest 24-hour changes, even if negative."""
    return _top_n_by_metric(
        snapshot, "change_percent_24h", count, drop_nulls, descending=True
    )


def top_losers(
    snapshot: DataFrame, count: int = 5, drop_nulls: bool = False
) -> DataFrame:
    """Return the quotes with the lowest 24-hour changes, even if positive."""
    return _top_n_by_metric(
        snapshot, "change_percent_24h", count, drop_nulls, descending=False
    )


def change_band(change: Column) -> Column:
    """Map a change to its colour: ``green`` if non-negative, ``red`` if negative, null if null."""
    return when(change >= 0, "green").when(change < 0, "red")


def market_overview(snapshot: DataFrame) -> DataFrame:
    """Return every quote in rank order, with the colour band of its 24-hour change."""
    ranked = with_position(
        snapshot.select("id", "asset_id", *OVERVIEW_COLUMNS),
        [asc_nulls_last("rank"), *_tie_breakers()],
    )
    return ranked.select(
        "id",
        "position",
        *OVERVIEW_COLUMNS,
        change_band(col("change_percent_24h")).alias("band"),
    )


def get_distinct_symbols(quotes: DataFrame) -> DataFrame:
    """Return the sorted distinct symbols for the symbol selector."""
    symbols = quotes.select("symbol").distinct()
    return with_position(symbols, [asc_nulls_last("symbol")]).select(
        "position", "symbol"
    )


def get_latest_quotes(
    quotes: DataFrame,
    assets: Collection[str] | None = None,
    threshold: float = PRICE_CRASH.threshold,
) -> DataFrame:
    """Return each asset's latest quote regardless of age, flagging changes below the crash threshold."""
    columns = (
        "asset_id",
        "id",
        "symbol",
        "price_usd",
        "change_percent_24h",
        TIME_COLUMN,
    )
    selected = (
        filter_asset_quotes(quotes)
        .where(matches_selection("asset_id", assets))
        .select(*columns)
    )
    return last_per_group(selected, ["asset_id"], LOAD_ORDER).withColumns(
        {
            "in_latest_snapshot": col(TIME_COLUMN) == high_water_mark(quotes),
            "crash": (col("change_percent_24h") < threshold).eqNullSafe(True),
        }
    )


def get_last_known_metrics(
    quotes: DataFrame, metrics: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Return the last non-null value of each metric per asset. The values may come from different quotes."""
    return (
        filter_asset_quotes(quotes)
        .groupBy("asset_id")
        .agg(*(last_non_null(m, LOAD_ORDER).alias(m) for m in metrics))
    )


def compute_freshness(
    quotes: DataFrame, now: datetime, lookback: timedelta = STALL_LOOKBACK
) -> DataFrame:
    """Return one row with the row count, high-water mark and count of rows strictly newer than ``now - lookback``."""
    return quotes.agg(
        F.count("*").alias("total_rows"),
        F.max(TIME_COLUMN).alias("high_water_mark"),
        count_if(col(TIME_COLUMN) > to_timestamp_column(now - lookback)).alias(
            "recent_rows"
        ),
    ).withColumn("stalled", col("recent_rows") == 0)


def _tie_breakers() -> list[Column]:
    return [asc_nulls_last("asset_id"), asc("id")]


def _top_n_by_metric(
    snapshot: DataFrame, metric: str, count: int, drop_nulls: bool, descending: bool
) -> DataFrame:
    if drop_nulls:
        snapshot = snapshot.where(col(metric).isNotNull())
    metric_order = desc_nulls_first(metric) if descending else asc_nulls_last(metric)
    return top_n(snapshot, [metric_order, *_tie_breakers()], count).select(
        "id", "position", "asset_id", "name", metric
    )
