"""OHLC bar tables, updated incrementally with each load of the quote table.

Each load appends exactly one partial aggregate per affected bar. Partial bars are merged on read, and merged
permanently when the table compacts its small appends.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tickvault.functions.times import HOUR, floor_time
from tickvault.operators.intraday import merge_ohlc_bars, build_ohlc_bars
from tickvault.operators.quotes import TIME_COLUMN
from tickvault.sources.tables import TableLayout, LoadId, Table


def update_daily_bars(quotes: DataFrame, table: str, load_id: LoadId) -> None:
    """Update the daily bars from one load, however late its data. Loads that were already applied are skipped."""
    _update_bars(quotes, table, load_id, "day", to_date(TIME_COLUMN))


def update_hourly_bars(quotes: DataFrame, table: str, load_id: LoadId) -> None:
    """Update the hourly bars from one load, with the same semantics as ``update_daily_bars``."""
    _update_bars(quotes, table, load_id, "hour_start", floor_time(TIME_COLUMN, HOUR))


def read_bars(spark: SparkSession, table: str) -> DataFrame:
    """Read and merge the stored bars, dropping the helper columns used for merging."""
    bar_table = Table(spark, table)
    return merge_ohlc_bars(bar_table.read(), bar_table.layout.day_of).drop(
        "opened", "closed"
    )


def _update_bars(
    quotes: DataFrame,
    table: str,
    load_id: LoadId,
    period_col: str,
    period_start: Column,
) -> None:
    bar_table = Table(
        quotes.sparkSession, table, TableLayout(day_of=period_col, sort=("asset_id",))
    )
    bar_table.append(
        build_ohlc_bars(quotes, period_col, period_start),
        load_id,
        lambda partial_bars: merge_ohlc_bars(partial_bars, period_col),
    )
