"""Base queries on the quote table, shared by most analyses.

The table is append-only: it contains duplicate loads, rows with a null asset id, and backfill rows whose market
cap and volume are 0. Deduplication keeps the most recently fetched row, breaking ties by the latest load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, to_date

from tickvault.operators.ranking import last_per_group

TIME_COLUMN = "ingestion_timestamp"
LOAD_ORDER = (TIME_COLUMN, "id")


def high_water_mark(quotes: DataFrame) -> Column:
    """Return the table's latest timestamp as a scalar subquery, which Spark pushes down to scans that filter on it."""
    return quotes.agg(F.max(TIME_COLUMN)).scalar()


def filter_asset_quotes(quotes: DataFrame, *positive_cols: str) -> DataFrame:
    """Keep quotes with a non-null asset id and a positive value in each of the given columns."""
    quotes = quotes.where(col("asset_id").isNotNull())
    for column in positive_cols:
        quotes = quotes.where(col(column) > 0)
    return quotes


def deduplicate_by_timestamp(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return one row per asset and timestamp, taking the given columns from the most recently loaded row."""
    return quotes.groupBy("asset_id", TIME_COLUMN).agg(
        *(max_by(column, "id").alias(column) for column in columns)
    )


def get_last_quote_per_day(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return one row per asset and ``day``, taking the given columns from the day's last quote.

    Rows per asset are bounded by the number of days, so per-asset windows on the result are safe at any volume.
    """
    dated_quotes = quotes.select(
        "asset_id", to_date(TIME_COLUMN).alias("day"), *LOAD_ORDER, *columns
    )
    return last_per_group(dated_quotes, ["asset_id", "day"], LOAD_ORDER).drop(
        *LOAD_ORDER
    )


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return the last positive price per asset and day as ``close``."""
    return get_last_quote_per_day(
        filter_asset_quotes(quotes, "price_usd"), "price_usd"
    ).withColumnRenamed("price_usd", "close")
