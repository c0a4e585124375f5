"""Momentum features for the forecasting models, computed per asset from the data available at the end of each day.

All returns are log returns:

- ``last_return`` and ``earlier_return`` are the returns for that day and the day before, with bad ticks corrected;
- ``reported_return`` is the provider's latest 24-hour change;
- ``unseen_return`` is that change prorated to the hours remaining in the day after its closing quote;
- ``was_flat`` is 1 if the close was unchanged, as with a pegged asset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    hour,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    max_by,
    signum,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from tickvault.operators.quotes import LOAD_ORDER, TIME_COLUMN, filter_asset_quotes
from tickvault.operators.ranking import last_non_null

RETURNS = ("last_return", "earlier_return", "reported_return", "unseen_return")
FEATURES = (*RETURNS, "was_flat")

# A log close further than this from its reference level is a bad tick; real returns are also clipped to this limit.
_MAX_ABS_RETURN = 0.3


def build_daily_examples(quotes: DataFrame) -> DataFrame:
    """Build one row per asset and ``day`` following a close, with the features known before that day and the targets.

    ``level`` is the log of ``previous_close``, or of its corrected value if it was a bad tick.
    ``actual_close`` and ``actual_return`` are null if the day's close is missing or not yet available.
    """
    asset_window = Window.partitionBy("asset_id").orderBy("day")
    has_previous_day = lag("day").over(asset_window) == date_sub("day", 1)
    has_next_day = lead("day").over(asset_window) == date_add("day", 1)

    # Replace a bad tick with the median of the close, the price implied by market cap and supply, and the previous close.
    log_close = log("close")
    reference_levels = [log("implied_price"), lag(log_close).over(asset_window)]
    median = sort_array(
        array(log_close, *(coalesce(level, log_close) for level in reference_levels))
    )[1]
    reported_return = _clip_return(log1p(col("change_percent_24h") / 100))
    return (
        _get_end_of_day_quotes(quotes)
        .withColumn(
            "level",
            when(F.abs(log_close - median) > _MAX_ABS_RETURN, median).otherwise(
                log_close
            ),
        )
        .withColumn(
            "last_return",
            when(
                has_previous_day,
                _clip_return(col("level") - lag("level").over(asset_window)),
            ),
        )
        .select(
            "asset_id",
            date_add("day", 1).alias("day"),
            col("close").alias("previous_close"),
            "level",
            "last_return",
            lag("last_return").over(asset_window).alias("earlier_return"),
            reported_return.alias("reported_return"),
            (reported_return * (1 - col("close_hour") / 24)).alias("unseen_return"),
            (col("last_return") == 0).cast("double").alias("was_flat"),
            when(has_next_day, lead("close").over(asset_window)).alias("actual_close"),
            lead("last_return").over(asset_window).alias("actual_return"),
        )
        .fillna(0.0, FEATURES)
    )


def _get_end_of_day_quotes(quotes: DataFrame) -> DataFrame:
    implied_price = try_divide(
        col("market_cap_usd").cast("double"), "circulating_supply"
    )
    last_quote = struct(
        col("price_usd").alias("close"),
        implied_price.alias("implied_price"),
        hour(TIME_COLUMN).alias("close_hour"),
    )
    return (
        filter_asset_quotes(quotes, "price_usd")
        .groupBy("asset_id", to_date(TIME_COLUMN).alias("day"))
        .agg(
            max_by(last_quote, struct(*LOAD_ORDER)).alias("last"),
            last_non_null("change_percent_24h", LOAD_ORDER).alias("change_percent_24h"),
        )
        .select("asset_id", "day", "last.*", "change_percent_24h")
    )


def _clip_return(log_return: Column) -> Column:
    return signum(log_return) * least(F.abs(log_return), lit(_MAX_ABS_RETURN))
