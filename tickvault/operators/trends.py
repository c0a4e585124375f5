"""Daily trend metrics per asset. All windows in this module operate on one row per asset and day."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lag,
    lit,
    pandas_udf,
    sort_array,
    struct,
    try_divide,
    when,
)

from tickvault.functions.numbers import percent_change
from tickvault.operators.quotes import (
    get_daily_closes,
    filter_asset_quotes,
    get_last_quote_per_day,
)
from tickvault.schemas import PRICE_TYPE


def compute_price_volume_trend(
    quotes: DataFrame, trailing_days: int = 7, spike_factor: int = 2
) -> DataFrame:
    """Compute daily closing price, volume and their changes, and flag volume spikes against the trailing mean.

    The provider reports a rolling 24-hour volume, so each day uses its last value rather than a sum.
    """
    price = col("price_usd")
    volume = col("volume_24h_usd")
    ordered_window = Window.partitionBy("asset_id").orderBy("day")
    trailing_window = ordered_window.rowsBetween(-trailing_days, -1)
    volume_sum = F.sum(volume).over(trailing_window)
    day_count = count(volume).over(trailing_window).cast("int")
    valid_quotes = filter_asset_quotes(quotes, "price_usd", "volume_24h_usd")
    return get_last_quote_per_day(
        valid_quotes, "price_usd", "volume_24h_usd"
    ).withColumns(
        {
            "price_change_percent": percent_change(
                price, lag(price).over(ordered_window)
            ),
            "volume_change_percent": percent_change(
                volume, lag(volume).over(ordered_window)
            ),
            "trailing_volume": try_divide(volume_sum.cast("double"), day_count),
            "volume_spike": (volume * day_count > volume_sum * spike_factor).eqNullSafe(
                True
            ),
        }
    )


def compute_max_drawdown(quotes: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown from daily closes, with its peak, trough and recovery dates."""
    day = col("day")
    close = col("close")
    peak = col("peak")
    asset_window = Window.partitionBy("asset_id")
    running_window = asset_window.orderBy("day")
    is_new_peak = coalesce(close > lag(peak).over(running_window), lit(True))
    # Scale prices to integers before dividing so that equal drawdowns from different peaks compare as equal.
    close_to_peak_ratio = (close * 10**PRICE_TYPE.scale).cast("double") / (
        peak * 10**PRICE_TYPE.scale
    )
    drawdown = struct(close_to_peak_ratio.alias("remaining"), day, peak, "peak_day")
    is_recovered = (day > col("worst.day")) & (close >= col("worst.peak"))
    has_drawdown = col("worst.remaining") < 1
    return (
        get_daily_closes(quotes)
        .withColumn("peak", F.max(close).over(running_window))
        .withColumn("record_day", when(is_new_peak, day))
        .withColumn("peak_day", F.max("record_day").over(running_window))
        .withColumn("worst", F.min(drawdown).over(asset_window))
        .groupBy("asset_id", "worst")
        .agg(F.min(when(is_recovered, day)).alias("recovered_day"))
        .select(
            "asset_id",
            (100 * (1 - col("worst.remaining"))).alias("max_drawdown_percent"),
            when(has_drawdown, col("worst.peak_day")).alias("peak_day"),
            when(has_drawdown, col("worst.day")).alias("trough_day"),
            when(has_drawdown, col("recovered_day")).alias("recovered_day"),
        )
    )


def compute_ema_trend(
    quotes: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of the daily closes.

    A ``trend_ratio`` above 1 indicates an uptrend. The smoothing factor is 2 / (span + 1), and days without a
    close are skipped. The recurrence cannot be expressed as a window function, so a pandas UDF computes it for
    each asset, processing many assets per batch.
    """

    @pandas_udf("fast array<double>, slow array<double>")
    def compute_emas(closes: pd.Series) -> pd.DataFrame:
        by_asset = closes.explode().astype(float).groupby(level=0)
        fast_ema, slow_ema = (
            by_asset.ewm(span=span, adjust=False).mean()
            for span in (fast_span, slow_span)
        )
        return (
            pd.DataFrame({"fast": fast_ema, "slow": slow_ema})
            .groupby(level=0)
            .agg(list)
        )

    return (
        get_daily_closes(quotes)
        .groupBy("asset_id")
        .agg(sort_array(collect_list(struct("day", "close"))).alias("days"))
        .withColumn("ema", compute_emas(col("days.close").cast("array<double>")))
        .select("asset_id", inline(arrays_zip("days", "ema.fast", "ema.slow")))
        .select(
            "asset_id",
            "days.day",
            "days.close",
            col("fast").alias("ema_fast"),
            col("slow").alias("ema_slow"),
            (col("fast") / col("slow")).alias("trend_ratio"),
        )
    )
