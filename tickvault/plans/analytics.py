"""Analytical queries over the full quote history."""

from pyspark.sql import DataFrame, SparkSession

from tickvault.execution import work_folder
from tickvault.jobs.bars import read_bars
from tickvault.operators import correlations, feeds, intraday, market, trends
from tickvault.sources.datasets import read_table, stream_table
from tickvault.sources.tables import TableLayout, overwrite_table
from tickvault.streaming import summaries


def dominance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's share of the total market cap in every snapshot."""
    return market.compute_dominance_share(read_table(spark, data_dir, "quotes"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancing and declining asset counts, total market cap and cap-weighted change per snapshot."""
    return market.compute_breadth(read_table(spark, data_dir, "quotes"))


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cube of counts and change statistics by day, asset and rank tier."""
    cube = market.cube(read_table(spark, data_dir, "quotes"))
    return overwrite_table(
        cube, work_folder(spark, "cube"), TableLayout(sort=("rolled_up", "day"))
    )


def daily_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten assets by market cap, with their previous day's rank."""
    return market.rank_daily_market_caps(read_table(spark, data_dir, "quotes"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and top five losers by 24-hour change."""
    return market.rank_daily_movers(read_table(spark, data_dir, "quotes"))


def volatility_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's volatility and largest drop from its all-time high while ranked in the top ten."""
    return market.compute_volatility_risk(read_table(spark, data_dir, "quotes"))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each asset's 24-hour change."""
    return market.estimate_change_quantiles(read_table(spark, data_dir, "quotes"))


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct asset and document counts per day and trailing week."""
    return market.estimate_daily_distinct_counts(read_table(spark, data_dir, "quotes"))


def price_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's daily price and volume, with volume spikes flagged."""
    return trends.compute_price_volume_trend(read_table(spark, data_dir, "quotes"))


def price_trend_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day exponential moving averages of each asset's closing prices."""
    return trends.compute_ema_trend(read_table(spark, data_dir, "quotes"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown and recovery date."""
    return trends.compute_max_drawdown(read_table(spark, data_dir, "quotes"))


def rolling_24h_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour high, low and change for every quote from the stored prices."""
    return intraday.compute_rolling_metrics(read_table(spark, data_dir, "quotes"))


def hourly_drop_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every timestamp at which an asset's price had dropped more than 10 percent within an hour."""
    return intraday.detect_price_drops(read_table(spark, data_dir, "quotes"))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are negative or deviate more than 25 percent from the asset's daily median."""
    return intraday.detect_price_anomalies(read_table(spark, data_dir, "quotes"))


def benchmark_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each asset's 24-hour change and bitcoin's."""
    return correlations.compute_benchmark_correlation(
        read_table(spark, data_dir, "quotes")
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the assets' daily returns."""
    return correlations.compute_return_correlations(
        read_table(spark, data_dir, "quotes")
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of assets with correlated daily returns."""
    return correlations.find_correlation_clusters(read_table(spark, data_dir, "quotes"))


def cross_provider_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between each secondary provider price and the primary provider's as-of price."""
    return feeds.compute_provider_spread(
        read_table(spark, data_dir, "flat_records"),
        read_table(spark, data_dir, "quotes"),
    )


def stream_provider_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both providers and return their mean prices and price ratio per asset and three-minute window."""
    work_dir = work_folder(spark, "spread")
    quotes, records = (
        stream_table(spark, data_dir, name, work_dir)
        for name in ("quotes", "flat_records")
    )
    summaries.maintain_provider_totals(
        quotes, records, f"{work_dir}/totals", f"{work_dir}/progress"
    )
    return summaries.read_provider_spread(spark, f"{work_dir}/totals")


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all quotes and return the hourly OHLC candles."""
    work_dir = work_folder(spark, "candles")
    summaries.keep_hourly_candles(
        stream_table(spark, data_dir, "quotes", work_dir),
        f"{work_dir}/candles",
        f"{work_dir}/progress",
    )
    return read_bars(spark, f"{work_dir}/candles")
