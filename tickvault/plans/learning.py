"""Plans for model training and inference on the quote history."""

from pyspark.sql import DataFrame, SparkSession

from tickvault.execution import work_folder
from tickvault.models import anomalies, forecasting, segments
from tickvault.sources.datasets import read_table


def forecast_next_day_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's predicted and actual closing prices for the holdout period (the last four weeks)."""
    return forecasting.forecast_closes(
        read_table(spark, data_dir, "quotes"), work_folder(spark, "model")
    ).predictions


def predict_price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a higher close and the actual outcome for each asset over the last four weeks."""
    quotes = read_table(spark, data_dir, "quotes")
    return forecasting.forecast_directions(
        quotes, work_folder(spark, "model")
    ).predictions


def segment_assets_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into four risk segments and return each asset's features and segment."""
    return segments.segment_assets(
        read_table(spark, data_dir, "quotes"), work_folder(spark, "model")
    )


def learn_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quote for multivariate anomalies in price, volume and market cap against its asset's profile."""
    quotes = read_table(spark, data_dir, "quotes")
    return anomalies.score_quotes(
        quotes, anomalies.fit_profiles(quotes, work_folder(spark, "model"))
    )
