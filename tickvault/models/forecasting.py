"""Forecast each asset's next daily close and its direction from recent momentum.

Both models are trained on the days before a test period, then saved and reloaded before predicting. Their evaluation
metrics for the test period are stored in ``<model>_scores``.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, datediff, exp, lit, to_date

from tickvault.execution import materialize
from tickvault.models.momentum import FEATURES, RETURNS, build_daily_examples
from tickvault.operators.quotes import high_water_mark
from tickvault.sources.tables import get_companion_location
from tickvault.sources.versions import AtomicJsonValue, VersionedFolder

log = logging.getLogger(__name__)

TEST_DAYS = 28
SCORES_FILE = "scores.json"

# Distributed floating-point sums vary slightly between runs, so coefficients are rounded to this many decimal places.
_COEFFICIENT_PLACES = 5


class LinearModel(NamedTuple):
    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        return sum(
            (col(feature) * weight for feature, weight in self.weights.items()),
            lit(self.intercept),
        )


class ForecastResult(NamedTuple):
    """The test period's ``predictions`` and ``scores``, and the forecast (``outlook``) for the day after the latest."""

    predictions: DataFrame
    scores: dict[str, float | None]
    outlook: DataFrame


def forecast_closes(
    quotes: DataFrame, model: str, test_days: int = TEST_DAYS
) -> ForecastResult:
    """Predict closing prices. Reports the mean absolute log error of the model and of a no-change baseline."""
    spark = quotes.sparkSession
    train_df, test_df, next_day_df = _train_test_split(quotes, test_days)
    ridge = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-6)
    regressor = _save_and_reload(
        spark, _fit(ridge, train_df, RETURNS, col("actual_return")), model
    )
    predicted_close = exp(col("level") + regressor.score()).alias("predicted_close")

    predictions = test_df.select(
        "asset_id", "day", "previous_close", "actual_close", predicted_close
    )
    errors = predictions.agg(
        avg(F.abs(F.log("predicted_close") - F.log("actual_close"))).alias(
            "model_error"
        ),
        avg(F.abs(F.log("previous_close") - F.log("actual_close"))).alias(
            "no_change_error"
        ),
    )
    scores = _save_scores(spark, errors.first().asDict(), model)
    return ForecastResult(
        predictions,
        scores,
        next_day_df.select("asset_id", "day", "previous_close", predicted_close),
    )


def forecast_directions(
    quotes: DataFrame, model: str, test_days: int = TEST_DAYS
) -> ForecastResult:
    """Predict the probability that a close is above the previous close. Reports the area under the ROC curve."""
    spark = quotes.sparkSession
    train_df, test_df, next_day_df = _train_test_split(quotes, test_days)
    went_up = col("actual_close") > col("previous_close")
    logistic = LogisticRegression(regParam=0.01, tol=1e-4)
    classifier = _save_and_reload(
        spark, _fit(logistic, train_df, FEATURES, went_up), model
    )
    probability = (1 / (1 + exp(-classifier.score()))).alias("probability_up")

    predictions = test_df.select(
        "asset_id", "day", went_up.alias("went_up"), probability
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability_up")
    auc = evaluator.evaluate(
        predictions.withColumn("label", col("went_up").cast("double"))
    )
    scores = _save_scores(spark, {"area_under_roc": auc}, model)
    return ForecastResult(
        predictions, scores, next_day_df.select("asset_id", "day", probability)
    )


def _train_test_split(
    quotes: DataFrame, test_days: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the examples by date into training, test (the table's last ``test_days``) and next-day sets."""
    age = datediff(to_date(high_water_mark(quotes)), "day")
    examples = materialize(build_daily_examples(quotes).withColumn("age", age))
    labelled = examples.where(col("actual_close").isNotNull())
    is_recent = col("age") < test_days
    return (
        labelled.where(~is_recent),
        labelled.where(is_recent),
        examples.where(col("age") < 0),
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
) -> LinearModel:
    """Fit a linear model. Empty input or a constant label gives a zero model (no change, probability 0.5)."""
    train_df = examples.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return LinearModel(0.0, {})
    fitted = estimator.fit(train_df)
    weights = fitted.coefficients.toArray().round(_COEFFICIENT_PLACES).tolist()
    return LinearModel(
        round(fitted.intercept, _COEFFICIENT_PLACES),
        dict(zip(features, weights, strict=True)),
    )


def _save_and_reload(
    spark: SparkSession, model: LinearModel, location: str
) -> LinearModel:
    AtomicJsonValue(spark, location).save(model._asdict())
    return LinearModel(**AtomicJsonValue(spark, location).value)


def _save_scores(
    spark: SparkSession, scores: dict[str, float | None], model: str
) -> dict[str, float | None]:
    versions = VersionedFolder(spark, get_companion_location(model, "scores"))
    with versions.next_version() as staging:
        versions.write_json(f"{staging}/{SCORES_FILE}", scores)
    log.info("%s on the test period: %s", model, scores)
    return scores
