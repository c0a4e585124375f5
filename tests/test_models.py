"""Tests for the forecasting, segmentation and anomaly models, including evaluation on held-out data."""

import json
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, to_date, when, xxhash64

from tests.support.comparison import assert_matches_sql
from tests.support.tables import at, quote, make_quotes_df, values
from tickvault.models import anomalies, forecasting, segments
from tickvault.operators.quotes import filter_asset_quotes
from tickvault.plans import learning, learning_sql
from tickvault.sources.datasets import read_table

FORECASTS = [
    (forecasting.forecast_closes, "predicted_close"),
    (forecasting.forecast_directions, "probability_up"),
]


@pytest.fixture
def quotes(spark, sample_data):
    return read_table(spark, sample_data, "quotes")


@pytest.fixture
def model(tmp_path):
    return str(tmp_path / "model")


@pytest.mark.parametrize(
    ("query", "learnt", "bounds", "sql"),
    [
        (
            learning.forecast_next_day_price,
            "predicted_close",
            (1e-9, 1e17),
            learning_sql.HELD_OUT_CLOSES,
        ),
        (
            learning.predict_price_direction,
            "probability_up",
            (0, 1),
            learning_sql.HELD_OUT_DIRECTIONS,
        ),
        (
            learning.segment_assets_by_risk,
            "segment",
            (0, 3),
            learning_sql.RISK_FEATURES,
        ),
    ],
    ids=["closes", "directions", "segments"],
)
def test_every_row_has_prediction_within_bounds(
    spark, data_dir, query, learnt, bounds, sql
):
    result_df = query(spark, data_dir)

    assert_matches_sql(
        result_df.select(result_df.columns[: result_df.columns.index(learnt)]),
        sql,
        data_dir,
    )
    assert all(
        bounds[0] <= prediction <= bounds[1] for prediction in values(result_df, learnt)
    )


def test_every_quote_has_anomaly_score_or_reason(spark, data_dir):
    result_df = learning.learn_quote_anomalies(spark, data_dir)

    assert_matches_sql(
        result_df.drop("score", "is_anomaly", "reason"),
        learning_sql.SCORED_QUOTES,
        data_dir,
    )
    assert all(
        reason if score is None else 0 <= score <= 1e9
        for score, reason in values(result_df, "score", "reason")
    )


def test_anomaly_scoring_handles_incomplete_and_invalid_quotes(spark, model):
    baseline_quotes = [
        quote("a", at(), 100 + i % 3, volume_24h_usd=10, market_cap_usd=1000)
        for i in range(30)
    ]
    edge_cases = [quote("a", at(), price) for price in (101, 300, -100, None)] + [
        quote(None, at()),
        quote("new", at()),
    ]
    quotes_df = make_quotes_df(spark, *edge_cases, *baseline_quotes)

    scored_df = (
        anomalies.score_quotes(quotes_df, anomalies.fit_profiles(quotes_df, model))
        .orderBy("id")
        .limit(len(edge_cases))
    )

    assert values(scored_df, "is_anomaly", "reason") == [
        (False, None),
        (True, None),
        (True, "impossible_value"),
        (False, "no_values"),
        (False, "no_profile"),
        (False, None),
    ]


@pytest.mark.parametrize("days", [0, 12])
def test_single_class_or_empty_training_set_predicts_equal_probabilities(
    spark, model, days
):
    uptrend_df = make_quotes_df(
        spark, *(quote("a", at(days=day), 100 + day) for day in range(days + 2))
    )

    predictions_df = forecasting.forecast_directions(
        uptrend_df, model, test_days=2
    ).predictions

    assert set(values(predictions_df, "probability_up")) == {0.5}


def test_forecast_closes_outperforms_naive_baseline(quotes, model):
    predictions_df, scores, _ = forecasting.forecast_closes(quotes, model)

    previous, actual, predicted = np.log(
        np.array([row[2:] for row in predictions_df.collect()], dtype=float)
    ).T
    assert scores["model_error"] == pytest.approx(np.abs(predicted - actual).mean())
    assert scores["no_change_error"] == pytest.approx(np.abs(previous - actual).mean())
    assert scores["model_error"] < 0.95 * scores["no_change_error"]
    assert [
        json.loads(file.read_text())
        for file in Path(f"{model}_scores").rglob(forecasting.SCORES_FILE)
    ] == [scores]


def test_forecast_directions_outperforms_random_baseline(quotes, model):
    predictions_df, scores, _ = forecasting.forecast_directions(quotes, model)

    positive_probs, negative_probs = (
        values(predictions_df.where(col("went_up") == label), "probability_up")
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_probs, negative_probs)).mean() + 1) / 2
    assert scores["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert auc > 0.65


@pytest.mark.parametrize(("forecast", "column"), FORECASTS)
def test_predictions_are_independent_of_future_quotes_and_partitioning(
    quotes, model, forecast, column
):
    day = to_date("ingestion_timestamp")
    first_test_day = quotes.agg(F.max(day)).first()[0] - timedelta(
        days=forecasting.TEST_DAYS - 1
    )
    factor = when(day >= first_test_day, col("id") % 3 + 1).otherwise(1).cast("int")
    perturbed_df = quotes.withColumns(
        {
            name: (col(name) * factor).cast(dtype)
            for name, dtype in quotes.dtypes
            if dtype.startswith("decimal")
        }
    )

    def predict_first_test_day(history_df) -> list:
        predictions_df = forecast(history_df, model).predictions
        return sorted(
            values(
                predictions_df.where(col("day") == first_test_day), "asset_id", column
            )
        )

    assert (
        predict_first_test_day(quotes)
        == predict_first_test_day(perturbed_df.repartition(5))
        != []
    )


@pytest.mark.parametrize(("forecast", "column"), FORECASTS)
def test_outlook_matches_next_day_backtest_prediction(spark, model, forecast, column):
    closes = [quote("a", at(days=day), 100 + day * day % 7) for day in range(20)]

    outlook_df = forecast(
        make_quotes_df(spark, *closes[:-1]), model, test_days=3
    ).outlook
    backtest_df = forecast(
        make_quotes_df(spark, *closes), model, test_days=4
    ).predictions

    assert values(outlook_df, "day", column) == [
        max(values(backtest_df, "day", column))
    ]


def test_segments_are_compact_deterministic_and_saved(quotes, model):
    assets_pdf = segments.segment_assets(quotes, model).orderBy("asset_id").toPandas()
    repartitioned_pdf = (
        segments.segment_assets(quotes.repartition(5), model)
        .orderBy("asset_id")
        .toPandas()
    )

    features_pdf = assets_pdf[list(segments.FEATURES)]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    within_cluster_sse = (
        ((scaled_pdf - scaled_pdf.groupby(assets_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.6 * (scaled_pdf**2).to_numpy().sum()
    assert assets_pdf.equals(repartitioned_pdf)

    saved_model = json.loads(
        max(Path(model).glob(f"folder_version=*/{segments.MODEL_FILE}")).read_text()
    )
    assert np.allclose(
        saved_model["centres"], scaled_pdf.groupby(assets_pdf.segment).mean(), atol=1e-6
    )
    assert np.allclose(
        [scale["mean"] for scale in saved_model["scaling"].values()],
        features_pdf.mean(),
    )


def test_segmentation_handles_fewer_distinct_feature_vectors_than_clusters(
    spark, model
):
    shared_fields = {"market_cap_usd": 7, "ath_change_percentage": "-0.1"}
    changes = {"a": 9, "b": 1, "c": -9}
    rows = [
        quote(asset_id, at(), change_percent_24h=change, **shared_fields)
        for asset_id, change in changes.items()
    ]

    segments_df = segments.segment_assets(make_quotes_df(spark, *rows), model)

    assert sorted(values(segments_df, "asset_id", "segment")) == [
        ("a", 1),
        ("b", 0),
        ("c", 1),
    ]


@pytest.mark.parametrize(
    ("column", "factor"),
    [("price_usd", 1.5), ("market_cap_usd", 0.6), ("volume_24h_usd", 50)],
)
def test_corrupted_quotes_are_flagged_as_anomalies(quotes, model, column, factor):
    # Inject synthetic anomalies into about 1% of the quotes. The model is fitted without labels.
    is_corrupted = pmod(xxhash64("id"), lit(100)) == 0
    corrupted_df = quotes.withColumn(
        column, col(column) * when(is_corrupted, factor).otherwise(1.0)
    )

    complete_df = filter_asset_quotes(
        corrupted_df, "price_usd", "volume_24h_usd", "market_cap_usd"
    )
    scored_df = anomalies.score_quotes(
        complete_df, anomalies.fit_profiles(corrupted_df, model)
    )

    anomaly_rates = dict(
        values(scored_df.groupBy(is_corrupted).agg(avg(col("is_anomaly").cast("int"))))
    )
    assert anomaly_rates[True] > 0.9
    assert anomaly_rates[False] < 0.02
