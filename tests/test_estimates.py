"""Tests that compare approximate queries with exact results."""

import math

from tests.support.comparison import run_sql
from tests.support.tables import values
from tickvault.operators import market
from tickvault.plans import analytics, analytics_sql, transport, transport_sql


def within_one_percent_of_rank(estimate, sorted_values: list, quantile: float) -> bool:
    min_rank = max(math.floor((quantile - 0.01) * len(sorted_values)), 1)
    return (
        estimate
        in sorted_values[
            min_rank - 1 : math.ceil((quantile + 0.01) * len(sorted_values))
        ]
    )


def test_approx_change_quantiles_are_within_tolerance(spark, data_dir):
    exact_changes = {
        row["asset_id"]: row["changes"]
        for row in run_sql(analytics_sql.SORTED_CHANGES, data_dir).to_pylist()
    }
    estimates = values(analytics.approx_change_quantiles(spark, data_dir))

    assert sorted(asset_id for asset_id, *_ in estimates) == sorted(exact_changes)
    for asset_id, observation_count, *quantiles in estimates:
        assert observation_count == len(exact_changes[asset_id])
        for estimate, quantile in zip(quantiles, [0.05, 0.5, 0.95], strict=True):
            assert within_one_percent_of_rank(
                estimate, exact_changes[asset_id], quantile
            )


def test_approx_ingestion_latency_is_within_tolerance(spark, data_dir):
    rows = run_sql(transport_sql.INGESTION_DELAYS, data_dir).to_pylist()
    exact_delays = {(row["source"], row["hour_start"]): row["delays"] for row in rows}
    estimates = values(transport.approx_ingestion_latency(spark, data_dir))

    assert sorted(row[:2] for row in estimates) == sorted(exact_delays)
    for source, hour, message_count, max_delay, median_delay, p95_delay in estimates:
        delays = exact_delays[source, hour]
        assert (message_count, max_delay) == (len(delays), delays[-1])
        assert within_one_percent_of_rank(median_delay, delays, 0.5)
        assert within_one_percent_of_rank(p95_delay, delays, 0.95)


def test_approx_daily_distincts_are_within_tolerance(spark, data_dir):
    exact_counts = (
        run_sql(analytics_sql.EXACT_DAILY_DISTINCTS, data_dir)
        .sort_by("day")
        .to_pylist()
    )
    estimates = (
        analytics.approx_daily_distincts(spark, data_dir).orderBy("day").collect()
    )

    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert (estimate.day, estimate.quotes) == (expected["day"], expected["quotes"])
        for column in ("assets", "documents", "assets_7d", "documents_7d"):
            assert abs(estimate[column] - expected[column]) <= max(
                2, 0.05 * expected[column]
            )


def test_approx_daily_distincts_are_within_tolerance_at_high_cardinality(spark):
    quotes_df = spark.range(600_000).selectExpr(
        "timestamp_seconds(id div 200000 * 86400) AS ingestion_timestamp",
        "string(id % 50000) AS asset_id",
        "string(id) AS doc_id",
    )
    last_day_row = values(
        market.estimate_daily_distinct_counts(quotes_df).orderBy("day")
    )[-1]

    for estimate, expected in zip(
        last_day_row[2:], [50_000, 200_000, 50_000, 600_000], strict=True
    ):
        assert math.isclose(estimate, expected, rel_tol=0.03)
