"""Tests for analytics operators. Results must not depend on how the work is partitioned."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support.comparison import assert_matches_sql
from tests.support.tables import at, quote, make_quotes_df, values
from tickvault.operators import correlations, intraday, trends
from tickvault.plans import analytics_sql
from tickvault.sources.datasets import read_table


def make_daily_quotes_df(spark, *closes: object):
    return make_quotes_df(
        spark, *(quote("a", at(days=day), close) for day, close in enumerate(closes))
    )


def test_correlations_match_sql_with_small_block_size(spark, data_dir):
    result_df = correlations.compute_return_correlations(
        read_table(spark, data_dir, "quotes"), block_size=2
    )

    assert_matches_sql(result_df, analytics_sql.RETURN_CORRELATIONS, data_dir)


def test_clusters_match_sql_when_edges_span_blocks(spark, data_dir):
    result_df = correlations.find_correlation_clusters(
        read_table(spark, data_dir, "quotes"), block_size=3
    )

    assert_matches_sql(result_df, analytics_sql.CORRELATION_CLUSTERS, data_dir)


@pytest.mark.parametrize("minutes", [5, 24 * 60])
def test_rolling_metrics_match_sql_with_custom_slice_length(
    spark, awkward_data, minutes
):
    quotes_df = read_table(spark, awkward_data, "quotes")

    result_df = intraday.compute_rolling_metrics(
        quotes_df, slice_length=timedelta(minutes=minutes)
    )

    assert_matches_sql(result_df, analytics_sql.ROLLING_24H_METRICS, awkward_data)


@pytest.mark.parametrize("limit", [0, 2])
def test_rolling_metrics_match_sql_with_oversized_slices(
    spark, awkward_data, monkeypatch, limit
):
    monkeypatch.setattr(intraday, "_MAX_SLICE_QUOTES", limit)

    result_df = intraday.compute_rolling_metrics(
        read_table(spark, awkward_data, "quotes")
    )

    assert_matches_sql(result_df, analytics_sql.ROLLING_24H_METRICS, awkward_data)


@pytest.mark.parametrize("crowded", [False, True])
def test_rolling_metrics_handle_duplicates_null_timestamps_and_null_ids(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(intraday, "_MAX_SLICE_QUOTES", 1)
    same_ts_quotes = [
        quote("a", at(), 9, id=1),
        *[quote("a", at(), 5, id=2)] * 2,
        quote("a", at(), 3, id=None),
    ]
    later_quotes = [
        quote("a", at(minutes=10), 4, id=None),
        quote("a", at(minutes=30), 6, id=3),
        quote("a", at(days=1), 7, id=4),
        quote("a", at(days=1, minutes=20), 8, id=5),
    ]
    null_ts_quotes = [quote("a", None, 100, id=6), quote("a", None, 50, id=7)]
    invalid_quotes = [
        quote(None, at(), id=8),
        quote("a", at(), None, id=9),
        quote("a", at(), 0, id=10),
    ]

    result_df = intraday.compute_rolling_metrics(
        make_quotes_df(
            spark, *same_ts_quotes, *later_quotes, *null_ts_quotes, *invalid_quotes
        )
    )

    assert values(result_df.orderBy("id"), "id", "high", "low", "base_price") == [
        *((quote_id, 9, 3, None) for quote_id in (None, None, 1, 2, 2, 3)),
        (4, 9, 3, 5),
        (5, 8, 6, 5),
        (6, 100, 50, 50),
        (7, 100, 50, 50),
    ]


def test_price_drops_use_custom_threshold_and_window(spark):
    drops_df = intraday.detect_price_drops(
        make_daily_quotes_df(spark, 200, 195, "194.99", 191),
        Decimal("2.5"),
        timedelta(days=2),
    )

    assert values(drops_df, "ingestion_timestamp", "peak_price") == [(at(days=2), 200)]


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    result_df = trends.compute_max_drawdown(
        make_daily_quotes_df(spark, "0.3", "0.3", "0.1", "0.3", "2.1", "0.7")
    )

    assert values(result_df, "peak_day", "trough_day", "recovered_day") == [
        tuple(at(days=d).date() for d in (0, 2, 3))
    ]


def test_pegged_asset_has_no_trend(spark):
    assert set(
        values(
            trends.compute_ema_trend(make_daily_quotes_df(spark, *["0.1"] * 40)),
            "trend_ratio",
        )
    ) == {1.0}
