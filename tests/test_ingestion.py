"""Tests for API response ingestion and backfills. All response bodies are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from tests.support.stops import (
    INJECTED_FAILURE_MESSAGE,
    run_with_failure_after_each_write,
    stopping,
)
from tests.support.tables import (
    at,
    make_df,
    quote,
    make_quotes_df,
    values,
    write_dataset,
)
from tickvault.jobs import backfill, collections, dashboard, ingest, recovery
from tickvault.operators.backfill import plan_backfill
from tickvault.operators.responses import rank_assets_per_poll
from tickvault.sources.datasets import read_rows, stream_rows
from tickvault.sources.lake import import_documents
from tickvault.sources.tables import Table, get_companion_location
from tickvault.sources.warehouse import open_quote_table


def make_responses_df(
    spark, *responses: tuple[int | None, str | None], name: str = "listing_responses"
):
    rows = [
        {
            "response_id": response_id,
            "fetched_at": at(),
            "status_code": status,
            "body": body,
        }
        for response_id, (status, body) in enumerate(responses, 1)
    ]
    return make_df(spark, name, rows)


def make_single_poll_stream(spark, tmp_path):
    """Return a streaming DataFrame containing one empty listing response."""
    poll = {"response_id": 1, "fetched_at": at(), "status_code": 200, "body": "[]"}
    return stream_rows(
        spark,
        f"{write_dataset(tmp_path, listing_responses=[poll])}/listing_responses.parquet",
    )


def make_histories_df(spark, **timestamps_by_asset: list[datetime] | None):
    """Build one response per asset, requested on day 3, with a price per timestamp; ``None`` simulates a failure."""
    rows = [
        {
            "response_id": response_id,
            "asset_id": asset_id,
            "requested_at": at(days=3),
            "status_code": 429 if timestamps is None else 200,
            "body": json.dumps(
                {"prices": [[ts.timestamp() * 1000, 1] for ts in timestamps or []]}
            ),
        }
        for response_id, (asset_id, timestamps) in enumerate(
            timestamps_by_asset.items()
        )
    ]
    return make_df(spark, "history_responses", rows)


def test_ingest_listings_preserves_unknown_fields_and_quarantines_failures(spark, lake):
    body = '[{"id": "a", "roi": {"times": 1.10}, "market_cap": "5"}, null]'

    report = ingest.ingest_listings(
        make_responses_df(
            spark, (200, body), (503, body), (None, None), (200, body[:-1])
        ),
        lake,
    )

    assert report == ingest.IngestReport(inserted=1, failed=2, malformed=1)
    assert values(read_rows(spark, lake), "data_points", "raw_json") == [(2, body)]
    assert sorted(
        values(
            read_rows(spark, get_companion_location(lake, "rejected")),
            "response_id",
            "reason",
            "body",
        )
    ) == [
        (2, "failed", body),
        (3, "failed", None),
        (4, "malformed", body[:-1]),
    ]


def test_flat_records_preserve_unknown_fields_and_are_appended_on_every_run(
    spark, lake, table
):
    asset = {"id": "a", "priceUsd": " 1e1 ", "explorer": "x"}
    responses = [
        (200, json.dumps({"data": [asset] * 6})),
        (200, '{"data": null}'),
        (500, None),
    ]

    ingest_report = ingest.ingest_flat_feed(
        make_responses_df(spark, *responses, name="flat_responses"), lake
    )
    etl_reports = [ingest.flat_etl(read_rows(spark, lake), table) for _ in range(2)]

    assert ingest_report == ingest.IngestReport(inserted=6, failed=1, malformed=1)
    assert [
        json.loads(text) for text in values(read_rows(spark, lake), "raw_json")
    ] == [asset] * 6
    assert [(report.records, len(report.preview)) for report in etl_reports] == [
        (6, 5)
    ] * 2
    assert values(read_rows(spark, table)) == [("a", None, None, 10.0, at())] * 12


@pytest.mark.parametrize(
    ("gap", "days"),
    [
        (timedelta(minutes=15), []),
        (timedelta(minutes=15, microseconds=1), [1]),
        (timedelta(hours=24, microseconds=-1), [1]),
        (timedelta(hours=24), [2]),
        (timedelta(days=45), [30]),
    ],
)
def test_days_to_fetch_is_based_on_full_24_hour_periods(spark, gap, days):
    quotes_df = make_quotes_df(spark, quote("a", at(hours=23, minutes=55)))

    assert (
        values(
            plan_backfill(quotes_df, at(hours=23, minutes=55) + gap, ["b"]),
            "days_to_fetch",
        )
        == days
    )


def test_auto_backfill_loads_selected_assets_after_high_water_mark(spark, lake):
    quotes_df = make_quotes_df(spark, quote("other", at()))
    timestamps = [at(), at(milliseconds=1), at(hours=1), at(hours=1, milliseconds=1)]
    histories_df = make_histories_df(spark, bitcoin=timestamps, other=timestamps)

    assert backfill.auto_backfill(quotes_df, histories_df, lake, at(minutes=15)) == 0
    assert not Table(spark, lake).exists

    assert backfill.auto_backfill(quotes_df, histories_df, lake, at(hours=1)) == 2
    envelopes_df = read_rows(spark, lake).orderBy("doc_id")
    assert values(
        envelopes_df,
        "fetched_at",
        "data_points",
        "raw_data.symbol",
        "raw_data.ingestion_timestamp",
    ) == [(ts, None, ["bit"], [ts]) for ts in timestamps[1:3]]


@pytest.mark.parametrize(("days", "injected"), [("2", 2), ("two", 1), (0, 1)])
def test_manual_backfill_reports_per_asset(spark, lake, days, injected):
    timestamps = [at(days=day) for day in range(3)]

    report_df = backfill.manual_backfill(
        make_histories_df(spark, a=timestamps, b=None, c=timestamps), lake, days, "a,b"
    )

    assert sorted(values(report_df)) == [("a", injected, 0), ("b", 0, 1)]
    assert read_rows(spark, lake).count() == injected


def test_ingestion_cycle_backfills_first_with_new_ids_and_is_idempotent(
    spark, tmp_path, lake, progress
):
    existing_document = {"doc_id": "f0" * 12, "source": "TEST", "fetched_at": at()}
    import_documents(make_df(spark, "lake_documents", [existing_document]), lake)
    quotes_df = make_quotes_df(spark, quote("a", at()))
    histories_df = make_histories_df(spark, bitcoin=[at(hours=1)])
    listings_df = make_single_poll_stream(spark, tmp_path)

    reports = [
        ingest.ingestion_cycle(
            quotes_df, histories_df, listings_df, lake, progress, at(days=1)
        )
        for _ in range(2)
    ]

    assert reports == [
        ingest.CycleReport(inserted, None, ingest.IngestReport(inserted))
        for inserted in (1, 0)
    ]
    assert values(read_rows(spark, lake).orderBy("doc_id"), "source") == [
        "TEST",
        "CoinGecko-Backfill",
        "CoinGecko",
    ]


def test_backfill_failure_does_not_block_live_ingestion(
    spark, tmp_path, lake, progress
):
    quotes_df = make_quotes_df(spark, quote("a", at()))
    invalid_histories_df = make_histories_df(spark).drop("body")

    report = ingest.ingestion_cycle(
        quotes_df,
        invalid_histories_df,
        make_single_poll_stream(spark, tmp_path),
        lake,
        progress,
        at(days=1),
    )

    assert "body" in report.backfill_error
    assert values(read_rows(spark, lake), "source") == ["CoinGecko"]


def test_poll_ranking_continues_across_pages(spark):
    body = json.dumps(
        [
            {"id": asset_id, "market_cap": market_cap}
            for market_cap, asset_id in enumerate("abcde")
        ]
    )

    second_page_df = rank_assets_per_poll(
        make_responses_df(spark, (200, body)), count=2, page=2
    )

    assert sorted(values(second_page_df, "position", "asset_id")) == [
        (3, "c"),
        (4, "b"),
    ]


def test_follow_collection_copies_exactly_once_when_source_grows_between_restarts(
    spark, lake, table, progress
):
    elements = [{"id": "a", "current_price": 1.0}, {"symbol": "s" * 21}]
    documents = [
        {"doc_id": doc_id, "fetched_at": at(days=-age), "raw_data": elements}
        for age, doc_id in enumerate("abc")
    ]
    collection_sizes = count(1)

    def sync_collection() -> int:
        collection_df = make_df(
            spark, "lake_documents", documents[: next(collection_sizes)]
        )
        return collections.follow_collection(collection_df, lake, progress, table)

    run_with_failure_after_each_write(sync_collection)

    assert sync_collection() == 0
    for location in (lake, table, get_companion_location(table, "lake_quarantine")):
        assert sorted(values(read_rows(spark, location), "doc_id")) == ["a", "b", "c"]
    assert len(set(values(read_rows(spark, table), "id"))) == 3


def test_flat_feed_is_appended_to_shared_quote_table(spark, tmp_path, table):
    collection_location = f"{tmp_path}/collection"
    open_quote_table(spark, table).append(
        make_quotes_df(spark, quote("old", at(), id=7))
    )
    assets = [
        {"id": "a", "priceUsd": "1.000000005", "site": "x"},
        {"priceUsd": "1e16"},
        {"id": "c", "priceUsd": "?"},
    ]
    responses_df = make_responses_df(
        spark, (200, json.dumps({"data": assets})), (500, None), name="flat_responses"
    )

    assert collections.load_flat_feed(responses_df, collection_location, table) == (
        3,
        2,
        1,
    )

    stored_quotes = values(
        read_rows(spark, table).orderBy("id"),
        "asset_id",
        "price_usd",
        "ingestion_timestamp",
        "rank",
    )
    assert stored_quotes == [
        ("old", 1, at(), None),
        ("a", Decimal("1.00000001"), at(), None),
        ("c", None, at(), None),
    ]
    stored_documents = [
        json.loads(text)
        for text in values(
            read_rows(spark, collection_location).orderBy("doc_id"), "document"
        )
    ]
    assert stored_documents == [
        asset | {"ingestion_timestamp": "2025-02-01T00:00:00"} for asset in assets
    ]
    assert values(
        read_rows(spark, get_companion_location(table, "flat_quarantine")), "reason"
    ) == ["overflow"]
    assert values(
        read_rows(spark, get_companion_location(collection_location, "rejected")),
        "reason",
    ) == ["failed"]


def test_recovery_resumes_from_any_stage_and_clears_stall(spark, tmp_path):
    paths = recovery.PlatformPaths(
        *(f"{tmp_path}/{name}" for name in recovery.PlatformPaths._fields)
    )
    open_quote_table(spark, paths.table).append(
        make_quotes_df(spark, quote("bitcoin", at(), symbol="btc"))
    )
    histories_df = make_histories_df(
        spark, bitcoin=[at(hours=1), at(hours=2), at(hours=3)]
    )

    for _ in range(4):
        with stopping(after_versions=2, just_before_next=False), pytest.raises(
            Exception, match=INJECTED_FAILURE_MESSAGE
        ):
            recovery.recover(histories_df, paths, at(hours=2))
    report = recovery.recover(histories_df, paths, at(hours=3), start=at(minutes=1))

    assert report == recovery.RecoveryReport(
        stalled_before=True, backfilled=1, stalled_after=False
    )
    panel_df = dashboard.read_panel(spark, paths.dashboard, "history")
    assert sorted(values(panel_df, "time", "metric")) == [
        (at(hours=hour), "bit") for hour in (1, 2, 3)
    ]
    assert read_rows(spark, paths.lake).count() == 3
