"""Small cases whose results were worked out by hand, so that a query and its SQL cannot be wrong in the same way.

Log lines and response bodies are made up for these tests.
"""

import json
from datetime import date

import pytest
from pytest import approx

from tests.support.tables import at, message, quote, values, write_dataset
from tickvault.plans import (
    alerting,
    analytics,
    dashboard,
    ingestion,
    lake,
    operations,
    transport,
    warehouse,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables. Quotes get ids from 1, and the rows come sorted by their columns."""

    def rows_of(query, quotes=(), **tables) -> list:
        numbered = [{"id": number} | row for number, row in enumerate(quotes, 1)]
        result = query(
            spark, write_dataset(tmp_path / query.__name__, quotes=numbered, **tables)
        )
        return values(result.orderBy(result.columns))

    return rows_of


def day(number: int) -> date:
    return at(days=number).date()


def quote_with_market_cap(
    asset: str, time, cap: int, change: int | None = None, **others
) -> dict:
    return quote(asset, time, market_cap_usd=cap, change_percent_24h=change, **others)


def log(path: str, *lines: str) -> list[dict]:
    return [
        {"path": path, "line_no": number, "line": line}
        for number, line in enumerate(lines, 1)
    ]


def test_the_cube(run):
    cube = run(
        analytics.market_cube,
        [
            quote_with_market_cap("a", at(), 1, 2, rank=10),
            quote_with_market_cap("a", at(days=1), 1, -6, rank=11),
        ],
    )

    assert len(cube) == 14
    assert [row for row in cube if row[0] >= 5] == [
        (5, None, "a", None, 2, 1, -2.0, -6, 2),
        (6, None, None, "top10", 1, 1, 2.0, 2, 2),
        (6, None, None, "top100", 1, 1, -6.0, -6, -6),
        (7, None, None, None, 2, 1, -2.0, -6, 2),
    ]


def test_shares_and_breadth_of_a_snapshot(run):
    quotes = [
        quote_with_market_cap("a", at(), 99, 9),
        quote_with_market_cap("a", at(), 60, 0),
        quote_with_market_cap("b", at(), 20, -8),
        quote_with_market_cap("c", at(), 20),
    ]

    assert [row[1:] for row in run(analytics.dominance_share, quotes)] == [
        ("a", 60, 100, 60.0),
        ("b", 20, 100, 20.0),
        ("c", 20, 100, 20.0),
    ]
    assert run(analytics.market_breadth, quotes) == [(at(), 1, 1, 1, 100, -2.0)]


def test_daily_rankings(run):
    quotes = [
        quote_with_market_cap("a", at(), 9, 1),
        quote_with_market_cap("a", at(days=1), 5, 3),
        quote_with_market_cap("b", at(days=1), 6, -2),
    ]

    assert run(analytics.daily_top_ten, quotes) == [
        (day(0), 1, "a", 9, None),
        (day(1), 1, "b", 6, None),
        (day(1), 2, "a", 5, 1),
    ]
    assert [row[1:4] for row in run(analytics.daily_top_movers, quotes[1:])] == [
        ("gainer", 1, "a"),
        ("gainer", 2, "b"),
        ("loser", 1, "b"),
        ("loser", 2, "a"),
    ]


def test_risk_and_correlation_with_the_benchmark(run):
    changes = {"bitcoin": [1, 2, 3], "a": [4, 0, -4]}
    quotes = [
        quote_with_market_cap(
            asset, at(hours=hour), 1, change, rank=1, ath_change_percentage=-hour
        )
        for asset, series in changes.items()
        for hour, change in enumerate(series)
    ]

    assert run(analytics.volatility_risk, quotes) == [
        ("a", 3, approx(8 / 3), 4.0, -2),
        ("bitcoin", 3, 2.0, 1.0, -2),
    ]
    assert run(analytics.benchmark_correlation, quotes) == [("a", 3, approx(-1))]


def test_trends(run):
    quotes = [
        quote("a", at(), 100, volume_24h_usd=10),
        quote("a", at(days=3), 451, volume_24h_usd=21),
    ]

    assert run(analytics.price_volume_trend, quotes)[1] == (
        "a",
        day(3),
        451,
        21,
        approx(351),
        approx(110),
        10.0,
        True,
    )
    assert run(analytics.price_trend_ema, quotes)[1][3:] == approx(
        (154, 126, 154 / 126)
    )
    assert run(analytics.rolling_24h_metrics, quotes)[1] == (
        2,
        "a",
        451,
        451,
        100,
        approx(351),
    )


def test_drops_and_anomalies(run):
    quotes = [
        quote("a", at(minutes=40 * step), price)
        for step, price in enumerate([100, 90, 70, 100, 126, -1])
    ]

    assert run(analytics.hourly_drop_alert, quotes) == [
        ("a", at(minutes=80), 70, 90, approx(200 / 9))
    ]
    assert [row[2:] for row in run(analytics.price_anomalies, quotes)] == [
        (70, 100, "dip"),
        (126, 100, "spike"),
        (-1, 100, "negative"),
    ]


def test_a_flat_price_meets_the_newest_quote_of_ten_minutes(run):
    records = [
        {
            "doc_id": name,
            "id": "a",
            "priceusd": "210",
            "ingestion_timestamp": f"2025-02-01T00:{time}",
        }
        for name, time in [("early", "00:59"), ("in time", "11:00"), ("late", "11:01")]
    ]
    quotes = [
        quote("a", at(), 105),
        quote("a", at(minutes=1), 1),
        quote("a", at(minutes=1), 200),
    ]

    assert [
        row[4:]
        for row in run(analytics.cross_provider_spread, quotes, flat_records=records)
    ] == [
        (1, 105, 100.0),
        (3, 200, approx(5)),
        (None, None, None),
    ]


def test_an_assets_history(run):
    quotes = [
        quote_with_market_cap("a", at(), 1, -20, symbol="x", name="X", rank=4),
        quote_with_market_cap("a", at(minutes=15), 2, symbol="y", name="X"),
        quote_with_market_cap("a", at(days=1, minutes=15), 3, -11, symbol="x", name="X")
        | {"price_usd": None},
    ]

    assert run(ingestion.asset_gaps, quotes) == [
        ("a", at(minutes=15), at(days=1, minutes=15), 86_400, 2)
    ]
    assert [
        (row[1], row[2], row[5])
        for row in run(warehouse.asset_identity_history, quotes)
    ] == [
        (1, "x", at(minutes=15)),
        (2, "y", at(days=1, minutes=15)),
        (3, "x", None),
    ]
    assert run(dashboard.last_known_metrics, quotes) == [("a", 1, 3, -11, None, 4)]
    assert run(dashboard.latest_quote, quotes) == [
        ("a", 3, "x", None, -11, at(days=1, minutes=15), True, True)
    ]
    assert ("change_percent_24h", 3, 1, 0, 2) in run(warehouse.quality_report, quotes)


def test_the_lake(run):
    documents = [
        {
            "doc_id": "1",
            "source": "S",
            "fetched_at": at(hours=9),
            "data_points": 3,
            "raw_data": [{"id": "a"}, None],
        },
        {
            "doc_id": "2",
            "source": "S",
            "fetched_at": at(),
            "raw_data": [{"id": "a", "current_price": 2.5}],
        },
    ]
    quotes = [quote("a", at(), doc_id=name) for name in "1223"]

    assert run(lake.lake_record_counts, lake_documents=documents) == [
        ("S", day(0), 2, 3, 3, 1, 1)
    ]
    assert [row[:2] for row in run(lake.lake_preview, lake_documents=documents)] == [
        ("doc_id", "2"),
        ("fetched_at", "1"),
    ]
    assert run(lake.reconcile_lake_warehouse, quotes, lake_documents=documents) == [
        ("1", 2, 1, "partial"),
        ("2", 1, 2, "duplicated"),
        ("3", None, 1, "not_in_lake"),
    ]
    records = [
        {
            "doc_id": "f",
            "id": "a",
            "priceusd": "1,000",
            "ingestion_timestamp": "2025-02-01T00:00:00",
        }
    ]
    assert run(
        lake.unify_price_feeds, lake_documents=documents[1:], flat_records=records
    ) == [
        ("envelope", "2", 0, "S", "a", None, 2.5, None, at()),
        ("flat", "f", 0, None, "a", None, None, None, at()),
    ]


def test_task_logs(run):
    path = "dag_id=d/run_id=r/task_id=t/attempt=2.log"
    lines = log(
        path,
        "[2025-02-01T01:05:00.000+0100] {x.py:1} ERROR - refused",
        "  a Timeout in the trace",
        "[2025-02-01T00:20:00.000+0000] {x.py:2} INFO - task ended: FAILED",
    )
    quotes = [quote("a", at(minutes=minute)) for minute in (0, 11, 21, 40)]

    assert run(operations.stall_diagnosis, quotes, log_lines=lines * 2) == [
        (at(), at(minutes=11), 1, 1, at(minutes=5), "refused"),
        (at(minutes=21), at(minutes=40), 0, 0, None, None),
    ]
    assert run(operations.task_run_summary, log_lines=lines) == [
        (path, "d", "r", "t", 2, 3, at(minutes=5), at(minutes=20), 1, "FAILED")
    ]
    assert [row[1:5] for row in run(operations.search_logs, log_lines=lines)] == [
        (1, "d", "t", at(minutes=5)),
        (2, "d", "t", at(minutes=5)),
    ]


def test_an_outage_counts_in_the_hour_it_begins(run):
    ups = {0: 1, 30: 0, 60: 0, 70: 1, 80: 0, 90: 0}
    samples = [
        {"ts": at(minutes=minute), "job": "j", "instance": "i", "up": up}
        for minute, up in ups.items()
    ]

    assert [
        row[2:] for row in run(operations.service_availability, health_samples=samples)
    ] == [
        (at(), 2, 1, 0.5, 1),
        (at(hours=1), 4, 3, 0.25, 1),
    ]


def test_a_rule_gives_states_and_texts(run):
    rule = {
        "alertname": "A",
        "comparator": "lt",
        "threshold": 1.0,
        "every_seconds": 60,
        "hold_seconds": 120,
    }
    rule |= {"no_data_state": "Alerting", "error_state": "OK", "severity": "page"}
    rule |= {
        "summary": "{{ $labels.instance }}/{{ $labels.job }}/{{ $labels.zone }} is 100% down"
    }
    readings = [
        {
            "alertname": "A",
            "instance": "i",
            "eval_ts": at(minutes=minute),
            "value": value,
        }
        for minute, value in enumerate([0.0, None, 0.5, 1.0])
    ]
    posts = [
        {"post_id": n, "alertname": name, "instance": "{{ $labels.job }}$1"}
        for n, name in enumerate("Aa")
    ]

    states = run(alerting.alert_states, alert_rules=[rule], rule_evaluations=readings)
    assert [row[3:] for row in states] == [
        ("pending", at()),
        ("pending", at()),
        ("firing", at()),
        ("ok", None),
    ]
    assert run(alerting.annotate_alerts, alert_rules=[rule], alert_posts=posts) == [
        (0, "A", "page", "{{ $labels.job }}$1// is 100% down", None),
        (1, "a", None, None, None),
    ]


def test_the_topic(run):
    def poll(minute: int, price: int) -> str:
        prices = [{"id": "a", "current_price": price}]
        return json.dumps(
            {"fetched_at": f"2025-02-01 00:0{minute}:00", "raw_data": prices}
        )

    messages = [message(1, poll(3, 7)), message(2, poll(0, 5)), message(65, None)]

    assert run(transport.stream_upsert_latest_quotes, topic_messages=messages) == [
        ("a", at(minutes=3), 1, None, 7.0, None)
    ]
    windows = run(transport.stream_topic_throughput, topic_messages=messages)
    assert [row[2] for row in windows] == [2, *[3] * 9, 1]
    assert windows[0] == (0, at(days=1, minutes=-9), 2, 2 * len(poll(0, 5)), 2)
    assert run(transport.topic_offset_audit, topic_messages=messages) == [
        (0, 1, 65, 1, 62, 62)
    ]


def test_provider_responses(run):
    answers = [
        (200, '[{"ath": 1, "roi": null}, {"ath": "1"}]'),
        (200, "[{"),
        (429, "[]"),
        (None, None),
        (500, ""),
    ]
    listings = [
        {"response_id": number, "fetched_at": at(), "status_code": status, "body": body}
        for number, (status, body) in enumerate(answers)
    ]
    prices = [
        [at(minutes=minute).timestamp() * 1000, price]
        for minute, price in [(0, 1), (5, 2), (5, 3), (20, 4)]
    ]
    history = {
        "response_id": 1,
        "asset_id": "a",
        "status_code": 200,
        "body": json.dumps({"prices": prices}),
    }

    assert [
        (*row[:3], row[5])
        for row in run(ingestion.infer_listing_schema, listing_responses=listings)
    ] == [
        ("ath", "number", 1, True),
        ("ath", "string", 1, True),
        ("roi", "null", 1, False),
    ]
    assert run(ingestion.provider_call_health, listing_responses=listings) == [
        ("listing", at(), 5, 1, 1, 1, 1)
    ]
    quotes = [quote("a", at()), quote("a", at(minutes=16))]
    assert run(
        ingestion.repair_gaps_from_history, quotes, history_responses=[history]
    ) == [("a", at(minutes=5), 3.0, at(), at(minutes=16))]
