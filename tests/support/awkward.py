"""Generate a small random dataset with many ties, boundary values, nulls and malformed records.

All data is synthetic, including the corrupted payloads and log lines.
"""

import json
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support.tables import write_dataset
from tickvault.schemas import DECIMAL_FIELDS

END = datetime(2025, 3, 1, tzinfo=UTC)
ASSETS = ["bitcoin"] * 5 + [
    "ethereum",
    "solana",
    "Bitcoin",
    "usd coin",
    "",
    "é",
    "￮",
    "\U0001f680",
    None,
]
SYMBOLS = ["btc", "btc", "eth", "sol", "BTC", "btc ", "bit", "", None]

_JSON_NUMBERS = [
    0,
    1.005,
    -2.5,
    -10,
    -10.00005,
    -11,
    5e-9,
    1e-7,
    999999.99995,
    1.2e17,
    1e22,
    None,
]
_NON_NUMERIC_JSON_VALUES = [
    "",
    " ",
    " 1.5 ",
    "1e3",
    "7",
    "1,5",
    "NaN",
    True,
    [],
    {"usd": 1},
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    '{"error": "limit"}',
]


def write_edge_case_dataset(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    return write_dataset(
        output_dir,
        quotes=_shuffle_and_assign_ids(rng, "id", _generate_quotes(rng)),
        lake_documents=_generate_documents(rng),
        topic_messages=_shuffle_and_assign_ids(
            rng, "message_id", _generate_messages(rng)
        ),
        listing_responses=_shuffle_and_assign_ids(
            rng, "response_id", _generate_listings(rng)
        ),
        history_responses=_shuffle_and_assign_ids(
            rng, "response_id", _generate_histories(rng)
        ),
        flat_responses=_shuffle_and_assign_ids(
            rng, "response_id", _generate_flat_responses(rng)
        ),
        flat_records=_generate_flat_records(rng),
        health_samples=_with_duplicates(rng, _generate_health_samples(rng)),
        alert_rules=_generate_alert_rules(),
        rule_evaluations=_with_duplicates(rng, _generate_evaluations(rng)),
        alert_posts=_shuffle_and_assign_ids(rng, "post_id", _generate_alert_posts(rng)),
        log_lines=_with_duplicates(rng, _generate_log_lines(rng)),
    )


def _shuffle_and_assign_ids(
    rng: Random, id_column: str, rows: Iterator[dict]
) -> list[dict]:
    """Shuffle rows and assign increasing, non-contiguous IDs starting from a negative value."""
    shuffled = sorted(rows, key=lambda _: rng.random())
    return [row | {id_column: 3 * index - 20} for index, row in enumerate(shuffled)]


def _with_duplicates(rng: Random, rows: Iterator[dict]) -> list[dict]:
    return sorted(
        (row for row in rows for _ in range(rng.choice([1, 1, 1, 3]))),
        key=lambda _: rng.random(),
    )


def _random_boundary_time(rng: Random, lookback_hours: int = 50) -> datetime:
    """Return a timestamp on or near a five-minute boundary in the lookback window ending at END."""
    jitter_micros = rng.choice([0, 0, 0, 0, 1, -1, 30_000_000, 60_000_000])
    return END - timedelta(
        minutes=5 * rng.randrange(lookback_hours * 12), microseconds=jitter_micros
    )


def _generate_quotes(rng: Random) -> Iterator[dict]:
    retention_cutoff = datetime(2024, 3, 3, 6, tzinfo=UTC)
    timestamps = [_random_boundary_time(rng, rng.choice([3, 50])) for _ in range(900)]
    timestamps += [END + timedelta(seconds=rng.choice([1, 60]))] * 25
    timestamps += [
        retention_cutoff + timedelta(microseconds=offset) for offset in (-1, 0, 1)
    ]
    for timestamp in timestamps:
        yield {
            "asset_id": rng.choice(ASSETS),
            "symbol": rng.choice(SYMBOLS),
            "name": rng.choice(["Coin", "Coin", "Coin", "coin", None]),
            "price_usd": rng.choice(
                [100, 100, 90, "89.99999999", 125, "125.00000001", 75, 50, 0, -1, None]
            ),
            "market_cap_usd": rng.choice([500, 500, 700, "1e21", 0, 0, -5, None]),
            "volume_24h_usd": rng.choice([10, 20, 21, 0, 0, None]),
            "change_percent_24h": rng.choice(
                [-10, "-10.0001", -30, -12, 0, 4, 4, None]
            ),
            "high_24h": rng.choice([1, 2, None]),
            "low_24h": rng.choice([1, 2, None]),
            "ath_change_percentage": rng.choice([-50, -5, None]),
            "circulating_supply": rng.choice([5, 9, 0, None]),
            "total_supply": rng.choice([5, 0, None]),
            "rank": rng.choice([0, 1, 1, 10, 11, 100, 101, None]),
            "ingestion_timestamp": timestamp,
            "doc_id": rng.choice([_doc_id(rng.randrange(150)), "", None]),
        }
    for asset in [*ASSETS[:-1], "never-listed"]:
        placeholder = {
            "asset_id": asset,
            "symbol": asset[:3],
            "name": rng.choice(["Coin", None]),
            "price_usd": 100,
        }
        yield placeholder | {
            "market_cap_usd": 0,
            "volume_24h_usd": 0,
            "ingestion_timestamp": _random_boundary_time(rng),
        }
    for day, price in enumerate(
        ["0.00000001", "9999999999999999.99999999", "0.00000001"]
    ):
        extremes = {
            "price_usd": price,
            "market_cap_usd": "9" * 22,
            "volume_24h_usd": "9" * 22,
            "rank": 1,
        }
        yield _make_closing_quote("extreme", 40 + day, 1) | extremes | {
            "change_percent_24h": "-999999.9999"
        }
    yield from _generate_daily_random_walks(rng)


def _generate_daily_random_walks(rng: Random) -> Iterator[dict]:
    """Yield daily closes for assets with varying loadings on two factors, a pegged asset and one that depegs once."""
    factors = [(rng.gauss(0, 0.05), rng.gauss(0, 0.05)) for _ in range(45)]
    for loading in range(8):
        price = 100.0
        for day, (factor_a, factor_b) in enumerate(factors):
            price *= (
                1
                + factor_a * loading / 7
                + factor_b * (1 - loading / 7)
                + rng.gauss(0, 0.02)
            )
            if day and rng.random() > 0.1:
                yield _make_closing_quote(f"walk-{loading}", day, round(price, 6))
    for day in range(len(factors)):
        yield _make_closing_quote("peg", day, 1)
        yield _make_closing_quote("slipped-peg", day, 1 if day else 2)


def _make_closing_quote(asset: str, day: int, price: float) -> dict:
    return {
        "asset_id": asset,
        "symbol": "w",
        "name": str(day // 20),
        "price_usd": price,
        "market_cap_usd": round(price * 7, 2),
        "volume_24h_usd": 10 + day % 9 * day % 31,
        "ingestion_timestamp": END + timedelta(days=day - 46),
    }


def _doc_id(index: int) -> str:
    return f"{0x67B91380 + index - 40:08x}{0:016x}"


def _random_text_fields(rng: Random) -> dict:
    return {
        "id": rng.choice([*ASSETS, "x" * 100, "x" * 101]),
        "symbol": rng.choice([*SYMBOLS, *SYMBOLS, "\U0001f680" * 20, "s" * 21]),
        "name": rng.choice(["Coin", 'A "quoted" \\ name\n', None]),
    }


def _generate_documents(rng: Random) -> Iterator[dict]:
    def make_element() -> dict | None:
        doubles = [*_JSON_NUMBERS, float("nan"), float("-inf")]
        numeric_fields = {
            field.wire: rng.choice(doubles) for field in rng.sample(DECIMAL_FIELDS, 2)
        }
        return rng.choice(
            [
                _random_text_fields(rng)
                | numeric_fields
                | {"market_cap_rank": rng.choice([1, None])}
            ]
            * 9
            + [None]
        )

    cutoff = datetime(2025, 2, 1, 6, tzinfo=UTC)
    for index in rng.sample(range(120), 100):
        yield {
            "doc_id": _doc_id(index),
            "source": rng.choice(["CoinGecko", "Manual-Backfill", "TEST", ""]),
            "fetched_at": rng.choice(
                [_random_boundary_time(rng, 3)] * 9
                + [cutoff - timedelta(microseconds=index % 2)]
            ),
            "data_points": rng.choice([None, 0, 3]),
            "raw_data": (
                None
                if rng.random() < 0.1
                else [make_element() for _ in range(rng.randrange(7))]
            ),
        }


def _random_json_quotes(rng: Random) -> list:
    def make_element() -> object:
        field_names = [
            "current_price",
            "market_cap",
            "price_change_percentage_24h",
            rng.choice(DECIMAL_FIELDS).wire,
        ]
        numeric_fields = {
            name: rng.choice(_JSON_NUMBERS * 6 + _NON_NUMERIC_JSON_VALUES)
            for name in field_names
        }
        rank = rng.choice(
            [1, 1, 2, 1.7, -1.7, 3.0, 2**31, 2**31 - 0.5, "4", " -4 ", "4.0", "", None]
        )
        quote = (
            _random_text_fields(rng)
            | numeric_fields
            | {"market_cap_rank": rank, rng.choice(["ID", "a.b", "roi"]): {"id": 1}}
        )
        return rng.choice([quote] * 20 + [None, 5, "text", [], {}])

    return [make_element() for _ in range(rng.randrange(9))]


def _random_body(rng: Random, payload: object) -> str | None:
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    malformed = [
        text[:-1],
        text + "x",
        text + text,
        f"{text},{text}",
        rng.choice(_MALFORMED_BODIES),
    ]
    return rng.choice([text] * 20 + [f" {text}\n"] + malformed)


def _random_response(rng: Random, payload: object) -> dict:
    return {
        "status_code": rng.choice([200] * 8 + [503, None]),
        "body": _random_body(rng, payload),
    }


def _random_timestamp_string(
    rng: Random, timestamp: datetime, separator: str
) -> str | None:
    text = timestamp.replace(tzinfo=None).isoformat(separator)
    unparseable = [
        None,
        "",
        "soon",
        text[:10],
        text + "Z",
        "2025-02-30" + text[10:],
        text[:11] + "24:00:00",
    ]
    return rng.choice([text] * 30 + [f" {text} ", text[:19] + ".5"] + unparseable)


def _generate_messages(rng: Random) -> Iterator[dict]:
    for offset in range(200):
        envelope = {
            "_id": rng.choice([_doc_id(rng.randrange(90))] * 9 + [None]),
            "source": rng.choice(["CoinGecko", "CoinGecko", "TEST", None]),
            "fetched_at": _random_timestamp_string(
                rng, _random_boundary_time(rng, 5), " "
            ),
            "data_points": rng.choice([3, 3, 2**31, 1.5, "many", None]),
            "raw_data": rng.choice([_random_json_quotes(rng)] * 12 + [None, {}, "[]"]),
        }
        body = _random_body(
            rng, {key: value for key, value in envelope.items() if rng.random() > 0.03}
        )
        value = None if body is None else body.encode()
        yield {
            "topic_partition": rng.randrange(3),
            "topic_offset": offset,
            "published_at": _random_boundary_time(rng, 2),
            "value": rng.choice([value] * 40 + [b'{"source": "\xff"}']),
        }


def _generate_listings(rng: Random) -> Iterator[dict]:
    for _ in range(60):
        request_fields = {
            "fetched_at": END + timedelta(minutes=rng.randrange(6)),
            "page": 1,
        }
        yield _random_response(rng, _random_json_quotes(rng)) | request_fields


def _generate_histories(rng: Random) -> Iterator[dict]:
    def make_price_point() -> list | None:
        timestamp = _random_boundary_time(rng, 25) + timedelta(
            hours=rng.choice([0, 24, 55])
        )
        millis = int(timestamp.timestamp()) * 1000 + rng.choice([0, 0, 1])
        incomplete = [[millis, None], [None, 1], [millis], None]
        return rng.choice([[millis, rng.choice([1.5, 2, 3e-7])]] * 9 + incomplete)

    for _ in range(40):
        payload = rng.choice(
            [{"prices": [make_price_point() for _ in range(60)]}] * 9
            + [{"prices": None}]
        )
        request_fields = {
            "asset_id": rng.choice(ASSETS[:-1]),
            "days_asked": 1,
            "requested_at": END,
        }
        yield _random_response(rng, payload) | request_fields


def _generate_flat_responses(rng: Random) -> Iterator[dict]:
    for _ in range(40):
        asset = _random_text_fields(rng) | {
            rng.choice(["priceUsd", "priceusd"]): rng.choice(["1.5", "n/a", None])
        }
        data = rng.choice([[asset, None, asset, 5, {}]] * 6 + [None, {}, []])
        yield _random_response(rng, {"data": data}) | {
            "fetched_at": _random_boundary_time(rng)
        }


def _generate_flat_records(rng: Random) -> Iterator[dict]:
    unparseable = ["", "1,000", "NaN", "Infinity", "1d", "0x1p3", None]
    for index in range(400):
        price = rng.choice(
            ["100"] * 9 + [" 90.5 ", "+1e2", ".5", "5.", "0", "-3"] + unparseable
        )
        timestamp = _random_timestamp_string(
            rng, _random_boundary_time(rng, rng.choice([3, 50])), "T"
        )
        yield _random_text_fields(rng) | {
            "doc_id": _doc_id(index),
            "priceusd": price,
            "ingestion_timestamp": timestamp,
        }


def _generate_state_runs(
    rng: Random, states: list
) -> Iterator[tuple[datetime, object]]:
    """Yield (timestamp, state) every 15 seconds for about four hours, in runs from one step to over an hour long."""
    timestamp = END - timedelta(hours=4)
    while timestamp < END + timedelta(minutes=10):
        state = rng.choice(states)
        for _ in range(rng.choice([1, 1, 2, 4, 5, 20, 21, 22] * 3 + [300])):
            timestamp += timedelta(seconds=15)
            yield timestamp + timedelta(
                microseconds=rng.choice([0] * 8 + [1, -1])
            ), state


def _generate_health_samples(rng: Random) -> Iterator[dict]:
    for job, instance in [
        ("worker", "a"),
        ("worker", "b"),
        ("Worker", "a"),
        (rng.choice(["airflow", ""]), ""),
    ]:
        for timestamp, up in _generate_state_runs(rng, [0, 1, None]):
            if up is not None:
                yield {"ts": timestamp, "job": job, "instance": instance, "up": up}


def _generate_alert_rules() -> Iterator[dict]:
    columns = (
        "alertname",
        "comparator",
        "threshold",
        "every_seconds",
        "hold_seconds",
        "no_data_state",
        "error_state",
    )
    common_fields = {
        "severity": "critical",
        "summary": "{{ $labels.job }}{{ $labels.instance }} $1 \\ {{ $labels.zone }} {{$labels.job}}",
    }
    for rule, description in [
        (
            ("Low", "lt", 1.0, 15, 60, "Alerting", "OK"),
            "{{ $labels.{{ $labels.zone }}job }}",
        ),
        (("Zero", "eq", 0.0, 45, 0, "OK", "Alerting"), ""),
        (("Other", "gt", 0.0, 0, 300, "Alerting", "Alerting"), None),
    ]:
        yield dict(zip(columns, rule, strict=True)) | common_fields | {
            "description": description
        }


def _generate_evaluations(rng: Random) -> Iterator[dict]:
    results = [
        (0.0, None),
        (0.5, None),
        (1.0, None),
        (None, None),
        (float("nan"), None),
        (0.0, ""),
        (None, "down"),
    ]
    for alertname, instance in [
        ("Low", "a"),
        ("Low", "b"),
        ("Zero", "a"),
        ("Other", ""),
        ("low", "a"),
    ]:
        for timestamp, result in _generate_state_runs(rng, [*results, None]):
            if result:
                value, error = result
                yield {
                    "alertname": alertname,
                    "instance": instance,
                    "eval_ts": timestamp,
                    "value": value,
                    "error": error,
                }


def _generate_alert_posts(rng: Random) -> Iterator[dict]:
    for _ in range(400):
        received_at = END - timedelta(
            hours=3 * rng.randrange(12), seconds=5 * rng.randrange(-8, 8)
        )
        duration = rng.choice([None, -5, 0, 0, 5, 5, 10, 10, 15, 20, 3600, 3610, 9000])
        yield {
            "alertname": rng.choice(["Low", "Zero", "Other", "Unknown"]),
            "job": rng.choice(["{{ $labels.instance }}", None]),
            "instance": rng.choice(["$1 \\", None]),
            "received_at": received_at,
            "starts_at": received_at,
            "ends_at": (
                None if duration is None else received_at + timedelta(seconds=duration)
            ),
        }


def _generate_log_lines(rng: Random) -> Iterator[dict]:
    path_template = "dag_id=d/run_id=r/task_id=t/attempt={}"
    suffixes = ["1.log", "007.log", "1.log.1", "1.LOG", "1234567890.log", "2.log\n"]
    other_paths = [
        "x/dag_id=/dag_id=b/my_task_id=c/task_id=e.log",
        "scheduler/today.log",
    ]
    messages = [
        "task ended: SUCCESS",
        "task ended: FAILED",
        "task ended: FAILED ",
        "a TimeOut",
        "",
        "two\nlines",
    ]
    for path in [path_template.format(suffix) for suffix in suffixes] + other_paths:
        for line_no in rng.sample(range(99_950, 100_050), 60):
            timestamp = _random_boundary_time(rng).strftime(
                "%Y-%m-%dT%H:%M:%S.000"
            ) + rng.choice(["+0000", "+0530", "-0100"])
            entry = f"[{timestamp}] {{task.py:1}} {rng.choice(['ERROR', 'ERROR', 'INFO'])} - {rng.choice(messages)}"
            unstructured = [
                " " + entry,
                entry.replace("-02-2", "-02-3"),
                entry.lower(),
                "",
                "  raise ValueError",
            ]
            yield {
                "path": path,
                "line_no": line_no,
                "line": rng.choice([entry] * 6 + unstructured),
            }
