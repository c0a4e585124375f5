"""Tests for quote encoding, decoding and type conversion. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pyarrow.parquet as pq

from tests.support.tables import at, make_df, message, values
from tickvault.operators.conversion import quotes_from_json, quotes_from_lake
from tickvault.operators.messages import decode_messages, message_headers
from tickvault.plans import transport


def convert_to_quotes(
    spark, elements: list[str], *columns: str, zero_fill: bool = False
) -> list:
    messages_df = make_df(
        spark, "topic_messages", [message(1, f'{{"raw_data": [{",".join(elements)}]}}')]
    )
    return values(
        quotes_from_json(decode_messages(messages_df), [], zero_fill).orderBy("pos"),
        *columns,
    )


def stored(literal: str, precision: int, scale: int) -> Decimal | None:
    rounded = Decimal(literal).quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=500)
    )
    return rounded if abs(rounded) < 10 ** (precision - scale) else None


def to_message_value(value: object) -> object:
    if isinstance(value, dict):
        return {
            "_id" if key == "doc_id" else key: to_message_value(item)
            for key, item in value.items()
        }
    if isinstance(value, list):
        return [to_message_value(item) for item in value]
    if isinstance(value, datetime):
        return str(value.astimezone(UTC).replace(tzinfo=None))
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value


def test_relayed_messages_decode_to_source_documents(spark, data_dir):
    documents = (
        pq.read_table(f"{data_dir}/lake_documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )

    relayed_rows = (
        transport.relay_lake_to_topic(spark, data_dir).orderBy("doc_id").collect()
    )

    for row, document in zip(relayed_rows, to_message_value(documents), strict=True):
        assert json.loads(row.value) == document
        elements = document["raw_data"]
        assert row[:4] == (
            document["_id"],
            document["source"],
            document["fetched_at"],
            document["data_points"],
        )
        assert row.elements == (None if elements is None else len(elements))
        assert row.first_asset_id == (
            elements[0]["id"] if elements and elements[0] else None
        )


def test_decoding_requires_single_well_formed_json_object(spark):
    cases = {
        ' {"raw_data": [null]}\n': "ok",
        '{"raw_data": 1, "raw_data": []}': "empty",
        '{"RAW_DATA": [1]}': "no_list",
        '{"raw_data": "[1]"}': "no_list",
        '{"raw_data": [1]} trailing': "undecodable",
        '{"raw_data": [1]}]': "undecodable",
        '{"raw_data": [1]}, 5': "undecodable",
        '{"raw_data": [1,]}': "undecodable",
        '{"raw_data": [NaN]}': "undecodable",
        "{'raw_data': [1]}": "undecodable",
        '[{"raw_data": [1]}]': "undecodable",
        b'{"raw_data": ["\xc3"]}': "undecodable",
    }
    messages_df = make_df(
        spark,
        "topic_messages",
        [message(message_id, payload) for message_id, payload in enumerate(cases)],
    )

    assert values(message_headers(messages_df).orderBy("message_id"), "status") == list(
        cases.values()
    )


def test_json_numbers_are_rounded_from_exact_decimal_literals(spark):
    literals = [
        "1.005",
        "-1.005",
        "0.004999999999999999999",
        "123456789012345678.125",
        "2.82879384806159e17",
        "5e-3",
    ]
    literals += [
        "9999999999999999999999.994",
        "9999999999999999999999.995",
        "1e22",
        "1e400",
        "1e-400",
        "-0.0",
    ]
    literals += [
        "1.2345678901234567891e18",
        "9.999999999999999999e21",
        "-1.00499999999999999999E0",
        "12345678901234567e6",
    ]
    literals += ["0.0000000000000000e50", "1.2345678901234567e-400"]
    expected = [
        (cap, None if cap is not None else "overflow")
        for cap in (stored(literal, 24, 2) for literal in literals)
    ]

    for zero_fill, template in [(False, "{}"), (True, "{}"), (True, '" {} "')]:
        elements = [
            f'{{"market_cap": {template.format(literal)}}}' for literal in literals
        ]
        assert (
            convert_to_quotes(
                spark, elements, "market_cap_usd", "problem.reason", zero_fill=zero_fill
            )
            == expected
        )


def test_lake_doubles_are_rounded_from_shortest_repr(spark):
    rng = Random(4)
    mantissas = [round(rng.uniform(-10, 10), rng.randrange(17)) for _ in range(3000)]
    doubles = [
        float(Decimal(repr(mantissa)).scaleb(rng.randint(-9, 22)))
        for mantissa in mantissas
    ]
    doubles += [
        1.005,
        2.82879384806159e17,
        1e22,
        math.nextafter(1e22, 0),
        *(2.0**power for power in range(-30, 80)),
    ]
    doubles += [
        999999.99995,
        math.nextafter(999999.99995, 0),
        1e16,
        math.nextafter(1e16, 0),
    ]
    fields = [
        ("current_price", "price_usd", 24, 8),
        ("market_cap", "market_cap_usd", 24, 2),
        ("ath_change_percentage", "ath_change_percentage", 10, 4),
    ]
    for source_field, column, precision, scale in fields:
        document = {
            "doc_id": "a",
            "fetched_at": at(),
            "raw_data": [{source_field: double} for double in doubles],
        }
        quotes_df = quotes_from_lake(
            make_df(spark, "lake_documents", [document])
        ).orderBy("pos")

        expected = [stored(repr(double), precision, scale) for double in doubles]
        assert values(quotes_df, column, "problem.field") == [
            (n, source_field if n is None else None) for n in expected
        ]


def test_non_numeric_value_handling_depends_on_zero_fill(spark):
    elements = [
        '{"current_price": "1.5", "market_cap_rank": "7"}',
        '{"current_price": "", "market_cap_rank": -1.7}',
        '{"current_price": "0e50", "market_cap_rank": 3.0}',
        '{"test": "data"}',
        '{"current_price": "abc"}',
        '{"market_cap_rank": "1.0"}',
        '{"market_cap_rank": 2147483648}',
        "null",
    ]
    columns = ("price_usd", "rank", "problem.reason")

    assert convert_to_quotes(spark, elements, *columns) == [(None, None, None)] * len(
        elements
    )
    assert convert_to_quotes(spark, elements, *columns, zero_fill=True) == [
        (1.5, 7, None),
        (0, -1, None),
        (0, 3, None),
        (0, 0, None),
        (None, 0, "not_number"),
        (0, None, "not_number"),
        (0, None, "overflow"),
        (0, 0, "not_object"),
    ]


def test_rejected_element_preserves_content_and_reports_first_invalid_field(spark):
    element = {"extra": [1], "current_price": "abc", "symbol": "s" * 21}

    [(problem, content)] = convert_to_quotes(
        spark, [json.dumps(element)], "problem", "content", zero_fill=True
    )

    assert problem == {"field": "symbol", "reason": "too_long"}
    assert json.loads(content) == element
