"""Tests that streaming results match batch results regardless of micro-batch boundaries and failure points."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.support.stops import run_with_failure_after_each_write
from tests.support.tables import (
    at,
    make_df,
    quote,
    make_quotes_df,
    values,
    write_dataset,
)
from tickvault.jobs import maintenance
from tickvault.jobs.bars import read_bars
from tickvault.plans import (
    alerting_sql,
    analytics,
    analytics_sql,
    operations,
    operations_sql,
    transport_sql,
)
from tickvault.sources.datasets import read_rows, read_table, stream_rows
from tickvault.sources.tables import Table
from tickvault.sources.warehouse import open_quote_table
from tickvault.streaming import alerting, deduplication, summaries

# Maps each streaming job that stores partial aggregates to the function that reads its result.
READERS = {
    summaries.keep_topic_throughput: summaries.read_throughput,
    summaries.keep_hourly_candles: read_bars,
}


def split_into_thirds(arrow_table: pa.Table) -> list[pa.Table]:
    chunk_size = arrow_table.num_rows // 3 + 1
    return [arrow_table.slice(index * chunk_size, chunk_size) for index in range(3)]


def write_stream_input(input_dir: Path, arrow_table: pa.Table) -> str:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
    return str(input_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (deduplication.load_documents_once, transport_sql.STREAM_DEDUPLICATE_MESSAGES),
        (alerting.announce_crashes, alerting_sql.STREAM_PRICE_CRASH_EVENTS),
    ],
    ids=["first copies", "crashes"],
)
def test_backlog_is_processed_in_ranges_regardless_of_file_order(
    spark, awkward_data, tmp_path, table, monkeypatch, job, sql
):
    messages = pq.read_table(f"{awkward_data}/topic_messages.parquet")
    for chunk in reversed(split_into_thirds(messages)):
        input_dir = write_stream_input(tmp_path / "inbox", chunk)
    total_bytes = sum(len(value or b"") for value in messages["value"].to_pylist())
    monkeypatch.setattr(
        "tickvault.streaming.batches.batch_bytes", lambda _: total_bytes // 3 + 1
    )

    job(stream_rows(spark, input_dir, in_order=True), table, f"{tmp_path}/progress")

    expected = run_sql(sql, awkward_data)
    assert Table(spark, table).version == 3
    assert_same_rows(
        read_rows(spark, table).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("history", ["empty", "rebuilt, merged and compacted"])
def test_streaming_matches_batch_after_table_maintenance(spark, tmp_path, history):
    def make_lake_df(*polls: tuple[int, float]):
        documents = [
            {
                "doc_id": str(minute),
                "fetched_at": at(minutes=minute),
                "raw_data": [{"id": "a", "current_price": price}],
            }
            for minute, price in polls
        ]
        return make_df(spark, "lake_documents", documents)

    records = [
        {
            "doc_id": "r",
            "id": "a",
            "priceusd": "8",
            "ingestion_timestamp": "2025-02-01T00:01:00",
        }
    ]
    data_dir = write_dataset(tmp_path / "stored", flat_records=records)
    table = open_quote_table(spark, f"{data_dir}/quotes").location
    if history != "empty":
        Table(spark, table).append(make_quotes_df(spark, quote("replaced", at())))
        maintenance.rebuild_quotes(make_lake_df((0, 1.0), (3, 2.0), (2000, 3.0)), table)
        maintenance.merge_lake(make_lake_df((0, 4.0), (70, 5.0)), table)
        assert Table(spark, table).compact() == 3
    quotes = read_rows(spark, table).toArrow().to_pylist()
    reference_dir = write_dataset(
        tmp_path / "plain", quotes=quotes, flat_records=records
    )

    for query, sql in [
        (analytics.stream_hourly_candles, analytics_sql.STREAM_HOURLY_CANDLES),
        (analytics.stream_provider_spread, analytics_sql.STREAM_PROVIDER_SPREAD),
        (
            operations.stream_ingestion_sessions,
            operations_sql.STREAM_INGESTION_SESSIONS,
        ),
    ]:
        assert_matches_sql(query(spark, data_dir), sql, reference_dir)


def test_existing_stream_receives_rows_inserted_by_merge(
    spark, tmp_path, table, progress
):
    candles_path = f"{tmp_path}/candles"
    open_quote_table(spark, table).append(make_quotes_df(spark, quote("a", at(), 1)))
    summaries.keep_hourly_candles(
        stream_rows(spark, table, progress), candles_path, progress
    )
    missing_document = {
        "doc_id": "d",
        "fetched_at": at(minutes=3),
        "raw_data": [{"id": "a", "current_price": 2.0}],
    }

    maintenance.merge_lake(make_df(spark, "lake_documents", [missing_document]), table)
    summaries.keep_hourly_candles(
        stream_rows(spark, table, progress), candles_path, progress
    )

    assert values(read_bars(spark, candles_path), "open", "close", "quotes") == [
        (1, 2, 2)
    ]


@pytest.mark.parametrize("arrival", ["in order", "middle last", "shuffled"])
def test_alert_states_persist_across_batches_and_handle_late_data(
    spark, awkward_data, tmp_path, table, arrival
):
    evaluations = pq.read_table(f"{awkward_data}/rule_evaluations.parquet")
    early, middle, late = split_into_thirds(evaluations.sort_by("eval_ts"))
    batches = {
        "in order": [early, middle, late],
        "middle last": [early, late, middle],
        "shuffled": split_into_thirds(evaluations),
    }
    rules_df = read_table(spark, awkward_data, "alert_rules")

    def run_stream() -> None:
        alerting.track_alert_states(
            stream_rows(spark, f"{tmp_path}/inbox"),
            rules_df,
            table,
            f"{tmp_path}/progress",
        )

    for batch_index, batch in enumerate(batches[arrival]):
        write_stream_input(tmp_path / "inbox", batch)
        if batch_index == 1:
            run_with_failure_after_each_write(run_stream)
        else:
            run_stream()

    assert_matches_sql(
        read_rows(spark, table), alerting_sql.STREAM_ALERT_STATES, awkward_data
    )


def test_provider_spread_matches_batch_when_either_stream_lags(
    spark, awkward_data, tmp_path, table, progress
):
    batches = {
        name: split_into_thirds(pq.read_table(f"{awkward_data}/{name}.parquet"))
        for name in ("quotes", "flat_records")
    }

    for batch_counts in (
        {"quotes": 1, "flat_records": 2},
        {"quotes": 2},
        {"flat_records": 1},
    ):
        for name, count in batch_counts.items():
            write_stream_input(
                tmp_path / name,
                pa.concat_tables(batches[name].pop() for _ in range(count)),
            )
        summaries.maintain_provider_totals(
            *(stream_rows(spark, f"{tmp_path}/{name}") for name in batches),
            table,
            progress,
        )

    assert_matches_sql(
        summaries.read_provider_spread(spark, table),
        analytics_sql.STREAM_PROVIDER_SPREAD,
        awkward_data,
    )
