"""Tests for table storage: atomic writes, idempotent loads and day partitions."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.support.stops import InjectedFailure, stopping
from tests.support.tables import at, quote, make_quotes_df, values
from tickvault.sources.datasets import read_rows
from tickvault.sources.tables import (
    TableLayout,
    LoadId,
    StaleStreamError,
    RowCountError,
    SchemaMismatchError,
    Table,
    overwrite_table,
)
from tickvault.sources.versions import ConcurrentWriteError, format_version_folder
from tickvault.sources.warehouse import QuoteSnapshot, next_quote_id, open_quote_table
from tickvault.streaming.batches import for_each_batch


@pytest.fixture
def three_days(spark):
    return make_quotes_df(spark, *(quote("a", at(days=day)) for day in range(3)))


def ids(spark, table: str) -> list[int]:
    return sorted(values(read_rows(spark, table), "id"))


def consume_stream_ids(
    spark, table: str, checkpoint_dir: str, starting_position: str = "earliest"
) -> list[int]:
    """Run the stream once from its checkpoint and return the sorted IDs it receives."""
    received_ids = []
    stream_df = Table(spark, table).stream(checkpoint_dir, starting_position)
    for_each_batch(
        stream_df,
        checkpoint_dir,
        lambda batch_df, _: received_ids.extend(values(batch_df, "id")),
    )
    return sorted(received_ids)


def test_create_is_idempotent_and_append_keeps_duplicates(spark, table, three_days):
    assert open_quote_table(spark, table).read().isEmpty()
    assert open_quote_table(spark, table).append(three_days) == 3
    assert (
        open_quote_table(spark, table).append(
            three_days.select(sorted(three_days.columns))
        )
        == 3
    )

    assert ids(spark, table) == [1, 1, 2, 2, 3, 3]
    assert read_rows(spark, table).dtypes == three_days.dtypes


def test_append_rejects_schema_mismatch(spark, table, three_days):
    quote_table = open_quote_table(spark, table)

    for mismatched_df in (
        three_days.drop("rank"),
        *(three_days.withColumn(name, lit(1.5)) for name in ("rank", "extra")),
    ):
        with pytest.raises(SchemaMismatchError):
            quote_table.append(mismatched_df)


def test_append_with_load_id_is_idempotent(spark, table, three_days):
    load_ids = [
        LoadId("a", 0),
        LoadId("a", 0),
        LoadId("b", 0),
        LoadId("a", 1),
        LoadId("a", 0),
    ]

    assert [
        open_quote_table(spark, table).append(three_days, load_id)
        for load_id in load_ids
    ] == [3, 0, 3, 3, 0]


def test_single_day_read_prunes_other_partitions(spark, table, three_days):
    quote_table = open_quote_table(spark, table)
    quote_table.append(three_days)
    quote_table.expose("exposed_quotes")
    for file in Path(table).glob("folder_version=*/*/day=2025-02-0[13]/*.parquet"):
        file.write_bytes(b"damaged on purpose")

    assert values(
        QuoteSnapshot(spark, table).covering(at(days=1), at(days=1, hours=5)), "id"
    ) == [2]
    assert values(
        spark.sql("SELECT id FROM exposed_quotes WHERE day = DATE '2025-02-02'")
    ) == [2]


def test_partition_overwrite_preserves_other_partitions(spark, table, three_days):
    quote_table = open_quote_table(spark, table)
    quote_table.append(three_days)
    original_files = set(quote_table.read().inputFiles())

    quote_table.replace(
        make_quotes_df(
            spark, quote("b", at(days=1), id=2), quote("c", at(days=9), id=8)
        ),
        [date(2025, 2, 2)],
    )

    assert sorted(values(quote_table.read(), "id", "asset_id")) == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (8, "c"),
    ]
    assert len(original_files & set(quote_table.read().inputFiles())) == 2


def test_ids_are_not_reused_after_delete(spark, table, three_days):
    quote_table = open_quote_table(spark, table)
    quote_table.append(three_days)

    quote_table.replace(three_days.limit(0), [date(2025, 2, 3)])

    assert ids(spark, table) == [1, 2]
    assert next_quote_id(Table(spark, table)) == 4


def test_interrupted_write_leaves_table_unchanged(spark, table, three_days):
    open_quote_table(spark, table).append(three_days)

    with stopping(after_versions=0), pytest.raises(InjectedFailure):
        Table(spark, table).replace(three_days.limit(1), load=LoadId("a"))

    assert ids(spark, table) == [1, 2, 3]
    assert not Table(spark, table).has(LoadId("a"))


def test_overwrite_with_row_count_mismatch_leaves_table_unchanged(
    spark, table, three_days
):
    open_quote_table(spark, table).append(three_days)

    with pytest.raises(RowCountError):
        Table(spark, table).replace(three_days.limit(1), expected_rows=2)

    assert ids(spark, table) == [1, 2, 3]


def test_partition_columns_are_hidden_and_null_timestamp_rows_are_kept(spark, table):
    df = spark.createDataFrame(
        [(None, 7, "dip")], "time timestamp, version int, kind string"
    )

    assert values(overwrite_table(df, table, TableLayout(day_of="time"))) == [
        (None, 7, "dip")
    ]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_second_concurrent_write_of_same_type_fails(spark, table, three_days, write):
    first_writer = open_quote_table(spark, table)
    second_writer = open_quote_table(spark, table)
    write(first_writer, three_days)

    with pytest.raises(ConcurrentWriteError):
        write(second_writer, three_days.limit(0))

    assert ids(spark, table) == [1, 2, 3]


@pytest.mark.parametrize("order", [1, -1])
def test_concurrent_append_and_overwrite_do_not_conflict(
    spark, table, three_days, order
):
    open_quote_table(spark, table).append(three_days)
    append_writer, overwrite_writer, reader = (Table(spark, table) for _ in range(3))
    writes = [
        lambda: append_writer.append(make_quotes_df(spark, quote("a", at(), id=4))),
        lambda: overwrite_writer.replace(three_days.limit(0), [at().date()]),
    ]

    for write in writes[::order]:
        write()

    assert ids(spark, table) == [2, 3, 4]
    assert [Path(directory).name for directory in reader.superseded()] == [
        format_version_folder(1)
    ]


def test_concurrent_writers_cannot_assign_same_ids(spark, table, three_days):
    append_writer = open_quote_table(spark, table)
    merge_writer = open_quote_table(spark, table)
    append_writer.append(three_days)

    with pytest.raises(ConcurrentWriteError):
        merge_writer.replace(three_days, [])


def test_concurrent_delete_and_overwrite_of_same_partition_conflict(
    spark, table, three_days
):
    open_quote_table(spark, table).append(three_days)
    delete_writer = Table(spark, table)
    overwrite_writer = Table(spark, table)
    delete_writer.keep_only(three_days.limit(0), [at().date()])

    with pytest.raises(ConcurrentWriteError):
        overwrite_writer.replace(three_days)


def test_compaction_preserves_rows_without_replaying_them_to_streams(
    spark, table, progress, three_days
):
    quote_table = open_quote_table(spark, table)
    quote_table.append(three_days)
    assert consume_stream_ids(spark, table, progress) == [1, 2, 3]
    quote_table.append(three_days.where("id = 1"))

    assert (quote_table.compact(), quote_table.compact()) == (2, 0)

    assert consume_stream_ids(spark, table, progress) == [1]
    assert [Path(directory).name for directory in quote_table.superseded()] == [
        format_version_folder(1),
        "day=2025-02-01",
        format_version_folder(3),
    ]
    for directory in quote_table.superseded():
        shutil.rmtree(directory.removeprefix("file:"))
    assert (
        ids(spark, table)
        == consume_stream_ids(spark, table, f"{progress}-new")
        == [1, 1, 2, 3]
    )


def test_new_stream_reads_current_snapshot_then_appends(
    spark, table, progress, three_days
):
    quote_table = open_quote_table(spark, table)
    quote_table.append(three_days)
    quote_table.replace(three_days.withColumn("id", col("id") + 10))
    assert consume_stream_ids(spark, table, progress) == [11, 12, 13]

    quote_table.append(three_days.where("id = 2"))
    quote_table.keep_only(three_days.where("id = 2"), [date(2025, 2, 2)])

    assert consume_stream_ids(spark, table, progress) == [2]


def test_stream_fails_after_table_overwrite(spark, table, progress, three_days):
    quote_table = open_quote_table(spark, table)
    quote_table.append(three_days)
    query = for_each_batch(
        quote_table.stream(progress),
        progress,
        lambda batch_df, _: batch_df.count(),
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        quote_table.replace(three_days)
        with pytest.raises(StreamingQueryException, match="was rewritten"):
            query.awaitTermination(60)
    finally:
        query.stop()

    with pytest.raises(StaleStreamError):
        consume_stream_ids(spark, table, progress)


def test_checkpoint_overrides_starting_position(spark, table, progress, three_days):
    quote_table = open_quote_table(spark, table)
    quote_table.append(three_days.where("id = 1"))
    assert consume_stream_ids(spark, table, progress, "latest") == []

    quote_table.append(three_days.where("id = 2"))
    assert consume_stream_ids(spark, table, progress, "latest") == [2]
    assert consume_stream_ids(spark, table, progress, "earliest") == []


def test_auto_compaction_limits_directory_count_across_appends(
    spark, table, progress, monkeypatch
):
    monkeypatch.setattr("tickvault.sources.tables._FOLDERS_TO_GATHER", 3)
    Table(spark, table).create("id bigint")
    assert consume_stream_ids(spark, table, progress) == []

    directory_counts = []
    for batch_id in range(13):
        Table(spark, table).append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            LoadId("writer", batch_id),
        )
        directory_counts.append(
            len({Path(file).parent for file in read_rows(spark, table).inputFiles()})
        )

    assert directory_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]
    assert (
        ids(spark, table)
        == consume_stream_ids(spark, table, progress)
        == list(range(13))
    )
    assert Table(spark, table).version == 19
    # If an interrupted write truncates the version pointer, the table falls back to a directory listing.
    (Path(table) / "_recent.json").write_text("")
    assert Table(spark, table).version == 19


def test_reading_missing_table_raises_file_not_found(spark, table):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, table).read()
