"""Tests for token files: lossless round trips and the layout that training jobs rely on."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import make_documents_df, library_ids, prose, read_corpus_rows
from tests.support.tables import values
from tickvault.llm import queries
from tickvault.llm.token_files import (
    PackingConfig,
    TokenFile,
    read_token_files,
    write_token_files,
)

# "#" encodes to token ID 2, so end_id alone cannot identify document boundaries.
TEXTS = [prose(1, 300), "#", None, "# #\n#", prose(2, 7), "", prose(3, 90)]
SMALL_PACKING_CONFIG = PackingConfig(end_id=2, sequence_length=8, sequences_per_batch=3)


def test_round_trip_preserves_all_documents_in_order(spark, corpus):
    actual = sorted(
        values(
            queries.token_file_index(spark, corpus),
            "start",
            "doc_id",
            "n_tokens",
            "ids_crc32",
        )
    )

    expected = [
        (row["doc_id"], np.array([*library_ids(row["text"]), 2], "<u4"))
        for row in read_corpus_rows(corpus)
    ]
    assert Counter(row[1:] for row in actual) == Counter(
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in expected
    )
    assert [row[0] for row in actual] == list(
        accumulate((row[2] for row in actual), initial=0)
    )[:-1]
    assert [row[1] for row in actual] == sorted(
        (doc_id for doc_id, _ in expected), key=lambda doc_id: (doc_id is None, doc_id)
    )


@pytest.mark.parametrize(
    "packing",
    [
        SMALL_PACKING_CONFIG,
        SMALL_PACKING_CONFIG._replace(sequence_length=1, sequences_per_batch=1),
        PackingConfig(70_000),
    ],
)
def test_documents_can_span_sequences_and_batches(spark, table, packing):
    write_token_files(make_documents_df(spark, TEXTS).repartition(3), table, packing)

    actual = sorted(values(read_token_files(spark, table), "start", "token_ids"))

    assert [ids for _, ids in actual] == [
        [*library_ids(text), packing.end_id] for text in TEXTS
    ]


def test_sequences_support_zero_copy_random_access(spark, table):
    [(file_name, num_sequences)] = values(
        write_token_files(make_documents_df(spark, TEXTS), table, SMALL_PACKING_CONFIG),
        "file",
        "n_sequences",
    )
    documents = [[*library_ids(text), 2] for text in TEXTS]
    token_stream = [token for ids in documents for token in ids]

    with TokenFile(f"{table}/{file_name}") as token_file:
        allocated_before = pa.total_allocated_bytes()
        rows = [token_file[index] for index in reversed(range(len(token_file)))][::-1]
        assert pa.total_allocated_bytes() <= allocated_before
        ids, attention_mask, start_mask = (
            np.concatenate([np.array(part) for part in column]) for column in zip(*rows)
        )

    assert len(rows) == num_sequences
    assert (ids.dtype, ids.tolist()) == (
        np.uint16,
        token_stream + [0] * (-len(token_stream) % 8),
    )
    assert np.flatnonzero(attention_mask).tolist() == list(range(len(token_stream)))
    assert np.flatnonzero(start_mask).tolist() == list(
        accumulate(map(len, documents[:-1]), initial=0)
    )
    assert pa.ipc.open_file(f"{table}/{file_name}").schema.field(
        "input_ids"
    ).type == pa.list_(pa.uint16(), 8)


def test_large_output_rolls_over_and_orphan_files_are_ignored(spark, table):
    texts = [prose(1, 100) * 2000] * 4
    documents_df = make_documents_df(spark, texts, doc_id=[7] * 4)

    file_names = values(
        write_token_files(documents_df, table, PackingConfig(end_id=2, file_tokens=1)),
        "file",
    )
    (Path(table) / "part-9999999-00000-0.arrow").write_bytes(
        b"left by an attempt that was lost, for the test"
    )

    assert len(file_names) > 1
    doc_length = len(library_ids(texts[0])) + 1
    assert sorted(values(read_token_files(spark, table), "start")) == [
        0,
        doc_length,
        2 * doc_length,
        3 * doc_length,
    ]


def test_heavily_duplicated_row_is_spread_across_tasks(spark, table):
    text = prose(4, 40)
    ids_df = spark.range(0, 40_000, 1, 8).selectExpr("id div 39999 AS doc_id")
    documents_df = ids_df.withColumn("text", when(col("doc_id") == 0, text))

    manifest_df = write_token_files(documents_df, table, PackingConfig(end_id=2))

    assert max(values(manifest_df, "n_documents")) <= 20_000
    result_df = read_token_files(spark, table)
    doc_length = len(library_ids(text)) + 1
    assert sorted(values(result_df, "start", "doc_id")) == [
        (doc_length * i, i // 39_999) for i in range(40_000)
    ]
