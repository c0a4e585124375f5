"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import library_ids, read_corpus_rows
from tests.support.tables import values
from tickvault.llm import queries
from tickvault.llm.near_duplicates import near_duplicate_classes


@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_stages_handle_edge_case_inputs_and_preserve_schema(spark, request, name):
    corpus = request.getfixturevalue(name)
    docs = queries.read_corpus(spark, corpus)
    input_rows = read_corpus_rows(corpus)
    *filters, (_, encode) = corpus_pipeline.STAGES

    for _, stage in filters:
        result_df = stage(spark, docs, corpus)
        assert result_df.dtypes == docs.dtypes
        assert all(row in input_rows for row in result_df.toArrow().to_pylist())
    assert values(encode(spark, docs, corpus), "round_trips") == [True] * len(
        input_rows
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_stage_outputs_match_standalone_operators(
    spark, sample_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "work_folder", lambda *_: str(tmp_path))

    encoded = values(corpus_pipeline.run(spark, sample_data), "doc_id", "token_ids")

    quality_df, non_toxic_df, deduplicated_df, mixed_df, _ = (
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    quality_ids = set(
        values(queries.quality_verdicts(spark, sample_data).where("kept"), "doc_id")
    )
    toxic_ids = set(
        values(
            queries.toxicity_scores(spark, sample_data).where("predicted = 1"), "doc_id"
        )
    )
    assert sorted(values(quality_df, "doc_id")) == sorted(quality_ids)
    assert sorted(values(non_toxic_df, "doc_id")) == sorted(quality_ids - toxic_ids)
    assert sorted(values(deduplicated_df, "doc_id")) == sorted(
        set(values(near_duplicate_classes(non_toxic_df), "class_id"))
    )
    assert (
        len(read_corpus_rows(sample_data))
        > quality_df.count()
        > non_toxic_df.count()
        > deduplicated_df.count()
        > 500
    )

    expected_copies = +Counter(
        dict(values(queries.plan_standard_mix(deduplicated_df), "doc_id", "copies"))
    )
    assert (
        Counter(values(mixed_df, "doc_id"))
        == expected_copies
        == Counter(doc_id for doc_id, _ in encoded)
    )
    text_by_id = dict(values(deduplicated_df, "doc_id", "text"))
    assert all(
        token_ids == library_ids(text_by_id[doc_id]) for doc_id, token_ids in encoded
    )
