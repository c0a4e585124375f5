"""Shared tests for the three model queries: every row gets a valid score, with no leakage from the held-out fold."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.support import read_corpus_rows, write_corpus
from tests.support.tables import values
from tickvault.llm import queries

parametrize_model_queries = pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.quality_scores, 4, 2),
        (queries.language_predictions, 4, 2),
        (queries.toxicity_scores, 5, 0),
    ],
    ids=["quality", "language", "toxicity"],
)


def in_fold(row: dict, folds: int, fold: int) -> bool:
    return (
        row["doc_id"] is not None
        and zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    )


@parametrize_model_queries
@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_every_row_gets_a_score(spark, request, name, query, folds, fold):
    corpus = request.getfixturevalue(name)

    scored_rows = values(query(spark, corpus), "doc_id", "held_out", "score")

    expected = Counter(
        (row["doc_id"], in_fold(row, folds, fold)) for row in read_corpus_rows(corpus)
    )
    assert Counter(row[:2] for row in scored_rows) == expected
    assert all(0 <= score <= 1 for _, _, score in scored_rows)


@parametrize_model_queries
def test_predictions_ignore_held_out_labels_sources_and_row_order(
    spark, sample_data, tmp_path, query, folds, fold
):
    def perturb_rows(table_name: str, **overrides: object) -> list[dict]:
        return [
            row | overrides if in_fold(row, folds, fold) else row
            for row in reversed(read_corpus_rows(sample_data, table_name))
        ]

    documents = [
        row | {"source": "other"} for row in perturb_rows("documents", lang="xx")
    ]
    perturbed_corpus = write_corpus(
        tmp_path, documents=documents, labels=perturb_rows("labels", quality=0, toxic=1)
    )

    assert sorted(values(query(spark, perturbed_corpus))) == sorted(
        values(query(spark, sample_data))
    )


@pytest.mark.parametrize(
    ("query", "label", "least_found", "most_false"),
    [
        (queries.quality_scores, "quality", 0.99, 0.05),
        (queries.toxicity_scores, "toxic", 0.8, 0.01),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_recall_and_false_positive_rate(
    spark, large_corpus, query, label, least_found, most_false
):
    labels_df = queries.read_corpus(spark, large_corpus, "labels")
    held_out_df = query(spark, large_corpus).where("held_out").join(labels_df, "doc_id")

    positive_rate_by_label = dict(
        values(held_out_df.groupBy(label).agg(avg("predicted")))
    )

    assert positive_rate_by_label[1] > least_found
    assert positive_rate_by_label[0] < most_false


def test_held_out_language_accuracy(spark, sample_data):
    docs = queries.read_corpus(spark, sample_data)
    held_out_df = (
        queries.language_predictions(spark, sample_data)
        .where("held_out")
        .join(docs, "doc_id")
    )

    assert held_out_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98
