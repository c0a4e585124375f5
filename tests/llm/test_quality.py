"""Tests for the quality rules and quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import make_documents_df, make_labels_df, prose
from tests.support.comparison import assert_matches_sql
from tests.support.tables import values
from tickvault.llm import queries, queries_sql
from tickvault.llm.labels import document_labels, sample_labelled_documents
from tickvault.llm.quality_classifier import (
    fit_boosted_trees,
    fit_quality_model,
    score_quality,
)
from tickvault.llm.quality_rules import (
    apply_quality_rules,
    fit_quality_rules,
    fit_isolation_forest,
)
from tickvault.llm.statistics import with_counts


def make_low_quality_text(seed: int) -> str:
    return prose(seed).replace(" ", ("$$$ ", " | ")[seed % 2])


def test_rule_counts_match_reference_sql(spark, corpus):
    verdicts_df = spark.createDataFrame(
        queries.quality_verdicts(spark, corpus).toArrow()
    )

    assert_matches_sql(
        verdicts_df.drop("kept", "anomaly_score"),
        queries_sql.QUALITY_RULE_COUNTS,
        corpus,
    )
    assert verdicts_df.where("kept IS NULL OR base_failed AND kept").isEmpty()


def test_counts_match_hand_computed_values(spark):
    texts = ["a b c x a b c", "a a a a", "b c", "é#\n\n \né#\n \né# \n<&>", None]

    counts_df = with_counts(make_documents_df(spark, texts).coalesce(1))

    assert values(
        counts_df, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ) == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (2, 2, 0, 0, 0),
        (4, 9, 6, 1, 0),
        (0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("labels", [[], [1, 1, 1, 1], [0, 0, 0, 0]])
def test_only_fixed_thresholds_apply_without_both_label_classes(spark, labels):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words,
            unique_words + ["x"] * 50,
            unique_words + ["x"] * 51,
        )
    ]
    docs = make_documents_df(spark, texts)

    evaluated_df = apply_quality_rules(
        docs, fit_quality_rules(docs, make_labels_df(spark, "quality", labels))
    )

    assert values(evaluated_df, "base_failed", "kept") == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_isolation_forest_rejects_unlabelled_low_quality_text_within_fixed_thresholds(
    spark,
):
    docs = make_documents_df(
        spark,
        [
            make_low_quality_text(seed) if seed % 5 == 0 else prose(seed, 60 + seed)
            for seed in range(400)
        ],
    )
    rules = fit_quality_rules(
        docs,
        make_labels_df(spark, "quality", [int(seed % 5 != 0) for seed in range(200)]),
    )

    unlabelled_df = apply_quality_rules(docs.where("doc_id >= 200"), rules)

    assert values(unlabelled_df, "base_failed", "kept") == [
        (False, seed % 5 != 0) for seed in range(200, 400)
    ]


def test_rules_agree_with_sample_corpus_labels(spark, large_corpus):
    labels_df = queries.read_corpus(spark, large_corpus, "labels")
    evaluated_df = (
        queries.quality_verdicts(spark, large_corpus)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )

    pass_rate_by_label = dict(
        values(evaluated_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )

    assert pass_rate_by_label[1] > 0.995
    assert pass_rate_by_label[0] < 0.02


def test_anomaly_score_increases_with_distance_from_mean():
    forest = fit_isolation_forest(
        np.random.default_rng(1).normal(size=(2000, 2)),
        trees=100,
        rows_per_tree=256,
        seed=0,
    )

    scores = forest.scores(np.array([[0, 0], [1.5, 1.5], [3, 3], [100, 100]])).tolist()

    assert scores == sorted(scores)
    assert scores[0] < 0.5 < 0.9 < scores[-1]


def test_boosted_trees_learn_feature_interaction_and_match_scalar_traversal():
    features = np.random.default_rng(2).uniform(size=(3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)

    model = fit_boosted_trees(
        features[:2000], labels[:2000], trees=30, depth=3, learning_rate=0.3
    )

    def get_leaf_value(
        row: np.ndarray, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray
    ) -> float:
        node = 0
        while 2 * node + 1 < len(value):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        return value[node]

    assert ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.98
    expected = [
        [get_leaf_value(row, *tree) for tree in zip(*model.trees)]
        for row in features[:50]
    ]
    assert model.trees.leaf_values(features[:50]).tolist() == expected


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([1] * 9, 0.9, 1), ([0] * 9, 0, 0.1)]
)
def test_score_is_constant_without_both_label_classes(spark, labels, low, high):
    docs = make_documents_df(spark, [*map(prose, range(9)), "", None])

    scored_df = score_quality(
        docs, fit_quality_model(docs, make_labels_df(spark, "quality", labels))
    )

    [score] = set(values(scored_df, "score"))
    assert low <= score <= high


def test_sample_is_bounded_and_deterministic_with_duplicate_ids(spark):
    docs = make_documents_df(
        spark, map(prose, range(60)), doc_id=[i % 20 for i in range(60)]
    )
    raw_labels_df = make_labels_df(spark, "quality", [0] * 500).union(
        make_labels_df(spark, "quality", [1] * 10 + [None] * 10)
    )
    labels_df = document_labels(raw_labels_df, "quality")

    first, second = (
        sorted(
            values(
                sample_labelled_documents(
                    docs.repartition(num_partitions), labels_df, 15
                )
            )
        )
        for num_partitions in (1, 5)
    )

    assert first == second
    assert len(first) == 15
    assert all(label == (doc_id < 10) for doc_id, label, _ in first)
