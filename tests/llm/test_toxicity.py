"""Tests for the toxicity model. All toxic examples are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_documents_df, make_labels_df, prose
from tests.support.tables import values
from tickvault.llm.toxicity import (
    FtrlConfig,
    fit_toxicity_model,
    fit_ftrl_proximal,
    hashed_features,
    score_toxicity,
)


def example(seed: int) -> str:
    """Return a text that is toxic for every fourth seed. Classes differ only in word order, not in unigrams."""
    words = ["you", f"filler{seed}", "zorp"]
    return f"{prose(seed, 40)} {' '.join(words[::-1] if seed % 4 else words)} {prose(-seed, 40)}"


def test_features_are_unigrams_bigrams_and_skip_grams_per_document():
    features = hashed_features(pa.array(["a b c d e", "", "A, b… C! d_e", "a a"]))

    assert features.lengths.tolist() == [1 + 5 + 4 + 3 + 2, 1, 15, 3]
    assert features[0].tolist() == features[2].tolist()


def test_ftrl_matches_per_coordinate_reference_implementation():
    config = FtrlConfig(alpha=0.3, l1=0.7, epochs=40, dropout=0)
    scales = np.array([1.0, 2.0, 0.01, 5.0])
    z, n = [0.0] * 3, [0.0] * 3

    def compute_weight(i: int) -> float:
        if abs(z[i]) <= config.l1:
            return 0
        learning_rate = config.alpha / (config.beta + math.sqrt(n[i]))
        return -(z[i] - math.copysign(config.l1, z[i])) / (
            1 / learning_rate + config.l2
        )

    for _ in range(config.epochs):
        weights = [compute_weight(i) for i in range(3)]
        error = 1 / (1 + math.exp(-np.dot(weights, scales[:3]))) - 1
        for i, gradient in enumerate(error * scales[:3]):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / config.alpha
                * weights[i]
            )
            n[i] += gradient**2

    fitted_weights = fit_ftrl_proximal([np.arange(3)], np.array([1]), scales, config)

    assert fitted_weights.tolist() == pytest.approx(
        [compute_weight(0), compute_weight(1), 0, 0]
    )


def test_sharded_training_learns_skip_gram_with_sparse_model(spark):
    documents_df = make_documents_df(spark, map(example, range(1000)))
    labels_df = make_labels_df(
        spark, "toxic", [int(seed % 4 == 0) for seed in range(800)]
    )

    model, repartitioned_model = (
        fit_toxicity_model(
            documents_df.repartition(num_partitions), labels_df, shard_bytes=200_000
        )
        for num_partitions in (1, 7)
    )

    holdout_texts = [
        *map(example, range(800, 1000)),
        prose(1, 50_000) + " you utter zorp",
        prose(1, 50_000),
        "",
        None,
    ]
    flagged = [
        score >= 0.5
        for score in values(
            score_toxicity(make_documents_df(spark, holdout_texts), model), "score"
        )
    ]
    assert flagged == [seed % 4 == 0 for seed in range(800, 1000)] + [
        True,
        False,
        False,
        False,
    ]
    assert len(model.weights) < 100
    assert model.weights.tolist() == repartitioned_model.weights.tolist()


def test_model_respects_max_weights_and_flags_nothing_without_toxic_labels(spark):
    documents_df = make_documents_df(spark, map(example, range(100)))

    for labels in ([], [0] * 100):
        model = fit_toxicity_model(
            documents_df, make_labels_df(spark, "toxic", labels), max_weights=1
        )
        assert len(model.weights) <= 1
        assert max(values(score_toxicity(documents_df, model), "score")) < 0.5
