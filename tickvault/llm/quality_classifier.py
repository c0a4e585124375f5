"""Quality classifier using histogram gradient-boosted trees over document statistics.

Executors extract a few numeric features from a bounded sample of labelled texts. The trees are trained on histograms
of those features, then score the whole corpus in one pass without a shuffle.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tickvault.llm.labels import document_labels, sample_labelled_documents
from tickvault.llm.statistics import Counts, collect_counts, count_text, compute_ratios
from tickvault.llm.tasks import sanitized_text, with_computed_columns
from tickvault.llm.trees import TreeEnsemble, sigmoid

_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_stops", "n_words"),
    ("n_other_marks", "n_words"),
    ("n_spaces", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_long_words", "n_words"),
    ("n_doubled_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lower", "word_chars"),
    ("n_upper", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_non_ascii", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_words", "n_lines"),
)
_BINS = 128
_L2 = 1.0
_MIN_GAIN = 1e-3


class QualityModel(NamedTuple):
    """Boosted model: the prior log-odds of label 1 and the trees whose outputs are added to it."""

    prior: float
    trees: TreeEnsemble

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.prior + self.trees.leaf_values(features).sum(axis=1))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = 50_000,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> QualityModel:
    """Train a classifier for ``label`` on the texts of at most ``max_training_rows`` labelled documents.

    If the labels contain only one class, every text scores close to that class. With no labels, every text scores 0.5.
    """
    counts = collect_counts(
        sample_labelled_documents(
            documents, document_labels(labels, label), max_training_rows
        )
    )
    return fit_boosted_trees(
        _build_features(counts), counts["label"], trees, depth, learning_rate
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, using only each row's full ``text``.

    Null texts are scored as empty strings. Duplicate rows are preserved.
    """
    return with_computed_columns(
        documents,
        "score double",
        lambda texts: {
            "score": model.probabilities(_build_features(count_text(texts)))
        },
        sanitized_text(),
    )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> QualityModel:
    """Fit trees by Newton boosting on the logistic loss, growing each level-wise on quantile-binned features."""
    model = QualityModel(
        float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))),
        TreeEnsemble.unsplit(trees, depth),
    )
    if not len(labels):
        return model
    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )
    margins = np.full(len(labels), model.prior)
    row_idx = np.arange(len(labels))

    for feature, threshold, value in zip(*model.trees):
        probs = sigmoid(margins)
        gradient = probs - labels
        hessian = probs * (1 - probs)
        node_idx = np.zeros(len(labels), np.int64)
        for width in 2 ** np.arange(depth):
            best_feature, best_bin = _best_splits(
                node_idx * _BINS + bins, gradient, hessian, width
            )
            level = slice(width - 1, 2 * width - 1)
            feature[level], threshold[level] = (
                best_feature,
                edges[best_feature, best_bin],
            )
            node_idx = 2 * node_idx + (
                bins[best_feature[node_idx], row_idx] > best_bin[node_idx]
            )
        leaf_weights = -np.bincount(node_idx, gradient, 2**depth) / (
            np.bincount(node_idx, hessian, 2**depth) + _L2
        )
        value[2**depth - 1 :] = learning_rate * leaf_weights
        margins += learning_rate * leaf_weights[node_idx]
    return model


def _build_features(counts: Counts) -> np.ndarray:
    return np.column_stack([compute_ratios(counts, _RATIOS), counts["n_words"]])


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of ``_BINS`` quantile bins, midway between distinct values. The last edge is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, _BINS + 1) / _BINS, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _best_splits(
    node_bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin sent left for each node in a level.

    A node with no gain above ``_MIN_GAIN`` sends all bins left. ``node_bins`` holds the flattened (node, bin) index
    for each feature and row.
    """

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(column, weights, num_nodes * _BINS).reshape(num_nodes, _BINS)
            for column in node_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return gradient_sum**2 / (hessian_sum + _L2)

    left = np.array(
        [build_cumulative_histograms(gradient), build_cumulative_histograms(hessian)]
    )
    total = left[..., -1:]
    gains = (
        score_leaf(*left) + score_leaf(*(total - left)) - score_leaf(*total)
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) > _MIN_GAIN, split_bin, _BINS - 1)
