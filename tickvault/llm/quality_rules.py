"""Quality filtering with two fixed-threshold base rules, followed by an isolation forest on the rule statistics.

Random splits isolate an anomalous document in fewer steps than a normal one (Liu, Ting and Zhou, 2008). Low-quality
documents form large clusters whose members would mask each other, so the forest is trained only on documents labelled
good, and a value far outside a node's training range is isolated at that node.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from tickvault.execution import materialize
from tickvault.llm.labels import document_labels, sample_labelled_documents
from tickvault.llm.statistics import Counts, collect_counts, count_text, compute_ratios
from tickvault.llm.tasks import Columns, sanitized_text, with_computed_columns
from tickvault.llm.trees import TreeEnsemble
from tickvault.operators.joins import prune_to_batch_keys

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Use ratios only, so that length alone never makes a document anomalous.
_RULE_STATISTICS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_marks", "n_words"),
    ("n_other_marks", "n_words"),
    ("n_short_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_upper", "word_chars"),
    ("n_dup_lines", "n_lines"),
)
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, anomaly_score double"
)
# A ratio is isolated immediately if it is outside a node's training range by more than the range's width plus this.
_RANGE_TOLERANCE = 0.05
_SCORE_STEPS = 1000


class IsolationForest(NamedTuple):
    """Isolation trees whose leaves store path lengths. ``reach`` holds each node's lower and upper inlier bounds."""

    trees: TreeEnsemble
    reach: np.ndarray
    rows_per_tree: int

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 or less for inliers, near 1 for rows isolated immediately."""
        if self.rows_per_tree < 2:
            return np.full(len(features), 0.5)
        (lower, upper), path_lengths = self.reach, np.inf
        for depth, level in enumerate(self.trees.descend(features), start=1):
            out_of_range = (level.tested < lower.take(level.nodes)) | (
                level.tested > upper.take(level.nodes)
            )
            path_lengths = np.minimum(
                path_lengths, np.where(out_of_range, depth, np.inf)
            )
        path_lengths = np.minimum(path_lengths, self.trees.value.take(level.children))
        return 2 ** (
            -path_lengths.mean(axis=1) / _average_path_length(self.rows_per_tree)
        )


class QualityRules(NamedTuple):
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = 10_000,
    trees: int = 100,
    rows_per_tree: int = 256,
    false_rejection_cost: float = 2.0,
    seed: int = 0,
) -> QualityRules:
    """Train the forest on at most ``max_training_rows`` documents labelled 1, and calibrate it on all labelled rows.

    The threshold minimizes misclassification cost over documents that pass the base rules: rejecting a good document
    costs ``false_rejection_cost`` and keeping a bad one costs 1. If either class is missing, the forest rejects
    nothing.
    """
    doc_labels = materialize(document_labels(labels, label))
    counts = collect_counts(
        sample_labelled_documents(
            documents, doc_labels.where("label = 1"), max_training_rows
        )
    )
    forest = fit_isolation_forest(
        compute_ratios(counts, _RULE_STATISTICS)[~_fails_base_rules(counts)],
        trees,
        rows_per_tree,
        seed,
    )

    # Score before joining to the labels, so that no text is shuffled regardless of the number of labels.
    texts = documents.select(
        col("doc_id").cast(doc_labels.schema["doc_id"].dataType), "text"
    )
    scored = apply_quality_rules(
        prune_to_batch_keys(texts, doc_labels, ["doc_id"]), QualityRules(forest, np.inf)
    )
    labelled_scores = scored.where(~col("base_failed")).join(doc_labels, "doc_id")
    score_bin = floor(col("anomaly_score") * _SCORE_STEPS)
    histogram = np.zeros((2, _SCORE_STEPS + 1))
    for label_value, bin_idx, num_rows in (
        labelled_scores.groupBy("label", score_bin).count().collect()
    ):
        histogram[label_value, bin_idx] = num_rows
    return QualityRules(forest, _min_cost_threshold(*histogram, false_rejection_cost))


def apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Add or replace the rule counts, ``base_failed``, ``kept`` and ``anomaly_score``, using each row's full ``text``.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or if more than half of
    its words are in repeated trigrams. Other texts are kept if they score below the threshold. Duplicate rows are
    preserved and get identical results.
    """
    return with_computed_columns(
        documents,
        _VERDICT_SCHEMA,
        lambda texts: _evaluate_rules(texts, rules),
        sanitized_text(),
    )


def fit_isolation_forest(
    features: np.ndarray, trees: int, rows_per_tree: int, seed: int
) -> IsolationForest:
    """Fit each tree on a random subsample, splitting at random until rows are isolated or the max depth is reached."""
    rng = np.random.default_rng(seed)
    rows_per_tree = min(rows_per_tree, len(features))
    ensemble = TreeEnsemble.unsplit(trees, max(rows_per_tree - 1, 1).bit_length())
    bounds = np.stack([-ensemble.threshold, ensemble.threshold])

    def split_node(tree: int, node: int, depth: int, rows: np.ndarray) -> None:
        if len(rows) <= 1 or depth == ensemble.depth:
            leftmost_leaf = (node + 1) * 2 ** (ensemble.depth - depth) - 1
            ensemble.value[tree, leftmost_leaf] = depth + _average_path_length(
                len(rows)
            )
            return
        feature = rng.integers(rows.shape[1])
        values = rows[:, feature]
        min_value, max_value = values.min(), values.max()
        threshold = rng.uniform(min_value, max_value)
        margin = max_value - min_value + _RANGE_TOLERANCE
        ensemble.feature[tree, node], bounds[:, tree, node] = feature, (
            min_value - margin,
            max_value + margin,
        )
        if min_value < max_value:
            ensemble.threshold[tree, node] = threshold
            split_node(tree, 2 * node + 2, depth + 1, rows[values > threshold])
        split_node(tree, 2 * node + 1, depth + 1, rows[values <= threshold])

    for tree in range(trees):
        split_node(
            tree,
            0,
            0,
            features[rng.choice(len(features), rows_per_tree, replace=False)],
        )
    return IsolationForest(ensemble, bounds, rows_per_tree)


def _evaluate_rules(texts: pa.Array, rules: QualityRules) -> Columns:
    counts = count_text(texts)
    failed = _fails_base_rules(counts)
    scores = rules.forest.scores(compute_ratios(counts, _RULE_STATISTICS))
    return {
        **counts,
        "base_failed": failed,
        "kept": ~failed & (scores < rules.threshold),
        "anomaly_score": scores,
    }


def _fails_base_rules(counts: Counts) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _average_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return max(num_rows - 1, 0)
    return 2 * (np.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _min_cost_threshold(
    bad_counts: np.ndarray, good_counts: np.ndarray, false_rejection_cost: float
) -> float:
    """Return the minimum-cost threshold for the score histograms of bad and good rows, taking the median on ties."""
    if not bad_counts.any() or not good_counts.any():
        return np.inf
    bad_accepted = np.append(0, bad_counts.cumsum())
    good_accepted = np.append(0, good_counts.cumsum())
    costs = bad_accepted + false_rejection_cost * (good_counts.sum() - good_accepted)
    min_cost_bins = np.flatnonzero(costs == costs.min())
    return float(min_cost_bins[len(min_cost_bins) // 2] / _SCORE_STEPS)
