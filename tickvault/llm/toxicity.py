"""Toxicity classifier: FTRL-proximal logistic regression (McMahan et al., 2013) on hashed word n-grams and skip-grams.

Online learning is sequential, so a bounded sample is partitioned into shards of bounded size. Each task trains on one
shard, and Spark averages the weights. L1 regularization sets most weights to exactly zero, so the model is a short
sorted list even though features are hashed to 32 bits, which makes collisions unlikely even for long texts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, pmod

from tickvault.execution import materialize
from tickvault.llm.arrays import RaggedArray, run_starts, splitmix64
from tickvault.llm.labels import document_labels, sample_labelled_documents
from tickvault.llm.tasks import (
    iter_block_slices,
    prepare_workers,
    sanitized_text,
    with_computed_columns,
)
from tickvault.llm.trees import sigmoid
from tickvault.llm.words import normalize_texts, split_words

# Every text has this feature; its weight is the intercept.
_INTERCEPT = 0
# Word distances for pair features: bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` are the regularization strengths. A shard drops features that occur in fewer than
    ``min_documents`` of its texts. Each step masks a ``dropout`` fraction of a text's features, so a rare toxic word
    is learned even if it always co-occurs with a common one.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1
    epochs: int = 8
    min_documents: int = 3
    dropout: float = 0.5


class ToxicityModel(NamedTuple):
    """A sparse linear model: feature hashes in ascending order, and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        indices = _lookup_feature_indices(
            pd.Index(self.features), hashed_features(texts)
        )
        return sigmoid(indices.sums(self.weights[indices.values]))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_training_rows: int = 40_000,
    shard_bytes: int = 16 * 2**20,
    max_weights: int = 2**18,
    config: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a classifier for ``label`` on the full text of at most ``max_training_rows`` labelled documents.

    The model keeps up to ``max_weights`` weights with the largest magnitude, at 12 bytes each, and is independent of
    the input partitioning. If there is no labelled text, the model is empty and ``score_toxicity`` scores 0.
    """
    prepare_workers(documents.sparkSession)
    sample = materialize(
        sample_labelled_documents(
            documents, document_labels(labels, label), max_training_rows
        )
    )
    num_shards = (
        1 + (sample.agg(F.sum(octet_length("text"))).first()[0] or 0) // shard_bytes
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            shard = pa.Table.from_batches(batches).sort_by("doc_id")
            model = fit_shard(
                shard["text"].combine_chunks(), shard["label"].to_numpy(), config
            )
            yield pa.record_batch(
                {"feature": model.features.astype(np.int64), "weight": model.weights}
            )

    weights = (
        sample.repartitionById(num_shards, pmod(F.hash("doc_id"), lit(num_shards)))
        .mapInArrow(fit_partition, "feature long, weight double")
        .groupBy("feature")
        # Sum as decimals so the result does not depend on row order.
        .agg(
            (
                F.sum(col("weight").cast("decimal(20, 10)")).cast("double") / num_shards
            ).alias("weight")
        )
        .orderBy(desc(F.abs("weight")), "feature")
        .limit(max_weights)
        .toArrow()
        .sort_by("feature")
    )
    return ToxicityModel(
        weights["feature"].to_numpy().astype(np.uint32), weights["weight"].to_numpy()
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``: the probability of label 1, based only on the full ``text``.

    Each feature counts once regardless of text length, so clean text around a toxic passage does not dilute the
    score. Null or empty text is scored with the intercept only, and duplicate rows are each scored.
    """
    if not len(model.weights):
        return documents.withColumn("score", lit(0.0))
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        documents,
        "score double",
        lambda texts: {"score": broadcast_model.value.probabilities(texts)},
        sanitized_text(),
    )


def hashed_features(texts: pa.Array) -> RaggedArray:
    """Return each text's distinct 32-bit feature hashes in ascending order, ignoring case and punctuation."""
    words = split_words(normalize_texts(texts)).hashes()
    prefixes = words.row_numbers().view(np.uint64) << 32
    text_keys = np.arange(len(texts) + 1, dtype=np.uint64) << 32
    keys = [text_keys[:-1] | _INTERCEPT, prefixes | (words.values >> 32)]
    left_hashes = splitmix64(words.values)
    for distance in _PAIR_DISTANCES:
        pair_hashes = splitmix64(
            left_hashes[:-distance] + words.values[distance:] + np.uint64(distance)
        )
        keys.append(
            (prefixes[distance:] | (pair_hashes >> 32))[
                prefixes[:-distance] == prefixes[distance:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_starts(keys)]
    return RaggedArray(keys.astype(np.uint32), np.searchsorted(keys, text_keys))


def fit_shard(texts: pa.Array, labels: np.ndarray, config: FtrlConfig) -> ToxicityModel:
    """Fit a model on one shard.

    Each feature is scaled by its absolute log-count ratio between the classes (Wang and Manning, 2012), so the many
    common words in a text do not outweigh the few discriminative ones. The returned weights include this scaling.
    """
    feature_blocks = [
        hashed_features(texts[block_slice]) for block_slice in iter_block_slices(texts)
    ]
    features = pd.Index(_frequent_features(feature_blocks, config.min_documents))
    examples = [
        example
        for block in feature_blocks
        for example in _lookup_feature_indices(features, block)
    ]

    counts = np.zeros((2, len(features)))
    for example, label in zip(examples, labels):
        counts[label, example] += 1
    class_priors = (np.bincount(labels, minlength=2)[:, None] + 1) / (len(labels) + 2)
    clean_log_counts, toxic_log_counts = np.log(counts / class_priors + 1)
    scales = np.abs(toxic_log_counts - clean_log_counts)
    scales[_INTERCEPT] = max(scales.max(), 1)

    weights = fit_ftrl_proximal(examples, labels, scales, config) * scales
    return ToxicityModel(features.to_numpy()[weights != 0], weights[weights != 0])


def fit_ftrl_proximal(
    examples: list[np.ndarray],
    labels: np.ndarray,
    scales: np.ndarray,
    config: FtrlConfig,
) -> np.ndarray:
    """Fit weights with online FTRL-proximal. Each example lists feature indices, whose fixed values are in ``scales``."""
    alpha = config.alpha
    beta = config.beta
    l1 = config.l1
    l2 = config.l2
    linear_terms = np.zeros(len(scales))
    gradient_norms = np.zeros(len(scales))

    def compute_weights(linear_term: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (linear_term.clip(-l1, l1) - linear_term) / ((beta + norm) / alpha + l2)

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for row in rng.permutation(len(examples)):
            active = examples[row].astype(np.intp)
            active = active[
                (rng.random(len(active)) >= config.dropout) | (active == _INTERCEPT)
            ]
            linear_term, norm, scale = (
                linear_terms[active],
                gradient_norms[active],
                scales[active],
            )
            weights = compute_weights(linear_term, norm)
            gradient = (sigmoid((weights * scale).sum()) - labels[row]) * scale
            gradient_norms[active] = new_norm = np.sqrt(norm**2 + gradient**2)
            linear_terms[active] = (
                linear_term + gradient - (new_norm - norm) / alpha * weights
            )
    return compute_weights(linear_terms, gradient_norms)


def _frequent_features(blocks: list[RaggedArray], min_documents: int) -> np.ndarray:
    all_features = np.concatenate(
        [
            np.full(min_documents, _INTERCEPT, np.uint32),
            *(block.values for block in blocks),
        ]
    )
    all_features.sort()
    shifted = all_features[min_documents - 1 :]
    frequent = shifted[shifted == all_features[: len(shifted)]]
    return frequent[run_starts(frequent)]


def _lookup_feature_indices(
    feature_index: pd.Index, features: RaggedArray
) -> RaggedArray:
    """Map each text's features to their positions in ``feature_index``, dropping unknown features."""
    positions = feature_index.get_indexer(features.values).astype(np.int32)
    return RaggedArray(positions, features.offsets).where(positions >= 0)
