"""Tests for BagMinHash and near-duplicate classes against brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    prose,
    read_corpus_rows,
)
from tests.support.tables import values
from tickvault.llm import near_duplicates, queries
from tickvault.llm.bagminhash import hash_shingles, compute_signatures
from tickvault.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)


def bag(text: str | None, width: int = 5) -> Counter:
    words = (text or "").encode().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def classes_by_brute_force(ids: list[int | None], texts: list[str | None]) -> Counter:
    bags, inverted_index, labels = (
        list(map(bag, texts)),
        defaultdict(list),
        list(range(len(texts))),
    )
    for row_index, shingle_counts in enumerate(bags):
        for shingle in shingle_counts:
            inverted_index[shingle].append(row_index)
    for left, right in {
        pair
        for rows in set(map(tuple, inverted_index.values()))
        for pair in combinations(rows, 2)
    }:
        if (
            labels[left] != labels[right]
            and weighted_jaccard(bags[left], bags[right]) >= 0.8
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    min_ids = dict(
        sorted(
            (
                (label, doc_id)
                for label, doc_id in zip(labels, ids)
                if doc_id is not None
            ),
            reverse=True,
        )
    )
    return Counter((doc_id, min_ids.get(label)) for doc_id, label in zip(ids, labels))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a", "a a"),
        ("a " * 100, "a " * 37),
        ("a a a b c c", "a b b b b b c c d"),
        (prose(1), prose(2)),
        ("a", "b"),
    ],
    ids=["one and two", "heavy", "mixed", "prose", "disjoint"],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    similarity = weighted_jaccard(bag(one, 1), bag(other, 1))
    num_slots = 4000

    first, second = compute_signatures(
        hash_shingles(pa.array([one, other]), 1), num_slots
    )

    assert (
        abs((first == second).mean() - similarity)
        <= 4 * (similarity * (1 - similarity) / num_slots) ** 0.5
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "a b", "x " * 999, prose(1), prose(2, 70_000)]

    batched = compute_signatures(hash_shingles(pa.array(texts), 5), 150)

    assert batched.tolist() == [
        compute_signatures(hash_shingles(pa.array([text]), 5), 150)[0].tolist()
        for text in texts
    ]


def test_duplicate_classes_match_brute_force(spark, corpus):
    ids, texts = (
        [row[column] for row in read_corpus_rows(corpus)]
        for column in ("doc_id", "text")
    )

    assert Counter(
        values(queries.duplicate_classes(spark, corpus))
    ) == classes_by_brute_force(ids, texts)


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    texts = [
        make_text("a", 104),
        make_text("a", 84),
        make_text("b", 104),
        make_text("b", 83),
        "c d " * 50,
        "c d " * 100,
        "c\nd " * 90,
    ]

    classes_df = near_duplicate_classes(make_documents_df(spark, texts))

    assert [class_id for _, class_id in sorted(values(classes_df))] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
    ]


def test_finds_component_roots_of_long_paths_with_shuffled_nodes():
    path = np.random.default_rng(5).permutation(5000) * 3
    edges = np.delete(np.array([path[:-1], path[1:]]), 1999, axis=1)

    roots = dict(zip(*near_duplicates.find_component_roots(edges)))

    assert [roots[node] for node in path] == [path[:2000].min()] * 2000 + [
        path[2000:].min()
    ] * 3000


def test_chains_dense_clusters_and_shared_passages_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 150)
    chain = [prose(1, 200)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 3, step))
    dense_cluster = [
        apply_random_edits(prose(2, 150), 1 + seed % 5, seed) for seed in range(120)
    ]
    shared_prefix_texts = [
        f"{prose(3, 100)} {prose(100 + seed // 2, 8 + seed % 30)}"
        for seed in range(150)
    ]
    texts = [*chain, *dense_cluster, *shared_prefix_texts, *[prose(2, 150)] * 100]
    Random(0).shuffle(texts)

    with patch.object(
        near_duplicates,
        "_split_into_families",
        wraps=near_duplicates._split_into_families,
    ) as split_spy:
        actual = values(
            near_duplicate_classes(
                make_documents_df(spark, texts), SimilarityConfig(block_shingles=5000)
            )
        )

    assert split_spy.called
    assert Counter(actual) == classes_by_brute_force(list(range(len(texts))), texts)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark, odd_corpus):
    docs = queries.read_corpus(spark, odd_corpus)

    deduplicated = drop_near_duplicates(docs).toArrow()

    assert deduplicated.column_names == docs.columns
    assert Counter(deduplicated["doc_id"].to_pylist()) == Counter(
        [0, *range(3, 41), 39, None]
    )
    assert {
        value
        for column in CONFLICTING_COLUMN_NAMES
        for value in deduplicated[column].to_pylist()
    } == {"extra"}
