"""Tests for pruned inner-product search against brute-force pairwise scoring."""

from unittest.mock import patch

import numpy as np
import pytest

from tests.support.comparison import assert_matches_sql
from tests.support.tables import values
from tickvault.llm import queries, queries_sql, search


def brute_force_top_k(
    query_ids, query_vectors, ids, vectors, k: int
) -> list[tuple[int, int, int]]:
    return [
        (query, candidate, -neg_score)
        for query, scores in zip(query_ids, query_vectors @ vectors.T)
        for neg_score, candidate in sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query
        )[:k]
    ]


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(enumerate(vectors), "vec_id long, vector array<long>")


def test_top_embedding_matches_equal_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.top_embedding_matches(spark, corpus),
        queries_sql.TOP_EMBEDDING_MATCHES,
        corpus,
    )


@pytest.mark.parametrize(
    ("kind", "scored_share"),
    [
        ("even", 0.3),
        ("uneven lengths", 0.06),
        ("ties", 1),
        ("copies", 0.02),
        ("opposed", 1),
    ],
)
def test_pruning_skips_pairs_without_changing_results(kind, scored_share):
    rng = np.random.default_rng(3)
    vectors = rng.normal(scale=20, size=(3000, 24))
    vectors = {
        "even": vectors,
        "uneven lengths": vectors * rng.lognormal(size=(3000, 1)),
        "ties": vectors[:, :3] / 20,
        "copies": vectors[np.arange(3000) % 3],
        "opposed": -np.abs(vectors),
    }[kind].astype(np.int64)
    ids = rng.permutation(3000)
    query_vectors = -vectors[:40] if kind == "opposed" else vectors[:40]

    with patch.object(
        search, "exact_scores", wraps=search.exact_scores
    ) as exact_scores_spy:
        matches = search.search_top_k(
            ids[:40], query_vectors, ids, vectors, k=10, skip_own_id=True
        )

    assert list(zip(ids[matches.query], *matches[1:])) == brute_force_top_k(
        ids[:40], query_vectors, ids, vectors, 10
    )
    assert (
        sum(len(call.args[1]) for call in exact_scores_spy.call_args_list)
        <= scored_share * 40 * 3000
    )


def test_search_with_many_small_tiles_matches_brute_force(spark):
    vectors = np.random.default_rng(4).integers(-3, 4, (150, 5))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, vectors.tolist())

    matches_df = search.top_inner_products(
        vectors_df.where("vec_id < 30"), vectors_df, k=7, block_components=64 * 40
    )

    ranked = [
        (query, candidate, score)
        for query, _, candidate, score in sorted(values(matches_df))
    ]
    assert ranked == brute_force_top_k(range(30), vectors[:30], range(150), vectors, 7)


def test_later_rounds_skip_finished_queries_without_losing_matches(spark):
    rng = np.random.default_rng(5)
    vectors = (
        rng.normal(scale=20, size=(2000, 6)) * rng.lognormal(sigma=1.5, size=(2000, 1))
    ).astype(np.int64)
    vectors_df = make_vectors_df(spark, vectors.tolist())

    with patch.object(search, "search_tiles", wraps=search.search_tiles) as search_spy:
        matches_df = search.top_inner_products(
            vectors_df.where("vec_id < 12"), vectors_df, k=5, block_components=64 * 20
        )

    ranked = [
        (query, candidate, score)
        for query, _, candidate, score in sorted(values(matches_df))
    ]
    assert ranked == brute_force_top_k(range(12), vectors[:12], range(2000), vectors, 5)
    assert search_spy.call_count > 1
    assert (
        sum(
            call.args[0].count() * call.args[1].count()
            for call in search_spy.call_args_list
        )
        < 0.2 * 12 * 2000
    )


def test_lowest_norm_candidates_can_win_or_tie_in_final_round(spark):
    vectors = np.array([[0, 0], [-1, -1], [1, 0], *([1, y] for y in range(1, 60))])
    vectors_df = make_vectors_df(spark, vectors.tolist())

    matches_df = search.top_inner_products(
        vectors_df.where("vec_id < 3"), vectors_df, k=3, block_components=64 * 6
    )

    ranked = [
        (query, candidate, score)
        for query, _, candidate, score in sorted(values(matches_df))
    ]
    assert ranked == brute_force_top_k(
        range(3), vectors[:3], range(len(vectors)), vectors, 3
    )


def test_duplicate_candidates_are_capped_at_k_without_changing_results(spark):
    ids = [0, 1, 2, 3, *[4] * 500]
    vectors = np.array([[1, 0], [-1, 0], [9, 9], [0, 1], *[[5, 5]] * 500])
    vectors_df = spark.createDataFrame(
        zip(ids, vectors.tolist()), "vec_id long, vector array<long>"
    )

    with patch.object(search, "search_tiles", wraps=search.search_tiles) as search_spy:
        matches_df = search.top_inner_products(
            vectors_df.where("vec_id < 2"), vectors_df, k=4
        )

    ranked = [
        (query, candidate, score)
        for query, _, candidate, score in sorted(values(matches_df))
    ]
    assert ranked == brute_force_top_k(range(2), vectors[:2], ids, vectors, 4)
    assert [call.args[1].count() for call in search_spy.call_args_list] == [4 + 4]


def test_handles_short_empty_and_overflowing_vectors(spark):
    vectors_df = make_vectors_df(
        spark,
        [
            [2**40, 1],
            [2**40],
            [],
            [-(2**40), 5],
            [2**20, 1],
            [2**20, 2, 9],
            None,
            [1, None],
        ],
    )

    matches_df = search.top_inner_products(
        vectors_df.where("vec_id = 0"), vectors_df, k=20
    )

    assert sorted(values(matches_df, "rank", "vec_id", "score")) == [
        (1, 1, 2**63 - 1),
        (2, 5, 2**60 + 2),
        (3, 4, 2**60 + 1),
        (4, 2, 0),
        (5, 3, -(2**63)),
    ]
