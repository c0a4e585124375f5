"""Tests for source mix targets (against iterative redistribution) and pivotal rounding invariants."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import make_documents_df
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.tables import values
from tickvault.llm import queries, queries_sql
from tickvault.llm.mixing import apply_mix, copies_per_row, pivotal_round, plan_mix


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = dict.fromkeys(sources, Fraction(0))
    excess = Fraction(3, 2) * sum(sizes.values())
    while excess:
        for source, weight in weights.items():
            targets[source] += excess * weight / sum(weights.values())
        over_cap = [source for source in weights if targets[source] > 2 * sizes[source]]
        excess = sum(targets[source] - 2 * sizes[source] for source in over_cap)
        for source in over_cap:
            targets[source] = Fraction(2 * sizes[source])
            del weights[source]
    return targets


def test_each_source_is_within_half_a_document_of_target(spark, corpus):
    mix = queries.source_mix(spark, corpus).toArrow()
    rows_by_source = defaultdict(list)
    for row in mix.to_pylist():
        rows_by_source[row["source"]].append(row)

    assert_same_rows(
        mix.select(["doc_id", "size", "source_size"]),
        run_sql(queries_sql.DOCUMENT_SIZES, corpus),
    )
    targets = reference_targets(
        {source: rows[0]["source_size"] for source, rows in rows_by_source.items()}
    )
    for source, rows in rows_by_source.items():
        assert [row["target"] for row in rows] == pytest.approx(
            [float(targets[source])] * len(rows)
        )
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)


def test_pivotal_rounding_preserves_expectations_and_totals():
    sizes = np.array([1, 40, 7, 0, 300, 7, 90])
    probabilities = np.array([0.1, 0.5, 0.9, 0.3, 0.2, 1, 0.65])
    trials = 20_000
    groups = np.repeat(np.arange(trials), 7)
    seeds = np.arange(7 * trials, dtype=np.uint64)

    rounded = pivotal_round(
        groups, np.tile(sizes, trials), np.tile(probabilities, trials), seeds
    ).reshape(trials, 7)

    assert rounded.mean(axis=0) == pytest.approx(probabilities, abs=0.012)
    assert np.allclose(rounded @ sizes, probabilities @ sizes)
    assert ((rounded > 0) & (rounded < 1)).sum(axis=1).max() == 1


def test_deep_rounding_tree_meets_targets_regardless_of_partitioning(spark):
    sources = [
        "hot" if i % 3 else ("small", None, "unnamed")[i % 9 // 3] for i in range(900)
    ]
    docs = make_documents_df(
        spark, ["w " * (i % 10) for i in range(900)], source=sources
    )

    def collect_plan(num_partitions: int, seed: int = 0) -> list:
        plan_df = plan_mix(
            docs.repartition(num_partitions),
            {"hot": 5, "small": 3, None: 2},
            0.5,
            seed=seed,
            fan_in=10,
        )
        return sorted(
            values(copies_per_row(plan_df), "doc_id", "source", "size", "copies")
        )

    plan_rows = collect_plan(1)
    sampled_sizes = Counter()
    for _, source, size, copies in plan_rows:
        sampled_sizes[source] += size * copies

    assert sampled_sizes == pytest.approx(
        {"hot": 1012.5, "small": 607.5, None: 405, "unnamed": 0}, abs=4.5
    )
    assert plan_rows == collect_plan(7) != collect_plan(7, seed=1)


def test_apply_mix_replicates_full_rows_according_to_plan(spark, odd_corpus):
    docs = queries.read_corpus(spark, odd_corpus)
    plan_df = queries.plan_standard_mix(docs)

    mixed = apply_mix(docs, plan_df).toArrow()

    assert mixed.column_names == docs.columns
    expected_ids = [
        doc_id
        for doc_id, copies in values(plan_df, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert Counter(mixed["doc_id"].to_pylist()) == Counter(expected_ids)


def test_copies_are_split_across_duplicate_rows_and_oversampling_is_capped(spark):
    docs = make_documents_df(spark, ["w"] * 10, doc_id=[1] * 10)

    assert (
        sorted(values(copies_per_row(plan_mix(docs, [1], share=1.3)), "copies"))
        == [1] * 7 + [2] * 3
    )
    assert apply_mix(docs, plan_mix(docs, [1], share=9)).count() == 20
    with pytest.raises(ValueError, match="weights"):
        plan_mix(docs, [1, -1])
