"""Tests that compare the bucketed and partitioned ordering operators with plain Python results."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, spark_partition_id

from tests.support.tables import values
from tickvault.operators.components import connected_components
from tickvault.operators.ranking import number_rows, with_running_total
from tickvault.operators.series import (
    SeriesSpec,
    slice_evenly,
    mark_runs,
    with_running_aggregate,
)


@pytest.fixture(scope="module")
def steps():
    """Return two sorted (key, time, value) series with long runs and gaps that span entire buckets."""
    rng = Random(1)
    times = sorted(rng.sample(range(300), 150) + rng.sample(range(600, 700), 50))
    return [
        (key, time, (time // 45 + (rng.random() < 0.05)) % 3)
        for key in "ab"
        for time in times
    ]


@pytest.fixture(scope="module")
def rows(spark, steps):
    return spark.createDataFrame(
        Random(2).sample(steps, len(steps)), "key string, time int, value int"
    )


def make_bucketed_series() -> SeriesSpec:
    return SeriesSpec(["key"], ["time"], floor(col("time") / 10))


def test_row_numbers_follow_sort_order_across_partitions(spark):
    numbered_df = number_rows(
        spark.range(50_000, numPartitions=7), "number", [desc("id")], start=10
    )

    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert numbered_df.where("number != 50009 - id").isEmpty()


def test_unordered_row_numbers_are_contiguous_with_empty_partitions(spark):
    sparse_df = spark.range(100, numPartitions=10).where(
        "id BETWEEN 25 AND 34 OR id = 77"
    )

    assert sorted(values(number_rows(sparse_df, "number"), "number")) == list(
        range(1, 12)
    )


def test_row_numbers_are_materialized_and_not_recomputed_from_source(spark, tmp_path):
    spark.range(1000, numPartitions=3).write.parquet(str(tmp_path / "rows"))
    numbered_df = number_rows(spark.read.parquet(str(tmp_path / "rows")), "number")
    for file in (tmp_path / "rows").glob("*.parquet"):
        file.write_bytes(b"damaged on purpose")

    assert sorted(values(numbered_df, "number")) == list(range(1, 1001))


def test_running_total_spans_partitions(spark):
    totals_df = with_running_total(
        spark.range(50_000, numPartitions=7), "total", "id", ["id"]
    )

    assert totals_df.where("total != id * (id + 1) / 2").isEmpty()


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_sum_spans_buckets(rows, steps, exclusive, backwards):
    expected = {}
    for key in "ab":
        series = sorted((step for step in steps if step[0] == key), reverse=backwards)
        running_sums = list(accumulate(value for _, _, value in series))
        expected |= dict(
            zip(
                series,
                [None, *running_sums[:-1]] if exclusive else running_sums,
                strict=True,
            )
        )

    result_df = with_running_aggregate(
        rows,
        make_bucketed_series(),
        "sum",
        F.sum,
        col("value"),
        exclusive=exclusive,
        backwards=backwards,
    )

    assert {row[:3]: row[3] for row in values(result_df)} == expected


@pytest.mark.parametrize("even", [False, True])
def test_runs_span_buckets(rows, steps, even):
    expected, previous = [], (None, None)
    for key, time, value in steps:
        if (key, value) != previous:
            run_start = time
            run_number = expected[-1][-1] + 1 if key == previous[0] else 1
        expected.append((key, time, value, run_start, run_number))
        previous = key, value

    df_and_spec = (
        slice_evenly(rows, ["key"], ["time"])
        if even
        else (rows, make_bucketed_series())
    )
    runs_df = mark_runs(
        *df_and_spec, "value", begins=lambda prev, curr: ~curr.eqNullSafe(prev)
    )

    assert (
        sorted(values(runs_df, "key", "time", "value", "run_start", "run_number"))
        == expected
    )


def test_connected_components_handles_long_chains_and_star_graph(spark):
    nodes = Random(3).sample(range(1000), 600)
    chains = [nodes[:400], nodes[400:402]]
    hub, *spokes = nodes[402:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    edges += [(hub, spoke) for spoke in spokes] + [(hub, hub), edges[0][::-1]]

    roots = values(
        connected_components(spark.createDataFrame(edges, "node int, peer int"))
    )

    components = [*chains, [hub, *spokes]]
    assert sorted(roots) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
