"""Tests for row replication with heavily skewed repeat counts."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from tests.support.tables import values
from tickvault.llm.copies import explode_repeats, repeat_rows


def test_repeat_indices_are_contiguous_across_batches(spark):
    counts = [1, 2, 2**14, 2**14 + 1, 50_000]
    exploded_df = explode_repeats(
        spark.createDataFrame(enumerate(counts), "key long, times long"), "times"
    )

    index_stats_df = exploded_df.groupBy("key").agg(
        F.count("*"), count_distinct("place"), F.min("place"), F.max("place")
    )

    assert sorted(values(index_stats_df)) == [
        (key, count, count, 0, count - 1) for key, count in enumerate(counts)
    ]


def test_hot_key_copies_are_distributed_across_partitions(spark):
    input_df = spark.createDataFrame(
        [(1, "often"), (1, "often"), (2, "once"), (3, "never")], "id long, place string"
    )
    plan_df = spark.createDataFrame(
        [(1, 2, 10**6), (3, 1, 0)], "key long, rows long, copies long"
    )

    counts_df = (
        repeat_rows(input_df, col("id"), plan_df)
        .groupBy("place", spark_partition_id())
        .count()
    )

    partition_counts = values(counts_df, "place", "count")
    hot_key_counts = [count for label, count in partition_counts if label == "often"]
    assert [row for row in partition_counts if row[0] != "often"] == [("once", 1)]
    assert sum(hot_key_counts) == 10**6
    assert max(hot_key_counts) < 10**6 / 3
