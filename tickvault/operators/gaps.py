"""Gap detection and sessionization for time series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, lit

from tickvault.execution import materialize
from tickvault.functions.times import DAY, floor_time
from tickvault.operators.series import SeriesSpec, with_running_aggregate


def build_activity_spans(
    df: DataFrame, keys: Sequence[str], time_column: str, bucket_width: timedelta
) -> DataFrame:
    """Aggregate rows to ``first_at``, ``last_at`` and ``rows`` per key and time bucket.

    A gap of at least ``bucket_width`` cannot fit within one bucket, so all such gaps fall between spans. The span
    count per key is bounded by the time range regardless of row count (52,560 a year for ten-minute buckets), so
    spans are safe to sort.
    """
    return (
        df.groupBy(*keys, floor_time(time_column, bucket_width).alias("_bucket"))
        .agg(
            F.min(time_column).alias("first_at"),
            F.max(time_column).alias("last_at"),
            count("*").alias("rows"),
        )
        .drop("_bucket")
    )


def find_gaps_between_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gap after each span as ``gap_start`` and ``gap_end``. ``gap_end`` is null for the last span."""
    if keys:
        spans = spans.withColumn(
            "gap_end",
            lead("first_at").over(Window.partitionBy(*keys).orderBy("first_at")),
        )
    else:
        # With no partition key, slice by day to distribute the spans across tasks.
        series_spec = SeriesSpec([], ["first_at"], floor_time("first_at", DAY))
        spans = with_running_aggregate(
            materialize(spans),
            series_spec,
            "gap_end",
            F.min,
            col("first_at"),
            exclusive=True,
            backwards=True,
        )
    return spans.select(*keys, col("last_at").alias("gap_start"), "gap_end")


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_column: str, gap_threshold: timedelta
) -> DataFrame:
    """Find consecutive timestamps per key that are strictly more than ``gap_threshold`` apart."""
    gaps = find_gaps_between_spans(
        build_activity_spans(df, keys, time_column, gap_threshold), keys
    )
    return gaps.where(col("gap_end") > col("gap_start") + lit(gap_threshold))


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart. The output keeps the span schema."""
    span_window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_apart", col("first_at") > previous_max_end + lit(max_gap))
        .withColumn("_stretch", count_if("_apart").over(span_window))
        .groupBy(*keys, "_stretch")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("rows").alias("rows"),
        )
        .drop("_stretch")
    )
