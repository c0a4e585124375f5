"""Skew-resistant window operations for series that may be too large for a single task.

A window over a key's full history sends a hot asset or host to one core. Instead, each series is split into slices
that are sorted in parallel. Only one summary row per slice is sorted across the whole key, and it carries state
forward from the preceding slices. Callers must deduplicate first, since duplicate rows cannot be split across
slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    when,
)

from tickvault.execution import materialize
from tickvault.functions.times import HOUR, floor_time

# Window frame bounds for ``rowsBetween``.
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


class SeriesSpec(NamedTuple):
    """A series partitioned by ``keys`` and sorted by ``order``. ``slice`` splits it and must be non-decreasing."""

    keys: Sequence[str]
    order: Sequence[str]
    slice: Column

    @classmethod
    def hourly(cls, keys: Sequence[str], time_col: str, *tie_breakers: str) -> Self:
        return cls(keys, (time_col, *tie_breakers), floor_time(time_col, HOUR))


def slice_evenly(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, SeriesSpec]:
    """Range-partition rows into slices of roughly equal size, for series where time-based slices would be skewed."""
    df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(df), SeriesSpec(keys, order_by, col("_range"))


def with_running_aggregate(
    df: DataFrame,
    series: SeriesSpec,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    exclusive: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Add the running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the series.

    ``exclusive`` excludes the current row, and ``backwards`` aggregates from the end of the series. To forward-fill
    the latest non-null value, take the running maximum of a struct that starts with the order columns.
    """
    direction = desc if backwards else asc
    df = df.withColumns({"_slice": series.slice, output_col: value})
    preceding_slices_window = (
        Window.partitionBy(*series.keys)
        .orderBy(direction("_slice"))
        .rowsBetween(*PRECEDING_FRAME)
    )
    carry_over_rows = (
        df.groupBy(*series.keys, "_slice")
        .agg(agg_func(output_col).alias(output_col))
        .withColumns(
            {
                output_col: agg_func(output_col).over(preceding_slices_window),
                "_is_row": lit(False),
            }
        )
    )
    slice_window = (
        Window.partitionBy(*series.keys, "_slice")
        .orderBy("_is_row", *map(direction, series.order))
        .rowsBetween(*(PRECEDING_FRAME if exclusive else CUMULATIVE_FRAME))
    )
    return (
        df.withColumn("_is_row", lit(True))
        .unionByName(carry_over_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func(output_col).over(slice_window))
        .where("_is_row")
        .drop("_slice", "_is_row")
    )


def mark_runs(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    begins: Callable[[Column, Column], Column],
) -> DataFrame:
    """Split each series with non-null keys into runs of consecutive rows, each lasting until the next one starts.

    The predicate ``begins(previous, current)`` compares adjacent values to detect the start of a run; ``previous`` is
    null on the first row of a series. Adds a 1-based ``run_number`` and ``run_start``, the value of the first order
    column on the run's first row. Rows before the first run get 0 and null respectively.
    """
    slice_keys = [*series.keys, "_slice"]
    time_col = series.order[0]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*series.order)
    cumulative_window = slice_window.rowsBetween(*CUMULATIVE_FRAME)
    sliced_rows = (
        df.withColumn("_slice", series.slice)
        # Filter explicitly, or Spark adds this filter to only one side of the join below and shuffles the rows twice.
        .where(" AND ".join(f"{column} IS NOT NULL" for column in slice_keys))
        .withColumns(
            {
                "_row": row_number().over(slice_window),
                "_previous": lag(value_col).over(slice_window),
            }
        )
        .withColumn(
            "_begun",
            when(
                (col("_row") > 1) & begins(col("_previous"), col(value_col)),
                col(time_col),
            ),
        )
    )

    # Whether a slice's first row starts a run depends on the last row of the previous slice.
    series_window = Window.partitionBy(*series.keys).orderBy("_slice")
    preceding_slices_window = series_window.rowsBetween(*PRECEDING_FRAME)
    boundary_run_start = when(
        begins(lag("last").over(series_window), col("first")), col("first_at")
    )
    carry_over_rows = (
        sliced_rows.groupBy(*slice_keys)
        .agg(
            F.min(time_col).alias("first_at"),
            min_by(value_col, "_row").alias("first"),
            max_by(value_col, "_row").alias("last"),
            F.max("_begun").alias("last_begun"),
            count("_begun").alias("begun"),
        )
        .withColumn("opened", boundary_run_start)
        .select(
            *slice_keys,
            coalesce(
                "opened",
                F.max(coalesce("last_begun", "opened")).over(preceding_slices_window),
            ).alias("_start"),
            (
                count("opened").over(series_window)
                + coalesce(F.sum("begun").over(preceding_slices_window), lit(0))
            ).alias("_runs"),
        )
    )
    return (
        sliced_rows.withColumns(
            {
                "run_start": F.max("_begun").over(cumulative_window),
                "run_number": count("_begun").over(cumulative_window),
            }
        )
        .join(carry_over_rows, slice_keys)
        .withColumn("run_start", coalesce("run_start", "_start"))
        .withColumn("run_number", col("run_number") + col("_runs"))
        .drop("_slice", "_row", "_previous", "_begun", "_start", "_runs")
    )
