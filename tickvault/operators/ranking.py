"""Top-N selection and row numbering without shuffling a whole table or key to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tickvault.execution import materialize

Order = Sequence[Column | str]

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_PARTITION_ROW_MASK = 2**33 - 1


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows with a 1-based ``position``. Only those rows are numbered in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``position``.

    Spark limits each group to ``n`` rows before the shuffle, so hot keys do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, ordered by the ``order_by`` columns."""
    return top_n_per_group(df, keys, [desc(column) for column in order_by], 1).drop(
        "position"
    )


def last_non_null(value_col: str, order_by: Sequence[str]) -> Column:
    """Aggregate to the last non-null value of ``value_col``, ordered by the ``order_by`` columns."""
    return max_by(value_col, when(col(value_col).isNotNull(), struct(*order_by)))


def number_rows(
    df: DataFrame, output_col: str, order_by: Order = (), start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, following ``order_by`` or else the existing order with no shuffle.

    Rows are numbered within each partition, then offset by the row count of the preceding partitions. They are
    materialized first, because a recomputed partition might not contain the same rows that were counted.
    """
    if order_by:
        df = df.orderBy(*order_by)
    partition_row_index = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    df = materialize(
        df.withColumns({"_part": spark_partition_id(), output_col: partition_row_index})
    )
    return df.withColumn(
        output_col, col(output_col) + _partition_offset(df, lit(1)) + start
    ).drop("_part")


def with_running_total(
    df: DataFrame, output_col: str, value_col: str, order_by: Order
) -> DataFrame:
    """Add the cumulative sum of integer ``value_col`` over a unique ``order_by``, with offsets as in ``number_rows``."""
    df = materialize(
        df.repartitionByRange(*order_by).withColumn("_part", spark_partition_id())
    )
    partition_running_sum = F.sum(value_col).over(
        Window.partitionBy("_part").orderBy(*order_by)
    )
    return df.withColumn(
        output_col, partition_running_sum + _partition_offset(df, col(value_col))
    ).drop("_part")


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Add an int ``position`` column that numbers all rows by ``order_by``, for display."""
    return number_rows(df, "position", order_by).withColumn(
        "position", col("position").cast("int")
    )


def _partition_offset(df: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over all preceding partitions. Collects one total per partition to the driver."""
    totals = dict(df.groupBy("_part").agg(F.sum(value)).collect())
    offsets = accumulate(
        (
            totals.get(partition_id) or 0
            for partition_id in range(max(totals, default=0))
        ),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]")
