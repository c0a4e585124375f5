"""Convert files landed by the pollers and the scheduler into job input tables.

Each response file holds one response body. Metadata is encoded in directory names: ``status=``, ``page=``,
``asset_id=``, ``days=``, and the UTC request time, as in ``poll=20250201T093000``. The ``poll`` label is required to
group a poll's pages into one snapshot; files without it fall back to their modification time. Files must be fully
written when they appear.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    try_to_timestamp,
    url_decode,
)

from tickvault.execution import lookup, materialize
from tickvault.functions.text import extract_partition_value
from tickvault.operators.ranking import number_rows
from tickvault.sources.datasets import get_file_source_options
from tickvault.sources.versions import get_qualified_path


def read_files(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Read files recursively, one row per file: ``path`` relative to ``landing_dir``, ``modified_at`` and ``body``."""
    reader = (
        spark.readStream.options(**get_file_source_options(spark))
        if streaming
        else spark.read
    )
    return reader.text(landing_dir, wholetext=True, recursiveFileLookup=True).select(
        _relative_path(spark, landing_dir),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("body"),
    )


def to_poll_responses(files: DataFrame, first_id: int = 1) -> DataFrame:
    """Convert files to listing or second-provider responses, with ids starting at ``first_id``."""
    return _to_responses(files, first_id).select(
        "response_id",
        col("called_at").alias("fetched_at"),
        _parse_int_path_label("page", 1).alias("page"),
        "status_code",
        "body",
    )


def to_history_responses(files: DataFrame) -> DataFrame:
    """Convert files under ``asset_id=`` directories to price-history responses."""
    return _to_responses(files, 1).select(
        "response_id",
        extract_partition_value("path", "asset_id").alias("asset_id"),
        _parse_int_path_label("days", 1).alias("days_asked"),
        col("called_at").alias("requested_at"),
        "status_code",
        "body",
    )


def stream_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Stream lines from ``.log`` files recursively, each with its ``path`` and file split offset (``split``)."""
    reader = spark.readStream.options(**get_file_source_options(spark))
    return reader.text(
        log_dir, recursiveFileLookup=True, pathGlobFilter="*.log", lineSep="\n"
    ).select(
        _relative_path(spark, log_dir),
        col("_metadata.file_block_start").alias("split"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


def add_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Number the lines in a ``stream_log_files`` batch, returning ``path``, ``line_no`` and ``line``.

    No single task has to hold an entire file.
    """
    lines = materialize(batch_df.withColumn("place", monotonically_increasing_id()))
    split_stats = lines.groupBy("path", "split").agg(
        F.min("place").alias("first"), count("*").alias("lines")
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("path").orderBy("split")
    ) - col("lines")
    line_offsets = lookup(
        split_stats.select(
            "path", "split", (preceding_line_count + 1 - col("first")).alias("shift")
        )
    )
    return lines.join(line_offsets, ["path", "split"]).selectExpr(
        "path", "int(place + shift) AS line_no", "line"
    )


def _relative_path(spark: SparkSession, base_dir: str) -> Column:
    # Spark reports file paths as URIs, where "+" is literal. Escape it so it is not decoded as a space.
    full_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return substr(full_path, lit(len(get_qualified_path(spark, base_dir)) + 2)).alias(
        "path"
    )


def _to_responses(files: DataFrame, first_id: int) -> DataFrame:
    poll_timestamp = try_to_timestamp(
        extract_partition_value("path", "poll"), lit("yyyyMMdd'T'HHmmss")
    )
    responses = files.withColumns(
        {
            "called_at": coalesce(poll_timestamp, "modified_at"),
            "status_code": _parse_int_path_label("status", 200),
        }
    )
    return number_rows(responses, "response_id", ["modified_at", "path"], first_id)


def _parse_int_path_label(label: str, default: int) -> Column:
    return coalesce(extract_partition_value("path", label), lit(str(default))).try_cast(
        "int"
    )
