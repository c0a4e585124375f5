"""Parse, search and summarise the workflow scheduler's task logs.

A *structured* line has the format ``[yyyy-MM-ddTHH:mm:ss.SSS+/-hhmm] {origin} LEVEL - message`` and a valid
timestamp. Any other line, such as part of a stack trace, continues the previous entry. Log shippers may deliver a
line more than once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    length,
    lit,
    max_by,
    regexp_extract,
    split_part,
    struct,
    substr,
    substring,
    when,
)

from tickvault.execution import materialize, once
from tickvault.functions.text import extract_partition_value
from tickvault.functions.times import HOUR
from tickvault.operators.gaps import find_gaps
from tickvault.operators.joins import range_join_gaps
from tickvault.operators.quotes import TIME_COLUMN
from tickvault.operators.series import SeriesSpec, with_running_aggregate
from tickvault.rules import SCHEDULER_JOB, STALL_LOOKBACK

LINE_KEY = ["path", "line_no"]
ERROR_PATTERN = "(?i)timeout|error"

_LINE_PREFIX_PATTERN = (
    r"\A\[\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}\] \{[^}]*\} [A-Z]+ - "
)
_TIMESTAMP_LENGTH = len("yyyy-MM-ddTHH:mm:ss.SSS+hhmm")
_ATTEMPT_PATH_PATTERN = (
    r"\Adag_id=([^/]+)/run_id=([^/]+)/task_id=([^/]+)/attempt=(\d{1,9})\.log\z"
)
_LINES_PER_SLICE = 10_000


def parse_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from ``.log`` files and parse ``logged_at``, ``level`` and ``message`` from the structured ones."""
    prefix = when(col("logged_at").isNotNull(), col("head"))
    return (
        lines.where(col("path").endswith(".log"))
        .withColumn("head", once(regexp_extract("line", _LINE_PREFIX_PATTERN, 0)))
        .withColumn(
            "logged_at",
            once(substring("head", 2, _TIMESTAMP_LENGTH).try_cast("timestamp")),
        )
        .withColumns(
            {
                "level": split_part(prefix, lit(" "), lit(-3)),
                "message": substr("line", length(prefix) + 1),
            }
        )
        .drop("head")
    )


def label_lines(lines: DataFrame, job: str = SCHEDULER_JOB) -> DataFrame:
    """Add the labels used to query log lines in a log store."""
    return parse_lines(lines).select(
        *LINE_KEY, lit(job).alias("job"), *_task_labels(), "logged_at", "level", "line"
    )


def search_lines(lines: DataFrame, pattern: str = ERROR_PATTERN) -> DataFrame:
    """Return lines matching the regex ``pattern``, each with the timestamp of its log entry."""
    # Non-matching lines drop their text but keep their timestamp, which is forward-filled to continuation lines.
    relevant_lines = (
        parse_lines(lines)
        .select(
            *LINE_KEY,
            "logged_at",
            once(when(col("line").rlike(pattern), col("line"))).alias("line"),
        )
        .dropna(how="all", subset=["logged_at", "line"])
        .distinct()
    )
    entry = when(col("logged_at").isNotNull(), struct("line_no", "logged_at"))
    series_spec = SeriesSpec(
        ["path"], ["line_no"], floor(col("line_no") / _LINES_PER_SLICE)
    )
    return (
        with_running_aggregate(relevant_lines, series_spec, "entry", F.max, entry)
        .where(col("line").isNotNull())
        .select(*LINE_KEY, *_task_labels(), "entry.logged_at", "line")
    )


def summarise_task_attempts(lines: DataFrame) -> DataFrame:
    """Return each task attempt's line count, time range, error count and last outcome (``UNKNOWN`` if unreported)."""
    message = col("message")
    succeeded = when(message == "task ended: SUCCESS", True).when(
        message == "task ended: FAILED", False
    )
    last_succeeded = max_by(
        "succeeded", when(col("succeeded").isNotNull(), col("line_no"))
    )
    dag_id, run_id, task_id, attempt = (
        regexp_extract("path", _ATTEMPT_PATH_PATTERN, group) for group in range(1, 5)
    )
    return (
        parse_lines(lines.where(col("path").rlike(_ATTEMPT_PATH_PATTERN)))
        .select(
            *LINE_KEY,
            "logged_at",
            (col("level") == "ERROR").alias("is_error"),
            succeeded.alias("succeeded"),
        )
        .distinct()
        .groupBy("path")
        .agg(
            dag_id.alias("dag_id"),
            run_id.alias("run_id"),
            task_id.alias("task_id"),
            attempt.cast("int").alias("attempt"),
            count("*").alias("lines"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            count_if("is_error").alias("errors"),
            when(last_succeeded, "SUCCESS")
            .when(~last_succeeded, "FAILED")
            .otherwise("UNKNOWN")
            .alias("outcome"),
        )
    )


def diagnose_stalls(
    quotes: DataFrame, lines: DataFrame, gap_threshold: timedelta = STALL_LOOKBACK
) -> DataFrame:
    """Return each gap in the quote table with the error count and the first error logged during it."""
    stalls = materialize(find_gaps(quotes, [], TIME_COLUMN, gap_threshold))
    errors = (
        parse_lines(lines)
        .where(col("level") == "ERROR")
        .select("logged_at", *LINE_KEY, "message")
    )
    error_summary = (
        range_join_gaps(errors.distinct(), stalls, [], "logged_at", HOUR)
        .groupBy("gap_start", "path")
        .agg(count("*").alias("errors"), F.min(struct(*errors.columns)).alias("first"))
        .groupBy("gap_start")
        .agg(
            F.sum("errors").alias("errors"),
            count("*").alias("files"),
            F.min("first").alias("first"),
        )
    )
    return stalls.join(error_summary, "gap_start", "left").select(
        col("gap_start").alias("stall_start"),
        col("gap_end").alias("stall_end"),
        coalesce("errors", lit(0)).alias("errors"),
        coalesce("files", lit(0)).alias("files"),
        col("first.logged_at").alias("first_error_at"),
        col("first.message").alias("first_error"),
    )


def _task_labels() -> list[Column]:
    return [
        extract_partition_value("path", name).alias(name)
        for name in ("dag_id", "task_id")
    ]
