"""Platform monitoring plans: task logs, service availability and ingestion continuity."""

from pyspark.sql import DataFrame, SparkSession

from tickvault.execution import work_folder
from tickvault.operators import logs
from tickvault.operators.alerts import availability
from tickvault.sources.datasets import read_rows, read_table, stream_table
from tickvault.streaming.deduplication import ingest_logs
from tickvault.streaming.summaries import maintain_sessions


def ship_task_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log lines into the log store and return its contents."""
    work_dir = work_folder(spark, "logs")
    ingest_logs(
        stream_table(spark, data_dir, "log_lines", work_dir),
        f"{work_dir}/store",
        f"{work_dir}/progress",
    )
    return read_rows(spark, f"{work_dir}/store").drop("filed_on")


def search_logs(
    spark: SparkSession, data_dir: str, pattern: str = logs.ERROR_PATTERN
) -> DataFrame:
    """Return the log lines matching ``pattern``, which defaults to errors and timeouts."""
    return logs.search_lines(read_table(spark, data_dir, "log_lines"), pattern)


def task_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the start and end times, error count and outcome of each task attempt."""
    return logs.summarise_task_attempts(read_table(spark, data_dir, "log_lines"))


def stall_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingestion stall with the task errors logged during it."""
    return logs.diagnose_stalls(
        read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "log_lines")
    )


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly availability and outage counts per service."""
    return availability(read_table(spark, data_dir, "health_samples"))


def stream_ingestion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all quotes and return each asset's sessions of continuous ingestion."""
    work_dir = work_folder(spark, "sessions")
    maintain_sessions(
        stream_table(spark, data_dir, "quotes", work_dir),
        f"{work_dir}/sessions",
        f"{work_dir}/progress",
    )
    return read_rows(spark, f"{work_dir}/sessions")
