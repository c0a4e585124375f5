"""Archive expired rows from live tables."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tickvault.execution import run_concurrently
from tickvault.functions.times import DAY, as_utc, to_timestamp_column
from tickvault.jobs.moves import RowTransfer
from tickvault.sources.tables import Table

log = logging.getLogger(__name__)

RAW_RETENTION = 30 * DAY


class RetentionReport(NamedTuple):
    """Row counts for the daily partitions up to the cutoff date. Later partitions are not touched."""

    examined: int
    archived: int
    kept: int


def apply_retention(
    spark: SparkSession,
    lake_path: str,
    table_path: str,
    archive_path: str,
    now: datetime,
) -> dict[str, RetentionReport]:
    """Move documents older than 30 days to ``<archive_path>/raw`` and quotes older than a year to ``/structured``."""
    raw_report, structured_report = run_concurrently(
        spark,
        lambda: archive_before(
            Table(spark, lake_path), f"{archive_path}/raw", now - RAW_RETENTION
        ),
        lambda: archive_before(
            Table(spark, table_path),
            f"{archive_path}/structured",
            year_before(as_utc(now)),
        ),
    )
    return {"raw": raw_report, "structured": structured_report}


def archive_before(
    live_table: Table, archive_path: str, cutoff: datetime
) -> RetentionReport:
    """Move rows strictly older than ``cutoff`` to the archive table at ``archive_path``.

    Rows are deleted from the live table only after the archived row count is verified and the archived and retained
    counts add up to the total.
    """
    transfer = RowTransfer(
        live_table, Table(live_table.spark, archive_path, live_table.layout)
    )
    examined_df = live_table.read(live_table.days(last=as_utc(cutoff).date()))
    archived_count = transfer.resumed + transfer.run(
        *split_expired(examined_df, live_table.layout.day_of, cutoff)
    )
    total_count = transfer.resumed + examined_df.count()
    report = RetentionReport(total_count, archived_count, total_count - archived_count)
    log.info("archived to %s: %s", archive_path, report)
    return report


def is_expired(timestamp_col: str, cutoff: datetime) -> Column:
    """Return whether a row is strictly older than ``cutoff``. Rows with a null timestamp never expire."""
    return (col(timestamp_col) < to_timestamp_column(cutoff)).eqNullSafe(True)


def split_expired(
    df: DataFrame, timestamp_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into retained rows (including null timestamps) and rows strictly older than ``cutoff``."""
    expired = is_expired(timestamp_col, cutoff)
    return df.where(~expired), df.where(expired)


def year_before(timestamp: datetime) -> datetime:
    """Return the timestamp one calendar year earlier. February 29 maps to February 28."""
    day = 28 if (timestamp.month, timestamp.day) == (2, 29) else timestamp.day
    return timestamp.replace(year=timestamp.year - 1, day=day)
