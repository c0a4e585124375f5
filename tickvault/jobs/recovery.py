"""Outage recovery: backfill the quote table through the lake and topic, then refresh the dashboard."""

import logging
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickvault.jobs import dashboard
from tickvault.jobs.backfill import auto_backfill
from tickvault.operators.backfill import DEFAULT_ASSETS
from tickvault.operators.panels import compute_freshness
from tickvault.rules import STALL_LOOKBACK
from tickvault.sources.warehouse import QuoteSnapshot, read_recent_quotes
from tickvault.streaming.loading import lake_to_quotes

log = logging.getLogger(__name__)


class PlatformPaths(NamedTuple):
    """Storage paths for each layer, plus the checkpoint directory for the stages between them."""

    lake: str
    topic: str
    table: str
    dashboard: str
    progress: str


class RecoveryReport(NamedTuple):
    stalled_before: bool
    backfilled: int
    stalled_after: bool


def recover(
    histories: DataFrame,
    paths: PlatformPaths,
    now: datetime,
    assets: Collection[str] | None = DEFAULT_ASSETS,
    start: datetime | None = None,
    end: datetime | None = None,
) -> RecoveryReport:
    """Backfill and load the quotes missing as of ``now``, then refresh the dashboard for ``start`` to ``end``.

    Idempotent: a rerun resumes from the interrupted stage without duplicating data.
    """
    spark = histories.sparkSession

    def is_stalled() -> bool:
        return (
            compute_freshness(
                QuoteSnapshot(spark, paths.table).covering(now - STALL_LOOKBACK), now
            )
            .first()
            .stalled
        )

    stalled_before = is_stalled()
    backfilled_count = auto_backfill(
        read_recent_quotes(spark, paths.table), histories, paths.lake, now, assets
    )
    lake_to_quotes(spark, paths.lake, paths.topic, paths.table, paths.progress)
    dashboard.refresh(spark, paths.table, paths.dashboard, start=start, end=end or now)
    report = RecoveryReport(stalled_before, backfilled_count, is_stalled())
    log.info("recovered %s: %s", paths.table, report)
    return report
