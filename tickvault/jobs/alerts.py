"""Alert rule evaluation jobs. Results are written to tables; no notifications are sent.

Each replay job processes the full history, overwrites its output table and returns the result.
"""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault import rules
from tickvault.execution import materialize
from tickvault.functions.times import as_utc
from tickvault.operators import alerts
from tickvault.operators.notifications import build_group_notifications
from tickvault.operators.readings import compute_rule_readings
from tickvault.sources.tables import TableLayout, LoadId, Table, overwrite_table

_EPISODE_LAYOUT = TableLayout(sort=("pending_at",))


def evaluate_rules(
    quotes: DataFrame,
    samples: DataFrame,
    table: str,
    now: datetime,
    assets: Collection[str] | None = None,
) -> int:
    """Evaluate the standard rules at ``now`` and append their readings.

    Skipped if the same or a later second has already been evaluated. Scheduled runs provide the input for
    ``streaming.alerting.track_alert_states``.
    """
    evaluation_table = Table(quotes.sparkSession, table, TableLayout(day_of="eval_ts"))
    load_id = LoadId("standard rules", int(as_utc(now).timestamp()))
    return evaluation_table.append(
        compute_rule_readings(quotes, samples, now, assets), load_id
    )


def replay_price_crash(
    quotes: DataFrame,
    table: str,
    assets: Collection[str] | None = None,
    threshold: float = rules.PRICE_CRASH.threshold,
    hold: timedelta = rules.PRICE_CRASH.hold,
) -> DataFrame:
    """Write alert episodes for periods when an asset's 24-hour change was below the threshold."""
    rule = rules.PRICE_CRASH._replace(threshold=threshold, hold=hold)
    return overwrite_table(
        alerts.price_crash(quotes, assets, rule), table, _EPISODE_LAYOUT
    )


def replay_ingestion_stalled(
    quotes: DataFrame,
    table: str,
    now: datetime,
    lookback: timedelta = rules.STALL_LOOKBACK,
    hold: timedelta = rules.INGESTION_STALLED.hold,
) -> DataFrame:
    """Write alert episodes for periods when no quotes were ingested."""
    rule = rules.INGESTION_STALLED._replace(hold=hold)
    return overwrite_table(
        alerts.detect_ingestion_stalls(quotes, now, lookback, rule),
        table,
        _EPISODE_LAYOUT,
    )


def replay_service_down(
    samples: DataFrame, table: str, hold: timedelta = rules.SERVICE_DOWN.hold
) -> DataFrame:
    """Write alert episodes for periods when a scraped service was down."""
    return overwrite_table(
        alerts.detect_service_outages(samples, rules.SERVICE_DOWN._replace(hold=hold)),
        table,
        _EPISODE_LAYOUT,
    )


def replay_job_absent(
    samples: DataFrame,
    table: str,
    expected_jobs: Collection[str] = (rules.SCHEDULER_JOB,),
    hold: timedelta = rules.JOB_ABSENT.hold,
) -> DataFrame:
    """Write alert episodes for periods when an expected job reported no samples."""
    return overwrite_table(
        alerts.detect_absent_jobs(
            samples, expected_jobs, rules.JOB_ABSENT._replace(hold=hold)
        ),
        table,
        _EPISODE_LAYOUT,
    )


def record_notices(
    posts: DataFrame,
    table: str,
    policy: rules.NotificationPolicy = rules.DEFAULT_NOTIFICATION_POLICY,
) -> DataFrame:
    """Overwrite ``table`` with the grouped notifications triggered by the posted alerts."""
    return overwrite_table(
        build_group_notifications(posts, policy),
        table,
        TableLayout(sort=("notified_at",)),
    )


def replay_health_notices(samples: DataFrame, table: str) -> DataFrame:
    """Write the notifications that the service-down and job-absent rules would have triggered up to the last sample."""
    end_ts = samples.agg(F.max("ts")).scalar()
    service_down_posts = alerts.episodes_to_posts(
        alerts.detect_service_outages(samples), rules.SERVICE_DOWN, end_ts
    )
    job_absent_posts = alerts.episodes_to_posts(
        alerts.detect_absent_jobs(samples), rules.JOB_ABSENT, end_ts
    )
    return record_notices(
        materialize(service_down_posts.unionByName(job_absent_posts)), table
    )
