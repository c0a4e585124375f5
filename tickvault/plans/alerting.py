"""Queries for alert rules, alert states and notifications."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickvault.execution import work_folder
from tickvault.jobs import alerts
from tickvault.operators import evaluations, notifications
from tickvault.plans.clock import LAST_CHECK, RESUMED_AT
from tickvault.sources.datasets import read_rows, read_table, stream_table
from tickvault.streaming import alerting


def price_crash_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert episodes in which an asset's 24-hour change was below -10 percent."""
    return alerts.replay_price_crash(
        read_table(spark, data_dir, "quotes"), work_folder(spark, "alerts")
    )


def ingestion_stalled_alert(
    spark: SparkSession, data_dir: str, now: datetime = RESUMED_AT
) -> DataFrame:
    """Return the alert episodes in which no quote had been ingested for ten minutes."""
    return alerts.replay_ingestion_stalled(
        read_table(spark, data_dir, "quotes"), work_folder(spark, "alerts"), now
    )


def service_down_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert episodes in which a scraped service was down."""
    return alerts.replay_service_down(
        read_table(spark, data_dir, "health_samples"), work_folder(spark, "alerts")
    )


def job_absent_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert episodes in which a job reported no health samples."""
    return alerts.replay_job_absent(
        read_table(spark, data_dir, "health_samples"), work_folder(spark, "alerts")
    )


def group_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the posted alerts and return the resulting notifications."""
    return alerts.record_notices(
        read_table(spark, data_dir, "alert_posts"), work_folder(spark, "notices")
    )


def health_alert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both health rules over the health samples and return the grouped notifications."""
    return alerts.replay_health_notices(
        read_table(spark, data_dir, "health_samples"), work_folder(spark, "notices")
    )


def evaluate_alert_rules(
    spark: SparkSession, data_dir: str, now: datetime = LAST_CHECK
) -> DataFrame:
    """Run one scheduled evaluation of the four standard rules and return the recorded values."""
    output_path = work_folder(spark, "evaluations")
    quotes, samples = (
        read_table(spark, data_dir, name) for name in ("quotes", "health_samples")
    )
    alerts.evaluate_rules(quotes, samples, output_path, now)
    return read_rows(spark, output_path)


def annotate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each posted alert with its rule's severity and rendered summary and description."""
    annotated = notifications.annotate(
        read_table(spark, data_dir, "alert_posts"), _read_rules(spark, data_dir)
    )
    return annotated.select(
        "post_id", "alertname", "severity", "summary", "description"
    )


def apply_no_data_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing evaluation steps and flag whether each evaluation breaches its rule."""
    rules = _read_rules(spark, data_dir)
    filled_evaluations = evaluations.fill_missing_steps(
        read_table(spark, data_dir, "rule_evaluations"), rules
    )
    return evaluations.apply_rules(filled_evaluations, rules)


def alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert state at every evaluation."""
    return evaluations.states(
        read_table(spark, data_dir, "rule_evaluations"), _read_rules(spark, data_dir)
    )


def stream_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all evaluations and return the alert state transitions."""
    work_dir = work_folder(spark, "alert-states")
    stream = stream_table(spark, data_dir, "rule_evaluations", work_dir)
    alerting.track_alert_states(
        stream,
        _read_rules(spark, data_dir),
        f"{work_dir}/transitions",
        f"{work_dir}/progress",
    )
    return read_rows(spark, f"{work_dir}/transitions")


def stream_price_crash_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire topic and return the emitted price crash and recovery events."""
    work_dir = work_folder(spark, "crashes")
    messages = stream_table(spark, data_dir, "topic_messages", work_dir, in_order=True)
    alerting.announce_crashes(messages, f"{work_dir}/events", f"{work_dir}/progress")
    return read_rows(spark, f"{work_dir}/events").select(
        "asset_id", "fetched_at", "message_id", "pos", "event", "change_percent_24h"
    )


def _read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_rules")
