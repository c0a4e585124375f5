"""The platform's standard alerting settings."""

from datetime import timedelta
from typing import NamedTuple

from tickvault.functions.times import HOUR, MINUTE, SECOND


class AlertRule(NamedTuple):
    """An alert rule that is evaluated at interval ``every`` and fires once a breach has lasted for ``hold``.

    A value is a breach if it is below (``lt``) or equal to (``eq``) the threshold. ``no_data_state`` and
    ``error_state`` determine whether missing data and query failures count as breaches.
    """

    name: str
    comparator: str
    threshold: float
    every: timedelta
    hold: timedelta
    no_data_state: str
    error_state: str
    severity: str
    summary: str
    description: str


class NotificationPolicy(NamedTuple):
    """Timing settings for alert notifications.

    The first notification is sent after ``wait``. Changes are sent at the next ``interval``; otherwise the
    notification is resent after ``repeat``. An alert posted without an end time expires after ``resolve_timeout``.
    """

    wait: timedelta
    interval: timedelta
    repeat: timedelta
    resolve_timeout: timedelta


DEFAULT_NOTIFICATION_POLICY = NotificationPolicy(
    wait=10 * SECOND, interval=10 * SECOND, repeat=HOUR, resolve_timeout=5 * MINUTE
)

PRICE_CRASH = AlertRule(
    name="PriceCrash",
    comparator="lt",
    threshold=-10.0,
    every=MINUTE,
    hold=MINUTE,
    no_data_state="OK",
    error_state="Alerting",
    severity="critical",
    summary="{{ $labels.instance }} is crashing",
    description="{{ $labels.instance }} has lost more than ten percent in 24 hours.",
)
INGESTION_STALLED = AlertRule(
    name="IngestionStalled",
    comparator="lt",
    threshold=1.0,
    every=MINUTE,
    hold=5 * MINUTE,
    no_data_state="Alerting",
    error_state="Alerting",
    severity="critical",
    summary="Ingestion has stalled",
    description="No quote has been loaded for more than ten minutes.",
)
SERVICE_DOWN = AlertRule(
    name="ServiceDown",
    comparator="eq",
    threshold=0.0,
    every=15 * SECOND,
    hold=MINUTE,
    no_data_state="OK",
    error_state="OK",
    severity="critical",
    summary="{{ $labels.instance }} is down",
    description="Scrapes of {{ $labels.job }} at {{ $labels.instance }} have failed for a minute.",
)
JOB_ABSENT = AlertRule(
    name="IngestionLagging",
    comparator="lt",
    threshold=1.0,
    every=15 * SECOND,
    hold=5 * MINUTE,
    no_data_state="Alerting",
    error_state="OK",
    severity="warning",
    summary="{{ $labels.job }} is absent",
    description="No instance of {{ $labels.job }} has reported for five minutes.",
)
STANDARD_RULES = (PRICE_CRASH, INGESTION_STALLED, SERVICE_DOWN, JOB_ABSENT)

# Ingestion is considered stalled when no quote falls within this lookback window.
STALL_LOOKBACK = 10 * MINUTE

# A target is treated as having no data once its latest sample reaches this age.
SAMPLE_STALENESS_THRESHOLD = 5 * MINUTE

# The job label of the workflow scheduler, which must always report and whose logs are collected.
SCHEDULER_JOB = "airflow"
