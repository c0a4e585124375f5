"""Annotate posted alerts and group them into notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tickvault.execution import lookup, materialize
from tickvault.functions.times import micros, ceil_duration
from tickvault.operators.joins import join_summary
from tickvault.operators.series import SeriesSpec, slice_evenly, with_running_aggregate
from tickvault.rules import DEFAULT_NOTIFICATION_POLICY, NotificationPolicy

_ALERT_KEYS = ["alertname", "job", "instance"]
_LABELS = ("job", "instance")
_TEMPLATES = ("summary", "description")
_PLACEHOLDER_PATTERN = r"\{\{ \$labels\.(\w+) \}\}"


def annotate(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the severity, summary and description of each alert's rule, rendering ``{{ $labels.NAME }}`` placeholders.

    Unknown and null labels render as empty strings. Templates are tokenized before substitution, so a label
    value that looks like a placeholder is inserted literally.
    """
    parsed_rules = rules.select(
        "alertname", "severity", *(_pieces(name).alias(name) for name in _TEMPLATES)
    )
    return posts.join(lookup(parsed_rules), "alertname", "left").withColumns(
        {name: _render_template(name) for name in _TEMPLATES}
    )


def build_group_notifications(
    posts: DataFrame, policy: NotificationPolicy = DEFAULT_NOTIFICATION_POLICY
) -> DataFrame:
    """Build the notifications for each alert name, with reason ``first``, ``changed`` or ``repeat``.

    A group lasts from ``group_start`` for as long as any of its alerts is active, and has its own check schedule.
    Alert names have low cardinality and groups can last for weeks, so notifications are derived from per-alert
    state changes, without collecting sets of alerts or generating rows for idle checks.
    """
    state_changes = materialize(_find_state_changes(posts, policy))
    checks = (
        join_summary(
            state_changes,
            _build_group_timeline(state_changes, policy),
            ["alertname", "at"],
        )
        .groupBy(*_ALERT_KEYS, "group_start", "check_at")
        .agg(
            F.sum("flip").alias("net"),
            F.max("at").alias("at"),
            max_by("active", "at").alias("active"),
        )
        .groupBy("alertname", "group_start", "check_at")
        .agg(
            bool_or(col("net") != 0).alias("differs"),
            max_by("active", "at").alias("active_alerts"),
        )
        .where("differs")
    )

    # A check with no active alerts falls after the end of its group. It only marks where the repeats stop.
    notifying_checks = with_running_aggregate(
        checks,
        SeriesSpec.hourly(["alertname", "group_start"], "check_at"),
        "next_at",
        F.min,
        col("check_at"),
        exclusive=True,
        backwards=True,
    ).where(col("active_alerts") > 0)
    repeat_micros = micros(ceil_duration(policy.repeat, policy.interval))
    notified_at = timestamp_micros("sent")
    reason = (
        when(notified_at > col("check_at"), "repeat")
        .when(notified_at == col("group_start") + lit(policy.wait), "first")
        .otherwise("changed")
    )
    return notifying_checks.withColumn(
        "sent",
        explode(
            sequence(
                unix_micros("check_at"), unix_micros("next_at") - 1, lit(repeat_micros)
            )
        ),
    ).select(
        "alertname",
        notified_at.alias("notified_at"),
        "group_start",
        reason.alias("reason"),
        "active_alerts",
    )


def _find_state_changes(posts: DataFrame, policy: NotificationPolicy) -> DataFrame:
    """Return the timestamps (``at``) when each alert becomes active (``flip`` 1) or inactive (-1).

    A post is in effect until it expires or the alert's next post arrives. When one post supersedes another,
    their state changes cancel out.
    """
    expiry = coalesce("ends_at", col("received_at") + lit(policy.resolve_timeout))
    latest_posts = posts.groupBy(*_ALERT_KEYS, "received_at").agg(
        max_by(expiry, "post_id").alias("expires_at")
    )
    posts_with_next = with_running_aggregate(
        latest_posts,
        SeriesSpec.hourly(_ALERT_KEYS, "received_at"),
        "next_at",
        F.min,
        col("received_at"),
        exclusive=True,
        backwards=True,
    )
    boundary_events = array(
        struct(col("received_at").alias("at"), lit(1).alias("flip")),
        struct(least("expires_at", "next_at").alias("at"), lit(-1).alias("flip")),
    )
    return (
        posts_with_next.where(col("expires_at") > col("received_at"))
        .select(*_ALERT_KEYS, inline(boundary_events))
        .groupBy(*_ALERT_KEYS, "at")
        .agg(F.sum("flip").alias("flip"))
        .where(col("flip") != 0)
    )


def _build_group_timeline(
    state_changes: DataFrame, policy: NotificationPolicy
) -> DataFrame:
    """Compute the resulting ``active`` count, group start and next check per alert name and state change time."""
    # An alert storm can skew a name's history into a single hour, so slice by size rather than by time.
    net_changes = state_changes.groupBy("alertname", "at").agg(
        F.sum("flip").alias("change")
    )
    sliced_changes, series = slice_evenly(net_changes, ["alertname"], ["at"])
    active_counts = materialize(
        with_running_aggregate(sliced_changes, series, "active", F.sum, col("change"))
    )
    new_group_start = when(col("active") == col("change"), col("at"))
    first_check = unix_micros("group_start") + micros(policy.wait)
    earliest_check = greatest(unix_micros("at"), first_check)
    check_at = timestamp_micros(
        earliest_check
        + pmod(first_check - earliest_check, lit(micros(policy.interval)))
    )
    return with_running_aggregate(
        active_counts, series, "group_start", F.max, new_group_start
    ).withColumn("check_at", check_at)


def _pieces(template_col: str) -> Column:
    """Tokenize a template into an array of literal ``text`` segments, each with the ``label`` that follows, if any."""
    return arrays_zip(
        split(template_col, _PLACEHOLDER_PATTERN).alias("text"),
        regexp_extract_all(template_col, lit(_PLACEHOLDER_PATTERN)).alias("label"),
    )


def _render_template(segments_col: str) -> Column:
    def render_segment(segment: Column) -> Column:
        label_values = (
            when(segment["label"] == label, col(label)) for label in _LABELS
        )
        return concat_ws("", segment["text"], *label_values)

    return array_join(transform(segments_col, render_segment), "")
