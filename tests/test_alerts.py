"""Tests for alert rules, covering boundary conditions and non-default settings."""

from datetime import timedelta

import pytest

from tests.support.tables import at, make_df, quote, make_quotes_df, values
from tickvault.functions.times import SECOND
from tickvault.jobs import alerts as jobs
from tickvault.operators import alerts, evaluations
from tickvault.operators.notifications import build_group_notifications
from tickvault.rules import DEFAULT_NOTIFICATION_POLICY, NotificationPolicy


def samples(spark, *up_values: int):
    rows = [
        {"ts": at(seconds=15 * step), "job": "j", "instance": "i", "up": up}
        for step, up in enumerate(up_values)
    ]
    return make_df(spark, "health_samples", rows)


def notices(
    spark,
    posts: list[tuple[str, int, int]],
    policy: NotificationPolicy = DEFAULT_NOTIFICATION_POLICY,
) -> list:
    """Return (notified_at, reason, active_alerts) notifications for (instance, received_at, ends_at) posts.

    All times are offsets in seconds.
    """
    rows = [
        {
            "post_id": post_id,
            "alertname": "A",
            "instance": instance,
            "received_at": at(seconds=start),
            "ends_at": at(seconds=end),
        }
        for post_id, (instance, start, end) in enumerate(posts)
    ]
    notifications = values(
        build_group_notifications(make_df(spark, "alert_posts", rows), policy),
        "notified_at",
        "reason",
        "active_alerts",
    )
    return sorted(
        ((notified_at - at()).total_seconds(), reason, active_count)
        for notified_at, reason, active_count in notifications
    )


def test_outage_alert_fires_after_one_minute_of_downtime(spark):
    result_df = alerts.detect_service_outages(
        samples(spark, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0)
    )

    assert sorted(
        values(result_df, "pending_at", "firing_at", "resolved_at", "samples")
    ) == [
        (at(), None, at(seconds=60), 4),
        (at(seconds=75), at(seconds=135), None, 5),
    ]


def test_absence_alert_fires_for_job_without_samples_but_not_for_down_job(spark):
    result_df = alerts.detect_absent_jobs(
        samples(spark, *[0] * 21), expected=["silent"]
    )

    assert values(result_df) == [("silent", at(), at(minutes=5), None, "warning")]


def test_price_crash_rule_uses_custom_assets_threshold_and_hold(spark, table):
    changes = {0: -5, 1: -6, 1.2: -90, 1.4: -7, 9: None, 9.5: -8}
    quotes = [
        quote(asset, at(minutes=m), change_percent_24h=change)
        for m, change in changes.items()
        for asset in "ab"
    ]

    result_df = jobs.replay_price_crash(
        make_quotes_df(spark, *quotes), table, ["a"], -5, timedelta(seconds=150)
    )

    assert values(result_df) == [
        ("a", at(minutes=1), at(minutes=4), at(minutes=9), -7, "critical")
    ]


def test_ingestion_stall_rule_uses_custom_now_lookback_and_hold(spark, table):
    quotes_df = make_quotes_df(
        spark, *(quote(None, at(minutes=minute)) for minute in (0, 3, 6.5, 30))
    )
    three_minutes = timedelta(minutes=3)

    result_df = jobs.replay_ingestion_stalled(
        quotes_df, table, at(minutes=20), three_minutes, hold=three_minutes
    )

    assert sorted(values(result_df.drop("severity"))) == [
        (at(minutes=6), None, at(minutes=7), at(minutes=3)),
        (at(minutes=10), at(minutes=13), None, at(minutes=6.5)),
    ]
    with pytest.raises(ValueError, match="look-back"):
        alerts.detect_ingestion_stalls(quotes_df, at(), timedelta(seconds=30))


def test_unchanged_group_notifies_hourly_until_resolved(spark):
    assert notices(spark, [("a", 0, 7210)]) == [(10, "first", 1), (3610, "repeat", 1)]


def test_replaced_alert_notifies_but_transient_alert_between_checks_does_not(spark):
    posts = [("a", 0, 25), ("b", 25, 100), ("blip", 41, 49)]

    assert notices(spark, posts) == [(10, "first", 1), (30, "changed", 1)]


def test_notifications_follow_custom_policy(spark):
    policy = DEFAULT_NOTIFICATION_POLICY._replace(
        wait=30 * SECOND, interval=100 * SECOND, repeat=150 * SECOND
    )

    notifications = notices(spark, [("a", 0, 400), ("b", 31, 400)], policy)

    assert notifications == [(30, "first", 1), (130, "changed", 2), (330, "repeat", 2)]


def test_fills_each_missing_step_in_long_series_exactly_once(spark):
    rule = {
        "alertname": "A",
        "comparator": "lt",
        "threshold": 1.0,
        "every_seconds": 1,
        "no_data_state": "Alerting",
    }
    rules_df = make_df(spark, "alert_rules", [rule])
    rows = [
        {"alertname": "A", "instance": "i", "eval_ts": at(seconds=s), "value": 5.0}
        for s in (0, 25_000.5)
    ]

    evaluated_df = evaluations.apply_rules(
        evaluations.fill_missing_steps(
            make_df(spark, "rule_evaluations", rows), rules_df
        ),
        rules_df,
    )

    counts = values(evaluated_df.groupBy("outcome", "breach").count())
    assert sorted(counts) == [("no_data", True, 25_000), ("value", False, 2)]
