"""Compare the two replays that skip the most time steps with brute-force Python reference implementations."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import groupby
from random import Random

from tests.support.tables import at, make_df, quote, make_quotes_df, values
from tickvault.operators.alerts import price_crash
from tickvault.operators.notifications import build_group_notifications


def reference_crash_episodes(quotes: list[dict], asset: str) -> Iterator[tuple]:
    latest_ts = max(row["ingestion_timestamp"] for row in quotes)
    asset_quotes = sorted(
        (row for row in quotes if row["asset_id"] == asset),
        key=lambda row: row["ingestion_timestamp"],
    )
    eval_times = [
        at(minutes=minute)
        for minute in range((latest_ts - at()) // timedelta(minutes=1) + 1)
    ]

    def get_change_as_of(eval_ts: datetime) -> int:
        changes = [
            row["change_percent_24h"]
            for row in asset_quotes
            if row["ingestion_timestamp"] <= eval_ts
        ]
        return (changes[-1] or 0) if changes else 0

    for breached, group in groupby(
        eval_times, key=lambda eval_ts: get_change_as_of(eval_ts) < -10
    ):
        run = list(group)
        resolved_at = run[-1] + timedelta(minutes=1)
        if breached:
            firing_at = run[1] if len(run) > 1 else None
            yield asset, run[0], firing_at, (
                resolved_at if resolved_at <= latest_ts else None
            ), min(map(get_change_as_of, run)), "critical"


def reference_notifications(
    posts: list[dict], duration_seconds: int
) -> Iterator[tuple]:
    group_start = previous_active = last_sent = None
    for second in range(duration_seconds):
        now = at(seconds=second)
        expiry_by_instance = {
            post["instance"]: post["ends_at"]
            or post["received_at"] + timedelta(minutes=5)
            for post in posts
            if post["received_at"] <= now
        }
        active = {
            instance
            for instance, expires_at in expiry_by_instance.items()
            if expires_at > now
        }
        if not active:
            group_start = previous_active = None
        elif group_start is None:
            group_start = second
        elif (second - group_start) % 10 == 0:
            if active != previous_active or second - last_sent >= 3600:
                reason = (
                    "first"
                    if previous_active is None
                    else "changed" if active != previous_active else "repeat"
                )
                yield "A", now, at(seconds=group_start), reason, len(active)
                last_sent = second
            previous_active = active


def test_price_crash_episodes_match_reference(spark):
    rng = Random(5)
    quotes = [
        quote(
            asset,
            at(seconds=30 * rng.randrange(600)),
            change_percent_24h=rng.choice([-30, -11, -10, None]),
        )
        for asset in "a" * 300 + "b" * 10
    ]

    expected = [
        episode for asset in "ab" for episode in reference_crash_episodes(quotes, asset)
    ]

    assert sorted(values(price_crash(make_quotes_df(spark, *quotes)))) == expected


def test_notifications_match_reference(spark):
    rng = Random(6)
    received_seconds = sorted(
        rng.choice([0, 9000, 18_000]) + rng.randrange(400) for _ in range(120)
    )
    durations = [None, -1, 0, 0, 0, 3, 10, 25, 7500]
    posts = [
        {
            "post_id": post_id,
            "alertname": "A",
            "instance": rng.choice(["x", "y", None]),
            "received_at": at(seconds=second),
            "ends_at": (
                None
                if (duration := rng.choice(durations)) is None
                else at(seconds=second + duration)
            ),
        }
        for post_id, second in enumerate(received_seconds)
    ]
    posts[-1]["ends_at"] = at(seconds=26_000)

    expected = list(reference_notifications(posts, 27_000))

    assert {reason for _, _, _, reason, _ in expected} == {"first", "changed", "repeat"}
    assert (
        sorted(values(build_group_notifications(make_df(spark, "alert_posts", posts))))
        == expected
    )
