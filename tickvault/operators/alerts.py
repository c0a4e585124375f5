"""The four standard alert rules, replayed over historical data.

Each rule returns one row per *episode*, a run of consecutive breaching evaluations: ``pending_at`` is its first
evaluation, ``firing_at`` the evaluation at which it reached the rule's hold duration, and ``resolved_at`` the
first evaluation after it. The last two are null if the episode never fired or resolved, respectively. Episodes
are derived from the rows that change a rule's reading, without generating the evaluations in between.
"""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from tickvault import rules
from tickvault.execution import materialize
from tickvault.functions.text import matches_selection, string_array_literal
from tickvault.functions.times import (
    HOUR,
    ceil_time,
    floor_time,
    to_timestamp_column,
    ceil_duration,
)
from tickvault.operators.gaps import build_activity_spans, find_gaps_between_spans
from tickvault.operators.quotes import (
    LOAD_ORDER,
    TIME_COLUMN,
    high_water_mark,
    filter_asset_quotes,
)
from tickvault.operators.ranking import last_per_group, top_n_per_group
from tickvault.operators.series import SeriesSpec, mark_runs, with_running_aggregate
from tickvault.rules import AlertRule

TARGET_KEYS = ("job", "instance")


def with_pending_at(
    evaluations: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``pending_at``, the start of the series' most recent ``breach`` run, or null if it has not breached yet."""
    runs = mark_runs(
        evaluations,
        SeriesSpec.hourly(keys, time_col),
        "breach",
        begins=lambda previous, current: current & ~previous.eqNullSafe(True),
    )
    return runs.withColumnRenamed("run_start", "pending_at").drop("run_number")


def aggregate_episodes(
    evaluations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hold: Column,
    *extra_aggs: Column
) -> DataFrame:
    """Aggregate the output of ``with_pending_at`` into one row per episode.

    ``extra_aggs`` also cover the non-breaching evaluations that follow each episode.
    """
    breach, eval_ts = col("breach"), col(time_col)
    return (
        evaluations.where(col("pending_at").isNotNull())
        .groupBy(*keys, "pending_at")
        .agg(
            F.min(when(breach & (eval_ts >= col("pending_at") + hold), eval_ts)).alias(
                "firing_at"
            ),
            F.min(when(~breach, eval_ts)).alias("resolved_at"),
            *extra_aggs,
        )
    )


def price_crash(
    quotes: DataFrame,
    assets: Collection[str] | None = None,
    rule: AlertRule = rules.PRICE_CRASH,
) -> DataFrame:
    """Return episodes in which an asset's latest 24-hour change, even if stale, was strictly below the threshold."""
    change = col("change_percent_24h")
    end_time = high_water_mark(quotes)
    selected_quotes = filter_asset_quotes(quotes).where(
        matches_selection("asset_id", assets)
    )
    bucketed = selected_quotes.select(
        "asset_id", ceil_time(TIME_COLUMN, rule.every).alias("at"), *LOAD_ORDER, change
    )
    readings = last_per_group(
        bucketed.where(col("at") <= end_time), ["asset_id", "at"], LOAD_ORDER
    ).select(
        "asset_id",
        "at",
        change,
        (change < rule.threshold).eqNullSafe(True).alias("breach"),
    )
    runs = (
        with_pending_at(materialize(readings), ["asset_id"], "at")
        .groupBy("asset_id", "pending_at")
        .agg(
            F.min(when(~col("breach"), col("at"))).alias("resolved_at"),
            F.min(change).alias("worst_change"),
        )
    )
    return _apply_hold_duration(runs, rule, end_time, ["asset_id"], "worst_change")


def drop_stale_readings(readings: DataFrame, arrival: Sequence[str]) -> DataFrame:
    """Keep only readings whose ``fetched_at`` is later than that of every earlier arrival for the same asset.

    Deduplicates to the first arrival per ``fetched_at``, then keeps the rows that arrived before every reading
    with a later ``fetched_at``. This equivalent formulation can be partitioned by time.
    """
    deduplicated = top_n_per_group(
        readings, ["asset_id", "fetched_at"], arrival, 1
    ).drop("position")
    arrival_key = struct(*arrival)
    spec = SeriesSpec.hourly(["asset_id"], "fetched_at")
    with_earliest = with_running_aggregate(
        materialize(deduplicated), spec, "earliest", F.min, arrival_key, backwards=True
    )
    return with_earliest.where(arrival_key == col("earliest")).drop("earliest")


def detect_threshold_crossings(
    readings: DataFrame, threshold: float = rules.PRICE_CRASH.threshold
) -> DataFrame:
    """Return readings where an asset's change crosses ``threshold``, with ``event`` set to breach or recovered."""
    breach = (col("change_percent_24h") < threshold).eqNullSafe(True)
    state = struct("fetched_at", breach.alias("breach"))
    return (
        with_running_aggregate(
            readings,
            SeriesSpec.hourly(["asset_id"], "fetched_at"),
            "before",
            F.max,
            state,
            exclusive=True,
        )
        .where(breach != col("before.breach").eqNullSafe(True))
        .select(
            *readings.columns,
            when(breach, "breach").otherwise("recovered").alias("event"),
        )
    )


def detect_ingestion_stalls(
    quotes: DataFrame,
    now: datetime,
    lookback: timedelta = rules.STALL_LOOKBACK,
    rule: AlertRule = rules.INGESTION_STALLED,
) -> DataFrame:
    """Return episodes between the first quote and ``now`` with no quote in the ``lookback`` window."""
    if lookback < rule.every:
        raise ValueError(
            "a look-back shorter than the evaluation step would overlook quotes"
        )
    runs = find_gaps_between_spans(
        build_activity_spans(quotes, [], TIME_COLUMN, lookback), []
    ).select(
        ceil_time(col("gap_start") + lit(lookback), rule.every).alias("pending_at"),
        ceil_time("gap_end", rule.every).alias("resolved_at"),
        col("gap_start").alias("last_seen"),
    )
    return _apply_hold_duration(runs, rule, to_timestamp_column(now), [], "last_seen")


def detect_service_outages(
    samples: DataFrame, rule: AlertRule = rules.SERVICE_DOWN
) -> DataFrame:
    """Return episodes in which a scrape target was down. Each sample is one evaluation; missed scrapes are ignored."""
    down_samples = count_if("breach").alias("samples")
    episodes = aggregate_episodes(
        _evaluate_targets(samples), TARGET_KEYS, "ts", lit(rule.hold), down_samples
    )
    return episodes.withColumn("severity", lit(rule.severity))


def detect_absent_jobs(
    samples: DataFrame,
    expected: Collection[str] = (rules.SCHEDULER_JOB,),
    rule: AlertRule = rules.JOB_ABSENT,
) -> DataFrame:
    """Return episodes in which no instance of a job reported any sample, up or down.

    Every job in ``samples`` or ``expected`` is monitored over the full time range of the samples.
    """
    step = lit(rule.every)
    present = samples.select("job", ceil_time("ts", rule.every).alias("at")).distinct()
    time_range = samples.agg(
        ceil_time(F.min("ts"), rule.every).alias("first"), F.max("ts").alias("last")
    )
    expected_jobs = time_range.select(explode(string_array_literal(expected)))

    # Mark each job as present one step before the first evaluation, so a late start also counts as an absence.
    jobs = samples.select("job").union(expected_jobs).distinct()
    sentinel_rows = jobs.withColumn("at", time_range.select("first").scalar() - step)
    runs = with_running_aggregate(
        present.unionByName(sentinel_rows),
        SeriesSpec.hourly(["job"], "at"),
        "resolved_at",
        F.min,
        col("at"),
        exclusive=True,
        backwards=True,
    ).withColumn("pending_at", col("at") + step)
    return _apply_hold_duration(runs, rule, time_range.select("last").scalar(), ["job"])


def episodes_to_posts(
    episodes: DataFrame, rule: AlertRule, end_time: Column
) -> DataFrame:
    """Convert fired episodes to posts for the notification router. Unresolved episodes end at ``end_time``."""
    labels = (
        col(name) if name in episodes.columns else lit(None).cast("string").alias(name)
        for name in TARGET_KEYS
    )
    return episodes.where(col("firing_at").isNotNull()).select(
        unix_micros("firing_at").alias("post_id"),
        lit(rule.name).alias("alertname"),
        *labels,
        col("firing_at").alias("received_at"),
        coalesce("resolved_at", end_time).alias("ends_at"),
    )


def availability(samples: DataFrame) -> DataFrame:
    """Compute the fraction of up samples and the number of new outages per target and hour."""
    return (
        _evaluate_targets(samples)
        .groupBy(*TARGET_KEYS, floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("samples"),
            count_if("breach").alias("down_samples"),
            (count_if(~col("breach")) / count("*")).alias("availability"),
            count_if(col("ts") == col("pending_at")).alias("outages"),
        )
    )


def _evaluate_targets(samples: DataFrame) -> DataFrame:
    return with_pending_at(
        samples.select(*TARGET_KEYS, "ts", (col("up") == 0).alias("breach")).distinct(),
        TARGET_KEYS,
        "ts",
    )


def _apply_hold_duration(
    runs: DataFrame,
    rule: AlertRule,
    end_time: Column,
    keys: Sequence[str],
    *extra_cols: str
) -> DataFrame:
    """Convert breach runs to episodes by applying the rule's hold duration.

    A run breaches at every step in ``[pending_at, resolved_at)`` and is open-ended if ``resolved_at`` is null.
    Nothing is evaluated after ``end_time``.
    """
    pending_at = col("pending_at")
    resolved_at = col("resolved_at")
    hold_end = pending_at + lit(ceil_duration(rule.hold, rule.every))

    def is_breaching_at(ts: Column) -> Column:
        return (ts <= end_time) & (resolved_at.isNull() | (ts < resolved_at))

    return runs.where(is_breaching_at(pending_at)).select(
        *keys,
        pending_at,
        when(is_breaching_at(hold_end), hold_end).alias("firing_at"),
        when(resolved_at <= end_time, resolved_at).alias("resolved_at"),
        *extra_cols,
        lit(rule.severity).alias("severity"),
    )
