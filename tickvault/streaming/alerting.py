"""Streaming alert jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickvault.execution import materialize, spread
from tickvault.operators.alerts import detect_threshold_crossings, drop_stale_readings
from tickvault.operators.evaluations import (
    SERIES_KEYS,
    transitions_to_evaluations,
    apply_rules,
    get_last_transitions,
    detect_state_transitions,
)
from tickvault.operators.joins import prune_to_batch_keys
from tickvault.operators.messages import extract_price_readings
from tickvault.operators.ranking import last_per_group
from tickvault.rules import PRICE_CRASH
from tickvault.sources.tables import TableLayout, LoadId, Table, get_companion_location
from tickvault.streaming.batches import for_each_batch, for_each_range

_EVALUATION_LAYOUT = TableLayout(day_of="eval_ts", sort=(*SERIES_KEYS, "eval_ts"))


def announce_crashes(
    messages: DataFrame,
    table: str,
    progress: str,
    every: str | None = None,
    threshold: float = PRICE_CRASH.threshold,
) -> StreamingQuery:
    """Append an event whenever an asset's 24-hour change falls below ``threshold`` or recovers.

    Duplicate and late readings are ignored. The latest reading per asset is stored in ``<table>_newest``.
    """

    def append_crash_events(batch_df: DataFrame, load: LoadId) -> None:
        spark = batch_df.sparkSession
        readings_df = extract_price_readings(spread(batch_df)).drop(
            "symbol", "current_price"
        )
        state_table = Table(spark, get_companion_location(table, "newest")).create(
            readings_df.schema
        )
        if state_table.has(load):
            return
        state_df = state_table.read().withColumn("is_new", lit(False))
        combined_df = state_df.unionByName(readings_df.withColumn("is_new", lit(True)))
        in_order_df = materialize(
            drop_stale_readings(combined_df, arrival=["is_new", "message_id", "pos"])
        )
        Table(spark, table).append(
            detect_threshold_crossings(in_order_df, threshold)
            .where("is_new")
            .drop("is_new"),
            load,
        )
        # Commit the state last so that a replayed batch starts from the previous readings.
        state_table.replace(
            last_per_group(in_order_df, ["asset_id"], ["fetched_at"]).drop("is_new"),
            load=load,
        )

    return for_each_range(messages, progress, append_crash_events, every)


def track_alert_states(
    evaluations: DataFrame,
    rules: DataFrame,
    table: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of all alert state transitions.

    A late evaluation can change every later transition, so rule results are stored in ``<table>_history`` and each
    series in a batch is recomputed from its earliest new evaluation, starting from its state at that time.
    When evaluations arrive in order, only the batch is processed and the state comes from ``<table>_newest``.
    """
    return for_each_batch(
        evaluations,
        progress,
        lambda batch_df, load: _update_alert_state(batch_df, rules, table, load),
        every,
    )


def _update_alert_state(
    evaluations: DataFrame, rules: DataFrame, table: str, load: LoadId
) -> None:
    spark = evaluations.sparkSession
    state_table = Table(spark, get_companion_location(table, "newest"))
    if state_table.has(load):
        return
    transitions_table, history_table = (
        Table(spark, location, _EVALUATION_LAYOUT)
        for location in (table, get_companion_location(table, "history"))
    )
    rule_results_df = materialize(
        apply_rules(evaluations, rules).select(*SERIES_KEYS, "eval_ts", "breach")
    )
    history_table.append(rule_results_df, load)

    if state_table.exists:
        transitions_df = _recompute_series_transitions(
            rule_results_df,
            rules,
            history_table,
            transitions_table,
            state_table.read(),
            load,
        )
    else:
        transitions_df = materialize(detect_state_transitions(rule_results_df, rules))
        transitions_table.replace(transitions_df, load=load)
    # Commit the state last so that a replayed batch starts from the previous state.
    state_table.replace(get_last_transitions(transitions_df), load=load)


def _recompute_series_transitions(
    rule_results_df: DataFrame,
    rules: DataFrame,
    history_table: Table,
    transitions_table: Table,
    state_df: DataFrame,
    load: LoadId,
) -> DataFrame:
    """Recompute and overwrite the transitions of each series in the batch from its ``restart`` timestamp onward.

    Return at least the last two transitions of every series.
    """
    restarts_df = materialize(
        rule_results_df.groupBy(*SERIES_KEYS).agg(F.min("eval_ts").alias("restart"))
    )
    first_day = min(history_table.days_of(rule_results_df), default=date.max)
    in_replay_range = (col("eval_ts") >= col("restart")).eqNullSafe(True)

    def join_restart_times(df: DataFrame) -> DataFrame:
        return prune_to_batch_keys(df, restarts_df, SERIES_KEYS).join(
            restarts_df, SERIES_KEYS
        )

    # Older transitions are needed only if an evaluation is at or before its series' latest transition.
    needs_older_transitions = (
        not join_restart_times(state_df).where(in_replay_range).isEmpty()
    )
    existing_df = transitions_table.read() if needs_older_transitions else state_df
    prior_state_df = materialize(
        get_last_transitions(join_restart_times(existing_df).where(~in_replay_range))
    )

    recent_df = history_table.read(history_table.days(first_day)).where(
        col("eval_ts") >= restarts_df.agg(F.min("restart")).scalar()
    )
    replay_df = transitions_to_evaluations(prior_state_df).unionByName(
        join_restart_times(recent_df).where(in_replay_range).drop("restart").distinct()
    )
    detected_df = detect_state_transitions(materialize(replay_df), rules)
    recomputed_df = materialize(
        detected_df.join(restarts_df, SERIES_KEYS)
        .where(in_replay_range)
        .drop("restart")
    )

    # Most recomputed transitions are unchanged, so overwrite only the day partitions that differ.
    superseded_df = (
        join_restart_times(transitions_table.read(transitions_table.days(first_day)))
        .where(in_replay_range)
        .drop("restart")
    )
    changed_days = transitions_table.days_of(
        recomputed_df.unionByName(superseded_df)
        .groupBy(recomputed_df.columns)
        .count()
        .where("count = 1")
    )
    retained_df = (
        transitions_table.read(changed_days)
        .join(restarts_df, SERIES_KEYS, "left")
        .where(~in_replay_range)
        .drop("restart")
    )
    transitions_table.replace(
        retained_df.unionByName(transitions_table.on_days(recomputed_df, changed_days)),
        changed_days,
        load,
    )
    return (
        state_df.join(restarts_df, SERIES_KEYS, "anti")
        .unionByName(prior_state_df)
        .unionByName(recomputed_df)
    )
