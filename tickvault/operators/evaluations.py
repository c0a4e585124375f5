"""Alert state machine over raw rule evaluations, driven by an arbitrary rules table.

A *series* is one rule on one instance. It is ``ok`` when not breaching, ``pending`` from the first breach of a
run, and ``firing`` once the run reaches the rule's hold duration. Skipped steps do not end a run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
    when,
)

from tickvault.execution import lookup, get_shuffle_partitions
from tickvault.functions.times import SECOND, micros
from tickvault.operators.alerts import aggregate_episodes, with_pending_at
from tickvault.operators.ranking import top_n_per_group

SERIES_KEYS = ["alertname", "instance"]

# Expected timestamps are generated in chunks of this size to distribute long series across tasks.
_STEPS_PER_CHUNK = 10_000


def apply_rules(evaluations: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate evaluations, inner join them to their rules, and derive ``outcome``, ``value`` and ``breach``.

    The outcome is ``error`` for a failed query, ``no_data`` for a null or NaN reading, and ``value`` otherwise.
    The first two have a null value and breach if the rule's policy for them is ``Alerting``. A value breaches if
    it meets the threshold condition.
    """
    value = col("value")
    threshold = col("threshold")
    comparator = col("comparator")
    outcome = (
        when(col("failed"), "error")
        .when(value.isNull() | value.isNaN(), "no_data")
        .otherwise("value")
    )
    breach = (
        when(outcome == "error", col("error_state") == "Alerting")
        .when(outcome == "no_data", col("no_data_state") == "Alerting")
        .otherwise(
            ((comparator == "lt") & (value < threshold))
            | ((comparator == "eq") & (value == threshold))
        )
    )
    return (
        evaluations.groupBy(*SERIES_KEYS, "eval_ts")
        .agg(
            F.max("value").alias("value"),
            bool_or(col("error").isNotNull()).alias("failed"),
        )
        .join(lookup(rules), "alertname")
        .select(
            *SERIES_KEYS,
            "eval_ts",
            outcome.alias("outcome"),
            when(outcome == "value", value).alias("value"),
            breach.alias("breach"),
        )
    )


def fill_missing_steps(evaluations: DataFrame, rules: DataFrame) -> DataFrame:
    """Append a no-data row at every step of each series' rule, from the series' first evaluation to its last."""
    first = col("first")
    last = col("last")
    step = col("step")
    chunk_start = col("chunk")
    chunk_end = least(
        last, try_add(chunk_start, try_multiply(step, lit(_STEPS_PER_CHUNK - 1)))
    )
    chunk_length = least(last - first + step, try_multiply(step, lit(_STEPS_PER_CHUNK)))
    rule_steps = rules.where(col("every_seconds") > 0).select(
        "alertname",
        (col("every_seconds").cast("bigint") * micros(SECOND)).alias("step"),
    )
    time_spine = (
        evaluations.groupBy(*SERIES_KEYS)
        .agg(
            unix_micros(F.min("eval_ts")).alias("first"),
            unix_micros(F.max("eval_ts")).alias("last"),
        )
        .join(lookup(rule_steps), "alertname")
        .withColumn("chunk", explode(sequence(first, last, chunk_length)))
        .repartition(
            get_shuffle_partitions(evaluations.sparkSession), *SERIES_KEYS, chunk_start
        )
        .select(
            *SERIES_KEYS,
            explode(sequence(chunk_start, chunk_end, step)).alias("micros"),
        )
        .select(*SERIES_KEYS, timestamp_micros("micros").alias("eval_ts"))
    )
    return evaluations.unionByName(time_spine, allowMissingColumns=True)


def states(evaluations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each evaluation's ``state`` and, if it is breaching, the start of its run as ``active_since``."""
    with_pending = _with_pending_at_and_hold(apply_rules(evaluations, rules), rules)
    state = (
        when(~col("breach"), "ok")
        .when(col("eval_ts") >= col("pending_at") + col("hold"), "firing")
        .otherwise("pending")
    )
    active_since = when(col("breach"), col("pending_at"))
    return with_pending.select(
        *SERIES_KEYS,
        "eval_ts",
        state.alias("state"),
        active_since.alias("active_since"),
    )


def detect_state_transitions(rule_results: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each series' transitions from ``previous_state`` to ``state``, given the output of ``apply_rules``."""
    pending_at = col("pending_at")
    firing_at = col("firing_at")
    has_pending_phase = ~firing_at.eqNullSafe(pending_at)
    transitions = array(
        _transition_struct(when(has_pending_phase, pending_at), lit("ok"), "pending"),
        _transition_struct(
            firing_at, when(has_pending_phase, "pending").otherwise("ok"), "firing"
        ),
        _transition_struct(
            col("resolved_at"),
            when(firing_at.isNull(), "pending").otherwise("firing"),
            "ok",
        ),
    )
    return (
        aggregate_episodes(
            _with_pending_at_and_hold(rule_results, rules),
            SERIES_KEYS,
            "eval_ts",
            col("hold"),
        )
        .select(*SERIES_KEYS, inline(transitions))
        .where(col("eval_ts").isNotNull())
    )


def get_last_transitions(transitions: DataFrame) -> DataFrame:
    """Return each series' last two transitions, which determine its current state and the start of any active run."""
    last_two = top_n_per_group(transitions, SERIES_KEYS, [desc("eval_ts")], 2)
    return last_two.select(*SERIES_KEYS, "eval_ts", "previous_state", "state")


def transitions_to_evaluations(transitions: DataFrame) -> DataFrame:
    """Convert the output of ``get_last_transitions`` to rule results that restore each series' state on replay."""
    return transitions.select(
        *SERIES_KEYS, "eval_ts", (col("state") != "ok").alias("breach")
    )


def _with_pending_at_and_hold(rule_results: DataFrame, rules: DataFrame) -> DataFrame:
    hold_durations = lookup(
        rules.select("alertname", (col("hold_seconds") * lit(SECOND)).alias("hold"))
    )
    return with_pending_at(
        rule_results.select(*SERIES_KEYS, "eval_ts", "breach"), SERIES_KEYS, "eval_ts"
    ).join(hold_durations, "alertname")


def _transition_struct(eval_ts: Column, previous_state: Column, state: str) -> Column:
    return struct(
        eval_ts.alias("eval_ts"),
        previous_state.alias("previous_state"),
        lit(state).alias("state"),
    )
