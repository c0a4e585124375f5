"""The standard alert rules and their point-in-time readings, in the alert state machine's input schema."""

from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    explode,
    lit,
    max_by,
    when,
)

from tickvault import rules
from tickvault.execution import materialize
from tickvault.functions.text import matches_selection, string_array_literal
from tickvault.functions.times import SECOND, to_timestamp_column
from tickvault.operators.panels import compute_freshness
from tickvault.operators.quotes import LOAD_ORDER, TIME_COLUMN, filter_asset_quotes
from tickvault.operators.ranking import last_per_group, top_n_per_group
from tickvault.schemas import INPUT_SCHEMAS


def build_standard_rules(spark: SparkSession) -> DataFrame:
    """Build a rule table containing the four standard rules."""
    rows = [
        rule._replace(every=rule.every // SECOND, hold=rule.hold // SECOND)
        for rule in rules.STANDARD_RULES
    ]
    return spark.createDataFrame(map(tuple, rows), INPUT_SCHEMAS["alert_rules"])


def compute_rule_readings(
    quotes: DataFrame,
    samples: DataFrame,
    now: datetime,
    assets: Collection[str] | None = None,
    expected_jobs: Collection[str] = (rules.SCHEDULER_JOB,),
) -> DataFrame:
    """Compute one evaluation per rule and instance as of ``now``.

    The values are each asset's latest 24-hour change regardless of age, the count of recent quotes, each target's last
    ``up``, and each job's count of instances that reported in the last evaluation interval. Every target and job ever
    seen is included, so that a missing job fires and a missing target resolves: a stale ``up`` is null (no data).
    """
    quotes = quotes.where(col(TIME_COLUMN) <= to_timestamp_column(now))
    latest_quotes = last_per_group(
        filter_asset_quotes(quotes).where(matches_selection("asset_id", assets)),
        ["asset_id"],
        LOAD_ORDER,
    )
    freshness = compute_freshness(
        quotes.where(
            col(TIME_COLUMN) > to_timestamp_column(now - rules.STALL_LOOKBACK)
        ),
        now,
    )

    latest_up = when(
        F.max("ts") > to_timestamp_column(now - rules.SAMPLE_STALENESS_THRESHOLD),
        max_by("up", "ts"),
    )
    samples_as_of = samples.where(col("ts") <= to_timestamp_column(now))
    targets = materialize(
        samples_as_of.groupBy("job", "instance").agg(
            latest_up.alias("up"), F.max("ts").alias("ts")
        )
    )
    # An instance scraped by multiple jobs is down if any of them reports it down.
    instances = top_n_per_group(targets, ["instance"], [asc_nulls_last("up"), "job"], 1)
    expected_jobs_df = samples.sparkSession.range(1).select(
        explode(string_array_literal(expected_jobs)).alias("job")
    )
    jobs = (
        targets.unionByName(expected_jobs_df, allowMissingColumns=True)
        .groupBy("job")
        .agg(
            count_if(
                col("ts") > to_timestamp_column(now - rules.JOB_ABSENT.every)
            ).alias("reporting")
        )
    )

    def select_readings(
        df: DataFrame, rule: rules.AlertRule, instance: Column, value_col: str
    ) -> DataFrame:
        return df.select(
            lit(rule.name).alias("alertname"),
            instance.alias("instance"),
            "job" if "job" in df.columns else lit(None).cast("string").alias("job"),
            to_timestamp_column(now).alias("eval_ts"),
            col(value_col).cast("double").alias("value"),
            lit(None).cast("string").alias("error"),
        )

    rule_readings = [
        select_readings(
            latest_quotes, rules.PRICE_CRASH, col("asset_id"), "change_percent_24h"
        ),
        select_readings(
            freshness, rules.INGESTION_STALLED, lit("quotes"), "recent_rows"
        ),
        select_readings(instances, rules.SERVICE_DOWN, col("instance"), "up"),
        select_readings(jobs, rules.JOB_ABSENT, col("job"), "reporting"),
    ]
    return reduce(DataFrame.union, rule_readings)
