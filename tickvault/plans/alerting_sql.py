"""DuckDB reference queries for ``plans.alerting``. Rules are replayed naively, one evaluation at a time."""

from tickvault.plans.shared_sql import (
    MESSAGE_ELEMENTS,
    NOW_SQL,
    extract_json_number_sql,
)


def _time_steps_sql(start: str, end: str, step: str) -> str:
    """Build a subquery of timestamps ``t`` aligned to ``step``, from ``start`` to ``end`` inclusive."""
    return f"""(
        SELECT t FROM (SELECT unnest(generate_series(time_bucket({step}, {start}), {end}, {step})) AS t)
        WHERE t >= {start})"""


def _runs(evaluations: str, partition_keys: str) -> str:
    """Build a subquery adding ``next_t`` and the breach start time ``since`` to ``(t, breach)`` evaluations."""
    return f"""(
        SELECT *, if(breach, min(t) FILTER (breach) OVER (PARTITION BY {partition_keys}, calm), NULL) AS since
        FROM (SELECT *, lead(t) OVER series AS next_t, count(*) FILTER (NOT breach) OVER series AS calm
              FROM {evaluations} WINDOW series AS (PARTITION BY {partition_keys} ORDER BY t)))"""


def _episode_columns_sql(hold_duration: str) -> str:
    return f"""since AS pending_at, min(t) FILTER (t >= since + {hold_duration}) AS firing_at,
               last(next_t ORDER BY t) AS resolved_at"""


_FIRST_QUOTE, _LAST_QUOTE = (
    f"(SELECT {agg}(ingestion_timestamp) FROM quotes)" for agg in ("min", "max")
)
_FIRST_SAMPLE, _LAST_SAMPLE = (
    f"(SELECT {agg}(ts) FROM health_samples)" for agg in ("min", "max")
)

# Evaluate each quote every minute while it is the latest, up to three minutes ahead. Later evaluations
# do not affect the result.
PRICE_CRASH_ALERT = f"""
WITH readings AS (
    SELECT asset_id, ingestion_timestamp, change_percent_24h,
           lead(ingestion_timestamp) OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp, id) AS replaced_at
    FROM quotes WHERE asset_id IS NOT NULL),
evaluations AS (
    SELECT *, date_trunc('minute', ingestion_timestamp) + to_minutes(ahead) AS t,
           coalesce(change_percent_24h < -10, false) AS breach
    FROM (SELECT *, unnest(range(4)) AS ahead FROM readings)
    WHERE t BETWEEN ingestion_timestamp AND {_LAST_QUOTE} AND (replaced_at IS NULL OR t < replaced_at))
SELECT asset_id, {_episode_columns_sql("INTERVAL 1 MINUTE")}, min(change_percent_24h) AS worst_change, 'critical' AS severity
FROM {_runs("evaluations", "asset_id")} WHERE breach GROUP BY asset_id, since
"""

INGESTION_STALLED_ALERT = f"""
WITH evaluations AS (
    SELECT t, seen, seen <= t - INTERVAL 10 MINUTE AS breach, 'critical' AS severity
    FROM {_time_steps_sql(_FIRST_QUOTE, NOW_SQL, "INTERVAL 1 MINUTE")}
    ASOF JOIN (SELECT DISTINCT ingestion_timestamp AS seen FROM quotes) ON t >= seen)
SELECT {_episode_columns_sql("INTERVAL 5 MINUTE")}, min(seen) AS last_seen, severity
FROM {_runs("evaluations", "severity")} WHERE breach GROUP BY severity, since
"""

SERVICE_DOWN_ALERT = f"""
WITH evaluations AS (SELECT DISTINCT job, instance, ts AS t, up = 0 AS breach FROM health_samples)
SELECT job, instance, {_episode_columns_sql("INTERVAL 60 SECOND")}, count(*) AS samples, 'critical' AS severity
FROM {_runs("evaluations", "job, instance")} WHERE breach GROUP BY job, instance, since
"""

JOB_ABSENT_ALERT = f"""
WITH due AS (
    SELECT t, unnest((SELECT list_distinct(list(job) || ['airflow']) FROM health_samples)) AS job
    FROM {_time_steps_sql(_FIRST_SAMPLE, _LAST_SAMPLE, "INTERVAL 15 SECOND")}),
evaluations AS (
    SELECT due.*, coalesce(ts <= t - INTERVAL 15 SECOND, true) AS breach
    FROM due ASOF LEFT JOIN health_samples ON due.job = health_samples.job AND t >= ts)
SELECT job, {_episode_columns_sql("INTERVAL 5 MINUTE")}, 'warning' AS severity
FROM {_runs("evaluations", "job")} WHERE breach GROUP BY job, since
"""

_BREACH = """
    CASE WHEN error IS NOT NULL THEN error_state = 'Alerting'
         WHEN value IS NULL OR isnan(value) THEN no_data_state = 'Alerting'
         WHEN comparator = 'lt' THEN value < threshold
         ELSE comparator = 'eq' AND value = threshold END"""

APPLY_NO_DATA_POLICY = f"""
WITH instants AS (
    SELECT alertname, instance, eval_ts FROM rule_evaluations
    UNION
    SELECT alertname, instance, unnest(generate_series(min(eval_ts), max(eval_ts), to_seconds(every_seconds)))
    FROM rule_evaluations JOIN alert_rules USING (alertname)
    WHERE every_seconds > 0 GROUP BY alertname, instance, every_seconds)
SELECT DISTINCT alertname, instance, eval_ts,
       CASE WHEN error IS NOT NULL THEN 'error' WHEN value IS NULL OR isnan(value) THEN 'no_data'
            ELSE 'value' END AS outcome,
       if(outcome = 'value', value, NULL) AS value, {_BREACH} AS breach
FROM instants JOIN alert_rules USING (alertname) LEFT JOIN rule_evaluations USING (alertname, instance, eval_ts)
"""

ALERT_STATES = f"""
WITH evaluations AS (
    SELECT DISTINCT alertname, instance, eval_ts AS t, hold_seconds, {_BREACH} AS breach
    FROM rule_evaluations JOIN alert_rules USING (alertname))
SELECT alertname, instance, t AS eval_ts,
       CASE WHEN NOT breach THEN 'ok' WHEN t >= since + to_seconds(hold_seconds) THEN 'firing'
            ELSE 'pending' END AS state,
       since AS active_since
FROM {_runs("evaluations", "alertname, instance")}
"""

STREAM_ALERT_STATES = f"""
SELECT alertname, instance, eval_ts,
       lag(state, 1, 'ok') OVER (PARTITION BY alertname, instance ORDER BY eval_ts) AS previous_state, state
FROM ({ALERT_STATES}) QUALIFY state <> previous_state
"""

STREAM_PRICE_CRASH_EVENTS = f"""
WITH readings AS (
    SELECT e ->> '$.id' AS asset_id, fetched_at, message_id, pos,
           {extract_json_number_sql("price_change_percentage_24h")} AS change_percent_24h,
           if(change_percent_24h < -10, 'breach', 'recovered') AS event
    FROM {MESSAGE_ELEMENTS} WHERE asset_id IS NOT NULL AND fetched_at IS NOT NULL
    QUALIFY coalesce(fetched_at > max(fetched_at) OVER (PARTITION BY asset_id ORDER BY message_id, pos
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT asset_id, fetched_at, message_id, pos, event, change_percent_24h FROM readings
QUALIFY event <> lag(event, 1, 'recovered') OVER (PARTITION BY asset_id ORDER BY message_id, pos)
"""


def _render_template_sql(template: str) -> str:
    """Build a SQL expression that renders a template by tokenizing it into placeholders and single characters."""
    return rf"""array_to_string(list_transform(
        regexp_extract_all({template}, '(?s)\{{\{{ \$labels\.\w+ \}}\}}|.'),
        lambda token: CASE WHEN length(token) = 1 THEN token
                           WHEN token = '{{{{ $labels.job }}}}' THEN coalesce(job, '')
                           WHEN token = '{{{{ $labels.instance }}}}' THEN coalesce(instance, '')
                           ELSE '' END), '')"""


ANNOTATE_ALERTS = f"""
SELECT post_id, alertname, severity, {_render_template_sql("summary")} AS summary, {_render_template_sql("description")} AS description
FROM alert_posts LEFT JOIN alert_rules USING (alertname)
"""

GROUP_NOTIFICATIONS = """
WITH spans AS (
    SELECT alertname, [job, instance] AS alert, received_at AS opens,
           least(coalesce(ends_at, received_at + INTERVAL 5 MINUTE),
                 lead(received_at) OVER (PARTITION BY alertname, job, instance ORDER BY received_at, post_id)
           ) AS closes
    FROM alert_posts QUALIFY opens < closes),
chained AS (
    SELECT *, max(closes) OVER (PARTITION BY alertname ORDER BY opens
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM spans),
grouped AS (
    SELECT *, max(opens) FILTER (reached IS NULL OR opens > reached)
                  OVER (PARTITION BY alertname ORDER BY opens) AS group_start
    FROM chained),
checks AS (
    SELECT alertname, group_start, t, list_sort(list(alert)) AS alerts
    FROM (SELECT *, unnest(generate_series(time_bucket(INTERVAL 10 SECOND, opens, group_start), closes,
                                           INTERVAL 10 SECOND)) AS t
          FROM grouped)
    WHERE t > group_start AND t >= opens AND t < closes GROUP BY ALL),
compared AS (
    SELECT *, lag(alerts) OVER (PARTITION BY alertname, group_start ORDER BY t) AS before FROM checks)
SELECT alertname, t AS notified_at, group_start,
       CASE WHEN before IS NULL THEN 'first' WHEN alerts IS DISTINCT FROM before THEN 'changed'
            ELSE 'repeat' END AS reason,
       len(alerts) AS active_alerts
FROM compared
QUALIFY (epoch_us(t) - epoch_us(max(t) FILTER (alerts IS DISTINCT FROM before)
                                    OVER (PARTITION BY alertname ORDER BY t))) % 3600000000 = 0
"""

HEALTH_ALERT_NOTICES = f"""
WITH alert_posts AS (
    SELECT 0 AS post_id, alertname, job, instance, firing_at AS received_at,
           coalesce(resolved_at, {_LAST_SAMPLE}) AS ends_at
    FROM (SELECT 'ServiceDown' AS alertname, * FROM ({SERVICE_DOWN_ALERT})
          UNION ALL BY NAME SELECT 'IngestionLagging' AS alertname, * FROM ({JOB_ABSENT_ALERT}))
    WHERE firing_at IS NOT NULL)
SELECT * FROM ({GROUP_NOTIFICATIONS})
"""

_CHECKED_AT = "TIMESTAMPTZ '2025-03-01 00:01:00+00'"

EVALUATE_ALERT_RULES = f"""
WITH loaded AS (SELECT * FROM quotes WHERE ingestion_timestamp <= {_CHECKED_AT}),
scraped AS (SELECT * FROM health_samples WHERE ts <= {_CHECKED_AT}),
readings(alertname, instance, job, value) AS (
    SELECT 'PriceCrash', asset_id, NULL, last(change_percent_24h ORDER BY ingestion_timestamp, id)::double
    FROM loaded WHERE asset_id IS NOT NULL GROUP BY asset_id
    UNION ALL SELECT 'IngestionStalled', 'quotes', NULL, count(*)
              FROM loaded WHERE ingestion_timestamp > {_CHECKED_AT} - INTERVAL 10 MINUTE
    UNION ALL SELECT 'ServiceDown', instance, first(job ORDER BY up, job), min(up)
              FROM (SELECT job, instance, last(up ORDER BY ts) FILTER (ts > {_CHECKED_AT} - INTERVAL 5 MINUTE) AS up
                    FROM scraped GROUP BY ALL)
              GROUP BY instance
    UNION ALL SELECT 'IngestionLagging', job, job,
                     count(DISTINCT instance) FILTER (ts > {_CHECKED_AT} - INTERVAL 15 SECOND)
              FROM (SELECT * FROM scraped UNION ALL BY NAME SELECT 'airflow' AS job) GROUP BY job)
SELECT alertname, instance, job, {_CHECKED_AT} AS eval_ts, value, NULL::varchar AS error FROM readings
"""
