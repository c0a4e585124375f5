"""DuckDB reference queries for ``plans.operations``."""

_PARSED_LINES = r"""(
    SELECT path, line_no, line, try_strptime(head.time, '%Y-%m-%dT%H:%M:%S.%g%z') AS logged_at,
           if(logged_at IS NULL, NULL, head.level) AS level, if(logged_at IS NULL, NULL, head.text) AS message,
           list_filter(split(path, '/'), lambda part: starts_with(part, 'dag_id='))[1][8:] AS dag_id,
           list_filter(split(path, '/'), lambda part: starts_with(part, 'task_id='))[1][9:] AS task_id
    FROM (SELECT DISTINCT *,
                 regexp_extract(line,
                     '(?s)^\[(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4})\] \{[^}]*\} ([A-Z]+) - (.*)',
                     ['time', 'level', 'text']) AS head
          FROM log_lines WHERE ends_with(path, '.log')))"""

SHIP_TASK_LOGS = f"SELECT path, line_no, 'airflow' AS job, dag_id, task_id, logged_at, level, line FROM {_PARSED_LINES}"

SEARCH_LOGS = f"""
SELECT path, line_no, dag_id, task_id,
       last_value(logged_at IGNORE NULLS) OVER (PARTITION BY path ORDER BY line_no) AS logged_at, line
FROM {_PARSED_LINES}
QUALIFY regexp_matches(line, 'timeout|error', 'i')
"""

TASK_RUN_SUMMARY = rf"""
SELECT path, dag_id, split(path, '/')[2][8:] AS run_id, task_id, split(path, '/')[4][9:-5]::int AS attempt,
       count(*) AS lines, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       count(*) FILTER (level = 'ERROR') AS errors,
       coalesce(arg_max(message[13:], line_no) FILTER (message IN ('task ended: SUCCESS', 'task ended: FAILED')),
                'UNKNOWN') AS outcome
FROM {_PARSED_LINES}
WHERE regexp_full_match(path, 'dag_id=[^/]+/run_id=[^/]+/task_id=[^/]+/attempt=\d{{1,9}}\.log')
GROUP BY path, dag_id, task_id
"""

STALL_DIAGNOSIS = f"""
WITH stalls AS (
    SELECT ingestion_timestamp AS stall_start,
           lead(ingestion_timestamp) OVER (ORDER BY ingestion_timestamp) AS stall_end
    FROM quotes QUALIFY stall_end > stall_start + INTERVAL 10 MINUTE),
errors AS (SELECT * FROM {_PARSED_LINES} WHERE level = 'ERROR')
SELECT stall_start, stall_end, count(path) AS errors, count(DISTINCT path) AS files,
       min(logged_at) AS first_error_at, first(message ORDER BY logged_at, path, line_no) AS first_error
FROM stalls LEFT JOIN errors ON logged_at > stall_start AND logged_at < stall_end
GROUP BY stall_start, stall_end
"""

SERVICE_AVAILABILITY = """
SELECT job, instance, date_trunc('hour', ts) AS hour_start, count(*) AS samples,
       count(*) FILTER (up = 0) AS down_samples, count(*) FILTER (up <> 0) / count(*) AS availability,
       count(*) FILTER (up = 0 AND before <> 0) AS outages
FROM (SELECT *, lag(up, 1, 1) OVER (PARTITION BY job, instance ORDER BY ts) AS before
      FROM (SELECT DISTINCT * FROM health_samples))
GROUP BY ALL
"""

STREAM_INGESTION_SESSIONS = """
WITH steps AS (
    SELECT asset_id, ingestion_timestamp AS t,
           t > lag(t) OVER (PARTITION BY asset_id ORDER BY t) + INTERVAL 10 MINUTE AS apart
    FROM quotes WHERE asset_id IS NOT NULL)
SELECT asset_id, min(t) AS session_start, max(t) AS session_end, count(*) AS quotes
FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY asset_id ORDER BY t) AS session FROM steps)
GROUP BY asset_id, session
"""
