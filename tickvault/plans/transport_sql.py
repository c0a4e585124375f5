"""DuckDB reference queries for ``plans.transport``."""

from tickvault.plans.ingestion_sql import AUTO_BACKFILL
from tickvault.plans.shared_sql import (
    LISTINGS,
    MESSAGE_ELEMENTS,
    MESSAGES,
    NOW_SQL,
    QUOTE_VALUE_COLUMNS_SQL,
    elements,
    extract_json_number_sql,
    parse_nullable_quotes_sql,
    parse_zero_filled_quotes_sql,
)

STREAM_QUOTES_TO_WAREHOUSE = f"""
SELECT message_id, pos, {QUOTE_VALUE_COLUMNS_SQL}, coalesce(fetched_at, published_at) AS ingestion_timestamp
FROM {parse_nullable_quotes_sql(MESSAGE_ELEMENTS)} WHERE problem IS NULL
"""

DRAIN_QUOTES_ZERO_FILL = f"""
SELECT message_id, pos, {QUOTE_VALUE_COLUMNS_SQL}, coalesce(fetched_at, published_at) AS ingestion_timestamp
FROM {parse_zero_filled_quotes_sql(MESSAGE_ELEMENTS)} WHERE problem IS NULL
"""

# Omits the database-generated IDs.
QUOTES_IN_DATABASE = (
    f"SELECT * EXCLUDE (message_id, pos) FROM ({STREAM_QUOTES_TO_WAREHOUSE})"
)

SUBSCRIBE_FROM_POSITION = """
SELECT subscription, message_id, topic_partition, topic_offset, published_at, octet_length(value) AS bytes
FROM (SELECT *, unnest(['earliest', 'latest']) AS subscription FROM topic_messages)
WHERE subscription = 'earliest' OR published_at >= TIMESTAMPTZ '2025-03-02 00:00:00+00'
"""

BACKFILL_TO_DASHBOARD = f"""
SELECT * FROM (
    SELECT id AS old_id, asset_id, ingestion_timestamp AS time, price_usd AS value, symbol AS metric FROM quotes
    UNION ALL
    SELECT NULL, asset_id, fetched_at, try_cast(current_price::varchar AS decimal(24, 8)) AS stored, symbol
    FROM ({AUTO_BACKFILL}) WHERE length(asset_id) <= 100 AND (current_price IS NULL OR stored IS NOT NULL))
WHERE time BETWEEN {NOW_SQL} - INTERVAL 7 DAY AND {NOW_SQL}
"""

REJECTED_ASSETS = f"""
SELECT message_id, pos, asset_id, problem[1] AS field, problem[2] AS reason
FROM {parse_zero_filled_quotes_sql(MESSAGE_ELEMENTS)} WHERE problem IS NOT NULL
"""

REPUBLISH_AND_DRAIN = f"""
WITH topic AS (
    SELECT source, doc, NULL AS republished FROM {MESSAGES}
    UNION ALL (SELECT source, json_object('raw_data', raw_data), doc_id FROM lake_documents
               ORDER BY doc_id DESC LIMIT 1))
SELECT source, count(is_message) AS messages, count(*) - count(is_message) AS elements,
       count(*) - count(is_message) - count(problem) AS loaded, count(problem) AS rejected,
       max(republished) AS republished_doc_id
FROM (SELECT source, republished, true AS is_message FROM topic
      UNION ALL BY NAME SELECT source, problem FROM {parse_zero_filled_quotes_sql(elements("topic", "$.raw_data"))})
GROUP BY source
"""

LISTINGS_TO_DASHBOARD = f"""
SELECT fetched_at AS ingestion_timestamp,
       row_number() OVER (PARTITION BY fetched_at
                          ORDER BY market_cap_usd DESC NULLS FIRST, asset_id, response_id, pos)::int AS position,
       asset_id, name, market_cap_usd
FROM {parse_nullable_quotes_sql(elements(LISTINGS, "$"))} WHERE problem IS NULL
QUALIFY position <= 5
"""

DECODE_MESSAGE_HEADERS = f"""
SELECT message_id,
       CASE WHEN doc IS NULL THEN 'undecodable' WHEN size IS NULL THEN 'no_list'
            WHEN size = 0 THEN 'empty' ELSE 'ok' END AS status,
       doc_id, source, fetched_at,
       CASE WHEN json_type(doc, '$.data_points') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.data_points' AS int) END AS data_points,
       size::int AS elements
FROM (SELECT *, CASE json_type(doc, '$.raw_data') WHEN 'ARRAY' THEN json_array_length(doc, '$.raw_data') END AS size
      FROM {MESSAGES})
"""

STREAM_DEDUPLICATE_MESSAGES = f"""
SELECT doc_id, pos, message_id, e ->> '$.id' AS asset_id, {extract_json_number_sql("current_price")} AS current_price
FROM {MESSAGE_ELEMENTS}
WHERE message_id IN (SELECT min(message_id) FROM {MESSAGES} WHERE doc_id IS NOT NULL GROUP BY doc_id)
"""

STREAM_UPSERT_LATEST_QUOTES = f"""
SELECT e ->> '$.id' AS asset_id, fetched_at, message_id, e ->> '$.symbol' AS symbol,
       {extract_json_number_sql("current_price")} AS current_price,
       {extract_json_number_sql("price_change_percentage_24h")} AS change_percent_24h
FROM {MESSAGE_ELEMENTS}
WHERE asset_id IS NOT NULL AND current_price IS NOT NULL AND fetched_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY fetched_at DESC, message_id DESC, pos DESC) = 1
"""

STREAM_TOPIC_THROUGHPUT = """
SELECT topic_partition, date_trunc('minute', published_at) - to_minutes(back) AS window_start,
       count(*) AS messages, coalesce(sum(octet_length(value)), 0)::bigint AS bytes,
       max(topic_offset) AS max_offset
FROM (SELECT *, unnest(range(10)) AS back FROM topic_messages)
GROUP BY ALL
"""

TOPIC_OFFSET_AUDIT = """
SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gaps, last_offset - first_offset + 1 - count(DISTINCT topic_offset) AS missing,
       greatest(max(step) - 1, 0) AS largest_gap
FROM (SELECT *, topic_offset - lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS step
      FROM topic_messages)
GROUP BY topic_partition
"""

# Exact latencies used to validate the estimates from ``approx_ingestion_latency``.
INGESTION_DELAYS = f"""
SELECT source, date_trunc('hour', published_at) AS hour_start,
       list_sort(list((epoch_us(published_at) - epoch_us(fetched_at)) / 1e6)) AS delays
FROM {MESSAGES} WHERE source IS NOT NULL AND fetched_at IS NOT NULL
GROUP BY ALL
"""
