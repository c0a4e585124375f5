"""DuckDB reference queries for ``plans.ingestion``."""

from tickvault.plans import shared_sql
from tickvault.plans.shared_sql import (
    FLAT_PRICES,
    LISTINGS,
    NOW_SQL,
    elements,
    extract_json_number_sql,
    format_timestamp_sql,
    filter_valid_responses_sql,
)
from tickvault.schemas import QUOTE_FIELDS

# The next two queries omit ``doc_id`` because it depends on the load time.
LANDED_LISTINGS = f"""
SELECT response_id, 'CoinGecko' AS source, fetched_at, json_array_length(doc)::int AS data_points,
       coalesce(list_aggregate(doc ->> '$[*].id', 'string_agg', ','), '') AS asset_ids
FROM {LISTINGS}
"""

LANDED_FLAT_RECORDS = f"""
SELECT response_id, pos, e ->> 'id' AS id, e ->> 'symbol' AS symbol, e ->> 'name' AS name,
       e ->> 'priceUsd' AS priceusd, {format_timestamp_sql("fetched_at", "T")} AS ingestion_timestamp
FROM {elements(filter_valid_responses_sql("flat_responses", "OBJECT"), "$.data")}
WHERE json_type(e) = 'OBJECT'
"""

BATCH_FLAT_ETL = f"SELECT asset_id, symbol, name, price AS price_usd, observed_at AS timestamp FROM {FLAT_PRICES}"

# Omits the IDs because only their uniqueness is guaranteed.
APPENDED_FLAT_QUOTES = f"""
SELECT id AS asset_id, symbol, name, try_cast(digits AS decimal(24, 8)) AS price_usd, observed_at AS ingestion_timestamp
FROM (SELECT id, symbol, name, {shared_sql.extract_numeric_text_sql("priceusd")} AS digits,
             {shared_sql.parse_timestamp_sql("trim(ingestion_timestamp)", "T")} AS observed_at
      FROM (FROM flat_records UNION ALL BY NAME FROM ({LANDED_FLAT_RECORDS})))
WHERE observed_at IS NOT NULL AND (digits IS NULL OR price_usd IS NOT NULL)
  AND (length(id) > 100 OR length(symbol) > 20 OR length(name) > 100) IS NOT TRUE
"""

FOLLOW_DOCUMENT_COLLECTION = f"""
SELECT doc_id, source, fetched_at, count(pos) AS loaded, coalesce(max(len(raw_data)), 0) - loaded AS rejected,
       sum(price_usd)::decimal(34, 8) AS price_sum
FROM lake_documents LEFT JOIN {shared_sql.LAKE_QUOTES} USING (doc_id)
GROUP BY doc_id, source, fetched_at
"""

_TABLE_GAP = f"""(
    SELECT mark AS high_water_mark, (epoch_us({NOW_SQL}) - epoch_us(mark)) // 1000000 AS gap_seconds,
           least(gap_seconds // 86400 + 1, 30)::int AS days_to_fetch
    FROM (SELECT max(ingestion_timestamp) AS mark FROM quotes)
    WHERE mark < {NOW_SQL} - INTERVAL 15 MINUTE)"""

_BACKFILLED_VALUES = """
    ts AS fetched_at, asset_id, asset_id[:3] AS symbol, upper(asset_id[:1]) || lower(asset_id[2:]) AS name,
    price AS current_price, 0::double AS market_cap, 0::double AS total_volume"""

GAP_PLAN = (
    f"SELECT unnest(['bitcoin', 'ethereum', 'solana']) AS asset_id, * FROM {_TABLE_GAP}"
)

AUTO_BACKFILL = f"""
SELECT response_id, pos, 'CoinGecko-Backfill' AS source, {_BACKFILLED_VALUES}
FROM {shared_sql.HISTORY_POINTS}
JOIN {_TABLE_GAP} ON ts > high_water_mark AND ts BETWEEN {NOW_SQL} - to_days(days_to_fetch) AND {NOW_SQL}
"""

MANUAL_BACKFILL = f"""
SELECT response_id, pos, 'Manual-Backfill' AS source, {_BACKFILLED_VALUES}
FROM {shared_sql.HISTORY_POINTS}
WHERE ts BETWEEN requested_at - INTERVAL 24 HOUR AND requested_at
"""

SCHEDULED_INGESTION_CYCLE = f"""
SELECT source, count(*) AS documents, sum(added)::bigint AS added,
       coalesce(sum(size), 0)::bigint AS elements, coalesce(sum(data_points), 0)::bigint AS data_points,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT source, fetched_at, len(raw_data) AS size, data_points, 0 AS added FROM lake_documents
      UNION ALL SELECT source, fetched_at, 1, NULL, 1 FROM ({AUTO_BACKFILL})
      UNION ALL SELECT source, fetched_at, data_points, data_points, 1 FROM ({LANDED_LISTINGS}))
GROUP BY source
"""

ASSET_GAPS = """
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       least(gap_seconds // 86400 + 1, 30)::int AS days_to_fetch
FROM (SELECT asset_id, ingestion_timestamp AS gap_start,
             lead(ingestion_timestamp) OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp) AS gap_end
      FROM quotes WHERE asset_id IS NOT NULL)
WHERE gap_end > gap_start + INTERVAL 15 MINUTE
"""

REPAIR_GAPS_FROM_HISTORY = f"""
SELECT asset_id, ts, price, gap_start, gap_end
FROM {shared_sql.HISTORY_POINTS} JOIN ({ASSET_GAPS}) USING (asset_id)
WHERE price IS NOT NULL AND ts > gap_start AND ts < gap_end
QUALIFY row_number() OVER (PARTITION BY asset_id, ts ORDER BY response_id DESC, pos DESC) = 1
"""

HISTORY_POINTS = (
    f"SELECT response_id, pos, asset_id, ts, price FROM {shared_sql.HISTORY_POINTS}"
)

TOP_N_UNIVERSE = f"""
SELECT fetched_at, row_number() OVER (PARTITION BY fetched_at ORDER BY max(cap) DESC, asset_id)::int AS position,
       asset_id, max(cap) AS market_cap
FROM (SELECT fetched_at, e ->> '$.id' AS asset_id, {extract_json_number_sql("market_cap")} AS cap
      FROM {elements(LISTINGS, "$")})
WHERE asset_id IS NOT NULL AND cap IS NOT NULL
GROUP BY fetched_at, asset_id
QUALIFY position <= 100
"""

INFER_LISTING_SCHEMA = f"""
SELECT entry.key AS field,
       CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type,
       count(*) AS occurrences, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       entry.key IN {[field.wire for field in QUOTE_FIELDS]} AS known
FROM {elements(LISTINGS, "$")}, json_each(e) AS entry
WHERE json_type(e) = 'OBJECT'
GROUP BY ALL
"""

PROVIDER_CALL_HEALTH = """
WITH calls(kind, called_at, status_code, fits) AS (
    SELECT 'listing', fetched_at, status_code, json_type(try_cast(body AS json)) = 'ARRAY' FROM listing_responses
    UNION ALL SELECT 'history', requested_at, status_code, json_type(try_cast(body AS json)) = 'OBJECT'
              FROM history_responses
    UNION ALL SELECT 'flat', fetched_at, status_code, json_type(try_cast(body AS json), '$.data') = 'ARRAY'
              FROM flat_responses)
SELECT kind, date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
       count(*) - count(status_code) AS timed_out, count(*) FILTER (status_code = 429) AS rate_limited,
       count(*) FILTER (status_code NOT IN (200, 429)) AS failed,
       count(*) FILTER (status_code = 200 AND fits IS NOT TRUE) AS malformed
FROM calls GROUP BY ALL
"""
