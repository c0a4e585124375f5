"""DuckDB SQL equivalents of the plans in ``plans.warehouse``."""

from tickvault.plans.shared_sql import LAKE_QUOTES, NOW_SQL, QUOTE_VALUE_COLUMNS_SQL
from tickvault.schemas import NUMBER_FIELDS, QUOTE_FIELDS

PUBLISH_QUOTE_TABLE = """
SELECT ingestion_timestamp::date AS day, count(*) AS quotes, count(DISTINCT ingestion_timestamp) AS snapshots,
       count(DISTINCT symbol) AS symbols, min(id) AS min_id, max(id) AS max_id,
       sum(price_usd)::decimal(34, 8) AS price_sum
FROM quotes GROUP BY day
"""

REFRESH_DAILY_ROLLUP = """
SELECT asset_id, ingestion_timestamp::date AS day, first(price_usd ORDER BY ingestion_timestamp, id) AS open,
       max(price_usd) AS high, min(price_usd) AS low, last(price_usd ORDER BY ingestion_timestamp, id) AS close,
       count(*) AS quotes
FROM quotes WHERE asset_id IS NOT NULL AND price_usd > 0 GROUP BY asset_id, day
"""

REBUILD_QUOTES_FROM_LAKE = f"""
SELECT doc_id, pos, row_number() OVER (ORDER BY doc_id, pos) AS id, {QUOTE_VALUE_COLUMNS_SQL}, ingestion_timestamp
FROM {LAKE_QUOTES}
"""

MERGE_LAKE_INTO_QUOTES = f"""
WITH stored AS (SELECT id, asset_id, ingestion_timestamp, struct_pack({QUOTE_VALUE_COLUMNS_SQL}) AS old FROM quotes),
winners AS (
    SELECT asset_id, ingestion_timestamp, struct_pack({QUOTE_VALUE_COLUMNS_SQL}) AS new FROM {LAKE_QUOTES}
    WHERE asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id, ingestion_timestamp ORDER BY doc_id DESC, pos DESC) = 1)
SELECT id AS old_id,
       CASE WHEN id IS NULL THEN 'inserted' WHEN coalesce(new, old) IS DISTINCT FROM old THEN 'updated'
            ELSE 'unchanged' END AS action,
       unnest(coalesce(new, old)), ingestion_timestamp
FROM stored FULL JOIN winners USING (asset_id, ingestion_timestamp)
"""

DEDUPLICATE_QUOTES = f"""
SELECT id, {QUOTE_VALUE_COLUMNS_SQL}, ingestion_timestamp, if(asset_id IS NULL, 1, count(*) OVER same) AS copies
FROM quotes
WINDOW same AS (PARTITION BY asset_id, ingestion_timestamp)
QUALIFY asset_id IS NULL OR id = max(id) OVER same
"""

_IDENTIFIED_QUOTES = """(
    SELECT * FROM quotes
    WHERE asset_id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL AND market_cap_usd > 0)"""

REPAIR_BACKFILL_SYMBOLS = f"""
WITH newest AS (
    SELECT * FROM {_IDENTIFIED_QUOTES}
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp DESC, id DESC) = 1)
SELECT q.id, asset_id, q.symbol AS old_symbol,
       coalesce(n.symbol, q.symbol) AS symbol, coalesce(n.name, q.name) AS name,
       n.id IS NOT NULL AND (n.symbol <> q.symbol OR n.name IS DISTINCT FROM q.name) AS changed
FROM quotes q LEFT JOIN newest n USING (asset_id)
WHERE q.market_cap_usd = 0 AND q.volume_24h_usd = 0 AND q.symbol = asset_id[:3]
"""

ASSET_IDENTITY_HISTORY = f"""
WITH steps AS (
    SELECT *, lag([symbol, name]) OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp, id)
              IS DISTINCT FROM [symbol, name] AS renamed
    FROM {_IDENTIFIED_QUOTES}),
runs AS (
    SELECT *, sum(renamed::int) OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp, id)::int AS version
    FROM steps)
SELECT asset_id, version, symbol, name, min(ingestion_timestamp) AS valid_from,
       lead(min(ingestion_timestamp)) OVER (PARTITION BY asset_id ORDER BY version) AS valid_to,
       count(*) AS quotes
FROM runs GROUP BY asset_id, version, symbol, name
"""

VALIDATE_QUOTES = """
SELECT id, 'missing_asset_id' AS rule, asset_id FROM quotes WHERE asset_id IS NULL
UNION ALL SELECT id, 'missing_price', asset_id FROM quotes WHERE price_usd IS NULL
UNION ALL SELECT id, 'negative_price', asset_id FROM quotes WHERE price_usd < 0
UNION ALL SELECT id, 'low_above_high', asset_id FROM quotes WHERE low_24h > high_24h
UNION ALL SELECT id, 'supply_above_total', asset_id FROM quotes
          WHERE total_supply > 0 AND circulating_supply > total_supply
"""

QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT '{field.column}' AS column_name, count(*) AS total_rows, count(*) - count({field.column}) AS nulls,
               {f"count(*) FILTER ({field.column} = 0)" if field in NUMBER_FIELDS else "NULL"} AS zeros,
               {f"count(*) FILTER ({field.column} < 0)" if field in NUMBER_FIELDS else "NULL"} AS negatives
        FROM quotes"""
    for field in QUOTE_FIELDS
)

APPLY_RETENTION = f"""
SELECT layer, if(moment < cutoff, 'archived', 'kept') AS place, moment::date AS day,
       count(*) AS records, min(moment) AS oldest, max(moment) AS newest
FROM (SELECT 'raw' AS layer, fetched_at AS moment, {NOW_SQL} - INTERVAL 30 DAY AS cutoff FROM lake_documents
      UNION ALL SELECT 'structured', ingestion_timestamp, {NOW_SQL} - INTERVAL 1 YEAR FROM quotes)
GROUP BY ALL
"""

MAINTAIN_QUOTE_TABLE = f"""
SELECT id,
       CASE WHEN invalid THEN 'quarantine' WHEN ingestion_timestamp < {NOW_SQL} - INTERVAL 1 YEAR THEN 'archive'
            WHEN id < max(id) OVER (PARTITION BY asset_id, ingestion_timestamp, invalid) THEN 'duplicate'
            ELSE 'live' END AS place,
       {QUOTE_VALUE_COLUMNS_SQL}, ingestion_timestamp, doc_id
FROM (SELECT *, id IN (SELECT id FROM ({VALIDATE_QUOTES})) AS invalid FROM quotes)
"""
