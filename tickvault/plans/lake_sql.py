"""DuckDB reference queries for ``plans.lake``."""

from tickvault.plans.shared_sql import FLAT_PRICES, LAKE_ELEMENTS

LAKE_SCAN_SINCE = """
SELECT doc_id, row_number() OVER (ORDER BY doc_id) AS position, source, fetched_at,
       coalesce(len(raw_data), 0)::int AS elements, max(doc_id) OVER () AS next_cursor
FROM lake_documents WHERE doc_id > '67b913800000000000000000'
"""

LAKE_PREVIEW = """
SELECT newest_by, doc_id, source, fetched_at, data_points,
       raw_data[1].id AS first_asset_id, raw_data[2].id AS second_asset_id,
       (SELECT count(*) FROM lake_documents) AS total_documents
FROM ((SELECT 'fetched_at' AS newest_by, * FROM lake_documents ORDER BY fetched_at DESC, doc_id DESC LIMIT 1)
      UNION ALL (SELECT 'doc_id', * FROM lake_documents ORDER BY doc_id DESC LIMIT 1))
"""

LAKE_RECORD_COUNTS = """
SELECT source, fetched_at::date AS day, count(*) AS documents,
       coalesce(sum(data_points), 0)::bigint AS stated_points, coalesce(sum(len(raw_data)), 0)::bigint AS elements,
       len(list_distinct(flatten(list(list_transform(raw_data, lambda quote: quote.id))))) AS assets,
       count(*) FILTER (data_points <> coalesce(len(raw_data), 0)) AS mismatched
FROM lake_documents GROUP BY source, day
"""

RECONCILE_LAKE_WAREHOUSE = """
SELECT *, CASE WHEN expected IS NULL THEN 'not_in_lake' WHEN loaded = expected THEN 'complete'
               WHEN loaded = 0 THEN 'missing' WHEN loaded < expected THEN 'partial'
               ELSE 'duplicated' END AS status
FROM (SELECT doc_id, max(expected) AS expected, count(id) AS loaded
      FROM (SELECT doc_id, coalesce(len(raw_data), 0) AS expected FROM lake_documents
            UNION ALL BY NAME SELECT doc_id, id FROM quotes WHERE doc_id IS NOT NULL)
      GROUP BY doc_id)
"""

UNIFY_PRICE_FEEDS = f"""
SELECT 'envelope' AS feed, doc_id, pos, source, q.id AS asset_id, q.symbol AS symbol,
       q.current_price AS price_usd, q.market_cap AS market_cap, fetched_at AS observed_at
FROM {LAKE_ELEMENTS}
UNION ALL SELECT 'flat', doc_id, 0, NULL, asset_id, symbol, price, NULL, observed_at FROM {FLAT_PRICES}
"""

BUILD_ENVELOPES = """
SELECT ingestion_timestamp AS fetched_at, 'CoinGecko' AS source, count(*)::int AS data_points,
       coalesce(string_agg(asset_id, ',' ORDER BY rank, id), '') AS asset_ids,
       first(price_usd ORDER BY rank, id)::double AS first_price
FROM quotes GROUP BY ingestion_timestamp
"""
