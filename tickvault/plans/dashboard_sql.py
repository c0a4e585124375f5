"""DuckDB reference queries for ``plans.dashboard``."""

_HIGH_WATER_MARK = "(SELECT max(ingestion_timestamp) FROM quotes)"
_SNAPSHOT = f"(SELECT * FROM quotes WHERE ingestion_timestamp = {_HIGH_WATER_MARK})"


def _top_five_sql(order_by: str) -> str:
    return f"""(
        SELECT row_number() OVER (ORDER BY {order_by}, asset_id, id)::int AS position, * FROM {_SNAPSHOT}
        QUALIFY position <= 5)"""


_LARGEST = _top_five_sql("market_cap_usd DESC NULLS FIRST")
_GAINERS = _top_five_sql("change_percent_24h DESC NULLS FIRST")
_LOSERS = _top_five_sql("change_percent_24h NULLS LAST")

MARKET_DOMINANCE = f"SELECT position, asset_id, name, market_cap_usd FROM {_LARGEST}"

TOP_GAINERS = f"SELECT position, asset_id, name, change_percent_24h FROM {_GAINERS}"

TOP_LOSERS = f"SELECT position, asset_id, name, change_percent_24h FROM {_LOSERS}"

CURRENT_PRICE = f"""
SELECT *, coalesce(position = max(position) FILTER (price_usd IS NOT NULL) OVER (), false) AS displayed
FROM (SELECT id, row_number() OVER (ORDER BY symbol, id)::int AS position, symbol, price_usd
      FROM {_SNAPSHOT} WHERE symbol IN ('btc', 'eth', 'sol'))
"""

PRICE_HISTORY = f"""
SELECT id, ingestion_timestamp AS time, price_usd AS value, symbol AS metric
FROM quotes WHERE ingestion_timestamp >= {_HIGH_WATER_MARK} - INTERVAL 3 HOUR
"""

MARKET_OVERVIEW = f"""
SELECT id, row_number() OVER (ORDER BY rank, asset_id, id)::int AS position, rank, name, symbol, price_usd,
       high_24h, low_24h, ath, ath_change_percentage, market_cap_usd, volume_24h_usd, change_percent_24h,
       CASE WHEN change_percent_24h >= 0 THEN 'green' WHEN change_percent_24h < 0 THEN 'red' END AS band
FROM {_SNAPSHOT}
"""

DASHBOARD_REFRESH = f"""
SELECT 'current_price' AS panel, id, symbol AS label, price_usd::decimal(30, 8) AS value FROM {_SNAPSHOT}
UNION ALL SELECT 'overview', id, name, rank FROM {_SNAPSHOT}
UNION ALL SELECT 'history', id, metric, value FROM ({PRICE_HISTORY})
UNION ALL SELECT 'dominance', id, name, market_cap_usd FROM {_LARGEST}
UNION ALL SELECT 'gainers', id, name, change_percent_24h FROM {_GAINERS}
UNION ALL SELECT 'losers', id, name, change_percent_24h FROM {_LOSERS}
"""

DISTINCT_SYMBOLS = "SELECT row_number() OVER (ORDER BY symbol)::int AS position, symbol FROM quotes GROUP BY symbol"

LATEST_QUOTE = f"""
SELECT asset_id, id, symbol, price_usd, change_percent_24h, ingestion_timestamp,
       ingestion_timestamp = {_HIGH_WATER_MARK} AS in_latest_snapshot, coalesce(change_percent_24h < -10, false) AS crash
FROM quotes WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp DESC, id DESC) = 1
"""

LAST_KNOWN_METRICS = "SELECT asset_id, {} FROM quotes WHERE asset_id IS NOT NULL GROUP BY asset_id".format(
    ", ".join(
        f"last({metric} ORDER BY ingestion_timestamp, id) FILTER ({metric} IS NOT NULL) AS {metric}"
        for metric in (
            "price_usd",
            "market_cap_usd",
            "change_percent_24h",
            "total_supply",
            "rank",
        )
    )
)

WAREHOUSE_FRESHNESS = """
SELECT count(*) AS total_rows, max(ingestion_timestamp) AS high_water_mark,
       count(*) FILTER (ingestion_timestamp > TIMESTAMPTZ '2025-02-28 23:51:00+00') AS recent_rows,
       recent_rows = 0 AS stalled
FROM quotes
"""
