"""DuckDB reference queries for the model-independent outputs of ``plans.learning``."""

from tickvault.plans.shared_sql import CONSECUTIVE_CLOSES

HELD_OUT_CLOSES = f"""
SELECT * FROM {CONSECUTIVE_CLOSES} WHERE day > (SELECT max(ingestion_timestamp)::date - 28 FROM quotes)
"""

HELD_OUT_DIRECTIONS = f"SELECT asset_id, day, actual_close > previous_close AS went_up FROM ({HELD_OUT_CLOSES})"

RISK_FEATURES = """
SELECT asset_id, avg(abs(change_percent_24h)) AS mean_abs_change, avg(ln(market_cap_usd)) AS mean_log_cap,
       avg(ath_change_percentage) AS mean_ath_distance
FROM quotes
WHERE asset_id IS NOT NULL AND change_percent_24h IS NOT NULL AND ath_change_percentage IS NOT NULL
  AND market_cap_usd > 0
GROUP BY asset_id
"""

SCORED_QUOTES = "SELECT id, asset_id, ingestion_timestamp FROM quotes"
