"""DuckDB reference queries for ``plans.analytics``."""

from tickvault.plans.shared_sql import DAILY_CLOSES, CONSECUTIVE_CLOSES, FLAT_PRICES

_PRICED_QUOTES = "(SELECT * FROM quotes WHERE asset_id IS NOT NULL AND price_usd > 0)"


def _last_per_timestamp_sql(condition: str) -> str:
    return f"""(
        SELECT * FROM quotes WHERE asset_id IS NOT NULL AND {condition}
        QUALIFY id = max(id) OVER (PARTITION BY asset_id, ingestion_timestamp))"""


def _last_per_day_sql(condition: str) -> str:
    return f"""(
        SELECT *, ingestion_timestamp::date AS day FROM quotes WHERE asset_id IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY asset_id, day ORDER BY ingestion_timestamp DESC, id DESC) = 1)"""


def _pearson_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


DOMINANCE_SHARE = f"""
SELECT ingestion_timestamp, asset_id, market_cap_usd,
       sum(market_cap_usd) OVER (PARTITION BY ingestion_timestamp)::decimal(34, 2) AS total_cap_usd,
       100 * market_cap_usd::double / total_cap_usd AS share_percent
FROM {_last_per_timestamp_sql("market_cap_usd > 0")}
"""

MARKET_BREADTH = f"""
SELECT ingestion_timestamp, count(*) FILTER (change_percent_24h >= 0) AS green,
       count(*) FILTER (change_percent_24h < 0) AS red, count(*) FILTER (change_percent_24h IS NULL) AS unbanded,
       sum(market_cap_usd)::decimal(34, 2) AS total_cap_usd,
       sum(market_cap_usd * change_percent_24h)::double
           / sum(market_cap_usd) FILTER (change_percent_24h IS NOT NULL) AS weighted_change
FROM {_last_per_timestamp_sql("market_cap_usd > 0")} GROUP BY ingestion_timestamp
"""

MARKET_CUBE = """
SELECT grouping(day, asset_id, tier)::int AS rolled_up, day, asset_id, tier, count(*) AS quotes,
       count(DISTINCT asset_id) AS assets, avg(change_percent_24h) AS mean_change,
       min(change_percent_24h) AS min_change, max(change_percent_24h) AS max_change
FROM (SELECT *, ingestion_timestamp::date AS day,
             CASE WHEN rank BETWEEN 1 AND 10 THEN 'top10' WHEN rank BETWEEN 11 AND 100 THEN 'top100'
                  ELSE 'other' END AS tier
      FROM quotes)
GROUP BY CUBE (day, asset_id, tier) HAVING count(*) > 0
"""

DAILY_TOP_TEN = f"""
WITH ten AS (
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY market_cap_usd DESC, asset_id)::int AS position,
           asset_id, market_cap_usd
    FROM {_last_per_day_sql("market_cap_usd > 0")} QUALIFY position <= 10)
SELECT ten.*, earlier.position AS previous_position
FROM ten LEFT JOIN ten AS earlier ON earlier.asset_id = ten.asset_id AND earlier.day = ten.day - 1
"""

DAILY_TOP_MOVERS = " UNION ALL ".join(
    f"""(SELECT day, '{side}' AS side,
                row_number() OVER (PARTITION BY day ORDER BY change_percent_24h {direction}, asset_id)::int AS position,
                asset_id, change_percent_24h
         FROM {_last_per_day_sql("market_cap_usd > 0 AND change_percent_24h IS NOT NULL")} QUALIFY position <= 5)"""
    for side, direction in [("gainer", "DESC"), ("loser", "ASC")]
)

VOLATILITY_RISK = f"""
SELECT asset_id, count(change_percent_24h) AS observations, avg(abs(change_percent_24h)) AS mean_abs_change,
       stddev_samp(change_percent_24h) AS change_stddev, min(ath_change_percentage) AS worst_ath_distance
FROM {_last_per_timestamp_sql("rank BETWEEN 1 AND 10")} GROUP BY asset_id
"""

PRICE_VOLUME_TREND = f"""
SELECT asset_id, day, price_usd, volume_24h_usd,
       100 * (price_usd::double / lag(price_usd) OVER days - 1) AS price_change_percent,
       100 * (volume_24h_usd::double / lag(volume_24h_usd) OVER days - 1) AS volume_change_percent,
       avg(volume_24h_usd) OVER week AS trailing_volume,
       coalesce(volume_24h_usd * count(*) OVER week > 2 * sum(volume_24h_usd) OVER week, false) AS volume_spike
FROM {_last_per_day_sql("price_usd > 0 AND volume_24h_usd > 0")}
WINDOW days AS (PARTITION BY asset_id ORDER BY day),
       week AS (PARTITION BY asset_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

PRICE_TREND_EMA = f"""
SELECT asset_id, day, close,
       list_reduce(closes, lambda average, x: average + 2 / 13 * (x - average)) AS ema_fast,
       list_reduce(closes, lambda average, x: average + 2 / 27 * (x - average)) AS ema_slow,
       ema_fast / ema_slow AS trend_ratio
FROM (SELECT *, list(close::double) OVER (PARTITION BY asset_id ORDER BY day) AS closes FROM {DAILY_CLOSES})
"""

MAX_DRAWDOWN = f"""
WITH closes AS (SELECT *, max(close) OVER (PARTITION BY asset_id ORDER BY day) AS peak FROM {DAILY_CLOSES}),
worst AS (
    SELECT *, (close * 100000000)::hugeint / (peak * 100000000)::hugeint AS remaining FROM closes
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY remaining, day) = 1)
SELECT asset_id, 100 * (1 - remaining) AS max_drawdown_percent,
       min(c.day) FILTER (remaining < 1 AND c.close = worst.peak) AS peak_day,
       min(worst.day) FILTER (remaining < 1) AS trough_day,
       min(c.day) FILTER (remaining < 1 AND c.day > worst.day AND c.close >= worst.peak) AS recovered_day
FROM worst JOIN closes c USING (asset_id) GROUP BY asset_id, remaining
"""

ROLLING_24H_METRICS = f"""
SELECT q.id, q.asset_id, high, low, base.price_usd AS base_price,
       100 * (q.price_usd::double / base.price_usd - 1) AS change_percent
FROM (SELECT *, max(price_usd) OVER frame AS high, min(price_usd) OVER frame AS low FROM {_PRICED_QUOTES}
      WINDOW frame AS (PARTITION BY asset_id ORDER BY ingestion_timestamp
                       RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)) q
ASOF LEFT JOIN {_last_per_timestamp_sql("price_usd > 0")} base
    ON q.asset_id = base.asset_id AND q.ingestion_timestamp - INTERVAL 24 HOUR >= base.ingestion_timestamp
"""

HOURLY_DROP_ALERT = f"""
SELECT asset_id, ingestion_timestamp, price_usd,
       max(price_usd) OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp
           RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS peak_price,
       100 * (1 - price_usd::double / peak_price) AS drop_percent
FROM {_last_per_timestamp_sql("price_usd > 0")}
QUALIFY price_usd < 0.9 * peak_price
"""

PRICE_ANOMALIES = """
SELECT *, CASE WHEN price_usd < 0 THEN 'negative' WHEN price_usd > 1.25 * median_price THEN 'spike'
               WHEN price_usd > 0 AND price_usd < 0.75 * median_price THEN 'dip' END AS kind
FROM (SELECT id, asset_id, price_usd,
             quantile_disc(price_usd, 0.5) FILTER (price_usd > 0)
                 OVER (PARTITION BY asset_id, ingestion_timestamp::date) AS median_price
      FROM quotes WHERE asset_id IS NOT NULL)
WHERE kind IS NOT NULL
"""

BENCHMARK_CORRELATION = f"""
WITH changes AS {_last_per_timestamp_sql("change_percent_24h IS NOT NULL")}
SELECT a.asset_id, count(*) AS pairs, {_pearson_sql("a.change_percent_24h", "b.change_percent_24h")} AS correlation
FROM changes a JOIN changes b USING (ingestion_timestamp)
WHERE a.asset_id <> 'bitcoin' AND b.asset_id = 'bitcoin' GROUP BY a.asset_id
"""

RETURN_CORRELATIONS = f"""
WITH daily AS (SELECT *, ln(actual_close::double / previous_close) AS move FROM {CONSECUTIVE_CLOSES})
SELECT a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS days, {_pearson_sql("a.move", "b.move")} AS correlation
FROM daily a JOIN daily b ON a.day = b.day AND a.asset_id < b.asset_id
GROUP BY asset_a, asset_b HAVING count(*) >= 30
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([asset_a, asset_b]) AS asset_id, unnest([asset_b, asset_a]) AS peer
    FROM ({RETURN_CORRELATIONS}) WHERE correlation >= 0.7),
reach AS (
    SELECT asset_id, asset_id AS reached FROM {DAILY_CLOSES}
    UNION SELECT reach.asset_id, peer FROM reach JOIN links ON links.asset_id = reached)
SELECT asset_id, min(reached) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.asset_id = reach.asset_id) AS links
FROM reach GROUP BY asset_id
"""

CROSS_PROVIDER_SPREAD = f"""
SELECT f.doc_id, f.asset_id, observed_at, price AS flat_price, q.id AS quote_id, q.price_usd AS quote_price,
       100 * (price / q.price_usd - 1) AS spread_percent
FROM {FLAT_PRICES} f LEFT JOIN {_PRICED_QUOTES} q
    ON q.asset_id = f.asset_id AND q.ingestion_timestamp BETWEEN observed_at - INTERVAL 10 MINUTE AND observed_at
WHERE f.asset_id IS NOT NULL AND observed_at IS NOT NULL AND price > 0
QUALIFY row_number() OVER (PARTITION BY f.doc_id ORDER BY q.ingestion_timestamp DESC, q.id DESC) = 1
"""

STREAM_PROVIDER_SPREAD = f"""
SELECT asset_id, interval_start, quotes, records, quote_price, flat_price, flat_price / quote_price AS price_ratio
FROM (SELECT asset_id, time_bucket(INTERVAL 3 MINUTE, ingestion_timestamp) AS interval_start,
             count(*) AS quotes, avg(price_usd) AS quote_price
      FROM {_PRICED_QUOTES} GROUP BY ALL)
JOIN (SELECT asset_id, time_bucket(INTERVAL 3 MINUTE, observed_at) AS interval_start,
             count(*) AS records, avg(price) AS flat_price
      FROM {FLAT_PRICES} WHERE price > 0 GROUP BY ALL) USING (asset_id, interval_start)
"""

STREAM_HOURLY_CANDLES = f"""
SELECT asset_id, date_trunc('hour', ingestion_timestamp) AS hour_start,
       first(price_usd ORDER BY ingestion_timestamp, id) AS open, max(price_usd) AS high, min(price_usd) AS low,
       last(price_usd ORDER BY ingestion_timestamp, id) AS close, count(*) AS quotes
FROM {_PRICED_QUOTES} GROUP BY asset_id, hour_start
"""

# Exact values used to validate the estimates from ``approx_change_quantiles`` and
# ``approx_daily_distincts``.
SORTED_CHANGES = """
SELECT asset_id, list_sort(list(change_percent_24h)) AS changes FROM quotes
WHERE asset_id IS NOT NULL AND change_percent_24h IS NOT NULL AND market_cap_usd > 0 GROUP BY asset_id
"""

EXACT_DAILY_DISTINCTS = """
SELECT day, count(*) FILTER (ahead = 0) AS quotes,
       count(DISTINCT asset_id) FILTER (ahead = 0) AS assets, count(DISTINCT doc_id) FILTER (ahead = 0) AS documents,
       count(DISTINCT asset_id) AS assets_7d, count(DISTINCT doc_id) AS documents_7d
FROM (SELECT *, ingestion_timestamp::date + ahead::int AS day FROM (SELECT *, unnest(range(7)) AS ahead FROM quotes))
GROUP BY day HAVING min(ahead) = 0
"""
