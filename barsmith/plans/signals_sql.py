"""Reference SQL (DuckDB dialect) for the jobs in :mod:`barsmith.plans.signals`."""

from barsmith.plans.bars_sql import BUILD_FEATURES_SQL, features_sql, resample_cte

FEATURES_DAILY_SQL = features_sql(resample_cte("daily", "1h", 86400, "1d", 24, False, False), "daily")

FEATURES_MULTI_INTERVAL_SQL = f"""
WITH hourly AS (SELECT * FROM ({BUILD_FEATURES_SQL}) WHERE interval_ = '1h'),
known AS (SELECT *, "timestamp" + INTERVAL 1 DAY AS known_at FROM ({FEATURES_DAILY_SQL}))
SELECT h."timestamp", h.dt, h.symbol, h.close, h.r1, h.sma_24, h.sma_96, h.rsi_14, h.vol_30, h.macd_sma, h.macd_signal_sma,
       k.dt AS day, k.close AS day_close, k.r1 AS day_r1, k.sma_24 AS day_sma_24, k.sma_96 AS day_sma_96,
       k.rsi_14 AS day_rsi_14, k.vol_30 AS day_vol_30, k.macd_sma AS day_macd_sma, k.macd_signal_sma AS day_macd_signal_sma
FROM hourly h ASOF LEFT JOIN known k ON h.symbol = k.symbol AND h."timestamp" + INTERVAL 1 HOUR >= k.known_at"""

BACKTEST_MACD_SQL = f"""
WITH steps AS (
    SELECT *, (lead(close) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp") - close) / nullif(close, 0) AS ret
    FROM ({BUILD_FEATURES_SQL})
),
positions AS (
    SELECT *, coalesce(NOT isnan(macd_sma - macd_signal_sma) AND macd_sma - macd_signal_sma > 1e-9 * abs(close), false) AS long
    FROM steps WHERE isfinite(ret)
),
entries AS (
    SELECT *, long AND NOT coalesce(lag(long) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp"), false) AS entry
    FROM positions
)
SELECT symbol, interval_, count(*) AS n_bars, count(*) FILTER (WHERE long) AS n_long, count(*) FILTER (WHERE entry) AS n_entries,
       coalesce(product(1 + ret) FILTER (WHERE long), 1.0) AS growth, product(1 + ret) AS hold_growth,
       avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE long) AS hit_rate
FROM entries GROUP BY symbol, interval_"""
