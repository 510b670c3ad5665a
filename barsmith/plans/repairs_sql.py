"""Reference SQL (DuckDB dialect) for the jobs in :mod:`barsmith.plans.repairs`."""

from barsmith.plans.bars_sql import BUILD_CLEAN_BARS_SQL
from barsmith.plans.ingest_sql import LAND_KLINE_RESPONSES_SQL, PLAN_CTE

WITHDRAW_LOADS_SQL = f"""
WITH before AS ({BUILD_CLEAN_BARS_SQL}),
after AS ({BUILD_CLEAN_BARS_SQL.replace("FROM landing_bars", "FROM (SELECT * FROM landing_bars WHERE run_date NOT BETWEEN DATE '2024-10-21' AND DATE '2024-10-27')")})
SELECT coalesce(b."timestamp", a."timestamp") AS "timestamp", coalesce(b.dt, a.dt) AS dt,
       a.open, a.high, a.low, a.close, a.volume,
       coalesce(b.symbol, a.symbol) AS symbol, coalesce(b.interval_, a.interval_) AS interval_,
       CASE WHEN a.symbol IS NULL THEN 'removed' WHEN b.symbol IS NULL THEN 'restored' ELSE 'reverted' END AS change
FROM before b FULL JOIN after a ON a.symbol = b.symbol AND a.interval_ = b.interval_ AND a."timestamp" = b."timestamp"
WHERE a.symbol IS NULL OR b.symbol IS NULL
   OR (a.open, a.high, a.low, a.close, a.volume) IS DISTINCT FROM (b.open, b.high, b.low, b.close, b.volume)"""

LOAD_BACKFILL_SQL = f"""
WITH landed AS ({LAND_KLINE_RESPONSES_SQL}),
refused AS (
    WITH {PLAN_CTE}
    SELECT DISTINCT order_id, symbol FROM plan p
    WHERE NOT EXISTS (SELECT 1 FROM kline_responses r
                      WHERE r.http_status = 200 AND r.order_id = p.order_id AND r.symbol = p.symbol
                        AND r.start_ms = p.start_ms AND r.end_ms = p.end_ms)
),
planned AS (WITH {PLAN_CTE} SELECT DISTINCT order_id, symbol FROM plan),
both_rows AS (
    SELECT "timestamp", open, high, low, close, volume, symbol, "interval", source, run_date, file_row, false AS new
    FROM landing_bars
    UNION ALL
    SELECT "timestamp", open, high, low, close, volume, symbol, "interval", source, run_date, 0, true
    FROM landed JOIN planned USING (order_id, symbol) ANTI JOIN refused USING (order_id, symbol)
),
c AS ({BUILD_CLEAN_BARS_SQL.replace("FROM landing_bars", "FROM both_rows")})
SELECT c.*, NOT EXISTS (SELECT 1 FROM landing_bars l WHERE l.symbol = c.symbol AND l."interval" = c.interval_
                        AND make_timestamp(CAST(l."timestamp" // 1000 AS BIGINT)) = c."timestamp") AS backfilled
FROM c"""

THIN_LANDING_SQL = """
WITH copies AS (
    SELECT * FROM landing_bars WHERE run_date < DATE '2024-12-01' AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, "interval", "timestamp" // 1000, run_date
        ORDER BY open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                 volume DESC NULLS LAST, "timestamp", source, file_row) = 1),
opened AS (
    SELECT * EXCLUDE (earlier) FROM (
        SELECT *, lag({'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}) OVER (
            PARTITION BY symbol, "interval", "timestamp" // 1000 ORDER BY run_date) AS earlier
        FROM copies)
    WHERE earlier IS NULL OR earlier IS DISTINCT FROM {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume})
SELECT * FROM opened UNION ALL SELECT * FROM landing_bars WHERE run_date >= DATE '2024-12-01'"""
