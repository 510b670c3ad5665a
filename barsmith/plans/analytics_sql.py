"""Reference SQL (DuckDB dialect) for the exact report jobs in :mod:`barsmith.plans.analytics`.

Approximate reports (quantiles, distinct estimates) and the classifier have
no exact answer to state in SQL; their tests check error bounds instead.
"""

from barsmith.plans.bars_sql import (
    BARS_4H_CTE,
    CLEAN_CTE,
    FEATURES_PLUS_CTE,
    LABELS_CTE,
    features_cte,
    resample_cte,
)

_WIDTH = ("CASE interval_ WHEN '1m' THEN 60 WHEN '5m' THEN 300 WHEN '15m' THEN 900 "
          "WHEN '30m' THEN 1800 WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 WHEN '1d' THEN 86400 END")

GAPS_CTE = CLEAN_CTE + f""",
gs AS (
    SELECT symbol, interval_, "timestamp",
           lag("timestamp") OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp") AS prev,
           CAST({_WIDTH} AS BIGINT) * 1000000 AS w_us
    FROM clean
),
gaps AS (
    SELECT symbol, interval_, make_timestamp(epoch_us(prev) + w_us) AS gap_start,
           make_timestamp(epoch_us("timestamp") - w_us) AS gap_end,
           CAST(floor((epoch_us("timestamp") - epoch_us(prev)) / CAST(w_us AS DOUBLE)) AS BIGINT) - 1
               AS missing_bars
    FROM gs WHERE prev IS NOT NULL AND epoch_us("timestamp") - epoch_us(prev) > w_us
)"""

GAP_REPORT_SQL = "WITH " + GAPS_CTE + "\nSELECT * FROM gaps WHERE missing_bars > 0"

COVERAGE_DAILY_SQL = "WITH " + CLEAN_CTE + f"""
SELECT symbol, interval_, dt, count(*) AS n_bars,
       CASE WHEN {_WIDTH} IS NOT NULL THEN greatest(1, CAST(floor(86400 / {_WIDTH}) AS BIGINT)) END
           AS expected,
       count(*) / CASE WHEN {_WIDTH} IS NOT NULL
                       THEN greatest(1, CAST(floor(86400 / {_WIDTH}) AS BIGINT)) END AS completeness
FROM clean GROUP BY symbol, interval_, dt"""

LATEST_BAR_PER_SERIES_SQL = "WITH " + CLEAN_CTE + """
SELECT "timestamp", dt, open, high, low, close, volume, symbol, interval_,
       (epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us("timestamp")) / 1e6 AS age_s
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp" DESC) AS rn
      FROM clean) WHERE rn = 1"""

FEATURES_CTE = CLEAN_CTE + "," + features_cte("clean", "feats")

LATEST_SIGNALS_SQL = "WITH " + FEATURES_PLUS_CTE + "," + features_cte("clean", "feats") + """,
lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval_
                                                    ORDER BY "timestamp" DESC) AS rn FROM feats)
       WHERE rn = 1),
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval_
                                                    ORDER BY "timestamp" DESC) AS rn FROM features_plus)
       WHERE rn = 1)
SELECT f.symbol, f.interval_, f."timestamp", f.close, f.rsi_14, f.macd_sma, f.macd_signal_sma,
       p.bb_low_20, p.bb_high_20, p.atr_14, p.vwap_30,
       coalesce(f.close > p.bb_high_20 AND NOT isnan(f.close) AND NOT isnan(p.bb_high_20), false)
           AS above_band,
       coalesce(f.close < p.bb_low_20 AND NOT isnan(f.close) AND NOT isnan(p.bb_low_20), false)
           AS below_band
FROM lf f JOIN lp p USING (symbol, interval_, "timestamp")"""

BOLLINGER_BREAKOUTS_SQL = "WITH " + FEATURES_PLUS_CTE + """
SELECT symbol, interval_, "timestamp", close, bb_low_20, bb_high_20,
       CASE WHEN close > bb_high_20 THEN 'above' ELSE 'below' END AS side
FROM features_plus
WHERE NOT isnan(close) AND ((close > bb_high_20 AND NOT isnan(bb_high_20))
                            OR (close < bb_low_20 AND NOT isnan(bb_low_20)))"""

MAX_DRAWDOWN_SQL = "WITH " + CLEAN_CTE + """,
c AS (SELECT symbol, interval_, "timestamp", close FROM clean
      WHERE close IS NOT NULL AND NOT isnan(close)),
p AS (SELECT *, max(close) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM c),
d AS (SELECT *, close / peak - 1 AS dd FROM p),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval_
                                                  ORDER BY dd, "timestamp") AS rn FROM d)
      WHERE rn = 1)
SELECT t.symbol, t.interval_, t.dd AS max_drawdown, min(c."timestamp") AS peak_ts,
       t."timestamp" AS trough_ts
FROM t JOIN c ON c.symbol = t.symbol AND c.interval_ = t.interval_
     AND c.close = t.peak AND c."timestamp" <= t."timestamp"
GROUP BY t.symbol, t.interval_, t.dd, t."timestamp\""""

_DAILY_PARTIAL = resample_cte("daily", "1h", 86400, "1d", 0, False, False).replace(
    "CASE WHEN n_bars = 0 THEN last_close END", "last_close")

TOP_MOVERS_DAILY_SQL = "WITH " + _DAILY_PARTIAL + """,
r AS (SELECT dt, symbol, (close - open) / open AS ret FROM daily
      WHERE open IS NOT NULL AND NOT isnan(open) AND open <> 0),
up AS (SELECT dt, 'up' AS side,
              CAST(row_number() OVER (PARTITION BY dt ORDER BY ret DESC, symbol) AS INTEGER) AS "rank",
              symbol, ret FROM r),
down AS (SELECT dt, 'down' AS side,
                CAST(row_number() OVER (PARTITION BY dt ORDER BY ret ASC, symbol) AS INTEGER) AS "rank",
                symbol, ret FROM r)
SELECT * FROM up WHERE "rank" <= 5
UNION ALL
SELECT * FROM down WHERE "rank" <= 5"""

TOP_TURNOVER_DAILY_SQL = "WITH " + CLEAN_CTE + """,
t AS (SELECT dt, symbol,
             CASE WHEN count(*) FILTER (WHERE isnan(close * volume)) > 0 THEN CAST('nan' AS DOUBLE)
                  ELSE CAST(sum(CASE WHEN NOT isnan(close * volume)
                                     THEN CAST(close * volume AS DECIMAL(38, 12)) END) AS DOUBLE)
             END AS turnover
      FROM clean
      WHERE interval_ = '1h' AND close IS NOT NULL AND volume IS NOT NULL GROUP BY dt, symbol),
r AS (SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY turnover DESC, symbol) AS INTEGER)
             AS "rank", symbol, turnover FROM t)
SELECT * FROM r WHERE "rank" <= 10"""

LABEL_BALANCE_SQL = "WITH " + LABELS_CTE + """
SELECT symbol, interval_, split, count(*) AS n_rows, count(close_fwd1) AS n_labeled,
       avg(CASE WHEN close_fwd1 IS NOT NULL THEN CAST(target_up_1 AS DOUBLE) END) AS up_rate,
       avg(target_ret_1) AS mean_ret
FROM labels_out GROUP BY symbol, interval_, split"""

_FEATURE_COLS = ("r1", "sma_24", "sma_96", "rsi_14", "vol_30", "macd_sma", "macd_signal_sma")

FEATURE_NULL_PROFILE_SQL = ("WITH " + FEATURES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT symbol, interval_, '{c}' AS column_name, count(*) AS \"rows\", "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM feats GROUP BY symbol, interval_"
    for c in _FEATURE_COLS))

SERIES_SUMMARY_SQL = "WITH " + GAPS_CTE + "," + features_cte("clean", "feats") + """,
b AS (SELECT symbol, interval_, count(*) AS n_bars, min("timestamp") AS first_ts,
             max("timestamp") AS last_ts, sum(volume) AS total_volume FROM clean GROUP BY ALL),
g AS (SELECT symbol, interval_, count(*) AS n_gaps FROM gaps WHERE missing_bars > 0 GROUP BY ALL),
r AS (SELECT symbol, interval_, avg(r1) AS mean_r1, stddev_samp(r1) AS std_r1 FROM feats
      GROUP BY ALL)
SELECT b.symbol, b.interval_, n_bars, first_ts, last_ts, coalesce(n_gaps, 0) AS n_gaps,
       mean_r1, std_r1, total_volume
FROM b LEFT JOIN g USING (symbol, interval_) LEFT JOIN r USING (symbol, interval_)"""

RETURN_SPIKES_SQL = ("WITH " + FEATURES_CTE + """,
p AS (SELECT *, lag(vol_30) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp") AS prev_vol
      FROM feats)
SELECT symbol, interval_, "timestamp", r1, prev_vol, r1 / prev_vol AS z FROM p
WHERE r1 IS NOT NULL AND prev_vol IS NOT NULL AND NOT isnan(r1) AND NOT isnan(prev_vol)
  AND prev_vol <> 0 AND abs(r1) > 5 * prev_vol""")

INTRADAY_PROFILE_SQL = "WITH " + CLEAN_CTE + """,
h AS (SELECT *, (close - lag(close) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp"))
                / nullif(lag(close) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp"), 0)
                AS r1
      FROM clean WHERE interval_ = '1h')
SELECT symbol, CAST(hour("timestamp") AS INTEGER) AS "hour", count(*) AS n_bars,
       avg(r1) AS mean_r1, avg(volume) AS mean_volume
FROM h GROUP BY symbol, hour("timestamp")"""

PAIRWISE_RETURN_CORRELATION_SQL = "WITH " + CLEAN_CTE + """,
h AS (SELECT symbol, "timestamp",
             (close - lag(close) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp"))
             / nullif(lag(close) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp"), 0) AS r1
      FROM clean WHERE interval_ = '1h'),
f AS (SELECT * FROM h WHERE r1 IS NOT NULL AND NOT isnan(r1) AND NOT isinf(r1)),
pairs AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.r1 AS x, b.r1 AS y
          FROM f a JOIN f b ON a."timestamp" = b."timestamp" AND a.symbol < b.symbol)
SELECT symbol_a, symbol_b, count(*) AS n_common,
       CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS corr
FROM pairs GROUP BY symbol_a, symbol_b HAVING count(*) >= 30"""

WATCHLIST_COVERAGE_SQL = """
WITH w AS (SELECT symbol, "interval", bool_or(active) AS active FROM watchlist GROUP BY ALL),
l AS (SELECT symbol, "interval", count(*) AS landed_rows, min(run_date) AS first_run,
             max(run_date) AS last_run FROM landing_bars GROUP BY ALL),
j AS (SELECT coalesce(w.symbol, l.symbol) AS symbol, coalesce(w."interval", l."interval") AS "interval",
             w.symbol IS NOT NULL AS listed, w.active, coalesce(l.landed_rows, 0) AS landed_rows,
             l.first_run, l.last_run
      FROM w FULL OUTER JOIN l ON w.symbol = l.symbol AND w."interval" = l."interval")
SELECT *, CASE WHEN listed AND landed_rows = 0 THEN 'never_loaded'
               WHEN NOT listed AND landed_rows > 0 THEN 'unlisted'
               WHEN listed AND NOT active AND landed_rows > 0 THEN 'inactive_loaded'
               ELSE 'ok' END AS status
FROM j"""

RESAMPLE_CONSISTENCY_SQL = "WITH " + BARS_4H_CTE + """,
r AS (SELECT * FROM bars_4h WHERE close IS NOT NULL),
d AS (SELECT * FROM clean WHERE interval_ = '4h'),
j AS (SELECT r.symbol, r."timestamp",
             r.open AS ro, d.open AS "do", r.high AS rh, d.high AS dh, r.low AS rl, d.low AS dl,
             r.close AS rc, d.close AS dc, r.volume AS rv, d.volume AS dv
      FROM r JOIN d ON r.symbol = d.symbol AND r."timestamp" = d."timestamp"),
f AS (
    SELECT symbol, "timestamp", 'open' AS field, ro AS resampled, "do" AS delivered FROM j
    UNION ALL SELECT symbol, "timestamp", 'high', rh, dh FROM j
    UNION ALL SELECT symbol, "timestamp", 'low', rl, dl FROM j
    UNION ALL SELECT symbol, "timestamp", 'close', rc, dc FROM j
    UNION ALL SELECT symbol, "timestamp", 'volume', rv, dv FROM j
)
SELECT * FROM f
WHERE (resampled IS NULL) <> (delivered IS NULL)
   OR coalesce(CASE WHEN greatest(abs(resampled), abs(delivered)) = 0 THEN 0
                    ELSE abs(resampled - delivered) / greatest(abs(resampled), abs(delivered)) END
               > 1e-9, false)"""

_PLUS = ("bb_mid_20", "bb_std_20", "bb_dev_20", "atr_14", "vwap_30", "obv", "bb_low_20",
         "bb_high_20")

FEATURE_DRIFT_SQL = "WITH " + LABELS_CTE + """,
vals AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, split, {c} AS value FROM labels_out "
    f"WHERE split IN ('valid', 'test') AND {c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c})"
    for c in _PLUS) + """),
v AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY feature) AS n
      FROM vals WHERE split = 'valid'),
ps AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS p),
edges AS (SELECT v.feature, list(v.value ORDER BY v.value) AS e FROM v, ps
          WHERE v.rn = greatest(1, CAST(ceil(ps.p * v.n) AS BIGINT)) GROUP BY v.feature),
binned AS (SELECT vals.feature, split,
                  len(list_filter(e, lambda x: vals.value > x)) AS bin
           FROM vals JOIN edges USING (feature)),
cnt AS (SELECT feature, split, bin, count(*) AS c FROM binned GROUP BY ALL),
tot AS (SELECT feature,
               count(*) FILTER (WHERE split = 'valid') AS n_valid,
               count(*) FILTER (WHERE split = 'test') AS n_test
        FROM binned GROUP BY feature),
grid AS (SELECT feature, unnest(range(0, 10)) AS bin FROM edges),
sh AS (SELECT g.feature, g.bin, t.n_valid, t.n_test,
              greatest(coalesce(cv.c, 0) / t.n_valid, 1e-4) AS pv,
              greatest(coalesce(ct.c, 0) / t.n_test, 1e-4) AS pt
       FROM grid g JOIN tot t USING (feature)
       LEFT JOIN cnt cv ON cv.feature = g.feature AND cv.bin = g.bin AND cv.split = 'valid'
       LEFT JOIN cnt ct ON ct.feature = g.feature AND ct.bin = g.bin AND ct.split = 'test')
SELECT feature, n_valid, n_test, sum((pt - pv) * ln(pt / pv)) AS psi
FROM sh WHERE n_valid > 0 AND n_test > 0 GROUP BY feature, n_valid, n_test"""

STREAM_LATEST_BAR_SQL = "WITH " + CLEAN_CTE + """
SELECT "timestamp", dt, open, high, low, close, volume, symbol, interval_
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp" DESC) AS rn
      FROM clean) WHERE rn = 1"""

STREAM_RUNNING_OBV_SQL = "WITH " + FEATURES_PLUS_CTE + """
SELECT symbol, interval_, "timestamp", obv
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp" DESC) AS rn
      FROM features_plus) WHERE rn = 1"""
