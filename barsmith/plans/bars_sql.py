"""Reference SQL (DuckDB dialect) for the bar jobs in :mod:`barsmith.plans.bars`.

Each constant states, in plain SQL over the input tables registered as views
under their own names, what the matching job returns. The tests run both and
compare them; the SQL plays no part in the jobs themselves.
"""

RAW_CTE = """
raw AS (
    SELECT make_timestamp(CAST("timestamp" // 1000 AS BIGINT)) AS "timestamp",
           CAST(make_timestamp(CAST("timestamp" // 1000 AS BIGINT)) AS DATE) AS dt,
           open, high, low, close, volume, symbol, "interval" AS interval_, source, run_date,
           file_row
    FROM landing_bars
)"""

CLEAN_CTE = RAW_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, interval_, "timestamp"
        ORDER BY run_date DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM raw WHERE "timestamp" IS NOT NULL
),
clean AS (
    SELECT "timestamp", dt, open, high, low, close, volume, symbol, interval_
    FROM ranked
    WHERE rn = 1 AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL
)"""

BUILD_RAW_BARS_SQL = "WITH " + RAW_CTE + """
SELECT "timestamp", dt, open, high, low, close, volume, symbol, interval_, source, run_date
FROM raw"""

BUILD_CLEAN_BARS_SQL = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"


def resample_cte(name: str, source_interval: str, width_seconds: int, code: str,
                 expected: int, with_source: bool, with_count: bool) -> str:
    """CTE ``name`` of clean ``source_interval`` bars resampled per symbol."""
    extra = ""
    if with_source:
        extra += ", 'spotfeed' AS source"
    if with_count:
        extra += ", n_bars"
    return CLEAN_CTE + f""",
b AS (
    SELECT *, make_timestamp(CAST(floor(epoch_us("timestamp") / ({width_seconds} * 1000000.0))
                                  AS BIGINT) * {width_seconds} * 1000000) AS bucket
    FROM clean WHERE interval_ = '{source_interval}'
),
g AS (
    SELECT symbol, bucket,
           arg_min(open, "timestamp") AS open, max(high) AS high, min(low) AS low,
           arg_max(close, "timestamp") AS last_close, sum(volume) AS volume,
           count(*) AS n_bars
    FROM b GROUP BY symbol, bucket
),
{name} AS (
    SELECT bucket AS "timestamp", CAST(bucket AS DATE) AS dt, symbol, '{code}' AS interval_,
           open, high, low, CASE WHEN n_bars = {expected} THEN last_close END AS close,
           volume{extra}
    FROM g
)"""


BARS_4H_CTE = resample_cte("bars_4h", "1h", 14400, "4h", 4, True, False)
BUILD_BARS_4H_SQL = "WITH " + BARS_4H_CTE + "\nSELECT * FROM bars_4h"
RESAMPLE_DAILY_BARS_SQL = ("WITH " + resample_cte("daily", "1h", 86400, "1d", 24, False, True)
                           + "\nSELECT * FROM daily")
RESAMPLE_HOURLY_BARS_SQL = ("WITH " + resample_cte("hourly", "1m", 3600, "1h", 60, False, True)
                            + "\nSELECT * FROM hourly")


def features_cte(bars_name: str, name: str = "features") -> str:
    """CTEs computing the build_features columns of ``bars_name`` into ``name``."""
    return f"""
{name}_s1 AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp") AS pc
    FROM {bars_name}
),
{name}_s2 AS (
    SELECT *, (close - pc) / nullif(pc, 0) AS r1,
           CASE WHEN close - pc IS NOT NULL THEN greatest(close - pc, 0) END AS gain,
           CASE WHEN close - pc IS NOT NULL THEN greatest(pc - close, 0) END AS loss
    FROM {name}_s1
),
{name}_s3 AS (
    SELECT "timestamp", dt, symbol, interval_, close, r1,
           avg(close) OVER w24 AS sma_24, avg(close) OVER w96 AS sma_96,
           avg(gain) OVER w14 AS ag, avg(loss) OVER w14 AS al,
           stddev_samp(r1) OVER w30 AS vol_30,
           avg(close) OVER w12 - avg(close) OVER w26 AS macd_sma
    FROM {name}_s2
    WINDOW w AS (PARTITION BY symbol, interval_ ORDER BY "timestamp"),
           w12 AS (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
           w14 AS (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w24 AS (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
           w26 AS (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW),
           w30 AS (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
           w96 AS (w ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)
),
{name} AS (
    SELECT "timestamp", dt, symbol, interval_, close, r1, sma_24, sma_96,
           100 - 100 / (1 + ag / nullif(al, 0)) AS rsi_14, vol_30, macd_sma,
           avg(macd_sma) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp"
                               ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS macd_signal_sma
    FROM {name}_s3
)"""


def features_sql(bars_cte: str, bars_name: str) -> str:
    return "WITH " + bars_cte + "," + features_cte(bars_name) + "\nSELECT * FROM features"


BUILD_FEATURES_SQL = features_sql(CLEAN_CTE, "clean")

FEATURES_ON_4H_SQL = features_sql(BARS_4H_CTE, "bars_4h")

FEATURES_PLUS_CTE = CLEAN_CTE + """,
p1 AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp") AS pc
    FROM clean
),
p2 AS (
    SELECT *,
           CASE WHEN pc IS NOT NULL
                THEN greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr,
           CASE WHEN volume IS NULL OR isnan(volume) OR pc IS NULL OR isnan(pc)
                     OR isnan(close) THEN 0.0
                WHEN close > pc THEN volume WHEN close < pc THEN -volume ELSE 0.0 END AS step
    FROM p1
),
features_plus AS (
    SELECT "timestamp", dt, symbol, interval_, open, high, low, close, volume,
           avg(close) OVER w20 AS bb_mid_20, stddev_samp(close) OVER w20 AS bb_std_20,
           2 * stddev_samp(close) OVER w20 AS bb_dev_20,
           avg(tr) OVER w14 AS atr_14,
           sum(close * volume) OVER w30 / nullif(sum(volume) OVER w30, 0) AS vwap_30,
           sum(step) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv,
           avg(close) OVER w20 - 2 * stddev_samp(close) OVER w20 AS bb_low_20,
           avg(close) OVER w20 + 2 * stddev_samp(close) OVER w20 AS bb_high_20
    FROM p2
    WINDOW w AS (PARTITION BY symbol, interval_ ORDER BY "timestamp"),
           w14 AS (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w20 AS (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w30 AS (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)"""

BUILD_FEATURES_PLUS_SQL = "WITH " + FEATURES_PLUS_CTE + "\nSELECT * FROM features_plus"

LABELS_CTE = FEATURES_PLUS_CTE + """,
l1 AS (
    SELECT *, lead(close) OVER (PARTITION BY symbol, interval_ ORDER BY "timestamp") AS close_fwd1
    FROM features_plus
),
labels_out AS (
    SELECT "timestamp", dt, symbol, interval_, close, open, high, low, volume,
           bb_mid_20, bb_std_20, bb_dev_20, atr_14, vwap_30, obv, bb_low_20, bb_high_20,
           close_fwd1, (close_fwd1 - close) / nullif(close, 0) AS target_ret_1,
           CAST(CASE WHEN NOT isnan(close_fwd1) AND NOT isnan(close) AND close_fwd1 > close
                     THEN 1 ELSE 0 END AS BIGINT) AS target_up_1,
           CASE WHEN "timestamp" < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 365 DAY THEN 'train'
                WHEN "timestamp" < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY THEN 'valid'
                ELSE 'test' END AS split
    FROM l1
)"""

BUILD_LABELS_SQL = "WITH " + LABELS_CTE + "\nSELECT * FROM labels_out"

REFRESH_FEATURES_INCREMENTAL_SQL = (BUILD_FEATURES_SQL
                                    + "\nWHERE \"timestamp\" >= TIMESTAMP '2024-12-01 00:00:00'")
