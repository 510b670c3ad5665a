"""Reference SQL (DuckDB dialect) for the revision-history jobs in :mod:`barsmith.plans.history`."""

from barsmith.plans.bars_sql import RAW_CTE

_VALUES_DESC = ("open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, "
                "close DESC NULLS LAST, volume DESC NULLS LAST")
_SAME = " AND ".join(f"({c} IS NOT DISTINCT FROM p_{c})" for c in
                     ("open", "high", "low", "close", "volume"))

SNAPSHOT_CTE = RAW_CTE + f""",
per_run AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, interval_, "timestamp", run_date
                                     ORDER BY {_VALUES_DESC}) AS rn
        FROM raw WHERE "timestamp" IS NOT NULL) WHERE rn = 1
),
lagged AS (
    SELECT *,
           lag(run_date) OVER k AS p_run, lag(open) OVER k AS p_open, lag(high) OVER k AS p_high,
           lag(low) OVER k AS p_low, lag(close) OVER k AS p_close, lag(volume) OVER k AS p_volume
    FROM per_run
    WINDOW k AS (PARTITION BY symbol, interval_, "timestamp" ORDER BY run_date)
),
starts AS (SELECT * FROM lagged WHERE p_run IS NULL OR NOT ({_SAME})),
history AS (
    SELECT "timestamp", CAST("timestamp" AS DATE) AS dt, open, high, low, close, volume,
           symbol, interval_,
           md5(concat_ws('|', symbol, interval_, CAST(epoch_us("timestamp") AS VARCHAR),
                         CAST(epoch_us(CAST(run_date AS TIMESTAMP)) AS VARCHAR))) AS scd_id,
           CAST(run_date AS TIMESTAMP) AS updated_at, CAST(run_date AS TIMESTAMP) AS valid_from,
           lead(CAST(run_date AS TIMESTAMP)) OVER (PARTITION BY symbol, interval_, "timestamp"
                                                   ORDER BY run_date) AS valid_to
    FROM starts
)"""

SNAPSHOT_BARS_SQL = "WITH " + SNAPSHOT_CTE + "\nSELECT * FROM history"

BARS_AS_OF_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT "timestamp", dt, open, high, low, close, volume, symbol, interval_, valid_from
FROM history
WHERE valid_from <= TIMESTAMP '2024-07-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-07-01 00:00:00')"""

REVISION_REPORT_SQL = "WITH " + RAW_CTE + f""",
r AS (SELECT * FROM raw WHERE "timestamp" IS NOT NULL),
firsts AS (
    SELECT symbol, interval_, "timestamp", close AS first_close, volume AS first_volume FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, interval_, "timestamp"
                                     ORDER BY run_date, {_VALUES_DESC}) AS rn FROM r)
    WHERE rn = 1
),
lasts AS (
    SELECT symbol, interval_, "timestamp", close AS last_close, volume AS last_volume FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, interval_, "timestamp"
                                     ORDER BY run_date DESC, {_VALUES_DESC}) AS rn FROM r)
    WHERE rn = 1
),
agg AS (
    SELECT symbol, interval_, "timestamp", count(DISTINCT run_date) AS n_loads,
           count(DISTINCT (open, high, low, close, volume)) AS n_versions,
           min(run_date) AS first_run, max(run_date) AS last_run
    FROM r GROUP BY ALL
)
SELECT a.symbol, a.interval_, a."timestamp", n_loads, n_versions, first_run, last_run,
       first_close, last_close, first_volume, last_volume
FROM agg a JOIN firsts f USING (symbol, interval_, "timestamp")
JOIN lasts l USING (symbol, interval_, "timestamp")
WHERE n_versions >= 2"""

DELIVERY_SUMMARY_SQL = "WITH " + RAW_CTE + f""",
r AS (SELECT * FROM raw WHERE "timestamp" IS NOT NULL),
per_load AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, interval_, "timestamp", run_date, source
                                     ORDER BY {_VALUES_DESC}) AS rn FROM r) WHERE rn = 1
),
per_run AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, interval_, "timestamp", run_date
                                     ORDER BY {_VALUES_DESC}) AS rn FROM r) WHERE rn = 1
),
prev AS (
    SELECT symbol, interval_, "timestamp", run_date,
           lag(run_date) OVER k AS p_run, lag(open) OVER k AS p_open, lag(high) OVER k AS p_high,
           lag(low) OVER k AS p_low, lag(close) OVER k AS p_close, lag(volume) OVER k AS p_volume
    FROM per_run WINDOW k AS (PARTITION BY symbol, interval_, "timestamp" ORDER BY run_date)
),
cmp AS (
    SELECT l.*, p.p_run, p.p_open, p.p_high, p.p_low, p.p_close, p.p_volume
    FROM per_load l JOIN prev p USING (symbol, interval_, "timestamp", run_date)
),
stats AS (
    SELECT run_date, symbol, interval_, source, count(*) AS bars, min("timestamp") AS min_ts,
           max("timestamp") AS max_ts,
           count(*) FILTER (WHERE p_run IS NULL) AS new_bars,
           count(*) FILTER (WHERE p_run IS NOT NULL AND NOT ({_SAME})) AS revised_bars,
           count(*) FILTER (WHERE p_run IS NOT NULL AND ({_SAME})) AS unchanged_bars
    FROM cmp GROUP BY ALL
),
loads AS (SELECT run_date, symbol, interval_, source, count(*) AS "rows" FROM raw GROUP BY ALL)
SELECT l.run_date, l.symbol, l.interval_, l.source, l."rows", coalesce(s.bars, 0) AS bars,
       s.min_ts, s.max_ts, coalesce(s.new_bars, 0) AS new_bars,
       coalesce(s.revised_bars, 0) AS revised_bars, coalesce(s.unchanged_bars, 0) AS unchanged_bars
FROM loads l LEFT JOIN stats s USING (run_date, symbol, interval_, source)"""
