"""Reference SQL (DuckDB dialect) for the freshness jobs in :mod:`barsmith.plans.freshness`."""

from barsmith.plans.bars_sql import RAW_CTE

SOURCE_FRESHNESS_SQL = "WITH " + RAW_CTE + """,
m AS (SELECT symbol, interval_, max("timestamp") AS max_loaded_at FROM raw GROUP BY ALL),
a AS (SELECT *, (epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(max_loaded_at)) / 1e6 AS age_s
      FROM m)
SELECT symbol, interval_, max_loaded_at, age_s,
       CASE WHEN age_s IS NULL OR age_s > 52 * 3600 THEN 'error'
            WHEN age_s > 26 * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM a"""

_TS = """CASE WHEN {t} IS NULL THEN NULL
     ELSE CAST(CAST({t} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END"""

LOAD_FRESHNESS_REPORTS_SQL = f"""
WITH docs AS (
    SELECT coalesce(body->>'$.generated_at', body->>'$.metadata.generated_at') AS gen,
           unnest(CAST(body->'$.results' AS JSON[])) AS r
    FROM freshness_reports
)
SELECT r->>'$.unique_id' AS source_name,
       {_TS.format(t="r->>'$.max_loaded_at'")} AS max_loaded_at,
       {_TS.format(t="gen")} AS generated_at,
       r->>'$.status' AS status,
       CAST(trunc(CAST(r->>'$.max_loaded_at_time_ago_in_s' AS DOUBLE)) AS BIGINT)
           AS max_loaded_at_time_ago_in_s,
       coalesce(CAST(r->'$.criteria' AS VARCHAR), '{{}}') AS criteria
FROM docs"""

FRESHNESS_HISTORY_SQL = """
SELECT CAST(generated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS generated_at, source_name, status,
       max_loaded_at, max_loaded_at_time_ago_in_s / 3600.0 AS hours_since_last_load
FROM freshness_log"""

FRESHNESS_LOG_DEDUP_SQL = """
SELECT source_name, max_loaded_at, generated_at, status, max_loaded_at_time_ago_in_s, criteria,
       count(*) AS n_copies
FROM freshness_log GROUP BY ALL"""

_SEV = ("CASE status WHEN 'runtime error' THEN 3 WHEN 'error' THEN 2 WHEN 'warn' THEN 1 "
        "ELSE 0 END")

FRESHNESS_INCIDENTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM freshness_log),
m AS (
    SELECT *, {_SEV} AS sev,
           sum(CASE WHEN status <> 'pass' THEN 0 ELSE 1 END) OVER (
               PARTITION BY source_name ORDER BY generated_at, {_SEV}, status
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM d
)
SELECT source_name, min(generated_at) AS started_at, max(generated_at) AS ended_at,
       count(*) AS n_checks, arg_max(status, sev * 1000 + 0) AS worst
FROM m WHERE status <> 'pass'
GROUP BY source_name, island"""

STREAM_FRESHNESS_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT source_name, generated_at, status FROM freshness_log),
o AS (
    SELECT *, lag(status) OVER (PARTITION BY source_name ORDER BY generated_at, status) AS prev_status,
           row_number() OVER (PARTITION BY source_name ORDER BY generated_at, status) AS rn
    FROM d
)
SELECT source_name, generated_at, prev_status, status FROM o
WHERE (rn = 1 AND status <> 'pass') OR (rn > 1 AND status IS DISTINCT FROM prev_status)"""
