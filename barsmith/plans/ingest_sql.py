"""Reference SQL (DuckDB dialect) for the ingestion jobs in :mod:`barsmith.plans.ingest`."""

_PARSE = """
CASE WHEN {t} IS NULL THEN NULL
     WHEN regexp_matches(trim({t}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN CAST(trim({t}) AS TIMESTAMP)
     WHEN regexp_matches(trim({t}), '(Z|z|[+-]\\d{{2}}(:?\\d{{2}})?)$')
          THEN CAST(CAST(trim({t}) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
     ELSE CAST(trim({t}) AS TIMESTAMP) END"""

PLAN_CTE = f"""
o AS (
    SELECT order_id, symbols, coalesce("interval", '1h') AS itv,
           epoch_ms(coalesce({_PARSE.format(t='start_text')},
                             CAST(placed_at AT TIME ZONE 'UTC' AS TIMESTAMP)
                               - to_days(CAST(coalesce(lookback_days, 30) AS INTEGER)))) AS s_ms,
           epoch_ms(coalesce({_PARSE.format(t='end_text')},
                             CAST(placed_at AT TIME ZONE 'UTC' AS TIMESTAMP))) AS e_ms
    FROM backfill_orders
),
accepted_orders AS (
    SELECT *, CASE itv WHEN '1m' THEN 12 WHEN '5m' THEN 48 WHEN '15m' THEN 144
                       WHEN '30m' THEN 288 WHEN '1h' THEN 576 WHEN '4h' THEN 2304
                       WHEN '1d' THEN 23976 END * CAST(3600000 AS BIGINT) AS step
    FROM o
    WHERE itv IN ('1m', '5m', '15m', '30m', '1h', '4h', '1d') AND len(symbols) > 0
      AND s_ms < e_ms
),
syms AS (SELECT DISTINCT order_id, unnest(symbols) AS symbol, itv, s_ms, e_ms, step FROM accepted_orders),
plan AS (
    SELECT order_id, symbol, itv AS "interval", CAST(k AS INTEGER) AS chunk_no,
           s_ms + k * step AS start_ms, least(s_ms + (k + 1) * step, e_ms) AS end_ms
    FROM syms, range(0, CAST(ceil((e_ms - s_ms) / step) AS BIGINT)) AS r(k)
)"""

PLAN_BACKFILL_REQUESTS_SQL = "WITH " + PLAN_CTE + "\nSELECT * FROM plan"

RESUME_BACKFILL_SQL = "WITH " + PLAN_CTE + """,
agg AS (
    SELECT order_id, symbol, start_ms, end_ms, count(*) AS attempts,
           count(*) FILTER (WHERE http_status = 200) AS n_ok,
           arg_max(http_status, requested_at) AS last_status
    FROM kline_responses GROUP BY ALL
)
SELECT p.order_id, p.symbol, p."interval", p.chunk_no, p.start_ms, p.end_ms,
       coalesce(a.attempts, 0) AS attempts, CAST(a.last_status AS INTEGER) AS last_status
FROM plan p LEFT JOIN agg a USING (order_id, symbol, start_ms, end_ms)
WHERE coalesce(a.n_ok, 0) = 0"""

FETCH_RETRY_REPORT_SQL = """
SELECT order_id, symbol, "interval", start_ms, end_ms, count(*) AS attempts,
       count(*) FILTER (WHERE http_status = 429) AS n_429,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS n_5xx,
       count(*) FILTER (WHERE http_status IS NULL) AS n_timeout,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status NOT IN (200, 429)
                          AND NOT http_status BETWEEN 500 AND 599) AS n_other,
       count(*) FILTER (WHERE http_status = 200) > 0 AS succeeded,
       min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(*) FILTER (WHERE http_status = 200) > 1 AS refetched
FROM kline_responses GROUP BY order_id, symbol, "interval", start_ms, end_ms"""

DECODED_CTE = """
ok_responses AS (
    SELECT *, CAST(json(payload) AS JSON[]) AS arr FROM kline_responses WHERE http_status = 200
),
items AS (
    SELECT response_id, order_id, symbol, "interval", start_ms, end_ms, requested_at,
           unnest(arr) AS item, unnest(range(len(arr))) AS pos
    FROM ok_responses
),
bars AS (
    SELECT *, CAST(CAST(item->>0 AS DOUBLE) AS BIGINT) AS open_ms,
           CAST(item->>1 AS DOUBLE) AS open, CAST(item->>2 AS DOUBLE) AS high,
           CAST(item->>3 AS DOUBLE) AS low, CAST(item->>4 AS DOUBLE) AS close,
           CAST(item->>5 AS DOUBLE) AS volume
    FROM items
),
inrange AS (SELECT * FROM bars WHERE open_ms BETWEEN start_ms AND end_ms)"""

LAND_KLINE_RESPONSES_SQL = "WITH " + DECODED_CTE + """,
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, symbol, "interval", open_ms
                                 ORDER BY requested_at, response_id, pos) AS rn
    FROM inrange
),
first_req AS (SELECT order_id, min(requested_at) AS first_at FROM kline_responses GROUP BY order_id)
SELECT f.order_id, f.open_ms * 1000000 AS "timestamp", f.open, f.high, f.low, f.close,
       f.volume, f.symbol, f."interval", 'spotfeed' AS source,
       CAST(coalesce(b.placed_at, r.first_at) AT TIME ZONE 'UTC' AS DATE) AS run_date
FROM firsts f
LEFT JOIN backfill_orders b ON b.order_id = f.order_id
LEFT JOIN first_req r ON r.order_id = f.order_id
WHERE rn = 1"""

BACKFILL_PROGRESS_SQL = "WITH " + PLAN_CTE + ",\n" + DECODED_CTE.strip() + """,
accepted AS (SELECT DISTINCT order_id FROM plan),
planned AS (SELECT order_id, count(*) AS n FROM plan GROUP BY order_id),
reqok AS (SELECT DISTINCT order_id, symbol, start_ms, end_ms FROM kline_responses
          WHERE http_status = 200),
done AS (SELECT p.order_id, count(*) AS n FROM plan p
         JOIN reqok r USING (order_id, symbol, start_ms, end_ms) GROUP BY p.order_id),
att AS (SELECT order_id, count(*) AS n_rows,
               count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed
        FROM kline_responses GROUP BY order_id),
nb AS (SELECT order_id, count(DISTINCT (symbol, open_ms)) AS n FROM inrange GROUP BY order_id)
SELECT b.order_id,
       CASE WHEN a.order_id IS NULL THEN 0 ELSE coalesce(p.n, 0) END AS planned_chunks,
       CASE WHEN a.order_id IS NULL THEN 0 ELSE coalesce(d.n, 0) END AS done_chunks,
       CASE WHEN a.order_id IS NULL THEN 0 ELSE coalesce(t.failed, 0) END AS failed_attempts,
       CASE WHEN a.order_id IS NULL THEN 0 ELSE coalesce(nb.n, 0) END AS bars,
       CASE WHEN a.order_id IS NULL THEN 'rejected'
            WHEN coalesce(d.n, 0) = coalesce(p.n, 0) THEN 'complete'
            WHEN coalesce(t.n_rows, 0) = 0 THEN 'not_started'
            ELSE 'partial' END AS status
FROM backfill_orders b
LEFT JOIN accepted a ON a.order_id = b.order_id
LEFT JOIN planned p ON p.order_id = b.order_id
LEFT JOIN done d ON d.order_id = b.order_id
LEFT JOIN att t ON t.order_id = b.order_id
LEFT JOIN nb ON nb.order_id = b.order_id"""
