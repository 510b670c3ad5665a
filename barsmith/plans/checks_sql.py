"""Reference SQL (DuckDB dialect) for the check jobs in :mod:`barsmith.plans.checks`."""

from barsmith.plans.bars_sql import CLEAN_CTE, LABELS_CTE, RAW_CTE

_INTERVALS = "('1m', '5m', '15m', '30m', '1h', '4h', '1d')"
_CARRY = 'symbol, interval_, "timestamp", run_date, file_row'
_CLEAN_COLS = '"timestamp", dt, open, high, low, close, volume, symbol, interval_'

RAW_NOT_NULL_VIOLATIONS_SQL = "WITH " + RAW_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_CARRY} FROM raw WHERE \"{c}\" IS NULL"
    for c in ("timestamp", "dt", "open", "high", "low", "close", "volume", "symbol", "interval_"))

RAW_NEGATIVE_VALUES_SQL = "WITH " + RAW_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, {_CARRY} FROM raw "
    f"WHERE {c} < 0 AND NOT isnan({c})"
    for c in ("open", "low", "volume"))

RAW_FLAT_OR_INVERTED_SQL = "WITH " + RAW_CTE + f"""
SELECT high, low, {_CARRY} FROM raw
WHERE high <= low AND NOT isnan(high) AND NOT isnan(low)"""

RAW_UNKNOWN_VALUES_SQL = "WITH " + RAW_CTE + f"""
SELECT 'symbol' AS column_name, symbol AS value, count(*) AS n_rows FROM raw
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
GROUP BY symbol
UNION ALL
SELECT 'interval_', interval_, count(*) FROM raw
WHERE interval_ IS NOT NULL AND interval_ NOT IN {_INTERVALS} GROUP BY interval_
UNION ALL
SELECT 'source', source, count(*) FROM raw
WHERE source IS NOT NULL AND source <> 'spotfeed' GROUP BY source"""

RAW_DUPLICATE_BARS_SQL = "WITH " + RAW_CTE + """
SELECT "timestamp", symbol, interval_, count(*) AS cnt FROM raw
WHERE "timestamp" IS NOT NULL
GROUP BY "timestamp", symbol, interval_ HAVING count(*) > 1"""

RAW_TIME_ORDER_SQL = "WITH " + RAW_CTE + """,
d AS (SELECT DISTINCT * FROM raw WHERE "timestamp" IS NOT NULL),
o AS (
    SELECT *, lag("timestamp") OVER (PARTITION BY run_date, symbol, interval_, source
                                     ORDER BY file_row, "timestamp") AS prev_ts
    FROM d
)
SELECT symbol, interval_, source, run_date, file_row, "timestamp" AS ts, prev_ts
FROM o WHERE "timestamp" < prev_ts"""

CLEAN_HIGH_BELOW_LOW_SQL = "WITH " + CLEAN_CTE + f"""
SELECT {_CLEAN_COLS} FROM clean WHERE high < low AND NOT isnan(high) AND NOT isnan(low)"""

CLEAN_NEGATIVE_VALUES_SQL = "WITH " + CLEAN_CTE + f"""
SELECT {_CLEAN_COLS} FROM clean
WHERE coalesce(open < 0 AND NOT isnan(open), false) OR coalesce(high < 0 AND NOT isnan(high), false)
   OR coalesce(low < 0 AND NOT isnan(low), false) OR coalesce(close < 0 AND NOT isnan(close), false)
   OR coalesce(volume < 0 AND NOT isnan(volume), false)"""

CLEAN_FUTURE_BARS_SQL = "WITH " + CLEAN_CTE + f"""
SELECT {_CLEAN_COLS} FROM clean WHERE "timestamp" > TIMESTAMP '2025-01-01 00:00:00'"""

CLEAN_SMALL_SERIES_SQL = "WITH " + CLEAN_CTE + """
SELECT symbol, interval_, count(*) AS n_rows FROM clean
GROUP BY symbol, interval_ HAVING count(*) < 500"""

CLEAN_NULL_VOLUME_SQL = "WITH " + CLEAN_CTE + f"""
SELECT {_CLEAN_COLS} FROM clean WHERE volume IS NULL"""


def _count(model: str, test: str, source: str, where: str) -> str:
    return (f"SELECT '{test}' AS test_name, '{model}' AS model_name, "
            f"CAST(count(*) AS BIGINT) AS failed_rows FROM {source} WHERE {where}")


def _rollup_sql() -> str:
    parts = []
    for c in ("timestamp", "dt", "open", "high", "low", "close", "volume", "symbol", "interval_"):
        parts.append(_count("raw", f"not_null_{c}", "raw", f'"{c}" IS NULL'))
    for c in ("open", "low", "volume"):
        parts.append(_count("raw", f"min_0_{c}", "raw", f"{c} < 0 AND NOT isnan({c})"))
    parts.append(_count("raw", "high_gt_low", "raw",
                        "high <= low AND NOT isnan(high) AND NOT isnan(low)"))
    parts.append(_count("raw", "accepted_symbol", "raw",
                        "symbol NOT IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)"))
    parts.append(_count("raw", "accepted_interval", "raw", f"interval_ NOT IN {_INTERVALS}"))
    parts.append(_count("raw", "accepted_source", "raw", "source <> 'spotfeed'"))
    for c in ("timestamp", "dt", "open", "high", "low", "close", "volume"):
        parts.append(_count("clean", f"not_null_{c}", "clean", f'"{c}" IS NULL'))
    parts.append(_count("clean", "accepted_symbol", "clean",
                        "symbol NOT IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)"))
    parts.append(_count("clean", "accepted_interval", "clean", f"interval_ NOT IN {_INTERVALS}"))
    parts.append("SELECT 'unique_bar', 'clean', CAST(count(*) AS BIGINT) FROM "
                 "(SELECT 1 FROM clean GROUP BY symbol, interval_, \"timestamp\" HAVING count(*) > 1)")
    parts.append("SELECT 'monotonic', 'clean', CAST(0 AS BIGINT)")
    parts.append(_count("clean", "high_ge_low", "clean",
                        "high < low AND NOT isnan(high) AND NOT isnan(low)"))
    parts.append(_count("clean", "no_future", "clean", "\"timestamp\" > TIMESTAMP '2025-01-01 00:00:00'"))
    neg = " OR ".join(f"coalesce({c} < 0 AND NOT isnan({c}), false)"
                      for c in ("open", "high", "low", "close", "volume"))
    parts.append(_count("clean", "non_negative", "clean", neg))
    parts.append("SELECT 'row_count', 'clean', CAST(CASE WHEN count(*) < 500 THEN 1 ELSE 0 END "
                 "AS BIGINT) FROM clean")
    for c in ("timestamp", "dt", "close"):
        parts.append(_count("labels", f"not_null_{c}", "labels_out", f'"{c}" IS NULL'))
    body = "\nUNION ALL\n".join(parts)
    return ("WITH " + LABELS_CTE + ",\nrollup AS (\n" + body + "\n)\n"
            "SELECT DATE '2025-01-01' AS as_of_date, test_name, model_name, failed_rows FROM rollup")


RUN_QUALITY_CHECKS_SQL = _rollup_sql()
