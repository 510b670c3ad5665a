"""Report jobs agree with their reference SQL; approximate ones meet their error bounds."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from barsmith.operators import analytics as an
from barsmith.plans import analytics as jobs
from barsmith.plans import analytics_sql as sql
from barsmith.plans.bars_sql import CLEAN_CTE
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    ("gap_report", sql.GAP_REPORT_SQL, ["symbol", "interval_", "gap_start"]),
    ("coverage_daily", sql.COVERAGE_DAILY_SQL, ["symbol", "interval_", "dt"]),
    ("latest_bar_per_series", sql.LATEST_BAR_PER_SERIES_SQL, ["symbol", "interval_"]),
    ("latest_signals", sql.LATEST_SIGNALS_SQL, ["symbol", "interval_"]),
    ("bollinger_breakouts", sql.BOLLINGER_BREAKOUTS_SQL, ["symbol", "interval_", "timestamp"]),
    ("max_drawdown", sql.MAX_DRAWDOWN_SQL, ["symbol", "interval_"]),
    ("top_movers_daily", sql.TOP_MOVERS_DAILY_SQL, ["dt", "side", "rank"]),
    ("top_turnover_daily", sql.TOP_TURNOVER_DAILY_SQL, ["dt", "rank"]),
    ("label_balance", sql.LABEL_BALANCE_SQL, ["symbol", "interval_", "split"]),
    ("feature_null_profile", sql.FEATURE_NULL_PROFILE_SQL, ["symbol", "interval_", "column_name"]),
    ("series_summary", sql.SERIES_SUMMARY_SQL, ["symbol", "interval_"]),
    ("return_spikes", sql.RETURN_SPIKES_SQL, ["symbol", "interval_", "timestamp"]),
    ("intraday_profile", sql.INTRADAY_PROFILE_SQL, ["symbol", "hour"]),
    ("pairwise_return_correlation", sql.PAIRWISE_RETURN_CORRELATION_SQL, ["symbol_a", "symbol_b"]),
    ("watchlist_coverage", sql.WATCHLIST_COVERAGE_SQL, ["symbol", "interval"]),
    ("resample_consistency", sql.RESAMPLE_CONSISTENCY_SQL, ["symbol", "timestamp", "field"]),
    ("feature_drift", sql.FEATURE_DRIFT_SQL, ["feature"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,reference,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, reference, key):
    data_dir = os.path.join(data_root, folder)
    tol = 1e-7 if name in ("pairwise_return_correlation", "feature_drift") else 1e-9
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, reference, key=key, tol=tol)


def _sorted_values(data_dir, sql_values):
    _, rows = duck_rows(data_dir, sql_values)
    out = {}
    for r in rows:
        out.setdefault((r["symbol"], r["interval_"]), []).append(r["x"])
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(values, q, p):
    n = len(values)
    lo = next(i for i, v in enumerate(values) if v == q) + 1
    hi = max(i for i, v in enumerate(values) if v == q) + 1
    target = p * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n or abs(lo - target) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    values = _sorted_values(data_dir, "WITH " + CLEAN_CTE + """,
        h AS (SELECT symbol, interval_, (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS x
              FROM clean WINDOW w AS (PARTITION BY symbol, interval_ ORDER BY "timestamp"))
        SELECT * FROM h WHERE x IS NOT NULL AND NOT isnan(x)""")
    got = jobs.approx_return_quantiles(spark, data_dir).collect()
    assert len(got) == len(values)
    for r in got:
        vals = values[(r["symbol"], r["interval_"])]
        assert r["n"] == len(vals)
        for name, p in (("q01", .01), ("q05", .05), ("q50", .5), ("q95", .95), ("q99", .99)):
            assert _rank_ok(vals, r[name], p), (r["symbol"], name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_range_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    values = _sorted_values(data_dir, "WITH " + CLEAN_CTE + """
        SELECT symbol, interval_, (high - low) / close AS x FROM clean
        WHERE NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close) AND close <> 0""")
    got = jobs.approx_range_quantiles(spark, data_dir).collect()
    assert len(got) == len(values)
    for r in got:
        vals = values[(r["symbol"], r["interval_"])]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["median"], 0.5) and _rank_ok(vals, r["p95"], 0.95)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_bars_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    path = os.path.join(data_dir, "landing_bars.parquet")
    exact = {(s, i): (n, d) for s, i, n, d in duckdb.sql(
        f"SELECT symbol, \"interval\", count(*), count(DISTINCT \"timestamp\") "
        f"FROM read_parquet('{path}') GROUP BY ALL").fetchall()}
    got = jobs.approx_distinct_bars(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r["symbol"], r["interval"])]
        assert r["rows"] == n
        assert abs(r["distinct_bars"] - d) <= 0.05 * d


def test_direction_classifier_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = {r["split"]: r for r in jobs.train_direction_classifier(spark, data_dir).collect()}
    assert "train" in rows
    for r in rows.values():
        assert 0.0 <= r["accuracy"] <= 1.0
    t = rows["train"]
    assert t["accuracy"] >= max(t["base_rate"], 1 - t["base_rate"]) - 0.01
    assert not math.isnan(t["base_rate"])


def test_last_rows_keeps_the_newest_of_each_series(spark):
    bars = spark.sql("SELECT s AS symbol, '1h' AS interval_, timestamp_seconds(3600 * i) AS timestamp, i "
                     "FROM VALUES ('A', 5), ('B', 2) AS t(s, n) LATERAL VIEW explode(sequence(1, n)) AS i")
    assert sorted((r.symbol, r.i) for r in an.last_rows(bars, 3).collect()) == [
        ("A", 3), ("A", 4), ("A", 5), ("B", 1), ("B", 2)]
