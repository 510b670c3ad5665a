"""Blocked series windows equal plain whole-series windows for any series
lengths, gaps, NULLs and block sizes."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.operators.blocks import previous_values, running_max
from barsmith.operators.indicators import features
from barsmith.operators.marts import features_plus_table, features_table
from barsmith.schemas import CLEAN

UTC = dt.timezone.utc
COLS = ["r1", "sma_24", "sma_96", "rsi_14", "vol_30", "macd_sma", "macd_signal_sma"]


def _frame(spark, series):
    rows = []
    for s, (n, gaps, closes) in enumerate(series):
        t = dt.datetime(2024, 1, 1, tzinfo=UTC)
        for i in range(n):
            t += dt.timedelta(hours=1 + gaps[i % len(gaps)])
            c = closes[i % len(closes)]
            rows.append((t, t.date(), c, c, c, c, float(i % 5), f"S{s}", "1h"))
    return spark.createDataFrame(rows, CLEAN)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


closes = st.lists(st.one_of(st.floats(1, 1000, allow_nan=False), st.just(float("nan")),
                            st.just(0.0)), min_size=1, max_size=7)
one_series = st.tuples(st.integers(1, 160), st.lists(st.integers(0, 30), min_size=1, max_size=4),
                       closes)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(series=st.lists(one_series, min_size=1, max_size=3), block=st.integers(1, 130))
def test_blocked_features_equal_plain_window(spark, series, block):
    bars = _frame(spark, series)
    plain = features(bars, Window.partitionBy("symbol", "interval_").orderBy("timestamp"),
                     keep=("timestamp", "symbol", "interval_"))
    want = {(r["symbol"], r["timestamp"]): r for r in plain.collect()}
    got = {(r["symbol"], r["timestamp"]): r for r in features_table(bars, rows_per_block=block).collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        for c in COLS:
            assert _same(r[c], want[k][c]), (k, c, r[c], want[k][c])
    obv_plain = {(r["symbol"], r["timestamp"]): r["obv"]
                 for r in features_plus_table(bars, rows_per_block=10**6).collect()}
    for r in features_plus_table(bars, rows_per_block=block).collect():
        assert _same(r["obv"], obv_plain[(r["symbol"], r["timestamp"])])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(series=st.lists(one_series, min_size=1, max_size=3))
def test_bucket_carry_helpers_equal_plain_window(spark, series):
    bars = _frame(spark, series).withColumn("interval_", F.lit("1m"))   # many small buckets
    w = Window.partitionBy("symbol", "interval_").orderBy("timestamp")
    plain = bars.select("symbol", "timestamp", F.lag("close").over(w).alias("p"),
                        F.max("close").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"))
    want = {(r["symbol"], r["timestamp"]): (r["p"], r["m"]) for r in plain.collect()}
    prev = previous_values(bars, ["symbol", "interval_"], ["close"]).collect()
    peak = running_max(bars, ["symbol", "interval_"], "close", "peak").collect()
    for r in prev:
        assert _same(r["prev_close"], want[(r["symbol"], r["timestamp"])][0])
    for r in peak:
        assert _same(r["peak"], want[(r["symbol"], r["timestamp"])][1])
