"""Indicator values on hand-checked series, including start-up, ties, zero
volume, a price gap and a missing hour."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators.marts import features_plus_table, features_table, labels_table
from barsmith.schemas import CLEAN

UTC = dt.timezone.utc


def six_bars(spark, symbol="GOLDUSDT"):
    hours = [0, 1, 2, 3, 4, 6]
    o = [100, 101, 104, 102, 108, 109]
    h = [102, 105, 104, 103, 110, 109]
    lo = [99, 100, 101, 101, 107, 103]
    c = [101, 104, 102, 102, 109, 105]
    v = [10, 20, 30, 0, 40, 50]
    rows = []
    for i, hr in enumerate(hours):
        ts = dt.datetime(2024, 1, 1, hr, tzinfo=UTC)
        rows.append((ts, ts.date(), float(o[i]), float(h[i]), float(lo[i]), float(c[i]),
                     float(v[i]), symbol, "1h"))
    return spark.createDataFrame(rows, CLEAN)


def by_ts(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("timestamp").collect()]


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6


def check(actual, expected):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert approx(a, e), (actual, expected)


@pytest.mark.parametrize("rows_per_block", [1_000_000, 2])
def test_six_bar_features(spark, rows_per_block):
    f = features_table(six_bars(spark), rows_per_block=rows_per_block)
    got = by_ts(f, ["r1", "sma_24", "sma_96", "rsi_14", "vol_30", "macd_sma", "macd_signal_sma"])
    cols = list(zip(*got))
    check(cols[0], [None, 0.029703, -0.019231, 0, 0.068627, -0.036697])
    check(cols[1], [101, 102.5, 102.333333, 102.25, 103.6, 103.833333])
    check(cols[2], [101, 102.5, 102.333333, 102.25, 103.6, 103.833333])
    check(cols[3], [None, None, 60, 60, 83.333333, 62.5])
    check(cols[4], [None, None, 0.034601, 0.024653, 0.038287, 0.04168])
    check(cols[5], [0] * 6)
    check(cols[6], [0] * 6)


@pytest.mark.parametrize("rows_per_block", [1_000_000, 2])
def test_six_bar_features_plus_and_labels(spark, rows_per_block):
    lab = labels_table(six_bars(spark), as_of="2024-02-01T00:00:00Z", train_days=20,
                       valid_days=10, rows_per_block=rows_per_block)
    got = list(zip(*by_ts(lab, ["bb_mid_20", "bb_std_20", "atr_14", "vwap_30", "obv",
                                "target_ret_1", "target_up_1", "split"])))
    check(got[0], [101, 102.5, 102.333333, 102.25, 103.6, 103.833333])
    check(got[1], [None, 2.12132, 1.527525, 1.258306, 3.209361, 2.926887])
    check(got[2], [None, 5, 4, 3.333333, 4.5, 4.8])
    check(got[3], [101, 103, 102.5, 102.5, 105.1, 105.066667])
    check(got[4], [0, 20, -10, -10, 30, -20])
    check(got[5], [0.029703, -0.019231, 0, 0.068627, -0.036697, None])
    assert list(got[6]) == [1, 0, 0, 1, 0, 0]
    assert set(got[7]) == {"train"}
    fp = features_plus_table(six_bars(spark), rows_per_block=rows_per_block)
    assert fp.count() == 6


def long_series(spark, n=120, symbol="LONGUSDT"):
    rows = []
    for i in range(n):
        close = 100 + (7 * i) % 23 + i / 4
        ts = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=i)
        rows.append((ts, ts.date(), close - 1, close + 2, close - 3, close, float(10 + i % 7),
                     symbol, "1h"))
    return spark.createDataFrame(rows, CLEAN)


@pytest.mark.parametrize("rows_per_block", [1_000_000, 100, 7])
def test_full_frames(spark, rows_per_block):
    bars = long_series(spark)
    f = {r["timestamp"].hour + 24 * (r["timestamp"].day - 1): r
         for r in features_table(bars, rows_per_block=rows_per_block).collect()}
    fp = {r["timestamp"].hour + 24 * (r["timestamp"].day - 1): r
          for r in features_plus_table(bars, rows_per_block=rows_per_block).collect()}
    exp13 = dict(r1=0.061441, sma_24=112.625, sma_96=112.625, rsi_14=60.542797, vol_30=0.086613,
                 macd_sma=1.5, macd_signal_sma=0.274573)
    exp119 = dict(r1=-0.104651, sma_24=137.625, sma_96=128.90625, rsi_14=45.3125,
                  vol_30=0.076128, macd_sma=1.064103, macd_signal_sma=1.981481)
    for k, v in exp13.items():
        assert approx(f[13][k], v), (k, f[13][k], v)
    for k, v in exp119.items():
        assert approx(f[119][k], v), (k, f[119][k], v)
    exp_plus = {13: dict(bb_mid_20=112.625, bb_std_20=7.659678, atr_14=11.442308,
                         vwap_30=113.339286, obv=98),
                119: dict(bb_mid_20=138.325, bb_std_20=6.883476, atr_14=12.642857,
                          vwap_30=137.128205, obv=619)}
    for i, exp in exp_plus.items():
        for k, v in exp.items():
            assert approx(fp[i][k], v), (i, k, fp[i][k], v)


def test_second_series_does_not_change_first(spark):
    one = features_table(six_bars(spark)).where(F.col("symbol") == "GOLDUSDT")
    both = features_table(six_bars(spark).unionByName(long_series(spark))).where(
        F.col("symbol") == "GOLDUSDT")
    assert sorted(one.collect()) == sorted(both.collect())
