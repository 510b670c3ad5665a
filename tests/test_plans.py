"""Physical-plan properties that keep the jobs scalable, and order/append invariants."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from barsmith.operators.bars import clean_bars, raw_bars
from barsmith.operators.marts import features_table
from barsmith.plans import bars, history


def _plan(df) -> str:
    """The final adaptive plan after running the query (without the initial plan)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_series_windows_are_blocked(spark, sf0001):
    plan = _plan(bars.build_features(spark, sf0001))
    windows = [line for line in plan.splitlines() if "Window [" in line and "avg(" in line]
    assert windows
    assert all("_block" in line for line in windows)


def test_landing_is_shuffled_once_for_features(spark, sf0001):
    plan = _plan(bars.build_features(spark, sf0001))
    shuffles = [line for line in plan.splitlines()
                if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 1, shuffles
    assert "ReusedExchange" in plan


def test_features_ignore_input_order_and_partitioning(spark, sf001):
    landing = bars.landing(spark, sf001)
    shuffled = landing.orderBy(F.rand(7)).repartition(13)
    a = features_table(clean_bars(raw_bars(landing)), rows_per_block=64)
    b = features_table(clean_bars(raw_bars(shuffled)), rows_per_block=1_000_000)
    key = ["symbol", "interval_", "timestamp"]
    diff = (a.alias("a").join(b.alias("b"), key, "full_outer")
            .where("a.close IS NULL OR b.close IS NULL OR NOT (a.sma_96 <=> b.sma_96 "
                   "OR abs(a.sma_96 - b.sma_96) <= 1e-9) OR NOT (a.vol_30 <=> b.vol_30 "
                   "OR abs(a.vol_30 - b.vol_30) <= 1e-9)"))
    assert diff.count() == 0


def test_appending_bars_never_changes_earlier_features(spark, sf001):
    clean = clean_bars(raw_bars(bars.landing(spark, sf001)))
    cut = clean.select(F.expr("percentile_approx(unix_micros(timestamp), 0.5)")).first()[0]
    early = clean.where(F.unix_micros("timestamp") <= cut)
    before = features_table(early)
    after = features_table(clean).where(F.unix_micros("timestamp") <= cut)
    key = ["symbol", "interval_", "timestamp"]
    cols = ["r1", "sma_24", "sma_96", "rsi_14", "vol_30", "macd_sma", "macd_signal_sma"]
    joined = before.alias("x").join(after.alias("y"), key, "full_outer")
    bad = joined.where(" OR ".join(
        f"NOT (x.{c} <=> y.{c} OR abs(x.{c} - y.{c}) <= 1e-9)" for c in cols) + " OR x.close IS NULL OR y.close IS NULL")
    assert bad.count() == 0


def test_cleaning_is_idempotent(spark, sf001):
    once = clean_bars(raw_bars(bars.landing(spark, sf001)))
    again = clean_bars(once.withColumn("source", F.lit("spotfeed")).withColumn(
        "run_date", F.to_date(F.lit("2025-01-01"))))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


