"""As-of features, the backtest and the stored prediction model."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from barsmith.operators.asof import newest_known
from barsmith.operators.backtest import macd_backtest
from barsmith.operators.ml import fit_direction_model, score_rows, training_rows
from barsmith.plans import signals
from barsmith.plans.signals_sql import BACKTEST_MACD_SQL, FEATURES_DAILY_SQL, FEATURES_MULTI_INTERVAL_SQL
from barsmith.schemas import FEATURES, LABELS
from tests.oracle import assert_same_rows

UTC = dt.timezone.utc
CASES = [("features_daily", FEATURES_DAILY_SQL, ["symbol", "timestamp"]),
         ("features_multi_interval", FEATURES_MULTI_INTERVAL_SQL, ["symbol", "timestamp"]),
         ("backtest_macd", BACKTEST_MACD_SQL, ["symbol", "interval_"])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,reference,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, reference, key):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(signals, name)(spark, data_dir), data_dir, reference, key=key, tol=1e-7)


def test_newest_known_row_with_missing_days(spark):
    rng = random.Random(2)
    day = dt.date(2024, 1, 1)
    known = [(s, day + dt.timedelta(n)) for s in "ab" for n in range(60) if rng.random() < 0.2]
    asked = [(s, day + dt.timedelta(rng.randrange(-5, 70)), i) for i, s in enumerate("abc" * 40)]
    daily = spark.createDataFrame(known, "symbol string, day date")
    rows = spark.createDataFrame(asked, "symbol string, on date, id int")
    got = {r["id"]: r["day"] for r in newest_known(rows, daily, ["symbol"], F.col("on"), F.date_add("day", 1)).collect()}
    assert got == {i: max((d for k, d in known if k == s and d < on), default=None) for s, on, i in asked}


def test_backtest_equals_a_plain_loop_over_many_buckets(spark):
    """Daily bars fill a bucket in four years, so three series of 20 years cross several."""
    rng = random.Random(3)
    closes = {"up": [100.0 + i % 7 for i in range(7000)], "odd": [rng.choice([0.0, -1.0, 2.0, 3.0, float("nan")]) for _ in range(50)], "one": [5.0]}
    rows, expected = [], {}
    for symbol, values in closes.items():
        macd = [rng.choice([-1.0, 1.0, None]) for _ in values]
        for i, (close, m) in enumerate(zip(values, macd, strict=True)):
            ts = dt.datetime(2001, 1, 1, tzinfo=UTC) + dt.timedelta(i)
            rows.append((ts, ts.date(), symbol, "1d", close, None, None, None, None, None, m, 0.0))
        growth = hold = 1.0
        bars = longs = entries = hits = 0
        before = False
        for close, following, m in zip(values, values[1:], macd, strict=False):
            ret = (following - close) / close if close else math.nan
            if not math.isfinite(ret):
                continue
            is_long = m == 1.0
            bars, longs, entries, hits = bars + 1, longs + is_long, entries + (is_long and not before), hits + (is_long and ret > 0)
            growth, hold, before = growth * (1 + ret if is_long else 1), hold * (1 + ret), is_long
        if bars:
            expected[symbol] = (bars, longs, entries, growth, hold, hits / longs)
    got = {r["symbol"]: tuple(r)[2:] for r in macd_backtest(spark.createDataFrame(rows, FEATURES)).collect()}
    assert got.keys() == expected.keys() == {"up", "odd"}
    for symbol, values in expected.items():
        assert got[symbol] == pytest.approx(values, rel=1e-9)


def test_other_splits_never_move_the_scores(spark, scratch_dir):
    rng = random.Random(4)

    def rows(noise):
        out = []
        for i in range(600):
            ts, split = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=i), "train" if i < 400 else "test"
            x = [rng.gauss(0, 1) for _ in range(8)]
            up = int(x[0] + rng.gauss(0, 1) > 0)
            x = [v + noise * (split == "test") for v in x]
            out.append((ts, ts.date(), "S", "1h", 1.0, 1.0, 1.0, 1.0, 1.0, *x, 1.0, 0.0, up, split))
        return spark.createDataFrame(out, LABELS)

    scores = []
    for noise in (0, 50):
        rng.seed(4)
        table = rows(noise)
        path = os.path.join(scratch_dir, f"model{noise}")
        fit_direction_model(training_rows(table).where("split = 'train'")).save(path)
        scores.append({r["timestamp"]: r["prob_up"] for r in score_rows(table, path).where("split = 'train'").collect()})
    assert scores[0] == pytest.approx(scores[1])
    labels = {r["timestamp"]: r["target_up_1"] for r in table.where("split = 'train'").collect()}
    loss = -sum(math.log(p if labels[t] else 1 - p) for t, p in scores[0].items()) / len(labels)
    share = sum(labels.values()) / len(labels)
    assert loss < -share * math.log(share) - (1 - share) * math.log(1 - share)


def test_predictions_cover_every_bar_with_features(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    table = signals.score_next_direction(spark, data_dir, scratch_dir)
    stats = table.agg(F.count("*").alias("n"), F.count("prob_up").alias("scored"), F.min("prob_up").alias("least"), F.max("prob_up").alias("most")).first()
    assert stats["n"] == stats["scored"] > 30_000 and 0 <= stats["least"] < stats["most"] <= 1
