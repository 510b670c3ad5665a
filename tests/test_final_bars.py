"""Final four-hour bars: published once, whatever the batching, and equal to a plain replay of the run dates."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barsmith.operators.bars import raw_bars
from barsmith.schemas import LANDING
from barsmith.sources.tables import read_table
from barsmith.streaming.final_bars import FinalBarsStream
from tests.oracle import spark_rows

VALUES = ("open", "high", "low", "close", "volume")


def _rank(row):
    """Copies of a bar by preference: later loads, then larger values, NULL least and NaN greatest."""
    return (row["run_date"], *[(0, 0) if row[c] is None else (2, 0) if row[c] != row[c] else (1, row[c]) for c in VALUES])


def replay(landing):
    """Every run date in turn, over all rows landed by then."""
    rows = spark_rows(raw_bars(landing))[1]
    hourly = {}
    for row in rows:
        if row["interval_"] == "1h" and row["timestamp"] is not None:
            hourly.setdefault(row["run_date"], []).append(row)
    known, published = {}, {}
    for run in sorted({row["run_date"] for row in rows}):
        for row in hourly.get(run, []):
            start = row["timestamp"].replace(hour=row["timestamp"].hour // 4 * 4, minute=0, second=0, microsecond=0)
            bars = known.setdefault((row["symbol"], start), {})
            bars[row["timestamp"]] = max(bars.get(row["timestamp"], row), row, key=_rank)
        for key, bars in known.items():
            ended = (key[1] + dt.timedelta(hours=4)).replace(tzinfo=None)
            clean = [bars[t] for t in sorted(bars) if None not in [bars[t][c] for c in VALUES[:4]]]
            if key not in published and clean and ended <= dt.datetime.combine(run, dt.time()) - dt.timedelta(days=1):
                volumes = [b["volume"] for b in clean if b["volume"] is not None]
                published[key] = (run, clean[0]["open"], clean[-1]["close"] if len(clean) == 4 else None, sum(volumes) if volumes else None)
    return {(symbol, start.replace(tzinfo=None)): values for (symbol, start), values in published.items()}


def _assert_same(got, expected):
    assert {k: repr(v[:3]) for k, v in got.items()} == {k: repr(v[:3]) for k, v in expected.items()}
    for key, values in expected.items():  # volumes may be added in another order
        assert got[key][3] == pytest.approx(values[3], rel=1e-12, nan_ok=True)


def _published(bars):
    rows = spark_rows(bars)[1]
    found = {(r["symbol"], r["timestamp"]): (r["published_on"], r["open"], r["close"], r["volume"]) for r in rows}
    assert len(found) == len(rows)  # no bar twice
    return found


@pytest.mark.parametrize("folder", ["odd"])
def test_batching_and_restarts_change_nothing(spark, data_root, scratch_dir, folder):
    landing = read_table(spark, os.path.join(data_root, folder), "landing_bars")
    expected = replay(landing)
    assert expected
    dates = sorted(r[0] for r in landing.select("run_date").distinct().collect())
    source, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    cuts = [dates[0], dates[len(dates) // 3], dates[len(dates) // 2], dates[-1]]
    earlier = {}
    for k, cut in enumerate(cuts):
        # Half of the cut's run date comes with the dates before it, the rest with those after it.
        half = F.col("file_row") % 2 == 0
        low = F.lit(True) if k == 0 else (F.col("run_date") > cuts[k - 1]) | ((F.col("run_date") == cuts[k - 1]) & ~half)
        landing.where(low & ((F.col("run_date") < cut) | ((F.col("run_date") == cut) & half))).coalesce(1).write.mode("append").parquet(source)
        if k != 1:  # two files at the third call
            now = _published(FinalBarsStream(spark, root).run(source, max_files_per_trigger=1))
            assert repr(earlier) == repr({k: now.get(k) for k in earlier})  # bars are only added
            earlier = now
    landing.where((F.col("run_date") == cuts[-1]) & (F.col("file_row") % 2 != 0)).coalesce(1).write.mode("append").parquet(source)
    stream = FinalBarsStream(spark, root)
    stream.run(source)
    _assert_same(_published(stream.table(ended=True)), expected)
    whole = FinalBarsStream(spark, os.path.join(scratch_dir, "whole"))
    landing.coalesce(1).write.parquet(os.path.join(scratch_dir, "all"))
    whole.run(os.path.join(scratch_dir, "all"))
    _assert_same(_published(whole.table(ended=True)), expected)
    # A micro-batch that is processed again writes the same bars.
    whole.handle(landing, 0)
    _assert_same(_published(whole.table(ended=True)), expected)


def test_a_bar_waits_for_its_first_price_and_ignores_later_copies(spark, scratch_dir):
    def row(day, hour, run, close):
        ns = int(dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc).timestamp()) * 10**9
        return (ns, 1.0, 2.0, 0.5, close, None, "S", "1h", "feed", dt.date(2024, 3, run), 0)

    landing = spark.createDataFrame([
        row(1, 0, 2, 1.0), row(1, 0, 3, 2.0), row(1, 0, 4, 3.0),      # due on the 3rd, revised after it
        row(1, 4, 2, None), row(1, 4, 6, 5.0),                        # no price until the 6th
        row(5, 0, 6, 1.0),                                            # not due yet
    ], LANDING)
    stream = FinalBarsStream(spark, scratch_dir + "/out")
    stream.handle(landing, 0)
    got = [(r["timestamp"].hour, r["published_on"].day, r["close"], r["volume"]) for r in spark_rows(stream.table(ended=True))[1]]
    assert sorted(got) == [(0, 3, None, None), (4, 6, None, None)]
    empty = FinalBarsStream(spark, scratch_dir + "/empty")
    empty.handle(landing.limit(0), 0)
    assert empty.table(ended=True).count() == 0
