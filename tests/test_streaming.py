"""Streaming jobs end with the same tables as their batch counterparts, in any
batching, across a restart from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from barsmith.plans import bars as bar_jobs
from barsmith.plans import history as history_jobs
from barsmith.plans import ingest as ingest_jobs
from barsmith.plans import streams
from barsmith.schemas import SNAPSHOT
from barsmith.sources.tables import read_table
from barsmith.streaming.bars import (
    CleanBarsStream,
    LatestBarStream,
    Resampled4hStream,
    RunningObvStream,
    SnapshotStream,
)


def _rows(df, cols=None):
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple("nan" if isinstance(v, float) and v != v else v for v in r))
    return sorted(out, key=repr)


BATCHES = 6


def _split_by_run_date(spark, data_dir, out_dir, dates=None):
    """Write landing rows as one file per group of run dates, oldest first.

    Dates are grouped into about ``BATCHES`` files, so a stream reading one
    file per trigger sees a handful of micro-batches in run-date order.
    """
    landing = read_table(spark, data_dir, "landing_bars")
    dates = dates or sorted(r[0] for r in landing.select("run_date").distinct().collect())
    step = max(1, len(dates) // BATCHES + 1)
    for i in range(0, len(dates), step):
        group = dates[i:i + step]
        landing.where(F.col("run_date").isin(group)).coalesce(1).write.mode("append").parquet(out_dir)
    return dates


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_clean_bars_many_batches_and_restart(spark, odd_dir, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    landing = read_table(spark, odd_dir, "landing_bars")
    dates = sorted(r[0] for r in landing.select("run_date").distinct().collect())
    half = dates[: len(dates) // 2]
    _split_by_run_date(spark, odd_dir, source, half)
    root = os.path.join(scratch_dir, "clean")
    CleanBarsStream(spark, root).run(source, max_files_per_trigger=2)
    # Restart on the same checkpoint after the remaining loads land.
    _split_by_run_date(spark, odd_dir, source, dates[len(dates) // 2:])
    out = CleanBarsStream(spark, root).run(source, max_files_per_trigger=2)
    assert _rows(out) == _rows(bar_jobs.build_clean_bars(spark, odd_dir))


def test_derived_streams_match_batch(spark, odd_dir, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    _split_by_run_date(spark, odd_dir, source)
    r4 = Resampled4hStream(spark, os.path.join(scratch_dir, "r4")).run(source, max_files_per_trigger=2)
    assert _rows(r4) == _rows(bar_jobs.build_bars_4h(spark, odd_dir))

    obv = RunningObvStream(spark, os.path.join(scratch_dir, "obv")).run(source, max_files_per_trigger=3)
    fp = bar_jobs.build_features_plus(spark, odd_dir)
    last = fp.groupBy("symbol", "interval_").agg(
        F.max_by(F.struct("timestamp", "obv"), "timestamp").alias("l")).select(
        "symbol", "interval_", "l.timestamp", "l.obv")
    got = {(r[0], r[1]): (r[2], r[3]) for r in obv.collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in last.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) <= 1e-6 * max(1, abs(want[k][1]))

    latest = LatestBarStream(spark, os.path.join(scratch_dir, "latest")).run(source, max_files_per_trigger=1)
    from barsmith.plans.analytics import latest_bar_per_series
    assert _rows(latest) == _rows(latest_bar_per_series(spark, odd_dir).drop("age_s"))


def test_history_is_the_same_in_any_batching_and_after_compaction(spark, odd_dir, scratch_dir):
    landing = read_table(spark, odd_dir, "landing_bars")
    source, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    part = F.pmod(F.hash("file_row", "close"), F.lit(4))  # run dates are split over all files
    for k in (2, 0):
        landing.where(part == k).coalesce(1).write.mode("append").parquet(source)
    first = streams.compacted_history(spark, source, root)
    assert _rows(first) == _rows(streams.compacted_history(spark, source, root))  # nothing new, nothing changed
    history, clean = SnapshotStream(spark, f"{root}/history"), CleanBarsStream(spark, f"{root}/clean")
    assert history.compaction.read()[1] == 2

    for k in (3, 1):
        landing.where(part == k).coalesce(1).write.mode("append").parquet(source)
    expected = _rows(history_jobs.snapshot_bars(spark, odd_dir))
    assert _rows(history.run(source, 1)) == expected  # the compacted version and two later batches
    clean.run(source, 1)
    # A version whose write was stopped does not count.
    spark.range(1).write.parquet(f"{root}/history/history/v=000009")
    os.remove(f"{root}/history/history/v=000009/_SUCCESS")
    assert _rows(history.table()) == expected
    for stream in (history, clean):
        stream.compact()
        assert stream.compaction.read()[1] == 4
    assert _rows(history.compaction.read()[0].select(*SNAPSHOT.fieldNames())) == expected == _rows(history.table())
    assert _rows(clean.clean()) == _rows(bar_jobs.build_clean_bars(spark, odd_dir))


def test_land_decode_stream(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    assert _rows(streams.stream_land_decode(spark, data_dir)) == _rows(
        ingest_jobs.land_kline_responses(spark, data_dir))
