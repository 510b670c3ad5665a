"""Streamed indicators equal those of the whole table, whatever the batching."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from barsmith.operators.bars import clean_bars, raw_bars
from barsmith.operators.marts import all_features_table, features_plus_table, features_table
from barsmith.schemas import ALL_FEATURES, LANDING
from barsmith.sources.tables import read_table
from barsmith.streaming.features import FeaturesStream
from tests.oracle import spark_rows

KEY = ("symbol", "interval_", "timestamp")


def _by_bar(df):
    rows = spark_rows(df)[1]
    found = {tuple(r[k] for k in KEY): r for r in rows}
    assert len(found) == len(rows)
    return found


def assert_features_of(got, landing):
    clean = clean_bars(raw_bars(landing))
    plain = features_table(clean).drop("dt", "close").join(features_plus_table(clean), on=list(KEY))
    expected, found = _by_bar(plain), _by_bar(got)
    assert found.keys() == expected.keys() and expected
    scale = {}
    for (symbol, interval, _), row in expected.items():
        sizes = [abs(v) for v in row.values() if isinstance(v, float) and v == v]
        scale[symbol, interval] = max([scale.get((symbol, interval), 0.0), *sizes])
    for key, row in expected.items():
        for column in ALL_FEATURES.fieldNames():
            limit = 1e-9 * (scale[key[:2]] if column == "obv" else max(1.0, abs(row["high"] or 0.0)))
            assert found[key][column] == (pytest.approx(row[column], rel=1e-7, abs=limit, nan_ok=True)
                                          if isinstance(row[column], float) else row[column]), (key, column)


def test_loads_split_over_batches_with_a_restart(spark, data_root, scratch_dir):
    landing = read_table(spark, os.path.join(data_root, "odd"), "landing_bars")
    source, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    part = F.pmod(F.hash("file_row", "close"), F.lit(3))  # run dates are split over all files
    for k in (2, 0, 1):
        landing.where(part == k).coalesce(1).write.mode("append").parquet(source)
        if k != 0:
            got = FeaturesStream(spark, root).run(source, max_files_per_trigger=1)
    assert_features_of(got, landing)


def test_late_bars_reach_over_bucket_borders(spark, scratch_dir):
    """Made-up daily and hourly bars: revised, added and removed ones, close to the border of two buckets."""
    width, border = 3600, 1440 * 300

    def bar(n, run, close):
        return ((border + n) * width * 10**9, close, close, close, close, 1.0 + n % 7, "S", "1h", "feed", dt.date(2024, 1, run), 0)

    # Only 60 bars lie in the middle bucket, so frames reach over it.
    places = [*range(-200, 0), *range(0, 60), *range(1440, 1700)]
    first = [bar(n, 1, 100.0 + (n * n) % 17) for n in places if n != -30]
    late = [bar(-30, 2, 150.0), bar(-1, 2, 90.0), bar(40, 2, None)]
    gone = [bar(n, 3, None) for n in range(0, 60)]  # the middle bucket loses all its bars
    stream, landed = FeaturesStream(spark, scratch_dir), []
    for batch_id, rows in enumerate((first, late, gone)):
        landed += rows
        stream.handle(spark.createDataFrame(rows, LANDING), batch_id)
        assert_features_of(stream.table(), spark.createDataFrame(landed, LANDING))
    stream.handle(spark.createDataFrame(gone, LANDING), 2)  # the last batch once more
    assert_features_of(stream.table(), spark.createDataFrame(landed, LANDING))


def test_all_indicators_come_from_one_shuffle_of_the_blocks(spark, sf0001):
    clean = clean_bars(raw_bars(read_table(spark, sf0001, "landing_bars")))
    both = all_features_table(clean)
    assert both.columns == ALL_FEATURES.fieldNames()
    plan = both._jdf.queryExecution().executedPlan().toString()
    # Running totals would need the blocks' sums, and so a second shuffle of them.
    assert len(re.findall(r"hashpartitioning\([^)]*_block#", plan)) == 1, plan
