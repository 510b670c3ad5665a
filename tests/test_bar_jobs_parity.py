"""Bar jobs agree with their reference SQL on generated and deliberately odd tables."""

from __future__ import annotations

import os

import pytest

from barsmith.plans import bars as jobs
from barsmith.plans import bars_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    ("build_raw_bars", sql.BUILD_RAW_BARS_SQL, None),
    ("build_clean_bars", sql.BUILD_CLEAN_BARS_SQL, ["symbol", "interval_", "timestamp"]),
    ("build_bars_4h", sql.BUILD_BARS_4H_SQL, ["symbol", "timestamp"]),
    ("resample_daily_bars", sql.RESAMPLE_DAILY_BARS_SQL, ["symbol", "timestamp"]),
    ("resample_hourly_bars", sql.RESAMPLE_HOURLY_BARS_SQL, ["symbol", "timestamp"]),
    ("build_features", sql.BUILD_FEATURES_SQL, ["symbol", "interval_", "timestamp"]),
    ("build_features_plus", sql.BUILD_FEATURES_PLUS_SQL, ["symbol", "interval_", "timestamp"]),
    ("build_labels", sql.BUILD_LABELS_SQL, ["symbol", "interval_", "timestamp"]),
    ("features_on_4h", sql.FEATURES_ON_4H_SQL, ["symbol", "interval_", "timestamp"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,reference,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, reference, key):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, reference, key=key)


def test_small_blocks_match_reference(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    key = ["symbol", "interval_", "timestamp"]
    assert_same_rows(jobs.build_features(spark, data_dir, rows_per_block=50), data_dir,
                     sql.BUILD_FEATURES_SQL, key=key)
    assert_same_rows(jobs.build_labels(spark, data_dir, rows_per_block=40), data_dir,
                     sql.BUILD_LABELS_SQL, key=key, tol=1e-7)
