"""Type-2 history, point-in-time view, revisions and delivery summaries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barsmith.operators import bars
from barsmith.plans import history as jobs
from barsmith.plans import history_sql as sql
from barsmith.schemas import RAW
from barsmith.sinks.workspace import stage
from tests.oracle import assert_same_rows

UTC = dt.timezone.utc

CASES = [
    ("snapshot_bars", sql.SNAPSHOT_BARS_SQL, ["symbol", "interval_", "timestamp", "valid_from"]),
    ("bars_as_of", sql.BARS_AS_OF_SQL, ["symbol", "interval_", "timestamp"]),
    ("revision_report", sql.REVISION_REPORT_SQL, ["symbol", "interval_", "timestamp"]),
    ("delivery_summary", sql.DELIVERY_SUMMARY_SQL, ["run_date", "symbol", "interval_", "source"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,reference,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, reference, key):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, reference, key=key)


def _bar(spark, rows):
    out = []
    for run, hour, close in rows:
        ts = dt.datetime(2024, 1, 1, hour, tzinfo=UTC)
        out.append((ts, ts.date(), 1.0, 2.0, 0.5, close, 10.0, "S", "1h", "spotfeed", run))
    return spark.createDataFrame(out, RAW)
