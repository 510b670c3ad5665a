"""Writing of published tables."""

from __future__ import annotations

import datetime as dt

import pytest
from barsmith.sinks.writers import write_bars


@pytest.mark.parametrize("by_day", [True, False])
def test_bars_are_worked_out_once_when_written(spark, scratch_dir, by_day):
    seen = spark.sparkContext.accumulator(0)
    rows = [(f"S{i % 7}", "1h", dt.date(2024, 1, 1 + i % 5), i) for i in range(700)]  # made up for the test

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    bars = spark.createDataFrame(rows, "symbol STRING, interval_ STRING, dt DATE, timestamp BIGINT")
    write_bars(bars.mapInArrow(count, bars.schema), f"{scratch_dir}/bars", by_day=by_day)
    assert seen.value == 700
    assert sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/bars").select(*bars.columns).collect())) == sorted(rows)
