"""Withdrawn loads, whole backfill orders, and stores of bar folders."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barsmith.operators import bars
from barsmith.operators.bars import clean_bars
from barsmith.operators.withdrawals import apply_changes, with_backfill, withdrawal
from barsmith.plans import ingest, repairs
from barsmith.plans.bars import raw
from barsmith.plans.repairs_sql import LOAD_BACKFILL_SQL, THIN_LANDING_SQL, WITHDRAW_LOADS_SQL
from barsmith.schemas import CLEAN, RAW, REFUSED
from tests.oracle import assert_same_rows, duck_rows, spark_rows

KEY = ["symbol", "interval_", "timestamp"]


def as_rows(df):
    return sorted(repr(tuple(r.values())) for r in spark_rows(df)[1])  # as text, in which NaN equals NaN


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawal_matches_reference_sql(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    path = os.path.join(scratch_dir, "clean")
    changes = repairs.withdraw_loads(spark, data_dir, path=path)
    assert_same_rows(changes, data_dir, WITHDRAW_LOADS_SQL, key=KEY)
    # Applying the changes to the old table gives the published one.
    applied = apply_changes(clean_bars(raw(spark, data_dir)), changes)
    assert as_rows(applied) == as_rows(spark.read.schema(CLEAN).parquet(path))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_thinned_files_keep_what_bars_and_history_need(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    thin = repairs.thin_landing(spark, data_dir, path=f"{scratch_dir}/landing_bars.parquet")  # compares bars and history itself
    columns, expected = duck_rows(data_dir, THIN_LANDING_SQL)
    assert as_rows(thin.select(*columns)) == sorted(repr(tuple(r.values())) for r in expected)
    assert thin.count() < raw(spark, data_dir).count()
    assert as_rows(repairs.thin_landing(spark, scratch_dir)) == as_rows(thin)  # thinning twice changes nothing


def test_thinning_stops_if_bars_would_differ(spark, data_root, monkeypatch):
    monkeypatch.setattr(repairs, "thinned", lambda rows, keep_from: rows.where(F.col("run_date") >= keep_from))
    with pytest.raises(RuntimeError, match="clean bars would differ"):
        repairs.thin_landing(spark, os.path.join(data_root, "odd"))


def test_bars_are_removed_restored_or_reverted(spark):
    def bar(hour, run, close, volume=1.0):
        ts = dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)
        return (ts, ts.date(), 1.0, 2.0, 0.5, close, volume, "S", "1h", "feed", dt.date(2024, 2, run))

    bad = F.col("run_date") == dt.date(2024, 2, 2)
    rows = spark.createDataFrame([
        bar(0, 2, 1.0),                                        # only the bad load has it
        bar(1, 1, 1.0), bar(1, 2, None),                       # the bad load lacked its price
        bar(2, 1, 1.0), bar(2, 2, 9.0),                        # the bad load changed it
        bar(3, 1, 1.0), bar(3, 2, 1.0), bar(3, 2, 1.0),        # the same
        bar(4, 2, 5.0), bar(4, 3, 1.0),                        # a later load wins anyway
        bar(5, 1, float("nan"), None), bar(5, 2, float("nan"), None),
        bar(6, 1, None), bar(6, 2, 1.0),                       # nothing good is left
    ], RAW)
    got = {r["timestamp"].hour: (r["change"], r["close"]) for r in spark_rows(withdrawal(rows, bad))[1]}
    assert got == {0: ("removed", None), 1: ("restored", 1.0), 2: ("reverted", 1.0), 6: ("removed", None)}
    assert withdrawal(rows, F.col("run_date") == dt.date(2023, 1, 1)).count() == 0


def test_tasks_do_not_grow_with_the_loads(spark, sf001, monkeypatch):
    monkeypatch.setattr(bars, "ROWS_PER_TASK", 2_000)
    rows = raw(spark, sf001)
    least = rows.count() // 4_000
    assert least > int(spark.conf.get("spark.sql.shuffle.partitions"))
    every_bar = withdrawal(rows, F.lit(True)), with_backfill(rows, rows.limit(0))
    for table in every_bar:
        assert table.select(F.spark_partition_id()).distinct().count() >= least


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_lands_whole_symbols(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    loaded = repairs.load_backfill(spark, data_dir, scratch_dir)
    assert_same_rows(loaded, data_dir, LOAD_BACKFILL_SQL, key=KEY)
    refused = spark.read.schema(REFUSED).parquet(f"{scratch_dir}/refused")
    landed = spark.read.parquet(f"{scratch_dir}/landed")
    assert refused.count() > 0 and landed.count() > 0
    assert landed.join(refused, on=["order_id", "symbol"], how="left_semi").count() == 0


def test_folders_of_bar_files(spark, scratch_dir):
    def put(folder, name, stamps, symbol):
        os.makedirs(f"{scratch_dir}/{folder}", exist_ok=True)
        n = len(stamps)
        pq.write_table(pa.table({"timestamp": pa.array(stamps, pa.int64()), **{c: pa.array([1.0] * n) for c in ("open", "high", "low", "close", "volume")},
                                 "symbol": [symbol] * n, "interval": ["1d"] * n, "source": ["feed"] * n}), f"{scratch_dir}/{folder}/{name}")

    day = 86_400 * 10**9
    put("any/prefix/AAAUSDT/1d/2024-03-01", "data.parquet", [day, day, None], "AAAUSDT")
    put("any/prefix/other/1d/2024-03-02", "data.parquet", [2 * day + 999], " aaausdt")  # the folder is spelt otherwise
    put("any/prefix/other/1d/2024-03-02", "copy.parquet", [5 * day], "ignored")
    path = f"{scratch_dir}/raw"
    got = spark_rows(ingest.load_landing_folders(spark, f"{scratch_dir}/any", path))[1]
    assert sorted((r["symbol"], r["timestamp"] and r["timestamp"].day, r["interval_"], r["run_date"].day) for r in got if r["timestamp"]) == [
        (" aaausdt", 3, "1d", 2), ("AAAUSDT", 2, "1d", 1), ("AAAUSDT", 2, "1d", 1)]
    assert len(got) == 4
    # Reading a deeper prefix replaces the table.
    assert ingest.load_landing_folders(spark, f"{scratch_dir}/any/prefix/AAAUSDT", path).count() == 3
