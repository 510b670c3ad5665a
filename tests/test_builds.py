"""The nightly build, the incremental feature refresh and live fetching."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from barsmith.operators.backfill import plan_chunks
from barsmith.plans import bars as bar_jobs
from barsmith.plans import incremental
from barsmith.plans.bars_sql import REFRESH_FEATURES_INCREMENTAL_SQL
from barsmith.schemas import BACKFILL_ORDERS, FEATURES
from barsmith.sinks.writers import current_version, write_version
from barsmith.sources.exchange import backoff_delay, fetch_klines
from tests.oracle import assert_same_rows


def test_refresh_equals_full_rebuild(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(incremental.refresh_features_incremental(spark, data_dir), data_dir,
                     REFRESH_FEATURES_INCREMENTAL_SQL, key=["symbol", "interval_", "timestamp"])


def test_refresh_overwrites_only_recent_days(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    path = os.path.join(scratch_dir, "features")
    full = bar_jobs.build_features(spark, data_dir)
    full.write.partitionBy("dt").parquet(path)
    before = spark.read.schema(FEATURES).parquet(path).where(F.col("dt") < "2024-12-01").count()
    incremental.refresh_features_table(spark, data_dir, path)
    incremental.refresh_features_table(spark, data_dir, path)      # a rerun gives the same table
    table = spark.read.schema(FEATURES).parquet(path)
    assert table.count() == full.count()
    assert table.where(F.col("dt") < "2024-12-01").count() == before


def test_fetch_retries_with_backoff(spark):
    import datetime as dt
    placed = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame(
        [(1, ["OKUSDT", "BADUSDT"], "1h", "2024-01-01", "2024-01-02", None, placed, None)],
        BACKFILL_ORDERS)
    plan = plan_chunks(orders)

    # A made-up exchange: OKUSDT succeeds on the 6th attempt, BADUSDT never does.
    def fake(request, attempt):
        if request["symbol"] == "OKUSDT" and attempt == 6:
            return 200, "[]"
        return (429 if attempt % 2 else 502), '{"code": -1}'

    rows = fetch_klines(plan, fake, concurrency=2, sleep=lambda s: None, keep_failed=True).collect()
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r["symbol"], []).append(r["http_status"])
    assert len(by_symbol["OKUSDT"]) == 6 and by_symbol["OKUSDT"][-1] == 200
    assert len(by_symbol["BADUSDT"]) == 6 and 200 not in by_symbol["BADUSDT"]
    assert backoff_delay(1, 502) == 1.0 and backoff_delay(10, 502) == 20.0
    assert backoff_delay(1, 429) == 3.0


def test_fetch_retries_lost_connections_and_fails_without_answer(spark, scratch_dir):
    plan = spark.createDataFrame([(1, "AUSDT", "1h", 0, 0, 1)],
                                 "order_id long, symbol string, interval string, chunk_no int, start_ms long, end_ms long")

    # A made-up exchange whose connection drops twice.
    def flaky(request, attempt):
        if attempt < 3:
            raise ConnectionError
        return 200, "[]"

    assert fetch_klines(plan, flaky, sleep=lambda s: None).count() == 3
    with pytest.raises(Exception, match="no answer after 6 attempts"):
        fetch_klines(plan, lambda r, a: (502, ""), sleep=lambda s: None).collect()


def test_current_version_is_the_newest_complete_one(spark, scratch_dir):
    root = os.path.join(scratch_dir, "history")
    assert current_version(spark, root) is None
    for version in (1, 2):
        write_version(spark, spark.range(version), root, version)
    os.makedirs(os.path.join(root, "v=000003"))  # as a stopped write leaves it
    version, path = current_version(spark, root)
    assert version == 2 and spark.read.parquet(path).count() == 2
