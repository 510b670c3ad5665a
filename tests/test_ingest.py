"""Backfill planning, follow-up reports and landing of exchange responses."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barsmith.operators.backfill import plan_chunks, rejected_orders
from barsmith.plans import ingest as jobs
from barsmith.plans import ingest_sql as sql
from barsmith.schemas import BACKFILL_ORDERS, KLINE_RESPONSES
from barsmith.sources.klines import decode_payloads
from tests.oracle import assert_same_rows

UTC = dt.timezone.utc

CASES = [
    ("plan_backfill_requests", sql.PLAN_BACKFILL_REQUESTS_SQL, ["order_id", "symbol", "chunk_no"]),
    ("resume_backfill", sql.RESUME_BACKFILL_SQL, ["order_id", "symbol", "chunk_no"]),
    ("fetch_retry_report", sql.FETCH_RETRY_REPORT_SQL,
     ["order_id", "symbol", "interval", "start_ms", "end_ms"]),
    ("land_kline_responses", sql.LAND_KLINE_RESPONSES_SQL,
     ["order_id", "symbol", "interval", "timestamp"]),
    ("backfill_progress", sql.BACKFILL_PROGRESS_SQL, ["order_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,reference,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, reference, key):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, reference, key=key)


def _orders(spark, rows):
    return spark.createDataFrame(rows, BACKFILL_ORDERS)


def test_plan_two_chunks_meeting_at_boundary(spark):
    placed = dt.datetime(2024, 2, 1, tzinfo=UTC)
    o = _orders(spark, [(1, ["AAAUSDT"], "1h", "2024-01-01", "2024-01-31T00:00:00Z", None, placed, None)])
    chunks = plan_chunks(o).orderBy("chunk_no").collect()
    assert len(chunks) == 2
    boundary = int(dt.datetime(2024, 1, 25, tzinfo=UTC).timestamp() * 1000)
    assert chunks[0]["end_ms"] == boundary == chunks[1]["start_ms"]


def test_plan_rejects_bad_orders(spark):
    placed = dt.datetime(2024, 2, 1, tzinfo=UTC)
    o = _orders(spark, [
        (1, ["A"], "1h", "2024-01-02", "2024-01-02", None, placed, None),   # start = end
        (2, ["A"], "2h", None, None, None, placed, None),                   # unknown interval
        (3, [], "1h", None, None, None, placed, None),                      # no symbols
        (4, ["A", "A"], None, None, None, 2, placed, None),                 # accepted, 1h default
    ])
    reasons = dict(rejected_orders(o).collect())
    assert set(reasons) == {1, 2, 3}
    planned = plan_chunks(o).collect()
    assert {r["order_id"] for r in planned} == {4}
    assert len(planned) == 1 and planned[0]["interval"] == "1h"


def _responses(spark, payloads):
    rows = [(i, 1, "A", "1h", 0, 10**13, 1, dt.datetime(2024, 1, 1, tzinfo=UTC), 200, p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, KLINE_RESPONSES)


def test_decode_one_bar_and_empty(spark):
    r = _responses(spark, ['[[1704067200000,"1.5","2","1","1.7","9",1704070799999]]', "[]"])
    out = decode_payloads(r, ("response_id",)).collect()
    assert len(out) == 1
    assert out[0]["open_ms"] == 1704067200000 and out[0]["close"] == 1.7


def test_decode_fails_on_bad_number(spark):
    r = _responses(spark, ['[[1704067200000,"1.5","x","1","1.7","9"]]'])
    with pytest.raises(Exception):
        decode_payloads(r, ("response_id",)).collect()


def test_land_and_rerun_replaces_only_its_partitions(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    landed = jobs.land_kline_responses(spark, data_dir)
    path = os.path.join(scratch_dir, "landing")
    jobs.write_landing(landed, path)
    n = spark.read.parquet(path).count()
    assert n == landed.count() > 0
    first_run = landed.select(F.min("run_date")).first()[0]
    jobs.write_landing(landed.where(F.col("run_date") == first_run), path)
    assert spark.read.parquet(path).count() == n


def test_scan_landing_reads_back_landed_files(spark, data_root, scratch_dir):
    from barsmith.sources.landing import scan_landing
    data_dir = os.path.join(data_root, "sf0.01")
    landed = jobs.land_kline_responses(spark, data_dir)
    path = os.path.join(scratch_dir, "landing")
    jobs.write_landing(landed, path)
    scanned = scan_landing(spark, path)
    assert scanned.columns == ["timestamp", "open", "high", "low", "close", "volume", "symbol",
                               "interval", "source", "run_date", "file_row"]
    cols = ["timestamp", "close", "symbol", "interval", "run_date"]
    assert scanned.select(cols).exceptAll(landed.select(cols)).count() == 0
    assert landed.select(cols).exceptAll(scanned.select(cols)).count() == 0
    assert dict(scanned.groupBy("interval").count().collect()).keys() <= {"1m", "5m", "15m", "30m",
                                                                          "1h", "4h", "1d"}


def test_each_landed_partition_is_one_file(spark, scratch_dir):
    """Made-up bars of three loads, spread over many tasks."""
    load = F.pmod("id", F.lit(3)).cast("int")
    landed = spark.range(0, 600, 1, 8).select(
        F.lit(1).cast("long").alias("order_id"), F.col("id").alias("timestamp"), *[F.lit(1.0).alias(c) for c in ("open", "high", "low", "close", "volume")],
        F.concat(F.lit("S"), load).alias("symbol"), F.lit("1h").alias("interval"), F.lit("feed").alias("source"),
        F.date_add(F.lit("2024-01-01").cast("date"), load).alias("run_date"))
    jobs.write_landing(landed, scratch_dir)
    files = spark.read.parquet(scratch_dir).groupBy(F.col("_metadata.file_path")).count().collect()
    assert [f["count"] for f in files] == [200] * 3
