"""Ingestion jobs: plan backfill requests, follow them up, and land responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.backfill import (
    missing_chunks,
    plan_chunks,
    rejected_orders,
    request_outcomes,
    resolve_orders,
    retry_report,
)
from barsmith.operators.bars import raw_table
from barsmith.plans.bars import BAR_SOURCE
from barsmith.schemas import LANDED, RAW
from barsmith.sinks.workspace import new_run_dir, stage
from barsmith.sinks.writers import write_bars, write_partitions
from barsmith.sources.klines import distinct_bars_per_order, land_responses
from barsmith.sources.landing import scan_folders
from barsmith.sources.tables import read_table


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backfill_orders")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kline_responses")


def plan_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request chunks per order and symbol, for every accepted backfill order."""
    return plan_chunks(orders(spark, data_dir))


def rejected_backfill_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill orders that cannot be planned, with the reason."""
    return rejected_orders(orders(spark, data_dir))


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned chunks that still lack a successful response."""
    return missing_chunks(plan_chunks(orders(spark, data_dir)), responses(spark, data_dir))


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retries per exchange request: attempts by error kind and whether it succeeded."""
    return retry_report(responses(spark, data_dir))


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: planned and finished chunks, failed attempts, bars received, status."""
    o = orders(spark, data_dir)
    r = responses(spark, data_dir)
    plan = plan_chunks(o)
    done = (plan.join(request_outcomes(r).where(F.col("n_ok") > 0), on=["order_id", "symbol",
                                                                       "start_ms", "end_ms"])
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("done_chunks")))
    planned = plan.groupBy("order_id").agg(F.count(F.lit(1)).alias("planned_chunks"))
    attempts = r.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.coalesce(F.col("http_status") != 200, F.lit(True))).alias("failed_attempts"))
    bars = distinct_bars_per_order(r)
    status = resolve_orders(o).select("order_id", "reason")
    joined = (status.join(planned, "order_id", "left").join(done, "order_id", "left")
              .join(attempts, "order_id", "left").join(bars, "order_id", "left"))
    rejected = F.col("reason").isNotNull()

    def count(c: str):
        return F.when(rejected, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("long")

    return joined.select(
        "order_id",
        count("planned_chunks").alias("planned_chunks"),
        count("done_chunks").alias("done_chunks"),
        count("failed_attempts").alias("failed_attempts"),
        count("bars").alias("bars"),
        F.when(rejected, F.lit("rejected"))
        .when(count("done_chunks") == count("planned_chunks"), F.lit("complete"))
        .when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit("not_started"))
        .otherwise(F.lit("partial")).alias("status"),
    )


def land_kline_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows decoded from stored exchange responses (first copy of each bar)."""
    return land_responses(responses(spark, data_dir), orders(spark, data_dir), BAR_SOURCE)


def write_landing(landed: DataFrame, path: str) -> None:
    """Write landing files by symbol, interval and run date.

    A rerun replaces only the (symbol, interval, run_date) partitions it has
    rows for; series with no bars write nothing. A partition is one file, and
    more only if it is large.
    """
    load = ["symbol", "interval", "run_date"]
    rows = landed.select(*[f.name for f in LANDED.fields]).hint("rebalance", *[F.col(c) for c in load])
    write_partitions(rows, path, LANDED, load)


def load_landing_folders(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Read a store of bar files, one folder per symbol, interval and date, into the raw table.

    The table at ``path`` is replaced in full, once its schema is checked.
    """
    path = path or new_run_dir(spark, "raw")
    # Clustering reads its input twice, which is slow over very many small files.
    write_bars(stage(spark, raw_table(scan_folders(spark, root)), "folders"), path, RAW, by_day=False)
    return spark.read.schema(RAW).parquet(path)
