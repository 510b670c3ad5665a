"""Streaming freshness alerts: status changes per source as the log grows.

Log rows may arrive late (older than rows already seen), which can move a
change point. Each micro-batch therefore stores its distinct rows and
recomputes the full change list of only the sources it touched; the alert
table keeps each source's list from the latest batch that touched it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from barsmith.operators.freshness import status_changes
from barsmith.schemas import FRESHNESS_LOG
from barsmith.streaming.engine import BatchLog, file_stream, latest_batch_rows, run_until_drained

ALERTS = StructType([
    StructField("source_name", FRESHNESS_LOG["source_name"].dataType),
    StructField("generated_at", FRESHNESS_LOG["generated_at"].dataType),
    StructField("prev_status", FRESHNESS_LOG["status"].dataType),
    StructField("status", FRESHNESS_LOG["status"].dataType),
    StructField("_marker", BooleanType()),
])


class FreshnessAlertStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.rows = BatchLog(spark, os.path.join(root, "rows"), FRESHNESS_LOG)
        self.alerts = BatchLog(spark, os.path.join(root, "alerts"), ALERTS)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.rows.write(batch.distinct(), batch_id)
        touched = batch.select("source_name").distinct()
        history = self.rows.read(batch_id).drop("batch_id").join(touched, "source_name", "left_semi")
        changes = status_changes(history).withColumn("_marker", F.lit(False))
        # One marker row per touched source, so a source whose alerts all
        # disappear still replaces its earlier list.
        markers = touched.select("source_name", F.lit(None).cast("timestamp").alias("generated_at"),
                                 F.lit(None).cast("string").alias("prev_status"),
                                 F.lit(None).cast("string").alias("status"),
                                 F.lit(True).alias("_marker"))
        self.alerts.write(changes.unionByName(markers), batch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = file_stream(self.spark, source_path, FRESHNESS_LOG, max_files_per_trigger)
        run_until_drained(stream, self.handle, os.path.join(self.root, "checkpoint"),
                          f"alerts_{os.path.basename(self.root)}")
        return self.table()

    def table(self) -> DataFrame:
        rows = latest_batch_rows(self.alerts.read(), ["source_name"])
        return rows.where(~F.col("_marker")).drop("_marker")
