"""Streaming landing of exchange responses.

Responses stream in request order. Each micro-batch decodes its successful
payloads, keeps the first copy of each bar per order, symbol and interval,
and appends only bars not landed by an earlier batch: a later copy of a bar
never replaces the landed one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barsmith.functions.columns import utc_date
from barsmith.schemas import KLINE_RESPONSES, LANDED
from barsmith.sources.klines import FIELDS, bars_in_range, decode_payloads, first_seen
from barsmith.streaming.engine import BatchLog, file_stream, run_until_drained

LANDED_KEY = ["order_id", "symbol", "interval", "timestamp"]
FIRST_REQUEST = StructType([StructField("order_id", LANDED["order_id"].dataType),
                            StructField("first_at", KLINE_RESPONSES["requested_at"].dataType)])


class LandResponsesStream:
    def __init__(self, spark: SparkSession, root: str, orders: DataFrame, source: str = "spotfeed"):
        self.spark = spark
        self.root = root
        self.orders = orders.select("order_id", F.col("placed_at").alias("_placed_at"))
        self.source = source
        self.landed = BatchLog(spark, os.path.join(root, "landed"), LANDED)
        self.first_requests = BatchLog(spark, os.path.join(root, "first_requests"), FIRST_REQUEST)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.first_requests.write(
            batch.groupBy("order_id").agg(F.min("requested_at").alias("first_at")), batch_id)
        carry = ("response_id", "order_id", "symbol", "interval", "start_ms", "end_ms", "requested_at")
        bars = first_seen(bars_in_range(decode_payloads(batch, carry)), ("order_id", "symbol", "interval"))
        first_at = (self.first_requests.read(batch_id).groupBy("order_id")
                    .agg(F.min("first_at").alias("_first_at")))
        rows = (bars.join(first_at, on="order_id", how="left").join(self.orders, on="order_id", how="left")
                .select("order_id", (F.col("open_ms") * F.lit(1_000_000)).alias("timestamp"), *FIELDS,
                        "symbol", "interval", F.lit(self.source).alias("source"),
                        utc_date(F.coalesce("_placed_at", "_first_at")).alias("run_date")))
        earlier = self.landed.read(batch_id - 1).select(*LANDED_KEY)
        self.landed.write(rows.join(earlier, on=LANDED_KEY, how="left_anti"), batch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = file_stream(self.spark, source_path, KLINE_RESPONSES, max_files_per_trigger)
        run_until_drained(stream, self.handle, os.path.join(self.root, "checkpoint"),
                          f"land_{os.path.basename(self.root)}")
        return self.table()

    def table(self) -> DataFrame:
        return self.landed.read().drop("batch_id")
