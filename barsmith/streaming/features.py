"""All indicators of every bar, kept up to date while loads stream in.

A changed, added or removed bar changes the indicators of up to 95 bars after
it, and the on-balance volume of all of them. Rows are kept per series bucket
(about 1,440 bar widths), and a micro-batch works out anew

* the buckets that it brought bars for, and those that begin within 95 bars after one of them,
* from their own bars and the buckets that hold the 95 bars before them.

The number of bars in each bucket tells which buckets these are. Of on-balance
volume each bar's own step is stored; readers sum the steps, so that a late load
does not rewrite all later bars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.operators.bars import BUCKET, series_bucket
from barsmith.operators.indicators import FEATURES_HISTORY, FEATURES_PLUS_HISTORY
from barsmith.operators.marts import all_features_table
from barsmith.schemas import ALL_FEATURES, columns
from barsmith.streaming.bars import PRESENT, SERIES, CleanBarsStream, _bucket_days
from barsmith.streaming.engine import BATCH, BatchLog, latest_batch_rows

REACH = max(FEATURES_HISTORY, FEATURES_PLUS_HISTORY)
PART = [*SERIES, BUCKET]


class FeaturesStream(CleanBarsStream):
    """The columns of both feature tables for every clean bar."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        bucket = columns(f"{BUCKET} BIGINT").fields
        self.sizes = BatchLog(spark, os.path.join(root, "sizes"), columns(f"symbol STRING, interval_ STRING, {BUCKET} BIGINT, n BIGINT"))
        self.rows = BatchLog(spark, os.path.join(root, "features"), StructType([*ALL_FEATURES.fields, *bucket, *columns(f"{PRESENT} BOOLEAN").fields]))

    def _bars_of(self, buckets: DataFrame, batch_id: int) -> DataFrame:
        """Clean bars of the given buckets with the other columns of ``buckets``, reading only their days."""
        days = _bucket_days(buckets.select("interval_", BUCKET).distinct().collect())
        bars = self.clean(batch_id, days).withColumn(BUCKET, series_bucket("timestamp", "interval_"))
        return bars.join(buckets, on=PART)

    def _affected(self, batch_id: int) -> DataFrame:
        """Buckets that the batch affects (``stale``) and those with the bars before them, with their number of bars."""
        sizes = self.sizes.read(batch_id).groupBy(*PART).agg(F.max_by("n", BATCH).alias("n"), (F.max(BATCH) == batch_id).alias("touched"))
        series = Window.partitionBy(*SERIES).orderBy(BUCKET)
        before, after = series.rowsBetween(Window.unboundedPreceding, -1), series.rowsBetween(1, Window.unboundedFollowing)
        placed = sizes.withColumn("end", F.sum("n").over(series)).withColumn("start", F.col("end") - F.col("n"))
        touched_end = F.max(F.when(F.col("touched"), F.col("end"))).over(before)
        stale = placed.withColumn("stale", F.col("touched") | F.coalesce(F.col("start") - touched_end < REACH, F.lit(False)))
        next_stale = F.min(F.when(F.col("stale"), F.col("start"))).over(after)
        needed = stale.withColumn("needed", F.col("stale") | F.coalesce(next_stale - F.col("end") < REACH, F.lit(False)))
        return needed.where("needed").select(*PART, "stale", "n")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.absorb(batch, batch_id).select(*SERIES, series_bucket("timestamp", "interval_").alias(BUCKET)).distinct()
        sizes = self._bars_of(touched, batch_id).groupBy(*PART).agg(F.count(F.lit(1)).alias("n"))
        self.sizes.write(touched.join(sizes, on=PART, how="left").fillna(0, ["n"]), batch_id)

        affected = self._affected(batch_id)
        rows = (all_features_table(self._bars_of(affected, batch_id), carry=["stale"]).where("stale").drop("stale")
                .withColumn(BUCKET, series_bucket("timestamp", "interval_")).withColumn(PRESENT, F.lit(True)))
        # A bucket left without bars gets a row that says so, which hides its older rows.
        emptied = affected.where(F.col("stale") & (F.col("n") == 0)).select(*PART, F.lit(False).alias(PRESENT))
        self.rows.write(rows.unionByName(emptied, allowMissingColumns=True), batch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
        super().run(source_path, max_files_per_trigger)
        return self.table()

    def table(self) -> DataFrame:
        log = self.rows.read()
        since_start = Window.partitionBy(*PART).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
        rows = latest_batch_rows(log, PART).where(F.col(PRESENT)).withColumn("obv", F.sum("obv").over(since_start))
        # Summed per batch first, so that few rows are shuffled.
        totals = log.groupBy(*PART, BATCH).agg(F.sum("obv").alias("total")).groupBy(*PART).agg(F.max_by("total", BATCH).alias("total"))
        before = Window.partitionBy(*SERIES).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select(*PART, F.coalesce(F.sum("total").over(before), F.lit(0.0)).alias("carried"))
        return rows.join(carried, on=PART).withColumn("obv", F.col("obv") + F.col("carried")).select(*ALL_FEATURES.fieldNames())
