"""Streaming maintenance of clean bars and the tables derived from them.

Landed files stream in (in run-date order, any batching). Every micro-batch:

1. keeps, per bar, the preferred copy it carries (newest load, then larger
   values) in the *candidates* log; the clean table is the preferred
   candidate per bar over all batches, without bars whose survivor lacks a
   price. Later loads can thus revise or remove a bar, whatever the order
   batches arrive in.
2. recomputes only what the batch touched: the 4-hour buckets its hourly
   bars fall in, or the series buckets it touched (running OBV, latest bar),
   reading only their days, and writes them to an output log where the
   latest batch wins per key.

All logs are written per batch in overwrite mode and the stream keeps a
checkpoint, so a replayed batch changes nothing and a restart resumes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from barsmith.functions.columns import bucket_start, utc_date
from barsmith.operators.bars import BUCKET, drop_missing_prices, latest_per_bar, raw_bars, series_bucket
from barsmith.operators.history import load_copies, merge_loads
from barsmith.operators.indicators import obv_step
from barsmith.operators.resample import resample_bars
from barsmith.schemas import BARS_RESAMPLED, CLEAN, COPY, HISTORY, LANDING, SNAPSHOT
from barsmith.streaming.engine import BatchLog, Compaction, file_stream, latest_batch_rows, run_until_drained

SERIES = ["symbol", "interval_"]
CANDIDATE = StructType([*CLEAN.fields, StructField("run_date", CLEAN["dt"].dataType)])
PRESENT = "_present"


def _with_flag(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(PRESENT, BooleanType())])


class CleanBarsStream:
    """Clean bars kept up to date from streaming landed files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # Partitioned by day, so a batch can re-read just the days it touched.
        self.candidates = BatchLog(spark, os.path.join(root, "candidates"), CANDIDATE,
                                   partition_by=("dt",))
        self.compaction = Compaction(self.candidates, os.path.join(root, "versions"), CANDIDATE)

    def absorb(self, landed: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's preferred copy of each bar; returns those rows."""
        best = latest_per_bar(raw_bars(landed)).drop(BUCKET)
        self.candidates.write(best, batch_id)
        return (self.candidates.read().where(F.col("batch_id") == batch_id).drop("batch_id")
                .select(*CANDIDATE.fieldNames()))

    def survivors(self, up_to: int | None = None, days: list | None = None) -> DataFrame:
        """Each bar's preferred copy in the batches ``<= up_to`` (only ``days`` if given)."""
        compacted, since = self.compaction.read()
        candidates = compacted.unionByName(self.candidates.read(up_to, since).select(*CANDIDATE.fieldNames()))
        if days is not None:
            candidates = candidates.where(F.col("dt").isin(days))
        return latest_per_bar(candidates).drop(BUCKET)

    def clean(self, up_to: int | None = None, days: list | None = None) -> DataFrame:
        """Clean bars: the survivors that have all prices."""
        return drop_missing_prices(self.survivors(up_to, days)).select(*[f.name for f in CLEAN.fields])

    def compact(self) -> None:
        """Write the preferred copies as a table version, so that reads no longer resolve all batches.

        Copies without a price stay, as they hide older ones that may still arrive.
        """
        self.compaction.write(self.survivors)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.absorb(batch, batch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = file_stream(self.spark, source_path, LANDING, max_files_per_trigger)
        run_until_drained(stream, self.handle, os.path.join(self.root, "checkpoint"),
                          f"clean_bars_{os.path.basename(self.root)}")
        return self.clean()


class Resampled4hStream(CleanBarsStream):
    """Four-hour bars, recomputed for the buckets each batch's hourly bars touch."""

    def __init__(self, spark: SparkSession, root: str, source: str = "spotfeed"):
        super().__init__(spark, root)
        self.source = source
        self.bars = BatchLog(spark, os.path.join(root, "bars_4h"), _with_flag(BARS_RESAMPLED))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        touched = (self.absorb(batch, batch_id).where(F.col("interval_") == "1h")
                   .select("symbol", bucket_start("timestamp", 14400).alias("timestamp")).distinct())
        # A 4-hour bucket never crosses a UTC day: re-read only the touched
        # days (a short list, bounded by the days one load spans).
        days = [r[0] for r in touched.select(utc_date("timestamp")).distinct().collect()]
        hourly = (self.clean(batch_id, days).where(F.col("interval_") == "1h")
                  .withColumn("_b", bucket_start("timestamp", 14400))
                  .join(touched.withColumnRenamed("timestamp", "_b"), on=["symbol", "_b"],
                        how="left_semi")
                  .drop("_b"))
        fresh = resample_bars(hourly, 14400, "4h", expected=4, source=self.source)
        out = (touched.join(fresh.withColumn(PRESENT, F.lit(True)), on=["symbol", "timestamp"], how="left")
               .withColumn(PRESENT, F.coalesce(F.col(PRESENT), F.lit(False)))
               .withColumn("interval_", F.lit("4h")))
        self.bars.write(out, batch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
        super().run(source_path, max_files_per_trigger)
        return self.table()

    def table(self) -> DataFrame:
        rows = latest_batch_rows(self.bars.read(), ["symbol", "timestamp"])
        return rows.where(F.col(PRESENT)).select(*[f.name for f in BARS_RESAMPLED.fields])


_SERIES_OUT = StructType([
    StructField("symbol", CLEAN["symbol"].dataType), StructField("interval_", CLEAN["interval_"].dataType),
    StructField("timestamp", CLEAN["timestamp"].dataType), StructField("obv", CLEAN["close"].dataType),
])


_OBV_PARTS = StructType([
    StructField("symbol", CLEAN["symbol"].dataType), StructField("interval_", CLEAN["interval_"].dataType),
    StructField(BUCKET, LongType()),
    StructField("first_ts", CLEAN["timestamp"].dataType), StructField("first_close", DoubleType()),
    StructField("first_volume", DoubleType()), StructField("last_ts", CLEAN["timestamp"].dataType),
    StructField("last_close", DoubleType()), StructField("inner_steps", DoubleType()),
    StructField(PRESENT, BooleanType()),
])


class RunningObvStream(CleanBarsStream):
    """Each series' on-balance volume at its latest clean bar, maintained per bucket.

    OBV is a sum of per-bar steps, and a step needs only the previous bar.
    The state keeps, per series bucket (about 1,440 bars), the sum of the
    steps inside the bucket and the bucket's first and last bars; a batch
    recomputes only the buckets it touched, reading only their days. The
    series total adds each bucket's first step, taken against the last
    close of the bucket before it.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.parts = BatchLog(spark, os.path.join(root, "obv_parts"), _OBV_PARTS)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        touched = (self.absorb(batch, batch_id)
                   .select(*SERIES, series_bucket("timestamp", "interval_").alias(BUCKET)).distinct())
        days = _bucket_days(touched.select("interval_", BUCKET).distinct().collect())
        bars = (self.clean(batch_id, days)
                .withColumn(BUCKET, series_bucket("timestamp", "interval_"))
                .join(touched, on=[*SERIES, BUCKET], how="left_semi"))
        w = Window.partitionBy(*SERIES, BUCKET).orderBy("timestamp")
        stepped = bars.withColumn("_step", F.when(
            F.row_number().over(w) > 1,
            obv_step(F.col("close"), F.lag("close", 1).over(w), F.col("volume"))))
        agg = stepped.groupBy(*SERIES, BUCKET).agg(
            F.min_by(F.struct("timestamp", "close", "volume"), "timestamp").alias("_f"),
            F.max_by(F.struct("timestamp", "close"), "timestamp").alias("_l"),
            F.sum(F.coalesce("_step", F.lit(0.0))).alias("inner_steps"))
        parts = agg.select(*SERIES, BUCKET, F.col("_f.timestamp").alias("first_ts"),
                           F.col("_f.close").alias("first_close"), F.col("_f.volume").alias("first_volume"),
                           F.col("_l.timestamp").alias("last_ts"), F.col("_l.close").alias("last_close"),
                           "inner_steps", F.lit(True).alias(PRESENT))
        out = (touched.join(parts, on=[*SERIES, BUCKET], how="left")
               .withColumn(PRESENT, F.coalesce(F.col(PRESENT), F.lit(False))))
        self.parts.write(out, batch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
        super().run(source_path, max_files_per_trigger)
        return self.table()

    def table(self) -> DataFrame:
        parts = latest_batch_rows(self.parts.read(), [*SERIES, BUCKET]).where(F.col(PRESENT))
        w = Window.partitionBy(*SERIES).orderBy(BUCKET)
        joined = parts.withColumn("_first_step", F.coalesce(
            obv_step(F.col("first_close"), F.lag("last_close", 1).over(w), F.col("first_volume")),
            F.lit(0.0)))
        total = joined.groupBy(*SERIES).agg(
            F.sum(F.col("inner_steps") + F.col("_first_step")).alias("obv"),
            F.max("last_ts").alias("timestamp"))
        return total.select(*[f.name for f in _SERIES_OUT.fields])


def _bucket_days(buckets) -> list:
    """UTC days covered by the given (interval_, bucket) pairs."""
    import datetime as _dt

    from barsmith.functions.columns import INTERVAL_SECONDS
    from barsmith.operators.bars import BARS_PER_BUCKET

    days = set()
    epoch = _dt.date(1970, 1, 1)
    for interval, bucket in buckets:
        width = INTERVAL_SECONDS.get(interval, 60) * BARS_PER_BUCKET
        first = (bucket * width) // 86_400
        last = ((bucket + 1) * width - 1) // 86_400
        for d in range(first, last + 1):
            days.add(epoch + _dt.timedelta(days=d))
    return sorted(days)


_LATEST_PARTS = StructType([*CLEAN.fields, StructField(BUCKET, LongType()),
                            StructField(PRESENT, BooleanType())])


class LatestBarStream(CleanBarsStream):
    """Each series' newest clean bar, kept as the newest bar per series bucket.

    A batch recomputes the newest clean bar of only the buckets it touched
    (reading their days); a bucket left without bars is marked absent, so a
    removed newest bar exposes the one before it. The table is the newest
    of each series' bucket rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.parts = BatchLog(spark, os.path.join(root, "latest_parts"), _LATEST_PARTS)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        touched = (self.absorb(batch, batch_id)
                   .select(*SERIES, series_bucket("timestamp", "interval_").alias(BUCKET)).distinct())
        days = _bucket_days(touched.select("interval_", BUCKET).distinct().collect())
        bars = (self.clean(batch_id, days)
                .withColumn(BUCKET, series_bucket("timestamp", "interval_"))
                .join(touched, on=[*SERIES, BUCKET], how="left_semi"))
        others = [f.name for f in CLEAN.fields if f.name not in SERIES]
        newest = (bars.groupBy(*SERIES, BUCKET)
                  .agg(F.max_by(F.struct(*others), "timestamp").alias("_n"))
                  .select(*SERIES, BUCKET, *[F.col("_n")[c].alias(c) for c in others],
                          F.lit(True).alias(PRESENT)))
        out = (touched.join(newest, on=[*SERIES, BUCKET], how="left")
               .withColumn(PRESENT, F.coalesce(F.col(PRESENT), F.lit(False))))
        self.parts.write(out, batch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
        super().run(source_path, max_files_per_trigger)
        return self.table()

    def table(self) -> DataFrame:
        parts = latest_batch_rows(self.parts.read(), [*SERIES, BUCKET]).where(F.col(PRESENT))
        others = [f.name for f in CLEAN.fields if f.name not in SERIES]
        newest = parts.groupBy(*SERIES).agg(F.max_by(F.struct(*others), "timestamp").alias("_n"))
        return newest.select(*[F.col("_n")[c].alias(c) if c not in SERIES else F.col(c)
                               for c in CLEAN.fieldNames()])


class SnapshotStream:
    """Type-2 history of bars kept up to date from streaming landed files.

    A micro-batch appends each load's copy of its bars. Readers merge them into
    the last compacted history, so neither late loads nor the batching matter.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.copies = BatchLog(spark, os.path.join(root, "copies"), COPY)
        self.compaction = Compaction(self.copies, os.path.join(root, "history"), HISTORY)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.copies.write(load_copies(raw_bars(batch)), batch_id)

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = file_stream(self.spark, source_path, LANDING, max_files_per_trigger)
        run_until_drained(stream, self.handle, os.path.join(self.root, "checkpoint"),
                          f"snapshot_{os.path.basename(self.root)}")
        return self.table()

    def history(self, up_to: int | None = None) -> DataFrame:
        """The history with the run dates that delivered each version."""
        compacted, since = self.compaction.read()
        return merge_loads(compacted, self.copies.read(up_to, since))

    def table(self) -> DataFrame:
        return self.history().select(*SNAPSHOT.fieldNames())

    def compact(self) -> None:
        """Write the history as a table version, so that reads no longer merge all batches."""
        self.compaction.write(self.history)
