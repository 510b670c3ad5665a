"""Shared machinery for the streaming jobs.

Streams are Structured Streaming file sources processed with
``foreachBatch``. Each micro-batch writes its output into its own
``batch_id=N`` folder of a :class:`BatchLog`, in overwrite mode, so a batch
that Spark replays after a failure rewrites the same folder instead of adding
duplicates; the query's checkpoint records which batches are done, so a
restart resumes where the last run stopped.

Readers resolve a log into a table: either by the same preference order as
the batch jobs (so any batching gives the batch answer), or by keeping the
rows of the latest batch that wrote a key.

A log that has grown long can be compacted: what its batches come to is written
as a table version (:class:`Compaction`), and readers then take that version and
the batches after it. Streams go on appending meanwhile.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.operators.bars import deal_out, task_count
from barsmith.sinks.writers import current_version, write_version
from barsmith.sources.landing import list_tables
from barsmith.sources.tables import path_exists

BATCH = "batch_id"


class BatchLog:
    """An append-only table with one folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.partition_by = list(partition_by)

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = os.path.join(self.root, f"{BATCH}={batch_id}")
        rows = df.select(*[f.name for f in self.schema.fields])
        if self.partition_by:
            # One file per partition value, and more only for large ones.
            rows = rows.hint("rebalance", *[F.col(c) for c in self.partition_by])
        w = rows.write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(path)

    def newest(self) -> int | None:
        """The newest batch whose rows are all written."""
        done = [path for path in list_tables(self.spark, self.root, prefix=f"{BATCH}=")
                if path_exists(self.spark, os.path.join(path, "_SUCCESS"))]
        return max((int(path.rpartition("=")[2]) for path in done), default=None)

    def read(self, up_to: int | None = None, since: int = 0) -> DataFrame:
        """All rows with their ``batch_id``, of the batches from ``since`` on (and ``<= up_to`` if given)."""
        full = StructType([f for f in self.schema.fields if f.name not in self.partition_by]
                          + [f for f in self.schema.fields if f.name in self.partition_by])
        full = StructType(list(full.fields)).add(BATCH, "long")
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", self.root).parquet(self.root)
        df = df.where(F.col(BATCH) >= F.lit(since)) if since else df
        return df if up_to is None else df.where(F.col(BATCH) <= F.lit(up_to))


class Compaction:
    """Versions of the table that a log's batches come to; version N holds the first N batches.

    A version counts once it is complete, so readers see the old one until then,
    and a stop half-way changes nothing. The log's own folders stay.
    """

    def __init__(self, log: BatchLog, root: str, schema: StructType):
        self.log, self.root, self.schema = log, root, schema

    def read(self) -> tuple[DataFrame, int]:
        """The current version, empty at first, and the number of the first batch that it lacks."""
        spark = self.log.spark
        current = current_version(spark, self.root)
        if current is None:
            return spark.createDataFrame([], self.schema), 0
        return spark.read.schema(self.schema).parquet(current[1]), current[0]

    def write(self, resolve: Callable[[int], DataFrame]) -> None:
        """Write a new version from ``resolve(newest batch)``, unless there is no newer batch."""
        newest = self.log.newest()
        current, since = self.read()
        if newest is not None and newest >= since:
            table, order = resolve(newest).select(*self.schema.fieldNames()), ("dt", "symbol", "timestamp")
            tasks = task_count(current, self.log.read(newest, since))  # the table has no more rows than these
            laid_out = deal_out(table, tasks, *order, ranges=True).sortWithinPartitions(*order)
            write_version(self.log.spark, laid_out, self.root, newest + 1, self.schema)


def latest_batch_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows written by the latest batch that wrote each key (a batch replaces a key's rows)."""
    newest = Window.partitionBy(*keys)
    return (log.withColumn("_last", F.max(BATCH).over(newest))
            .where(F.col(BATCH) == F.col("_last")).drop("_last", BATCH))


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table at ``path``: a folder of files, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # The file source watches folders; watch the file's folder for that name only.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str, name: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.queryName(name)
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")
