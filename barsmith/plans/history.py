"""Revision-history jobs: type-2 snapshots, point-in-time bars, revisions, deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.columns import MICROS_PER_DAY
from barsmith.functions.timeparse import to_epoch_micros
from barsmith.operators import history as h
from barsmith.plans.bars import raw
from barsmith.schemas import HISTORY
from barsmith.sinks.writers import current_version, write_version

# Default instant of the point-in-time view.
AS_OF_VIEW = "2024-07-01T00:00:00Z"


def snapshot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of bar revisions after snapshotting every landed load in order."""
    return h.snapshot_history(raw(spark, data_dir))


def bars_as_of(spark: SparkSession, data_dir: str, at: str = AS_OF_VIEW) -> DataFrame:
    """Each bar as it was known at ``at``, from the history of the loads up to then."""
    micros = to_epoch_micros(at)
    loaded = raw(spark, data_dir).where(F.col("run_date") <= F.date_from_unix_date(F.lit(micros // MICROS_PER_DAY)))
    return h.as_of(h.snapshot_history(loaded), micros)


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose values changed between loads, with first and last loaded values."""
    return h.revisions(raw(spark, data_dir))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed load: rows, bar range, and how many bars were new, revised or unchanged."""
    return h.deliveries(raw(spark, data_dir))


def snapshot_run(spark: SparkSession, raw_bars: DataFrame, run_dates: Sequence[date], root: str) -> str:
    """Snapshot the loads of some run dates into the history under ``root``, as a new table version.

    Merges them with the current version, if any; earlier versions are kept.
    The dates may be older than those snapshotted before.
    """
    current = current_version(spark, root)
    version, history = 0, spark.createDataFrame([], HISTORY)
    if current is not None:
        version, history = current[0], spark.read.schema(HISTORY).parquet(current[1])
    loads = raw_bars.where(F.col("run_date").isin(list(run_dates)))
    merged = h.merge_loads(history, h.load_copies(loads), h.merge_tasks(history, loads))
    return write_version(spark, merged, root, version + 1, HISTORY)


def snapshot_loads(spark: SparkSession, data_dir: str, root: str, run_dates: Sequence[date] | None = None) -> str:
    """Snapshot landed loads one run date at a time (ascending), one version per run."""
    r = raw(spark, data_dir)
    if run_dates is None:
        run_dates = [row[0] for row in r.select("run_date").distinct().orderBy("run_date").collect()]
    path = ""
    for d in run_dates:
        path = snapshot_run(spark, r, [d], root)
    return path
