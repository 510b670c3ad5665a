"""Four-hour bars that are published once and never corrected.

Loads revise bars for a while. A four-hour bar is due with the first run date
that begins at least one day after its four hours ended, which is two dates
after its own, and is published with the values known then. Without a clean
hourly bar by then, it waits for the first run date that leaves it one.

The copies of an hourly bar are told apart only by the run date from which they
count, so all run dates are worked out in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import bucket_start
from barsmith.operators.bars import OHLCV
from barsmith.operators.resample import resample_bars
from barsmith.operators.withdrawals import is_clean, newest_copy
from barsmith.schemas import FINAL_BARS

WIDTH = 4 * 3600
DUE_DAYS = 2


def due_dates(run_dates: DataFrame) -> DataFrame:
    """For each ``day`` from the first to the last of ``run_dates``, the first of them not before it, as ``due``."""
    # One row per run date at most, so a single task orders them.
    day_after = F.date_add(F.lag("run_date", 1).over(Window.orderBy("run_date")), 1)
    starts = run_dates.select("run_date").distinct().select("run_date", F.coalesce(day_after, "run_date").alias("start"))
    return starts.select(F.explode(F.sequence("start", "run_date")).alias("day"), F.col("run_date").alias("due"))


def final_bars(copies: DataFrame, run_dates: DataFrame, first_run: dt.date, source: str) -> DataFrame:
    """The four-hour bars due by the last of ``run_dates``, with the date on which each was published.

    ``copies`` are hourly bars as loaded, with ``dt`` and ``run_date``;
    ``first_run`` is the first of ``run_dates``.
    """
    day = F.greatest(F.date_add("dt", DUE_DAYS), F.lit(first_run))
    counted = (copies.withColumn("day", day).join(due_dates(run_dates), on="day")
               .withColumn("four_hours", bucket_start("timestamp", WIDTH))
               .groupBy("symbol", "four_hours", "timestamp", F.greatest("run_date", "due").alias("counts_from"))
               .agg(newest_copy().alias("copy")))
    published_on = F.min(F.when(is_clean("copy"), F.col("counts_from"))).over(Window.partitionBy("symbol", "four_hours"))
    known = (counted.withColumn("published_on", published_on).where(F.col("counts_from") <= F.col("published_on"))
             .groupBy("symbol", "four_hours", "published_on", "timestamp").agg(F.max("copy").alias("copy")))
    hourly = known.where(is_clean("copy")).select("symbol", "published_on", "timestamp", *[F.col(f"copy.{c}").alias(c) for c in OHLCV])
    bars = resample_bars(hourly, WIDTH, "4h", expected=4, keys=("symbol", "published_on"), source=source)
    return bars.select(*FINAL_BARS.fieldNames())
