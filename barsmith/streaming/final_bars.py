"""Final four-hour bars from streaming landed files (see :mod:`barsmith.operators.final_bars`).

Files stream in by run date. A run date is complete once a later one has come,
however its rows were split over micro-batches. Each micro-batch appends the bars
that the run dates completed by it publish; it reads only the days that became
due and those for which these run dates brought bars.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.functions.columns import utc_date
from barsmith.operators.bars import raw_bars
from barsmith.operators.final_bars import DUE_DAYS, final_bars
from barsmith.operators.history import load_copies
from barsmith.schemas import COPY, FINAL_BARS, LANDING, columns
from barsmith.streaming.engine import BATCH, BatchLog, file_stream, run_until_drained

ONE_DAY = dt.timedelta(days=1)
DATED_COPY = StructType([*COPY.fields, *columns("dt DATE").fields])


class FinalBarsStream:
    """Four-hour bars, each appended once and never changed."""

    def __init__(self, spark: SparkSession, root: str, source: str = "spotfeed"):
        self.spark, self.root, self.source = spark, root, source
        self.run_dates = BatchLog(spark, os.path.join(root, "run_dates"), columns("run_date DATE"))
        self.copies = BatchLog(spark, os.path.join(root, "copies"), DATED_COPY, partition_by=("dt",))
        self.bars = BatchLog(spark, os.path.join(root, "bars"), FINAL_BARS, partition_by=("dt",))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        hourly = load_copies(raw_bars(batch.where(F.col("interval") == "1h")))
        self.copies.write(hourly.withColumn("dt", utc_date("timestamp")), batch_id)
        self.run_dates.write(batch.select("run_date").distinct(), batch_id)
        earlier = F.when(F.col(BATCH) < batch_id, F.col("run_date"))
        first, before, newest = self.run_dates.read(batch_id).agg(F.min("run_date"), F.max(earlier), F.max("run_date")).first()
        if newest is not None and newest > (before or first):
            self.bars.write(self._published_by(before or first, newest, batch_id), batch_id)

    def _published_by(self, start: dt.date, end: dt.date, batch_id: int) -> DataFrame:
        """Bars that the run dates from ``start`` to before ``end`` publish, in the batches up to ``batch_id``."""
        dates = self.run_dates.read(batch_id).where(F.col("run_date") < F.lit(end))
        new = F.col("run_date") >= F.lit(start)
        first, done, since = dates.agg(F.min("run_date"), F.max(F.when(~new, F.col("run_date"))), F.min(F.when(new, F.col(BATCH)))).first()
        copies = self.copies.read(batch_id).where(F.col("run_date") < F.lit(end))
        published = self.bars.read(batch_id - 1)
        if done is not None:
            # Days that were due before matter only if these run dates brought bars for them: a list of days at most.
            due_before = F.col("dt") <= F.lit(done - DUE_DAYS * ONE_DAY)
            reloaded = self.copies.read(batch_id, since).where(new & due_before).select("dt").distinct().collect()
            days = ~due_before | F.col("dt").isin([r["dt"] for r in reloaded])
            copies, published = copies.where(days), published.where(days)
        return final_bars(copies, dates, first, self.source).join(published, on=["symbol", "timestamp"], how="left_anti").select(*FINAL_BARS.fieldNames())

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = file_stream(self.spark, source_path, LANDING, max_files_per_trigger)
        run_until_drained(stream, self.handle, os.path.join(self.root, "checkpoint"), f"final_bars_{os.path.basename(self.root)}")
        return self.table()

    def table(self, ended: bool = False) -> DataFrame:
        """All published bars. ``ended`` adds those of the newest run date, as if no more of its rows could come."""
        published = self.bars.read().select(*FINAL_BARS.fieldNames())
        newest, last = self.run_dates.read().agg(F.max("run_date"), F.max(BATCH)).first()
        if not ended or newest is None:
            return published
        return published.unionByName(self._published_by(newest, newest + ONE_DAY, last + 1))
