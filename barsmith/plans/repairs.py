"""Jobs that mend the stored bars: withdraw bad loads, load whole backfill orders, and thin out landed files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.backfill import missing_chunks, plan_chunks
from barsmith.operators.bars import clean_bars, raw_bars
from barsmith.operators.history import snapshot_history, thinned
from barsmith.operators.withdrawals import with_backfill, withdrawal
from barsmith.plans.bars import landing, raw
from barsmith.plans.ingest import land_kline_responses, orders, responses, write_landing
from barsmith.schemas import BACKFILLED, CLEAN, LANDING, REFUSED
from barsmith.sinks.workspace import new_run_dir, stage
from barsmith.sinks.writers import write_bars, write_table


def withdraw_loads(spark: SparkSession, data_dir: str, first: str = "2024-10-21", last: str = "2024-10-27",
                   path: str | None = None) -> DataFrame:
    """Withdraw the loads of the run dates ``first`` to ``last``, both inclusive.

    The clean table without them is written to ``path``, replacing it. Returned
    are the bars that differ from the table with them.
    """
    rows = raw(spark, data_dir)
    withdrawn = F.col("run_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    write_bars(clean_bars(rows.where(~withdrawn)), path or new_run_dir(spark, "clean"), CLEAN, by_day=False)
    return withdrawal(rows, withdrawn)


def load_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load backfill orders into the clean bars, whole symbols only.

    A symbol of an order lands if every request planned for it was answered.
    Under ``root``, ``landed`` gets the landed bars by symbol, interval and run
    date, ``refused`` the other symbols with their unanswered requests, and
    ``clean`` is replaced by the returned table.
    """
    root = root or new_run_dir(spark, "backfill")
    refused, clean = os.path.join(root, "refused"), os.path.join(root, "clean")
    plan = stage(spark, plan_chunks(orders(spark, data_dir)), "requests")
    write_table(missing_chunks(plan, responses(spark, data_dir)).select(*REFUSED.fieldNames()), refused, REFUSED)
    # Relational division: the planned symbols less those with a request that nobody answered.
    symbol = ["order_id", "symbol"]
    whole = plan.select(*symbol).distinct().join(spark.read.schema(REFUSED).parquet(refused), on=symbol, how="left_anti")
    landed = stage(spark, land_kline_responses(spark, data_dir).join(whole, on=symbol, how="left_semi"), "landed")
    write_landing(landed, os.path.join(root, "landed"))
    both = with_backfill(raw_bars(landing(spark, data_dir)), raw_bars(landed))
    write_bars(both, clean, BACKFILLED, by_day=False)
    return spark.read.schema(BACKFILLED).parquet(clean)


def _fingerprint(table: DataFrame) -> tuple:
    """The number of rows and the sum of their hashes, whatever their order."""
    return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())


def thin_landing(spark: SparkSession, data_dir: str, keep_from: str = "2024-12-01", path: str | None = None) -> DataFrame:
    """Landed rows without older repeats of the same bar, written to ``path`` beside the old files.

    Fails if clean bars or their history would differ, so that the old files may go once this returns.
    """
    path = path or new_run_dir(spark, "thin_landing")
    rows = landing(spark, data_dir)
    write_table(thinned(rows, dt.date.fromisoformat(keep_from)), path, LANDING)
    result = spark.read.schema(LANDING).parquet(path)
    for name, build in {"clean bars": clean_bars, "the bar history": snapshot_history}.items():
        if _fingerprint(build(raw_bars(rows))) != _fingerprint(build(raw_bars(result))):
            raise RuntimeError(f"{path}: {name} would differ from those of the old files; keep these")
    return result
