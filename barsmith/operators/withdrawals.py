"""Clean bars under another choice of loads.

The best copy of a bar is a maximum: the latest load, then the larger values.
So the best copies with and without some loads come from one grouped pass.
Spark sorts the rows of a task for it, so they are dealt out first, in tasks
of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barsmith.functions.columns import utc_date
from barsmith.operators.bars import BUCKET, OHLCV, PRICE_COLS, by_series_bucket

_BAR = ("symbol", "interval_", "timestamp")


def _by_bar(raw: DataFrame) -> GroupedData:
    """The copies of each bar; rows without a timestamp are none."""
    return by_series_bucket(raw).groupBy(*_BAR, BUCKET)


def newest_copy(chosen: Column | None = None) -> Column:
    """The OHLCV values of a bar's best copy (among the ``chosen`` ones), as an aggregate."""
    copy = F.struct("run_date", *OHLCV)
    return F.max(copy if chosen is None else F.when(chosen, copy))


def is_clean(copy: str) -> Column:
    """Whether there is a copy and it has all prices."""
    present = F.col(copy).isNotNull()
    for c in PRICE_COLS:
        present = present & F.col(f"{copy}.{c}").isNotNull()
    return present


def withdrawal(raw: DataFrame, withdrawn: Column) -> DataFrame:
    """How the clean bars change if the ``withdrawn`` raw rows had never been loaded.

    One row per bar that is *removed* (no other load has its prices), *restored*
    (an older copy has prices that the withdrawn one lacked) or *reverted* to
    other values. The values are those after the withdrawal, NULL if removed.
    """
    stays = ~F.coalesce(withdrawn, F.lit(False))
    both = _by_bar(raw).agg(
        newest_copy().alias("before"), newest_copy(stays).alias("after"))
    had, has = is_clean("before"), is_clean("after")
    same = F.lit(True)
    for c in OHLCV:
        same = same & F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))
    change = (F.when(had & ~has, "removed").when(~had & has, "restored")
              .when(had & has & ~same, "reverted"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "timestamp", utc_date("timestamp").alias("dt"),
        *[F.when(has, F.col(f"after.{c}")).alias(c) for c in OHLCV], "symbol", "interval_", "change")


def apply_changes(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """The clean table after the changes that :func:`withdrawal` lists."""
    kept = clean.join(changes.select(*_BAR), on=list(_BAR), how="left_anti").select(*clean.columns)
    return kept.unionByName(changes.where(F.col("change") != "removed").select(*clean.columns))


def with_backfill(landing: DataFrame, backfill: DataFrame) -> DataFrame:
    """Clean bars from the raw rows of both, and ``backfilled``: whether only the second has the bar."""
    rows = landing.withColumn("_new", F.lit(False)).unionByName(backfill.withColumn("_new", F.lit(True)))
    best = _by_bar(rows).agg(
        newest_copy().alias("best"), F.min("_new").alias("backfilled"))
    return best.where(is_clean("best")).select(
        "timestamp", utc_date("timestamp").alias("dt"), *[F.col(f"best.{c}").alias(c) for c in OHLCV],
        "symbol", "interval_", "backfilled")
