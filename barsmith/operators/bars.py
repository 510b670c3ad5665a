"""Typing, deduplication and cleaning of bars.

landing (epoch-ns files) -> raw (typed, one row per landed row)
-> clean (one row per bar: newest load wins, bars with a missing price drop).

Bars of one series are routed to tasks by ``(symbol, interval_, bucket)``,
where a bucket holds up to 1,440 bar widths (one day of minute bars, 60
days of hourly bars). A symbol that carries a third of all rows is thus
spread over many tasks, and the same partitioning is reused by the row
numbering of :mod:`barsmith.operators.blocks`. The number of tasks grows with
the rows (:func:`deal_out`), so that the size of a task doesn't.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import (
    MICROS_PER_SECOND,
    col_of,
    epoch_ns_to_timestamp,
    interval_seconds,
    utc_date,
)
from barsmith.schemas import BAR_KEYS, CLEAN, RAW

PRICE_COLS = ("open", "high", "low", "close")
OHLCV = ("open", "high", "low", "close", "volume")
BUCKET = "_bucket"
BARS_PER_BUCKET = 1440
ROWS_PER_TASK = 1_000_000


def series_bucket(ts: str | Column = "timestamp", interval: str | Column = "interval_") -> Column:
    """Coarse time bucket of a bar within its series (about 1,440 bars wide).

    Unknown interval codes fall back to minute width, which only makes their
    buckets narrower.
    """
    width_us = F.coalesce(interval_seconds(interval), F.lit(60)) * F.lit(BARS_PER_BUCKET * MICROS_PER_SECOND)
    # Never NULL (a NULL time goes to bucket -1), so joins on the bucket add
    # no null filter that would make two reads of the same bars differ.
    return F.coalesce(F.floor(F.unix_micros(col_of(ts)) / width_us).cast("long"), F.lit(-1).cast("long"))


def task_count(*tables: DataFrame) -> int:
    """How many tasks the rows of these tables need. Counts them, so pass tables as stored, not results of joins."""
    return math.ceil(sum(table.count() for table in tables) / ROWS_PER_TASK)


def deal_out(rows: DataFrame, tasks: int, *keys: str, ranges: bool = False) -> DataFrame:
    """Repartition by ``keys`` (or ``ranges`` of them) for ``tasks`` tasks.

    The session's number of shuffle partitions is taken if it is larger, as Spark may then merge small ones.
    """
    repartition = rows.repartitionByRange if ranges else rows.repartition
    enough = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return repartition(*keys) if enough else repartition(tasks, *keys)


def by_series_bucket(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw rows with a timestamp and their bucket, routed so that every later window or grouping reuses one shuffle."""
    tasks = task_count(raw) if tasks is None else tasks
    present = raw.where(F.col("timestamp").isNotNull()).withColumn(BUCKET, series_bucket())
    return deal_out(present, tasks, *BAR_KEYS, BUCKET)


def raw_bars(landing: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Type landed rows into raw bars.

    ``timestamp`` (epoch ns) becomes a UTC instant by integer division to
    microseconds, ``dt`` is its UTC date and ``interval`` is renamed
    ``interval_``. One row per landed row: repeats and NULLs are kept.
    ``extra`` landing columns (e.g. ``file_row``) are appended at the end.
    """
    ts = epoch_ns_to_timestamp("timestamp").alias("timestamp")
    typed = landing.select(
        ts,
        *[F.col(c).cast("double").alias(c) for c in OHLCV],
        F.col("symbol").cast("string").alias("symbol"),
        F.col("interval").cast("string").alias("interval_"),
        F.col("source").cast("string").alias("source"),
        F.col("run_date").cast("date").alias("run_date"),
        *[F.col(c) for c in extra],
    )
    return typed.select(
        "timestamp", utc_date("timestamp").alias("dt"), *OHLCV,
        "symbol", "interval_", "source", "run_date", *extra)


def newest_load_order() -> list[Column]:
    """Preference among copies of one bar: latest load, then larger values.

    NULLs sort last; NaN sorts above every number, as Spark orders doubles.
    """
    return [F.col("run_date").desc_nulls_last()] + value_order()


def value_order() -> list[Column]:
    """Deterministic tie-break between copies: larger OHLCV first, NULLs last."""
    return [F.col(c).desc_nulls_last() for c in OHLCV]


def latest_per_bar(raw: DataFrame, keys: Sequence[str] = BAR_KEYS,
                   order: Sequence[Column] | None = None) -> DataFrame:
    """One row per ``(*keys, timestamp)``: the first by ``order``.

    Rows with a NULL timestamp are dropped. The input is repartitioned by
    ``(*keys, _bucket)`` so that the top-1 window and the later per-bucket
    aggregations share one shuffle; the ``_bucket`` column is kept.
    """
    order = list(order) if order is not None else newest_load_order()
    interval = "interval_" if "interval_" in raw.columns else F.lit(None).cast("string")
    cols = raw.columns
    # ``dt`` is a function of ``timestamp``: leave it out of the shuffle and
    # derive it again afterwards. Both reads of the deduplicated bars (row
    # counts and the bars themselves) then shuffle identical rows, and Spark
    # reuses one exchange for the two.
    slim = [c for c in cols if c != "dt"]
    with_bucket = (raw.select(*slim).where(F.col("timestamp").isNotNull())
                   .withColumn(BUCKET, series_bucket("timestamp", interval)))
    routed = deal_out(with_bucket, task_count(raw), *keys, BUCKET)
    w = Window.partitionBy(*keys, BUCKET, "timestamp").orderBy(*order)
    top = (routed.withColumn("_rank", F.row_number().over(w))
           .where(F.col("_rank") == 1).drop("_rank"))
    if "dt" in cols:
        top = top.withColumn("dt", utc_date("timestamp"))
    return top.select(*cols, BUCKET)


def drop_missing_prices(bars: DataFrame) -> DataFrame:
    """Drop bars with a NULL open, high, low or close. NULL volume and NaN stay."""
    cond = None
    for c in PRICE_COLS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return bars.where(cond)


def clean_bars_bucketed(raw: DataFrame, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Clean bars plus their ``_bucket`` routing column (see module doc)."""
    survivors = latest_per_bar(raw, keys)
    return drop_missing_prices(survivors).select(*[f.name for f in CLEAN.fields], BUCKET)


def clean_bars(raw: DataFrame, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Clean raw bars: one row per bar, newest load winning, prices present.

    Deduplication runs before the NULL filter, so a newest copy with a
    missing price removes the bar instead of letting an older copy through.
    """
    return clean_bars_bucketed(raw, keys).drop(BUCKET)


def select_schema(df: DataFrame, schema) -> DataFrame:
    return df.select(*[f.name for f in schema.fields])


def raw_table(landing: DataFrame) -> DataFrame:
    """Raw bars in the declared raw-table column order."""
    return select_schema(raw_bars(landing), RAW)


def filter_series(bars: DataFrame, symbols: Sequence[str] | None = None,
                  intervals: Sequence[str] | None = None) -> DataFrame:
    """Keep only the given symbols and intervals (all series when not given).

    A plain ``isin`` on the series columns, so the filter reaches the scan.
    """
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    if intervals is not None:
        bars = bars.where(F.col("interval_").isin(list(intervals)))
    return bars


def filter_monotonic(bars: DataFrame, arrival_col: str | None = None,
                     keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Drop rows whose time goes backwards within ``(dt, *keys)``.

    Ordered by the bar time itself, as the cleaning step does by default,
    only NULL times can go backwards, so this is a NULL filter. Given an
    arrival-order column, a row is kept when its time is not earlier than
    every time that arrived before it on the same day of the series.
    """
    present = bars.where(F.col("timestamp").isNotNull())
    if arrival_col is None:
        return present
    w = (Window.partitionBy("dt", *keys).orderBy(arrival_col)
         .rowsBetween(Window.unboundedPreceding, 0))
    return (present.withColumn("_running_max", F.max("timestamp").over(w))
            .where(F.col("timestamp") >= F.col("_running_max")).drop("_running_max"))


def sort_bars(bars: DataFrame, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Bars ordered by series and time (a global sort; only when a caller needs order)."""
    return bars.orderBy(*keys, "timestamp")
