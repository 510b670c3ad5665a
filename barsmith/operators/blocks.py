"""Row-count windows over very long series without a single hot task.

Indicators use frames counted in rows ("the last 96 bars"), which in plain
Spark means ``Window.partitionBy(series).orderBy(time)``: one task sorts a
whole series. When one symbol holds a third of the data that task never
finishes. Instead:

1. **Number the rows** of each series. Rows are counted per
   ``(series, bucket)`` (a small aggregate), the counts are summed into
   bucket offsets per series (a window over the small aggregate), and a row's
   index is its bucket offset plus its rank inside the bucket. No step sees
   more than one bucket of bars.
2. **Cut fixed-size blocks** of ``rows_per_block`` consecutive rows. Each
   block also receives copies of the ``history`` rows before it (and the
   ``lookahead`` rows after it), flagged as not owned.
3. Windows run over ``partitionBy(series, block).orderBy(row)``; owned rows
   get exactly the values a whole-series window would give, as long as every
   frame reaches back at most ``history`` rows. Copies are then dropped.

Running totals (on-balance volume) add the totals of earlier blocks, found
by a small per-block aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.operators.bars import BUCKET, series_bucket

ROW = "_row"
BLOCK = "_block"
OWNED = "_owned"

DEFAULT_ROWS_PER_BLOCK = 1_000_000


def number_rows(df: DataFrame, keys: Sequence[str], order_col: str = "timestamp",
                interval_col: str | None = "interval_") -> DataFrame:
    """Add ``_row``, the 0-based position of each row in its series by ``order_col``.

    ``order_col`` must be unique within a series. Reuses a ``_bucket`` column
    when present (as left by :func:`barsmith.operators.bars.latest_per_bar`).
    """
    keys = list(keys)
    if BUCKET not in df.columns:
        interval = interval_col if interval_col in df.columns else F.lit(None).cast("string")
        df = df.withColumn(BUCKET, series_bucket(order_col, interval))
    counts = df.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, BUCKET,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_offset"))
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(order_col)
    return (df.join(offsets, on=[*keys, BUCKET], how="inner")
            .withColumn(ROW, F.col("_offset") + F.row_number().over(in_bucket) - 1)
            .drop("_offset", BUCKET))


def cut_blocks(numbered: DataFrame, history: int, lookahead: int = 0,
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Assign ``_block`` and copy boundary rows into neighbouring blocks.

    Adds ``_block`` and ``_owned``. Row ``i`` is owned by block
    ``i // rows_per_block``; it is also copied, not owned, into every later
    block whose first row lies within ``history`` rows after it, and into
    every earlier block whose last row lies within ``lookahead`` rows before
    it. History longer than a block is therefore allowed.
    """
    if history < 0 or lookahead < 0 or rows_per_block < 1:
        raise ValueError("history and lookahead must be >= 0 and rows_per_block >= 1")
    b = F.lit(rows_per_block).cast("long")
    row = F.col(ROW)
    own = F.floor(row / b).cast("long")
    if history == 0 and lookahead == 0:
        return numbered.withColumn(BLOCK, own).withColumn(OWNED, F.lit(True))
    empty = F.array().cast("array<bigint>")
    hist_end = F.floor((row + F.lit(history)) / b).cast("long")
    later = F.when(hist_end > own, F.sequence(own + 1, hist_end)).otherwise(empty)
    look_start = F.greatest(F.floor((row - F.lit(lookahead)) / b).cast("long"), F.lit(0).cast("long"))
    earlier = F.when(look_start < own, F.sequence(look_start, own - 1)).otherwise(empty)
    targets = F.concat(F.array(own), later, earlier)
    cols = list(numbered.columns)
    return (numbered.select(*cols, F.explode(targets).alias(BLOCK))
            .withColumn(OWNED, F.col(BLOCK) == F.floor(F.col(ROW) / b).cast("long")))


def block_window(keys: Sequence[str]) -> WindowSpec:
    """The ordered window to use on a blocked frame."""
    return Window.partitionBy(*keys, BLOCK).orderBy(ROW)


def blocked(df: DataFrame, keys: Sequence[str], history: int, lookahead: int = 0,
            rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, order_col: str = "timestamp") -> DataFrame:
    """Number rows and cut blocks in one call (see module doc)."""
    return cut_blocks(number_rows(df, keys, order_col), history, lookahead, rows_per_block)


def running_sum(df: DataFrame, value: Column | str, keys: Sequence[str], out: str) -> DataFrame:
    """Running sum of ``value`` in row order over owned rows of a blocked frame.

    ``df`` must hold only owned rows with ``_block`` and ``_row``. NULL values
    add nothing.
    """
    keys = list(keys)
    v = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0.0))
    df = df.withColumn("_v", v)
    totals = df.groupBy(*keys, BLOCK).agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BLOCK, F.coalesce(F.sum("_t").over(before), F.lit(0.0)).alias("_off"))
    within = block_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(offsets, on=[*keys, BLOCK], how="inner")
            .withColumn(out, F.col("_off") + F.sum("_v").over(within))
            .drop("_v", "_off"))


def ensure_bucket(df: DataFrame, order_col: str = "timestamp",
                  interval_col: str = "interval_") -> DataFrame:
    if BUCKET in df.columns:
        return df
    interval = interval_col if interval_col in df.columns else F.lit(None).cast("string")
    return df.withColumn(BUCKET, series_bucket(order_col, interval))


def previous_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                    order_col: str = "timestamp") -> DataFrame:
    """Add ``prev_<c>``: each column's value on the previous row of the series.

    Rows are ordered within ``(series, bucket)``; the first row of a bucket
    takes the last row of the previous non-empty bucket, found by a small
    per-bucket aggregate. No task sees more than one bucket of a series.
    """
    keys = list(keys)
    df = ensure_bucket(df, order_col)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order_col)
    local = df.select("*", *[F.lag(c, 1).over(w).alias(f"_lag_{c}") for c in cols],
                      F.row_number().over(w).alias("_pos"))
    last = df.groupBy(*keys, BUCKET).agg(F.max_by(F.struct(*cols), order_col).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = last.select(*keys, BUCKET, F.lag("_last", 1).over(before).alias("_carry"))
    joined = local.join(carry, on=[*keys, BUCKET], how="inner")
    out = joined.select(
        *[c for c in df.columns],
        *[F.when(F.col("_pos") == 1, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
          for c in cols])
    return out


def running_max(df: DataFrame, keys: Sequence[str], col: str, out: str,
                order_col: str = "timestamp") -> DataFrame:
    """Add ``out``: the running maximum of ``col`` up to each row of the series."""
    keys = list(keys)
    df = ensure_bucket(df, order_col)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local_max", F.max(col).over(w))
    per_bucket = df.groupBy(*keys, BUCKET).agg(F.max(col).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*keys, BUCKET, F.max("_bmax").over(before).alias("_prior_max"))
    return (local.join(prior, on=[*keys, BUCKET], how="inner")
            .withColumn(out, F.greatest("_local_max", "_prior_max"))
            .drop("_local_max", "_prior_max"))
