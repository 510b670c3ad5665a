"""Published bar tables: features, features_plus and labels.

Each is computed per series over blocked row windows (see
:mod:`barsmith.operators.blocks`), so results equal a whole-series window
while no task holds more than ``rows_per_block`` rows of one series.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import MICROS_PER_DAY, nan_safe_gt
from barsmith.functions.timeparse import to_epoch_micros
from barsmith.operators.blocks import (
    BLOCK,
    DEFAULT_ROWS_PER_BLOCK,
    OWNED,
    ROW,
    block_window,
    blocked,
    cut_blocks,
    number_rows,
    running_sum,
)
from barsmith.operators.indicators import (
    FEATURES_HISTORY,
    FEATURES_PLUS_HISTORY,
    bands_and_ranges,
    features,
)
from barsmith.schemas import ALL_FEATURES, BAR_KEYS, FEATURES, FEATURES_PLUS, LABELS

_INTERNAL = (ROW, BLOCK, OWNED)


def _names(schema) -> list[str]:
    return [f.name for f in schema.fields]


def features_table(clean: DataFrame, keys: Sequence[str] = BAR_KEYS,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Return, SMA 24/96, RSI 14, volatility 30 and MACD (SMA form) per clean bar."""
    keys = list(keys)
    b = blocked(clean.select("timestamp", "dt", *keys, "close", *_bucket_of(clean)),
                keys, history=FEATURES_HISTORY, rows_per_block=rows_per_block)
    f = features(b, block_window(keys), keep=("timestamp", "dt", *keys, *_INTERNAL))
    return f.where(F.col(OWNED)).select(*_names(FEATURES))


def _bucket_of(df: DataFrame) -> list[str]:
    return ["_bucket"] if "_bucket" in df.columns else []


def _bands(clean: DataFrame, keys: list[str], lookahead: int, rows_per_block: int) -> DataFrame:
    ohlcv = ("open", "high", "low", "close", "volume")
    b = blocked(clean.select("timestamp", "dt", *keys, *ohlcv, *_bucket_of(clean)),
                keys, history=FEATURES_PLUS_HISTORY, lookahead=lookahead,
                rows_per_block=rows_per_block)
    w = block_window(keys)
    fp = bands_and_ranges(b, w, keep=("timestamp", "dt", *keys, *_INTERNAL))
    if lookahead:
        fp = fp.withColumn("close_fwd1", F.lead("close", 1).over(w))
    return running_sum(fp.where(F.col(OWNED)), "_obv_step", keys, "obv")


def features_plus_table(clean: DataFrame, keys: Sequence[str] = BAR_KEYS,
                        rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Bollinger bands, ATR 14, rolling VWAP 30 and on-balance volume per clean bar."""
    return _bands(clean, list(keys), 0, rows_per_block).select(*_names(FEATURES_PLUS))


def all_features_table(clean: DataFrame, carry: Sequence[str] = (), keys: Sequence[str] = BAR_KEYS,
                       rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The columns of both feature tables per clean bar from one pass over the series.

    ``obv`` is the bar's own step of on-balance volume, for callers that keep the
    running total themselves. ``carry`` columns are appended.
    """
    keys = list(keys)
    ohlcv = ("open", "high", "low", "close", "volume")
    b = blocked(clean.select("timestamp", "dt", *keys, *ohlcv, *carry, *_bucket_of(clean)), keys,
                history=max(FEATURES_HISTORY, FEATURES_PLUS_HISTORY), rows_per_block=rows_per_block)
    w = block_window(keys)
    keep = ("timestamp", "dt", *keys, *carry, *_INTERNAL)
    f = features(b, w, keep=(*keep, *[c for c in ohlcv if c != "close"]))
    found = [c for c in _names(FEATURES) if c not in (*keep, "close")]
    both = bands_and_ranges(f, w, keep=(*keep, *found)).withColumnRenamed("_obv_step", "obv")
    return both.where(F.col(OWNED)).select(*_names(ALL_FEATURES), *carry)


def time_split(ts_col: str, as_of: datetime | str, train_days: int = 365,
               valid_days: int = 90):
    """'train' before as_of - train_days, else 'valid' before as_of - valid_days, else 'test'."""
    as_of_us = to_epoch_micros(as_of)
    us = F.unix_micros(F.col(ts_col))
    return (F.when(us < F.lit(as_of_us - train_days * MICROS_PER_DAY), F.lit("train"))
            .when(us < F.lit(as_of_us - valid_days * MICROS_PER_DAY), F.lit("valid"))
            .otherwise(F.lit("test")))


def labels_table(clean: DataFrame, as_of: datetime | str, train_days: int = 365,
                 valid_days: int = 90, keys: Sequence[str] = BAR_KEYS,
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """features_plus rows with next-bar close, return, direction and split.

    The last bar of a series has an unknown future: its ``close_fwd1`` and
    ``target_ret_1`` are NULL and ``target_up_1`` is 0, so filter on
    ``close_fwd1`` before training.
    """
    fp = _bands(clean, list(keys), 1, rows_per_block)
    fwd = F.col("close_fwd1")
    close = F.col("close")
    labelled = fp.select(
        *[c for c in _names(FEATURES_PLUS)], "close_fwd1",
        F.try_divide(fwd - close, close).alias("target_ret_1"),
        nan_safe_gt(fwd, close).cast("long").alias("target_up_1"),
        time_split("timestamp", as_of, train_days, valid_days).alias("split"),
    )
    return labelled.select(*_names(LABELS))


def features_since(clean: DataFrame, cutoff: datetime | str, keys: Sequence[str] = BAR_KEYS,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """build_features rows with timestamp >= ``cutoff``, equal to a full rebuild.

    Rows are numbered per series; only bars from ``FEATURES_HISTORY`` rows
    before each series' first bar at or after the cutoff are kept as history,
    so the window work covers the refreshed span, not the whole past.
    """
    keys = list(keys)
    cutoff_us = to_epoch_micros(cutoff)
    numbered = number_rows(clean.select("timestamp", "dt", *keys, "close", *_bucket_of(clean)), keys)
    recent = F.unix_micros("timestamp") >= F.lit(cutoff_us)
    first = numbered.where(recent).groupBy(*keys).agg(F.min(ROW).alias("_first"))
    needed = (numbered.join(first, on=keys, how="inner")
              .where(F.col(ROW) >= F.col("_first") - F.lit(FEATURES_HISTORY)).drop("_first"))
    b = cut_blocks(needed, FEATURES_HISTORY, 0, rows_per_block)
    f = features(b, block_window(keys), keep=("timestamp", "dt", *keys, *_INTERNAL))
    return f.where(F.col(OWNED) & recent).select(*_names(FEATURES))
