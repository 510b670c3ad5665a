"""Bar-building jobs: landed files -> raw, clean, resampled, features, labels.

Each job takes a Spark session and the folder holding the input tables and
returns the result as a lazy DataFrame; writing it is left to
:mod:`barsmith.sinks` (see :mod:`barsmith.plans.nightly`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.bars import clean_bars, clean_bars_bucketed, raw_bars, raw_table
from barsmith.operators.blocks import DEFAULT_ROWS_PER_BLOCK
from barsmith.operators.marts import features_plus_table, features_table, labels_table
from barsmith.operators.resample import resample_bars
from barsmith.sources.tables import read_table

# Defaults of the published tables.
AS_OF = "2025-01-01T00:00:00Z"     # reference time of checks, splits and ages
TRAIN_DAYS = 365
VALID_DAYS = 90
BAR_SOURCE = "spotfeed"            # source code written on bars built here


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_bars")


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_bars(landing(spark, data_dir))


def clean(spark: SparkSession, data_dir: str, bucketed: bool = False) -> DataFrame:
    r = raw(spark, data_dir)
    return clean_bars_bucketed(r) if bucketed else clean_bars(r)


def build_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows typed into the raw bar table (repeats and NULLs kept)."""
    return raw_table(landing(spark, data_dir))


def build_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bar: newest load wins, bars with a missing price dropped."""
    return clean(spark, data_dir)


def hourly_clean(spark: SparkSession, data_dir: str, interval: str = "1h") -> DataFrame:
    return clean(spark, data_dir).where(F.col("interval_") == interval)


def build_bars_4h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hourly bars resampled to epoch-aligned 4-hour bars per symbol."""
    return resample_bars(hourly_clean(spark, data_dir), 4 * 3600, "4h", expected=4,
                         source=BAR_SOURCE)


def resample_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hourly bars resampled to UTC daily bars per symbol, with bar counts."""
    return resample_bars(hourly_clean(spark, data_dir), 86400, "1d", expected=24,
                         with_count=True)


def resample_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean one-minute bars resampled to hourly bars per symbol, with bar counts."""
    return resample_bars(hourly_clean(spark, data_dir, "1m"), 3600, "1h", expected=60,
                         with_count=True)


def build_features(spark: SparkSession, data_dir: str,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Return, SMA 24/96, RSI 14, volatility 30 and MACD per clean bar of every series."""
    return features_table(clean(spark, data_dir, bucketed=True), rows_per_block=rows_per_block)


def build_features_plus(spark: SparkSession, data_dir: str,
                        rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Bollinger bands, ATR, rolling VWAP and on-balance volume per clean bar."""
    return features_plus_table(clean(spark, data_dir, bucketed=True), rows_per_block=rows_per_block)


def build_labels(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                 train_days: int = TRAIN_DAYS, valid_days: int = VALID_DAYS,
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """features_plus rows with next-bar return, direction label and time split."""
    return labels_table(clean(spark, data_dir, bucketed=True), as_of, train_days, valid_days,
                        rows_per_block=rows_per_block)


def features_on_4h(spark: SparkSession, data_dir: str,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The build_features indicators over the resampled 4-hour bars."""
    return features_table(build_bars_4h(spark, data_dir), rows_per_block=rows_per_block)
