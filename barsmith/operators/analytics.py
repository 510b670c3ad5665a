"""Reports over clean bars and their indicators.

Per-series reports never put a whole series in one task: row-to-row steps
(gaps, returns) use :func:`barsmith.operators.blocks.previous_values` and
running extremes use :func:`barsmith.operators.blocks.running_max`. Per-day
rankings partition by day, which holds at most one row per symbol.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import (
    MICROS_PER_SECOND,
    interval_seconds,
    is_nan_safe_number,
    nan_safe_gt,
    nan_safe_lt,
    utc_hour,
)
from barsmith.functions.timeparse import to_epoch_micros
from barsmith.operators.blocks import previous_values, running_max
from barsmith.schemas import BAR_KEYS

SERIES = list(BAR_KEYS)


def gaps(clean: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Missing-bar gaps between consecutive bars of each series.

    With interval width ``w`` and distance ``d`` between two bars, a gap of
    ``floor(d / w) - 1`` bars runs from ``prev + w`` to ``ts - w``.
    """
    keys = list(keys)
    with_prev = previous_values(clean.select(*keys, "timestamp"), keys, ["timestamp"])
    w_us = interval_seconds("interval_") * F.lit(MICROS_PER_SECOND)
    d_us = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    missing = F.floor(d_us / w_us).cast("long") - 1
    return (with_prev.where(F.col("prev_timestamp").isNotNull() & (d_us > w_us))
            .select(*keys,
                    F.timestamp_micros(F.unix_micros("prev_timestamp") + w_us).alias("gap_start"),
                    F.timestamp_micros(F.unix_micros("timestamp") - w_us).alias("gap_end"),
                    missing.alias("missing_bars"))
            .where(F.col("missing_bars") > 0))


def daily_coverage(clean: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Bars per series and UTC day against the number a full day holds."""
    width = interval_seconds("interval_")
    expected = F.when(width.isNotNull(), F.greatest(F.lit(1).cast("long"),
                                                    F.floor(F.lit(86_400) / width).cast("long")))
    return (clean.groupBy(*keys, "dt").agg(F.count(F.lit(1)).alias("n_bars"))
            .select(*keys, "dt", "n_bars", expected.alias("expected"),
                    (F.col("n_bars") / expected).alias("completeness")))


def latest_per_series(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Each series' row with the latest timestamp (a partial aggregate, no window)."""
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), "timestamp").alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def last_rows(df: DataFrame, n: int, keys: Sequence[str] = SERIES) -> DataFrame:
    """Each series' newest ``n`` rows; tasks drop older ones before the shuffle."""
    newest_first = Window.partitionBy(*keys).orderBy(F.col("timestamp").desc())
    return df.withColumn("_back", F.row_number().over(newest_first)).where(F.col("_back") <= n).drop("_back")


def age_seconds(ts: Column, as_of: datetime | str) -> Column:
    return (F.lit(to_epoch_micros(as_of)) - F.unix_micros(ts)) / F.lit(1_000_000.0)


def drawdowns(clean: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Largest peak-to-trough fall of close per series, with peak and trough times.

    While the highest close so far is zero, there is nothing to fall from: the drawdown is 0.
    """
    keys = list(keys)
    closes = clean.where(is_nan_safe_number("close")).select(*keys, "timestamp", "close")
    peaked = running_max(closes, keys, "close", "peak")
    dd = peaked.withColumn("drawdown", F.coalesce(F.try_divide("close", "peak") - F.lit(1.0), F.lit(0.0)))
    trough = dd.groupBy(*keys).agg(
        F.min_by(F.struct("timestamp", "peak", "drawdown"),
                 F.struct("drawdown", "timestamp")).alias("_t"))
    trough = trough.select(*keys, F.col("_t.timestamp").alias("trough_ts"),
                           F.col("_t.peak").alias("_peak"), F.col("_t.drawdown").alias("max_drawdown"))
    peaks = (closes.join(trough, on=keys, how="inner")
             .where((F.col("close") == F.col("_peak")) & (F.col("timestamp") <= F.col("trough_ts")))
             .groupBy(*keys).agg(F.min("timestamp").alias("peak_ts")))
    return (trough.join(peaks, on=keys, how="inner")
            .select(*keys, "max_drawdown", "peak_ts", "trough_ts"))


def top_per_day(df: DataFrame, value: str, n: int, descending: bool = True,
                tie: str = "symbol") -> DataFrame:
    """The ``n`` rows per ``dt`` with the largest (or smallest) ``value``, ranked 1..n."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy("dt").orderBy(order, F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def band_breaks(fp: DataFrame) -> DataFrame:
    """Bars closing above their upper or below their lower Bollinger band."""
    above = nan_safe_gt("close", "bb_high_20")
    below = nan_safe_lt("close", "bb_low_20")
    return (fp.where(above | below)
            .select("symbol", "interval_", "timestamp", "close", "bb_low_20", "bb_high_20",
                    F.when(above, F.lit("above")).otherwise(F.lit("below")).alias("side")))


def spikes(features_with_prev: DataFrame, k: float) -> DataFrame:
    """Bars whose |r1| exceeds ``k`` times the previous bar's 30-bar volatility."""
    r1, pv = F.col("r1"), F.col("prev_vol")
    ok = is_nan_safe_number(r1) & is_nan_safe_number(pv) & (pv != 0)
    return (features_with_prev.where(F.coalesce(ok & (F.abs(r1) > F.lit(k) * pv), F.lit(False)))
            .select("symbol", "interval_", "timestamp", "r1", "prev_vol",
                    (r1 / pv).alias("z")))


def hourly_returns(clean_1h: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """r1 of each clean bar from the previous bar of its series."""
    with_prev = previous_values(clean_1h, keys, ["close"])
    return with_prev.withColumn(
        "r1", F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close")))


def intraday(returns: DataFrame) -> DataFrame:
    """Bars, mean return and mean volume per symbol and UTC hour of day."""
    return (returns.groupBy("symbol", utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_bars"), F.avg("r1").alias("mean_r1"),
                 F.avg("volume").alias("mean_volume")))


def null_profile(features: DataFrame, columns: Sequence[str],
                 keys: Sequence[str] = SERIES) -> DataFrame:
    """Rows and NULL rows per series and feature column (NaN is not NULL)."""
    agg = features.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"_n_{c}").alias("n")) for c in columns])
    return (agg.select(*keys, "rows", F.explode(pairs).alias("_p"))
            .select(*keys, F.col("_p.c").alias("column_name"), "rows",
                    F.col("_p.n").alias("null_rows")))
