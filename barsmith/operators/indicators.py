"""Technical indicators over one ordered window per series.

All frames count rows, not time, and include the current row; a frame that
is not yet full simply holds fewer rows (no warm-up NULLs). Means are simple
means: there is no EMA or Wilder smoothing anywhere.

Every function takes ``w``, an ordered ``WindowSpec`` (partitioned by series,
or by series block; see :mod:`barsmith.operators.blocks`), and returns
columns. Ratios use ``try_divide`` so a zero divisor gives NULL under ANSI
mode instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.columns import is_nan_safe_number, nan_safe_gt, nan_safe_lt, strict_greatest

# Rows of history each table needs so that every frame is complete.
FEATURES_HISTORY = 95          # sma_96
FEATURES_PLUS_HISTORY = 29     # vwap_30; obv is a running sum handled apart


def frame(w: WindowSpec, n: int) -> WindowSpec:
    """The last ``n`` rows up to and including the current one."""
    return w.rowsBetween(-(n - 1), 0)


def prev(c: str, w: WindowSpec) -> Column:
    return F.lag(F.col(c), 1).over(w)


def simple_return(close: Column, prev_close: Column) -> Column:
    """(close - previous close) / previous close; NULL on a missing or zero divisor."""
    return F.try_divide(close - prev_close, prev_close)


def sma(c: str | Column, w: WindowSpec, n: int) -> Column:
    return F.avg(F.col(c) if isinstance(c, str) else c).over(frame(w, n))


def gain_loss(diff: Column) -> tuple[Column, Column]:
    """Positive part of a change and the size of its negative part (NULL stays NULL)."""
    gain = F.when(diff.isNotNull(), F.greatest(diff, F.lit(0.0)))
    loss = F.when(diff.isNotNull(), F.greatest(-diff, F.lit(0.0)))
    return gain, loss


def rsi(mean_gain: Column, mean_loss: Column) -> Column:
    """100 - 100 / (1 + mean gain / mean loss); NULL when mean loss is NULL or 0."""
    rs = F.try_divide(mean_gain, mean_loss)
    return F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + rs)


def features(bars: DataFrame, w: WindowSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return, moving averages, RSI, volatility and MACD per bar.

    Input needs ``close``; output holds ``keep`` columns, ``close`` and
    r1, sma_24, sma_96, rsi_14, vol_30, macd_sma, macd_signal_sma.
    """
    close = F.col("close")
    step1 = bars.select(
        *keep, "close",
        prev("close", w).alias("_prev_close"),
    )
    diff = F.col("close") - F.col("_prev_close")
    gain, loss = gain_loss(diff)
    step2 = step1.select(
        *keep, "close",
        simple_return(close, F.col("_prev_close")).alias("r1"),
        gain.alias("_gain"), loss.alias("_loss"),
    )
    step3 = step2.select(
        *keep, "close", "r1",
        sma("close", w, 24).alias("sma_24"),
        sma("close", w, 96).alias("sma_96"),
        rsi(sma("_gain", w, 14), sma("_loss", w, 14)).alias("rsi_14"),
        F.stddev_samp("r1").over(frame(w, 30)).alias("vol_30"),
        (sma("close", w, 12) - sma("close", w, 26)).alias("macd_sma"),
    )
    return step3.select(
        *keep, "close", "r1", "sma_24", "sma_96", "rsi_14", "vol_30", "macd_sma",
        sma("macd_sma", w, 9).alias("macd_signal_sma"),
    )


def true_range(high: Column, low: Column, prev_close: Column) -> Column:
    """Largest of high - low, |high - prev close|, |low - prev close|; NULL without a prev close."""
    return strict_greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))


def obv_step(close: Column, prev_close: Column, volume: Column) -> Column:
    """Signed volume: +volume on a rise, -volume on a fall, 0 otherwise.

    Ties, the first row, a NULL or NaN volume, and a NaN close add 0.
    """
    vol_ok = is_nan_safe_number(volume)
    return (F.when(vol_ok & nan_safe_gt(close, prev_close), volume)
            .when(vol_ok & nan_safe_lt(close, prev_close), -volume)
            .otherwise(F.lit(0.0)))


def bands_and_ranges(bars: DataFrame, w: WindowSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bollinger bands, true range, ATR, rolling VWAP and the signed OBV step.

    Input needs open, high, low, close, volume. Output holds ``keep`` columns,
    OHLCV, bb_mid_20, bb_std_20, bb_dev_20, atr_14, vwap_30, _obv_step,
    bb_low_20, bb_high_20. The running OBV total is added by the caller,
    because it reaches back to the first row of the series.
    """
    ohlcv = ("open", "high", "low", "close", "volume")
    step1 = bars.select(*keep, *ohlcv, prev("close", w).alias("_prev_close"))
    prev_close = F.col("_prev_close")
    step2 = step1.select(
        *keep, *ohlcv,
        true_range(F.col("high"), F.col("low"), prev_close).alias("_tr"),
        obv_step(F.col("close"), prev_close, F.col("volume")).alias("_obv_step"),
    )
    f20 = frame(w, 20)
    f30 = frame(w, 30)
    step3 = step2.select(
        *keep, *ohlcv,
        F.avg("close").over(f20).alias("bb_mid_20"),
        F.stddev_samp("close").over(f20).alias("bb_std_20"),
        F.avg("_tr").over(frame(w, 14)).alias("atr_14"),
        F.try_divide(F.sum(F.col("close") * F.col("volume")).over(f30),
                     F.sum("volume").over(f30)).alias("vwap_30"),
        "_obv_step",
    )
    dev = F.lit(2.0) * F.col("bb_std_20")
    return step3.select(
        *keep, *ohlcv, "bb_mid_20", "bb_std_20", dev.alias("bb_dev_20"), "atr_14", "vwap_30",
        "_obv_step",
        (F.col("bb_mid_20") - dev).alias("bb_low_20"),
        (F.col("bb_mid_20") + dev).alias("bb_high_20"),
    )
