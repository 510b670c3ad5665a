"""Backtest of a long-or-flat signal: what its positions would have earned.

A position is held from one bar to the next, so each bar is judged together
with the one before it, which :func:`~barsmith.operators.blocks.previous_values`
finds without sorting a series in one task. Growth is a product of factors. It
is aggregated as such, not as a sum of logarithms, so factors of zero or below
(prices at or below zero) count as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import finite, is_nan_safe_number
from barsmith.operators.blocks import previous_values
from barsmith.schemas import BAR_KEYS

#: By how much the MACD must exceed its signal, as a share of the price: less is rounding.
MARGIN = 1e-9


def macd_backtest(features: DataFrame) -> DataFrame:
    """Per series: n_bars, n_long, n_entries, growth, hold_growth and hit_rate of the MACD signal.

    Long while the MACD exceeds its signal line, else flat; no costs and no
    short sales. Bars without a finite return to the next bar are left out, and
    series without any other bar give no row.
    """
    held = previous_values(features.select(*BAR_KEYS, "timestamp", "close", "macd_sma", "macd_signal_sma"),
                           BAR_KEYS, ("timestamp", "close", "macd_sma", "macd_signal_sma"))
    lead = F.col("prev_macd_sma") - F.col("prev_macd_signal_sma")
    positions = held.select(
        *BAR_KEYS, F.col("prev_timestamp").alias("timestamp"),
        F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close")).alias("ret"),
        F.coalesce(is_nan_safe_number(lead) & (lead > MARGIN * F.abs("prev_close")), F.lit(False)).alias("long"),
    ).where(F.col("timestamp").isNotNull() & finite("ret"))
    steps = previous_values(positions, BAR_KEYS, ("long",))
    factor, one = 1 + F.col("ret"), F.lit(1.0)
    return steps.groupBy(*BAR_KEYS).agg(
        F.count("*").alias("n_bars"),
        F.count_if("long").alias("n_long"),
        F.count_if(F.col("long") & ~F.coalesce("prev_long", F.lit(False))).alias("n_entries"),
        F.coalesce(F.product(F.when(F.col("long"), factor)), one).alias("growth"),
        F.product(factor).alias("hold_growth"),
        F.avg(F.when(F.col("long"), (F.col("ret") > 0).cast("double"))).alias("hit_rate"))
