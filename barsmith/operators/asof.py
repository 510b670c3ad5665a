"""As-of joins without look-ahead: each row gets the newest daily row known at its time.

A daily row holds from the day on which it becomes known until the next one
does. Written out, that is one row per series and day, so the as-of join is an
equality join: no task orders a series, and a day without a daily row of its
own still finds the one before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = "_known_on"


def by_day(daily: DataFrame, keys: Sequence[str], last_day: DataFrame, known_on: Column) -> DataFrame:
    """``daily`` with a row for each day (``_known_on``) on which it is the newest known one.

    ``known_on`` is the first such day of a row, and ``last_day`` has the last
    day that anyone asks for, by ``keys``, in the column ``_known_on``.
    """
    keys = list(keys)
    first = daily.withColumn("_first", known_on)
    following = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_first"))
    spans = first.withColumn("_next", following).join(last_day.withColumnRenamed(DAY, "_last"), on=keys)
    until = F.least(F.coalesce(F.date_sub("_next", 1), F.col("_last")), F.col("_last"))
    return (spans.withColumn("_until", until).where(F.col("_until") >= F.col("_first"))
            .select(*daily.columns, F.explode(F.sequence("_first", "_until")).alias(DAY)))


def newest_known(rows: DataFrame, daily: DataFrame, keys: Sequence[str], asked_on: Column, known_on: Column) -> DataFrame:
    """``rows`` with the columns of the newest daily row whose ``known_on`` is not after ``asked_on``.

    Rows without such a daily row are kept, with NULLs. Apart from ``keys``, the
    two must not share column names.
    """
    asked = rows.withColumn(DAY, asked_on)
    last_day = asked.groupBy(*keys).agg(F.max(DAY).alias(DAY))
    return asked.join(by_day(daily, keys, last_day, known_on), on=[*keys, DAY], how="left").drop(DAY)
