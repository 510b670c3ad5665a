"""Numbers for the rows of a stored table, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(stored: DataFrame, group: str, order: Column) -> DataFrame:
    """``stored`` with ``place``, counted from 0 within each group, and ``size``, the group's rows.

    The files must hold ascending ranges of (group, order), as sorted output
    has them. A row's place is then its place in its file, moved on by the rows
    of the files before. Groups must not be null.
    """
    rows = stored.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    runs = rows.groupBy(group, "file").agg(F.min(order).alias("least"), F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("least").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(group, "file", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return rows.join(runs, [group, "file"]).select(*stored.columns, (F.col("row") + F.col("shift")).alias("place"), "size")
