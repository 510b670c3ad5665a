"""Writers for published tables.

* :func:`write_table` replaces a table in full.
* :func:`write_partitions` replaces only the partitions present in the data
  (dynamic partition overwrite), e.g. one ``as_of_date`` of a roll-up or the
  ``dt`` days an incremental refresh recomputed.
* :func:`write_bars` clusters bars by day, series and time (optionally
  partitioned by ``dt``), so readers prune days and skip row groups by symbol.
* :func:`append_rows` appends to a log, creating it when absent.
* :func:`write_version` writes a new immutable version of a table, for tables
  that are read while being replaced. The newest complete one is current.

Every writer first checks the DataFrame against its declared schema, so a
mismatch fails before anything is written.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.schemas import enforce_schema


def _writer(df: DataFrame, schema: StructType | None, name: str) -> DataFrame:
    if schema is not None:
        enforce_schema(df, schema, name)
    return df


def write_table(df: DataFrame, path: str, schema: StructType | None = None,
                partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` in full."""
    w = _writer(df, schema, path).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_partitions(df: DataFrame, path: str, schema: StructType | None,
                     partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for."""
    (_writer(df, schema, path).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_bars(df: DataFrame, path: str, schema: StructType | None = None,
               keys: Sequence[str] = ("symbol", "interval_"), dynamic: bool = False,
               by_day: bool = True) -> None:
    """Write bars clustered by series and time, optionally partitioned by ``dt``.

    Each task writes whole days, or whole series without ``by_day``, and sorts
    them, so that readers skip files and row groups by symbol and time. Spark
    sizes the tasks from the data: it spreads a large day or series over several
    files. Rows are dealt out by hash, not by ranges, as finding the ranges
    would work out ``df`` a second time.
    """
    df = _writer(df, schema, path)
    order = (["dt"] if by_day else []) + list(keys) + ["timestamp"]
    together = ["dt"] if by_day else keys
    laid_out = df.hint("rebalance", *[F.col(c) for c in together]).sortWithinPartitions(*order)
    w = laid_out.write.mode("overwrite")
    if by_day:
        w = w.partitionBy("dt")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def append_rows(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Append rows to the log at ``path`` (created when absent); no deduplication."""
    _writer(df, schema, path).write.mode("append").parquet(path)


def write_version(spark: SparkSession, df: DataFrame, root: str, version: int,
                  schema: StructType | None = None) -> str:
    """Write ``df`` as version ``version`` under ``root``; once complete, it is the current one.

    Earlier versions are left in place, so a reader of the current version is
    never disturbed by the write of the next one.
    """
    path = os.path.join(root, f"v={version:06d}")
    _writer(df, schema, path).write.mode("overwrite").parquet(path)
    return path


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The newest (version, path) under ``root`` that was written to its end, if any.

    Spark adds a ``_SUCCESS`` file as its last step, so a version whose write
    was stopped does not count, and the one before stays current.
    """
    from barsmith.sources.landing import list_tables
    from barsmith.sources.tables import path_exists

    for path in sorted(list_tables(spark, root, prefix="v="), key=_version, reverse=True):
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            return _version(path), path
    return None


def _version(path: str) -> int:
    return int(path.rpartition("v=")[2])
