"""Reading landed bar files and other stored tables.

Landed files are laid out as ``<root>/symbol=<s>/interval=<i>/run_date=<d>/``
(see :func:`barsmith.plans.ingest.write_landing`). They are read with a
declared schema, partition columns included, so ``interval=1d`` stays the
string ``"1d"`` instead of being inferred as a number, and epoch-nanosecond
times stay longs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.schemas import LANDED, LANDING
from barsmith.sources.tables import path_exists


def scan_landing(spark: SparkSession, root: str) -> DataFrame:
    """All landed loads under ``root`` as one landing table, overlaps included.

    ``file_row`` is the row's position in its file (arrival order), and the
    result has the columns of the ``landing_bars`` table.
    """
    landed = spark.read.schema(LANDED).option("basePath", root).parquet(root)
    return landed.select(
        *[F.col(f.name) for f in LANDING.fields if f.name not in ("file_row",)],
        F.col("_metadata.row_index").cast(LANDING["file_row"].dataType).alias("file_row"))


def scan_folders(spark: SparkSession, root: str) -> DataFrame:
    """Raw-bar input from a store laid out as ``<root>/<symbol>/<interval>/<date>/data.parquet``.

    ``root`` may be any folder above the files. The run date is the folder that
    holds a file; symbol and interval come from the file's own columns, as folder
    names may be spelt otherwise. Files with other names are ignored.
    """
    inside = StructType([f for f in LANDING.fields if f.name not in ("run_date", "file_row")])
    files = (spark.read.schema(inside).option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "data.parquet").parquet(root))
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return files.select("*", folder.cast("date").alias("run_date"))


def list_tables(spark: SparkSession, root: str, name: str | None = None,
                prefix: str | None = None) -> list[str]:
    """Table folders under ``root`` named exactly ``name`` or starting with ``prefix``."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hroot):
        base = status.getPath().getName()
        if not status.isDirectory() or base.startswith(("_", ".")):
            continue
        if (name is not None and base == name) or (prefix is not None and base.startswith(prefix)):
            found.append(os.path.join(root, base))
    return sorted(found)
