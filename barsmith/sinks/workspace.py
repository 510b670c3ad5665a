"""Where jobs that must write (streams, builds) keep their tables.

The shared folder is the cluster's ``spark.checkpoint.dir``. Without one, only
a session on a single machine may use its warehouse folder: on a cluster each
executor would write to its own disk. Each run takes its own sub-folder, so
runs never clobber each other's tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables written by jobs of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if spark.sparkContext.master.split("[")[0] == "local":
        return spark.conf.get("spark.sql.warehouse.dir")
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` under :func:`work_root`."""
    return os.path.join(work_root(spark), "barsmith", f"{name}-{uuid.uuid4().hex[:12]}")


def stage(spark: SparkSession, df, name: str):
    """Write ``df`` to a fresh folder under the shared work root and read it back.

    Cuts the lineage of an intermediate result that several later steps read,
    so it is computed once, and a lost executor recomputes only from the
    stored files.
    """
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
