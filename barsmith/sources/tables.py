"""Readers for the project's input tables.

Each input table is one Parquet dataset (a file or a folder) named
``<table>.parquet`` under a data folder. It is read with its declared
schema so nothing is inferred and column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import INPUTS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = INPUTS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or give a typed empty table when it does not exist."""
    path = table_path(data_dir, name)
    if _exists(spark, path):
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], INPUTS[name])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    return _exists(spark, path)
