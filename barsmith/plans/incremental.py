"""Restartable daily refresh of the features table from a cutoff onwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.functions.timeparse import to_utc_datetime
from barsmith.operators.marts import features_since
from barsmith.plans.bars import clean
from barsmith.schemas import FEATURES
from barsmith.sinks.writers import write_bars

# Default start of the refreshed span.
CUTOFF = "2024-12-01T00:00:00Z"


def refresh_features_incremental(spark: SparkSession, data_dir: str,
                                 cutoff: str = CUTOFF) -> DataFrame:
    """build_features rows at or after ``cutoff``, computed with earlier bars as history."""
    return features_since(clean(spark, data_dir, bucketed=True), cutoff)


def refresh_features_table(spark: SparkSession, data_dir: str, features_path: str,
                           cutoff: str = CUTOFF) -> DataFrame:
    """Overwrite only the ``dt`` partitions from the day of ``cutoff`` on, and return their rows.

    The table is partitioned by ``dt``, as the nightly build writes it. Whole
    days are replaced, so the refresh starts at the cutoff's midnight (UTC);
    days that have no bars any more are overwritten with nothing. Earlier days
    are untouched, and a rerun after a stop gives the same table.
    """
    first_day = to_utc_datetime(cutoff).date()
    recent = F.col("dt") >= F.lit(first_day)
    fresh = refresh_features_incremental(spark, data_dir, f"{first_day}T00:00:00Z")
    stored = spark.read.schema(FEATURES).parquet(features_path)
    emptied = stored.where(recent).select("dt").distinct().join(fresh.select("dt").distinct(), "dt", "left_anti").collect()
    write_bars(fresh, features_path, FEATURES, dynamic=True)
    nothing = spark.createDataFrame([], StructType([f for f in FEATURES if f.name != "dt"]))
    for row in emptied:
        nothing.write.mode("overwrite").parquet(f"{features_path}/dt={row['dt']}")
    return spark.read.schema(FEATURES).parquet(features_path).where(recent)
