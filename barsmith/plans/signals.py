"""Jobs that serve models and dashboards: daily and as-of features, a backtest, predictions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.columns import MICROS_PER_SECOND, micros_to_date
from barsmith.operators.asof import newest_known
from barsmith.operators.backtest import macd_backtest
from barsmith.operators.marts import features_table
from barsmith.operators.ml import fit_direction_model, score_rows, training_rows, usable_rows
from barsmith.plans.bars import AS_OF, build_features, build_labels, clean, resample_daily_bars
from barsmith.schemas import FEATURES, PREDICTIONS
from barsmith.sinks.workspace import new_run_dir, stage
from barsmith.sinks.writers import write_bars, write_table

_HOUR = 3600 * MICROS_PER_SECOND


def features_daily(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The build_features indicators over daily bars resampled from hourly ones; written to ``path``, replacing it."""
    path = path or new_run_dir(spark, "features_daily")
    write_bars(features_table(resample_daily_bars(spark, data_dir).drop("n_bars")), path, FEATURES, keys=("symbol",), by_day=False)
    return spark.read.schema(FEATURES).parquet(path)


def features_multi_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly features, each with the newest daily features known when its bar ends.

    An hourly bar is known an hour after its start and a daily one a day after,
    so only the bar of 23:00 sees its own day.
    """
    values = [f.name for f in FEATURES if f.name not in ("timestamp", "dt", "symbol", "interval_")]
    hourly = features_table(clean(spark, data_dir, bucketed=True).where(F.col("interval_") == "1h")).drop("interval_")
    daily = features_daily(spark, data_dir).select("symbol", F.col("dt").alias("day"), *[F.col(c).alias(f"day_{c}") for c in values])
    ends_on = micros_to_date(F.unix_micros("timestamp") + _HOUR)
    return newest_known(hourly, daily, ["symbol"], ends_on, F.date_add("day", 1)).select(
        *hourly.columns[:2], "symbol", *values, "day", *[f"day_{c}" for c in values])


def backtest_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the MACD signal would have earned on each series, beside buying and holding."""
    return macd_backtest(build_features(spark, data_dir))


def score_next_direction(spark: SparkSession, data_dir: str, root: str | None = None, as_of: str = AS_OF,
                         train_days: int = 200, valid_days: int = 60) -> DataFrame:
    """Probability that the next close is higher, for every bar with complete features.

    The model is fitted on the training split, stored under ``root`` and loaded
    again to score all rows; the prediction table beside it is replaced.
    """
    root = root or new_run_dir(spark, "next_direction")
    rows = stage(spark, usable_rows(build_labels(spark, data_dir, as_of, train_days, valid_days)), "labels")
    model = os.path.join(root, "model")
    fit_direction_model(training_rows(rows).where(F.col("split") == "train")).write().overwrite().save(model)
    table = os.path.join(root, "predictions")
    write_table(score_rows(rows, model), table, PREDICTIONS)
    return spark.read.schema(PREDICTIONS).parquet(table)
