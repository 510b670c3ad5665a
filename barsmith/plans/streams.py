"""Streaming jobs run to completion over an input folder.

Each call streams the input table through its Structured Streaming job in a
fresh run folder (see :mod:`barsmith.sinks.workspace`) and returns the
maintained table. Pointing the same classes at a live landing folder with a
fixed run folder keeps the tables up to date continuously.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import SNAPSHOT
from barsmith.sinks.workspace import new_run_dir
from barsmith.sources.tables import read_table, table_path
from barsmith.streaming.bars import (
    CleanBarsStream,
    LatestBarStream,
    Resampled4hStream,
    RunningObvStream,
    SnapshotStream,
)
from barsmith.streaming.features import FeaturesStream
from barsmith.streaming.final_bars import FinalBarsStream
from barsmith.streaming.freshness import FreshnessAlertStream
from barsmith.streaming.ingest import LandResponsesStream


def stream_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars maintained from streaming landed files (newest load wins)."""
    return CleanBarsStream(spark, new_run_dir(spark, "stream_clean_bars")).run(
        table_path(data_dir, "landing_bars"))


def stream_resample_4h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-hour bars maintained from streaming hourly bars."""
    return Resampled4hStream(spark, new_run_dir(spark, "stream_resample_4h")).run(
        table_path(data_dir, "landing_bars"))


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All indicators of every clean bar, maintained from streaming landed files."""
    return FeaturesStream(spark, new_run_dir(spark, "stream_features")).run(
        table_path(data_dir, "landing_bars"))


def stream_final_bars_4h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-hour bars published once each, when loads have ceased to revise them."""
    stream = FinalBarsStream(spark, new_run_dir(spark, "stream_final_bars_4h"))
    stream.run(table_path(data_dir, "landing_bars"))
    return stream.table(ended=True)


def stream_running_obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' on-balance volume at its latest bar, maintained from streaming bars."""
    return RunningObvStream(spark, new_run_dir(spark, "stream_running_obv")).run(
        table_path(data_dir, "landing_bars"))


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' newest clean bar, maintained from streaming bars."""
    return LatestBarStream(spark, new_run_dir(spark, "stream_latest_bar")).run(
        table_path(data_dir, "landing_bars"))


def stream_snapshot_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history merged from streaming landed loads."""
    return SnapshotStream(spark, new_run_dir(spark, "stream_snapshot_cdc")).run(
        table_path(data_dir, "landing_bars"))


def stream_land_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows decoded from streaming exchange responses."""
    orders = read_table(spark, data_dir, "backfill_orders")
    return LandResponsesStream(spark, new_run_dir(spark, "stream_land_decode"), orders).run(
        table_path(data_dir, "kline_responses"))


def stream_freshness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness status changes per source, maintained from the streaming log."""
    return FreshnessAlertStream(spark, new_run_dir(spark, "stream_freshness_alerts")).run(
        table_path(data_dir, "freshness_log"))


def compacted_history(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream landed files into the clean bars and the revision history, and compact both logs.

    Later calls go on from the checkpoints under ``root``. Returns the compacted history.
    """
    clean = CleanBarsStream(spark, os.path.join(root, "clean"))
    history = SnapshotStream(spark, os.path.join(root, "history"))
    for stream in (clean, history):
        stream.run(source, max_files_per_trigger)
        stream.compact()
    return history.compaction.read()[0].select(*SNAPSHOT.fieldNames())
