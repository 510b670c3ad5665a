"""Declared schemas of every table the library reads or publishes.

Published tables have fixed schemas: a writer refuses a DataFrame whose
column names, order or types differ (see ``enforce_schema``). Inputs are
read with these schemas instead of inferring them, which keeps partition
values such as ``interval=1d`` as strings and epoch-nanosecond longs as longs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Column types used by the tables, by their SQL names.
_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "BOOLEAN": BooleanType(),
    "ARRAY<STRING>": ArrayType(StringType()),
    "ARRAY<DATE>": ArrayType(DateType()),
}


def columns(spec: str) -> StructType:
    """A flat, nullable schema from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name.strip().upper()], True))
    return StructType(fields)

BAR_KEYS = ("symbol", "interval_")

LANDING = columns(
    "timestamp BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "symbol STRING, interval STRING, source STRING, run_date DATE, file_row BIGINT")

LANDED = columns(
    "order_id BIGINT, timestamp BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume DOUBLE, symbol STRING, interval STRING, source STRING, run_date DATE")

RAW = columns(
    "timestamp TIMESTAMP, dt DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume DOUBLE, symbol STRING, interval_ STRING, source STRING, run_date DATE")

CLEAN = columns(
    "timestamp TIMESTAMP, dt DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume DOUBLE, symbol STRING, interval_ STRING")

BACKFILLED = columns(
    "timestamp TIMESTAMP, dt DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume DOUBLE, symbol STRING, interval_ STRING, backfilled BOOLEAN")

# Planned requests without an answer; their symbols are not loaded.
REFUSED = columns(
    "order_id BIGINT, symbol STRING, interval STRING, chunk_no INT, start_ms BIGINT, end_ms BIGINT, "
    "attempts BIGINT, last_status INT")

PREDICTIONS = columns("symbol STRING, interval_ STRING, timestamp TIMESTAMP, split STRING, prob_up DOUBLE")

BARS_RESAMPLED = columns(
    "timestamp TIMESTAMP, dt DATE, symbol STRING, interval_ STRING, open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, volume DOUBLE, source STRING")

# Four-hour bars as they were published, with the run date that did so.
FINAL_BARS = StructType([*BARS_RESAMPLED.fields, *columns("published_on DATE").fields])

FEATURES = columns(
    "timestamp TIMESTAMP, dt DATE, symbol STRING, interval_ STRING, close DOUBLE, r1 DOUBLE, "
    "sma_24 DOUBLE, sma_96 DOUBLE, rsi_14 DOUBLE, vol_30 DOUBLE, macd_sma DOUBLE, "
    "macd_signal_sma DOUBLE")

FEATURES_PLUS = columns(
    "timestamp TIMESTAMP, dt DATE, symbol STRING, interval_ STRING, open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, volume DOUBLE, bb_mid_20 DOUBLE, bb_std_20 DOUBLE, "
    "bb_dev_20 DOUBLE, atr_14 DOUBLE, vwap_30 DOUBLE, obv DOUBLE, bb_low_20 DOUBLE, "
    "bb_high_20 DOUBLE")

# The columns of both feature tables.
ALL_FEATURES = StructType([*FEATURES_PLUS.fields[:9], *FEATURES.fields[5:], *FEATURES_PLUS.fields[9:]])

LABELS = columns(
    "timestamp TIMESTAMP, dt DATE, symbol STRING, interval_ STRING, close DOUBLE, open DOUBLE, "
    "high DOUBLE, low DOUBLE, volume DOUBLE, bb_mid_20 DOUBLE, bb_std_20 DOUBLE, "
    "bb_dev_20 DOUBLE, atr_14 DOUBLE, vwap_30 DOUBLE, obv DOUBLE, bb_low_20 DOUBLE, "
    "bb_high_20 DOUBLE, close_fwd1 DOUBLE, target_ret_1 DOUBLE, target_up_1 BIGINT, "
    "split STRING")

SNAPSHOT = columns(
    "timestamp TIMESTAMP, dt DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume DOUBLE, symbol STRING, interval_ STRING, scd_id STRING, updated_at TIMESTAMP, "
    "valid_from TIMESTAMP, valid_to TIMESTAMP")

# The history as it is kept between runs: each version lists the loads that delivered it.
HISTORY = StructType([*SNAPSHOT.fields, *columns("runs ARRAY<DATE>").fields])

# A bar as one load delivered it.
COPY = columns(
    "timestamp TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "symbol STRING, interval_ STRING, run_date DATE")

FRESHNESS_LOG = columns(
    "source_name STRING, max_loaded_at TIMESTAMP, generated_at TIMESTAMP, status STRING, "
    "max_loaded_at_time_ago_in_s BIGINT, criteria STRING")

FRESHNESS_HISTORY = columns(
    "generated_at TIMESTAMP_NTZ, source_name STRING, status STRING, max_loaded_at TIMESTAMP, "
    "hours_since_last_load DOUBLE")

FAILURE_ROLLUP = columns(
    "as_of_date DATE, test_name STRING, model_name STRING, failed_rows BIGINT")

KLINE_RESPONSES = columns(
    "response_id BIGINT, order_id BIGINT, symbol STRING, interval STRING, start_ms BIGINT, "
    "end_ms BIGINT, attempt INT, requested_at TIMESTAMP, http_status INT, payload STRING")

BACKFILL_ORDERS = columns(
    "order_id BIGINT, symbols ARRAY<STRING>, interval STRING, start_text STRING, "
    "end_text STRING, lookback_days INT, placed_at TIMESTAMP, prefix STRING")

WATCHLIST = columns(
    "series_id BIGINT, symbol STRING, interval STRING, source STRING, active BOOLEAN, "
    "added_at TIMESTAMP")

FRESHNESS_REPORTS = columns("report_id BIGINT, path STRING, body STRING")

# Schemas of the project's input tables, by table name.
INPUTS = {
    "landing_bars": LANDING,
    "kline_responses": KLINE_RESPONSES,
    "backfill_orders": BACKFILL_ORDERS,
    "watchlist": WATCHLIST,
    "freshness_reports": FRESHNESS_REPORTS,
    "freshness_log": FRESHNESS_LOG,
}


class SchemaMismatch(ValueError):
    """A DataFrame does not have the columns or types its table declares."""


def schema_diff(actual: StructType, declared: StructType) -> list[str]:
    """Human-readable differences between two schemas (names, order, types)."""
    problems = []
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    a_names = [n for n, _ in a]
    d_names = [n for n, _ in d]
    for n in d_names:
        if n not in a_names:
            problems.append(f"missing column {n}")
    for n in a_names:
        if n not in d_names:
            problems.append(f"unexpected column {n}")
    a_types = dict(a)
    for n, t in d:
        if n in a_types and a_types[n] != t:
            problems.append(f"column {n} is {a_types[n]}, declared {t}")
    if not problems and a_names != d_names:
        problems.append(f"column order {a_names} differs from declared {d_names}")
    return problems


def enforce_schema(df: DataFrame, declared: StructType, name: str = "table") -> DataFrame:
    """Return ``df`` unchanged if it matches ``declared`` exactly, else raise.

    Unlike ``DataFrame.to``, nothing is cast, dropped or filled in: a
    mismatch is an error raised before any data is written.
    """
    problems = schema_diff(df.schema, declared)
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df
