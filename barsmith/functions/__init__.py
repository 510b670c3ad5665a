"""Column-level helpers built only from Spark's built-in functions."""

from barsmith.functions.columns import (
    INTERVAL_SECONDS,
    SUPPORTED_INTERVALS,
    bucket_start,
    epoch_ns_to_timestamp,
    finite,
    int_div,
    interval_seconds,
    is_nan_safe_number,
    micros_to_date,
    nan_safe_gt,
    nan_safe_lt,
    strict_greatest,
    utc_date,
    utc_hour,
)
from barsmith.functions.timeparse import parse_instant

__all__ = [
    "INTERVAL_SECONDS",
    "SUPPORTED_INTERVALS",
    "bucket_start",
    "epoch_ns_to_timestamp",
    "finite",
    "int_div",
    "interval_seconds",
    "is_nan_safe_number",
    "micros_to_date",
    "nan_safe_gt",
    "nan_safe_lt",
    "parse_instant",
    "strict_greatest",
    "utc_date",
    "utc_hour",
]
