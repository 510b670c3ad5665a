"""Column expressions shared by the operators.

Everything here returns a ``Column`` made of built-in Spark functions, so it
stays inside whole-stage code generation. Nothing depends on the session
time zone: dates and hours are derived from epoch microseconds, which makes
every result the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar interval codes and their width in seconds.
INTERVAL_SECONDS = {
    "1m": 60,
    "5m": 300,
    "15m": 900,
    "30m": 1800,
    "1h": 3600,
    "4h": 14400,
    "1d": 86400,
}
SUPPORTED_INTERVALS = tuple(INTERVAL_SECONDS)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: str | Column, d: int | Column) -> Column:
    """SQL integral division (``a div b``); exact on longs, no double detour."""
    return F.call_function("div", col_of(c), d if isinstance(d, Column) else F.lit(d))


def interval_seconds(interval: str | Column) -> Column:
    """Width in seconds of an interval code; NULL for an unknown code."""
    c = col_of(interval)
    expr = None
    for code, secs in INTERVAL_SECONDS.items():
        expr = (F.when(c == code, F.lit(secs)) if expr is None
                else expr.when(c == code, F.lit(secs)))
    return expr.cast("long")


def epoch_ns_to_timestamp(ns: str | Column) -> Column:
    """Epoch nanoseconds to a timestamp, truncating to whole microseconds."""
    return F.timestamp_micros(int_div(col_of(ns).try_cast("long"), 1000))


def micros_to_date(micros: str | Column) -> Column:
    """UTC calendar date of an epoch-microsecond value."""
    return F.date_from_unix_date(F.floor(col_of(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return micros_to_date(F.unix_micros(col_of(ts)))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    us = F.unix_micros(col_of(ts))
    return F.pmod(F.floor(us / F.lit(3_600 * MICROS_PER_SECOND)), F.lit(24)).cast("int")


def bucket_start(ts: str | Column, width_seconds: int | Column) -> Column:
    """Start of the epoch-aligned bucket of ``width_seconds`` holding ``ts``."""
    w = (width_seconds if isinstance(width_seconds, Column) else F.lit(width_seconds)).cast("long")
    w_us = w * F.lit(MICROS_PER_SECOND)
    us = F.unix_micros(col_of(ts))
    return F.timestamp_micros(F.floor(us / w_us).cast("long") * w_us)


def finite(c: str | Column) -> Column:
    """True when the value is a non-NULL, non-NaN, non-infinite number."""
    x = col_of(c)
    return (x.isNotNull() & ~F.isnan(x)
            & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))))


def is_nan_safe_number(c: str | Column) -> Column:
    """True when the value is non-NULL and not NaN."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x)


def nan_safe_gt(a: str | Column, b: str | Column) -> Column:
    """``a > b`` that is false when either side is NULL or NaN.

    Spark orders NaN above every number, so a plain comparison would read a
    NaN close as a rise.
    """
    x, y = col_of(a), col_of(b)
    return F.coalesce(is_nan_safe_number(x) & is_nan_safe_number(y) & (x > y), F.lit(False))


def nan_safe_lt(a: str | Column, b: str | Column) -> Column:
    x, y = col_of(a), col_of(b)
    return F.coalesce(is_nan_safe_number(x) & is_nan_safe_number(y) & (x < y), F.lit(False))


def strict_greatest(*cols: str | Column) -> Column:
    """``greatest`` that is NULL as soon as any argument is NULL.

    Spark's ``greatest`` skips NULLs; the true range of a bar must instead be
    undefined when the previous close is missing.
    """
    cs = [col_of(c) for c in cols]
    any_null = None
    for c in cs:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(any_null, F.lit(None).cast("double")).otherwise(F.greatest(*cs))
