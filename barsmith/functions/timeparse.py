"""Parsing of ISO-8601 time text into instants.

Order files and freshness reports carry times in mixed forms: ``...Z``,
``...+02:00``, a naive ``2024-04-16 13:00:00`` and a bare ``2024-03-23``.
A zone designator is honoured; text without one is read as UTC, never in the
session or host zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.columns import col_of

_HAS_ZONE = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def parse_instant(text: str | Column) -> Column:
    """ISO time text to a timestamp; naive or date-only text means UTC.

    Unparsable text gives NULL.
    """
    t = F.trim(col_of(text))
    with_time = F.when(t.rlike(_DATE_ONLY), F.concat(t, F.lit("T00:00:00"))).otherwise(t)
    zoned = F.when(with_time.rlike(_HAS_ZONE), with_time).otherwise(F.concat(with_time, F.lit("Z")))
    return F.regexp_replace(zoned, "^(\\S+) (\\S+)$", "$1T$2").try_cast("timestamp")


def to_epoch_micros(value) -> int:
    """Epoch microseconds of a Python datetime or ISO text (naive means UTC)."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00").replace("z", "+00:00")
        if len(text) == 10:
            text += "T00:00:00"
        value = _dt.datetime.fromisoformat(text)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def to_utc_datetime(value) -> _dt.datetime:
    """A timezone-aware UTC datetime for a datetime, date or ISO text."""
    us = to_epoch_micros(value)
    return _EPOCH + _dt.timedelta(microseconds=us)
