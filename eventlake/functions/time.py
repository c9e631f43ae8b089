"""Date and time helpers. Every boundary is UTC.

Day predicates are written as half-open timestamp ranges against literals rather than
``to_date(col) == d``, so they reach Parquet and JDBC scans as plain range filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS = "%Y-%m-%dT%H:%M:%S.%f"


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """A naive datetime read as UTC; strings may use ``T`` or a space and may end in ``Z``."""
    if isinstance(value, dt.datetime):
        ts = value
    elif isinstance(value, dt.date):
        ts = dt.datetime(value.year, value.month, value.day)
    else:
        ts = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def iso_micros(value) -> str:
    """``YYYY-MM-DDTHH:MM:SS.ffffff`` of a UTC timestamp parameter."""
    return as_timestamp(value).strftime(ISO_MICROS)


def ts_lit(value) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session zone."""
    return F.lit(as_timestamp(value).strftime(ISO_MICROS) + "Z").cast("timestamp")


def day_start(value) -> Column:
    d = as_date(value)
    return ts_lit(dt.datetime(d.year, d.month, d.day))


def on_day(col: Column | str, day) -> Column:
    """``col`` falls on UTC date ``day``, as a pushable half-open range."""
    c = F.col(col) if isinstance(col, str) else col
    d = as_date(day)
    start = dt.datetime(d.year, d.month, d.day)
    return (c >= ts_lit(start)) & (c < ts_lit(start + dt.timedelta(days=1)))


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def iso_micros_col(col: Column | str) -> Column:
    """Format a timestamp column as ``YYYY-MM-DDTHH:MM:SS.ffffff``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
