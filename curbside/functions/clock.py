"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``F.lit`` alone would apply the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("bigint")


def duration_seconds(start: str, end: str) -> Column:
    """Return the duration in seconds; null if a timestamp is null or ``end`` precedes ``start``."""
    return F.when(F.col(end) >= F.col(start), seconds_between(F.col(start), F.col(end)))


def month_start(col_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(F.col(col_name).cast("date"), "month")


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``timestamp``."""
    return F.call_function(
        "div", timestamp - timestamp_ntz_lit(datetime.min), F.lit(width)
    )


def truncate_to_bucket(timestamp: Column, width: timedelta) -> Column:
    """Truncate ``timestamp`` to a multiple of ``width``, such as the start of the hour."""
    return bucket_index_to_timestamp(time_bucket_index(timestamp, width), width)


def bucket_index_to_timestamp(bucket_index: Column, width: timedelta) -> Column:
    """Return the bucket start time for an index from :func:`time_bucket_index`."""
    return timestamp_ntz_lit(datetime.min) + bucket_index * width


def ntz_to_utc_timestamp(col_name: str) -> Column:
    """Convert a ``timestamp_ntz`` column to ``timestamp``, interpreting its values as UTC."""
    return F.timestamp_seconds(
        seconds_between(timestamp_ntz_lit(_EPOCH), F.col(col_name))
    )
