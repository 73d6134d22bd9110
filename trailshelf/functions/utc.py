"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp_col: str, bucket_size: timedelta) -> Column:
    """Return the number of whole ``bucket_size`` intervals between the Unix epoch and a timestamp."""
    epoch_micros = f"unix_micros({timestamp_col})"
    bucket_micros = to_microseconds(bucket_size)
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {bucket_micros}L)) div {bucket_micros}L"
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        time_bucket(timestamp_col, timedelta(days=1)).cast("int")
    )


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp_col), "month")


def gap_exceeds(threshold: timedelta, *, later: str, earlier: str) -> Column:
    """Return whether the time from ``earlier`` to ``later`` exceeds ``threshold``."""
    return F.expr(
        f"unix_micros({later}) - unix_micros({earlier}) > {to_microseconds(threshold)}L"
    )
