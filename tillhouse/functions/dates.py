"""Date arithmetic on timestamps without a time zone.

Spark's formatting and difference functions first convert these timestamps to the session time zone, where a
DST transition can shift them. These helpers use dates and intervals instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def is_in_dates(date_col: Column | str, dates: Iterable[date]) -> Column:
    """Check whether a date is in ``dates``. Uses string literals, as PySpark cannot pass dates before year 1000."""
    return _to_column(date_col).isin(
        [F.lit(value.isoformat()).cast("date") for value in dates]
    )


def encode_distinct_dates(date_col: Column) -> Column:
    """Aggregate the distinct dates into a string for ``decode_dates``, as an Observation cannot return a list."""
    return F.array_join(F.collect_set(F.unix_date(date_col)).cast("array<string>"), " ")


def decode_dates(encoded: str) -> list[date]:
    return [
        date(1970, 1, 1) + timedelta(int(epoch_day)) for epoch_day in encoded.split()
    ]


def month_of(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, which is cheaper to group by than a formatted string."""
    return F.trunc(day_of(timestamp), "MM")


def month_key(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.date_format(month_of(timestamp), "yyyy-MM")


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential month number, so that consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def month_name(date_col: Column | str) -> Column:
    return F.date_format(date_col, "MMMM")


def day_name(date_col: Column | str) -> Column:
    return F.date_format(date_col, "EEEE")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count the full 24-hour periods between two timestamps, rather than the date boundaries crossed."""
    return (_to_column(end) - _to_column(start)).cast("interval day").cast("bigint")


def days_before(timestamp: Column | str, days: Column | int) -> Column:
    """Subtract ``days`` 24-hour periods from a timestamp."""
    return _to_column(timestamp) - F.make_dt_interval(F.lit(days))
