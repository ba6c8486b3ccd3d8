"""UTC date and time functions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month, as a date."""
    return F.trunc(utc_day(timestamp), "month")


def month_diff(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(end: Column | str, start: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add microseconds to a timestamp. Unlike adding days, this ignores session time zone DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)
