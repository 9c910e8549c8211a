"""Truncate timestamps to UTC calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def _epoch_period(timestamp: str | Column, period_seconds: int) -> Column:
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: str | Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        _epoch_period(timestamp, _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def epoch_day(timestamp: str | Column) -> Column:
    """Return the number of UTC days from the Unix epoch to the timestamp."""
    return _epoch_period(timestamp, _SECONDS_PER_DAY).cast("int")


def utc_day(timestamp: str | Column) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(epoch_day(timestamp))


def utc_week(timestamp: str | Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")
