"""Time expressions. Every stamp is a UTC instant; sessions run in UTC."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)


def hour_floor(ts: Column) -> Column:
    """The snapshot hour of a stamp: the stamp cut down to the whole hour."""
    return F.date_trunc("hour", ts)


def to_utc(value: datetime) -> datetime:
    """An aware UTC datetime; naive values are taken to be UTC already."""
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def floor_hour_value(value: datetime) -> datetime:
    return to_utc(value).replace(minute=0, second=0, microsecond=0)


def whole_seconds(value: datetime) -> datetime:
    """`now` cut to whole seconds, as the marts stamp their rows."""
    return to_utc(value).replace(microsecond=0)


def ts_lit(value: datetime) -> Column:
    return F.lit(to_utc(value)).cast("timestamp")


def hours_between(later: Column, earlier: Column) -> Column:
    """Whole hours from ``earlier`` to ``later`` (both whole hours)."""
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000)).cast("int")


def hours_as_double(later: Column, earlier: Column) -> Column:
    """Elapsed time from ``earlier`` to ``later`` in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 3_600_000_000.0
