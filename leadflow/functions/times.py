"""Date and time expressions that are independent of the session time zone.

Timestamps are `timestamp_ntz` values in UTC. This module never casts them to `timestamp`, which
would interpret them in the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

_EPOCH = datetime(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = int((_EPOCH - datetime.min).total_seconds())
_SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a literal that supports predicate pushdown."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Build a date literal without converting through the system time zone."""
    return F.lit(day.isoformat()).cast("date")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware `timestamp` to a `timestamp_ntz` in UTC."""
    return utc_literal(_EPOCH) + F.unix_micros(timestamp) * F.lit(
        timedelta(microseconds=1)
    )


def local_date(timestamp: Column, zone: str) -> Column:
    """Return the date of a UTC timestamp in `zone`, using the zone's historical offsets."""
    days = F.floor(_wall_clock_seconds(timestamp, zone) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def local_hour(timestamp: Column, zone: str) -> Column:
    """Return the hour (0 to 23) of a UTC timestamp in `zone`."""
    hours = F.floor(_wall_clock_seconds(timestamp, zone) / SECONDS_PER_HOUR)
    return F.pmod(hours, F.lit(24)).cast("int")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to an exact decimal number of seconds."""
    return interval.cast("decimal(18,6)")


def duration_bucket(
    interval: Column,
    upper_bounds: Mapping[str, timedelta],
    *,
    missing: str,
    beyond: str,
) -> Column:
    """Return the label of the first bucket whose upper bound strictly exceeds `interval`."""
    bucket = F.when(interval.isNull(), missing)
    for label, upper_bound in upper_bounds.items():
        bucket = bucket.when(interval < F.lit(upper_bound), label)
    return bucket.otherwise(beyond)


def _wall_clock_seconds(timestamp: Column, zone: str) -> Column:
    """Return whole seconds since 1970-01-01 in the wall-clock time of `zone`.

    `convert_timezone` would be more concise, but it re-parses both zone names for every row and
    takes about five times as long.
    """
    epoch_seconds = (timestamp - utc_literal(datetime.min)).cast(
        "long"
    ) - _SECONDS_BEFORE_EPOCH
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
    )
