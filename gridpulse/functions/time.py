"""UTC calendar buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_trunc(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC minute, hour, ...)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def utc_minute(ts: Column) -> Column:
    return utc_trunc(ts, 60)


def utc_hour(ts: Column) -> Column:
    return utc_trunc(ts, 3600)


def utc_hour_of_day(ts: Column) -> Column:
    """The UTC hour of day (0 to 23) of a timestamp, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def epoch_nanos(ts: Column) -> Column:
    """Epoch nanoseconds of a (microsecond-precision) timestamp."""
    return F.unix_micros(ts) * F.lit(1000)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed difference in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
