"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc` and `timestampdiff` convert their input to the session time zone, which shifts readings
that fall in a daylight-saving gap. These functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import as_column

EPOCH = datetime(1970, 1, 1)
MINUTES_PER_DAY = 1440


def local_time(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def hours(count: Column | int) -> Column:
    """Return an interval of `count` whole hours."""
    return F.make_dt_interval(hours=F.lit(count).cast("int"))


def hour_number(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    timestamp = as_column(timestamp)
    return F.unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)


def hour_number_of(timestamp: datetime) -> int:
    """Return the `hour_number` of a Python datetime, which must be on the hour."""
    epoch_hour, remainder = divmod(timestamp - EPOCH, timedelta(hours=1))
    if remainder:
        raise ValueError(f"{timestamp} is not on the hour")
    return epoch_hour


def hour_start(epoch_hour: Column | str) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return local_time(EPOCH) + hours(as_column(epoch_hour))


def period_number(timestamp: Column | str, length_hours: int) -> Column:
    """Return the index of the epoch-aligned tumbling window of `length_hours` that contains the timestamp."""
    return F.floor(hour_number(timestamp) / length_hours)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional hours, with microsecond precision."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def percent_of_day(minutes: Column | str) -> Column:
    """Convert minutes to a percentage of a day, rounded half-even to two decimals and not capped at 100."""
    return F.bround(as_column(minutes) / MINUTES_PER_DAY * 100, 2)
