"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.numeric import floor_divide

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        floor_divide(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(
        floor_divide(F.unix_seconds(timestamp), SECONDS_PER_HOUR), F.lit(HOURS_PER_DAY)
    ).cast("int")


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the UTC date of ``timestamp``."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def date_stamp(day: Column | str) -> Column:
    """Format a date as ``YYYYMMDD``, as used in report names."""
    return F.date_format(day, "yyyyMMdd")
