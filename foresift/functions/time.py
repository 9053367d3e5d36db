"""Time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
)

from foresift.functions.numeric import nan_to_null

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24


def elapsed_hours(seconds: Column | str) -> Column:
    return nan_to_null(seconds) / SECONDS_PER_HOUR


def hour_of_day(seconds: Column | str) -> Column:
    """Return the non-negative fractional hour of the day."""
    # Negative multiples of a day produce -0.0; adding zero normalises it to 0.0.
    return pmod(elapsed_hours(seconds), lit(HOURS_PER_DAY)) + 0.0


def hour_bin(seconds: Column | str) -> Column:
    """Return the integer hour of the day (0-23), truncating elapsed hours toward zero."""
    return pmod(
        (elapsed_hours(seconds) % HOURS_PER_DAY).cast("int"), lit(HOURS_PER_DAY)
    )


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def utc_hour_start(timestamp: Column | str) -> Column:
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))
