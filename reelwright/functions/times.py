"""Date and time expressions over epoch seconds. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    try_subtract,
    unix_seconds,
    when,
)

HOUR = 3600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
LAST_SECOND_OF_9999 = 253_402_300_799


def floor_to(value: Column, step: int) -> Column:
    """Round down to a multiple of ``step``, returning null on 64-bit overflow."""
    return try_subtract(value, pmod(value, lit(step)))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour and return it as epoch seconds."""
    return floor_to(unix_seconds(timestamp), HOUR)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1970 to 9999."""
    epoch_days = when(
        epoch_seconds.between(0, LAST_SECOND_OF_9999), floor(epoch_seconds / DAY)
    )
    return date_from_unix_date(epoch_days.cast("int"))
