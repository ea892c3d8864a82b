"""Column expressions for deriving date keys and local timestamps from the app's ``MM-dd-yyyy HH:mm`` strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelog.functions.text import as_column

MINUTES_PER_DAY = 24 * 60

_RIDE_TIME_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4} \d\d(:\d\d)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def month_key(time: Column | str) -> Column:
    """Extract a ``yyyy-MM`` key by position, without validation. Nulls propagate."""
    return F.concat(F.substring(time, 7, 4), F.lit("-"), F.substring(time, 1, 2))


def day_key(time: Column | str) -> Column:
    """Extract an unvalidated ``yyyy-MM-dd`` key by position, so malformed times still get a key. Nulls propagate."""
    return F.concat(month_key(time), F.lit("-"), F.substring(time, 4, 2))


def parse_day_key(key: Column | str) -> Column:
    """Parse a day key, returning null unless it is a valid date in exactly ``yyyy-MM-dd`` format."""
    key = as_column(key)
    return F.when(key.rlike(_ISO_DATE_PATTERN), key.try_cast("date"))


def parse_ride_time(time: Column | str) -> Column:
    """Parse ``MM-dd-yyyy HH:mm`` or ``MM-dd-yyyy HH`` as ``timestamp_ntz``; null for other formats or invalid times."""
    time = as_column(time)
    raw = time.cast(
        "binary"
    )  # Valid input is ASCII, and slicing bytes is faster than slicing characters.
    month_and_day = F.substring(raw, 1, 5)
    year = F.substring(raw, 7, 4)
    time_of_day = F.substring(raw, 11, 6)
    iso_text = F.concat(
        year, F.lit(b"-"), month_and_day, time_of_day, F.lit(b":00")
    ).cast("string")
    return F.when(time.rlike(_RIDE_TIME_PATTERN), iso_text.try_cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, rounded down."""
    return F.floor((as_column(end) - as_column(start)).cast("decimal(18,6)")).cast(
        "long"
    )


def ride_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the ride duration in minutes, or null if it is under one minute or over one day."""
    minutes = (as_column(end) - as_column(start)).cast("long") / 60
    return F.when(minutes.between(1, MINUTES_PER_DAY), minutes.try_cast("int"))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the date or timestamp falls on a Saturday or Sunday."""
    return iso_weekday(timestamp) >= 6


def periods_of(key: Column | str, *grains: str) -> Column:
    """Map a day key to a ``(grain, period_key)`` array. Grains can be ``day``, ``month``, ``year`` or ``total``."""
    period_keys = {
        "day": as_column(key),
        "month": F.substring(key, 1, 7),
        "year": F.substring(key, 1, 4),
        "total": F.lit("all"),
    }
    return F.array(
        *[
            F.struct(
                F.lit(grain).alias("grain"), period_keys[grain].alias("period_key")
            )
            for grain in grains
        ]
    )
