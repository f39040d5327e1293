"""UTC timestamp helpers that are independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

# Timestamp format of the raw datasets, as a Spark datetime pattern and as a regex.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def parse_time(text: Column, time_format: str = TIME_FORMAT) -> Column:
    """Parse a string as a UTC timestamp, returning null unless it is valid and matches ``time_format`` exactly."""
    utc_text = concat(text, lit("Z"))
    if time_format == TIME_FORMAT:
        # Casting is cheaper than parsing with a pattern but also accepts other formats, hence the regex guard.
        return when(text.rlike(_TIME_REGEX), utc_text.try_cast("timestamp"))
    return try_to_timestamp(utc_text, lit(f"{time_format}X"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (
        pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY)) / _SECONDS_PER_HOUR
    ).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC weekday of a timestamp, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_day(timestamp)) + 1
