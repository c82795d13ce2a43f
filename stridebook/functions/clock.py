"""Date and time helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_extract,
    timestamp_add,
    trunc,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
US_PER_MS = 1_000
SECOND_US = 1_000_000
HOUR_US = HOUR_MS * US_PER_MS

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def to_midnight_ms(day: date) -> int:
    """Return the start of the day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def to_midnight(day: date) -> Column:
    """Return the start of the day as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def on_calendar(ms: Column) -> Column:
    """Null out values outside the years 1 to 9999 so that a bad timestamp cannot fail a job."""
    return when(
        ms.between(to_midnight_ms(date.min), to_midnight_ms(date.max) + DAY_MS - 1), ms
    )


def timestamp_from_ms(ms: Column) -> Column:
    """Convert epoch milliseconds to ``timestamp_ntz`` without applying a time zone offset."""
    return timestamp_add("MILLISECOND", on_calendar(ms), expr(_EPOCH))


def date_from_ms(ms: Column) -> Column:
    """Return the date of a wall-clock time encoded as epoch milliseconds."""
    return date_from_unix_date(slot(on_calendar(ms), DAY_MS).cast("int"))


def to_epoch_us(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds.

    Uses subtraction because ``timestamp_diff`` converts through the session time zone and shifts
    times that fall in a daylight-saving gap.
    """
    return ((timestamp - expr(_EPOCH)).cast("decimal(18,6)") * SECOND_US).cast("long")


def slot(epoch_time: Column, width: int) -> Column:
    """Return the index of the fixed-width bucket containing an epoch time."""
    return floor(epoch_time / width)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for any other input."""
    return regexp_extract(text, rf"\A({_ISO_DATE})\z", 1).try_cast("date")


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm:ss`` string as ``timestamp_ntz``, ignoring a trailing Z."""
    timestamp_str = regexp_extract(text, rf"\A({_ISO_DATE}T\d\d:\d\d:\d\d)Z?\z", 1)
    return timestamp_str.try_cast("timestamp_ntz")
