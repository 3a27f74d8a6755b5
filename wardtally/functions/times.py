"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardtally.functions.text import is_full_match

DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = f"{DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
MINUTES_PER_DAY = 24 * 60


def strict_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, or return null if invalid."""
    return F.when(is_full_match(text, DATE), text.try_cast("date"))


def strict_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, or return null if invalid."""
    return F.when(
        is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def clock_seconds(time: Column) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01 00:00:00."""
    days = F.unix_date(time.cast("date")).cast("bigint")
    return days * 86400 + (time - time.cast("date").cast("timestamp_ntz")).cast(
        "bigint"
    )


def time_bucket(time: Column, width_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return F.floor(clock_seconds(time) / (width_minutes * 60))


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(time.cast("date"), "month")


def week_number(time: Column) -> Column:
    """Return the index of the seven-day bucket containing the timestamp, counted from the epoch."""
    return time_bucket(time, 7 * MINUTES_PER_DAY)
