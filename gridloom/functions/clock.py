"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone, where a daylight-saving
transition can shift or drop an hour. These expressions use wall-clock time only.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted period formats. The API truncates 2024-03-10T02 to a length that depends on the frequency,
# and files contain an hour, a full timestamp or a date.
API_PERIOD_LENGTHS = {"hourly": 13, "daily": 10, "monthly": 7, "annual": 4}
API_PERIOD_PATTERN = r"\A(?!0000)\d{4}(-\d\d(-\d\d(T\d\d)?)?)?\z"
FILE_PERIOD_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(T\d\d| \d\d:\d\d:\d\d)?\z"


def parse_period(text: Column, pattern: str = FILE_PERIOD_PATTERN) -> Column:
    """Parse text as a timestamp, returning null unless it matches ``pattern`` and is a valid time."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def epoch() -> Column:
    """Return 1970-01-01 00:00 as a ``timestamp_ntz``."""
    return start_of_day(date(1970, 1, 1))


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def to_epoch_day(timestamp: Column) -> Column:
    """Return the number of whole days since the epoch."""
    return F.unix_date(timestamp.cast("date"))


def to_epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the epoch."""
    return to_epoch_day(timestamp).cast("long") * 24 + F.hour(timestamp)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return epoch() + hours(epoch_hour)


def floor_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return from_epoch_hour(to_epoch_hour(timestamp))


def within_dates(
    timestamp: Column, start_date: date | None, end_date: date | None
) -> Column:
    """Build an inclusive date range filter; ``None`` means unbounded. Supports predicate pushdown."""
    in_range = F.lit(True)
    if start_date is not None:
        in_range &= timestamp >= start_of_day(start_date)
    if end_date is not None and end_date < date.max:
        in_range &= timestamp < start_of_day(end_date + timedelta(days=1))
    return in_range
