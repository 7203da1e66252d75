"""Date and timestamp arithmetic that does not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def stamp(moment: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    """Return the date of a ``timestamp_ntz`` column."""
    return F.col(timestamp_col).cast("date")


def at_time(day: Column, seconds: Column) -> Column:
    """Return the ``timestamp_ntz`` that is ``seconds`` after the start of ``day``."""
    return day.cast("timestamp_ntz") + seconds.cast("interval second")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return at_time(day_of(timestamp_col), F.hour(timestamp_col) * 3600)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("bigint")


def days_after(day: Column | str, step_col: str = "step") -> Column:
    """Return the target date of a forecast step, counting calendar days including weekends."""
    return F.date_add(day, F.col(step_col).try_cast("int"))


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, inclusive."""
    whole_weeks = (F.datediff(end, start) + F.weekday(start) - F.weekday(end)) / 7
    days_through_end = F.least(F.weekday(end) + 1, F.lit(5))
    days_before_start = F.least(F.weekday(start), F.lit(5))
    return (whole_weeks * 5 + days_through_end - days_before_start).cast("int")
