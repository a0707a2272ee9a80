"""Wall-clock arithmetic on ``timestamp_ntz``.

``date_trunc`` and ``timestampdiff`` are deliberately avoided: both convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    expr,
    make_dt_interval,
    try_make_timestamp_ntz,
    unix_date,
    weekday,
    when,
)

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def make_local_timestamp(
    year: Column,
    month: Column,
    day: Column,
    hour: Column,
    minute: Column,
    second: Column,
) -> Column:
    """Build a ``timestamp_ntz`` from integer components, or return null if they are invalid."""
    parts = [part.try_cast("int") for part in (year, month, day, hour, minute, second)]
    return when(
        year.between(1, 9999) & second.between(0, 59), try_make_timestamp_ntz(*parts)
    )


def start_of_hour(time: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(time)
    )


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr(f"INTERVAL {count:d} HOURS")


def minutes_interval(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return expr(f"INTERVAL {count:d} MINUTES")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with one-second precision."""
    return (end - start).cast("long") / 3600


def hour_number(time: Column) -> Column:
    """Return whole hours since the Unix epoch, so consecutive hours have consecutive numbers."""
    return unix_date(time.cast("date")).cast("long") * HOURS_PER_DAY + F.hour(time)


def is_weekend(time: Column) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(time) >= DAY_NAMES.index("Sat")


def start_of_week(time: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return date_sub(time.cast("date"), weekday(time))
