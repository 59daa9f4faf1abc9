"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

Time differences are measured in two ways. *Steps* count the calendar boundaries crossed, so 10:59 to 11:00
is one hour step. *Elapsed* time is the duration between the two timestamps. Nothing is converted to a
time-zone-aware timestamp, so results do not depend on the session time zone or its daylight saving rules.
"""

from __future__ import annotations

from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalytics.functions.columns import ColumnOrName, as_column, flag

TimeUnit = Literal["month", "day", "hour", "minute", "microsecond"]
Counting = Literal["boundary", "elapsed"]

_SECONDS_PER_UNIT = {"day": 86_400, "hour": 3_600, "minute": 60}


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_window(time: ColumnOrName, start: date | None, end: date | None) -> Column:
    """Check whether ``time`` is non-null and in ``[start, end)``. A bound of ``None`` leaves that side unbounded."""
    time = as_column(time)
    meets_lower_bound = (
        time.isNotNull() if start is None else time >= timestamp_literal(start)
    )
    return (
        meets_lower_bound
        if end is None
        else meets_lower_bound & (time < timestamp_literal(end))
    )


def interval_literal(amount: int, unit: TimeUnit) -> Column:
    """Build an interval literal. Adding months preserves the time of day and clamps to the last day of the month."""
    return F.expr(f"INTERVAL '{amount}' {unit}")


def to_calendar_date(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def format_year_month(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.date_format(to_calendar_date(time), "yyyy-MM")


def to_time_ordinal(time: ColumnOrName, unit: TimeUnit) -> Column:
    """Return the ordinal of the month, day, hour, minute or microsecond containing ``time``."""
    if unit == "month":
        return (F.year(time) * 12 + F.month(time)).cast("long")
    return F.call_function(
        "div", as_column(time) - timestamp_literal(date.min), interval_literal(1, unit)
    )


def from_time_ordinal(
    ordinal: Column | int, unit: Literal["day", "hour", "minute"]
) -> Column:
    """Return the start of the day, hour or minute with the given ordinal; see `to_time_ordinal`."""
    return timestamp_literal(date.min) + interval_literal(1, unit) * ordinal


def steps(start: ColumnOrName, end: ColumnOrName, unit: TimeUnit) -> Column:
    """Count the ``unit`` boundaries crossed from ``start`` to ``end``; negative if the order is reversed."""
    return to_time_ordinal(end, unit) - to_time_ordinal(start, unit)


def elapsed(
    start: ColumnOrName, end: ColumnOrName, unit: Literal["day", "hour", "minute"]
) -> Column:
    """Return the duration from ``start`` to ``end`` as a fractional number of ``unit``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / _SECONDS_PER_UNIT[unit]


def truncate_time(time: ColumnOrName, unit: TimeUnit) -> Column:
    """Truncate ``time`` to the start of its month, day, hour or minute."""
    if unit == "month":
        return F.trunc(to_calendar_date(time), "month").cast("timestamp_ntz")
    return from_time_ordinal(to_time_ordinal(time, unit), unit)


def compute_expiry_time(
    time: ColumnOrName, limit: int, unit: TimeUnit, counting: Counting = "boundary"
) -> Column:
    """Return the earliest timestamp more than ``limit`` calendar boundaries, or full elapsed units, after ``time``."""
    origin = truncate_time(time, unit) if counting == "boundary" else as_column(time)
    return origin + interval_literal(limit + 1, unit)


def is_within_time_limit(
    start: ColumnOrName,
    end: ColumnOrName,
    limit: int,
    unit: TimeUnit,
    counting: Counting = "boundary",
) -> Column:
    """Check whether ``end`` is at most ``limit`` calendar boundaries, or full elapsed units, after ``start``."""
    if counting == "boundary":
        return steps(start, end, unit) <= limit
    return as_column(end) < compute_expiry_time(start, limit, unit, counting)


def completed_years(birth_time: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return age in full years, accounting for time of day. February 29 maps to the 28th in non-leap years."""
    years = F.year(as_of) - F.year(birth_time)
    birthday = as_column(birth_time) + F.make_ym_interval(years)
    return years - flag(birthday > as_column(as_of))
