"""Column expressions for the amounts administered by single doses and rate-based infusions."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalytics.functions.clock import steps
from natalytics.functions.columns import ColumnOrName, as_column
from natalytics.functions.labels import recode


def concentration_factor(code: ColumnOrName, factors: Mapping[str, float]) -> Column:
    """Map a concentration code to units per mL, to four decimal places. Null or unmapped codes default to 1."""
    codes_by_factor: dict[Decimal, list[str]] = {}
    for concentration_code, factor in factors.items():
        codes_by_factor.setdefault(Decimal(str(factor)), []).append(concentration_code)
    return recode(code, codes_by_factor, default=1).cast("decimal(8,4)")


def infusion_stop_time(
    start: ColumnOrName,
    next_time: ColumnOrName,
    end: ColumnOrName,
    clip: ColumnOrName | None = None,
) -> Column:
    """Return an infusion's stop time: the next action's time, falling back to ``end`` if that is after ``start``.

    With ``clip``, only stop times before it are considered, and the result defaults to ``clip``. Without
    ``clip``, an infusion with no stop time has zero duration.
    """
    start = as_column(start)
    next_time = as_column(next_time)
    end = as_column(end)
    candidates = [next_time, F.when(end > start, end)]
    if clip is None:
        return F.coalesce(*candidates, start)
    clip = as_column(clip)
    return F.coalesce(*(F.when(time < clip, time) for time in candidates), clip)


def infused_sixtieths(
    hourly_rate: ColumnOrName, start: ColumnOrName, stop: ColumnOrName, factor: Column
) -> Column:
    """Return the infused amount times 60, which is an exact decimal even when the amount itself is not.

    Summing these values and dividing once, with `sum_infused_amount`, makes the total independent of row order.
    """
    return (
        as_column(hourly_rate)
        * steps(start, stop, "minute").cast("decimal(10,0)")
        * factor
    )


def sum_infused_amount(sixtieths: ColumnOrName) -> Column:
    """Sum amounts scaled by 60 and convert the total back to the original unit."""
    return F.sum(sixtieths).cast("double") / 60
