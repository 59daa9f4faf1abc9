"""Skew-safe window functions: running aggregates, row numbers, lead and lag.

A plain window sorts each group in one task, which fails when one stay or one order accounts for a large
share of a table. `scan` uses a plain window for most keys, but range-partitions hot keys into slices of
consecutive rows. Each slice is windowed independently, and a summary table with one row per slice carries
aggregates and boundary values between slices. Both paths give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from natalytics.functions.columns import ColumnOrName, as_column, named
from natalytics.operators.skew import MAX_GROUP_ROWS, find_hot_keys
from natalytics.operators.staging import stage
from natalytics.session import get_shuffle_partitions

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate whose frame ends at offset ``last`` from the current row (0 or -1)."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    last: int = 0

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the aggregate over ``window``."""
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last)
        )

    def slice_summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate for one slice."""
        return self.aggregate(self.value)

    def carry(self, summary: Column, across_slices: WindowSpec) -> Column:
        """Combine the partial aggregates of the preceding slices."""
        return self.aggregate(summary).over(
            across_slices.rowsBetween(Window.unboundedPreceding, -1)
        )

    def with_carry(self, window: WindowSpec, carry: Column) -> Column:
        """Merge the slice-local result with ``carry`` to get the group-wide result."""
        return self.merge(self.over(window), carry)


@dataclass(frozen=True)
class OffsetValue:
    """A lead (``offset`` 1) or lag (-1) value. The methods mirror `RunningAggregate`."""

    value: Column
    offset: int

    def over(self, window: WindowSpec) -> Column:
        return F.lead(self.value, self.offset).over(window)

    def slice_summary(self, sort_key: Column) -> Column:
        # The struct distinguishes an adjacent row with a null value from a missing row.
        agg_fn = F.min_by if self.offset > 0 else F.max_by
        return agg_fn(F.struct(self.value.alias("value")), sort_key)

    def carry(self, summary: Column, across_slices: WindowSpec) -> Column:
        return F.lead(summary, self.offset).over(across_slices)

    def with_carry(self, window: WindowSpec, carry: Column) -> Column:
        local_value = F.lead(F.struct(self.value.alias("value")), self.offset).over(
            window
        )
        return F.coalesce(local_value, carry)["value"]


WindowStep = Mapping[str, RunningAggregate | OffsetValue]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def running_sum(value: ColumnOrName, *, before: bool = False) -> RunningAggregate:
    """Return the cumulative sum, excluding the current row if ``before``; null if there are no values."""
    return RunningAggregate(
        as_column(value), F.sum, _null_safe_add, -1 if before else 0
    )


def running_max(value: ColumnOrName, *, before: bool = False) -> RunningAggregate:
    """Return the cumulative maximum, excluding the current row if ``before``."""
    return RunningAggregate(as_column(value), F.max, F.greatest, -1 if before else 0)


def running_min(value: ColumnOrName, *, before: bool = False) -> RunningAggregate:
    """Return the cumulative minimum, excluding the current row if ``before``."""
    return RunningAggregate(as_column(value), F.min, F.least, -1 if before else 0)


def row_position() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def lead_value(value: ColumnOrName) -> OffsetValue:
    """Return the value from the next row in the group."""
    return OffsetValue(as_column(value), 1)


def lag_value(value: ColumnOrName) -> OffsetValue:
    """Return the value from the previous row in the group."""
    return OffsetValue(as_column(value), -1)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: WindowStep,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the window columns in ``steps``, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a group. Later steps may reference the columns of earlier ones.
    Group sizes are estimated eagerly. This stages ``df`` unless ``census`` is given: a DataFrame
    that is cheap to read and has at least as many rows per key, such as the unfiltered source.
    """
    limit = MAX_GROUP_ROWS.of(df.sparkSession)
    if census is None:
        df = census = stage(df, "groups")
    hot_keys = find_hot_keys(census, keys, limit)
    if hot_keys is None:
        return _scan_unsliced(df, keys, order_by, steps)

    num_slices = min(
        math.ceil(2 * hot_keys.estimated_rows / limit) + 1,
        get_shuffle_partitions(df.sparkSession),
    )
    sliced = (
        hot_keys.heavy(df)
        .repartitionByRange(num_slices, *keys, *order_by)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    # Range boundaries are resampled on every evaluation, so stage the result to keep slice assignments stable.
    hot_result = _scan_sliced(stage(sliced, "slices"), keys, order_by, steps)
    return _scan_unsliced(hot_keys.light(df), keys, order_by, steps).unionByName(
        hot_result
    )


def _scan_unsliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[WindowStep],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    for step in steps:
        df = df.withColumns(
            {name: window_fn.over(window) for name, window_fn in step.items()}
        )
    return df


def _scan_sliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[WindowStep],
) -> DataFrame:
    df = df.withColumn(
        _SLICE_COLUMN,
        F.struct(F.struct(*keys).alias("key"), F.col(_SLICE_COLUMN).alias("number")),
    )
    within_slice = Window.partitionBy(_SLICE_COLUMN).orderBy(*order_by)
    across_slices = Window.partitionBy(f"{_SLICE_COLUMN}.key").orderBy(
        f"{_SLICE_COLUMN}.number"
    )
    for step in steps:
        summary_cols = {
            name: window_fn.slice_summary(F.struct(*order_by))
            for name, window_fn in step.items()
        }
        carry_cols = {
            name: window_fn.carry(F.col(name), across_slices)
            for name, window_fn in step.items()
        }
        carry_df = (
            df.groupBy(_SLICE_COLUMN)
            .agg(*named(summary_cols))
            .select(_SLICE_COLUMN, F.struct(*named(carry_cols)).alias("_carry"))
        )
        result_cols = {
            name: window_fn.with_carry(within_slice, F.col("_carry")[name])
            for name, window_fn in step.items()
        }
        df = df.join(carry_df, _SLICE_COLUMN).withColumns(result_cols).drop("_carry")
    return df.drop(_SLICE_COLUMN)
