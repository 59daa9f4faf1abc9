"""Run detection, overlap grouping and range aggregation. Intervals are half-open: ``[start_time, end_time)``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.clock import to_time_ordinal
from natalytics.functions.columns import flag, named
from natalytics.operators.ordered import lag_value, running_max, running_sum, scan
from natalytics.operators.rows import union_all
from natalytics.operators.skew import MAX_INTERVALS_PER_KEY, find_hot_keys

# Maps each point column to its aggregate function: F.sum, F.min or F.max.
Aggregations = Mapping[str, Callable[[str], Column]]

# Widths in microseconds of the time buckets (cells) used to pre-aggregate points: 1 microsecond, 10 minutes, 1 day.
_CELL_WIDTHS = (1, 600_000_000, 86_400_000_000)
# Width of the parent block of the day cells, which exceeds the full timestamp range.
_MAX_CELL_WIDTH = 10**8 * _CELL_WIDTHS[-1]


def assign_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    max_gap: Column,
    census: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows matching ``condition`` and assign each consecutive run an ID in ``run``.

    A run ends at a non-matching row, or at a gap of more than ``max_gap`` in the first ``order_by`` column.
    """
    event_time = F.col(order_by[0])
    continues_run = event_time <= F.col("_member_before") + max_gap
    steps = {"_member_before": lag_value(F.when(condition, event_time))}, {
        "run": running_sum(1 - flag(continues_run))
    }
    return (
        scan(df, keys, order_by, *steps, census=census)
        .where(condition)
        .drop("_member_before")
    )


def assign_overlap_groups(
    intervals: DataFrame, keys: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Assign the same ``chain`` ID to intervals that overlap or touch, directly or transitively."""
    continues_group = F.col("start_time") <= F.col("_reach")
    steps = {"_reach": running_max("end_time", before=True)}, {
        "chain": running_sum(1 - flag(continues_group))
    }
    return scan(intervals, keys, ["start_time", *identity], *steps).drop("_reach")


def events_to_deltas(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    expiries: Mapping[str, Column],
) -> DataFrame:
    """Convert events to deltas whose running sums count the unexpired events.

    Each event increments ``events`` and every named counter at ``time_col``, and decrements each counter at
    that counter's expiry.
    """
    counters = ["events", *expiries]

    def build_delta(timestamp: Column, amounts: Mapping[str, int]) -> Column:
        return F.struct(
            timestamp.alias(time_col),
            *(F.lit(amounts.get(name, 0)).alias(name) for name in counters),
        )

    increment = build_delta(F.col(time_col), dict.fromkeys(counters, 1))
    decrements = [build_delta(expiry, {name: -1}) for name, expiry in expiries.items()]
    return events.select(*keys, F.inline(F.array(increment, *decrements)))


def count_in_trailing_windows(
    events: DataFrame, keys: Sequence[str], time_col: str, windows: Mapping[str, Column]
) -> DataFrame:
    """For each key and event time, count the ``events`` at that time and the events in each trailing window.

    A window of length w ending at t covers ``(t - w, t]``. Each event is added when it occurs
    and subtracted when it leaves a window, which avoids a self-join.
    """
    expiries = {name: F.col(time_col) + length for name, length in windows.items()}
    deltas = (
        events_to_deltas(events, keys, time_col, expiries)
        .groupBy(*keys, time_col)
        .agg(*(F.sum(name).alias(name) for name in ("events", *windows)))
    )
    return scan(
        deltas, keys, [time_col], {name: running_sum(name) for name in windows}
    ).where(F.col("events") > 0)


def aggregate_within_intervals(
    intervals: DataFrame, points: DataFrame, key: str, time_col: str, aggs: Aggregations
) -> DataFrame:
    """Compute ``aggs`` over the points with the same key in each interval; results are null if there are none.

    ``intervals`` must be distinct and should be staged. Keys with few intervals use a plain range join.
    Keys with many use `tile_intervals` to avoid quadratic cost.
    """
    hot_keys = find_hot_keys(
        intervals, [key], MAX_INTERVALS_PER_KEY.of(intervals.sparkSession)
    )
    non_hot_intervals = intervals if hot_keys is None else hot_keys.light(intervals)
    is_in_interval = (F.col(time_col) >= F.col("start_time")) & (
        F.col(time_col) < F.col("end_time")
    )
    matched_dfs = [
        points.select(key, time_col, *aggs)
        .join(non_hot_intervals, key)
        .where(is_in_interval)
    ]
    if hot_keys is not None:
        matched_dfs.append(
            tile_intervals(
                hot_keys.heavy(intervals), hot_keys.heavy(points), key, time_col, aggs
            )
        )
    combined = union_all(
        intervals, *(df.select(*intervals.columns, *aggs) for df in matched_dfs)
    )
    return combined.groupBy(*intervals.columns).agg(*_build_agg_columns(aggs))


def _build_agg_columns(aggs: Aggregations) -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in aggs.items()]


def tile_intervals(
    intervals: DataFrame,
    points: DataFrame,
    key: str,
    time_col: str,
    aggs: Aggregations,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each interval to its points, pre-aggregated into the widest time buckets (cells) that fit inside it.

    A cell is selected if it fits and its parent *block*, the next wider cell, does not. Such a block contains an
    endpoint of the interval, so only two blocks per width are looked up, regardless of interval length.
    ``by`` lists additional grouping columns for the pre-aggregation.
    """
    levels = list(zip(_CELL_WIDTHS, (*_CELL_WIDTHS[1:], _MAX_CELL_WIDTH), strict=True))

    def floor_to(col_name: str, width: int) -> Column:
        return F.col(col_name) - F.pmod(col_name, F.lit(width))

    def build_block_cols(col_name: str, width: int, block_width: int) -> list[Column]:
        width_cols = {
            "_width": F.lit(width).cast("long"),
            "_block_width": F.lit(block_width).cast("long"),
        }
        return named(width_cols | {"_block": floor_to(col_name, block_width)})

    join_keys = [key, "_width", "_block_width", "_block"]
    point_cells = [
        F.struct(
            *build_block_cols("_at", *level), floor_to("_at", level[0]).alias("_cell")
        )
        for level in levels
    ]
    cells = (
        points.withColumn("_at", to_time_ordinal(time_col, "microsecond"))
        .select(key, *by, *aggs, F.inline(F.array(*point_cells)))
        .groupBy(*join_keys, "_cell", *by)
        .agg(*_build_agg_columns(aggs))
    )
    endpoint_blocks = [
        F.struct(*build_block_cols(endpoint, *level))
        for level in levels
        for endpoint in ("_from", "_to")
    ]
    bounds = {
        "_from": to_time_ordinal("start_time", "microsecond"),
        "_to": to_time_ordinal("end_time", "microsecond"),
    }
    interval_blocks = intervals.withColumns(bounds).select(
        "*", F.inline(F.array_distinct(F.array(*endpoint_blocks)))
    )

    def is_covered(start_col: str, width_col: str) -> Column:
        return (F.col(start_col) >= F.col("_from")) & (
            F.col(start_col) + F.col(width_col) <= F.col("_to")
        )

    return interval_blocks.join(cells, join_keys).where(
        is_covered("_cell", "_width") & ~is_covered("_block", "_block_width")
    )
