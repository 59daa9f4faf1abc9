"""Point-in-time joins and aggregations of an entity's events at its anchors, the times features are computed for.

An anchor is an index event such as a delivery; its entity is the subject of that event. Joining anchors
to all their entity's events is cheapest when an entity has few anchors, but is quadratic for one
that has many, such as a placeholder patient. These hot entities (`Anchors.crowded`) use a timeline of
running aggregates instead, which is linear in anchors plus events and gives the same result. An entity
with few anchors but very many events is spread over tasks by a `salted_join`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.clock import TimeUnit, to_time_ordinal
from natalytics.functions.columns import ColumnOrName, as_column, named
from natalytics.operators.intervals import events_to_deltas
from natalytics.operators.ordered import (
    RunningAggregate,
    running_max,
    running_min,
    running_sum,
    scan,
)
from natalytics.operators.rows import union_all
from natalytics.operators.skew import (
    MAX_ANCHORS_PER_ENTITY,
    HotKeys,
    join_summary,
    find_hot_keys,
    skew_safe_semi_join,
    salted_join,
)
from natalytics.operators.staging import stage


@dataclass(frozen=True)
class Measure:
    """A metric over the events up to an anchor, defined as both a grouped and a running aggregate."""

    value: Column
    aggregate: Callable[[Column], Column]
    running: Callable[[ColumnOrName], RunningAggregate]
    counts_distinct: bool = False


def total(value: ColumnOrName) -> Measure:
    """Return a measure for the sum of the values."""
    return Measure(as_column(value), F.sum, running_sum)


def lowest(value: ColumnOrName) -> Measure:
    """Return a measure for the minimum value."""
    return Measure(as_column(value), F.min, running_min)


def highest(value: ColumnOrName) -> Measure:
    """Return a measure for the maximum value."""
    return Measure(as_column(value), F.max, running_max)


def earliest(order_by: Sequence[str], *values: ColumnOrName) -> Measure:
    """Return a measure for the first event, as a struct of ``order_by`` and ``values``."""
    return lowest(F.struct(*order_by, *values))


def latest(order_by: Sequence[str], *values: ColumnOrName) -> Measure:
    """Return a measure for the last event, as a struct of ``order_by`` and ``values``."""
    return highest(F.struct(*order_by, *values))


def distinct_count(value: ColumnOrName) -> Measure:
    """Return a measure for the number of distinct non-null values."""
    return Measure(
        as_column(value), F.count_distinct, running_sum, counts_distinct=True
    )


@dataclass(frozen=True)
class Anchors:
    """Anchors, one per ``key``, each belonging to an ``entity``. ``rows`` should be staged."""

    rows: DataFrame
    key: str
    entity: str

    @cached_property
    def crowded(self) -> HotKeys | None:
        """The hot entities, which have too many anchors to join each one to every event."""
        return find_hot_keys(
            self.rows, [self.entity], MAX_ANCHORS_PER_ENTITY.of(self.rows.sparkSession)
        )

    def relevant(self, events_df: DataFrame) -> DataFrame:
        """Filter events to the entities that have an anchor."""
        entities_df = self.rows.select(self.entity)
        if self.crowded is None:
            return events_df.join(entities_df, self.entity, "left_semi")
        return skew_safe_semi_join(events_df, entities_df)

    def as_of(
        self,
        events_df: DataFrame,
        measures: Mapping[str, Measure],
        *,
        time: str,
        at: ColumnOrName,
        by: Sequence[str] = (),
        inclusive: bool = True,
        horizon: Column | None = None,
    ) -> DataFrame:
        """Aggregate the entity's events with ``time < at``, or ``time <= at`` if ``inclusive``.

        Returns one row per anchor and ``by`` group that has such events, with the key, the entity,
        ``anchor_time`` (the value of ``at``), ``by`` and the measures. ``horizon`` is an optional lookback
        interval: events further than that before the anchor may be skipped, but are not guaranteed to be.
        """
        anchors_df = self._timed(at)
        events_df = events_df.where(F.col(time).isNotNull())
        time_filter = (
            F.col(time) <= F.col("anchor_time")
            if inclusive
            else F.col(time) < F.col("anchor_time")
        )
        if horizon is not None:
            time_filter &= F.col(time) >= F.col("anchor_time") - horizon
        aggregations = {
            name: measure.aggregate(measure.value) for name, measure in measures.items()
        }
        non_hot_df = self._from_pairs(
            anchors_df, events_df, time_filter, by, aggregations
        )
        if self.crowded is None:
            return non_hot_df
        return non_hot_df.unionByName(
            self.from_timeline(anchors_df, events_df, measures, time, by, inclusive)
        )

    def count_current(
        self,
        events_df: DataFrame,
        expiries: Mapping[str, Column],
        *,
        time: str,
        at: ColumnOrName,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """For each named expiry, count the entity's events with ``time <= at < expiry``.

        Returns the same rows as `as_of`. An expiry must be later than the event's time.
        """
        anchors_df = self._timed(at)
        events_df = events_df.where(F.col(time).isNotNull())
        counts = {
            name: F.count_if(F.col("anchor_time") < expiry)
            for name, expiry in expiries.items()
        }
        non_hot_df = self._from_pairs(
            anchors_df, events_df, F.col(time) <= F.col("anchor_time"), by, counts
        )
        if self.crowded is None:
            return non_hot_df
        deltas_df = events_to_deltas(events_df, [self.entity, *by], time, expiries)
        delta_sums = {name: total(name) for name in expiries}
        return non_hot_df.unionByName(
            self.from_timeline(
                anchors_df, deltas_df, delta_sums, time, by, inclusive=True
            )
        )

    def events_between(
        self,
        events_df: DataFrame,
        min_offset: int,
        max_offset: int,
        unit: TimeUnit,
        *,
        time: str,
        at: str,
    ) -> DataFrame:
        """Join each anchor to its entity's events ``min_offset`` to ``max_offset`` steps of ``unit`` after ``at``.

        This is a binned range join: the join key includes a time bin as wide as the window, so an anchor is
        compared with the events of at most two bins, however many events its entity has.
        """
        bin_width = max_offset - min_offset + 1
        start = to_time_ordinal(at, unit) + min_offset
        end = to_time_ordinal(at, unit) + max_offset
        anchors_df = self.rows.withColumn(
            "_block",
            F.explode(F.sequence(F.floor(start / bin_width), F.floor(end / bin_width))),
        )
        binned_events_df = events_df.withColumn(
            "_block", F.floor(to_time_ordinal(time, unit) / bin_width)
        )
        joined_df = _join_anchors_to_events(
            anchors_df, binned_events_df, [self.entity, "_block"]
        )
        return joined_df.where(to_time_ordinal(time, unit).between(start, end)).drop(
            "_block"
        )

    def earlier_linked(
        self, events_df: DataFrame, join_key: str, *, time: str, at: str
    ) -> DataFrame:
        """Join each anchor to the events strictly before ``at`` that share its ``join_key``, such as an episode ID.

        The strict comparison excludes the anchor's own event, whose ``time`` equals ``at``.
        """
        return _join_anchors_to_events(self.rows, events_df, [join_key]).where(
            F.col(time) < F.col(at)
        )

    def _timed(self, at: ColumnOrName) -> DataFrame:
        anchors_df = self.rows.select(
            self.key, self.entity, as_column(at).alias("anchor_time")
        )
        return anchors_df.where(F.col("anchor_time").isNotNull())

    def _from_pairs(
        self,
        anchors_df: DataFrame,
        events_df: DataFrame,
        time_filter: Column,
        by: Sequence[str],
        aggregations: Mapping[str, Column],
    ) -> DataFrame:
        if self.crowded is not None:
            anchors_df = self.crowded.light(anchors_df)
        joined_df = salted_join(
            events_df, anchors_df, self.entity, strategy="shuffle_hash"
        )
        return (
            joined_df.where(time_filter)
            .groupBy(*anchors_df.columns, *by)
            .agg(*named(aggregations))
        )

    def from_timeline(
        self,
        anchors_df: DataFrame,
        events_df: DataFrame,
        measures: Mapping[str, Measure],
        time: str,
        by: Sequence[str],
        inclusive: bool,
    ) -> DataFrame:
        """Compute `as_of` for hot entities only. ``anchors_df`` must have ``anchor_time``; all its columns are kept."""
        group_cols = [self.entity, *by]
        partials_df = stage(
            _aggregate_by_timestamp(
                self.crowded.heavy(events_df), group_cols, time, measures
            ),
            "instants",
        )
        start_times_df = partials_df.groupBy(*group_cols).agg(
            F.min("_time").alias("_start")
        )
        has_history = (
            F.col("_start") <= F.col("anchor_time")
            if inclusive
            else F.col("_start") < F.col("anchor_time")
        )
        matched_anchors_df = (
            join_summary(anchors_df, start_times_df, self.entity, "inner")
            .where(has_history)
            .drop("_start")
        )
        # `_turn` breaks timestamp ties: anchors sort after events if inclusive, otherwise before them.
        timeline_df = union_all(
            partials_df.withColumn("_turn", F.lit(0)),
            matched_anchors_df.withColumns(
                {"_time": F.col("anchor_time"), "_turn": F.lit(1 if inclusive else -1)}
            ),
        )
        running_aggregations = {
            name: measure.running(name) for name, measure in measures.items()
        }
        cumulative_df = scan(
            timeline_df,
            group_cols,
            ["_time", "_turn", self.key],
            running_aggregations,
            census=timeline_df,
        )
        return cumulative_df.where(F.col("_turn") != 0).select(
            *anchors_df.columns, *by, *measures
        )


def _join_anchors_to_events(
    anchors_df: DataFrame, events_df: DataFrame, on: list[str]
) -> DataFrame:
    """Join anchors to events by ``on``, returning the join keys, then the anchor columns, then the event columns."""
    return salted_join(events_df, anchors_df, on).select(
        *dict.fromkeys([*on, *anchors_df.columns, *events_df.columns])
    )


def _aggregate_by_timestamp(
    events_df: DataFrame,
    group_cols: Sequence[str],
    time: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute partial aggregates per group and timestamp. Distinct values are counted at their first occurrence."""
    values = {
        name: F.lit(0) if measure.counts_distinct else measure.value
        for name, measure in measures.items()
    }
    first_seen_dfs = [
        events_df.where(measure.value.isNotNull())
        .groupBy(*group_cols, measure.value.alias("_value"))
        .agg(F.min(time).alias("_time"))
        .select(*group_cols, "_time", F.lit(1).alias(name))
        for name, measure in measures.items()
        if measure.counts_distinct
    ]
    combined_df = union_all(
        events_df.select(*group_cols, F.col(time).alias("_time"), *named(values)),
        *first_seen_dfs,
    )
    aggregations = {
        name: measure.running(name).aggregate(F.col(name))
        for name, measure in measures.items()
    }
    return combined_df.groupBy(*group_cols, "_time").agg(*named(aggregations))
