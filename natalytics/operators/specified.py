"""Compute the features of a `Specification` for a set of anchors.

Each event is first projected to *partial aggregates*: its contribution to each feature, or null. Partials can be
merged in any order, so the events of each scope are joined to the anchors once, regardless of the number of features,
and a single final aggregation computes them all. Anchors of skewed entities are never joined to individual events.
Their partials are pre-aggregated from running totals or time buckets and feed into the same final aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.columns import any_of, flag, named
from natalytics.functions.matching import matches, matches_any
from natalytics.operators.anchored import Anchors, Measure, highest, lowest, total
from natalytics.operators.intervals import tile_intervals
from natalytics.operators.rows import union_all
from natalytics.operators.skew import join_summary, salted_join
from natalytics.operators.specification import (
    DerivedFeature,
    Feature,
    Specification,
    Window,
)

Item = TypeVar("Item")

# Alias for the anchor time that avoids name collisions with event columns.
_ANCHOR_TIME_COLUMN = "_at"


class _Aggregator(NamedTuple):
    """Aggregation steps: map an event (``share``), ``merge``, an optional ``running`` merge, and finalize (``result``)."""

    share: Callable[[Column], Column]
    merge: Callable[[Column], Column]
    running: Callable[[str], Measure] | None
    result: Callable[[Column], Column] = lambda merged: merged


def _value(event: Column) -> Column:
    return event["value"]


def _concat_lists(lists: Column) -> Column:
    return F.flatten(F.collect_list(lists))


# Each event is a struct that sorts by time and has the value as its last field.
_AGGREGATORS = {
    "flag": _Aggregator(lambda _: F.lit(1), F.max, highest, F.zeroifnull),
    "count": _Aggregator(lambda _: F.lit(1).cast("long"), F.sum, total, F.zeroifnull),
    "sum": _Aggregator(_value, F.sum, total),
    "min": _Aggregator(_value, F.min, lowest),
    "max": _Aggregator(_value, F.max, highest),
    "first": _Aggregator(lambda event: event, F.min, lowest, _value),
    "last": _Aggregator(lambda event: event, F.max, highest, _value),
    "list": _Aggregator(
        lambda event: F.array_compact(F.array(_value(event))),
        _concat_lists,
        None,
        F.sort_array,
    ),
}
_LATEST_TIME = _Aggregator(lambda event: event["time"], F.max, highest)


class _PartialAggregate(NamedTuple):
    """A column of per-event contributions, each applying to an anchor if the event falls within ``window``."""

    name: str
    share: Column
    reduction: _Aggregator
    window: Window | None
    features: Sequence[Feature]


def _group_by(
    items: Iterable[Item], key: Callable[[Item], Hashable]
) -> dict[Hashable, list[Item]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _get_aggregator_and_window(feature: Feature) -> tuple[_Aggregator, Window | None]:
    """Return a feature's aggregator and window. Latest-event lookbacks are unbounded; event age is checked later."""
    window = feature.window.endless() if feature.seeks_latest else feature.window
    if feature.latest_per:
        return _AGGREGATORS["last"], window
    return (
        _LATEST_TIME
        if feature.seeks_latest and feature.reduce == "flag"
        else _AGGREGATORS[feature.reduce]
    ), window


def _figures(features: Sequence[Feature], time: str) -> Iterator[_PartialAggregate]:
    """Yield one partial aggregate per group of features differing only in item filter or latest-event age limit."""

    def grouping_key(feature: Feature) -> Hashable:
        event_match = {
            name: predicate
            for name, predicate in feature.match.items()
            if name not in feature.item_match
        }
        return (
            feature.on,
            *_get_aggregator_and_window(feature),
            repr(event_match),
            feature.value,
            feature.ties,
            feature.latest_per,
        )

    for index, group in enumerate(_group_by(features, grouping_key).values()):
        (aggregator, window), value = _get_aggregator_and_window(group[0]), group[
            0
        ].value or F.lit(0)
        tiebreakers = {
            f"tie{position}": column for position, column in enumerate(group[0].ties)
        }
        event = F.struct(*named({"time": time, **tiebreakers, "value": value}))
        contribution = F.when(
            matches_any(feature.match for feature in group), aggregator.share(event)
        )
        yield _PartialAggregate(
            f"_figure{index}", contribution, aggregator, window, group
        )


def _result_columns(partial: _PartialAggregate) -> Iterator[Column]:
    """Yield the aliased final aggregate expression for each feature that uses ``partial``."""
    contributions = F.col(partial.name)
    latest = contributions if partial.features[0].latest_per else F.max(contributions)

    @cache
    def has_recent_event(window: Window | None) -> Column:
        time = latest if partial.reduction is _LATEST_TIME else latest["time"]
        return (
            latest.isNotNull()
            if window is None
            else latest.isNotNull() & window.reaches(time, F.col(_ANCHOR_TIME_COLUMN))
        )

    for feature in partial.features:
        aggregator = _AGGREGATORS[feature.reduce]
        if feature.latest_per:
            is_included = matches(feature.item_match) & has_recent_event(
                feature.window if feature.seeks_latest else None
            )
            result = aggregator.result(
                aggregator.merge(F.when(is_included, aggregator.share(latest)))
            )
        elif partial.reduction is _LATEST_TIME:
            result = flag(has_recent_event(feature.window))
        elif feature.seeks_latest:
            result = F.when(has_recent_event(feature.window), _value(latest))
        else:
            result = aggregator.result(aggregator.merge(contributions))
        yield (
            result
            if feature.default is None
            else F.coalesce(result, F.lit(feature.default))
        ).alias(feature.name)


def _has_contribution(partials: Iterable[_PartialAggregate]) -> Column:
    return any_of(F.col(partial.name).isNotNull() for partial in partials)


def _merge_partials(partials: Iterable[_PartialAggregate]) -> list[Column]:
    return [
        partial.reduction.merge(F.col(partial.name)).alias(partial.name)
        for partial in partials
    ]


def _window_entry_column(window: Window) -> str:
    """Return the name of the column holding the time at which an event enters ``window``."""
    return f"_when_{window.known}" if window.known else "_when"


@dataclass(frozen=True)
class _AnchorEventJoin:
    """A join of events to anchors on the key ``on`` that computes partial aggregates (``figures``) per item."""

    anchors: Anchors
    on: str
    items: tuple[str, ...]
    figures: Sequence[_PartialAggregate]

    def shares(self, anchors_df: DataFrame, events: DataFrame, time: str) -> DataFrame:
        """Return the anchor, item and partial aggregate columns, with one row per anchor and item if there are items."""
        contributions = self._points(events, time)
        skewed_keys = None if self.on == self.anchors.key else self.anchors.crowded
        partial_dfs = [
            self._from_pairs(
                anchors_df if skewed_keys is None else skewed_keys.light(anchors_df),
                contributions,
            )
        ]
        if skewed_keys is not None:
            by_window = _group_by(self.figures, lambda partial: partial.window).items()
            partial_dfs += [
                self._merged_ahead(
                    skewed_keys.heavy(anchors_df),
                    skewed_keys.heavy(contributions),
                    *group,
                )
                for group in by_window
            ]
        combined = union_all(*partial_dfs).select(
            *anchors_df.columns,
            *self.items,
            *(partial.name for partial in self.figures),
        )
        return (
            combined.groupBy(*anchors_df.columns, *self.items).agg(
                *_merge_partials(self.figures)
            )
            if self.items
            else combined
        )

    def _points(self, events: DataFrame, time: str) -> DataFrame:
        columns = {"_when": F.col(time)} | {
            partial.name: partial.share for partial in self.figures
        }
        for window in {
            partial.window
            for partial in self.figures
            if partial.window and partial.window.known
        }:
            has_timestamps = F.col(time).isNotNull() & F.col(window.known).isNotNull()
            columns[_window_entry_column(window)] = F.when(
                has_timestamps, F.greatest(time, window.known)
            )
        contributions = events.select(self.on, *self.items, *named(columns))
        # Events that contribute only to features without `latest_per` don't need to be grouped by item.
        needs_item_keys = _has_contribution(
            partial for partial in self.figures if partial.features[0].latest_per
        )
        contributions = contributions.withColumns(
            {item: F.when(needs_item_keys, F.col(item)) for item in self.items}
        )
        return contributions.where(
            F.col(self.on).isNotNull() & _has_contribution(self.figures)
        )

    def _from_pairs(self, anchors_df: DataFrame, contributions: DataFrame) -> DataFrame:
        anchor_time = F.col(_ANCHOR_TIME_COLUMN)
        windows = {
            feature.window: None
            for partial in self.figures
            for feature in partial.features
        }
        joined = salted_join(
            contributions, anchors_df, self.on, strategy="shuffle_hash"
        )
        if None not in windows:
            joined = joined.where(
                any_of(
                    window.in_steps().holds(F.col("_when"), anchor_time)
                    for window in windows
                )
            )
        masked = {}
        for window, partials in _group_by(
            self.figures, lambda partial: partial.window
        ).items():
            if window is not None:
                is_in_window = window.holds(
                    F.col(_window_entry_column(window)), anchor_time
                )
                masked |= {
                    partial.name: F.when(is_in_window, F.col(partial.name))
                    for partial in partials
                }
        return joined.withColumns(masked)

    def _merged_ahead(
        self,
        anchors_df: DataFrame,
        contributions: DataFrame,
        window: Window | None,
        partials: Sequence[_PartialAggregate],
    ) -> DataFrame:
        contributions = contributions.where(_has_contribution(partials))
        if window is None:
            return join_summary(
                anchors_df,
                contributions.groupBy(self.on, *self.items).agg(
                    *_merge_partials(partials)
                ),
                self.on,
                "inner",
            )
        time_column, (start, end) = _window_entry_column(window), window.interval(
            F.col(_ANCHOR_TIME_COLUMN)
        )
        anchors_df = anchors_df.dropna(subset=_ANCHOR_TIME_COLUMN)
        contributions = contributions.dropna(subset=time_column)
        if (
            window.side == "before"
            and window.farthest is None
            and all(p.reduction.running for p in partials)
        ):
            measures = {
                partial.name: partial.reduction.running(partial.name)
                for partial in partials
            }
            window_ends = anchors_df.withColumn("anchor_time", end)
            return self.anchors.from_timeline(
                window_ends,
                contributions,
                measures,
                time_column,
                self.items,
                inclusive=False,
            )
        merge_functions = {
            partial.name: partial.reduction.merge for partial in partials
        }
        intervals = anchors_df.withColumns({"start_time": start, "end_time": end})
        return tile_intervals(
            intervals,
            contributions,
            self.on,
            time_column,
            merge_functions,
            by=self.items,
        )


def compute_features(
    anchors: Anchors,
    events: DataFrame,
    specification: Specification,
    *,
    time: str,
    at: str,
    having: str | None = None,
) -> DataFrame:
    """Return one row per anchor with its key, entity, time column ``at`` and the specified features.

    ``events`` must have the ``time`` column and the anchor key or entity column, named as in ``anchors``; only the
    join keys used by the features' scopes are required. Events are not deduplicated. If ``having`` names a flag
    feature, only anchors where that flag is 1 are returned.
    """
    id_columns = list(dict.fromkeys([anchors.key, anchors.entity]))
    specification.check([*id_columns, at], events.columns)
    anchors_df = anchors.rows.select(*id_columns, F.col(at).alias(_ANCHOR_TIME_COLUMN))
    partials = list(_figures(specification.reduced, time))

    partial_dfs = [] if having else [anchors_df]
    for scope, scope_partials in _group_by(
        partials, lambda partial: partial.features[0].on
    ).items():
        by_items = _group_by(
            scope_partials, lambda partial: partial.features[0].latest_per
        )
        # Partials without item keys can safely be merged twice, so they reuse another group's join.
        if () in by_items and len(by_items) > 1:
            ungrouped_partials = by_items.pop(())
            next(iter(by_items.values())).extend(ungrouped_partials)
        join_key = anchors.key if scope == "anchor" else anchors.entity
        partial_dfs += [
            _AnchorEventJoin(anchors, join_key, *group).shares(anchors_df, events, time)
            for group in by_items.items()
        ]

    df = union_all(*partial_dfs)
    if partials:
        df = df.groupBy(*anchors_df.columns).agg(
            *(result for partial in partials for result in _result_columns(partial))
        )
    df = df.withColumnRenamed(_ANCHOR_TIME_COLUMN, at).withColumns(
        _build_derived_columns(specification.derived)
    )
    return (df.where(F.col(having) == 1) if having else df).select(
        *id_columns, at, *specification.shown
    )


def _build_derived_columns(features: Sequence[DerivedFeature]) -> dict[str, Column]:
    columns: dict[str, Column] = {}

    def resolve_column(name: str) -> Column:
        return columns[name] if name in columns else F.col(name)

    for feature in features:
        candidates = [resolve_column(name) for name in feature.first_of]
        columns[feature.name] = (
            F.coalesce(*candidates)
            if candidates
            else flag(matches(feature.match, resolve_column))
        )
    return columns


def derive_features(df: DataFrame, specification: Specification) -> DataFrame:
    """Add the specified features to ``df``. The specification must contain only derived features."""
    if specification.reduced:
        raise ValueError(
            "features that come from events need anchors; see compute_features"
        )
    specification.check(df.columns)
    columns = _build_derived_columns(specification.derived)
    return df.withColumns({name: columns[name] for name in specification.shown})


def join_matching_events(
    anchors: Anchors, events: DataFrame, feature: Feature, *, time: str, at: str
) -> DataFrame:
    """Join each anchor to every matching event in the feature's scope and window, without aggregating.

    Duplicate events are kept. With a bounded window, an anchor is compared only with its entity's nearby events.
    """
    Specification((feature,)).check(anchors.rows.columns, events.columns)
    join_key = anchors.key if feature.on == "anchor" else anchors.entity
    window = feature.window
    events = events.where(matches(feature.match)).drop(
        *set(anchors.rows.columns) - {join_key}
    )
    if join_key == anchors.key or window is None or window.farthest is None:
        joined = salted_join(events, anchors.rows, join_key)
    else:
        bounds = window.nearest, window.in_steps().farthest
        start_offset, end_offset = (
            bounds if window.side == "after" else (-bounds[1], -bounds[0])
        )
        joined = anchors.events_between(
            events, start_offset, end_offset, window.unit, time=time, at=at
        )
    if window is None:
        return joined
    is_known = window.endless().holds(F.col(window.known or time), F.col(at))
    return joined.where(window.holds(F.col(time), F.col(at)) & is_known)
