"""Declarative feature specifications, so that features can be added or changed without writing code.

A specification is a list of mappings, in Python or in JSON, with the fields of `Feature` or, if ``on`` is 'row',
of `DerivedFeature`. Names starting with '_' are intermediate features and are excluded from the output::

    [{"name": "_recent", "window": {"farthest": 24, "unit": "hour"}, "match": {"kind": "error"}},
     {"name": "spent", "on": "anchor", "reduce": "sum", "value": "price", "default": 0},
     {"name": "at_risk", "on": "row", "match": {"_recent": 1, "spent": {"at_least": 100}}}]
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any, Literal, get_args

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalytics.functions.clock import (
    Counting,
    TimeUnit,
    timestamp_literal,
    interval_literal,
    truncate_time,
    steps,
    is_within_time_limit,
)
from natalytics.functions.matching import MATCH_OPERATORS, Match, iter_predicates

Scope = Literal["anchor", "entity"]
Side = Literal["before", "after"]
Reduction = Literal["flag", "count", "sum", "min", "max", "first", "last", "list"]


class SpecificationError(ValueError):
    """Raised when a specification is inconsistent or does not match the input schema."""


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SpecificationError(message)


def _require_one_of(name: str, value: Any, choices: Collection[str]) -> None:
    _require(
        value in choices, f"{name} must be one of {', '.join(choices)}, not {value!r}"
    )


def _referenced_columns(match: Match) -> set[str]:
    for _, operator in iter_predicates(match):
        _require_one_of("a test", operator, MATCH_OPERATORS)
    return {column for column, _ in iter_predicates(match)}


@dataclass(frozen=True)
class Window:
    """A time window on one ``side`` of an anchor, from ``nearest`` to ``farthest`` steps of ``unit`` away.

    An ``inclusive`` window includes events at exactly the anchor time. Features that look back for an entity's
    latest event support two more options: ``counting`` 'elapsed' measures ``farthest`` as elapsed time, and ``known``
    names a second timestamp column, such as a report time, which must not be after the anchor either.
    """

    side: Side = "before"
    nearest: int = 0
    farthest: int | None = None
    unit: TimeUnit = "day"
    inclusive: bool = True
    counting: Counting = "boundary"
    known: str | None = None

    def __post_init__(self) -> None:
        for name, literal_type in (
            ("side", Side),
            ("unit", TimeUnit),
            ("counting", Counting),
        ):
            _require_one_of(name, getattr(self, name), get_args(literal_type))
        is_ordered = (
            0
            <= self.nearest
            <= (self.nearest if self.farthest is None else self.farthest)
        )
        _require(is_ordered, "nearest must be from 0 to farthest")

    def holds(self, event_time: Column, anchor_time: Column) -> Column:
        """Return whether ``event_time`` falls within the window relative to ``anchor_time``."""
        earlier, later = self._in_order(event_time, anchor_time)
        condition = earlier <= later if self.inclusive else earlier < later
        if self.nearest:
            condition &= steps(earlier, later, self.unit) >= self.nearest
        return condition & self.reaches(event_time, anchor_time)

    def reaches(self, event_time: Column, anchor_time: Column) -> Column:
        """Return whether an event on the window's side of the anchor is within the ``farthest`` bound."""
        if self.farthest is None:
            return F.lit(True)
        return is_within_time_limit(
            *self._in_order(event_time, anchor_time),
            self.farthest,
            self.unit,
            self.counting,
        )

    def in_steps(self) -> Window:
        """Return a window with 'boundary' counting that covers this one."""
        if self.counting == "boundary" or self.farthest is None:
            return self
        return replace(self, farthest=self.farthest + 1, counting="boundary")

    def endless(self) -> Window:
        """Return a copy of this window without the ``farthest`` bound."""
        return replace(
            self,
            farthest=None,
            unit=self.unit if self.nearest else "day",
            counting="boundary",
        )

    def interval(self, anchor_time: Column) -> tuple[Column, Column]:
        """Return the half-open interval [start, end) of a window with 'boundary' counting."""

        def boundary_at(offset: int) -> Column:
            return truncate_time(anchor_time, self.unit) + interval_literal(
                offset, self.unit
            )

        anchor_bound = anchor_time + interval_literal(
            int(self.inclusive == (self.side == "before")), "microsecond"
        )
        if self.side == "before":
            start = (
                timestamp_literal(date.min)
                if self.farthest is None
                else boundary_at(-self.farthest)
            )
            return start, (
                boundary_at(1 - self.nearest) if self.nearest else anchor_bound
            )
        end = (
            timestamp_literal(date.max) + interval_literal(1, "day")
            if self.farthest is None
            else boundary_at(self.farthest + 1)
        )
        return boundary_at(self.nearest) if self.nearest else anchor_bound, end

    def _in_order(
        self, event_time: Column, anchor_time: Column
    ) -> tuple[Column, Column]:
        return (
            (event_time, anchor_time)
            if self.side == "before"
            else (anchor_time, event_time)
        )


@dataclass(frozen=True)
class Feature:
    """One value per anchor, aggregated from the events that satisfy ``match`` and fall within ``window``.

    ``on`` sets the scope: the anchor's own events, or all of its entity's. Without a window, event time is not
    filtered and may be null. ``reduce`` selects the aggregation: a 0/1 'flag', a 'count', or the 'sum', 'min', 'max',
    sorted 'list', 'first' or 'last' of the ``value`` column. Only 'first' and 'last' can select a null; they order
    events by time, then by the ``ties`` columns, then by value, with nulls first. With ``latest_per``, only the latest
    event per item (a distinct combination of those columns) is aggregated. ``default`` replaces a null result.
    """

    name: str
    on: Scope = "entity"
    window: Window | None = None
    match: Match = field(default_factory=dict)
    reduce: Reduction = "flag"
    value: str | None = None
    ties: tuple[str, ...] = ()
    latest_per: tuple[str, ...] = ()
    default: Any = None

    def __post_init__(self) -> None:
        _require_one_of("on", self.on, get_args(Scope))
        _require_one_of("reduce", self.reduce, get_args(Reduction))
        _require(
            (self.value is None) == (self.reduce in ("flag", "count")),
            "only flags and counts have no value",
        )
        is_simple_window = self.window is None or (
            self.window.known is None and self.window.counting == "boundary"
        )
        _require(
            is_simple_window or self.seeks_latest,
            "'known' and 'elapsed' need a look back for an entity's latest event",
        )
        _referenced_columns(self.match)

    @property
    def seeks_latest(self) -> bool:
        """Whether the value depends only on the latest matching event before the anchor, per entity or per item."""
        is_lookback = (
            self.on == "entity"
            and self.window is not None
            and self.window.side == "before"
        )
        return is_lookback and (
            bool(self.latest_per) or self.reduce in ("flag", "last")
        )

    @property
    def item_match(self) -> Match:
        """The predicates in ``match`` that reference only the ``latest_per`` columns."""
        return {
            name: predicate
            for name, predicate in self.match.items()
            if _referenced_columns({name: predicate}) <= set(self.latest_per)
        }

    @property
    def columns(self) -> set[str]:
        """The event columns referenced by this feature."""
        optional_columns = (self.value, self.window and self.window.known)
        return _referenced_columns(self.match) | {
            *self.ties,
            *self.latest_per,
            *filter(None, optional_columns),
        }


@dataclass(frozen=True)
class DerivedFeature:
    """A row-level feature: a 0/1 flag for ``match``, or the first non-null value among the ``first_of`` columns."""

    name: str
    match: Match = field(default_factory=dict)
    first_of: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _require(
            bool(_referenced_columns(self.match)) != bool(self.first_of),
            "it needs either a match or first_of",
        )

    @property
    def columns(self) -> set[str]:
        """The columns and earlier features referenced by this feature."""
        return _referenced_columns(self.match) | set(self.first_of)


def _parse_feature(entry: Mapping[str, Any]) -> Feature | DerivedFeature:
    fields = dict(entry)
    for name in fields.keys() & {"ties", "latest_per", "first_of"}:
        fields[name] = (
            (fields[name],) if isinstance(fields[name], str) else tuple(fields[name])
        )
    try:
        if fields.get("window") is not None:
            fields["window"] = Window(**fields["window"])
        if fields.get("on") != "row":
            return Feature(**fields)
        del fields["on"]
        return DerivedFeature(**fields)
    except (TypeError, SpecificationError) as error:
        raise SpecificationError(f"feature {entry.get('name')}: {error}") from error


@dataclass(frozen=True)
class Specification:
    """Features in output column order. A derived feature may reference any aggregated or earlier feature."""

    features: tuple[Feature | DerivedFeature, ...]

    def __post_init__(self) -> None:
        name_counts = Counter(feature.name.lower() for feature in self.features)
        for name, count in name_counts.items():
            _require(count == 1, f"the feature name {name} is repeated")
            _require(
                bool(re.fullmatch(r"\w+", name)),
                f"a feature name has only letters, digits and '_': {name!r}",
            )

    @classmethod
    def parse(cls, entries: str | Sequence[Mapping[str, Any]]) -> Specification:
        """Parse a specification from a list of mappings or the equivalent JSON string."""
        return cls(
            tuple(
                map(
                    _parse_feature,
                    json.loads(entries) if isinstance(entries, str) else entries,
                )
            )
        )

    @property
    def reduced(self) -> list[Feature]:
        """The features aggregated from events."""
        return [feature for feature in self.features if isinstance(feature, Feature)]

    @property
    def derived(self) -> list[DerivedFeature]:
        """The features derived from other columns in the same row."""
        return [
            feature for feature in self.features if isinstance(feature, DerivedFeature)
        ]

    @property
    def shown(self) -> list[str]:
        """The output feature names, excluding intermediate features."""
        return [
            feature.name
            for feature in self.features
            if not feature.name.startswith("_")
        ]

    def check(
        self, row_columns: Collection[str], event_columns: Collection[str] = ()
    ) -> None:
        """Raise `SpecificationError` if a feature references an unknown column or has the name of a row column."""
        available_columns = {*row_columns, *(feature.name for feature in self.reduced)}
        for feature in self.features:
            unknown = feature.columns - (
                available_columns
                if isinstance(feature, DerivedFeature)
                else set(event_columns)
            )
            _require(
                not unknown,
                f"feature {feature.name}: unknown column {', '.join(sorted(unknown))}",
            )
            _require(
                feature.name not in row_columns,
                f"feature {feature.name}: the rows have such a column already",
            )
            available_columns.add(feature.name)
