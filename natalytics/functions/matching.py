"""Build row filter conditions from declarative match specs.

A match spec maps column names to predicates, which are combined with AND. Each column takes a value, a list of values,
or a mapping of the operators below to their arguments. The key 'any' takes a list of specs, which are combined with OR.
Null values satisfy no operator except 'null'.
Example: ``{"any": [{"name": {"prefix": "red"}}, {"kind": "promo", "size": {"at_least": 3}}]}``.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalytics.functions.columns import any_of
from natalytics.functions.labels import contains_any

Match = Mapping[str, Any]

_ANY = "any"


def _as_list(values: Any) -> list[Any]:
    return list(values) if isinstance(values, list | tuple) else [values]


MATCH_OPERATORS: dict[str, Callable[[Column, Any], Column]] = {
    "in": lambda column, values: column.isin(_as_list(values)),
    "not_in": lambda column, values: column.isNotNull()
    & ~column.isin(_as_list(values)),
    "prefix": lambda column, prefixes: any_of(
        column.startswith(prefix) for prefix in _as_list(prefixes)
    ),
    "contains": lambda column, words: contains_any(column, _as_list(words)),
    "has": lambda array, elements: any_of(
        F.array_contains(array, element) for element in _as_list(elements)
    ),
    "at_least": operator.ge,
    "below": operator.lt,
    "null": lambda column, expected: (
        column.isNull() if expected else column.isNotNull()
    ),
    "empty": lambda array, expected: (
        F.array_size(array) == 0 if expected else F.array_size(array) > 0
    ),
}


def _normalize_predicates(spec: Any) -> Mapping[str, Any]:
    return spec if isinstance(spec, Mapping) else {"in": spec}


def iter_predicates(match: Match) -> Iterator[tuple[str, str]]:
    """Yield the column name and operator name of every predicate in a match spec."""
    for name, spec in match.items():
        if name == _ANY:
            for alternative in spec:
                yield from iter_predicates(alternative)
        else:
            yield from ((name, op) for op in _normalize_predicates(spec))


def matches(match: Match, resolve_column: Callable[[str], Column] = F.col) -> Column:
    """Return a condition that is true for rows satisfying the match spec, and false or null otherwise.

    ``resolve_column`` maps each name in the spec to a column expression.
    """
    conditions = []
    for name, spec in match.items():
        if name == _ANY:
            conditions.append(
                any_of(matches(alternative, resolve_column) for alternative in spec)
            )
        else:
            conditions.extend(
                MATCH_OPERATORS[op](resolve_column(name), arg)
                for op, arg in _normalize_predicates(spec).items()
            )
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def matches_any(alternatives: Iterable[Match]) -> Column:
    """Return a condition that is true for rows satisfying at least one of the match specs.

    Specs that only look for strings in the same array column are merged into one ``arrays_overlap`` call. With a
    separate predicate for each, the generated code for a step with dozens of features would be too large to compile.
    """
    values_by_column = defaultdict(list)
    other_conditions = []
    for match in alternatives:
        name = next(iter(match), _ANY)
        is_membership_check = (
            len(match) == 1
            and name != _ANY
            and list(_normalize_predicates(match[name])) == ["has"]
        )
        elements = _as_list(match[name]["has"]) if is_membership_check else []
        if elements and all(isinstance(element, str) for element in elements):
            values_by_column[name] += elements
        else:
            other_conditions.append(matches(match))
    return any_of(
        [
            *(
                F.arrays_overlap(name, F.lit(values))
                for name, values in values_by_column.items()
            ),
            *other_conditions,
        ]
    )
