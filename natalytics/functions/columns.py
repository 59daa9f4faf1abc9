"""Shared helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def named(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression in the mapping to its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def nested_literal(value: object, schema: str) -> Column:
    """Convert nested lists and dictionaries to a single literal with the given schema."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)
