"""Column expressions for mapping codes and free text to categorical labels."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalytics.functions.columns import ColumnOrName, any_of, as_column


def classify(conditions: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the first label in ``conditions`` whose condition is true, otherwise ``default``."""
    case_expr = None
    for label, condition in conditions.items():
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def recode(
    code: ColumnOrName, groups: Mapping[Any, Sequence[Any]], default: Any = None
) -> Column:
    """Return the label of the first group containing the code, otherwise ``default``."""
    code = as_column(code)
    return classify(
        {label: code.isin(*codes) for label, codes in groups.items()}, default
    )


def collapse_labels(labels: ColumnOrName, several: str = "Multiple") -> Column:
    """Return the array's only distinct label, ``several`` if it has more than one, or null if it has none."""
    distinct_labels = F.array_distinct(F.array_compact(labels))
    return F.when(F.size(distinct_labels) > 1, several).otherwise(
        F.get(distinct_labels, 0)
    )


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings."""
    return any_of(as_column(text).contains(substring) for substring in substrings)


def normalize_code(code: ColumnOrName) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)
