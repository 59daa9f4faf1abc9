"""Summarize ID or time values as a few covering ranges that scans can use for data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.columns import ColumnOrName, any_of, as_column

# Inclusive (min, max) bounds of an integer range.
ValueRange = tuple[int, int]

_NUM_BINS = 4096


def find_covering_ranges(
    df: DataFrame, column: ColumnOrName, most: int = 32
) -> list[ValueRange]:
    """Return up to ``most`` sorted ranges that cover every non-null value of an integer column.

    Ranges are split at the widest gaps, so an outlier gets its own range instead of widening another.
    """
    column = as_column(column)
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return []
    bin_id = F.floor((column.cast("double") - low) / max((high - low) / _NUM_BINS, 1))
    bin_bounds_df = (
        df.where(column.isNotNull()).groupBy(bin_id).agg(F.min(column), F.max(column))
    )
    bins = sorted(row[1:] for row in bin_bounds_df.collect())
    gaps = sorted((bins[idx][0] - bins[idx - 1][1], idx) for idx in range(1, len(bins)))
    split_indices = sorted(idx for width, idx in gaps[::-1][: most - 1] if width > 1)
    return [
        (bins[start][0], bins[end - 1][1])
        for start, end in pairwise([0, *split_indices, len(bins)])
    ]


def in_ranges(column: ColumnOrName, ranges: Sequence[ValueRange]) -> Column:
    """Check whether ``column`` is in any of the ranges. On a stored column, the predicate is pushed down to Parquet."""
    return any_of(as_column(column).between(low, high) for low, high in ranges)
