"""Conditions for Parquet predicate pushdown and partition pruning.

Each condition tests one stored column and never evaluates to null, so its negation can also be pushed down.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.clock import in_window


@dataclass(frozen=True)
class Between:
    """Matches timestamps in the date range ``[start, end)``; a missing bound leaves that side unbounded."""

    column: str
    start: date | None = None
    end: date | None = None

    @property
    def holds(self) -> Column:
        """The condition as a boolean column."""
        return F.col(self.column).isNotNull() & in_window(
            self.column, self.start, self.end
        )


@dataclass(frozen=True)
class OneOf:
    """Matches rows where ``column`` is in ``values``."""

    column: str
    values: tuple[str, ...]

    @property
    def holds(self) -> Column:
        """The condition as a boolean column."""
        return F.col(self.column).isNotNull() & F.col(self.column).isin(
            *sorted(set(self.values))
        )


@dataclass(frozen=True)
class Not:
    """Matches rows that fail another condition, including those that fail because of a null."""

    condition: Condition

    @property
    def column(self) -> str:
        """The column tested by the negated condition."""
        return self.condition.column

    @property
    def holds(self) -> Column:
        """The condition as a boolean column."""
        return ~self.condition.holds


Condition = Between | OneOf | Not


def filter_all(df: DataFrame, conditions: Iterable[Condition]) -> DataFrame:
    """Return the rows that match every condition."""
    for condition in conditions:
        df = df.where(condition.holds)
    return df


def disjoint_branches(conditions: Sequence[Condition]) -> list[tuple[Condition, ...]]:
    """Rewrite 'a or b or c' as the mutually exclusive branches 'a', 'b, not a' and 'c, not a, not b'."""
    return [
        (condition, *map(Not, conditions[:index]))
        for index, condition in enumerate(conditions)
    ]


@dataclass(frozen=True)
class TimePartitioning:
    """Declares that a table's partition ``column`` is its ``time`` column formatted with ``pattern``.

    Spark cannot infer this, and would scan every partition for a filter on ``time``. The pattern must have year,
    month or day granularity, such as 'yyyy-MM' or 'yyyyMMdd'. Rows with a null time may be in any partition.
    An empty ``column`` disables pruning.
    """

    time: str = ""
    column: str = ""
    pattern: str = "yyyy-MM"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"yyyy(-?MM(-?dd)?)?", self.pattern):
            raise ValueError(
                f"partitions named {self.pattern!r} do not sort like the times in them"
            )

    def prune(self, df: DataFrame, conditions: Iterable[Condition]) -> DataFrame:
        """Prune partitions that cannot match the conditions. No-op if ``df`` lacks the partition column."""
        if self.column not in df.columns:
            return df

        def to_partition_value(day: Column) -> Column:
            return F.date_format(day, self.pattern).cast(
                df.schema[self.column].dataType
            )

        for condition in conditions:
            if isinstance(condition, Between) and condition.column == self.time:
                if condition.start:
                    df = df.where(
                        F.col(self.column) >= to_partition_value(F.lit(condition.start))
                    )
                if condition.end:
                    df = df.where(
                        F.col(self.column)
                        <= to_partition_value(F.date_sub(F.lit(condition.end), 1))
                    )
        return df
