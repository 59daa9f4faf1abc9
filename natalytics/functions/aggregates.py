"""Aggregate expressions for pivoting long-format event tables into feature columns.

All of them support partial aggregation before the shuffle, so a skewed key contributes only one row per
input partition. For that reason, first and last rows are selected with an aggregate instead of a window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalytics.functions.columns import ColumnOrName, as_column, flag
from natalytics.functions.labels import contains_any, recode

AnswerMode = Literal["text", "equals", "contains", "grade"]


def _row(
    order: Sequence[ColumnOrName], values: Sequence[ColumnOrName], where: Column | None
) -> Column:
    row = F.struct(*order, *values)
    return row if where is None else F.when(where, row)


def first_row(
    order: Sequence[ColumnOrName], *values: ColumnOrName, where: Column | None = None
) -> Column:
    """Return a struct of ``order`` and ``values`` from the group's first row. Nulls sort first."""
    return F.min(_row(order, values, where))


def last_row(
    order: Sequence[ColumnOrName], *values: ColumnOrName, where: Column | None = None
) -> Column:
    """Return a struct of ``order`` and ``values`` from the group's last row. Nulls sort first."""
    return F.max(_row(order, values, where))


def any_flag(condition: Column) -> Column:
    """Return 1 if the condition is true for any row in the group, otherwise 0."""
    return F.max(flag(condition))


def aggregate_answers(
    text: ColumnOrName, where: Column, mode: AnswerMode, answers: Sequence[str] = ()
) -> Column:
    """Aggregate the text values of the rows matching ``where`` into one feature, according to ``mode``.

    'text' returns the lexicographic maximum. 'equals' and 'contains' return 1 if any value matches one of
    ``answers``, otherwise 0. 'grade' returns the highest 1-based position of any value in ``answers``;
    unlisted values count as 0, and the result is null if no rows match ``where``.
    """
    text = as_column(text)
    if mode == "equals":
        return any_flag(where & text.isin(*answers))
    if mode == "contains":
        return any_flag(where & contains_any(text, answers))
    if mode == "grade":
        text = recode(
            text,
            {grade: [answer] for grade, answer in enumerate(answers, 1)},
            default=0,
        )
    return F.max(F.when(where, text))


def sum_by_code(
    code: ColumnOrName, value: ColumnOrName, codes: Mapping[str, str]
) -> list[Column]:
    """Return one aliased conditional sum per code. Rows with other codes contribute 0."""
    code, value = as_column(code), as_column(value)
    return [
        F.sum(F.when(code == target_code, value).otherwise(0)).alias(name)
        for name, target_code in codes.items()
    ]


def count_distinct_lines(line_column: str) -> tuple[Column, Column]:
    """Return a bucket key and a bitmap aggregate that count distinct line numbers in buckets of 64.

    Each line number sets one bit, so duplicates count once while only one row per bucket is shuffled.
    """
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(line_column).bitwiseAND(63)
    )
    return F.shiftright(line_column, 6), F.bit_count(F.bit_or(bitmask))
