"""Reshape long-format (key, code, value, time) facts to wide format."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.aggregates import first_row, last_row
from natalytics.functions.columns import ColumnOrName, named
from natalytics.functions.numbers import number, split_pair

NumberParser = Callable[[ColumnOrName], Column]

_ROW_AGGREGATES = {"first_text": first_row, "last_text": last_row}
_NUMERIC_AGGREGATES = {"min_number": F.min, "max_number": F.max}


class PivotSpec(NamedTuple):
    """A code and the `summarize_values` aggregate to compute for it."""

    code: str
    figure: Literal["first_text", "last_text", "min_number", "max_number"]


def split_paired_values(
    df: DataFrame,
    code_col: str,
    text_col: str,
    paired_code: str,
    part_codes: tuple[str, str],
) -> DataFrame:
    """Split each ``paired_code`` row, with a value such as '120/80', into two rows with the ``part_codes``."""
    codes = F.when(F.col(code_col) == paired_code, F.lit(list(part_codes))).otherwise(
        F.array(code_col)
    )
    left, right = split_pair(text_col)
    part_value = F.when(F.col("_half") == part_codes[0], left).otherwise(right)
    return (
        df.withColumn("_half", F.explode(codes))
        .withColumns(
            {
                text_col: F.when(F.col(code_col) == paired_code, part_value).otherwise(
                    F.col(text_col)
                ),
                code_col: F.col("_half"),
            }
        )
        .drop("_half")
    )


def summarize_values(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    order_by: Sequence[str],
    parser: NumberParser = number,
) -> DataFrame:
    """Aggregate each group to its counts, first and last time and text, and numeric minimum and maximum.

    The first ``order_by`` column is the timestamp. ``parser`` converts text to a number or null.
    """
    first = first_row(order_by, text_col)
    last = last_row(order_by, text_col)
    aggs = {
        "readings": F.count("*"),
        "numeric_readings": F.count("_number"),
        "first_time": first[order_by[0]],
        "first_text": first[text_col],
        "last_time": last[order_by[0]],
        "last_text": last[text_col],
        "min_number": F.min("_number"),
        "max_number": F.max("_number"),
    }
    return df.withColumn("_number", parser(text_col)).groupBy(*keys).agg(*named(aggs))


def collect_map_by_code(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Return one row per key, with a code-to-value map in ``output_col``.

    ``df`` must contain each code at most once per key, and only codes from a caller-defined list, whose
    length therefore bounds the map size.
    """
    return df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(code_col, value))).alias(output_col)
    )


def pivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    text_col: str,
    order_by: Sequence[str],
    specs: Mapping[str, PivotSpec],
    parser: NumberParser = number,
) -> DataFrame:
    """Return one row per key that has any of the requested codes, with one column per spec.

    All specs share one aggregation, so each input partition shuffles one row per key for any number of codes.
    """

    def build_agg(spec: PivotSpec) -> Column:
        matches_code = F.col(code_col) == spec.code
        if spec.figure in _ROW_AGGREGATES:
            return _ROW_AGGREGATES[spec.figure](order_by, text_col, where=matches_code)[
                text_col
            ]
        return _NUMERIC_AGGREGATES[spec.figure](F.when(matches_code, F.col("_number")))

    filtered = df.where(
        F.col(code_col).isin(*sorted({spec.code for spec in specs.values()}))
    )
    aggs = {name: build_agg(spec) for name, spec in specs.items()}
    return (
        filtered.withColumn("_number", parser(text_col))
        .groupBy(*keys)
        .agg(*named(aggs))
    )


def count_distinct_by_code(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    value_col: str,
    codes: Mapping[str, str],
) -> DataFrame:
    """Return one row per key, with the count of distinct non-null values for each named code.

    Deduplicating first avoids expanding the input once per distinct count.
    """
    counts = {
        name: F.count(F.when(F.col(code_col) == code, F.col(value_col)))
        for name, code in codes.items()
    }
    return (
        df.select(*keys, code_col, value_col)
        .distinct()
        .groupBy(*keys)
        .agg(*named(counts))
    )
