"""Look up code labels in a dictionary and match codes against rules.

A *dictionary* has one ``code_name`` per ``category`` and ``code``. A *rule* has a ``match_kind``,
'exact' or 'prefix', and a ``match_text``. No join hints are used: Spark broadcasts these tables if
their size allows and shuffles them otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.columns import ColumnOrName, as_column, named
from natalytics.functions.labels import normalize_code


class CodedColumn(NamedTuple):
    """A column of codes, or of arrays of codes, and the dictionary category they belong to."""

    column: ColumnOrName
    category: str


def lookup_labels(
    df: DataFrame, dictionary_df: DataFrame, labels: Mapping[str, CodedColumn]
) -> DataFrame:
    """Add a label column for each coded column. Null or unknown codes get a null label."""
    for label, (column, category) in labels.items():
        lookup_df = dictionary_df.where(F.col("category") == category).select(
            *named({"_code": "code", label: "code_name"})
        )
        df = df.join(lookup_df, as_column(column) == F.col("_code"), "left").drop(
            "_code"
        )
    return df


def rollup_labels(
    df: DataFrame,
    key_cols: list[str],
    dictionary_df: DataFrame,
    code_arrays: Mapping[str, CodedColumn],
    separator: str | None = ";",
) -> DataFrame:
    """Replace arrays of codes with their sorted names, joined by ``separator``, or as arrays if it is None.

    ``key_cols`` are passed through and must uniquely identify a row. Duplicate codes repeat their name, codes
    without a name are skipped, and an array with no named codes becomes null. All arrays share one join.
    """

    def tag_codes(label: str, coded: CodedColumn) -> Column:
        return F.struct(
            *named(
                {
                    "_list": F.lit(label),
                    "category": F.lit(coded.category),
                    "_codes": coded.column,
                }
            )
        )

    codes_df = df.select(
        *key_cols,
        F.inline(
            F.array(*(tag_codes(label, coded) for label, coded in code_arrays.items()))
        ),
    )
    lookup_df = dictionary_df.where(
        F.col("category").isin(*(coded.category for coded in code_arrays.values()))
    )
    labeled_df = codes_df.select(
        *key_cols, "_list", "category", F.explode_outer("_codes").alias("code")
    ).join(
        lookup_df.select("category", "code", "code_name"), ["category", "code"], "left"
    )

    def collect_names(label: str) -> Column:
        names = F.sort_array(
            F.collect_list(F.when(F.col("_list") == label, F.col("code_name")))
        )
        return F.when(
            F.size(names) > 0,
            names if separator is None else F.array_join(names, separator),
        )

    return labeled_df.groupBy(*key_cols).agg(
        *(collect_names(label).alias(label) for label in code_arrays)
    )


def match_rules(
    df: DataFrame, code_col: str, rules_df: DataFrame, *, fold: bool = False
) -> DataFrame:
    """Join each row to every rule that its ``code_col`` matches; ``fold`` ignores ASCII case and padding.

    Each code is exploded into its prefixes, which makes this an equi-join whose cost does not grow
    with the number of rules. Apply it to distinct codes and join the result back to the fact table.
    """
    code, pattern = (
        (normalize_code(code_col), normalize_code("match_text"))
        if fold
        else (F.col(code_col), F.col("match_text"))
    )
    prefixes_df = df.withColumn(
        "_length", F.explode(F.sequence(F.lit(0), F.length(code)))
    )
    match_kind = F.col("match_kind")
    is_valid_length = (match_kind == "prefix") | (
        (match_kind == "exact") & (F.col("_length") == F.length(code))
    )
    return prefixes_df.join(
        rules_df, (F.left(code, "_length") == pattern) & is_valid_length
    ).drop("_length")
