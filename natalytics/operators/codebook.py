"""Single-pass column profiling for wide tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType

from natalytics.functions.columns import named
from natalytics.operators.rows import build_label_grid, union_all


def codebook(df: DataFrame, id_cols: Collection[str] = ()) -> DataFrame:
    """Return one row per column with its row, non-null (``filled``) and distinct counts, even for an empty table.

    Numeric columns other than ``id_cols`` get a ``total``, and string columns a minimum and maximum. Doubles get no
    distinct count, since their last digits are floating-point noise. Values are pre-aggregated before the shuffle,
    so flag columns are very cheap to profile.
    """

    def has_type(expected_type: type) -> Column:
        types = enumerate(field.dataType for field in df.schema)
        return F.col("place").isin(
            [idx for idx, data_type in types if isinstance(data_type, expected_type)]
        )

    unpivoted_df = df.select(
        F.posexplode(F.array(*(df[name].cast("string") for name in df.columns)))
    )
    value_counts_df = (
        unpivoted_df.toDF("place", "text").groupBy("place", "text").count()
    )
    name = F.get(F.lit(df.columns), "place")
    text = F.col("text")
    frequency = F.col("count")
    numeric_value = F.when(
        has_type(NumericType) & ~name.isin(list(id_cols)), text.try_cast("double")
    )
    aggregations = {
        "row_count": F.zeroifnull(F.sum(frequency)),
        "filled": F.zeroifnull(F.sum(F.when(text.isNotNull(), frequency))),
        "distinct_values": F.when(~has_type(DoubleType), F.count(text)),
        "total": F.sum(numeric_value * frequency),
        "least_text": F.when(has_type(StringType), F.min(text)),
        "greatest_text": F.when(has_type(StringType), F.max(text)),
    }
    positions_df = build_label_grid(df.sparkSession, place=range(len(df.columns)))
    profile_df = (
        union_all(positions_df, value_counts_df)
        .groupBy("place")
        .agg(*named(aggregations))
    )
    return profile_df.select(
        name.alias("column_name"),
        (F.col("place") + 1).alias("column_no"),
        *aggregations,
    )
