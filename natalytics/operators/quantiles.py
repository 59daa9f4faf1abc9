"""Exact descriptive statistics for groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.columns import named, ratio
from natalytics.operators.ordered import running_sum, scan
from natalytics.operators.skew import join_summary
from natalytics.operators.staging import stage


def describe_exact(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``present`` and ``missing`` counts and statistics of ``value_col`` per group of non-null ``keys``.

    The statistics are ``mean_value``, ``sd_value``, ``min_value``, ``max_value`` and the named ``quantiles``.
    Quantiles are interpolated linearly. Spark's built-in exact percentile holds all of a group's values in
    one task; this instead ranks the distinct values with a distributed cumulative count.
    """
    histogram = stage(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows")), "histogram"
    )
    value = F.col(value_col)
    weight = F.when(value.isNotNull(), F.col("_rows")).otherwise(0)
    moments = {
        "present": F.sum(weight),
        "missing": F.sum("_rows") - F.sum(weight),
        "mean_value": ratio(F.sum(value * weight), F.sum(weight)),
    }
    with_moments = join_summary(
        histogram, histogram.groupBy(*keys).agg(*named(moments)), list(keys)
    )
    ranked = scan(
        with_moments,
        keys,
        [value_col],
        {"_upto": running_sum(weight)},
        census=histogram,
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, value))

    def compute_quantile(probability: float) -> Column:
        position = probability * (F.col("present") - 1)
        lower = get_value_at_rank(F.floor(position))
        upper = get_value_at_rank(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    variance = ratio(
        F.sum(weight * (value - F.col("mean_value")) ** 2), F.col("present") - 1
    )
    aggs = {
        "sd_value": F.sqrt(variance),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }
    aggs |= {
        name: compute_quantile(probability) for name, probability in quantiles.items()
    }
    return ranked.groupBy(*keys, *moments).agg(*named(aggs))
