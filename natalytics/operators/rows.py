"""Operators that union, select, deduplicate, replicate or repartition rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalytics.functions.columns import ColumnOrName
from natalytics.session import get_shuffle_partitions

_COPIES_PER_TASK = 100_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_label_grid(spark: SparkSession, **labels: Sequence[Any]) -> DataFrame:
    """Build the Cartesian product of a report's fixed labels, so the report can include empty cells."""
    grid = spark.range(1, numPartitions=1)
    for name, values in labels.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.select(*labels)


def select_one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    keep: Literal["first", "last"],
) -> DataFrame:
    """Return the first or last row of each group, sorted ascending by ``order_by`` with nulls first.

    ``order_by`` must be unique within a group. Each input partition shuffles one row per group.
    """
    agg_fn = {"first": F.min_by, "last": F.max_by}[keep]
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(payload, F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def union_events(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union and deduplicate sources with the same columns, adding a 0/1 presence flag per source."""
    columns = next(iter(sources.values())).columns
    flagged_dfs = [
        df.withColumns({name: F.lit(int(name == source)) for name in sources})
        for source, df in sources.items()
    ]
    return (
        union_all(*flagged_dfs)
        .groupBy(*columns)
        .agg(*(F.max(name).alias(name) for name in sources))
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with their occurrence counts in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def count_changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Count added and removed rows, comparing all columns. Nulls compare equal, and each duplicate counts."""
    signed = union_all(
        before.withColumn("_sign", F.lit(-1)), after.withColumn("_sign", F.lit(1))
    )
    net_counts = signed.groupBy(*signed.drop("_sign").columns).agg(
        F.sum("_sign").alias("_net")
    )
    totals = (
        F.zeroifnull(F.sum(F.greatest(sign * F.col("_net"), F.lit(0))))
        for sign in (1, -1)
    )
    return tuple(net_counts.agg(*totals).first())


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in its ``times`` column. Large counts are split across tasks."""
    low_count_df = df.where(F.col(times).between(1, _COPIES_PER_TASK)).withColumn(
        "_from", F.lit(1)
    )
    high_count_df = (
        df.where(F.col(times) > _COPIES_PER_TASK)
        .withColumn(
            "_from", F.explode(F.sequence(F.lit(1), times, F.lit(_COPIES_PER_TASK)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_from")
    )
    copy_indices = F.sequence(
        "_from", F.least(F.col("_from") + _COPIES_PER_TASK - 1, F.col(times))
    )
    return (
        low_count_df.unionByName(high_count_df)
        .withColumn("_copy", F.explode(copy_indices))
        .drop("_from", "_copy", times)
    )


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key into at least one partition per core, for data that is compute-heavy for its size."""
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles())), key
    )
