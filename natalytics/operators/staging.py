"""Materialize intermediate results to avoid recomputing them."""

from __future__ import annotations

from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Observation

from natalytics.functions.columns import named
from natalytics.sources.scratch import new_scratch_path

StagingMode = Literal["table", "cache", "lazy"]

# Spark sizes input partitions by bytes. Without this cap, highly compressible data would put millions of rows in a task.
_ROWS_PER_FILE = 500_000


def stage(df: DataFrame, label: str, mode: StagingMode = "table") -> DataFrame:
    """Stage ``df`` for reuse and return a DataFrame with the same rows.

    ``table`` eagerly writes it to the shared scratch directory. This truncates lineage, survives executor
    loss and gives the optimizer accurate size statistics: a staged table smaller than
    ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, and a larger one is shuffled. ``cache`` persists
    it in executor memory until the caller unpersists it; ``lazy`` recomputes it on each use.
    """
    if mode == "lazy":
        return df
    if mode == "cache":
        return df.persist()
    if mode != "table":
        raise ValueError(f"unknown way of staging: {mode!r}")
    path = new_scratch_path(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``df`` as a table and collect the named aggregate metrics during the write."""
    observation = Observation()
    return stage(df.observe(observation, *named(metrics)), label), observation.get
