"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Most joins here feed an aggregation on the join key. To avoid an extra shuffle, Spark does not
# split the skewed partitions of such a join unless forced to.
_SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows from the same stay are similar and compress well, so a skewed partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Spark estimates table size from file size. IDs, codes and flags compress so well in Parquet that a few megabytes
# on disk can take hundreds of megabytes on the driver when broadcast.
_COMPRESSION_FACTOR_KEY = "spark.sql.sources.fileCompressionFactor"
_SIZE_SETTINGS = {
    _COMPRESSION_FACTOR_KEY: "16",
    # For the same reason, tasks that sort or aggregate can handle only a quarter of the default partition size.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# The JVM does not JIT-compile methods over 8,000 bytes. Above this limit, Spark skips whole-stage codegen.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# A join's hash table cannot spill to disk.
_HASH_TABLE_BYTES_PER_TASK = 64 << 20

# Every running job keeps its plans, generated code, threads and broadcasts on the driver.
_HEAP_PER_JOB = 256 << 20
_LEAST_JOBS = 2
_MOST_JOBS = 24


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("natalytics")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # The wide table alone compiles more classes than the default cache of 100 holds.
        "spark.sql.codegen.cache.maxEntries": "4000",
        # Recording a Python call site for every column expression slows down planning wide tables.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(
        map=defaults | _SKEW_SETTINGS | (settings or {})
    ).getOrCreate()


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply ``settings`` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def enable_skew_handling(spark: SparkSession) -> None:
    """Enable adaptive skew join handling on an externally created session."""
    set_defaults(spark, _SKEW_SETTINGS)


def configure_compression_sizing(spark: SparkSession) -> None:
    """Configure the planner to use the in-memory size of hospital tables rather than their on-disk size."""
    set_defaults(spark, _SIZE_SETTINGS)


def configure_codegen(spark: SparkSession) -> None:
    """Limit generated method size so that stages with dozens of features can still be JIT-compiled."""
    set_defaults(spark, _CODEGEN_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def driver_heap(spark: SparkSession) -> int:
    """Return the driver's maximum heap size in bytes."""
    return spark._jvm.Runtime.getRuntime().maxMemory()


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the auto broadcast join threshold. Reads no data."""
    return (
        _estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_hash_tables(rows: DataFrame, num_tasks: int) -> bool:
    """Return whether the rows fit in memory when split evenly across ``num_tasks`` tasks. Reads no data."""
    return _estimated_bytes(rows) <= num_tasks * _HASH_TABLE_BYTES_PER_TASK


def is_small_on_disk(rows: DataFrame) -> bool:
    """Return whether the rows would pass `fits_broadcast` at their compressed size. Reads no data."""
    spark = rows.sparkSession
    return _estimated_bytes(rows) <= spark._jconf.autoBroadcastJoinThreshold() * float(
        spark.conf.get(_COMPRESSION_FACTOR_KEY)
    )


def needs_shuffle(rows: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle. Reads no data."""
    return (
        re.search(r"\bExchange ", rows._jdf.queryExecution().executedPlan().toString())
        is not None
    )


def has_fixed_order(rows: DataFrame) -> bool:
    """Return whether the rows come from Parquet scans with no shuffle, so task retries see the same row order."""
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    is_parquet_only = all(
        leaves.apply(i).nodeName().startswith("Scan parquet")
        for i in range(leaves.size())
    )
    return is_parquet_only and not needs_shuffle(rows)


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``work`` on each item in a thread pool, so that their Spark jobs share the cluster.

    Concurrency depends on the driver's heap size. Threads inherit the caller's job group and scheduler
    pool. Results are returned in the order of ``items``.
    """
    with ThreadPoolExecutor(
        min(max(driver_heap(spark) // _HEAP_PER_JOB, _LEAST_JOBS), _MOST_JOBS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
