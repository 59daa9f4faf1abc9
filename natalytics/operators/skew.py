"""Hot key detection and skew-safe joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalytics.operators.staging import stage
from natalytics.session import (
    fits_broadcast,
    fits_hash_tables,
    has_fixed_order,
    needs_shuffle,
    get_shuffle_partitions,
)

# Expected number of sampled rows for a key at the limit, which estimates its size to within about 10%.
_SAMPLE_HITS = 100
# Broadcast up to this many hot keys (a few megabytes). Larger sets are shuffled like any other table.
_MAX_BROADCAST_KEYS = 100_000
# Multiple salts per partition smooth out uneven hashing of a hot key. The minimum number of rows per salt
# limits replication of the matching lookup row to 1% of the key's row count.
_SALTS_PER_PARTITION = 16
_LEAST_ROWS_PER_SALT = 100


@dataclass(frozen=True)
class Threshold:
    """A configurable row count above which a key is split. Affects query plans, never results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value from the session config, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows that one task may sort for a window.
MAX_GROUP_ROWS = Threshold("spark.natalytics.maxGroupRows", 100_000)
# Maximum rows per key that one task of a salted join may read.
MAX_JOIN_ROWS = Threshold("spark.natalytics.maxJoinRows", 10_000)
# Maximum anchors that each event of an entity may be joined to.
MAX_ANCHORS_PER_ENTITY = Threshold("spark.natalytics.maxAnchorsPerEntity", 16)
# Maximum intervals that each point of a key may be compared with.
MAX_INTERVALS_PER_KEY = Threshold("spark.natalytics.maxIntervalsPerKey", 200)
# Maximum rows, across all keys, that one task may sort or deduplicate.
MAX_TASK_ROWS = Threshold("spark.natalytics.maxTaskRows", 500_000)


def num_tasks_for_rows(spark: SparkSession, count: float) -> int:
    """Return the number of tasks for ``count`` rows: one per core, or more to stay within `MAX_TASK_ROWS`."""
    return max(
        math.ceil(count / MAX_TASK_ROWS.of(spark)),
        spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys that need skew handling. Every row is returned by exactly one of `heavy` and `light`."""

    keys: Sequence[str]
    values: DataFrame
    estimated_rows: float

    def heavy(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._filter(df, "left_semi")

    def light(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._filter(df, "left_anti")

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        # Structs compare null fields as equal, which makes the join null-safe.
        return df.join(self.values, F.struct(*self.keys) == F.col("_heavy_key"), how)


def _sizes(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Estimate each key's row count (``_rows``) from a sample large enough to detect keys over ``limit``."""
    fraction = min(1.0, _SAMPLE_HITS / limit)
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_rows"))
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], limit: int) -> HotKeys | None:
    """Return the keys with more than about ``limit`` rows, or None if there are none.

    For a large limit, counts are estimated from a sample to minimize the shuffle. They only
    determine which of two exact methods handles a key and do not affect results.
    """
    hot_key_sizes = _sizes(df, keys, limit).where(F.col("_rows") > limit)
    num_hot_keys, estimated_rows = hot_key_sizes.agg(
        F.count("*"), F.sum("_rows")
    ).first()
    if not num_hot_keys:
        return None
    values = stage(
        hot_key_sizes.select(F.struct(*keys).alias("_heavy_key")), "heavy-keys"
    )
    return HotKeys(
        keys,
        F.broadcast(values) if num_hot_keys <= _MAX_BROADCAST_KEYS else values,
        estimated_rows,
    )


def distinct_by_key(df: DataFrame, keys: Sequence[str], census: DataFrame) -> DataFrame:
    """Deduplicate a large table with few duplicates, keeping each non-hot key in one partition.

    A plain ``distinct`` holds a whole input partition in memory but removes almost nothing. Here rows are first
    repartitioned using `num_tasks_for_rows`. Only hot keys, which may be copies of one row, are deduplicated before
    the shuffle. ``census`` must be cheap to read and have at least as many rows per key.
    """
    spark = df.sparkSession
    hot_keys = find_hot_keys(census, keys, MAX_GROUP_ROWS.of(spark))
    num_tasks = num_tasks_for_rows(spark, census.count())
    if hot_keys is None:
        return df.repartition(num_tasks, *keys).distinct()
    return (
        hot_keys.light(df)
        .repartition(num_tasks, *keys)
        .distinct()
        .unionByName(hot_keys.heavy(df).distinct())
    )


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``summary`` that was just aggregated by the join key.

    Spark splits a skewed join partition only if both sides come directly from the join's own shuffles.
    An aggregate is already partitioned by its key and would skip that shuffle, so it is rebalanced first.
    """
    return df.join(summary.hint("rebalance"), on, how)


def skew_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join ``df`` on all columns of ``keys_df``. Both sides may be skewed."""
    return join_summary(df, keys_df.distinct(), keys_df.columns, "left_semi")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    census: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Inner, left or semi join a possibly skewed ``df`` to a ``lookup`` with few rows per key.

    AQE detects skew by compressed size, so it misses a million copies of one row. Here the rows of a hot key
    are assigned salts round-robin, regardless of content, and its lookup rows are replicated once per salt.
    Salting is skipped if Spark will broadcast the lookup, so the lookup should be staged. Otherwise key sizes are
    estimated eagerly from ``census``, a DataFrame that is cheap to read and has the same hot keys, or else from
    ``df``, which is staged first if reading it twice would repeat a shuffle.

    ``strategy`` is a join hint for a lookup that is too large to broadcast. Without one, Spark may still broadcast
    it after column pruning, using several times its size in driver memory. 'shuffle_hash' avoids buffering and
    sorting rows in each task. It is meant for a lookup without hot keys, and falls back to 'merge' if a
    task's share of the lookup is large.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(
            f"a salted join keeps or drops only rows of its left side, and cannot be {how!r}"
        )
    if fits_broadcast(lookup):
        return df.join(lookup, on, how)
    if census is None:
        df = census = stage(df, "unsalted") if needs_shuffle(df) else df
    keys = [on] if isinstance(on, str) else on
    salt_counts, estimated_rows = _compute_salt_counts(census, keys)
    if strategy == "shuffle_hash" and not fits_hash_tables(
        lookup, _min_join_tasks(df.sparkSession, estimated_rows)
    ):
        strategy = "merge"
    if salt_counts is None:
        return _sized_join(df, lookup, keys, how, estimated_rows, strategy)

    def add_salt_counts(side: DataFrame) -> DataFrame:
        join_conditions = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
        return (
            side.join(salt_counts, join_conditions, "left")
            .fillna({"_salts": 1})
            .drop(*(f"_hot_{key}" for key in keys))
        )

    # A retried task may receive its rows in a different order, but must assign each row the same salt.
    ordered = add_salt_counts(df)
    if not has_fixed_order(df):
        hashed = ordered.withColumn(
            "_hash", F.when(F.col("_salts") > 1, F.xxhash64("*"))
        )
        ordered = hashed.sortWithinPartitions("_hash")
    round_robin_index = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    salted_df = ordered.withColumn("_salt", F.pmod(round_robin_index, "_salts")).drop(
        "_salts", "_hash"
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_lookup = (
        add_salt_counts(lookup).withColumn("_salt", exploded_salts).drop("_salts")
    )
    return _sized_join(
        salted_df, salted_lookup, [*keys, "_salt"], how, estimated_rows, strategy
    ).drop("_salt")


def _min_join_tasks(spark: SparkSession, count: float) -> int:
    """Return the minimum number of tasks for a `_sized_join` of ``count`` rows. Tiny joins may use fewer."""
    num_tasks = num_tasks_for_rows(spark, count)
    return (
        num_tasks
        if num_tasks > spark.sparkContext.defaultParallelism
        else min(num_tasks, get_shuffle_partitions(spark))
    )


def _sized_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    count: float,
    strategy: str | None,
) -> DataFrame:
    """Join about ``count`` rows, repartitioning as needed to bound the number of rows per task."""
    spark = df.sparkSession
    if (
        num_tasks := num_tasks_for_rows(spark, count)
    ) > spark.sparkContext.defaultParallelism:
        df = df.repartition(num_tasks, *keys)
        lookup = lookup.repartition(num_tasks, *keys)
    return df.join(lookup.hint(strategy) if strategy else lookup, keys, how)


def _compute_salt_counts(
    census: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, float]:
    """Return a broadcast table of salt counts per hot key (None without hot keys) and the estimated total row count.

    The table has the key columns, prefixed with ``_hot_``, and the salt count in ``_salts``.
    Once one key exceeds the limit, salting others adds no cost, so keys over a tenth of the limit are included too.
    The table size is capped; any key dropped by the cap accounts for less than 1/100,000 of the rows.
    """
    spark = census.sparkSession
    limit = MAX_JOIN_ROWS.of(spark)
    uncapped_salts = F.ceil(F.col("_rows") / min(limit, _LEAST_ROWS_PER_SALT))
    num_salts = F.least(
        uncapped_salts, F.lit(_SALTS_PER_PARTITION * get_shuffle_partitions(spark))
    )
    key_sizes = _sizes(census, keys, limit)
    total_rows, max_key_rows = key_sizes.agg(
        F.zeroifnull(F.sum("_rows")), F.zeroifnull(F.max("_rows"))
    ).first()
    if max_key_rows <= limit:
        return None, total_rows
    candidates = key_sizes.where(F.col("_rows") > limit / 10)
    top_keys = stage(
        candidates.orderBy(F.desc("_rows"), *keys).limit(_MAX_BROADCAST_KEYS),
        "hot-keys",
    )
    salt_counts = top_keys.select(
        *(F.col(key).alias(f"_hot_{key}") for key in keys), num_salts.alias("_salts")
    )
    return F.broadcast(salt_counts), total_rows
