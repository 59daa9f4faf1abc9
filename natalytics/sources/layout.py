"""Table writes with key uniqueness checks and optional bucketing for shuffle-free joins."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from natalytics.session import set_defaults
from natalytics.sources import files
from natalytics.sources.scratch import new_scratch_path

# Spark supports bucketing only for catalog tables, so folders are temporarily registered in this database.
DATABASE_SETTING = "spark.natalytics.scratchDatabase"

# Without this, Spark re-sorts the buckets even though each is a single sorted file.
_SORTED_BUCKET_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
# Empty marker file whose name records a folder's bucket column and bucket count. Parquet readers ignore it.
_BUCKET_MARKER = re.compile(r"_buckets\.(\w+)\.(\d+)")


class DuplicateKeyError(ValueError):
    """Raised when the rows written to a table contain duplicate keys."""


@dataclass(frozen=True)
class Layout:
    """A table's unique ``key`` and its number of ``buckets``. Rows are bucketed by the first key column.

    Tables with the same number of buckets can be joined without a shuffle or a sort.
    """

    key: tuple[str, ...] = ()
    buckets: int | None = None

    def write(self, df: DataFrame, path: str) -> None:
        """Write plain Parquet files to a new folder, then raise `DuplicateKeyError` if any key was duplicated.

        Duplicates are counted during the write, using the sort that bucketing already needs. The input is read once.
        """
        if not self.key:
            df.write.parquet(path)
            return
        partitioned_df = (
            df.repartition(self.buckets, self.key[0]) if self.buckets else df
        )
        is_duplicate = (
            F.row_number().over(Window.partitionBy(*self.key).orderBy(self.key[0])) > 1
        )
        observation = Observation()
        metrics = (
            F.count("*").alias("rows"),
            F.count_if("_is_repeat").alias("repeats"),
        )
        observed_df = (
            partitioned_df.withColumn("_is_repeat", is_duplicate)
            .observe(observation, *metrics)
            .drop("_is_repeat")
        )
        if self.buckets:
            self._write_buckets(observed_df, path)
        else:
            observed_df.write.parquet(path)
        counts = observation.get
        if counts["repeats"]:
            raise DuplicateKeyError(
                f"{counts['repeats']} of the rows for {path} repeat the key {', '.join(self.key)}"
            )
        if self.buckets and counts["rows"]:
            files.touch(
                df.sparkSession, f"{path}/_buckets.{self.key[0]}.{self.buckets}"
            )
        elif self.buckets:
            # An empty bucketed write produces no data files, so write an empty one for schema inference.
            df.limit(0).write.mode("append").parquet(path)

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to the shared scratch folder with this layout and read it back."""
        path = new_scratch_path(df.sparkSession, label)
        self.write(df, path)
        return read_parquet_folder(df.sparkSession, path, df.schema)

    def _write_buckets(self, df: DataFrame, path: str) -> None:
        spark, bucket_col = df.sparkSession, self.key[0]
        writer = (
            df.write.format("parquet")
            .bucketBy(self.buckets, bucket_col)
            .sortBy(bucket_col)
        )
        with _temporary_table_name(spark) as name:
            writer.option("path", files.qualify_path(spark, path)).saveAsTable(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    name = f"spark_catalog.{spark.conf.get(DATABASE_SETTING, 'default')}.natalytics_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_parquet_folder(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a folder of Parquet files, preserving any bucketing applied by a `Layout`."""
    schema = (schema or spark.read.parquet(path).schema).toNullable()
    marker = next(
        filter(
            None, map(_BUCKET_MARKER.fullmatch, files.list_child_names(spark, path))
        ),
        None,
    )
    if marker is None:
        return spark.read.schema(schema).parquet(path)
    set_defaults(spark, _SORTED_BUCKET_SETTINGS)
    bucket_col, num_buckets = marker.groups()
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {num_buckets} BUCKETS LOCATION :folder",
            {"folder": files.qualify_path(spark, path)},
        )
        return spark.table(name)


def get_bucket_count(df: DataFrame) -> int | None:
    """Return the number of buckets if ``df`` is a direct scan of a bucketed table, otherwise None."""
    plan = df._jdf.queryExecution().sparkPlan()
    return (
        (plan.outputPartitioning().numPartitions() or None)
        if plan.nodeName().startswith("Scan parquet")
        else None
    )
