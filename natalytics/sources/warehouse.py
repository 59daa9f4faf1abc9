"""Batch and streaming reads from a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalytics.operators.rows import union_all
from natalytics.sources import files
from natalytics.sources.schemas import SCHEMAS
from natalytics.sources.source import (
    EMPTY_LISTING_DIGEST,
    SourceTables,
    create_file_stream_reader,
    listing_digest_expr,
)


class Warehouse(SourceTables):
    """Source tables stored at ``<folder>/<name>.parquet``, each as a single file or a directory of files.

    ``files_per_batch`` limits the micro-batch size so that a backlog is processed incrementally.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int = 1000
    ) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self.files_per_batch = files_per_batch

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def reread(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def feed(self, name: str) -> DataFrame:
        reader = create_file_stream_reader(self.spark, self.files_per_batch).schema(
            SCHEMAS[name]
        )
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def stored_types(self, name: str) -> dict[str, str] | None:
        # Infer the schema: with the declared schema, missing columns would silently be read as nulls.
        path = self.path(name)
        return (
            dict(self.spark.read.parquet(path).dtypes)
            if files.exists(self.spark, path)
            else None
        )

    def versions(self, names: Iterable[str]) -> dict[str, str]:
        """Compute the `fingerprint` of each table in a single query."""
        listings = {
            name: self.listing([name]).withColumn("table", F.lit(name))
            for name in names
        }
        digests = (
            union_all(*listings.values())
            .groupBy("table")
            .agg(listing_digest_expr())
            .collect()
            if listings
            else []
        )
        return dict.fromkeys(listings, EMPTY_LISTING_DIGEST) | dict(digests)

    def listing(self, names: Iterable[str]) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.path(name) for name in names])
        return files_df.select(
            "path", "length", F.unix_millis("modificationTime").alias("modified")
        )
