"""Read sources from catalog tables and views, and publish results as external tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalytics.functions.columns import named
from natalytics.operators.rows import union_all
from natalytics.operators.staging import stage
from natalytics.sources import files
from natalytics.sources.schemas import SCHEMAS, declared_types
from natalytics.sources.source import (
    SourceTables,
    SourceError,
    create_file_stream_reader,
)

# Table property marking tables that this library published and may therefore point at a new location.
_PUBLISHED_PROPERTY = "natalytics.published"
# Formats in which a row can change only if its data file changes.
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


class NamedTables(SourceTables):
    """Source tables backed by catalog tables or views. Any format and extra columns are allowed.

    Each table resolves to ``<database>.<declared name>`` unless overridden in ``names``. Views have no files to use
    for change detection, so the caller may supply an input ``version``, such as the last load date: either one
    string for all tables or a mapping for some of them. The version must change whenever the data does. A table
    without a version is scanned an extra time at the start of a stored run to compute a content hash.

    Streaming jobs can read any table that Spark can stream, ``files_per_batch`` files at a time. A file-based table
    must keep all its files under its own location. Lookup tables used by these jobs may be views.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str | None = None,
        *,
        names: Mapping[str, str] | None = None,
        version: str | Mapping[str, str] | None = None,
        files_per_batch: int = 1000,
    ) -> None:
        super().__init__(spark)
        self.version = version
        self.files_per_batch = files_per_batch
        self._stated = (
            dict.fromkeys(SCHEMAS, version)
            if isinstance(version, str)
            else dict(version or {})
        )
        self.names = {
            table: f"{database}.{table}" if database else table for table in SCHEMAS
        } | dict(names or {})
        if unknown := (self.names.keys() | self._stated.keys()) - SCHEMAS.keys():
            raise ValueError(f"there is no source table {', '.join(sorted(unknown))}")

    def reread(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.names[name])
        df = self.spark.table(self.names[name])
        return df.toDF(*(column.lower() for column in df.columns))

    def stored_types(self, name: str) -> dict[str, str] | None:
        return (
            dict(self[name].dtypes)
            if self.spark.catalog.tableExists(self.names[name])
            else None
        )

    def versions(self, names: Iterable[str]) -> dict[str, str]:
        names = list(names)
        explicit_versions = {
            name: f"{self.names[name]} {self._stated[name]}"
            for name in names
            if name in self._stated
        }
        return explicit_versions | super().versions(
            name for name in names if name not in explicit_versions
        )

    def feed(self, name: str) -> DataFrame:
        self.validate([name])
        if self._format(name) is None:
            raise SourceError(
                f"this job follows {name}, but {self.names[name]} is a view; name the table behind it"
            )
        return (
            create_file_stream_reader(self.spark, self.files_per_batch)
            .table(self.names[name])
            .select(*declared_types(name))
        )

    def listing(self, names: Iterable[str]) -> DataFrame | None:
        names = list(names)
        if any(self._format(name) not in _FILE_FORMATS for name in names):
            return None
        # Query the tables rather than list their folders, which may hold partitions not yet in the catalog.
        modified = F.unix_millis("_metadata.file_modification_time")
        metadata = {
            "path": "_metadata.file_path",
            "length": "_metadata.file_size",
            "modified": modified,
        }
        return stage(
            union_all(
                *(self.reread(name).select(*named(metadata)) for name in names)
            ).distinct(),
            "listing",
        )

    def _format(self, name: str) -> str | None:
        """Return the table's storage format, or None for a view."""
        rows = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": self.names[name]}
        ).collect()
        details = dropwhile(lambda row: not row.col_name.startswith("# Detailed"), rows)
        return next(
            (row.data_type.lower() for row in details if row.col_name == "Provider"),
            None,
        )


def validate_publish_target(spark: SparkSession, name: str) -> None:
    """Raise `ValueError` if ``name`` is an existing table or view not created by `publish_external_table`."""
    if spark.catalog.tableExists(name):
        properties = spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}
        ).collect()
        if _PUBLISHED_PROPERTY not in dict(properties):
            raise ValueError(
                f"{name} exists and was not published by this library, so it is left alone"
            )


def publish_external_table(spark: SparkSession, folder: str, name: str) -> None:
    """Create or replace the external table ``name`` over a fully written folder of Parquet files.

    The location is swapped atomically, so readers see either all old rows or all new rows. If the schema has
    changed, the table is dropped and recreated instead, and is briefly unavailable. Data files are never modified.
    """
    validate_publish_target(spark, name)
    sql_args = {"name": name, "folder": files.qualify_path(spark, folder)}
    df = spark.read.parquet(folder)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", sql_args)
        return
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_args)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({df.schema.toDDL()}) USING parquet "
        f"LOCATION :folder TBLPROPERTIES ('{_PUBLISHED_PROPERTY}' = 'true')",
        sql_args,
    )
