"""Common interface for source tables: batch and streaming reads, schema validation and versioning."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from copy import copy
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import AtomicType

from natalytics.session import run_concurrently
from natalytics.sources.schemas import SCHEMAS, declared_types

# The digest of an empty file listing.
EMPTY_LISTING_DIGEST = "0_None"


class SourceError(ValueError):
    """Raised when a source table is missing, does not match its declared schema, or cannot be read as a stream."""


def compute_content_digest(df: DataFrame) -> str:
    """Compute a digest of all values in one scan. It is sensitive to duplicate rows but not to row order."""
    # xxhash64 ignores nulls and array boundaries, so also hash a null flag or JSON encoding of each column.
    structure_cols = (
        F.isnull(f.name) if isinstance(f.dataType, AtomicType) else F.to_json(f.name)
        for f in df.schema
    )
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*", *structure_cols).cast("decimal(20,0)"))
    ).first()
    return f"{row_count}_{hash_sum}"


def listing_digest_expr() -> Column:
    """Return an aggregate expression that computes the digest of a `SourceTables.listing`."""
    digest = F.bit_xor(F.xxhash64("path", "length", "modified"))
    return F.coalesce(
        F.concat(F.count("*").cast("string"), F.lit("_"), digest.cast("string")),
        F.lit(EMPTY_LISTING_DIGEST),
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that ingests each file once, with at most ``files_per_batch`` files per micro-batch."""
    # The default maxFileAge skips files more than a week older than the newest, even if they have just arrived.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


class SourceTables(Mapping[str, DataFrame]):
    """A mapping of declared table names to DataFrames. Each table is loaded lazily and its snapshot is then reused."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.reread(name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    @abstractmethod
    def reread(self, name: str) -> DataFrame:
        """Read the current state of the table, bypassing the cached snapshot."""

    @abstractmethod
    def stored_types(self, name: str) -> dict[str, str] | None:
        """Return the table's actual column types, or None if the table does not exist."""

    @abstractmethod
    def feed(self, name: str) -> DataFrame:
        """Return a stream of the table's declared columns that delivers each existing and new row once."""

    def listing(self, names: Iterable[str]) -> DataFrame | None:
        """List the tables' current files with their ``path``, ``length`` and ``modified`` time in epoch milliseconds.

        Return None unless all of the tables are purely file-based.
        """
        return None

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a digest of the tables' current `listing`, falling back to their `versions`. It is a valid write tag."""
        names = sorted(names)
        listing = self.listing(names)
        if listing is None:
            return sha256(repr(self.reopened().versions(names)).encode()).hexdigest()[
                :32
            ]
        return listing.agg(listing_digest_expr()).first()[0]

    def reopened(self) -> SourceTables:
        """Return a copy of this source with an empty table cache."""
        source_copy = copy(self)
        source_copy._tables = {}
        return source_copy

    def validate(self, names: Iterable[str]) -> None:
        """Validate schemas, raising a `SourceError` that lists all missing tables, missing columns and type mismatches."""
        errors = [
            error
            for table_errors in run_concurrently(self.spark, self._problems, names)
            for error in table_errors
        ]
        if errors:
            raise SourceError(f"the sources cannot be used: {'; '.join(errors)}")

    def versions(self, names: Iterable[str]) -> dict[str, str]:
        """Return a version string per table that changes whenever its rows do. Defaults to `compute_content_digest`."""
        names = list(names)
        digests = run_concurrently(
            self.spark,
            lambda name: compute_content_digest(
                self[name].select(*declared_types(name))
            ),
            names,
        )
        return dict(zip(names, digests, strict=True))

    def _problems(self, name: str) -> list[str]:
        actual_types = self.stored_types(name)
        if actual_types is None:
            return [f"table {name} is missing"]
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in declared_types(name).items()
            if actual_types.get(column) != expected_type
        ]


class Frames(SourceTables):
    """Source tables backed by caller-supplied DataFrames.

    ``feeds`` maps each table consumed by a streaming job to a streaming DataFrame from any source.
    """

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        feeds: Mapping[str, DataFrame] | None = None,
    ) -> None:
        super().__init__(spark)
        self.frames = frames
        self.feeds = feeds or {}

    def reread(self, name: str) -> DataFrame:
        return self.frames[name]

    def stored_types(self, name: str) -> dict[str, str] | None:
        return dict(self.frames[name].dtypes) if name in self.frames else None

    def feed(self, name: str) -> DataFrame:
        if name not in self.feeds or not self.feeds[name].isStreaming:
            raise SourceError(
                f"this job follows {name}, which needs a streaming DataFrame among the feeds"
            )
        return self.feeds[name].select(*declared_types(name))
