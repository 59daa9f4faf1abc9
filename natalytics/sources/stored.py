"""Result tables stored as plain Parquet, with atomic writes."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from natalytics.functions.columns import ColumnOrName, as_column, named
from natalytics.operators.extents import ValueRange, in_ranges
from natalytics.operators.rows import select_one_per_group
from natalytics.operators.skew import skew_safe_semi_join
from natalytics.operators.staging import stage
from natalytics.sources import files

_VERSION, _PLACE = "_version", "_place"
_COMMIT_MARKER_DIR = "_committed"
# A segment is compacted with all later segments once they cover this many times as many writes as it does.
_COMPACTION_RATIO = 3

# Writes a DataFrame as Parquet to a new directory.
Writer = Callable[[DataFrame, str], None]


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


class _Segment(NamedTuple):
    """Metadata for one write, which covers all versions from ``since`` through ``version``.

    The dot-separated fields form the name of both its data directory and its commit marker.
    """

    version: str
    since: str
    tag: str
    extent: str
    key: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)

    @property
    def writes(self) -> int:
        return int(self.version) - int(self.since) + 1

    @property
    def bounds(self) -> ValueRange | None:
        return tuple(map(int, self.extent.split("_"))) if self.extent else None

    def may_overlap(self, extents: Sequence[ValueRange] | None) -> bool:
        if extents is None or self.bounds is None:
            return True
        return any(
            low <= self.bounds[1] and self.bounds[0] <= high for low, high in extents
        )


def _replace_superseded_segments(
    parts: list[_Segment], newest: _Segment
) -> list[_Segment]:
    return [
        *(segment for segment in parts if int(segment.version) < int(newest.since)),
        newest,
    ]


class StoredTable:
    """A table that supports replace, append and upsert operations from one writer at a time.

    Each write goes to a new subdirectory and is committed by creating an empty marker of the same name in
    ``_committed``, so an interrupted job leaves the previous version readable. Files are never
    overwritten or deleted. A write may carry an idempotency *tag*, such as a batch ID. Retrying the latest
    write with the same tag is a no-op, which makes restarts safe.

    With a ``key``, `add` is an upsert that writes only the changed rows, and `read` returns the latest
    row per key (merge-on-read). The key is stored with the table, so later readers and writers can omit it.
    With a ``schema``, a table that was never written reads as empty. ``place`` is an integer clustering
    key, such as an ID or a minute ordinal, that orders the rows for efficient range scans.
    With ``sole_writer``, commit markers are listed only once, since no other writer will add any.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
        *,
        place: ColumnOrName | None = None,
        sole_writer: bool = False,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.place = None if place is None else as_column(place).cast("long")
        self._key = list(key)
        self._parts = self._listed_parts() if sole_writer else None

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return bool(self._live_parts())

    @property
    def tag(self) -> str | None:
        """The tag of the latest committed write, or None if there are no commits."""
        segments = self._live_parts()
        return segments[-1].tag if segments else None

    @property
    def key(self) -> list[str]:
        """The key columns; empty for a table that is only appended to or replaced."""
        return self._key_of(self._live_parts())

    @property
    def folder(self) -> str:
        """The table's Parquet directory. Requires exactly one segment, as is the case after `replace`."""
        segments = self._live_parts()
        if len(segments) != 1:
            raise ValueError(f"the table at {self.path} is in {len(segments)} pieces")
        return f"{self.path}/{segments[0].name}"

    def read(
        self,
        *,
        matching: DataFrame | None = None,
        extents: Sequence[ValueRange] | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``matching`` is a DataFrame of key columns that filters the result to those keys. ``extents`` prunes
        segments outside all of the given ranges, without listing their files, and filters out rows whose
        ``place`` is outside those ranges.
        """
        segments = self._live_parts()
        df = self._rows(
            [segment for segment in segments if segment.may_overlap(extents)],
            self._key_of(segments),
            matching,
            extents,
        )
        return df.drop(_PLACE)

    def replace(
        self, rows: DataFrame, tag: str | None = None, *, write: Writer = _write_parquet
    ) -> None:
        """Replace the table's contents with ``rows``. ``write`` may customize the file layout or raise to reject the data."""
        if not self._is_repeat(tag):
            self._write(self._placed(rows), tag, since=1, write=write)

    def add(
        self,
        rows: DataFrame,
        tag: str | None = None,
        *,
        extents: Sequence[ValueRange] | None = None,
    ) -> None:
        """Append ``rows``, or upsert them if the table has a key. Upserted rows must be unique by key."""
        if not self._is_repeat(tag):
            self._write(self._placed(rows), tag, extents=extents)

    def merge(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, Column],
        tag: str | None = None,
        *,
        extents: Sequence[ValueRange] | None = None,
    ) -> None:
        """Upsert ``rows``, using ``aggregates`` to combine their non-key columns with the existing row for each key."""
        if self.exists and not self._is_repeat(tag):
            rows, key = stage(rows, "changes"), self.key
            existing_df = self.read(matching=rows.select(*key), extents=extents)
            rows = existing_df.unionByName(rows).groupBy(*key).agg(*named(aggregates))
        self.add(rows, tag, extents=extents)

    def compact(self) -> None:
        """Compact the table into a single segment."""
        self._merge_parts(self._live_parts())

    def tidy(self) -> None:
        """Compact the most recent segments if they have reached the compaction threshold.

        When called after each of n writes, this keeps O(log n) segments and rewrites each row O(log n) times.
        """
        segments = self._live_parts()
        for i, segment in enumerate(segments):
            if _COMPACTION_RATIO * segment.writes <= sum(
                later.writes for later in segments[i + 1 :]
            ):
                self._merge_parts(segments[i:])
                return

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted subdirectories, which are safe to delete while no job is running."""
        in_use = {_COMMIT_MARKER_DIR, *(segment.name for segment in self._live_parts())}
        return [
            f"{self.path}/{name}"
            for name in files.list_child_names(self.spark, self.path)
            if name not in in_use
        ]

    def _is_repeat(self, tag: str | None) -> bool:
        return tag is not None and tag == self.tag

    def _listed_parts(self) -> list[_Segment]:
        markers = files.list_child_names(
            self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}"
        )
        return reduce(
            _replace_superseded_segments,
            (_Segment(*name.split(".")) for name in markers),
            [],
        )

    def _live_parts(self) -> list[_Segment]:
        return self._listed_parts() if self._parts is None else self._parts

    def _key_of(self, parts: list[_Segment]) -> list[str]:
        stored_key = re.findall(r"\w+", parts[-1].key) if parts else self._key
        if self._key and self._key != stored_key:
            raise ValueError(
                f"the table at {self.path} has the key {stored_key}, not {self._key}"
            )
        return stored_key

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows if self.place is None else rows.withColumn(_PLACE, self.place)

    def _rows(
        self,
        parts: list[_Segment],
        key: list[str],
        matching: DataFrame | None = None,
        extents: Sequence[ValueRange] | None = None,
    ) -> DataFrame:
        if not parts and self.schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(
                StructType(list(self.schema)).add(_VERSION, "long").add(_PLACE, "long")
            )
        df = reader.parquet(*(f"{self.path}/{segment.name}" for segment in parts))
        columns = [name for name in df.columns if name != _VERSION]
        if extents is not None and self.place is not None:
            df = df.where(in_ranges(_PLACE, extents))
        if matching is not None:
            df = skew_safe_semi_join(df, matching)
        if key and len(parts) > 1:
            df = select_one_per_group(df, key, [_VERSION], "last")
        return df.select(*columns)

    def _merge_parts(self, parts: list[_Segment]) -> None:
        if len(parts) < 2:
            return
        df = self._rows(parts, self._key_of(parts))
        extents = [segment.bounds for segment in parts]
        if self.place is not None:
            # Use the row hash as a tiebreaker so that a skewed clustering key can span multiple files.
            df = df.sort(_PLACE, F.xxhash64(*df.columns))
        self._write(
            df,
            parts[-1].tag,
            since=int(parts[0].since),
            extents=extents if all(extents) else None,
        )

    def _write(
        self,
        rows: DataFrame,
        tag: str | None,
        *,
        since: int | None = None,
        extents: Sequence[ValueRange] | None = None,
        write: Writer = _write_parquet,
    ) -> None:
        segments = self._live_parts()
        key = self._key_of(segments)
        version = int(segments[-1].version) + 1 if segments else 1
        if not re.fullmatch(r"[\w-]*", tag or "") or not re.fullmatch(
            r"\w*", "".join(key)
        ):
            raise ValueError(
                f"tags and key columns have only letters, digits and '_', tags also '-': {tag!r}, {key}"
            )
        extent = (
            f"{min(low for low, _ in extents)}_{max(high for _, high in extents)}"
            if extents
            else ""
        )
        segment = _Segment(
            f"{version:010d}",
            str(since or version),
            tag or "",
            extent,
            "-".join(key),
            uuid4().hex[:12],
        )
        versioned_df = (
            rows.withColumn(_VERSION, F.lit(version).cast("long")) if key else rows
        )
        write(versioned_df, f"{self.path}/{segment.name}")
        files.touch(self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}/{segment.name}")
        self.schema = rows.drop(_PLACE).schema
        if self._parts is not None:
            self._parts = _replace_superseded_segments(segments, segment)
