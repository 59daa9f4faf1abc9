"""Merge-on-read updates that change a few rows of a large staged table without rewriting the rest."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.operators.rows import union_all
from natalytics.operators.staging import stage, stage_with_metrics


@dataclass(frozen=True)
class PatchedTable:
    """A staged ``base`` table and a ``patch`` of inserted rows plus a ``_stale`` tombstone for each deleted ``key``.

    Every change rewrites the patch. Once the cumulative number of patch rows ``written`` exceeds the base row count,
    the two are compacted into a new base. A query plan therefore reads at most two tables after any number of changes.
    """

    key: list[str]
    base: DataFrame
    patch: DataFrame | None = None
    written: int = 0

    @property
    def rows(self) -> DataFrame:
        """The current rows: the base with the patch applied."""
        if self.patch is None:
            return self.base
        live_base = self.base.join(
            self.patch.where("_stale").select(self.key), self.key, "left_anti"
        )
        return union_all(live_base, self.patch.where(F.col("_stale").isNull())).select(
            self.base.columns
        )

    def changed(
        self, added: DataFrame | None = None, dropped: DataFrame | None = None
    ) -> PatchedTable:
        """Return the table after deleting the distinct keys ``dropped``, then inserting ``added``. Both must be staged."""
        added = self.base.limit(0) if added is None else added
        if self.patch is None and self.base.isEmpty():
            return PatchedTable(self.key, added)
        dropped = self.base.select(self.key).limit(0) if dropped is None else dropped
        previous_patch = (
            []
            if self.patch is None
            else [self.patch.join(dropped, self.key, "left_anti")]
        )
        patch = union_all(
            *previous_patch, dropped.withColumn("_stale", F.lit(True)), added
        )
        patch, metrics = stage_with_metrics(patch, "patch", size=F.count("*"))
        table = replace(self, patch=patch, written=self.written + metrics["size"])
        return (
            table
            if table.written <= self.base.count()
            else PatchedTable(self.key, stage(table.rows, "patched"))
        )
