"""Incremental ingestion: track which files of a source table a job has already processed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.functions.columns import named
from natalytics.sources.schemas import declared_types
from natalytics.sources.source import SourceTables
from natalytics.sources.stored import StoredTable


@dataclass(frozen=True)
class IncrementalBatch:
    """A table's current contents (``all_rows``) and a superset of its unprocessed rows (``new_rows``).

    ``new_rows`` is None if nothing is new. ``rewritten`` is true if files were rewritten or removed, in which
    case rows may have been deleted and derived results must be recomputed.
    """

    all_rows: DataFrame
    new_rows: DataFrame | None
    rewritten: bool


def _fingerprint_listing(source: SourceTables, table: str) -> DataFrame:
    """Build a one-row listing for a table without files. Its path is a fingerprint that changes with the data."""
    zero = F.lit(0).cast("long")
    entry = {
        "path": F.lit(source.fingerprint([table])),
        "length": zero,
        "modified": zero,
    }
    return source.spark.range(1, numPartitions=1).select(*named(entry))


@contextmanager
def taking_in(
    source: SourceTables, table: str, ledger: StoredTable
) -> Iterator[IncrementalBatch]:
    """Yield a batch covering all files not yet recorded in ``ledger``, regardless of row or file timestamps.

    The ledger is updated only after the block succeeds, so files are reprocessed after a failure. New rows
    cannot be identified in a view, so any change to a view counts as a rewrite.
    """
    files = source.listing([table])
    listing = _fingerprint_listing(source, table) if files is None else files
    all_rows = source.reread(table).select(*declared_types(table))
    if not ledger.exists:
        yield IncrementalBatch(all_rows, all_rows, rewritten=False)
        ledger.replace(listing)
        return
    current = listing.withColumn("now", F.lit(True))
    previous = ledger.read().withColumn("before", F.lit(True))
    change_metrics = F.min(F.when(F.isnull("before"), F.col("modified"))), F.count_if(
        F.isnull("now")
    )
    min_new_mtime, removed_count = (
        current.join(previous, listing.columns, "full").agg(*change_metrics).first()
    )
    is_new = F.col("_metadata.file_modification_time") >= F.timestamp_millis(
        F.lit(min_new_mtime)
    )
    new_rows = all_rows if files is None else all_rows.where(is_new)
    yield IncrementalBatch(
        all_rows,
        None if min_new_mtime is None else new_rows,
        rewritten=removed_count > 0,
    )
    if removed_count or min_new_mtime is not None:
        ledger.replace(listing)
