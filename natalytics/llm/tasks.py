"""Helpers for running this package's NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalytics.llm.text import SLICE_BYTES, counts_to_offsets, iter_batch_slices
from natalytics.session import set_defaults
from natalytics.sources import files
from natalytics.sources.scratch import new_application_temp_path

_SUM_STRIPE_SIZE = 4096
# Larger text batches are no faster, and both the executor and its workers retain their peak memory allocation.
_ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship the library source to the executors once per session, so it need not be installed there.

    Also caps the Arrow batch size in bytes, unless the session already configures it.
    """
    set_defaults(spark, _ARROW_SETTINGS)
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        folders = [("natalytics", resources.files("natalytics"))]
        for name, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    path = f"{new_application_temp_path(spark, 'library')}.zip"
    files.create(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into a list array with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def make_text_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``compute`` on slices of about ``slice_bytes``, never splitting a text.

    The first argument is the text column; any other columns are sliced at the same rows.
    """
    ship_library(spark)

    def compute_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_batch_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [
                compute(*(column[row_slice] for column in columns))
                for row_slice in slices
            ]
        )

    return F.arrow_udf(compute_in_slices, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to batches of complete groups, sorted by the non-null numeric ``key``.

    Unlike ``applyInArrow``, this processes many small groups per call. The caller must bound the group size.
    """
    ship_library(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            keys = buffer[key].to_numpy()
            step = max(1, len(keys) * SLICE_BYTES // buffer.nbytes)
            start = 0
            for end in np.unique(
                np.searchsorted(keys, [*keys[::step], keys[-1]])
            ).tolist()[1:]:
                yield compute(buffer[start:end])
                start = end
            buffer = buffer[start:]
        if buffer is not None:
            yield compute(buffer)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def sum_arrays(
    rows: DataFrame, accumulate: Callable[[np.ndarray, pa.RecordBatch], None], size: int
) -> np.ndarray:
    """Aggregate all rows into an array of length ``size``; ``accumulate`` adds each batch's contribution in place.

    Each task computes a partial sum. Spark merges these in fixed-size stripes, so only the total is collected.
    """
    ship_library(rows.sparkSession)
    stripe_sizes = np.bincount(np.arange(size) // _SUM_STRIPE_SIZE)
    schema = "stripe long, sums array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            accumulate(total, batch)
        yield pa.record_batch(
            {
                "stripe": np.arange(len(stripe_sizes)),
                "sums": to_list_array(total, stripe_sizes),
            }
        )

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"stripe": [key[0].as_py()], "sums": [total]})

    totals = (
        rows.mapInArrow(sum_partition, schema)
        .groupBy("stripe")
        .applyInArrow(sum_stripe, schema)
        .toArrow()
    )
    return (
        totals.sort_by("stripe")["sums"].combine_chunks().flatten().to_numpy()
        if len(totals)
        else np.zeros(size)
    )
