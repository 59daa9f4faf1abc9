"""Sampling, join and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.columns import ColumnOrName
from natalytics.operators.skew import Threshold
from natalytics.operators.staging import stage

# Maximum number of narrow records (a few numbers each) to broadcast. Broadcasting avoids shuffling the document text.
MAX_BROADCAST_RECORDS = Threshold("spark.natalytics.maxBroadcastRecords", 1_000_000)

# Default maximum length of a training text, in bytes.
MAX_EXAMPLE_BYTES = 1 << 16


def deterministic_uniform(salt: str, *columns: ColumnOrName) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *columns), 11) / float(1 << 53)


def hash_bucket(num_buckets: ColumnOrName | int, *columns: ColumnOrName) -> Column:
    """Hash ``columns`` to a uniformly distributed bucket index in [0, ``num_buckets``)."""
    return F.pmod(
        F.xxhash64(*columns),
        F.lit(num_buckets) if isinstance(num_buckets, int) else num_buckets,
    )


def unpack_struct(struct: Column, *field_names: str) -> dict[str, Column]:
    """Return the given struct fields as a mapping for ``withColumns``."""
    return {name: struct[name] for name in field_names}


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping documents with a null id because they cannot be joined."""
    return docs.select(F.col("doc_id").cast("long"), "text").where(
        F.col("doc_id").isNotNull()
    )


def bounded_sample(
    df: DataFrame, key: str, size: int, evenly: str | None = None
) -> DataFrame:
    """Sample at most ``size`` rows by hashing ``key``, so the result is independent of row order and partitioning.

    ``evenly`` names a column to stratify by. Each non-null value contributes about the same number of rows, or all of
    its rows if it has fewer.
    """
    if evenly:
        with_counts = df.join(
            stage(df.groupBy(evenly).agg(F.count("*").alias("_among")), "strata"),
            evenly,
        )
    else:
        with_counts = df.withColumn("_among", F.lit(df.count()))
    # Prefilter on each row's expected rank so that tasks do not each emit their own top ``size`` rows.
    expected_rank = deterministic_uniform("sample", key) * F.col("_among")
    return (
        with_counts.where(expected_rank < 2 * size + 100)
        .orderBy(expected_rank, key)
        .limit(size)
        .select(df.columns)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, size: int, longest: int, evenly: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Collect training texts and labels for at most ``size`` documents of up to ``longest`` bytes each.

    ``labels`` must have ``doc_id`` and ``label`` columns. Rows with a null id, label or text are dropped, and the
    result is deduplicated by id. With ``evenly``, the sample is balanced across rare and common labels.
    """
    sampled_labels = bounded_sample(
        labels.select("doc_id", "label").dropna(),
        "doc_id",
        size,
        "label" if evenly else None,
    )
    sampled_labels = F.broadcast(
        sampled_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    )
    examples = (
        select_docs_with_id(docs)
        .join(sampled_labels, "doc_id")
        .where(F.octet_length("text") <= longest)
    )
    table = examples.limit(size).toArrow()
    table = table.take(np.unique(table["doc_id"].to_numpy(), return_index=True)[1])
    return table["text"].combine_chunks(), table["label"].to_numpy()


def broadcast_if_small(df: DataFrame, num_records: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``num_records`` is within the limit; larger ones are shuffled."""
    return (
        F.broadcast(df)
        if num_records <= MAX_BROADCAST_RECORDS.of(df.sparkSession)
        else df
    )


def collect_notes_by_doc(notes: DataFrame, stage_name: str) -> DataFrame:
    """Aggregate narrow numeric rows into one sorted, deduplicated ``notes`` array per ``doc_id`` and stage the result."""
    note_struct = F.struct(*(name for name in notes.columns if name != "doc_id"))
    return stage(
        notes.groupBy("doc_id").agg(
            F.sort_array(F.collect_set(note_struct)).alias("notes")
        ),
        stage_name,
    )


def build_notes_lookup(notes: DataFrame, stage_name: str) -> DataFrame:
    """Run `collect_notes_by_doc` and broadcast the result if the total note count is within the limit.

    Intended for cases where there are usually few notes.
    """
    notes_by_doc = collect_notes_by_doc(notes, stage_name)
    return broadcast_if_small(
        notes_by_doc, notes_by_doc.agg(F.sum(F.size("notes"))).first()[0] or 0
    )


def with_lookup(
    docs: DataFrame,
    lookup: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup`` and add or replace the columns that ``derive_columns`` computes from the joined value.

    The value is null for unmatched documents. ``lookup`` must have a unique ``doc_id`` followed by one value column.
    Both are given temporary names, so they cannot collide with columns of ``docs``.
    """
    key_col, value_col = (f"_{uuid4().hex}" for _ in range(2))
    joined = docs.join(
        lookup.toDF(key_col, value_col), F.col("doc_id") == F.col(key_col), "left"
    )
    return joined.withColumns(dict(derive_columns(F.col(value_col)))).drop(
        key_col, value_col
    )
