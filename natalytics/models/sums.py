"""Distributed summation of NumPy arrays computed per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_model(
    df: DataFrame, batch_fn: Callable[..., np.ndarray]
) -> dict[int, np.ndarray]:
    """Return, for each model ID, the flattened sum of ``batch_fn`` over the rows whose ``models`` array contains it.

    ``batch_fn`` receives the model ID and one batch of the other columns as NumPy arrays; an array
    column becomes a matrix. Its result must always have the same size. Each task keeps one partial sum per
    model, and Spark merges them, so several models share a single pass without duplicating rows.
    """
    input_cols = [name for name in df.columns if name != "models"]

    def to_numpy(column: pa.Array) -> np.ndarray:
        if pa.types.is_nested(column.type):
            return (
                column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
            )
        return column.to_numpy(zero_copy_only=False)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            models = batch["models"].flatten().to_numpy()
            row_indices = batch["models"].value_parent_indices().to_numpy()
            columns = [to_numpy(batch[name]) for name in input_cols]
            for model in np.unique(models).tolist():
                model_rows = row_indices[models == model]
                totals[model] = (
                    totals.get(model, 0.0)
                    + batch_fn(
                        model, *(column[model_rows] for column in columns)
                    ).ravel()
                )
        for model, total in totals.items():
            yield pa.record_batch(
                {
                    "model": np.full(total.size, model),
                    "place": np.arange(total.size),
                    "value": total,
                }
            )

    sums = (
        df.mapInArrow(compute_partial_sums, "model long, place long, value double")
        .groupBy("model", "place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    models = sums["model"].to_numpy()
    values = sums["value"].to_numpy()
    return {model: values[models == model] for model in np.unique(models).tolist()}
