"""Exact top-k maximum inner product search over integer vectors, with Cauchy-Schwarz pruning.

Vectors are scanned in descending norm order. An inner product cannot exceed the product of the norms, so a query
terminates once the remaining norms are too small to reach its k-th best score. Until then, rotating onto the singular
vectors concentrates most of each inner product in the leading components. That partial product, plus the product of
the two residual norms, is an upper bound on the score. The exact score is computed only for pairs whose bound reaches
the k-th best score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.llm.tasks import sum_arrays
from natalytics.llm.vectors import (
    BLOCK_SIZE,
    TopKAccumulator,
    as_matrix,
    infer_dimension,
    filter_finite_vectors,
    paired_dot_products,
    rank_top_k,
    search_cells,
    prune_duplicate_vectors,
)
from natalytics.operators.staging import stage

_NUM_NORM_BANDS = 16
# Index of the first norm band in each search wave. Each wave raises the score thresholds for the next.
_WAVE_BOUNDARIES = (0, 1, 4)
# Number of vectors from the highest-norm band used to initialize each query's score threshold.
_NUM_SEEDS = 1024
# Tolerance added to the bounds, relative to the product of the norms. It far exceeds their rounding error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class _RotatedVectors:
    """Integer vectors with their ids, norms, leading rotated components (``heads``) and residual norms (``rests``)."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    rests: np.ndarray


@dataclass(frozen=True)
class _InnerProductScanner:
    """Top-k scanner that computes partial inner products from the first ``head`` columns of an orthogonal ``rotation``."""

    k: int
    rotation: np.ndarray
    head: int

    def _rotate(self, table: pa.Table | pa.RecordBatch) -> _RotatedVectors:
        matrix = as_matrix(table["vector"], len(self.rotation))
        heads, residuals = np.hsplit(matrix @ self.rotation, [self.head])
        ids = table["vec_id"].to_numpy()
        norms = table["length"].to_numpy()
        return _RotatedVectors(
            ids, matrix, norms, heads, np.linalg.norm(residuals, axis=1)
        )

    def _scan(
        self, vectors: _RotatedVectors, queries: _RotatedVectors, thresholds: np.ndarray
    ) -> TopKAccumulator:
        """Scan vectors sorted by descending norm, in blocks that grow as the score thresholds rise."""
        top_k = TopKAccumulator.above(thresholds, self.k, np.int64)
        end = 0
        while end < len(vectors.ids):
            start = end
            end = end + min(end + 2 * self.k, BLOCK_SIZE)
            norm_bounds = queries.lengths * vectors.lengths[start]
            active = np.flatnonzero(norm_bounds * (1 + _EPSILON) >= top_k.floors)
            if not len(active):
                break
            bounds = queries.heads[active] @ vectors.heads[start:end].T
            bounds += np.outer(queries.rests[active], vectors.rests[start:end])
            query_idx, vector_idx = np.nonzero(
                bounds >= (top_k.floors - _EPSILON * norm_bounds)[active, None]
            )
            query_idx = active[query_idx]
            vector_idx = vector_idx + start
            is_not_self = queries.ids[query_idx] != vectors.ids[vector_idx]
            query_idx = query_idx[is_not_self]
            vector_idx = vector_idx[is_not_self]
            top_k.offer(
                query_idx,
                vectors.ids[vector_idx],
                paired_dot_products(
                    queries.exact, vectors.exact, query_idx, vector_idx
                ),
            )
        return top_k

    def _sorted(self, candidates: pa.Table) -> _RotatedVectors:
        return self._rotate(candidates.sort_by([("length", "descending")]))

    def search(self, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each query's top ``k`` candidates among those that meet its score threshold (``floor``)."""
        vectors, results = self._sorted(candidates), []
        for batch in queries.to_batches(BLOCK_SIZE):
            top_k = self._scan(vectors, self._rotate(batch), batch["floor"].to_numpy())
            results.append(top_k.table(batch["vec_id"].to_numpy()))
        return pa.concat_tables(results)

    def floors(self, seeds: pa.Table, queries: pa.Table) -> pa.Array:
        """Return each query's k-th best score among the seeds, or negative infinity if there are too few seeds."""
        vectors = self._sorted(seeds)
        batches = queries.to_batches(BLOCK_SIZE)
        thresholds = [
            self._scan(
                vectors, self._rotate(batch), np.full(len(batch), -np.inf)
            ).floors
            for batch in batches
        ]
        return pa.array(np.concatenate(thresholds))


def _quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    return filter_finite_vectors(df).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )


def _with_norm(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    return df.withColumn("length", F.sqrt(squared_norm))


def _accumulate_gram_matrix(
    dimension: int, total: np.ndarray, batch: pa.RecordBatch
) -> None:
    vectors = as_matrix(batch["vector"], dimension).astype(float)
    total += (vectors.T @ vectors).ravel()


def _fit_scanner(
    vectors: DataFrame, dimension: int, k: int, energy: float
) -> _InnerProductScanner:
    """Build a scanner from the SVD of the Gram matrix, with enough leading components to capture ``energy``."""
    gram = sum_arrays(
        vectors.select("vector"),
        partial(_accumulate_gram_matrix, dimension),
        dimension**2,
    )
    rotation, eigenvalues, _ = np.linalg.svd(gram.reshape(dimension, dimension))
    return _InnerProductScanner(
        k,
        rotation,
        int(np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum())) + 1,
    )


def _count_matching_bands(
    max_norms: list[float], predicate: Callable[[Column], Column]
) -> Column:
    """Count the bands whose maximum norm satisfies ``predicate``."""
    return F.size(F.filter(F.lit(max_norms).cast("array<double>"), predicate))


def _search_in_waves(
    vectors: DataFrame,
    queries: DataFrame,
    max_norms: list[float],
    scanner: _InnerProductScanner,
) -> DataFrame:
    """Find each query's top-k vectors by searching the norm bands in waves. ``max_norms`` holds each band's maximum."""
    num_bands = _count_matching_bands(
        max_norms,
        lambda max_norm: max_norm * F.col("length") * (1 + _EPSILON) >= F.col("floor"),
    )
    top_k, current_queries = None, queries
    for start, end in pairwise([*_WAVE_BOUNDARIES, _NUM_NORM_BANDS]):
        bands = F.sequence(F.lit(start), F.least(num_bands, F.lit(end)) - 1)
        probes = current_queries.where(num_bands > start).withColumn(
            "cell", F.explode(bands)
        )
        if top_k is not None and probes.isEmpty():
            break
        results = search_cells(
            vectors.where(F.col("cell").between(start, end - 1)),
            probes,
            scanner.search,
            "long",
        )
        top_k = stage(
            rank_top_k(
                results if top_k is None else results.unionByName(top_k.drop("rank")),
                scanner.k,
            ),
            "best",
        )
        kth_scores = top_k.where(F.col("rank") == scanner.k).select(
            F.col("query_id").alias("vec_id"), "score"
        )
        current_queries = (
            queries.join(kth_scores, "vec_id", "left")
            .withColumn("floor", F.greatest("floor", "score"))
            .drop("score")
        )
    return top_k


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    energy: float = 0.9,
) -> DataFrame:
    """Find the exact top ``k`` vectors by inner product for each query, excluding the query's own id.

    Each component x is quantized to the integer floor(``scale`` * x). Raises `OverflowError` if the largest query and
    vector norms could produce a score that overflows 64 bits; use a smaller scale in that case. Returns
    ``query_id``, ``rank`` (starting at 1), ``vec_id`` and ``score``. Ties are broken by the smaller id, and all
    candidates are returned if there are fewer than ``k``. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Empty and shorter vectors are treated as zero-padded. Duplicate rows count once, other
    columns are ignored, and empty input gives empty output.

    Vectors are partitioned into bands by norm and searched in waves, highest norm first. A query is sent only to the
    bands whose norms are large enough to beat its current k-th best score, in tiles of bounded size. ``energy`` is the
    fraction of the squared singular values covered by the partial inner products; it affects speed, never the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = stage(
        _with_norm(prune_duplicate_vectors(_quantize_vectors(vectors, scale), k)),
        "vectors",
    )
    queries = _with_norm(_quantize_vectors(queries, scale).dropDuplicates(["vec_id"]))
    scanner = _fit_scanner(vectors, infer_dimension(vectors, queries), k, energy)

    # Maximum norm of each band, in descending order. The top quantile is the exact maximum.
    max_norms = vectors.approxQuantile(
        "length", [1 - band / _NUM_NORM_BANDS for band in range(_NUM_NORM_BANDS)], 0.01
    )
    max_norms = sorted(set(max_norms), reverse=True)
    if (
        max(max_norms, default=0)
        * (queries.agg(F.max("length")).first()[0] or 0)
        * (1 + _EPSILON)
        >= 2**63
    ):
        raise OverflowError(
            f"inner products may not fit in 64 bits at the scale {scale}"
        )
    vectors = vectors.withColumn(
        "cell",
        _count_matching_bands(max_norms, lambda max_norm: max_norm >= F.col("length"))
        - 1,
    )
    seeds = vectors.where(F.col("cell") == 0).limit(_NUM_SEEDS).toArrow()

    def compute_initial_thresholds(
        ids: pa.Array, query_vectors: pa.Array, norms: pa.Array
    ) -> pa.Array:
        return scanner.floors(
            seeds, pa.table({"vec_id": ids, "vector": query_vectors, "length": norms})
        )

    initial_threshold = F.arrow_udf(compute_initial_thresholds, "double")(
        "vec_id", "vector", "length"
    )
    queries = stage(queries.withColumn("floor", initial_threshold), "queries")
    return _search_in_waves(vectors, queries, max_norms, scanner)
