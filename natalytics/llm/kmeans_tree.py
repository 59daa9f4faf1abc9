"""Approximate nearest neighbours by cosine similarity, using best-bin-first search of a hierarchical k-means tree."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.functions.columns import nested_literal
from natalytics.llm.frames import bounded_sample
from natalytics.llm.tasks import ship_library
from natalytics.llm.vectors import (
    BLOCK_SIZE,
    TILE_VECTORS,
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

_LLOYD_ITERATIONS = 12
# Smaller nodes have too few points to split reliably.
_MIN_SPLIT_SIZE = 8
_WIDENING_FACTOR = 1.05
# Tolerance that exceeds the rounding error of a cosine computed by matrix multiplication.
_EPSILON = 1e-9


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_l2_norms(vectors), np.finfo(float).tiny)[:, None]


def _spherical_kmeans(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of at most ``count`` non-empty clusters, and each point's cluster assignment."""
    centroids = points[rng.choice(len(points), count, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        non_empty, assignments = np.unique(
            (points @ centroids.T).argmax(axis=1), return_inverse=True
        )
        centroids = _l2_normalize(np.eye(len(non_empty))[assignments].T @ points)
    return centroids, assignments


@dataclass(frozen=True)
class KMeansTree:
    """The centroid and children of each tree node. Node 0 is the root, and leaves are identified by node id."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Split the sample by k-means until each cluster has at most ``leaf_size`` points or a single direction."""
        rng = np.random.default_rng(0)
        centroids = [np.zeros(sample.shape[1])]
        children = []
        clusters = [_l2_normalize(sample)]
        for points in clusters:
            first_child = len(clusters)
            if len(points) > leaf_size:
                child_centroids, assignments = _spherical_kmeans(
                    points, min(branching, math.ceil(2 * len(points) / leaf_size)), rng
                )
                if len(child_centroids) > 1:
                    centroids.extend(child_centroids)
                    clusters.extend(
                        points[assignments == child]
                        for child in range(len(child_centroids))
                    )
            children.append(range(first_child, len(clusters)))
        return cls(np.array(centroids), children)

    @property
    def leaf_count(self) -> int:
        """The number of leaves."""
        return sum(not child_ids for child_ids in self.children)

    def _points(self, vectors: pa.Array) -> np.ndarray:
        return _l2_normalize(as_matrix(vectors, self.centres.shape[1]))

    def leaves_of(self, vectors: pa.Array) -> pa.Array:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        points = self._points(vectors)
        leaves = np.zeros(len(vectors), np.int32)
        pending = [(0, np.arange(len(vectors)))]
        for node, members in pending:
            leaves[members] = node
            if child_ids := self.children[node]:
                nearest = (points[members] @ self.centres[child_ids].T).argmax(axis=1)
                pending.extend(
                    (child_ids[child], members[nearest == child])
                    for child in np.unique(nearest)
                )
        return pa.array(leaves)

    def _best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the queued node with the nearest centroid."""
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if child_ids := self.children[node]:
                for entry in zip(
                    (self.centres[child_ids.start : child_ids.stop] @ -point).tolist(),
                    child_ids,
                ):
                    heapq.heappush(queue, entry)
            else:
                yield node

    def routes(self, vectors: pa.Array) -> Iterator[Iterator[int]]:
        """Return, for each vector, an iterator over all leaves in probe order."""
        return map(self._best_bins, self._points(vectors))


def _select_probe_leaves(
    probe_order: Iterator[int], n_probes: int, leaf_sizes: dict[int, int], k: int
) -> list[int]:
    """Return the first ``n_probes`` leaves, extended as needed until they hold more than ``k`` vectors."""
    leaves = list(islice(probe_order, n_probes))
    while (
        sum(leaf_sizes.get(leaf, 0) for leaf in leaves) <= k
        and (next_leaf := next(probe_order, None)) is not None
    ):
        leaves.append(next_leaf)
    return leaves


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).where(F.exists("vector", lambda x: x != 0))


def _find_nearest(k: int, candidates: pa.Table, queries: pa.Table) -> pa.Table:
    """Find each query's ``k`` nearest candidates by brute force, excluding self-matches."""
    dimension = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (candidates, queries)
    )
    vectors = as_matrix(candidates["vector"], dimension)
    ids = candidates["vec_id"].to_numpy()
    norms = _l2_norms(vectors)
    unit_vectors = _l2_normalize(vectors)
    results = []
    for batch in queries.to_batches(BLOCK_SIZE):
        query_vectors = as_matrix(batch["vector"], dimension)
        query_ids = batch["vec_id"].to_numpy()
        top_k = TopKAccumulator.above(np.full(len(query_ids), -2), k, float)
        unit_queries = _l2_normalize(query_vectors)
        for start in range(0, len(ids), BLOCK_SIZE):
            cosines = unit_queries @ unit_vectors[start : start + BLOCK_SIZE].T
            cosines[query_ids[:, None] == ids[start : start + BLOCK_SIZE]] = -np.inf
            if not start and cosines.shape[1] >= k:
                top_k.floors = np.maximum(
                    top_k.floors, np.partition(cosines, -k)[:, -k]
                )
            query_idx, candidate_idx = np.nonzero(
                cosines >= top_k.floors[:, None] - _EPSILON
            )
            candidate_idx += start
            dot_products = paired_dot_products(
                query_vectors, vectors, query_idx, candidate_idx
            )
            top_k.offer(
                query_idx,
                ids[candidate_idx],
                dot_products
                / (_l2_norms(query_vectors)[query_idx] * norms[candidate_idx]),
            )
        results.append(top_k.table(query_ids))
    return pa.concat_tables(results)


def _find_nearest_in_leaves(
    k: int, candidates: pa.Table, queries: pa.Table
) -> pa.Table:
    """Find each query's ``k`` nearest candidates among those whose ``leaf`` is in the query's ``leaves``."""
    leaves = queries["leaves"].combine_chunks()
    query_ids = queries["vec_id"]
    candidate_leaves = candidates["leaf"].to_numpy()
    probe_queries = leaves.value_parent_indices().to_numpy()
    probe_leaves = leaves.flatten().to_numpy()
    top_k = TopKAccumulator.above(np.full(len(queries), -2), k, float)
    for leaf in np.intersect1d(candidate_leaves, probe_leaves):
        neighbours = _find_nearest(
            k,
            candidates.filter(candidate_leaves == leaf),
            queries.take(probe_queries[probe_leaves == leaf]),
        )
        query_idx = pc.index_in(neighbours["query_id"], query_ids).to_numpy()
        scores = neighbours["score"].to_numpy()
        meets_cutoff = scores >= top_k.floors[query_idx]
        top_k.offer(
            query_idx[meets_cutoff],
            neighbours["vec_id"].to_numpy()[meets_cutoff],
            scores[meets_cutoff],
        )
    return top_k.table(query_ids.to_numpy())


def _assign_leaf_bundles(leaf_sizes: dict[int, int], capacity: int) -> dict[int, int]:
    """Pack consecutive leaves into bundles of up to ``capacity`` vectors. An oversized leaf gets its own bundle."""
    bundles, bundle_id, bundle_size = {}, 0, 0
    for leaf, size in sorted(leaf_sizes.items()):
        if bundle_size and bundle_size + size > capacity:
            bundle_id, bundle_size = bundle_id + 1, 0
        bundles[leaf], bundle_size = bundle_id, bundle_size + size
    return bundles


@dataclass(frozen=True)
class TreeIndex:
    """An index of vectors by tree leaf (``cell``), for finding up to ``k`` neighbours per query."""

    tree: KMeansTree
    rows: DataFrame
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 5,
        sample_size: int = 20_000,
        branching: int = 32,
    ) -> TreeIndex:
        """Fit the tree on at most ``sample_size`` vectors, then index all vectors.

        The tree has about sqrt(n) leaves for n vectors, provided the sample is large enough to support that many.
        """
        if k < 1 or branching < 2:
            raise ValueError("k must be at least 1, and branching at least 2")
        ship_library(vectors.sparkSession)
        rows = stage(
            prune_duplicate_vectors(_filter_valid_vectors(vectors), k), "vectors"
        )
        sample = bounded_sample(rows, "vec_id", sample_size).toArrow()
        leaf_size = max(
            _MIN_SPLIT_SIZE, 2 * len(sample) // math.isqrt(rows.count() + 1)
        )
        tree = KMeansTree.fit(
            as_matrix(sample["vector"], infer_dimension(rows)), branching, leaf_size
        )

        def assign_leaves(batch: pa.Array) -> pa.Array:
            return tree.leaves_of(batch)

        return cls(
            tree,
            stage(
                rows.withColumn("cell", F.arrow_udf(assign_leaves, "int")("vector")),
                "tree-index",
            ),
            k,
        )

    def calibrate(
        self, queries: DataFrame, recall: float, sample_size: int = 500
    ) -> int:
        """Return the number of leaves to probe to reach the target ``recall``.

        Exact neighbours are computed for at most ``sample_size`` queries, in one pass over the index. The probe
        count grows until the probed leaves hold that fraction of the true neighbours, or all leaves are probed.
        """
        sample = (
            bounded_sample(_filter_valid_vectors(queries), "vec_id", sample_size)
            .dropDuplicates(["vec_id"])
            .toArrow()
        )
        if not len(sample) or recall >= 1:
            return self.tree.leaf_count
        find_nearest = partial(_find_nearest, self.k)

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                neighbours = find_nearest(pa.table(batch), sample)
                cells = batch["cell"].take(
                    pc.index_in(neighbours["vec_id"], batch["vec_id"])
                )
                yield from neighbours.append_column("cell", cells).to_batches()

        ground_truth = rank_top_k(
            self.rows.mapInArrow(
                search_exact, "query_id long, vec_id long, score double, cell int"
            ),
            self.k,
        )
        probe_orders = dict(
            zip(
                sample["vec_id"].to_pylist(),
                map(list, self.tree.routes(sample["vector"])),
            )
        )
        required_probes = np.array(
            [
                probe_orders[row.query_id].index(row.cell) + 1
                for row in ground_truth.collect()
            ]
        )
        n_probes = 1
        # Add two misses as pseudocounts so that a small sample does not overestimate recall.
        while n_probes < self.tree.leaf_count and (
            required_probes <= n_probes
        ).sum() < recall * (len(required_probes) + 2):
            n_probes = math.ceil(n_probes * _WIDENING_FACTOR)
        return min(n_probes, self.tree.leaf_count)

    def search(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Find each query's ``k`` nearest vectors in its first ``n_probes`` leaves; see `approximate_neighbours`.

        Leaves are packed into task-sized bundles. A query is sent once per bundle, with the leaves to probe there.
        """
        tree = self.tree
        k = self.k
        leaf_sizes = dict(self.rows.groupBy("cell").count().collect())
        bundles = _assign_leaf_bundles(
            leaf_sizes, TILE_VECTORS.of(queries.sparkSession)
        )

        def group_probes_by_bundle(
            probe_order: Iterator[int],
        ) -> list[tuple[int, list[int]]]:
            leaves_by_bundle = defaultdict(list)
            for leaf in filter(
                bundles.__contains__,
                _select_probe_leaves(probe_order, n_probes, leaf_sizes, k),
            ):
                leaves_by_bundle[bundles[leaf]].append(leaf)
            return list(leaves_by_bundle.items())

        def route_queries(vectors: pa.Array) -> pa.Array:
            probe_type = pa.struct({"cell": pa.int32(), "leaves": pa.list_(pa.int32())})
            return pa.array(
                list(map(group_probes_by_bundle, tree.routes(vectors))),
                pa.list_(probe_type),
            )

        probes_col = F.arrow_udf(
            route_queries, "array<struct<cell: int, leaves: array<int>>>"
        )("vector")
        routed = stage(
            _filter_valid_vectors(queries)
            .dropDuplicates(["vec_id"])
            .withColumn("stops", probes_col),
            "routes",
        )
        probes = routed.select("vec_id", "vector", F.inline("stops"))
        bundle_by_node = nested_literal(
            [bundles.get(node) for node in range(len(tree.children))], "array<int>"
        )
        bundled = self.rows.withColumns(
            {"leaf": F.col("cell"), "cell": bundle_by_node[F.col("cell")]}
        )
        return rank_top_k(
            search_cells(
                bundled, probes, partial(_find_nearest_in_leaves, k), "double"
            ),
            k,
        )


def approximate_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.96
) -> DataFrame:
    """Find each query's ``k`` nearest vectors by cosine at roughly the target ``recall``, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine in double precision. Ties
    are broken by the smaller id, and if there are fewer than ``k`` candidates all are returned. Rows with a null id
    or vector are skipped, as are vectors that are empty, zero or have a null or non-finite component. Shorter
    vectors are zero-padded. Duplicate rows count once, other columns are ignored, and empty input gives empty output.
    See `TreeIndex` for the sample size limits used to fit the tree and calibrate the search.
    """
    index = TreeIndex.build(vectors, k)
    return index.search(queries, index.calibrate(queries, recall))
