"""Shared vector search helpers: input cleaning, size-bounded tiling of queries and candidates, and top-k merging."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from natalytics.llm.frames import broadcast_if_small, hash_bucket
from natalytics.llm.tasks import ship_library
from natalytics.llm.text import concat_ranges
from natalytics.operators.skew import Threshold
from natalytics.operators.staging import stage

# Per-task limit on the number of vectors, applied separately to queries and candidates.
TILE_VECTORS = Threshold("spark.natalytics.maxTileVectors", 16_384)

# Within a tile, this many queries are scored against this many candidates at a time.
BLOCK_SIZE = 512


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and a double-precision ``vector``, dropping rows with null or non-finite values."""
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity.
    return vectors.where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x) < float("inf"))
    )


def prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids among identical vectors, deduplicated by id.

    Ties go to smaller ids and a query excludes only itself, so no other duplicate can be in any query's top ``k``.
    Spark applies the limit in each task before the shuffle, so a vector may have any number of duplicates.
    """
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors.withColumn("place", rank)
        .where(F.col("place") <= k + 1)
        .drop("place")
        .dropDuplicates(["vec_id"])
    )


def infer_dimension(*dfs: DataFrame) -> int:
    """Return the maximum vector length across the DataFrames, with a minimum of 1."""
    return max(df.agg(F.max(F.size("vector"))).first()[0] or 1 for df in dfs)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dimension``."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimension]


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute dot products of the given row pairs. Unlike with matmul, identical pairs always get identical results."""
    blocks = [
        slice(start, start + 8 * BLOCK_SIZE)
        for start in range(0, len(left_idx) + 1, 8 * BLOCK_SIZE)
    ]
    return np.concatenate(
        [
            (left[left_idx[block]] * right[right_idx[block]]).sum(axis=1)
            for block in blocks
        ]
    )


@dataclass
class TopKAccumulator:
    """Tracks the running top ``k`` per query. ``floors`` holds the minimum scores that new candidates must reach."""

    k: int
    floors: np.ndarray
    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def above(cls, min_scores: np.ndarray, k: int, score_type: type) -> TopKAccumulator:
        """Create an empty accumulator for queries whose top ``k`` are known to score at least ``min_scores``."""
        return cls(
            k,
            min_scores.astype(float),
            np.zeros(0, int),
            np.zeros(0, np.int64),
            np.zeros(0, score_type),
        )

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new candidates into the top ``k`` of the queries at ``query_idx``."""
        query_idx, ids, scores = map(
            np.concatenate,
            zip((self.queries, self.ids, self.scores), (query_idx, ids, scores)),
        )
        order = np.lexsort((ids, -scores, query_idx))
        rank = concat_ranges(1, np.bincount(query_idx))
        top_k_idx = order[rank <= self.k]
        kth_idx = order[rank == self.k]
        self.queries, self.ids, self.scores = (
            query_idx[top_k_idx],
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self.floors[query_idx[kth_idx]] = np.maximum(
            self.floors[query_idx[kth_idx]], scores[kth_idx]
        )

    def table(self, query_ids: np.ndarray) -> pa.Table:
        """Return the current top ``k`` as a table of ``query_id``, ``vec_id`` and ``score``."""
        return pa.table(
            {
                "query_id": query_ids[self.queries],
                "vec_id": self.ids,
                "score": self.scores,
            }
        )


def search_cells(
    candidates: DataFrame,
    probes: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Apply ``search`` to candidates and probes, covering each pair with the same ``cell`` exactly once.

    The caller must bound the number of cells. Cells with too many candidates or probes are split into tiles.
    """
    ship_library(candidates.sparkSession)
    num_buckets = F.ceil(F.count("*") / TILE_VECTORS.of(candidates.sparkSession))
    grid = candidates.groupBy("cell").agg(num_buckets.alias("rows"))
    grid = stage(
        grid.join(probes.groupBy("cell").agg(num_buckets.alias("columns")), "cell"),
        "tiles",
    )
    grid = broadcast_if_small(grid, grid.count())

    def group_by_tile(
        vectors: DataFrame, bucket_col: str, replica_col: str
    ) -> GroupedData:
        replica_idx = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        tiled_df = (
            vectors.join(grid, "cell")
            .withColumn(bucket_col, hash_bucket(bucket_col, "vec_id"))
            .withColumn(replica_col, replica_idx)
        )
        return tiled_df.groupBy("cell", "rows", "columns")

    def search_tile(tile_candidates: pa.Table, tile_probes: pa.Table) -> pa.Table:
        if len(tile_candidates) and len(tile_probes):
            return search(tile_candidates, tile_probes)
        return to_arrow_schema(schema).empty_table()

    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    tiles = group_by_tile(candidates, "rows", "columns").cogroup(
        group_by_tile(probes, "columns", "rows")
    )
    return tiles.applyInArrow(search_tile, schema)


def rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches with a 1-based ``rank``, breaking ties by ascending ``vec_id``."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), *matches.drop("query_id").columns
    ).where(F.col("rank") <= k)
