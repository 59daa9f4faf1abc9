"""Test vector search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from natalytics.llm.inner_product import top_inner_products
from natalytics.llm.kmeans_tree import TreeIndex, approximate_neighbours
from natalytics.llm.vectors import TILE_VECTORS
from natalytics.operators.staging import stage
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import add_conflicting_columns
from tests.warehouses import make_df

INVALID_VECTOR_ROWS = [
    (-50, None),
    (-100, [1.0, None]),
    (-150, [math.nan, 1.0]),
    (-200, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def tables(spark, rows):
    """Return DataFrames of all vectors and of the query vectors, whose IDs are multiples of 50."""
    vectors = stage(
        make_df(spark, rows, "vec_id long, embedding array<float>").repartition(3),
        "vectors",
    )
    vectors = add_conflicting_columns(vectors, "score", "rank", "vector", "cell")
    return vectors, vectors.where("vec_id % 50 = 0")


def brute_force_search(points, score_fn):
    results = []
    for query_id in range(0, len(points), 50):
        ranking = sorted(
            (-score_fn(points[query_id], point), vec_id)
            for vec_id, point in enumerate(points)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranking[:5], 1)
        ]
    return results


def cosine(left, right):
    return float(
        (left * right).sum() / math.sqrt((left * left).sum() * (right * right).sum())
    )


def quantized_product(left, right):
    return int(np.floor(256 * left) @ np.floor(256 * right))


def generate_clustered_points(count):
    """Generate vectors with widely varying norms around 30 centroids; every third is a duplicate of the first."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=count)] + rng.normal(
        0, 0.4, (count, 12)
    )
    points *= rng.lognormal(0, 1, (count, 1))
    points[::3] = points[0]
    return points.astype(np.float32).astype(float)


@pytest.mark.parametrize("tile", [16_384, 25])
def test_inner_products_are_exact(tile, spark, settings):
    settings({TILE_VECTORS.setting: tile})
    points = generate_clustered_points(1500)
    points[50], points[100], points[1:40:3] = (
        0,
        -100 * np.abs(points[100]),
        50 * points[1],
    )
    rows = list(enumerate(points.tolist()))
    result_df = top_inner_products(
        *tables(spark, [*rows, *rows[:60], *INVALID_VECTOR_ROWS])
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(collect_rows(result_df)) == brute_force_search(
        points, quantized_product
    )


def test_inner_product_search_handles_few_candidates_negative_scores_and_ragged_vectors(
    spark,
):
    rows = [
        (0, [1.0, 1.0]),
        (1, [-1.0, -0.001]),
        (2, [-2.0]),
        (3, []),
        *INVALID_VECTOR_ROWS,
    ]
    result_df = top_inner_products(*tables(spark, rows))
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 3, 0),
        (0, 2, 1, -257 * 256),
        (0, 3, 2, -512 * 256),
    ]


def test_scores_are_exact_up_to_64_bits_and_raise_on_overflow(spark):
    vectors, queries = tables(spark, [(0, [2.0**23, 2.0**-8]), (1, [2.0**23, 2.0**-8])])
    assert collect_rows(top_inner_products(vectors, queries)) == [(0, 1, 1, 2**62 + 1)]
    with pytest.raises(OverflowError, match="64 bits"):
        top_inner_products(vectors, queries, scale=512)


def test_calibrated_recall_generalizes_to_held_out_queries_on_unclustered_vectors(
    spark,
):
    points = np.random.default_rng(1).normal(size=(8000, 32)).astype(np.float32)
    vectors, calibration_queries = tables(spark, list(enumerate(points.tolist())))
    index = TreeIndex.build(vectors)
    actual = index.search(
        vectors.where("vec_id % 50 = 1"),
        index.calibrate(calibration_queries, recall=0.96),
    ).collect()
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors[1::50] @ unit_vectors.T)[:, 1:6]
    assert (
        sum(row.vec_id in nearest[row.query_id // 50] for row in actual)
        >= 0.9 * nearest.size
    )


def test_tree_search_meets_recall_with_few_leaves_and_is_exact_with_all_leaves(
    spark, settings
):
    points = generate_clustered_points(6000)
    rows = list(enumerate(points.tolist()))
    vectors, queries = tables(spark, [*rows, *rows[:60], *INVALID_VECTOR_ROWS])
    index = TreeIndex.build(vectors, sample_size=1500, branching=5)
    expected = brute_force_search(points, cosine)
    num_probes = index.calibrate(queries, recall=0.95, sample_size=60)
    assert num_probes < index.tree.leaf_count / 4
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries, num_probes).collect()
    }
    assert len(actual) == len(expected)
    assert sum(
        (query_id, vec_id) in actual for query_id, _, vec_id, _ in expected
    ) >= 0.9 * len(expected)

    settings({TILE_VECTORS.setting: 70})
    assert_same_rows(
        collect_rows(index.search(queries, index.tree.leaf_count)), expected
    )


def test_cosine_search_handles_few_candidates_ties_and_zero_or_ragged_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0]),
        (2, [4.0, 0.0]),
        (1, [-3.0, 4.0]),
        (50, [0.0, -0.0]),
        (4, []),
        *INVALID_VECTOR_ROWS,
    ]
    result_df = approximate_neighbours(*tables(spark, rows))
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -0.6),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])]], ids=["empty", "no candidate", "no query"]
)
@pytest.mark.parametrize("search", [approximate_neighbours, top_inner_products])
def test_search_returns_no_rows_without_queries_or_candidates(search, rows, spark):
    assert search(*tables(spark, rows)).collect() == []
