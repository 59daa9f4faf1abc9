"""Test SimHash fingerprints, the trie join and duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from natalytics.llm import queries, simhash
from natalytics.llm.simhash import (
    MAX_TRIE_FINGERPRINTS,
    CompressedTries,
    find_fingerprint_components,
    drop_simhash_duplicates,
    find_simhash_groups,
)
from natalytics.operators.skew import MAX_JOIN_ROWS
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns, words
from tests.warehouses import make_df


def fingerprint(text, width):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    hash_bits = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(column)] for column in zip(*hash_bits)
        ),
        2,
    )


def components(values, max_distance):
    """Map each value to its connected component, linking values within Hamming distance ``max_distance``."""
    groups = {value: {value} for value in values}
    for left, right in combinations(groups, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return groups


def brute_force_simhash(rows, width, max_distance):
    fingerprints = [
        (doc_id, fingerprint(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints, reverse=True)
    }
    groups = components(min_doc_ids, max_distance)
    return [
        (doc_id, f"{value:016x}", min(map(min_doc_ids.get, groups[value])))
        for doc_id, value in fingerprints
    ]


def generate_nearby_fingerprints(rng, centre, count, bit_positions, num_flips):
    """Generate signed 64-bit fingerprints by flipping ``num_flips`` of the ``bit_positions`` in ``centre``."""
    values = (
        centre ^ sum(1 << bit for bit in rng.sample(bit_positions, num_flips))
        for _ in range(count)
    )
    return [value - 2**64 * (value >= 2**63) for value in values]


bit_mask_strategy = st.sets(
    st.sampled_from([1 << bit for bit in (0, 1, 2, 7, 30, 31, 32, 61, 62, 63)])
).map(sum)


@given(
    st.sets(
        st.tuples(st.integers(0, 2), bit_mask_strategy | st.integers(0, 2**64 - 1)),
        max_size=60,
    ),
    st.integers(0, 4),
)
def test_trie_traversal_finds_each_close_pair_within_a_group_once(
    members, max_distance
):
    members = sorted(members)
    tries = CompressedTries(*np.array(members, np.uint64).reshape(-1, 2).T)
    actual = [
        tuple(sorted(pair))
        for pairs in tries.close_pairs(max_distance)
        for pair in pairs.T.tolist()
    ]
    assert sorted(actual) == [
        (i, j)
        for (i, (group, value)), (j, (other_group, other_value)) in combinations(
            enumerate(members), 2
        )
        if group == other_group and (value ^ other_value).bit_count() <= max_distance
    ]


def test_trie_traversal_prunes_most_unrelated_pairs(monkeypatch):
    values = np.unique(np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64))
    tries = CompressedTries(np.zeros(len(values)), values)
    original_bitwise_count = np.bitwise_count
    batch_sizes = []
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda bits: batch_sizes.append(len(bits)) or original_bitwise_count(bits),
    )
    assert list(tries.close_pairs(2)) == []
    assert (
        sum(batch_sizes) < 0.03 * len(values) ** 2 / 2 and max(batch_sizes) <= 1 << 16
    )


def test_partitioning_dense_clusters_bounds_subtrie_size_and_preserves_components(
    spark, settings
):
    settings({MAX_TRIE_FINGERPRINTS.setting: 20})
    rng = random.Random(0)
    dense_cluster = generate_nearby_fingerprints(
        rng, rng.getrandbits(64), 900, range(44, 64), 6
    )
    values = [
        *dense_cluster,
        *generate_nearby_fingerprints(rng, rng.getrandbits(64), 500, range(64), 3),
        *dense_cluster[:50],
    ]
    fingerprints_df = make_df(
        spark, [(value,) for value in [*values, None]], "fingerprint long"
    )
    block_sizes_df = (
        simhash._partition_into_subtries(fingerprints_df.dropna().distinct(), 3)
        .groupBy("block")
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 20
    expected = [
        (value, min(component))
        for value, component in components(values, 3).items()
        if value != min(component)
    ]
    assert len({parent for _, parent in expected}) > 20
    assert_same_rows(
        collect_rows(find_fingerprint_components(fingerprints_df, 3)), expected
    )


def test_partitioning_terminates_on_cluster_with_all_bit_combinations(spark, settings):
    settings({MAX_TRIE_FINGERPRINTS.setting: 1})
    hypercube_df = spark.range(32).select(
        F.conv(F.bin("id"), 16, 10).cast("long").alias("fingerprint")
    )
    assert [
        parent
        for _, parent in collect_rows(find_fingerprint_components(hypercube_df, 3))
    ] == [0] * 31


@pytest.mark.parametrize(
    ("width", "distance", "crowded"),
    [(3, 3, False), (3, 3, True), (1, 0, False), (5, 6, False)],
)
def test_groups_match_brute_force_on_edge_case_long_and_duplicate_rows(
    width, distance, crowded, spark, settings
):
    if crowded:
        settings(
            {
                MAX_TRIE_FINGERPRINTS.setting: 1,
                MAX_JOIN_ROWS.setting: 5,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "Two WORDS", "two\twords", "a b a b a b"]
    tokens = words(rng, 300)
    for _ in range(120):
        tokens[rng.randrange(300)] = words(rng, 1)[0]
        texts.append(" ".join(tokens))
    texts += [" ".join(words(rng, 40_000)), *[texts[-1].upper()] * 60]
    rows = [
        *enumerate(texts, -5),
        (None, texts[20]),
        (7, texts[50]),
        (500, "again"),
        (500, "again"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "root", "block"
    )
    groups = find_simhash_groups(docs, width, distance)
    expected = brute_force_simhash(rows, width, distance)
    assert_same_rows(collect_rows(groups), expected)
    duplicate_ids = {
        doc_id for doc_id, _, component_id in expected if doc_id != component_id
    }
    expected_deduplicated = [
        (*row, *["mine"] * 5) for row in rows if row[0] not in duplicate_ids
    ]
    assert_same_rows(
        collect_rows(drop_simhash_duplicates(docs, groups)), expected_deduplicated
    )


def test_single_shingle_fingerprint_equals_its_hash_and_empty_input_returns_no_rows(
    spark,
):
    shingle_hash = (
        spark.range(1).select(F.lower(F.hex(F.xxhash64(F.lit("one twö"))))).first()[0]
    )
    assert collect_rows(find_simhash_groups(documents(spark, [" ONE\n\ntwö"]))) == [
        (0, shingle_hash.zfill(16), 0)
    ]
    assert find_simhash_groups(documents(spark, [])).collect() == []


def test_simhash_duplicates_query_matches_brute_force(spark, generated):
    rows = collect_rows(
        queries.read_table(spark, generated, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        collect_rows(queries.simhash_duplicates(spark, generated)),
        brute_force_simhash(rows, 3, 3),
    )
