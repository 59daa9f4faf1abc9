"""Test Jaccard near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from natalytics.llm import jaccard
from natalytics.llm.components import MAX_LINKS_PER_TASK, connected_components
from natalytics.llm.frames import MAX_BROADCAST_RECORDS
from natalytics.llm.jaccard import (
    MAX_BLOCK_BYTES,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns, words
from tests.warehouses import make_df


def find_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return {node: min(group) for node, group in groups.items()}


def brute_force_jaccard_clusters(rows, width, threshold, count_links=False):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
        } - {()}
    shingles.pop(None, None)
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    min_similarity = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap >= min_similarity * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = find_connected_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    groups = [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id, _ in rows
        if doc_id is not None
    ]
    return Counter(
        (*group, degrees[group[0]]) if count_links else group for group in groups
    )


def generate_near_duplicates(rng, num_words, count):
    """Generate texts by making a few random edits to earlier ones, so many pairs fall near any similarity threshold."""
    texts = [words(rng, num_words)]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 1 + num_words // 30)):
            position = rng.randrange(len(text) + 1)
            text[position : position + rng.randint(0, 2)] = words(
                rng, rng.randint(0, 2)
            )
        texts.append(text)
    return [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.4), (2, 1.0)]
)
def test_groups_match_brute_force_across_text_lengths_and_edge_cases(
    width, threshold, spark
):
    rng = random.Random(width)
    texts = [
        text
        for num_words in (1, 2, 4, 9, 17, 33, 66, 130, 258)
        for text in generate_near_duplicates(rng, num_words, 25)
    ]
    rows = assign_random_ids(
        rng, [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, texts[-1].upper(), "é É"]
    )
    rows += [rows[200], rows[200], (None, texts[-1])]
    docs = add_conflicting_columns(
        documents(spark, rows), "n_shingles", "component_id", "notes", "pivot"
    )
    assert Counter(
        collect_rows(find_near_duplicate_groups(docs, width, threshold))
    ) == brute_force_jaccard_clusters(rows, width, threshold)


def test_sketches_prune_templated_pages_before_full_text_comparison(
    spark, settings, monkeypatch
):
    settings({MAX_BLOCK_BYTES.setting: 100_000})
    rng = random.Random(1)
    row_counts = []
    original_screened = jaccard._screened
    template = words(rng, 100)

    def make_page(number):
        slots = rng.sample(range(len(template)), 3)
        return " ".join(
            f"page{number}" if slot in slots else word
            for slot, word in enumerate(template)
        )

    def screened_spy(tiles, *args):
        screened_df = original_screened(tiles, *args)
        row_counts.extend([tiles.count(), screened_df.count()])
        return screened_df

    monkeypatch.setattr(jaccard, "_screened", screened_spy)
    texts = [make_page(number) for number in range(300)]
    rows = assign_random_ids(rng, texts + [f"{text} again" for text in texts[:10]])
    assert Counter(
        collect_rows(find_near_duplicate_groups(documents(spark, rows), 3, 0.9))
    ) == brute_force_jaccard_clusters(rows, 3, 0.9)
    sketches_shuffled, texts_shuffled = row_counts
    assert texts_shuffled < len(rows) < sketches_shuffled / 5


def test_splitting_oversized_blocks_preserves_groups(spark, settings):
    settings({MAX_BLOCK_BYTES.setting: 100_000, MAX_BROADCAST_RECORDS.setting: 0})
    rng = random.Random(0)
    texts = generate_near_duplicates(rng, 70, 350)
    rows = assign_random_ids(
        rng, texts + [texts[0]] * 300 + generate_near_duplicates(rng, 40, 20)
    )
    assert Counter(
        collect_rows(find_near_duplicate_groups(documents(spark, rows), 3, 0.9))
    ) == brute_force_jaccard_clusters(rows, 3, 0.9)


@pytest.mark.parametrize(
    ("width", "threshold", "block_bytes"),
    [(5, 0.8, MAX_BLOCK_BYTES.default), (3, 0.9, 100_000)],
)
def test_every_link_is_counted_once(width, threshold, block_bytes, spark, settings):
    settings({MAX_BLOCK_BYTES.setting: block_bytes})
    rng = random.Random(width)
    texts = [
        text
        for num_words, count in ((2, 20), (33, 40), (130, 40), (66, 200))
        for text in generate_near_duplicates(rng, num_words, count)
    ]
    rows = assign_random_ids(
        rng,
        [
            *texts,
            *[texts[100]] * 150,
            texts[100].upper(),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    )
    rows += [rows[100], rows[101], (None, texts[100])]
    docs = add_conflicting_columns(
        documents(spark, rows), "n_links", "copies", "digest"
    )
    result_df = find_near_duplicate_groups(docs, width, threshold, count_links=True)
    assert result_df.dtypes[-1] == ("n_links", "bigint")
    assert Counter(collect_rows(result_df)) == brute_force_jaccard_clusters(
        rows, width, threshold, count_links=True
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = [f"w{number}" for number in range(200_002)]
    texts = [" ".join(text) for text in (tokens, tokens[:180_002], tokens[20_001:])]
    result_df = find_near_duplicate_groups(documents(spark, texts), 3, 0.9)
    assert sorted(collect_rows(result_df)) == [
        (0, 200_000, 0),
        (1, 180_000, 0),
        (2, 179_999, 2),
    ]


def test_drop_near_duplicates_keeps_one_doc_id_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (1, "A  b c"),
        (1, "A  b c"),
        (2, "d"),
        (None, "d"),
        (4, None),
        (5, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "node", "parent")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 1, 2, None, 4, 5]
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_rows(count_links, spark):
    assert (
        find_near_duplicate_groups(
            documents(spark, []), count_links=count_links
        ).collect()
        == []
    )


def test_connected_components_merge_across_tasks(spark, settings):
    settings(
        {
            MAX_LINKS_PER_TASK.setting: 150,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    rng = random.Random(0)
    nodes = rng.sample(range(-1000, 1000), 600)
    path_edges = pairwise(nodes[:150])
    star_edges = ((nodes[150], node) for node in nodes[150:350])
    edges = [
        *path_edges,
        *star_edges,
        *(rng.choices(nodes[350:], k=2) for _ in range(150)),
    ]
    expected = {
        node: component_id
        for node, component_id in find_connected_components(nodes, edges).items()
        if node != component_id
    }
    assert sorted(
        connected_components(make_df(spark, edges, "a long, b long")).collect()
    ) == sorted(expected.items())
