"""Substring deduplication removes exactly the word windows that occur more than once."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from natalytics.llm.frames import MAX_BROADCAST_RECORDS
from natalytics.llm.substrings import MAX_BLOCKS_PER_ANCHOR, drop_repeated_passages
from tests.comparing import collect_by_key, collect_rows
from tests.conftest import NO_BROADCAST_SETTINGS
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns, words

RESULT_COLUMNS = ["doc_id", "text", "n_words", "n_removed"]


def brute_force_substring_dedup(rows, window):
    positions_by_ngram = defaultdict(set)
    for doc_id, text in rows:
        tokens = (text or "").encode().split()
        for i in range(len(tokens) - window + 1 if doc_id is not None else 0):
            positions_by_ngram[tuple(tokens[i : i + window])].add((doc_id, i))
    duplicate_starts = [
        pos
        for positions in positions_by_ngram.values()
        if len(positions) > 1
        for pos in positions
    ]
    removed_positions = {
        (doc_id, i + offset)
        for doc_id, i in duplicate_starts
        for offset in range(window)
    }
    results = []
    for doc_id, text in rows:
        tokens = (text or "").encode().split()
        remaining_tokens = [
            token
            for i, token in enumerate(tokens)
            if (doc_id, i) not in removed_positions
        ]
        results.append(
            (
                doc_id,
                b" ".join(remaining_tokens).decode(),
                len(tokens),
                len(tokens) - len(remaining_tokens),
            )
        )
    return Counter(results)


def generate_overlapping_texts(window):
    """Generate (doc_id, text) rows from random words, slices of a shared word list and short repeating patterns."""
    rng = random.Random(window)
    shared_words = words(rng, 60 * window)

    def make_segment():
        length = rng.randint(1, 2 * window)
        start = rng.randrange(len(shared_words))
        repeated = (words(rng, rng.randint(1, 3)) * length)[:length]
        return rng.choice(
            [
                words(rng, length),
                shared_words[start : start + length],
                shared_words[:length],
                repeated,
            ]
        )

    texts = [
        rng.choice([" ", "\r\n"]).join(
            word for _ in range(5) for word in make_segment()
        )
        for _ in range(120)
    ]
    rows = list(enumerate([*texts, texts[0], texts[1].upper(), *EDGE_CASE_TEXTS], -7))
    return [*rows, rows[9], (None, texts[10])]


@pytest.mark.parametrize("window", [1, 4, 35])
def test_matches_brute_force_on_overlapping_and_edge_case_texts(window, spark):
    rows = generate_overlapping_texts(window)
    docs_df = add_conflicting_columns(
        documents(spark, rows), "n_words", "notes", "start", "anchor"
    )
    deduped_df = drop_repeated_passages(docs_df, window)
    assert Counter(
        collect_rows(deduped_df.select(RESULT_COLUMNS))
    ) == brute_force_substring_dedup(rows, window)
    assert deduped_df.columns == [*docs_df.columns, "n_removed", "spans"]


@pytest.mark.parametrize(
    "joins", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "salted"]
)
def test_matches_brute_force_with_skewed_anchors(joins, spark, settings):
    settings(
        {MAX_BLOCKS_PER_ANCHOR.setting: 2, MAX_BROADCAST_RECORDS.setting: 0} | joins
    )
    rows = generate_overlapping_texts(12)
    assert Counter(
        collect_rows(
            drop_repeated_passages(documents(spark, rows), 12).select(RESULT_COLUMNS)
        )
    ) == brute_force_substring_dedup(rows, 12)


def test_handles_window_boundaries_overlaps_and_long_texts(spark):
    def make_text(start, count):
        return " ".join(f"w{i}" for i in range(start, start + count))

    texts = [
        make_text(0, 200_000),
        make_text(100, 34),
        make_text(199_965, 35),
        make_text(500, 40),
        make_text(510, 40),
        "x " * 35,
        "y " * 36,
    ]
    rows_by_id = collect_by_key(
        drop_repeated_passages(documents(spark, [*texts, "z " * 50_000])), "doc_id"
    )
    assert rows_by_id[0].spans == [(500, 550), (199_965, 200_000)]
    assert [rows_by_id[doc_id].n_removed for doc_id in range(8)] == [
        85,
        0,
        35,
        40,
        40,
        0,
        36,
        50_000,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
