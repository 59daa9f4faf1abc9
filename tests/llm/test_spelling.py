"""Test spelling neighbours, preferred forms and roots against a brute-force edit-distance comparison."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from natalytics.llm.spelling import (
    MAX_BLOCK_WORDS,
    extract_words,
    find_spelling_variants,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.warehouses import make_df


def is_one_edit_away(word, other):
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(shorter) + 1 == len(longer) and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_spelling(occurrences, min_length=7, min_count=2, ratio=10):
    counts = Counter(
        word for word in occurrences if word is not None and len(word) >= min_length
    )
    counts = {word: count for word, count in counts.items() if count >= min_count}
    neighbours = {
        word: [other for other in counts if is_one_edit_away(word, other)]
        for word in counts
    }
    most_frequent_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in most_frequent_neighbour.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def variants(spark, occurrences, **options):
    words_df = make_df(
        spark, [(word,) for word in occurrences], "word string"
    ).repartition(3)
    return collect_rows(
        find_spelling_variants(
            add_conflicting_columns(words_df, "n", "form", "root", "block"), **options
        )
    )


def test_variants_match_hand_computed_example(spark):
    counts = {
        "receive": 2000,
        "recieve": 50,
        "receeve": 200,
        "receevee": 20,
        "rceevee": 2,
        "deceive": 201,
    }
    counts |= {
        "ballots": 30,
        "ballets": 30,
        "balluts": 3,
        "ballats": 4,
        "ballits": 1,
        "ballot": 900,
    }
    assert sorted(variants(spark, list(Counter(counts).elements()))) == [
        ("ballats", None, "ballats", 4, 3, None),
        ("ballets", None, "ballets", 30, 3, None),
        ("ballots", None, "ballots", 30, 3, None),
        ("balluts", "ballets", "ballets", 3, 3, 30),
        ("deceive", None, "deceive", 201, 1, None),
        ("rceevee", "receevee", "receive", 2, 1, 20),
        ("receeve", "receive", "receive", 200, 3, 2000),
        ("receevee", "receeve", "receive", 20, 2, 200),
        ("receive", None, "receive", 2000, 2, None),
        ("recieve", None, "recieve", 50, 1, None),
    ]


@pytest.mark.parametrize("limit", [1, 12, 10_000])
def test_dense_vocabulary_matches_brute_force_for_any_block_size(
    limit, spark, settings
):
    settings({MAX_BLOCK_WORDS.setting: limit})
    rng = random.Random(limit)
    vocabulary = {
        "".join(rng.choices("aé😀", k=rng.randint(1, 7))) for _ in range(1200)
    }
    vocabulary |= {f"common{chr(0x4E00 + offset)}ending" for offset in range(70)} | {
        "commonending",
        "a\0",
        "￿",
    }
    occurrences = [
        word
        for word in sorted(vocabulary)
        for _ in range(rng.choice([1, 2, 2, 4, 9, 30]))
    ]
    occurrences += [None, "", ""]
    options = {"min_length": 1, "min_count": 2, "ratio": 2}
    assert_same_rows(
        variants(spark, occurrences, **options),
        brute_force_spelling(occurrences, **options),
    )


def test_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 150_000
    typos = [
        long_word[:-1],
        f"{long_word[:200_000]}x{long_word[200_001:]}",
        f"{long_word[:-3]}xbx",
    ]
    actual = {
        row[0]: row[1:]
        for row in variants(
            spark, [long_word] * 4 + typos * 2 + ["shortest"] * 2, ratio=2
        )
    }
    assert actual[long_word] == (None, long_word, 4, 2, None) and actual[typos[2]] == (
        None,
        typos[2],
        2,
        0,
        None,
    )
    assert actual[typos[0]] == actual[typos[1]] == (long_word, long_word, 2, 1, 4)


def test_extract_words_splits_on_non_letters(spark):
    rows = [
        (None, "Ünter-GANG2×y Āb"),
        (1, "twice"),
        (1, "twice"),
        *enumerate(EDGE_CASE_TEXTS[:5], 2),
        (9, "z" * 300_000),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "word")
    long_word_rows = [(None, "Ünter"), (1, "twice"), (1, "twice"), (9, "z" * 300_000)]
    assert_same_rows(
        collect_rows(extract_words(docs)),
        [*long_word_rows, (None, "gang"), (None, "×y"), (None, "b")],
    )
    assert_same_rows(collect_rows(extract_words(docs, min_length=5)), long_word_rows)


def test_empty_vocabulary_returns_no_rows_and_ratio_allowing_cycles_raises(spark):
    assert (
        variants(spark, [])
        == variants(spark, [None, "short", "short", "onlyonce"])
        == []
    )
    with pytest.raises(ValueError, match="ratio"):
        variants(spark, [], ratio=1)
