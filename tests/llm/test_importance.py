"""Test bit-sliced importance weights and sampling against a brute-force reference."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from natalytics.llm import queries
from natalytics.llm.importance import (
    GainBitPlanes,
    NgramHasher,
    fit_importance_model,
    compute_importance_ranks,
    filter_sampled_docs,
    with_importance_weights,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)


def brute_force_importance(
    rows,
    target_texts,
    num_buckets=10_000,
    max_ngram=1,
    percent=10,
    min_words=20,
    seed=2024,
):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[i : i + width]
            for width in range(1, max_ngram + 1)
            for i in range(len(words) - width + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]

    def gumbel_noise(doc_id):
        hash_value = int(
            hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))

    corpus_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    corpus_total = corpus_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in corpus_counts
    }
    gains = {
        bucket: math.floor(1000 * math.log(ratios[bucket])) for bucket in corpus_counts
    }
    result = []
    for doc_id, text in rows:
        features = hash_ngrams(text)
        weight = sum(map(gains.get, features)) // max(len(features), 1)
        score = None if doc_id is None else weight + gumbel_noise(doc_id)
        result.append([doc_id, len(features), weight, score, None, len(tokenize(text))])
    candidates = [row for row in result if row[0] is not None and row[5] >= min_words]
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return list(map(tuple, result))


@given(
    st.lists(st.integers(-50_000, 50_000), min_size=1, max_size=130),
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 129), st.integers(1, 700))),
)
def test_bit_plane_sums_match_direct_sums(gains, feature_counts):
    occurrences = [
        (text_id, bucket % len(gains))
        for text_id, bucket, count in feature_counts
        for _ in range(count)
    ]
    text_ids, buckets = np.array(occurrences, np.int64).reshape(-1, 2).T
    expected = [
        sum(gains[bucket] for text_id, bucket in occurrences if text_id == i)
        for i in range(5)
    ]
    assert (
        GainBitPlanes(np.array(gains)).sums(text_ids, buckets, 5).tolist() == expected
    )


@pytest.mark.parametrize(
    ("buckets", "longest", "percent"), [(10_000, 1, 10), (97, 3, 29), (64, 2, 100)]
)
def test_ranks_match_brute_force_on_edge_case_long_and_duplicate_rows(
    buckets, longest, percent, spark, low_limits
):
    rng = random.Random(0)
    texts = [
        *(generate_prose(rng, language=language) for language in ["aa", "bb"] * 100),
        *EDGE_CASE_TEXTS,
        "A_b-C9 {x}|Ünd" * 9,
    ]
    rows = [
        *enumerate(texts),
        (900, generate_prose(rng, 4000)),
        (None, texts[1]),
        *[(901, texts[1])] * 70,
    ]
    target_texts = [generate_prose(rng, 30, "bb"), None, ""]
    docs = add_conflicting_columns(
        documents(spark, rows), "weight", "score", "rank", "row", "place", "ahead"
    )
    model = fit_importance_model(
        docs, documents(spark, target_texts), NgramHasher(buckets, longest)
    )
    ranks = compute_importance_ranks(docs, model, share=percent / 100)
    assert_same_rows(
        collect_rows(ranks),
        brute_force_importance(rows, target_texts, buckets, longest, percent),
    )


def test_score_ties_are_broken_by_smallest_doc_id(spark):
    rows = [(doc_id, "same") for doc_id in range(3000)]
    docs = documents(spark, rows)
    actual = collect_rows(
        compute_importance_ranks(
            docs, fit_importance_model(docs, docs), share=0.5, min_words=1
        )
    )
    assert max(Counter(row[3] for row in actual if row[4]).values()) > 1
    assert_same_rows(
        actual, brute_force_importance(rows, ["same"] * 3000, percent=50, min_words=1)
    )


def test_sampling_favours_target_distribution_and_preserves_columns(spark):
    rng = random.Random(1)
    docs = add_conflicting_columns(
        documents(
            spark, [generate_prose(rng, 4, language) for language in ["aa", "bb"] * 200]
        ),
        "rank",
    )
    model = fit_importance_model(
        docs, documents(spark, [generate_prose(rng, 3000, "bb")])
    )
    sampled_df = filter_sampled_docs(docs, compute_importance_ranks(docs, model))
    assert sampled_df.columns == docs.columns and {
        row["rank"] for row in sampled_df.collect()
    } == {"mine"}
    assert sampled_df.count() == 40 and sampled_df.where("doc_id % 2 = 1").count() >= 36
    weighted_df = with_importance_weights(
        add_conflicting_columns(docs, "weight"), model
    )
    assert (
        dict(weighted_df.dtypes)["weight"] == "bigint"
        and weighted_df.first()["odd.name"] == "mine"
    )


def test_handles_empty_inputs_and_empty_sample(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, ["one two"])
    assert (
        compute_importance_ranks(
            empty_df, fit_importance_model(empty_df, single_doc_df)
        ).collect()
        == []
    )
    assert collect_rows(
        compute_importance_ranks(
            single_doc_df, fit_importance_model(single_doc_df, empty_df)
        )
    ) == brute_force_importance([(0, "one two")], [])


def test_importance_sample_query_matches_brute_force(spark, generated):
    rows = collect_rows(
        queries.read_table(spark, generated, "documents").select("doc_id", "text")
    )
    target_texts = [
        row.text for row in queries.read_table(spark, generated, "benchmark").collect()
    ]
    result_df = queries.importance_sample(spark, generated)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_same_rows(
        collect_rows(result_df), brute_force_importance(rows, target_texts)
    )
