"""Vectorized tokenization and hashing match per-text reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from natalytics.llm.tasks import map_groups, sum_arrays
from natalytics.llm.text import TextBuffer, compute_shingle_sets, iter_batch_slices
from tests.llm.corpora import EDGE_CASE_TEXTS

text_batch_strategy = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("aAbé \n\t\0", max_size=60), max_size=8
)
deterministic_settings = hypothesis_settings(
    deadline=None, database=None, derandomize=True
)


def cut(buffer, spans):
    return [buffer.raw[start:end] for start, end in zip(spans.starts, spans.ends)]


@deterministic_settings
@given(text_batch_strategy)
def test_text_buffer_splits_and_hashes_correctly(batch):
    encoded_texts = [(text or "").encode() for text in batch]
    buffer = TextBuffer.of(pa.array(batch, pa.string()))
    words, lines = buffer.words(), buffer.lines()
    assert cut(buffer, words) == [
        word for text in encoded_texts for word in text.split()
    ]
    assert cut(buffer, lines) == [
        line for text in encoded_texts for line in text.split(b"\n")
    ]
    assert words.counts.tolist() == [len(text.split()) for text in encoded_texts]
    assert lines.counts.tolist() == [text.count(b"\n") + 1 for text in encoded_texts]
    hashes = buffer.hashes(words).tolist()
    assert (
        len(set(hashes))
        == len(set(cut(buffer, words)))
        == len(set(zip(hashes, cut(buffer, words))))
    )


@deterministic_settings
@given(text_batch_strategy, st.integers(1, 4))
def test_shingle_set_sizes(batch, width):
    tokenized = [(text or "").encode().lower().split() for text in batch]
    expected_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in tokenized
    ]
    shingles, sizes = compute_shingle_sets(pa.array(batch, pa.string()), width)
    assert sizes.tolist() == list(map(len, expected_sets))
    assert len(set(shingles.tolist())) == len(set().union(*expected_sets))


def test_batch_slices_limit_size_without_splitting_texts():
    texts = pa.array(["a" * 6, None, "b" * 6, "c" * 40, "d"])
    assert list(iter_batch_slices(texts, 10)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_map_groups_preserves_groups_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})

    def count_by_key(batch):
        return pa.record_batch(
            list(np.unique(batch["key"].to_numpy(), return_counts=True)),
            ["key", "size"],
        )

    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    counts_df = map_groups(df, "key", count_by_key, "key long, size long")
    assert sorted(counts_df.collect()) == [(key, 2 * key + 1) for key in range(20)]


def test_sum_arrays_aggregates_across_tasks_and_chunks(spark):
    def accumulate_counts(acc, batch):
        np.add.at(acc, batch["id"].to_numpy() % 5000, 1)

    assert (
        sum_arrays(
            spark.range(12_000, numPartitions=3), accumulate_counts, 5000
        ).tolist()
        == [3] * 2000 + [2] * 3000
    )
