"""Remove long duplicate passages using relative Lempel-Ziv parsing.

Every window of words has an anchor (its minimizer): the minimum hash of its shorter n-grams. Consecutive windows with
the same anchor form a block, and blocks are indexed by anchor. Equal windows have equal anchors, so a block's
reference blocks are the others with the same anchor; no other block can share a whole window with it.

A block that equals a reference block is a single factor. Any other is factorized greedily by longest match in their
suffix array. Factors at least one window long are duplicate spans. After each factor, the parser backs up to the first
window that crosses its boundary, so that repeats starting in one factor and ending in the next are also found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.llm.frames import (
    unpack_struct,
    collect_notes_by_doc,
    select_docs_with_id,
    build_notes_lookup,
    with_lookup,
)
from natalytics.llm.tasks import (
    to_list_array,
    map_groups,
    to_struct_array,
    make_text_udf,
)
from natalytics.llm.text import (
    NgramHasher,
    TextBuffer,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
)
from natalytics.operators.rows import union_all
from natalytics.operators.skew import (
    HotKeys,
    Threshold,
    join_summary,
    find_hot_keys,
    salted_join,
)
from natalytics.operators.staging import stage

# Maximum number of distinct blocks per anchor that one task parses together.
MAX_BLOCKS_PER_ANCHOR = Threshold("spark.natalytics.maxBlocksPerAnchor", 1000)

_SPAN_COLUMNS = ["doc_id", "start", "length"]
_BLOCKS_SCHEMA = """
    blocks array<struct<start: int, length: int, anchor: long, digest: long>>,
    echoes array<struct<start: int, length: int>>"""
_SPAN_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: int, end: int>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _compute_longest_matches(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the length of each slice's longest common prefix with any other slice. ``word_ids`` must be positive."""
    width = lengths.max(initial=0) + 1
    suffixes = sliding_window_view(np.pad(word_ids, (0, width)), width)[starts] * (
        np.arange(width) < lengths[:, None]
    )
    order = np.argsort(suffixes.view(f"S{width * suffixes.itemsize}").ravel())
    suffixes = suffixes[order]
    match_lengths = np.zeros(len(starts), int)
    lcp = ((suffixes[1:] != suffixes[:-1]) | (suffixes[1:] == 0)).argmax(axis=1)
    match_lengths[order[1:]] = lcp
    match_lengths[order[:-1]] = np.maximum(match_lengths[order[:-1]], lcp)
    return match_lengths


@dataclass(frozen=True)
class _BlockParser:
    window: int
    anchor_words: int

    def _cut_up(
        self, hasher: NgramHasher, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split concatenated texts into blocks and return each block's start offset, word count and anchor.

        A block ends as soon as an occurrence of its anchor leaves the window, so it is shorter than two windows
        and contains no duplicate window.
        """
        ngram_hashes = hasher.of(
            np.arange(word_counts.sum() - self.anchor_words + 1), self.anchor_words
        )
        window_counts = np.maximum(word_counts - self.window + 1, 0)
        window_starts = concat_ranges(
            counts_to_offsets(word_counts)[:-1], window_counts
        )
        anchors = _sliding_minimum(ngram_hashes, self.window - self.anchor_words + 1)[
            window_starts
        ]
        block_starts = (anchors != np.roll(anchors, 1)) | np.roll(
            ngram_hashes[window_starts] == anchors, 1
        )
        block_starts[counts_to_offsets(window_counts)[:-1][window_counts > 0]] = True
        block_starts = np.flatnonzero(block_starts)
        return (
            window_starts[block_starts],
            np.diff(block_starts, append=len(window_starts)) + self.window - 1,
            anchors[block_starts],
        )

    def blocks(self, batch: pa.Array) -> pa.StructArray:
        """Return each text's distinct ``blocks`` and, as ``echoes``, the spans of blocks repeated within that text."""
        texts = TextBuffer.of(batch)
        words = texts.words()
        hasher = NgramHasher(texts.hashes(words))
        word_offsets = counts_to_offsets(words.counts)
        starts, lengths, anchors = self._cut_up(hasher, words.counts)
        text_indices = np.searchsorted(word_offsets, starts, "right") - 1
        digests = hasher.of(starts, lengths).view(np.int64)
        starts = (starts - word_offsets[text_indices]).astype(np.int32)
        lengths = lengths.astype(np.int32)

        _, first_indices, inverse, counts = np.unique(
            digests + text_indices,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        is_repeated = counts[inverse] > 1
        continues_run = is_repeated & np.roll(is_repeated, 1) & (starts > 0)
        is_run_start = is_repeated & ~continues_run
        is_run_end = is_repeated & ~np.roll(continues_run, -1)
        repeated_spans = to_struct_array(
            start=starts[is_run_start],
            length=(starts + lengths)[is_run_end] - starts[is_run_start],
        )
        blocks = to_struct_array(
            start=starts, length=lengths, anchor=anchors.view(np.int64), digest=digests
        )
        return to_struct_array(
            blocks=to_list_array(
                blocks.take(np.sort(first_indices)),
                np.bincount(text_indices[first_indices], minlength=len(batch)),
            ),
            echoes=to_list_array(
                repeated_spans,
                np.bincount(text_indices[is_run_start], minlength=len(batch)),
            ),
        )

    def factors(self, blocks: pa.RecordBatch) -> pa.RecordBatch:
        """Parse each block against the others by exact word comparison and return factors of a window or longer."""
        words = pc.split_pattern(blocks["words"], " ")
        sizes = words.value_lengths().to_numpy()
        window_counts = np.maximum(sizes - self.window + 1, 0)
        block = segment_ids(window_counts)
        offset = concat_ranges(0, window_counts)
        word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
        match_lengths = _compute_longest_matches(
            word_ids, counts_to_offsets(sizes)[block] + offset, sizes[block] - offset
        )

        # Parse all blocks in one vectorized loop, advancing a separate cursor through each block's windows.
        cursor = counts_to_offsets(window_counts)[:-1]
        end = counts_to_offsets(window_counts)[1:]
        is_factor = np.zeros(len(block), bool)
        while (active := cursor < end).any():
            cursor, end = cursor[active], end[active]
            is_factor[cursor] = match_lengths[cursor] >= self.window
            cursor = cursor + np.maximum(match_lengths[cursor] - self.window + 1, 1)
        starts = blocks["start"].to_numpy()[block[is_factor]] + offset[is_factor]
        columns = [
            blocks["doc_id"].take(block[is_factor]),
            starts.astype(np.int32),
            match_lengths[is_factor].astype(np.int32),
        ]
        return pa.record_batch(columns, _SPAN_COLUMNS)


def _notes_to_spans(notes: pa.ListArray) -> list[list[list[int]]]:
    """Convert each list of (start, length) structs in ``notes`` to ``[start, end]`` word spans."""
    starts, lengths = (
        notes.flatten().field(name).to_numpy() for name in ("start", "length")
    )
    spans = np.column_stack([starts, starts + lengths]).tolist()
    offsets = counts_to_offsets(notes.value_lengths().fill_null(0).to_numpy()).tolist()
    return [spans[begin:end] for begin, end in zip(offsets, offsets[1:])]


def _split_words(batch: pa.Array) -> Iterator[list[bytes]]:
    return map(bytes.split, batch.cast(pa.large_binary()).fill_null(b"").to_pylist())


def _extract_block_words(batch: pa.Array, notes: pa.ListArray) -> pa.ListArray:
    """Extract from each text the space-joined words of the blocks listed in ``notes``."""
    block_texts = [
        [b" ".join(words[start:end]) for start, end in spans]
        for words, spans in zip(_split_words(batch), _notes_to_spans(notes))
    ]
    return pa.array(block_texts, pa.list_(pa.binary()))


def _remove_spans(batch: pa.Array, notes: pa.ListArray) -> pa.StructArray:
    """Remove from each text the word spans listed in ``notes``, which must be sorted and may overlap."""
    texts = []
    word_counts = []
    removed_counts = []
    removed_spans = []
    for words, factors in zip(_split_words(batch), _notes_to_spans(notes)):
        merged_spans: list[list[int]] = []
        for start, end in factors:
            if merged_spans and start <= merged_spans[-1][1]:
                merged_spans[-1][1] = max(merged_spans[-1][1], end)
            else:
                merged_spans.append([start, end])
        boundaries = [
            0,
            *(boundary for span in merged_spans for boundary in span),
            len(words),
        ]
        retained_runs = [
            words[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
        ]
        texts.append(b" ".join(b" ".join(run) for run in retained_runs if run))
        word_counts.append(len(words))
        removed_counts.append(len(words) - sum(map(len, retained_runs)))
        removed_spans.append(list(map(tuple, merged_spans)))
    cleaned_texts = pa.array(texts, pa.binary()).view(pa.string())
    return to_struct_array(
        text=cleaned_texts,
        n_words=word_counts,
        n_removed=removed_counts,
        spans=pa.array(removed_spans, _SPANS_TYPE),
    )


def _deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Keep the first occurrence of each block, with a ``copied`` flag that is true if it has duplicates."""
    span = F.struct(*_SPAN_COLUMNS)
    occurrences = blocks.groupBy("anchor", "digest").agg(
        F.min(span).alias("first"), F.max(span).alias("last")
    )
    return occurrences.select(
        "anchor", "digest", "first.*", (F.col("first") != F.col("last")).alias("copied")
    )


def _filter_shared_anchor_blocks(
    blocks: DataFrame, hot_anchors: HotKeys | None
) -> DataFrame:
    """Keep the blocks that share their anchor with another block, adding the ``count`` of blocks per anchor."""

    def count_shared_anchors(df: DataFrame) -> DataFrame:
        return df.groupBy("anchor").count().where(F.col("count") > 1)

    if hot_anchors is None:
        return join_summary(blocks, count_shared_anchors(blocks), "anchor", "inner")
    hot_blocks = hot_anchors.heavy(blocks)
    hot_with_counts = salted_join(
        hot_blocks,
        stage(count_shared_anchors(hot_blocks), "frequent-anchors"),
        "anchor",
        census=hot_blocks,
    )
    return union_all(
        _filter_shared_anchor_blocks(hot_anchors.light(blocks), None), hot_with_counts
    )


def _find_whole_block_factors(
    blocks: DataFrame, distinct_blocks: DataFrame
) -> DataFrame:
    """Return the blocks that have an exact duplicate. The anti-join key includes the position to avoid skew."""
    return blocks.join(
        distinct_blocks.where(~F.col("copied")), blocks.columns, "left_anti"
    ).select(*_SPAN_COLUMNS)


def _find_window_factors(blocks_with_words: DataFrame, window: int) -> DataFrame:
    """Explode the blocks into one row per window and return the windows that have an exact duplicate."""
    blocks = blocks_with_words.withColumn(
        "words", F.split(F.col("words").cast("string"), " ")
    )
    blocks = blocks.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - window))
    )
    words = F.array_join(F.slice("words", F.col("offset") + 1, window), " ")
    windows = blocks.withColumns(
        {
            "start": F.col("start") + F.col("offset"),
            "length": F.lit(window),
            "words": words,
        }
    )
    join_keys = ["doc_id", "start"]
    is_unique = (F.min("doc_id") == F.max("doc_id")) & (
        F.min("start") == F.max("start")
    )
    distinct_windows = windows.groupBy("words").agg(
        *(F.min(name).alias(name) for name in join_keys), is_unique.alias("alone")
    )
    return windows.select(*_SPAN_COLUMNS).join(
        distinct_windows.where("alone"), join_keys, "left_anti"
    )


def duplicate_factors(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return word spans (``doc_id``, 0-based ``start``, ``length``) that together cover exactly the repeated windows.

    Only hashes are shuffled, plus the words of one copy of each distinct block whose anchor has other blocks too.
    An anchor with too many distinct blocks for one task falls back to single-window blocks, which are compared
    exactly and yield at most one factor each. Hot anchors are joined separately with a salted join, so very
    frequent passages or n-grams do not cause skew.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs.sparkSession
    docs = select_docs_with_id(docs)
    parser = _BlockParser(window, anchor_words=window // 3 + 1)
    doc_blocks = docs.select(
        "doc_id",
        make_text_udf(spark, parser.blocks, _BLOCKS_SCHEMA)("text").alias("found"),
    )
    doc_blocks = stage(doc_blocks.select("doc_id", "found.*"), "blocks")
    block_index, intra_doc_repeats = (
        doc_blocks.select("doc_id", F.inline(name)) for name in ("blocks", "echoes")
    )
    hot_anchors = find_hot_keys(
        block_index, ["anchor"], MAX_BLOCKS_PER_ANCHOR.of(spark)
    )
    shared_blocks = stage(
        _filter_shared_anchor_blocks(block_index, hot_anchors).drop("count"),
        "shared-blocks",
    )
    distinct_blocks = stage(_deduplicate_blocks(shared_blocks), "distinct-blocks")

    candidates = _filter_shared_anchor_blocks(distinct_blocks, hot_anchors).select(
        *_SPAN_COLUMNS, "anchor", "count"
    )
    block_words = make_text_udf(spark, _extract_block_words, "array<binary>")(
        "text", "notes"
    ).alias("words")
    source_docs = docs.join(
        build_notes_lookup(candidates, "wanted-blocks"), "doc_id"
    ).dropDuplicates(["doc_id"])
    with_words = source_docs.select("doc_id", "notes", block_words)
    with_words = with_words.select(
        "doc_id", F.inline(F.arrays_zip("notes", "words"))
    ).select("doc_id", "notes.*", "words")
    with_words = stage(with_words, "quoted-blocks")
    is_oversized = F.col("count") > MAX_BLOCKS_PER_ANCHOR.of(spark)

    parsed_factors = map_groups(
        with_words.where(~is_oversized),
        "anchor",
        parser.factors,
        "doc_id long, start int, length int",
    )
    return union_all(
        intra_doc_repeats,
        parsed_factors,
        _find_whole_block_factors(shared_blocks, distinct_blocks),
        _find_window_factors(with_words.where(is_oversized), window),
    )


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every run of ``window`` words that also occurs at another position, in any document including its own.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first, and
    duplicates are detected on the full input texts. ``text`` becomes the remaining words, joined by single spaces;
    ``n_words``, ``n_removed`` and the removed ``spans`` (word offsets, ``start`` inclusive, ``end`` exclusive) are
    added. Null and blank texts become empty strings. Duplicate rows count as one document, not as copies of each
    other, and are cleaned identically; no words are removed from rows with a null id. Empty input gives empty output,
    and existing columns with the same name as an output column are overwritten.
    """
    remove_spans_udf = make_text_udf(
        docs.sparkSession, _remove_spans, _SPAN_REMOVAL_SCHEMA
    )
    return with_lookup(
        docs,
        collect_notes_by_doc(duplicate_factors(docs, window), "duplicate-factors"),
        lambda factors: unpack_struct(
            remove_spans_udf("text", factors), "text", "n_words", "n_removed", "spans"
        ),
    )
