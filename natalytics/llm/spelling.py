"""Map rare spelling variants to a frequent word at edit distance 1.

Two distinct words are *near* if their common prefix and suffix lengths sum to at least the longer word's length minus
one. A *block* holds the words of a given length, and those one shorter, that agree outside a window of positions. It
emits the pairs whose first mismatch lies inside the window, so bisecting an oversized block's window neither loses nor
duplicates pairs. Within a block, tiles of words are compared densely, as padded matrices of code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.llm.splitting import split_oversized_blocks
from natalytics.llm.tasks import map_groups
from natalytics.llm.text import counts_to_offsets, segment_ids, concat_ranges
from natalytics.operators.hierarchy import find_roots
from natalytics.operators.rows import union_all
from natalytics.operators.skew import Threshold
from natalytics.operators.staging import stage

# Maximum number of words per block, unless its window is too narrow to bisect.
MAX_BLOCK_WORDS = Threshold("spark.natalytics.maxBlockWords", 256)

# Regex character class for Latin-1 letters.
LATIN_LETTERS = "[A-Za-zÀ-ÿ]"

# Maximum number of words per tile side, and the number of code points compared per step.
_TILE_WORDS, _CELLS_AT_ONCE = 32, 1 << 22
# Neither is a valid code point. Each side of a comparison uses its own sentinel so that padding never matches.
_PADDING_SENTINELS = (0xFFFFFFFE, 0xFFFFFFFF)
_MATCHES_SCHEMA = "word string, n_near long, near_word string, near_n long"


class _CodePoints:
    """A flat buffer of the code points of a batch of words, from which padded matrices can be gathered."""

    def __init__(self, words: pa.Array) -> None:
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._bounds = counts_to_offsets(self.lengths)
        self._points = np.frombuffer(
            ("".join(words.to_pylist()) + " ").encode("utf-32-le"), "<u4"
        )

    def matrix(
        self, words: np.ndarray, width: int, padding: int, reverse: bool
    ) -> np.ndarray:
        """Gather the padded code points of the words at these indices along a new last axis, optionally reversed."""
        offsets = np.arange(width)
        indices = (
            self._bounds[words + 1, None] - 1 - offsets
            if reverse
            else self._bounds[words, None] + offsets
        )
        return np.where(
            offsets < self.lengths[words, None],
            self._points.take(indices, mode="clip"),
            padding,
        )

    def common(
        self, rows: np.ndarray, columns: np.ndarray, max_length: int, reverse: bool
    ) -> np.ndarray:
        """Return each tile's pairwise common prefix lengths of ``rows`` and ``columns`` (suffix if ``reverse``)."""
        left, right = (
            self.matrix(indices, max_length + 1, pad, reverse)
            for indices, pad in zip((rows, columns), _PADDING_SENTINELS)
        )
        return (left[:, :, None] != right[:, None]).argmax(axis=-1)


def _build_upper_triangle_tiles(
    starts: np.ndarray, sizes: np.ndarray, tile_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first row, first column and block end of every tile on or above the diagonal of these blocks."""
    tiles_per_side = -(-sizes // tile_size)
    block = segment_ids(tiles_per_side * tiles_per_side)
    row, column = np.divmod(
        concat_ranges(0, tiles_per_side * tiles_per_side), tiles_per_side[block]
    )
    block, row, column = block[row <= column], row[row <= column], column[row <= column]
    return (
        starts[block] + tile_size * row,
        starts[block] + tile_size * column,
        (starts + sizes)[block],
    )


def _iter_near_pairs(
    members: pa.RecordBatch, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the near pairs in the blocks beginning at ``starts``, each pair exactly once."""
    words = _CodePoints(members["word"])
    sizes = np.diff(starts, append=len(members))
    max_lengths, window_starts, window_ends = (
        members[name].to_numpy() for name in ("longer", "opens", "closes")
    )
    # Batch together blocks with the same word length and a similar size. Very long words get smaller tiles.
    tile_sizes = np.minimum(
        2 ** np.ceil(np.log2(sizes)), np.sqrt(_CELLS_AT_ONCE / max_lengths[starts])
    ).clip(1, _TILE_WORDS)
    shapes = np.column_stack([max_lengths[starts], tile_sizes]).astype(int)
    for length, tile_size in np.unique(shapes[sizes > 1], axis=0).tolist():
        same_shape = (sizes > 1) & (shapes == (length, tile_size)).all(axis=1)
        tiles, step = _build_upper_triangle_tiles(
            starts[same_shape], sizes[same_shape], tile_size
        ), max(_CELLS_AT_ONCE // (tile_size * tile_size * length), 1)
        for offset in range(0, len(tiles[0]), step):
            first_row, first_column, end = (
                indices[offset : offset + step, None] for indices in tiles
            )
            rows, columns = first_row + np.arange(tile_size), first_column + np.arange(
                tile_size
            )
            is_candidate = (rows[:, :, None] < columns[:, None]) & (columns < end)[
                :, None
            ]
            rows, columns = np.minimum(rows, end - 1), np.minimum(columns, end - 1)
            prefix, suffix = (
                words.common(rows, columns, length, reverse)
                for reverse in (False, True)
            )
            tile, row, column = np.nonzero(
                is_candidate & (prefix + suffix >= length - 1)
            )
            left = rows[tile, row]
            right = columns[tile, column]
            first_mismatch = prefix[tile, row, column]
            owned_by_block = (
                np.maximum(words.lengths[left], words.lengths[right]) == length
            )
            owned_by_block &= (window_starts[left] <= first_mismatch) & (
                first_mismatch < window_ends[left]
            )
            yield left[owned_by_block], right[owned_by_block]


def _compare_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each word that has near words in its block, return their count and the most frequent one."""
    # Block hashes can collide, so also sort by the window to keep different windows separate.
    key_cols = ("block", "longer", "opens", "closes")
    members = batch.sort_by(
        [
            *((name, "ascending") for name in key_cols),
            ("n", "descending"),
            ("word", "ascending"),
        ]
    )
    keys = np.column_stack([members[name] for name in key_cols])
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    counts = np.zeros(len(members), np.int64)
    best_indices = np.full(len(members), len(members))
    for pair in _iter_near_pairs(members, starts):
        for word, neighbour in (pair, pair[::-1]):
            np.add.at(counts, word, 1)
            np.minimum.at(best_indices, word, neighbour)
    matched_indices = np.flatnonzero(counts)
    best_matches = members.take(best_indices[matched_indices])
    columns = {
        "word": members["word"].take(matched_indices),
        "n_near": counts[matched_indices],
    }
    return pa.record_batch(
        columns | {"near_word": best_matches["word"], "near_n": best_matches["n"]}
    )


def _bisect_blocks(members: DataFrame, middle: Column) -> DataFrame:
    """Split each row's window at ``middle`` and assign the row to the block of each non-empty half."""
    halves = [(F.col("opens"), middle), (middle, F.col("closes"))]
    windows = F.array(
        *(F.struct(start.alias("opens"), end.alias("closes")) for start, end in halves)
    )
    exploded = members.select("word", "n", "longer", F.inline(windows)).where(
        F.col("opens") < F.col("closes")
    )
    affixes = F.left("word", "opens"), F.right(
        "word", F.col("longer") - F.col("closes")
    )
    return exploded.withColumn(
        "block", F.xxhash64("longer", "opens", "closes", *affixes)
    )


def _find_near_word_matches(vocabulary: DataFrame) -> DataFrame:
    """Return per-block matches for each word. A word is in a bounded number of blocks, whose matches are disjoint."""
    lengths = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    full_windows = vocabulary.select("word", "n", lengths).withColumns(
        {"opens": F.lit(0), "closes": F.col("longer")}
    )
    middle = F.shiftright(F.col("opens") + F.col("closes"), 1)
    # A single-position window is never bisected: its block size is bounded by the alphabet size.
    split_point = F.max(F.when(middle > F.col("opens"), middle))
    blocks = split_oversized_blocks(
        _bisect_blocks(full_windows, middle),
        MAX_BLOCK_WORDS.of(vocabulary.sparkSession),
        _bisect_blocks,
        split_point,
    )
    return map_groups(blocks, "block", _compare_blocks, _MATCHES_SCHEMA)


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Texts are not truncated, and null texts yield no words. Duplicate rows and rows with a null id are processed like
    any other. Other columns are ignored.
    """
    word_col = F.explode(
        F.regexp_extract_all("text", F.lit(f"{letters}{{{min_length},}}"), 0)
    ).alias("word")
    return docs.select("doc_id", word_col).withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def find_spelling_variants(
    words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: float = 10
) -> DataFrame:
    """Find spelling variants in the column ``word``, which has one row per occurrence.

    Returns each distinct ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``.
    ``n_near`` counts the words one code point insertion, deletion or substitution away. The most frequent of them is
    the ``form``, with count ``form_n``, if it occurs at least ``ratio`` times as often; otherwise both are null. Ties
    are broken by code point order. ``root`` is the last word in the chain of forms.

    Null words are skipped, words are not truncated, other columns are ignored, and empty input gives empty output.
    Counts are pre-aggregated before the shuffle, and candidate pairs are never shuffled.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError(
            "the ratio must be above 1, so that forms cannot go in circles, and min_length at least 1"
        )
    counts = (
        words.select("word")
        .where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = stage(counts.where(F.col("n") >= min_count), "vocabulary")
    best_match = F.min(
        F.when(F.col("n_near") > 0, F.struct(-F.col("near_n"), "near_word", "near_n"))
    )
    form = F.when(best_match["near_n"] >= ratio * F.max("n"), best_match)
    variants = (
        union_all(vocabulary, _find_near_word_matches(vocabulary))
        .groupBy("word")
        .agg(
            form["near_word"].alias("form"),
            F.max("n").alias("n"),
            F.zeroifnull(F.sum("n_near")).alias("n_near"),
            form["near_n"].alias("form_n"),
        )
    )
    variants = stage(variants, "variants")
    roots = find_roots(variants, "word", "form").select("word", "root")
    return variants.join(roots, "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
