"""Vectorized word splitting, line splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays derived from a slice fit in the CPU cache.
SLICE_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
# Every byte of a non-ASCII character is treated as a letter.
LETTER_BYTES = ascii_letters.encode() + bytes(range(128, 256))

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Mask n keeps the first n bytes of a little-endian uint64.
PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices of at most ``slice_bytes`` bytes, not counting each slice's last text."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a `TextBuffer`, with the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """A batch of texts as one UTF-8 buffer. Text i follows the newline at ``bounds[i]``; eight newlines pad the end."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow array, treating nulls as empty strings."""
        parts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        return cls(
            b"\n".join([b"", *parts, b"\n" * 7]),
            counts_to_offsets([len(part) + 1 for part in parts]),
        )

    @property
    def data(self) -> np.ndarray:
        """The buffer as a uint8 array."""
        return np.frombuffer(self.raw, np.uint8)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.raw.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must be false at newlines."""
        edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.bounds)))

    def words(self) -> Spans:
        """Return word spans, splitting on ASCII whitespace."""
        return self.runs(~self.among(WHITE_SPACE))

    def lines(self) -> Spans:
        """Return line spans, splitting on newlines. An empty text has one empty line."""
        newlines = np.flatnonzero(self.data[: self.bounds[-1] + 1] == ord("\n"))
        return Spans(
            newlines[:-1] + 1,
            newlines[1:],
            np.diff(np.searchsorted(newlines, self.bounds)),
        )

    def heads(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the first eight bytes of each range as a zero-padded uint64."""
        windows = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        return windows[starts] & PREFIX_MASKS[np.minimum(ends - starts, 8)]

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of the full contents of each span."""
        lengths = spans.ends - spans.starts
        sums = mix64(self.heads(spans.starts, spans.ends)) + lengths.astype(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, chunk_counts)
        chunk_idx = concat_ranges(1, chunk_counts)
        tail_chunks = (
            self.heads(spans.starts[span_idx] + 8 * chunk_idx, spans.ends[span_idx])
            + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64
        )
        sums[long_spans] += np.add.reduceat(
            mix64(tail_chunks), counts_to_offsets(chunk_counts)[:-1]
        )
        return mix64(sums)


class NgramHasher:
    """Computes the polynomial hash of any word n-gram in constant time."""

    def __init__(self, words: np.ndarray) -> None:
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        self._shifts = np.cumprod(np.full(len(words), inverse))
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64)), out=self._sums[1:]
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the n-grams with the given start indices and lengths, both in words."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )


def compute_shingle_sets(
    batch: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes and the number of hashes per text.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words has one shingle, or none if it is blank.
    """
    texts = TextBuffer.of(batch)
    texts = TextBuffer(texts.raw.lower(), texts.bounds)
    words = texts.words()
    shingle_sizes = np.minimum(words.counts, shingle_size)
    counts = np.where(words.counts > 0, words.counts - shingle_sizes + 1, 0)
    starts = concat_ranges(counts_to_offsets(words.counts)[:-1], counts)
    shingles = NgramHasher(texts.hashes(words)).of(
        starts, np.repeat(shingle_sizes, counts)
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = shingles != np.roll(shingles, 1)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], np.diff(counts_to_offsets(distinct_mask)[offsets])
