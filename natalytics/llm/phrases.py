"""Extract word n-grams as bytes, for hash functions that are defined on those exact bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from natalytics.llm.text import Spans, TextBuffer, counts_to_offsets, concat_ranges

# Maximum number of n-grams materialized as Python objects at once, regardless of text length.
_NGRAM_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts in one buffer, ASCII-lowercased and each followed by a single space.

    Word i begins at ``starts[i]``, and ``counts`` holds the number of words in each text.
    """

    joined: bytes
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, words: Spans) -> TokenizedBatch:
        """Build a batch from the ``words`` spans, discarding the bytes between them. Spans must not be adjacent."""
        boundaries = np.zeros(len(texts.raw), np.int8)
        boundaries[words.starts], boundaries[words.ends] = 1, -1
        keep_mask = np.cumsum(boundaries, dtype=np.int8).view(bool)
        data = texts.data.copy()
        keep_mask[words.ends], data[words.ends] = True, ord(" ")
        return cls(
            data[keep_mask].tobytes().lower(),
            counts_to_offsets(words.ends - words.starts + 1),
            words.counts,
        )

    def phrases(
        self, ngram_size: int | np.ndarray
    ) -> tuple[Iterator[bytes], np.ndarray]:
        """Return an iterator over each text's word n-grams, in order, and the number of n-grams per text.

        ``ngram_size`` is a scalar or one value per text, and must be at least 1.
        """
        sizes = np.broadcast_to(ngram_size, self.counts.shape)
        counts = np.maximum(self.counts - sizes + 1, 0)
        first_words = concat_ranges(counts_to_offsets(self.counts)[:-1], counts)
        starts = self.starts[first_words]
        ends = self.starts[first_words + np.repeat(sizes, counts)] - 1
        joined = self.joined

        def extract_ngrams(chunk: slice) -> list[bytes]:
            return [
                joined[start:end]
                for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
            ]

        chunks = (
            slice(start, start + _NGRAM_BATCH_SIZE)
            for start in range(0, len(first_words), _NGRAM_BATCH_SIZE)
        )
        return chain.from_iterable(map(extract_ngrams, chunks)), counts
