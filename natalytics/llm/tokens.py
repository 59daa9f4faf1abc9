"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from natalytics.llm.tasks import to_list_array, to_struct_array, make_text_udf
from natalytics.llm.text import counts_to_offsets, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern used by byte-level BPE tokenizers.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level vocabularies map these bytes to themselves and the rest to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_LONG_RUN_CHARS = 2048
# _BYTE_LEVEL_PATTERN always splits at the start of a whitespace run, regardless of context.
_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]")
_CHUNK_CHARACTERS = 1 << 16


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = [
        pre_tokenizer.get("add_prefix_space"),
        config["normalizer"],
        *map(model.get, _BPE_OPTIONS),
    ]
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
    )
    tokens = model["vocab"].items()
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in tokens
        if rank < 256 + len(merge_ids)
    }


def _has_long_run(text: str) -> bool:
    """Check for a long window of text that is all whitespace or contains no space or newline."""
    windows = (
        text[end - _LONG_RUN_CHARS : end]
        for end in range(_LONG_RUN_CHARS, len(text), _LONG_RUN_CHARS)
    )
    return any(
        window.isspace() or (" " not in window and "\n" not in window)
        for window in windows
    )


def _iter_chunks(text: str, size: int) -> Iterator[str]:
    """Yield chunks of the text, splitting at the first whitespace boundary after every ``size`` characters."""
    start = 0
    while match := _SPLIT_PATTERN.search(text, start + size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def _crosses_split_boundary(added_token: dict) -> bool:
    return (
        added_token["rstrip"]
        or added_token["single_word"]
        or bool(_SPLIT_PATTERN.search(added_token["content"]))
    )


class Encoder:
    """Encodes text to the same ids as the ``tokenizers`` library, without adding special tokens.

    For a plain byte-level BPE, ``tiktoken`` applies the same merges several times faster, so it is used unless
    the text contains an added token or a character run long enough to exceed its regex engine's limits. Long
    texts are then encoded in chunks of about ``chunk_characters``, which bounds memory without changing the ids.
    """

    def __init__(
        self, definition: str, chunk_characters: int = _CHUNK_CHARACTERS
    ) -> None:
        self._definition = definition
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = _extract_merge_ranks(config)
        self._chunk_characters = chunk_characters
        self._divisible = bool(self._ranks) and not any(
            map(_crosses_split_boundary, config["added_tokens"])
        )

    # Both tokenizers are built lazily inside the tasks; the general fallback is often never needed.
    @cached_property
    def _fast(self) -> Encoding:
        return Encoding(
            "",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for ``text``."""
        if self._divisible and len(text) > self._chunk_characters:
            return np.concatenate(
                [
                    self._encode_whole(chunk)
                    for chunk in _iter_chunks(text, self._chunk_characters)
                ]
            )
        return self._encode_whole(text)

    def _encode_whole(self, text: str) -> np.ndarray:
        if (
            self._ranks
            and not any(token in text for token in self._added)
            and not _has_long_run(text)
        ):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


@dataclass(frozen=True)
class _TokenChunker:
    encoder: Encoder
    capacity: int
    end_id: int

    def pieces(self, batch: pa.Array) -> pa.ListArray:
        encoded = list(map(self.encoder.encode, batch.fill_null("").to_pylist()))
        token_counts = np.array([len(ids) + 1 for ids in encoded])
        eos = np.array([self.end_id], np.uint32)
        ids = np.concatenate(
            [part for ids in encoded for part in (ids, eos)], dtype="<u4"
        )
        chunk_counts = -(-token_counts // self.capacity)
        chunk_idx = concat_ranges(0, chunk_counts)
        ends = (
            token_counts.repeat(chunk_counts)
            - (chunk_counts.repeat(chunk_counts) - 1 - chunk_idx) * self.capacity
        )
        lengths = np.minimum(ends, self.capacity)
        buffers = [
            None,
            pa.py_buffer((ids.itemsize * counts_to_offsets(lengths)).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(chunk_idx), buffers)
        chunks = to_struct_array(
            piece=chunk_idx.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids=packed_ids,
        )
        return to_list_array(chunks, chunk_counts)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str | Path | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the ids into chunks of at most ``capacity``.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file and defaults to `DEFAULT_TOKENIZER` in
    ``$TOKENIZER_DIR``; it is read only on the driver. Only a document's first chunk may be shorter than
    ``capacity``. Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset), ``length`` and ``ids``
    (packed little-endian uint32). A null or empty text yields only ``end_id``. Rows are processed independently,
    including duplicates and null ids. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    chunker = _TokenChunker(Encoder(path.read_text(encoding="utf-8")), capacity, end_id)
    schema = "array<struct<piece: int, start: long, length: long, ids: binary>>"
    return docs.select(
        "doc_id",
        F.inline(make_text_udf(docs.sparkSession, chunker.pieces, schema)("text")),
    )
