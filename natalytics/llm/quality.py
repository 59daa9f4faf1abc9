"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from natalytics.llm.crf import (
    ForwardBackwardResult,
    TrainingBatch,
    mark_chain_starts,
    fit_crf,
)
from natalytics.llm.frames import MAX_EXAMPLE_BYTES, sample_labelled_texts
from natalytics.llm.tasks import to_list_array, to_struct_array, make_text_udf
from natalytics.llm.text import (
    GOLDEN_RATIO_64,
    TextBuffer,
    segment_ids,
    iter_batch_slices,
)

_PROSE_PUNCTUATION = b".,;:?'\"()-"
_SYMBOLS = bytes(
    char for char in punctuation.encode() if char not in _PROSE_PUNCTUATION
)
_BYTE_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    _PROSE_PUNCTUATION,
    _SYMBOLS,
)
_SENTENCE_ENDS = list(b".?!\"'")
# Every Nth training document is appended to the previous document's CRF chain.
_SPLICE_INTERVAL = 4


def _mark_duplicates(values: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.unique(values, return_index=True)[1]] = False
    return is_duplicate


def _extract_line_features(
    batch: pa.Array,
) -> tuple[Iterator[np.ndarray], np.ndarray, np.ndarray]:
    """Return a lazy iterator of per-line features, each line's non-whitespace byte count, and each text's line count."""
    texts = TextBuffer.of(batch)
    lines, words = texts.lines(), texts.words()
    word_counts = np.diff(
        np.searchsorted(words.starts, lines.starts), append=len(words.starts)
    )
    word_line_ids = segment_ids(word_counts)
    word_lengths = words.ends - words.starts

    def sum_by_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_line_ids, values, len(word_counts))

    # Salt the hashes with the text index so that words in different texts do not count as duplicates.
    hashes = texts.hashes(words) + segment_ids(words.counts).astype(np.uint64)
    trigram_hashes = (
        np.roll(hashes, 2) * GOLDEN_RATIO_64 + np.roll(hashes, 1)
    ) * GOLDEN_RATIO_64 + hashes
    is_first_word = mark_chain_starts(words.counts)
    word_masks = (
        word_lengths <= 3,
        word_lengths > 15,
        (hashes == np.roll(hashes, 1)) & ~is_first_word,
        _mark_duplicates(
            np.where(
                is_first_word | np.roll(is_first_word, 1),
                np.arange(len(hashes), dtype=np.uint64),
                trigram_hashes,
            )
        ),
    )
    line_sizes = sum_by_line(word_lengths)
    class_counts = (
        np.add.reduceat(texts.among(byte_class), lines.starts - 1, dtype=np.int32)
        for byte_class in _BYTE_CLASSES
    )
    byte_ratios = (count / np.maximum(line_sizes, 1) for count in class_counts)
    word_ratios = (
        sum_by_line(mask) / np.maximum(word_counts, 1) for mask in word_masks
    )
    ratio_features = (
        feature
        for ratio in chain(byte_ratios, word_ratios)
        for feature in (ratio, np.sqrt(ratio))
    )
    shape_features = [
        np.log1p(word_counts) / 5,
        np.isin(texts.data[lines.ends - 1], _SENTENCE_ENDS),
    ]
    return chain(ratio_features, shape_features), line_sizes, lines.counts


def _get_context_indices(
    is_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the current, previous and next lines, using the current line at chain boundaries."""
    indices = np.arange(len(is_start))
    return indices, indices - ~is_start, indices + ~np.roll(is_start, -1)


@dataclass(frozen=True)
class QualityModel:
    """CRF feature weights for a line and its neighbours, and transition weights between bad (0) and good (1)."""

    weights: np.ndarray
    transitions: np.ndarray

    def _evidence(
        self, features: Iterator[np.ndarray], is_start: np.ndarray
    ) -> np.ndarray:
        """Return each line's emission score, summing one feature at a time because a text may have millions of lines."""
        contexts = _get_context_indices(is_start)
        context_scores = np.zeros((len(contexts), len(is_start)))
        for weights, feature in zip(
            self.weights[1:].reshape(len(contexts), -1).T, features, strict=True
        ):
            context_scores += np.outer(weights, feature)
        return self.weights[0] + sum(
            scores[indices] for scores, indices in zip(context_scores, contexts)
        )

    def assess(self, batch: pa.Array) -> pa.StructArray:
        """Return each text's quality score and the probability that each of its lines is good."""
        features, line_sizes, line_counts = _extract_line_features(batch)
        is_start = mark_chain_starts(line_counts)
        text_ids = segment_ids(line_counts)
        p_good = ForwardBackwardResult.of(
            self._evidence(features, is_start), is_start, self.transitions
        ).marginals()
        score = np.bincount(text_ids, p_good * line_sizes) / np.maximum(
            np.bincount(text_ids, line_sizes), 1
        )
        return to_struct_array(
            score=score,
            line_scores=to_list_array(p_good.astype(np.float32), line_counts),
        )


def _build_training_batch(batch: pa.Array, is_good: np.ndarray) -> TrainingBatch:
    """Build a batch of lines that inherit their text's label. Features are stored once, though three lines use them."""
    feature_iter, _, line_counts = _extract_line_features(batch)
    features = np.stack([feature.astype(np.float32) for feature in feature_iter])
    is_start = mark_chain_starts(line_counts) & (
        segment_ids(line_counts) % _SPLICE_INTERVAL != _SPLICE_INTERVAL - 1
    )

    def compute_emissions(weights: np.ndarray) -> np.ndarray:
        context_scores = weights[1:].reshape(-1, len(features)) @ features
        return weights[0] + sum(
            scores[indices]
            for scores, indices in zip(
                context_scores, _get_context_indices(is_start), strict=True
            )
        )

    def compute_weight_gradient(line_grads: np.ndarray) -> np.ndarray:
        context_grads = np.stack(
            [
                np.bincount(indices, line_grads, len(is_start))
                for indices in _get_context_indices(is_start)
            ]
        )
        return np.append(line_grads.sum(), context_grads @ features.T)

    return TrainingBatch(
        compute_emissions,
        compute_weight_gradient,
        is_good.repeat(line_counts),
        is_start,
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 6000,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    penalty: float = 0.05,
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``; ``label`` 1 for good, 0 for bad). Lines inherit their document's label.

    Some documents are concatenated so that the model also sees good-to-bad transitions within a chain. Training
    uses at most ``sample_size`` labelled documents of up to ``max_bytes`` bytes, and stores 74 bytes per line.
    Null labels and texts are skipped; with no training examples, every line is good with probability 0.5.
    """
    texts, text_labels = sample_labelled_texts(docs, labels, sample_size, max_bytes)
    return QualityModel(
        *fit_crf(
            [
                _build_training_batch(texts[chunk], text_labels[chunk] == 1)
                for chunk in iter_batch_slices(texts)
            ],
            penalty,
        )
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add each document's quality ``score``, ``predicted`` (1 if at least ``threshold``) and ``line_scores``.

    The score is the mean of the lines' probabilities of being good, weighted by their non-whitespace length. It
    depends only on the full, untruncated text, so duplicate rows get the same score and null ids are allowed.
    A null, empty or blank text scores 0. Empty input gives empty output, existing columns with an output name
    are overwritten, and no shuffle is needed.
    """
    result = make_text_udf(
        docs.sparkSession, model.assess, "score double, line_scores array<float>"
    )("text")
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "line_scores": result["line_scores"],
        }
    )
