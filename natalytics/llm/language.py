"""Language identification by a softmax over averaged embeddings of hashed subwords."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.llm.frames import MAX_EXAMPLE_BYTES, sample_labelled_texts
from natalytics.llm.tasks import to_struct_array, make_text_udf
from natalytics.llm.text import (
    LETTER_BYTES,
    TextBuffer,
    counts_to_offsets,
    concat_ranges,
    iter_batch_slices,
)

UNDETERMINED = "und"

_BUCKET_BITS = 16
_SUBWORDS_PER_LETTER = 3
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte in LETTER_BYTES else ord(" ") for byte in range(256)
)
_LETTER_BATCH_SIZE = 1 << 16

_BATCH_TEXTS = 32
_BATCH_LETTERS = 32
_LEARNING_RATE = 0.5
# Every nth example is held out for calibration, and scored both in full and as excerpts of these lengths.
_CALIBRATE_EVERY = 5
_EXCERPT_LETTERS = (3, 10, 30, 100)
_SHARPNESSES = np.geomspace(0.25, 16, 13)
_HALF_TRUSTS = (1, 4, 16, 64, 256)


def _extract_byte_windows(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the four-byte window starting one byte before each letter byte, and the window count per text.

    Letters are lowercased, all other bytes become spaces, and windows never extend into the next word.
    """
    texts = TextBuffer.of(pc.utf8_lower(batch))
    normalized = texts.raw.translate(_LETTERS_ONLY_TABLE)
    starts = np.flatnonzero(np.frombuffer(normalized, np.uint8)[1:] != ord(" "))
    windows = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=(1,)).copy()[
        starts
    ]
    is_word_end = windows >> 16 & 0xFF == ord(" ")
    return np.where(is_word_end, windows & 0xFFFFFF, windows), np.diff(
        np.searchsorted(starts, texts.bounds)
    )


def _hash_subwords(windows: np.ndarray) -> np.ndarray:
    """Hash the first two, three and four bytes of each window to buckets, stacked along a new first axis."""
    return (
        np.stack([windows & 0xFFFF, windows & 0xFFFFFF, ~windows]) * _HASH_MULTIPLIER
        >> 32 - _BUCKET_BITS
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """A calibrated linear classifier that predicts one of ``labels`` from averaged subword embeddings.

    The logits of a text of n letters are scaled by ``sharpness * n / (n + half_trust)``, since an average over
    few subwords is less reliable. Predictions with a probability below ``least_confidence`` are rejected.
    """

    labels: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 1.0
    least_confidence: float = 0.5

    @cached_property
    def _bucket_logits(self) -> np.ndarray:
        # The output layer is linear, so it can be applied before averaging, once per bucket.
        return self.embeddings @ self.output

    def _logits(self, windows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(counts), len(self.labels)))
        offsets = counts_to_offsets(counts)
        for start in range(0, len(windows), _LETTER_BATCH_SIZE):
            buckets = _hash_subwords(windows[start : start + _LETTER_BATCH_SIZE])
            batch_offsets = np.clip(offsets - start, 0, buckets.shape[1])
            text_idx = np.flatnonzero(np.diff(batch_offsets))
            letter_logits = self._bucket_logits.take(buckets, axis=0).sum(axis=0)
            sums[text_idx] += np.add.reduceat(
                letter_logits.T.astype(float, order="C"),
                batch_offsets[text_idx],
                axis=1,
            ).T
        return sums / np.maximum(_SUBWORDS_PER_LETTER * counts, 1)[:, None]

    def _calibrated(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * counts / (counts + self.half_trust))[:, None]
        )

    def posteriors(self, batch: pa.Array) -> np.ndarray:
        """Return one row of label probabilities per text. Texts without letters get a uniform distribution."""
        windows, counts = _extract_byte_windows(batch)
        return self._calibrated(self._logits(windows, counts), counts)

    def predict(self, batch: pa.Array) -> pa.StructArray:
        """Return each text's most likely label and its probability. Ties resolve to the first label."""
        posteriors = self.posteriors(batch)
        return to_struct_array(
            label=pa.array(self.labels).take(posteriors.argmax(axis=1)),
            score=posteriors.max(axis=1),
        )

    def calibrated_on(
        self,
        windows: np.ndarray,
        counts: np.ndarray,
        classes: np.ndarray,
        precision: float,
    ) -> SubwordClassifier:
        """Return a copy with logit scaling fitted to held-out examples and a confidence threshold for ``precision``."""
        logits = self._logits(windows, counts)
        example_idx = np.arange(len(classes))
        param_grid = product(_SHARPNESSES.tolist(), _HALF_TRUSTS)
        best_model = max(
            (
                replace(self, sharpness=sharpness, half_trust=half_trust)
                for sharpness, half_trust in param_grid
            ),
            key=lambda model: np.log(
                model._calibrated(logits, counts)[example_idx, classes] + 1e-6
            ).sum(),
        )
        posteriors = best_model._calibrated(logits, counts)
        order = np.argsort(-posteriors.max(axis=1))
        meets_precision = np.cumsum(
            posteriors.argmax(axis=1)[order] == classes[order]
        ) >= precision * (example_idx + 1)
        threshold = float(
            posteriors.max(axis=1)[order][meets_precision].min(initial=1.0)
        )
        return replace(
            best_model, least_confidence=max(self.least_confidence, threshold)
        )


def _fit_sgd(
    windows: np.ndarray,
    counts: np.ndarray,
    classes: np.ndarray,
    weights: np.ndarray,
    dimension: int,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and output layer by stochastic gradient descent on the cross-entropy loss.

    Each step samples texts in proportion to ``weights`` and averages over letters sampled uniformly from each.
    """
    rng = np.random.default_rng(0)
    offsets = counts_to_offsets(counts)
    # Subwords unseen in training stay at zero, so an unknown script gives a near-uniform distribution.
    embeddings = np.zeros((1 << _BUCKET_BITS, dimension), np.float32)
    output = rng.normal(size=(dimension, classes.max() + 1)).astype(np.float32)
    for step, batch_idx in enumerate(
        rng.choice(len(counts), (steps, _BATCH_TEXTS), p=weights / weights.sum())
    ):
        letter_idx = offsets[batch_idx, None] + rng.integers(
            counts[batch_idx, None], size=(_BATCH_TEXTS, _BATCH_LETTERS)
        )
        buckets = np.hstack(_hash_subwords(windows[letter_idx])).astype(np.int64)
        hidden = embeddings[buckets].mean(axis=1)
        errors = _softmax(hidden @ output)
        errors[np.arange(_BATCH_TEXTS), classes[batch_idx]] -= 1
        errors *= _LEARNING_RATE * (1 - step / steps)
        flat_idx = (buckets[:, :, None] * dimension + np.arange(dimension)).ravel()
        updates = np.repeat(
            errors @ output.T / buckets.shape[1], buckets.shape[1], axis=0
        )
        np.subtract.at(embeddings.ravel(), flat_idx, updates.ravel())
        output -= hidden.T @ errors / _BATCH_TEXTS
    return embeddings, output


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4000,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    dimension: int = 16,
    steps: int = 1000,
    precision: float = 0.98,
) -> SubwordClassifier:
    """Train a classifier to predict the ``label`` column of ``labels``, such as a language, topic or source.

    Training uses at most ``sample_size`` labelled documents of up to ``max_bytes`` bytes, and weights all labels
    equally. A fifth of each label's documents is held out to calibrate the probabilities and to choose the
    confidence threshold that achieves the target ``precision``. Null labels and texts without letters are
    skipped; if no examples remain, the model's only label is 'und'.
    """
    labels = labels.select("doc_id", F.col("label").cast("string"))
    texts, label_names = sample_labelled_texts(
        docs, labels, sample_size, max_bytes, evenly=True
    )
    windows, counts = map(
        np.concatenate,
        zip(
            *(
                _extract_byte_windows(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts)
            )
        ),
    )
    label_names, classes, class_sizes = np.unique(
        label_names[counts > 0], return_inverse=True, return_counts=True
    )
    if not len(label_names):
        return SubwordClassifier(
            (UNDETERMINED,), np.zeros((1 << _BUCKET_BITS, 1)), np.zeros((1, 1))
        )

    counts = counts[counts > 0]
    is_holdout = np.zeros(len(classes), bool)
    is_holdout[np.argsort(classes, kind="stable")] = (
        concat_ranges(1, class_sizes) % _CALIBRATE_EVERY == 0
    )
    layers = _fit_sgd(
        windows, counts, classes, ~is_holdout / class_sizes[classes], dimension, steps
    )
    model = SubwordClassifier(tuple(label_names), *layers)
    if not is_holdout.any():
        return model
    lengths = np.minimum(counts[is_holdout, None], [*_EXCERPT_LETTERS, counts.max()])
    starts = (
        counts_to_offsets(counts)[:-1][is_holdout, None]
        + (counts[is_holdout, None] - lengths) // 2
    )
    excerpts = windows[concat_ranges(starts.ravel(), lengths.ravel())]
    return model.calibrated_on(
        excerpts,
        lengths.ravel(),
        np.repeat(classes[is_holdout], lengths.shape[1]),
        precision,
    )


def identify_language(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add each document's most likely language ``lang_pred``, its probability ``score``, and a ``rejected`` flag.

    ``rejected`` is true when the probability is below the model's confidence threshold. Null texts and texts without
    letters are labelled 'und', score 0 and are rejected. Ties are broken alphabetically. The result depends only on
    the full, untruncated text, so duplicate rows get the same result and null ids are allowed. Empty input gives
    empty output, existing columns with the output names are overwritten, and no shuffle is needed.
    """
    prediction = make_text_udf(
        docs.sparkSession, model.predict, "label string, score double"
    )("text")
    has_letter = F.col("text").rlike(r"\p{L}")
    score = F.when(has_letter, prediction["score"]).otherwise(0.0)
    language = F.when(has_letter, prediction["label"]).otherwise(UNDETERMINED)
    return docs.withColumns(
        {
            "lang_pred": language,
            "score": score,
            "rejected": score < model.least_confidence,
        }
    )
