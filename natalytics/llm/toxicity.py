"""Toxic span detection and document toxicity scoring with a token-level conditional random field (CRF)."""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from string import digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
    PREFIX_MASKS,
    GOLDEN_RATIO_64,
    LETTER_BYTES,
    Spans,
    TextBuffer,
    counts_to_offsets,
    mix64,
    segment_ids,
    iter_batch_slices,
)

# UTF-8 prefixes and byte lengths of emoji and of Latin-1, U+2000-2FFF and CJK punctuation and symbols.
_SYMBOL_BYTES_BY_PREFIX = {b"\xc2": 2, b"\xe2": 3, b"\xe3\x80": 3, b"\xf0\x9f": 4}
# Prefix lengths used as stem features alongside the full token, so weights generalize to inflected forms.
_STEM_BYTES = (4, 5, 6, 7)
# Lower marginals are excluded from the sum; otherwise any sufficiently long text would score as toxic.
_MIN_SPAN_PROBABILITY = 0.05
# Minimum number of toxic occurrences for a bigram to enter the vocabulary.
_MIN_BIGRAM_COUNT = 5
# Number of leading key bits checked against a lookup table before searching the vocabulary.
_PREFILTER_BITS = 18
# Number of MinHash values per text; near-duplicates almost certainly share at least one.
_DEDUP_NUM_HASHES = 4
# Limits on expected false positives in toxic word selection: the default, and the fallback if it selects nothing.
_FEW_FLUKES, _MORE_FLUKES = np.exp(-2), 1.0


class WeakLabelsWarning(UserWarning):
    """The labelled documents do not show clearly which words make them toxic."""


def _tokenize(batch: pa.Array) -> tuple[TextBuffer, Spans]:
    """Split texts into lowercase alphanumeric tokens. Arrow's lowercasing preserves character offsets."""
    texts = TextBuffer.of(pc.utf8_lower(batch))
    in_token = texts.among(LETTER_BYTES + digits.encode()).copy()
    for prefix, width in _SYMBOL_BYTES_BY_PREFIX.items():
        starts = np.flatnonzero(texts.data == prefix[0])
        starts = starts[
            texts.heads(starts, starts + len(prefix))
            == int.from_bytes(prefix, "little")
        ]
        in_token[starts[:, None] + np.arange(width)] = False
    return texts, texts.runs(in_token)


@dataclass(frozen=True)
class _TokenBatch:
    """Token hashes, token prefixes and per-text token counts for a batch of texts."""

    hashes: np.ndarray
    heads: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, spans: Spans) -> _TokenBatch:
        return cls(
            texts.hashes(spans), texts.heads(spans.starts, spans.ends), spans.counts
        )

    @classmethod
    def in_slices(cls, texts: pa.Array) -> list[_TokenBatch]:
        return [
            cls.of(*_tokenize(texts[row_slice]))
            for row_slice in iter_batch_slices(texts)
        ]

    @classmethod
    def joined(cls, batches: list[_TokenBatch]) -> _TokenBatch:
        return cls(
            *map(
                np.concatenate,
                zip(*((batch.hashes, batch.heads, batch.counts) for batch in batches)),
            )
        )

    def of_texts(self, text_mask: np.ndarray) -> _TokenBatch:
        """Return the tokens of the texts selected by ``text_mask``."""
        token_mask = text_mask.repeat(self.counts)
        return _TokenBatch(
            self.hashes[token_mask], self.heads[token_mask], self.counts[text_mask]
        )

    def keys(self) -> Iterator[np.ndarray]:
        """Yield the feature keys for the full tokens, then for each stem length."""
        yield self.hashes
        for length in _STEM_BYTES:
            yield (
                self.heads & PREFIX_MASKS[length] | np.uint64(length << 56)
            ) * GOLDEN_RATIO_64

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature keys of each token's bigrams with the previous and next token."""
        is_first = mark_chain_starts(self.counts)
        prev_hash = np.roll(self.hashes, 1) * ~is_first
        next_hash = np.roll(self.hashes * ~is_first, -1)
        return mix64(prev_hash + self.hashes * GOLDEN_RATIO_64), mix64(
            next_hash - self.hashes * GOLDEN_RATIO_64
        )


@dataclass(frozen=True)
class _Vocabulary:
    """Sorted feature keys, each with its own model weight."""

    keys: np.ndarray

    @cached_property
    def _screen(self) -> np.ndarray:
        return (
            np.bincount(
                (self.keys >> 64 - _PREFILTER_BITS).view(np.int64),
                minlength=1 << _PREFILTER_BITS,
            )
            > 0
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` and return the input indices and vocabulary indices of the matches."""
        candidate_idx = np.flatnonzero(
            self._screen[(keys >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        vocab_idx = np.searchsorted(self.keys, keys[candidate_idx]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[vocab_idx] == keys[candidate_idx]
        return candidate_idx[is_match], vocab_idx[is_match]

    def features(self, tokens: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of token and feature indices, one entry per in-vocabulary feature of a token."""
        return tuple(
            map(
                np.concatenate,
                zip(*map(self.find, chain(tokens.keys(), tokens.pairs()))),
            )
        )


def _emission_scores(
    weights: np.ndarray, token: np.ndarray, feature: np.ndarray, count: int
) -> np.ndarray:
    """Compute the toxic-state emission score for each of ``count`` tokens. The last weight is the bias."""
    return np.bincount(token, weights[feature], count) + weights[-1]


def _byte_to_char_offsets(
    texts: TextBuffer, text_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert buffer byte offsets to code point offsets within the texts at ``text_idx``."""
    continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    starts = texts.bounds[text_idx] + 1
    return (
        offsets
        - starts
        - (
            np.searchsorted(continuations, offsets)
            - np.searchsorted(continuations, starts)
        )
    )


@dataclass(frozen=True)
class _CrfTagger:
    """CRF tagger with weights for words, stems, bigrams and transitions between clean (0) and toxic (1)."""

    vocabulary: _Vocabulary
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, tokens: _TokenBatch) -> np.ndarray:
        """Return the marginal probability that each token is toxic."""
        is_first = mark_chain_starts(tokens.counts)
        scores = _emission_scores(
            self.weights, *self.vocabulary.features(tokens), len(is_first)
        )
        return ForwardBackwardResult.of(scores, is_first, self.transitions).marginals()


def _aggregate_marginals(marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, the maximum marginal and log1p of the expected toxic token count."""
    text_idx = segment_ids(counts)
    max_marginals = np.zeros(len(counts))
    np.maximum.at(max_marginals, text_idx, marginals)
    expected_counts = np.bincount(
        text_idx, marginals * (marginals >= _MIN_SPAN_PROBABILITY), len(counts)
    )
    return np.column_stack(
        [np.ones(len(counts)), max_marginals, np.log1p(expected_counts)]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger and the logistic regression weights that map its aggregated marginals to a document score."""

    tagger: _CrfTagger
    weights: np.ndarray

    def tag(self, batch: pa.Array) -> pa.StructArray:
        """Return the toxicity score and toxic spans of each text."""
        texts, token_spans = _tokenize(batch)
        marginals = self.tagger.marginals(_TokenBatch.of(texts, token_spans))
        text_idx = segment_ids(token_spans.counts)
        score = (token_spans.counts > 0) * np.exp(
            -np.logaddexp(
                0, -_aggregate_marginals(marginals, token_spans.counts) @ self.weights
            )
        )

        is_toxic = marginals > 0.5
        continues_span = (
            is_toxic & np.roll(is_toxic, 1) & ~mark_chain_starts(token_spans.counts)
        )
        is_start = is_toxic & ~continues_span
        is_end = is_toxic & ~np.roll(continues_span, -1)
        start, end = _byte_to_char_offsets(
            texts,
            text_idx[is_start],
            np.stack([token_spans.starts[is_start], token_spans.ends[is_end]]),
        )
        spans = to_list_array(
            to_struct_array(start=start, end=end),
            np.bincount(text_idx[is_start], minlength=len(batch)),
        )
        return to_struct_array(score=score, spans=spans)


def _deduplicate_texts(tokens: _TokenBatch, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that share no word-trigram MinHash with an earlier text of the same label."""
    keep_mask = np.ones(len(is_toxic), bool)
    text_idx = segment_ids(tokens.counts)
    trigrams = (
        mix64(mix64(tokens.hashes[:-2]) + tokens.hashes[1:-1]) + tokens.hashes[2:]
    )
    in_same_text = text_idx[:-2] == text_idx[2:]
    text_idx = text_idx[2:][in_same_text]
    trigrams = trigrams[in_same_text]
    for _ in range(_DEDUP_NUM_HASHES):
        trigrams = mix64(trigrams)
        minhashes = ~np.arange(len(is_toxic), dtype=np.uint64)
        np.minimum.at(minhashes, text_idx, trigrams)
        keep_mask &= np.isin(
            np.arange(len(is_toxic)),
            np.unique(mix64(minhashes) + is_toxic, return_index=True)[1],
        )
    return keep_mask


def _select_toxic_keys(
    keys: np.ndarray, in_toxic: np.ndarray, precision: float, max_false_positives: float
) -> np.ndarray:
    """Select keys significantly associated with toxic texts. ``keys`` is sorted, with one entry per key and text."""
    unique_keys, starts, doc_freq = np.unique(
        keys, return_index=True, return_counts=True
    )
    toxic_rate = np.add.reduceat(in_toxic, starts, dtype=int) / doc_freq
    base_rate = (in_toxic.sum() + 1) / (len(keys) + 2)
    candidate_idx = np.flatnonzero(toxic_rate >= max(precision, base_rate))
    rate = toxic_rate[candidate_idx].clip(max=1 - 1e-9)
    log_likelihood_ratio = doc_freq[candidate_idx] * (
        rate * np.log(rate / base_rate)
        + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
    )
    # The Chernoff bound keeps expected false positives below the limit among all keys that are at least as frequent.
    num_tests = len(doc_freq) - np.searchsorted(
        np.sort(doc_freq), doc_freq[candidate_idx]
    )
    return unique_keys[
        candidate_idx[log_likelihood_ratio > np.log(num_tests / max_false_positives)]
    ]


def _infer_token_labels(
    tokens: _TokenBatch,
    is_toxic: np.ndarray,
    precision: float,
    max_false_positives: float,
) -> np.ndarray:
    """Label the tokens in toxic texts whose word or stem predicts toxicity by its presence or repetition.

    Texts are deduplicated first; otherwise every rare word in a heavily duplicated toxic text would look predictive.
    A second pass excludes texts that already have a toxic token, to detect words from underrepresented languages.
    """
    text_idx = segment_ids(tokens.counts)
    text_bits = len(is_toxic).bit_length()
    text_mask = _deduplicate_texts(tokens, is_toxic)
    token_labels = np.zeros(len(text_idx), bool)
    for _ in range(2):
        token_mask = text_mask[text_idx]
        for keys in tokens.keys():
            keys = keys >> text_bits << text_bits
            postings, term_freq = np.unique(
                keys[token_mask] | text_idx[token_mask].view(np.uint64),
                return_counts=True,
            )
            posting_text_idx = postings % (1 << text_bits)
            posting_keys, in_toxic = (
                postings - posting_text_idx,
                is_toxic[posting_text_idx],
            )
            toxic_keys = np.union1d(
                *(
                    _select_toxic_keys(
                        posting_keys[term_freq >= n],
                        in_toxic[term_freq >= n],
                        precision,
                        max_false_positives,
                    )
                    for n in (1, 2)
                )
            )
            token_labels[_Vocabulary(toxic_keys).find(keys)[0]] = True
        token_labels &= is_toxic[text_idx]
        text_mask[text_idx[token_labels]] = False
    return token_labels


def _build_examples(
    vocabulary: _Vocabulary, tokens: _TokenBatch, token_labels: np.ndarray
) -> TrainingBatch:
    token_idx, feature_idx = vocabulary.features(tokens)

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(feature_idx, values[token_idx], len(vocabulary.keys)),
            values.sum(),
        )

    score_fn = partial(
        _emission_scores, token=token_idx, feature=feature_idx, count=len(token_labels)
    )
    return TrainingBatch(
        score_fn, sum_by_feature, token_labels, mark_chain_starts(tokens.counts)
    )


def _fit_tagger(
    batches: list[_TokenBatch],
    token_labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> _CrfTagger:
    """Fit the CRF on the texts in ``train_mask``, using the words, stems and frequent bigrams of toxic tokens."""
    batch_labels = np.split(
        token_labels, np.cumsum([len(batch.hashes) for batch in batches])[:-1]
    )
    batch_masks = np.split(
        train_mask, np.cumsum([len(batch.counts) for batch in batches])[:-1]
    )
    words = np.concatenate(
        [
            keys[labels]
            for batch, labels in zip(batches, batch_labels)
            for keys in batch.keys()
        ]
    )
    bigrams = np.concatenate(
        [
            keys[labels]
            for batch, labels in zip(batches, batch_labels)
            for keys in batch.pairs()
        ]
    )
    bigrams, bigram_counts = np.unique(bigrams, return_counts=True)
    vocabulary = _Vocabulary(
        np.union1d(words, bigrams[bigram_counts >= _MIN_BIGRAM_COUNT])
    )
    examples = [
        _build_examples(
            vocabulary,
            batch.of_texts(text_mask),
            labels[text_mask.repeat(batch.counts)],
        )
        for batch, labels, text_mask in zip(batches, batch_labels, batch_masks)
    ]
    return _CrfTagger(vocabulary, *fit_crf(examples, penalty, enclosed=True))


def _fit_toxicity_model(
    batches: list[_TokenBatch],
    token_labels: np.ndarray,
    is_toxic: np.ndarray,
    penalty: float,
) -> ToxicityModel:
    """Fit the tagger on ``token_labels``, then fit the document classifier as a CRF with chains of length one."""
    text_idx = segment_ids(np.concatenate([batch.counts for batch in batches]))
    has_toxic_token = np.bincount(text_idx[token_labels], minlength=len(is_toxic)) > 0
    tagger = _fit_tagger(batches, token_labels, has_toxic_token | ~is_toxic, penalty)
    if not has_toxic_token.any():
        return ToxicityModel(tagger, np.array([-np.inf, 0, 0]))
    features = np.concatenate(
        [
            _aggregate_marginals(tagger.marginals(batch), batch.counts)
            for batch in batches
        ]
    )
    weights, _ = fit_crf(
        [TrainingBatch(features.dot, features.T.dot, is_toxic, np.ones_like(is_toxic))],
        penalty,
    )
    return ToxicityModel(tagger, weights)


def train_from_spans(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4000,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train on span annotations: ``label`` lists a document's toxic spans in the format `score_toxicity` returns.

    Training uses every token of at most ``sample_size`` labelled documents of up to ``max_bytes`` bytes. Null labels
    and texts are skipped. If there are no toxic tokens, the model predicts that nothing is toxic.
    """
    texts, annotations = sample_labelled_texts(docs, labels, sample_size, max_bytes)
    token_labels = [np.zeros(0, bool)]
    for i, spans in enumerate(annotations):
        buffer, token_spans = _tokenize(texts[i : i + 1])
        starts = _byte_to_char_offsets(buffer, np.zeros(1, int), token_spans.starts)
        token_labels.append(np.zeros(len(starts), bool))
        for span in spans:
            token_labels[-1] |= (span["start"] <= starts) & (starts < span["end"])
    is_toxic = np.array([len(spans) > 0 for spans in annotations], bool)
    return _fit_toxicity_model(
        _TokenBatch.in_slices(texts), np.concatenate(token_labels), is_toxic, penalty
    )


def train_from_documents(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4000,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    penalty: float = 0.1,
    precision: float = 0.8,
) -> ToxicityModel:
    """Train like `train_from_spans`, but with a document-level ``label``: toxic (1) or not (0).

    A token in a toxic document is labelled toxic if the toxic rate of documents containing its word or stem is at
    least ``precision`` and statistically significant. Toxic documents without such a token are skipped.
    If that would skip them all, the significance threshold is relaxed and a `WeakLabelsWarning` is issued.
    """
    texts, doc_labels = sample_labelled_texts(docs, labels, sample_size, max_bytes)
    batches = _TokenBatch.in_slices(texts)
    is_toxic = doc_labels == 1
    token_labels = _infer_token_labels(
        _TokenBatch.joined(batches), is_toxic, precision, _FEW_FLUKES
    )
    if is_toxic.any() and not token_labels.any():
        warnings.warn(
            f"no word stands out in the {is_toxic.sum()} toxic examples",
            WeakLabelsWarning,
            stacklevel=2,
        )
        token_labels = _infer_token_labels(
            _TokenBatch.joined(batches), is_toxic, precision, _MORE_FLUKES
        )
    return _fit_toxicity_model(batches, token_labels, is_toxic, penalty)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add each document's toxicity ``score``, ``predicted`` (1 if ``score >= threshold``) and toxic ``spans``.

    A span is a run of tokens with toxic probability above 0.5, given as code point offsets ``[start, end)``.
    The score is a logistic function of the maximum marginal and the expected number of toxic tokens.
    It depends only on the full, untruncated text, so duplicate rows get the same score and null ids are allowed.
    Null texts and texts without tokens score 0. Empty input gives empty output, existing columns with the same
    names are overwritten, and no shuffle is needed.
    """
    schema = "score double, spans array<struct<start: long, end: long>>"
    result = make_text_udf(docs.sparkSession, model.tag, schema)("text")
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {"score": result["score"], "predicted": predicted, "spans": result["spans"]}
    )
