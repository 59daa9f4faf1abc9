"""Importance resampling towards a target distribution, with exact weights from bit-sliced sums.

Texts are represented as bags of hashed n-grams. A bucket's *gain* is the log ratio of its probability in the target to
its probability in the corpus, and a document's *weight* is the mean gain of its n-grams. Both the document's counts and
the gains are decomposed into *bit planes*, each holding one bit of every bucket. Their inner product is the sum, over
all pairs of planes, of the popcount of their bitwise AND times both place values, so it needs only integer arithmetic.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from string import digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.llm.frames import unpack_struct
from natalytics.llm.phrases import TokenizedBatch
from natalytics.llm.tasks import to_struct_array, sum_arrays, make_text_udf
from natalytics.llm.text import LETTER_BYTES, TextBuffer, segment_ids, iter_batch_slices
from natalytics.operators.ordered import row_position, scan
from natalytics.operators.staging import stage

_WORD_BYTES = LETTER_BYTES + digits.encode()
# Gains, weights and scores are natural logarithms stored as integer millinats.
_MILLINATS_PER_NAT = 1000


@dataclass(frozen=True)
class NgramHasher:
    """Hashes all n-grams of 1 to ``longest`` words into ``buckets`` buckets using CRC-32.

    A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased. The words of an n-gram are joined
    with a space.
    """

    buckets: int = 10_000
    longest: int = 1

    def __post_init__(self) -> None:
        if self.buckets < 1 or self.longest < 1:
            raise ValueError(
                "there must be at least one bucket, and a phrase has at least one word"
            )

    def of(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and bucket of each n-gram in the batch, and the word count of each text."""
        texts = TextBuffer.of(batch)
        tokens = TokenizedBatch.of(texts, texts.runs(texts.among(_WORD_BYTES)))
        text_indices, buckets = [], []
        for n in range(1, self.longest + 1):
            ngrams, counts = tokens.phrases(n)
            text_indices.append(segment_ids(counts))
            buckets.append(
                np.fromiter(map(zlib.crc32, ngrams), np.int64, counts.sum())
                % self.buckets
            )
        return np.concatenate(text_indices), np.concatenate(buckets), tokens.counts

    def totals(self, df: DataFrame) -> np.ndarray:
        """Count the n-grams per bucket across the ``text`` column. Tasks return only the aggregated counts."""

        def accumulate_counts(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for batch_slice in iter_batch_slices(batch["text"]):
                total += np.bincount(
                    self.of(batch["text"][batch_slice])[1], minlength=self.buckets
                )

        return sum_arrays(df.select("text"), accumulate_counts, self.buckets)


def _iter_bit_planes(
    rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each bit of the non-negative ``values``, lowest first, yield the rows that have it set and their bit planes.

    A plane consists of ``width`` 64-bit words and holds, for each bucket, that bit of the row's value in the bucket.
    """
    for bit_position in range(int(values.max(initial=0)).bit_length()):
        set_indices = np.flatnonzero((values >> bit_position) & 1)
        active_rows, plane_index = np.unique(rows[set_indices], return_inverse=True)
        word_index, bit_offset = np.divmod(buckets[set_indices], 64)
        planes = np.zeros((len(active_rows), width), np.uint64)
        np.bitwise_or.at(
            planes.ravel(),
            plane_index * width + word_index,
            np.uint64(1) << bit_offset.astype(np.uint64),
        )
        yield active_rows, planes


class GainBitPlanes:
    """One signed integer gain per bucket, stored as two's complement bit planes with their place ``values``."""

    def __init__(self, gains: np.ndarray) -> None:
        self.buckets = len(gains)
        self.width = -(-len(gains) // 64)
        sign_bit = int(np.abs(gains).max()).bit_length()
        bits = (
            np.pad(gains, (0, 64 * self.width - len(gains)))
            >> np.arange(sign_bit + 1)[:, None]
        ) & 1
        self.planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
        self.values = [*(1 << bit for bit in range(sign_bit)), -(1 << sign_bit)]

    def sums(
        self, text_indices: np.ndarray, buckets: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Sum the gains of each text's buckets, counting every occurrence of a bucket."""
        flat_indices, counts = np.unique(
            text_indices * self.buckets + buckets, return_counts=True
        )
        totals = np.zeros(num_texts, np.int64)
        for bit, (rows, planes) in enumerate(
            _iter_bit_planes(*np.divmod(flat_indices, self.buckets), counts, self.width)
        ):
            for gain_plane, place_value in zip(self.planes, self.values):
                totals[rows] += np.bitwise_count(planes & gain_plane).sum(
                    axis=1, dtype=np.int64
                ) * (place_value << bit)
        return totals


@dataclass(frozen=True)
class ImportanceModel:
    """An n-gram hasher (``phrases``) and the ``gains`` of its buckets, in millinats."""

    phrases: NgramHasher
    gains: np.ndarray


def fit_importance_model(
    docs: DataFrame, target: DataFrame, hasher: NgramHasher | None = None
) -> ImportanceModel:
    """Fit per-bucket gains by comparing the n-gram distributions of ``text`` in ``docs`` and ``target``.

    A gain is the log ratio, rounded down, of the bucket's relative frequency in the target to that in the documents.
    Both sides use add-one smoothing, so either DataFrame may be empty. Duplicate rows are each counted.
    """
    hasher = hasher or NgramHasher()
    corpus_counts = hasher.totals(docs) + 1
    target_counts = hasher.totals(target) + 1
    gains = np.floor(
        _MILLINATS_PER_NAT
        * np.log(
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
    )
    return ImportanceModel(hasher, gains.astype(np.int64))


def with_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` (the n-gram count) and ``weight`` (the mean n-gram gain, rounded down).

    The results depend only on the text, which is never truncated. Null texts and texts without words get weight 0.
    Empty input gives empty output, existing columns with these names are overwritten, and no shuffle is needed.
    """
    hasher = model.phrases
    gain_planes = GainBitPlanes(model.gains)

    def compute_weights(batch: pa.Array) -> pa.StructArray:
        text_indices, buckets, word_counts = hasher.of(batch)
        ngram_counts = np.bincount(text_indices, minlength=len(batch))
        weights = gain_planes.sums(text_indices, buckets, len(batch)) // np.maximum(
            ngram_counts, 1
        )
        return to_struct_array(
            n_words=word_counts, n_features=ngram_counts, weight=weights
        )

    result = make_text_udf(
        docs.sparkSession, compute_weights, "n_words long, n_features long, weight long"
    )("text")
    return docs.withColumns(unpack_struct(result, "n_words", "n_features", "weight"))


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-_MILLINATS_PER_NAT * F.ln(-F.ln(uniform)))


def _compute_top_score_offsets(
    candidates: DataFrame, share: float
) -> tuple[DataFrame, int]:
    """Return the scores in the sample, each with its count of higher-scoring candidates (``ahead``), and the sample size.

    Scores are rounded logarithms of 64-bit counts and 32-bit noise, so any corpus has fewer than 120,000 distinct
    values. Their histogram is therefore safe to collect and broadcast.
    """
    histogram = (
        candidates.groupBy("score").count().toArrow().sort_by([("score", "descending")])
    )
    counts = histogram["count"].to_numpy()
    sample_size = int(Fraction(str(share)) * int(counts.sum()))
    offsets = np.cumsum(counts) - counts
    top_scores = pa.table({"score": histogram["score"], "ahead": offsets}).filter(
        offsets < sample_size
    )
    return F.broadcast(candidates.sparkSession.createDataFrame(top_scores)), sample_size


def compute_importance_ranks(
    docs: DataFrame,
    model: ImportanceModel,
    share: float = 0.1,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Sample a fraction ``share`` of the documents without replacement, in proportion to their exponentiated weights.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for every row. The score is the
    weight plus Gumbel noise that depends only on ``seed`` and the id. Among rows with at least ``min_words`` words, the
    top ``share`` (rounded down) are ranked from 1 by descending score, with ties broken by the smaller id. All other
    ranks are null. Ranks are derived from a score histogram, so no single task sorts the whole sample.

    Texts are never truncated; null texts and texts without words get weight 0. Rows with a null id have a null score
    and are not eligible. Duplicate rows are separate candidates and get consecutive ranks. Other columns are ignored,
    and empty input gives empty output.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share to draw must be from 0 to 1")
    weighted = with_importance_weights(
        docs.select(F.col("doc_id").cast("long"), "text"), model
    ).drop("text")
    extra_columns = {
        "score": F.col("weight") + _gumbel_noise(seed),
        "row": F.monotonically_increasing_id(),
    }
    scored = stage(weighted.withColumns(extra_columns), "importance")
    is_candidate = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    score_offsets, sample_size = _compute_top_score_offsets(
        scored.where(is_candidate), share
    )

    with_offsets = scored.join(score_offsets, "score", "left")
    is_top_candidate = is_candidate & F.col("ahead").isNotNull()
    top_candidates = with_offsets.where(is_top_candidate)
    ranked = scan(
        top_candidates,
        ["score"],
        ["doc_id", "row"],
        {"place": row_position()},
        census=top_candidates,
    )
    rank = F.col("ahead") + F.col("place")
    return ranked.unionByName(
        with_offsets.where(~is_top_candidate), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_features",
        "weight",
        "score",
        F.when(rank <= sample_size, rank).alias("rank"),
        "n_words",
    )


def filter_sampled_docs(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids ranked by `compute_importance_ranks`. Duplicate rows are kept or dropped together."""
    sampled_ids = stage(
        ranks.where(F.col("rank").isNotNull()).select("doc_id").distinct(), "drawn"
    )
    return docs.join(sampled_ids, docs["doc_id"] == sampled_ids["doc_id"], "left_semi")
