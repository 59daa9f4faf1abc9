"""Corpus operators with their production settings, applied to the Parquet tables in a folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Classifiers hold out a fixed fold of the documents so that
their accuracy can be measured from the output. Cleaned texts and token ids are reported as digests.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalytics.llm.importance import (
    NgramHasher,
    fit_importance_model,
    compute_importance_ranks,
)
from natalytics.llm.inner_product import top_inner_products
from natalytics.llm.jaccard import find_near_duplicate_groups
from natalytics.llm.kmeans_tree import approximate_neighbours
from natalytics.llm.language import identify_language, train_classifier
from natalytics.llm.line_dedup import drop_repeated_lines
from natalytics.llm.mixing import Mixture, fit_mixture
from natalytics.llm.packing import pack_pieces
from natalytics.llm.quality import score_quality, train_quality_model
from natalytics.llm.simhash import find_simhash_groups
from natalytics.llm.substrings import drop_repeated_passages
from natalytics.llm.tokens import tokenize_and_chunk
from natalytics.llm.toxicity import score_toxicity, train_from_documents

# Target fraction of training tokens per language.
LANGUAGE_TARGETS = {"en": 0.45, "de": 0.20, "fr": 0.20, "es": 0.15}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col``, aliased as ``label``."""
    return df.select("doc_id", F.col(label_col).alias("label"))


def _is_in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")


def _load_vectors_and_queries(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    vectors = read_table(spark, folder, "embeddings")
    return vectors, vectors.where(F.col("vec_id") % 50 == 0)


def fit_domain_mixture(
    docs: DataFrame,
    label_col: str = "lang",
    targets: Mapping[str, float] = LANGUAGE_TARGETS,
    **options: float,
) -> Mixture:
    """Run `fit_mixture` with a domain classifier trained on the documents where ``label_col`` is not null."""
    return fit_mixture(
        docs, train_classifier(docs, select_labels(docs, label_col)), targets, **options
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk a position in a 2,048-token sequence, replacing its token ids with their checksum."""
    chunks = tokenize_and_chunk(docs, capacity=2048, end_id=0)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding a quarter of the labels out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(4, 2)
    model = train_quality_model(
        docs,
        select_labels(read_table(spark, folder, "labels").where(~held_out), "quality"),
    )
    return score_quality(docs, model, threshold=0.7).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def mixing_rates(
    spark: SparkSession,
    folder: str,
    label_col: str = "lang",
    targets: Mapping[str, float] = LANGUAGE_TARGETS,
) -> DataFrame:
    """Compute per-document sampling rates, capped at 4, that reach the target mixture at the current corpus size."""
    mixture = fit_domain_mixture(
        read_table(spark, folder, "documents"), label_col, targets, max_rate=4.0
    )
    return mixture.rates.withColumn("converged", F.lit(mixture.converged))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding a third of the documents out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(3, 1)
    predictions = identify_language(
        docs, train_classifier(docs, select_labels(docs.where(~held_out), "lang"))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 5 approximate nearest neighbours by cosine similarity for each vector whose id is a multiple of 50."""
    return approximate_neighbours(*_load_vectors_and_queries(spark, folder), k=5)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines of 40+ characters that occur in 5+ documents, and report counts and a digest per document."""
    cleaned = drop_repeated_lines(
        read_table(spark, folder, "documents"), min_length=40, min_docs=5
    )
    return cleaned.select("doc_id", "n_lines", "n_dropped", _text_digest())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 5 quantized inner products for each vector whose id is a multiple of 50."""
    return top_inner_products(*_load_vectors_and_queries(spark, folder), k=5, scale=256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35+ words that occur more than once, and report counts and a digest per document."""
    cleaned = drop_repeated_passages(read_table(spark, folder, "documents"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", _text_digest())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity and find its toxic spans, holding a fifth of the labels out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(5, 0)
    model = train_from_documents(
        docs,
        select_labels(read_table(spark, folder, "labels").where(~held_out), "toxic"),
    )
    scored = score_toxicity(docs, model, threshold=0.5)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; see `build_packing_plan`."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight every document by unigram similarity to the benchmark, and sample 10% of those with 20+ words."""
    docs = read_table(spark, folder, "documents")
    model = fit_importance_model(
        docs,
        read_table(spark, folder, "benchmark"),
        NgramHasher(buckets=10_000, longest=1),
    )
    return compute_importance_ranks(docs, model, share=0.1, min_words=20, seed=2024)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints over 3-word shingles are within Hamming distance 3."""
    return find_simhash_groups(
        read_table(spark, folder, "documents"), width=3, distance=3, seed=42
    )
