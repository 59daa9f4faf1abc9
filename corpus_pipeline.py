"""Training data pipeline that filters, deduplicates, mixes and packs raw documents into a packing plan.

Each stage takes the Spark session, the output of the previous stage, and the source table directory.
All stages except the last preserve their input columns, regardless of column names. Every stage processes texts
of any length without truncation and accepts empty tables.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalytics.llm.jaccard import drop_near_duplicates
from natalytics.llm.line_dedup import drop_repeated_lines
from natalytics.llm.mixing import resample
from natalytics.llm.quality import score_quality, train_quality_model
from natalytics.llm.queries import (
    fit_domain_mixture,
    select_labels,
    build_packing_plan,
    read_table,
)
from natalytics.sources.scratch import new_scratch_path, scratch_scope

# Fraction of tokens kept by the mixing stage. It never upsamples, so it can only rebalance by downsampling.
MIXTURE_BUDGET_SHARE = 0.75


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select id, text and the original row as a ``row`` struct, so that operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.7 on a quality model trained on the labelled source documents.

    Null and blank texts are dropped. Other nulls are ignored, and duplicate rows are kept or dropped together.
    Training requires labels of both classes; without them, the stage warns and returns its input unchanged.
    """
    train_docs = read_table(spark, sf_dir, "documents")
    labels = select_labels(read_table(spark, sf_dir, "labels"), "quality")
    if (
        labels.join(train_docs, "doc_id", "left_semi")
        .dropna()
        .select(F.col("label") == 1)
        .distinct()
        .count()
        < 2
    ):
        warnings.warn(
            "without labels of both classes, no document is dropped for its quality",
            stacklevel=2,
        )
        return docs
    model = train_quality_model(train_docs, labels)
    return (
        score_quality(_wrap_row_in_struct(docs), model, threshold=0.7)
        .where(F.col("predicted") == 1)
        .select("row.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by at least 5 documents from all but the last of them, and update ``n_chars``.

    Documents that become blank are dropped. Documents with no lines removed are unchanged, including nulls.
    """
    cleaned = drop_repeated_lines(_wrap_row_in_struct(docs), min_length=40, min_docs=5)
    is_changed = F.col("n_dropped") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    # Use explode because a filter would make Spark clean each text twice: in the predicate and in the projection.
    retained_row = F.explode(
        F.when(~is_changed | F.col("text").rlike(r"\S"), F.array(row))
    )
    return cleaned.select(retained_row.alias("kept")).select("kept.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using 5-word shingles and a Jaccard threshold of 0.8.

    Rows with no words or a null id are not clustered and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample `MIXTURE_BUDGET_SHARE` of the tokens without replacement to match the target language mixture.

    A language with too few tokens is kept in full and reported in a warning; one without a target keeps its share.
    Rows with no words or a null id are dropped. The language is inferred whether or not ``lang`` is null.
    """
    return resample(
        _wrap_row_in_struct(docs),
        fit_domain_mixture(docs, max_rate=1.0, budget_share=MIXTURE_BUDGET_SHARE),
    ).select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2,048-token sequences, returning one row per chunk. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_per_group),
    ("mixing", mix_languages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared scratch directory and read back, and its intermediate tables are freed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
