"""Test the LLM queries and the corpus pipeline on generated tables."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from natalytics.llm import queries, statements
from natalytics.llm.mixing import MixtureWarning
from natalytics.operators.staging import stage
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.llm.test_jaccard import brute_force_jaccard_clusters as brute_force_groups
from tests.llm.test_line_dedup import brute_force_line_dedup as brute_force_lines
from tests.warehouses import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(dataset_dir, name):
    return pd.read_parquet(f"{dataset_dir}/{name}.parquet")


def join_ground_truth(result_df, dataset_dir, truth_table, num_folds, holdout_fold):
    """Validate a classifier's predictions and inner-join the held-out rows to ``truth_table``."""
    predictions = result_df.toPandas()
    assert sorted(predictions["doc_id"]) == sorted(
        table(dataset_dir, "documents")["doc_id"]
    )
    assert predictions["score"].between(0, 1).all()
    assert predictions["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % num_folds == holdout_fold
        for doc_id in predictions["doc_id"]
    ]
    return predictions[predictions["held_out"]].merge(table(dataset_dir, truth_table))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_lines, statements.REPEATED_LINES_SQL),
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.best_inner_products, statements.TOP_INNER_PRODUCTS_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(query, statement, spark, generated):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{generated}/{name}.parquet')"
        )
    actual = query(spark, generated)
    expected = connection.sql(statement)
    assert actual.columns == expected.columns
    assert_same_rows(collect_rows(actual), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least"),
    [
        (queries.document_quality, "quality", 4, 2, 0.98),
        (queries.document_toxicity, "toxic", 5, 0, 0.9),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    query, label, folds, fold, least, spark, data_dir
):
    dataset_dir = data_dir / "sf0.1"
    predictions = join_ground_truth(
        query(spark, dataset_dir), dataset_dir, "labels", folds, fold
    )
    assert (predictions["predicted"] == predictions[label]).groupby(
        predictions[label]
    ).mean().min() >= least


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, generated):
    predictions = join_ground_truth(
        queries.document_languages(spark, generated), generated, "documents", 3, 1
    )
    accuracy = (predictions["lang_pred"] == predictions["lang"]).mean()
    assert accuracy >= 0.98 and predictions["score"].mean() == pytest.approx(
        accuracy, abs=0.02
    )


def test_mixture_matches_target_shares_by_ground_truth_language(spark, generated):
    rates = (
        queries.mixing_rates(spark, generated)
        .toPandas()
        .merge(table(generated, "documents"))
    )
    tokens = (rates["rate"] * rates["n_tokens"]).groupby(rates["lang"]).sum()
    assert (tokens / rates["n_tokens"].sum()).to_dict() == pytest.approx(
        queries.LANGUAGE_TARGETS, abs=0.01
    )


def test_cosine_neighbours_reach_90_percent_recall(spark, data_dir):
    vectors = table(data_dir / "sf0.1", "embeddings")
    ids = vectors["vec_id"].to_numpy()
    points = np.stack(vectors["embedding"]).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nearest = ids[np.argsort(-points[ids % 50 == 0] @ points.T)[:, 1:6]]
    expected = {
        (query_id, vec_id)
        for query_id, neighbour_ids in zip(ids[ids % 50 == 0], nearest)
        for vec_id in neighbour_ids
    }
    actual = set(
        collect_rows(
            queries.cosine_neighbours(spark, data_dir / "sf0.1").select(
                "query_id", "vec_id"
            )
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_each_pipeline_stage_transforms_previous_stage_output(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    rows = collect_rows(queries.read_table(spark, dataset_dir, "documents"))
    edge_case_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)
    ]
    duplicate_rows = [
        (2000 + 10 * row[0] + copy, row[1], None, None, None)
        for row in rows[:3]
        for copy in range(6)
    ]
    long_row = (3000, "\n".join(text[::-1] for _, text, *_ in rows), "en", None, None)
    docs = make_df(
        spark,
        [
            *rows,
            *rows[5:9],
            *edge_case_rows,
            *duplicate_rows,
            long_row,
            (None, *rows[4][1:]),
        ],
        DOCUMENTS_SCHEMA,
    )
    docs = stage(
        add_conflicting_columns(
            docs, "score", "predicted", "n_dropped", "row", "kept", "copy", "length"
        ),
        "documents",
    )
    input_dtypes = docs.dtypes
    snapshots = [collect_rows(docs)]
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, dataset_dir), name)
        snapshots.append(collect_rows(docs))
    raw, filtered, cleaned, deduplicated, mixed, packed = snapshots

    assert not Counter(filtered) - Counter(raw) and not Counter(mixed) - Counter(
        deduplicated
    )
    labels = table(dataset_dir, "labels")
    assert (
        labels["doc_id"].isin([row[0] for row in filtered]) == labels["quality"]
    ).mean() > 0.95
    expected_cleaned = brute_force_lines(
        [row[:2] for row in filtered], 40, 5
    ).elements()
    assert Counter(row[:2] for row in cleaned) == Counter(
        row[:2] for row in expected_cleaned if row[1].encode().split()
    )
    assert all(
        row[4] in (None, len(row[1])) and set(row[5:]) == {"mine"} for row in cleaned
    )
    duplicate_ids = {
        row[0]
        for row in brute_force_groups([row[:2] for row in cleaned], 5, 0.8)
        if row[0] != row[2]
    }
    assert Counter(deduplicated) == Counter(
        row for row in cleaned if row[0] not in duplicate_ids
    )
    assert len(raw) > len(filtered) >= len(cleaned) > len(deduplicated) > len(mixed) > 0
    assert Counter(row[0] for row in packed if row[1] == 0) == Counter(
        row[0] for row in mixed
    )


def test_mixing_fills_budget_with_underrepresented_and_untargeted_languages(
    spark, generated
):
    rows = collect_rows(queries.read_table(spark, generated, "documents"))
    spanish_rows = [row for row in rows if row[2] == "es" and 300 < row[4] < 3000][:3]
    other_rows = [
        (*row[:2], row[2].replace("fr", "it"), *row[3:])
        for row in rows
        if row[2] != "es"
    ]
    with pytest.warns(MixtureWarning, match="es gets"):
        sampled_rows = collect_rows(
            corpus_pipeline.mix_languages(
                spark,
                make_df(spark, other_rows + spanish_rows, DOCUMENTS_SCHEMA),
                generated,
            )
        )
    counts_before, counts_after = (
        Counter(row[2] for row in subset) for subset in (other_rows, sampled_rows)
    )
    assert len(sampled_rows) / len(other_rows) == pytest.approx(
        corpus_pipeline.MIXTURE_BUDGET_SHARE, abs=0.05
    )
    # Italian has no target, so it keeps its original share and also helps cover the Spanish shortfall.
    assert (
        counts_after["it"] / counts_before["it"] >= corpus_pipeline.MIXTURE_BUDGET_SHARE
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0, 0), (1, None, 0), (99, 1, 0)]], ids=["none", "one class"]
)
def test_quality_stage_warns_and_keeps_all_rows_when_a_label_class_is_missing(
    labels, spark, tmp_path
):
    docs = make_df(
        spark,
        [(doc_id, "Some words.", "en", None, 11) for doc_id in range(3)],
        DOCUMENTS_SCHEMA,
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    with pytest.warns(UserWarning, match="both classes"):
        assert collect_rows(
            corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
        ) == collect_rows(docs)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
