"""Tests for persisted runs that read catalog tables and views and publish results to the catalog."""

from __future__ import annotations

from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from natalytics import NamedTables, StoredTable, Study
from natalytics.cli import main
from natalytics.plans.publication import catalog_study_publication
from natalytics.plans.release import build_crosswalk
from natalytics.plans.study_run import fingerprints, study_dataset_run
from natalytics.sources import files
from natalytics.sources.named import publish_external_table
from natalytics.sources.schemas import HOSPITAL_SCHEMAS
from natalytics.sources.source import SourceError, compute_content_digest
from tests.comparing import assert_matches_sql, collect_rows
from tests.test_runs import losing_the_commit_of, list_commit_markers, get_marker_tables
from tests.warehouses import make_df


@pytest.fixture
def database(spark, hostile):
    """Register the adversarial warehouse as external tables and return the database name.

    The flowsheet is a view with one extra column and one upper-case column name.
    """
    db_name = f"ehr_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {db_name}")
    for table in HOSPITAL_SCHEMAS:
        spark.catalog.createTable(
            f"{db_name}.{table.replace('flowsheet_meas', 'chart')}",
            f"{hostile}/{table}.parquet",
        )
    create_flowsheet_view(spark, db_name, "true")
    return db_name


def create_flowsheet_view(spark, database, condition):
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.flowsheet_meas AS "
        f"SELECT * EXCEPT (pat_id), pat_id AS PAT_ID, 0 AS csn FROM {database}.chart WHERE {condition}"
    )


def test_publication_from_views_resumes_and_replaces_tables(
    spark, hostile, database, tmp_path
):
    table_names = {
        "matrix_name": f"{database}.wide",
        "release_name": f"{database}.shared",
    }

    def make_study(version):
        return Study(
            spark, NamedTables(spark, database, version={"flowsheet_meas": version})
        )

    def publish(version):
        # Dummy secret, for testing only.
        return catalog_study_publication.on(
            make_study(version), secret="made-up", output=str(tmp_path), **table_names
        )

    def count_rows_with_pulse():
        return [
            spark.table(name).where("max_pulse IS NOT NULL").count()
            for name in table_names.values()
        ]

    create_flowsheet_view(spark, database, "false")
    publish("before")
    initial_markers = list_commit_markers(tmp_path)
    create_flowsheet_view(spark, database, "true")
    with losing_the_commit_of("release"):
        publish("after")
    assert (
        count_rows_with_pulse() == [0, 0]
        and spark.table(table_names["release_name"]).count() > 0
    )
    flowsheet_stages = {
        "blood_loss_totals",
        "admission_vitals",
        "preadmission_vitals",
        "nursing_checklist",
    }
    assert get_marker_tables(list_commit_markers(tmp_path) - initial_markers) == {
        *flowsheet_stages,
        "delivery_feature_matrix",
        "crosswalk",
    }

    markers_after_failure = list_commit_markers(tmp_path)
    report_df = publish("after").groupBy("dataset").sum("row_count", "filled_cells")
    assert (
        get_marker_tables(list_commit_markers(tmp_path) - markers_after_failure)
        == {"release"}
        and min(count_rows_with_pulse()) > 0
    )
    assert_matches_sql(
        spark.table(table_names["matrix_name"]), "delivery_feature_matrix", hostile
    )
    for dataset, table in (
        ("matrix", "delivery_feature_matrix"),
        ("release", "release"),
    ):
        arrow_table = pq.read_table(StoredTable(spark, tmp_path / table).folder)
        assert (
            dataset,
            len(arrow_table),
            sum(len(column.drop_null()) for column in arrow_table.columns),
        ) in collect_rows(report_df)
    assert len(arrow_table.column_names) == 178 and not {
        "csn",
        "pat_id",
        "pat_mrn_id",
    } & set(arrow_table.column_names)

    markers_after_resume = list_commit_markers(tmp_path)
    assert (
        study_dataset_run.on(make_study("after"), output=str(tmp_path)).count() == 177
    )
    assert get_marker_tables(list_commit_markers(tmp_path) - markers_after_resume) == {
        "codebook"
    }


def test_fingerprints_use_explicit_version_or_fall_back_to_content_digest(
    spark, hostile, database, study_of
):
    def get_fingerprints(**options):
        return fingerprints(Study(spark, NamedTables(spark, database, **options)))

    version_based = get_fingerprints(version="monday")
    content_based = get_fingerprints()
    assert content_based == fingerprints(Study(spark, dict(study_of(hostile).tables)))
    create_flowsheet_view(spark, database, "line_no > 1")
    assert get_fingerprints(version="monday") == version_based and not set(
        get_fingerprints(version="tuesday").values()
    ) & set(version_based.values())
    changed_stages = {
        name
        for name, fingerprint in get_fingerprints().items()
        if fingerprint != content_based[name]
    }
    assert (
        "admission_vitals" in changed_stages
        and "predelivery_labs" not in changed_stages
    )


def test_content_digest_detects_changes_but_ignores_row_order(spark):
    def digest(*rows):
        return compute_content_digest(
            make_df(spark, rows, "a string, b string, c array<int>, d array<int>")
        )

    row = ("x", None, [1], [])
    swapped_strings = (None, "x", [1], [])
    swapped_arrays = ("x", None, [], [1])
    assert digest(row, swapped_strings) == digest(swapped_strings, row)
    assert (
        len(
            {
                digest(),
                digest(row),
                digest(swapped_strings),
                digest(swapped_arrays),
                digest(row, row),
                digest(swapped_arrays, swapped_arrays),
            }
        )
        == 6
    )


def test_missing_tables_and_columns_raise_before_any_write(spark, database, tmp_path):
    table_names = {"patient": f"{database}.chart", "order_med": f"{database}.nowhere"}
    with pytest.raises(
        SourceError, match=r"patient\.birth_date .* table order_med is missing"
    ):
        study_dataset_run.on(
            Study(spark, NamedTables(spark, database, names=table_names)),
            output=f"{tmp_path}/study",
        )
    assert not list(tmp_path.iterdir())
    with pytest.raises(ValueError, match="no source table patients"):
        NamedTables(spark, database, names={"patients": "patient"})


def test_publish_repoints_table_and_preserves_files_and_unowned_tables(
    spark, database, tmp_path
):
    table_name = f"{database}.result"
    versions = [
        spark.range(1),
        spark.range(2),
        spark.range(3).selectExpr("id", "'a' AS b"),
    ]
    for version, df in enumerate(versions):
        df.write.parquet(f"{tmp_path}/{version}")
        publish_external_table(spark, f"{tmp_path}/{version}", table_name)
        assert sorted(collect_rows(spark.table(table_name))) == sorted(collect_rows(df))
    assert all(
        files.exists(spark, f"{tmp_path}/{version}/_SUCCESS") for version in range(3)
    )
    for existing_table in ("chart", "flowsheet_meas"):
        with pytest.raises(ValueError, match="was not published"):
            publish_external_table(
                spark, f"{tmp_path}/0", f"{database}.{existing_table}"
            )


def test_cli_reads_from_catalog_database(
    spark, hostile, database, tmp_path, monkeypatch
):
    monkeypatch.setattr("natalytics.cli.build_session", lambda: spark)
    table_override = ["--table", f"flowsheet_meas={database}.chart"]
    main(
        [
            "blood_loss_totals",
            database,
            "--catalog",
            *table_override,
            "--result",
            f"{tmp_path}/totals",
        ]
    )
    assert (
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/totals"), "blood_loss_totals", hostile
        )
        > 0
    )


def test_release_secret_does_not_leak_into_query_plan(hostile, study_of):
    # Dummy secret, for testing only.
    crosswalk_df = build_crosswalk(study_of(hostile).deliveries, "made-up")
    assert (
        crosswalk_df.collect()
        and "made-up" not in crosswalk_df._jdf.queryExecution().toString()
    )
