"""Tests for streaming and incremental jobs that read catalog tables, views and caller-provided streams."""

from __future__ import annotations

from uuid import uuid4

import pytest

from natalytics import NamedTables, Study, Warehouse
from natalytics.plans.incremental import late_row_feature_refresh
from natalytics.sources.intake import taking_in
from natalytics.sources.schemas import HOSPITAL_SCHEMAS, SCHEMAS, declared_types
from natalytics.sources.source import Frames, SourceError
from natalytics.sources.stored import StoredTable
from natalytics.streaming.flowsheet import (
    stream_delivery_vitals,
    stream_flowsheet_ingest,
    stream_latest_vitals,
)
from tests.comparing import assert_matches_sql
from tests.test_streaming import STREAMING_CASES
from tests.warehouses import (
    append_table_file,
    make_delivery,
    mother,
    make_flowsheet,
    write_warehouse,
)

INCREMENTAL_JOBS = [*(job for job, _, _ in STREAMING_CASES), late_row_feature_refresh]


def create_external_database(spark, warehouse_dir):
    """Register the tables in `warehouse_dir` as external tables in a new database and return its name."""
    db_name = f"ehr_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {db_name}")
    for table in HOSPITAL_SCHEMAS:
        spark.sql(
            f"CREATE TABLE {db_name}.{table} ({SCHEMAS[table]}) USING parquet LOCATION '{warehouse_dir}/{table}.parquet'"
        )
    return db_name


def pulse(fsd_id, value):
    return make_flowsheet(fsd_id, 7, [("8", str(value), "2023-08-10 10:00")], "A")


@pytest.fixture(scope="module")
def hostile_database(spark, hostile):
    return create_external_database(spark, hostile)


@pytest.fixture
def ward(tmp_path):
    """Write a warehouse with one delivery and one pulse measurement."""
    return write_warehouse(
        tmp_path / "source",
        mother("A"),
        make_delivery(7, "A", "2023-08-10 12:00"),
        pulse(1, 70),
    )


@pytest.mark.parametrize("job", INCREMENTAL_JOBS, ids=lambda job: job.__name__)
def test_job_on_catalog_tables_matches_reference_sql(
    job, spark, hostile, hostile_database, settings
):
    settings({"spark.sql.shuffle.partitions": 2})
    assert (
        assert_matches_sql(
            job.on(Study(spark, NamedTables(spark, hostile_database))),
            job.__name__,
            hostile,
        )
        > 0
    )


def test_streams_partitioned_orc_table_across_restarts(spark, ward, tmp_path):
    database = create_external_database(spark, ward)
    chart_table = f"{database}.chart"
    select_template = (
        f"* EXCEPT (fsd_id), 0 AS csn, {{0}} AS unit FROM {database}.flowsheet_meas"
    )

    def ingest_and_count():
        tables = NamedTables(
            spark, database, names={"flowsheet_meas": chart_table}, files_per_batch=1
        )
        return (
            stream_flowsheet_ingest.on(
                Study(spark, tables), output=f"{tmp_path}/output"
            )
            .first()
            .measurements
        )

    spark.sql(
        f"CREATE TABLE {chart_table} USING orc PARTITIONED BY (unit) AS SELECT 1L AS FSD_ID, {select_template.format(1)}"
    )
    assert ingest_and_count() == 1
    for fsd_id, unit in ((1, 2), (2, 2), (3, 1)):
        spark.sql(
            f"INSERT INTO {chart_table} SELECT {fsd_id}, {select_template.format(unit)}"
        )
    assert ingest_and_count() == 3
    assert (
        len(list((tmp_path / "output" / "_progress" / "commits").glob("[0-9]*"))) == 4
    )


def test_files_are_ingested_only_after_partition_is_registered(spark, ward, tmp_path):
    database = create_external_database(spark, ward)
    chart_table = f"{database}.chart"
    ingestion_log = StoredTable(spark, tmp_path / "ledger")
    schema = f"{SCHEMAS['flowsheet_meas']}, unit int"
    table_dir = tmp_path / "chart"
    for unit in (1, 2):
        df = spark.table(f"{database}.flowsheet_meas").replace(1, unit, "fsd_id")
        df.write.parquet(f"{table_dir}/unit={unit}")
    spark.sql(
        f"CREATE TABLE {chart_table} ({schema}) USING parquet PARTITIONED BY (unit) LOCATION '{table_dir}'"
    )

    def alter_and_ingest(alter_clause):
        spark.sql(f"ALTER TABLE {chart_table} {alter_clause}")
        with taking_in(
            NamedTables(spark, names={"flowsheet_meas": chart_table}),
            "flowsheet_meas",
            ingestion_log,
        ) as batch:
            assert batch.all_rows.columns == list(declared_types("flowsheet_meas"))
            new_rows = [] if batch.new_rows is None else batch.new_rows.collect()
            return [row.fsd_id for row in new_rows], batch.rewritten

    assert alter_and_ingest("ADD PARTITION (unit = 1)") == ([1], False)
    assert alter_and_ingest("ADD PARTITION (unit = 2)") == ([2], False)
    assert alter_and_ingest("ADD PARTITION (unit = 3)") == ([], False)
    assert alter_and_ingest("DROP PARTITION (unit = 1)") == ([], True)


def test_refresh_detects_view_changes_by_version(spark, ward, tmp_path):
    database = create_external_database(spark, ward)
    spark.sql(
        f"CREATE VIEW {database}.chart AS SELECT *, 0 AS csn, 'orc' AS Provider FROM {database}.flowsheet_meas"
    )

    def run_refresh(version):
        spark.catalog.refreshTable(f"{database}.flowsheet_meas")
        tables = NamedTables(
            spark,
            database,
            names={"flowsheet_meas": f"{database}.chart"},
            version=version,
        )
        row = late_row_feature_refresh.on(
            Study(spark, tables), output=f"{tmp_path}/output"
        ).first()
        return row.measurements, row.max_pulse

    assert run_refresh("monday") == (1, 70)
    append_table_file(ward, "flowsheet_meas", pulse(2, 90)["flowsheet_meas"])
    assert run_refresh("monday") == (1, 70)
    assert run_refresh(None) == (2, 90)


def test_stream_reflects_changes_to_cohort_view(spark, ward, tmp_path):
    database = create_external_database(spark, ward)
    study = Study(
        spark, NamedTables(spark, database, names={"ob_delivery": f"{database}.births"})
    )

    def run_with_cohort_filter(condition):
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.births AS SELECT * FROM {database}.ob_delivery WHERE {condition}"
        )
        return [
            row.max_reading
            for row in stream_delivery_vitals.on(
                study, output=f"{tmp_path}/output"
            ).collect()
        ]

    assert [
        run_with_cohort_filter("false"),
        run_with_cohort_filter("true"),
        run_with_cohort_filter("false"),
    ] == [[], [70], []]


def test_accepts_caller_provided_stream(spark, ward):
    stream_df = (
        Warehouse(spark, ward).feed("flowsheet_meas").selectExpr("*", "0 AS csn")
    )
    [row] = stream_latest_vitals.on(
        Study(spark, Frames(spark, {}, feeds={"flowsheet_meas": stream_df}))
    ).collect()
    assert (row.pat_id, row.csn, row.meas_value) == ("A", 7, "70")


def test_rejects_non_streamable_sources(spark, ward):
    batch_df = Warehouse(spark, ward)["flowsheet_meas"]
    view_name = f"chart_{uuid4().hex}"
    batch_df.createTempView(view_name)
    with pytest.raises(SourceError, match="is a view"):
        stream_latest_vitals.on(
            Study(spark, NamedTables(spark, names={"flowsheet_meas": view_name}))
        )
    with pytest.raises(SourceError, match="flowsheet_meas is missing"):
        stream_latest_vitals.on(
            Study(spark, NamedTables(spark, names={"flowsheet_meas": "nowhere"}))
        )
    with pytest.raises(SourceError, match="needs a streaming DataFrame"):
        stream_latest_vitals.on(Study(spark, {"flowsheet_meas": batch_df}))
