"""Test interrupting, resuming and rerunning jobs that write tables."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import is_dataclass, replace
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from natalytics import Site, StoredTable, Study, StudyPeriod
from natalytics.cli import main
from natalytics.plans import incremental, study_run, typed_load
from natalytics.plans.matrix import MATRIX_COLUMNS, assemble_matrix
from natalytics.plans.stages import STAGES
from natalytics.quality.required import EmptyFeatureWarning
from natalytics.sources import files
from natalytics.sources.layout import DuplicateKeyError
from natalytics.sources.schemas import HOSPITAL_SCHEMAS
from natalytics.sources.source import SourceError
from natalytics.sources.warehouse import Warehouse
from natalytics.study import job
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.conftest import NO_BROADCAST_SETTINGS
from tests.executed import get_final_plan
from tests.hostile import generate_adversarial_tables
from tests.warehouses import (
    append_table_file,
    at,
    make_birth_record,
    make_delivery,
    make_lab_order,
    mother,
    make_flowsheet,
    write_warehouse,
)

LAB_STAGES = {"pregnancy_labs", "predelivery_labs", "blood_type", "postpartum_labs"}


def list_commit_markers(output_dir):
    return {
        path
        for path in output_dir.glob("*/_committed/*")
        if not path.name.startswith(".")
    }


def get_marker_tables(markers):
    return {path.parent.parent.name for path in markers}


@contextmanager
def losing_the_commit_of(table):
    """Inject a failure just before a write to the table commits, and assert that the block raises it."""
    original_touch = files.touch

    def touch_or_fail(session, path):
        if f"/{table}/_committed/" in path:
            raise OSError("stopped")
        original_touch(session, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "touch", touch_or_fail)
        yield


class SiteAccessRecorder:
    """Proxy for a Site that records the dotted path of each setting accessed."""

    comparable = Site.comparable

    def __init__(self, settings, accessed_paths, path=""):
        self._settings = settings
        self._seen = accessed_paths
        self._path = path

    def __getattr__(self, name):
        value = getattr(self._settings, name)
        if is_dataclass(value):
            return SiteAccessRecorder(value, self._seen, f"{name}.")
        self._seen.add(self._path + name)
        return value


@pytest.mark.parametrize("name", STAGES)
def test_stage_declares_exact_sources_and_all_accessed_settings(
    name, spark, empty, monkeypatch
):
    accessed_tables = set()
    accessed_settings = set()
    original_reread = Warehouse.reread
    monkeypatch.setattr(
        Warehouse,
        "reread",
        lambda source, table: accessed_tables.add(table)
        or original_reread(source, table),
    )
    STAGES[name].on(
        Study(
            spark,
            Warehouse(spark, empty),
            site=SiteAccessRecorder(Site(), accessed_settings),
            staging="lazy",
        )
    )
    assert accessed_tables & HOSPITAL_SCHEMAS.keys() == set(STAGES[name].sources)
    declared_settings = {"partitions", *STAGES[name].settings(Site())}
    assert {
        path
        for path in accessed_settings
        if not {path, path.split(".")[0]} & declared_settings
    } == set()


def test_new_lab_file_recomputes_only_downstream_stages_even_after_failed_run(
    spark, tmp_path, monkeypatch
):
    def rerun():
        report = study_run.study_selective_rerun(
            spark, source_dir, output=str(tmp_path)
        )
        return {row[:2]: row[2:6] for row in collect_rows(report)}

    lab_draws = [
        make_lab_order(hour, "A", f"2023-08-11 0{hour}:00", [("93", f"{hour}.5")])
        for hour in (1, 2)
    ]
    orders = [order for draw in lab_draws for order in draw["order_proc"]]
    source_dir = write_warehouse(
        tmp_path / "source",
        mother("A"),
        make_delivery(1, "A", "2023-08-10 12:00"),
        order_proc=orders,
    )
    assert rerun()[1, "delivery_feature_matrix"] == ("computed", 1, 1, 0)
    initial_markers = list_commit_markers(tmp_path)

    append_table_file(
        source_dir,
        "order_results",
        [result for draw in lab_draws for result in draw["order_results"]],
    )
    original_stage = STAGES["postpartum_labs"]
    duplicating_stage = replace(
        original_stage,
        job=job(lambda study: original_stage.on(study).union(original_stage.on(study))),
    )
    with monkeypatch.context() as patch, pytest.raises(
        DuplicateKeyError, match="repeat the key csn, result_date"
    ):
        patch.setitem(STAGES, "postpartum_labs", duplicating_stage)
        rerun()
    assert get_marker_tables(
        list_commit_markers(tmp_path) - initial_markers
    ) == LAB_STAGES - {"postpartum_labs"}

    report = rerun()
    computed_stages = {
        name
        for (run_no, name), row in report.items()
        if run_no == 2 and row[0] == "computed"
    }
    assert computed_stages == {*LAB_STAGES, "delivery_feature_matrix"}
    assert (
        get_marker_tables(list_commit_markers(tmp_path) - initial_markers)
        == {*computed_stages, "runs"}
        and len(list_commit_markers(tmp_path) - initial_markers) == 6
    )
    assert len(report) == 44 and report[2, "delivery_cohort"] == ("reused", 1, 0, 0)
    assert report[2, "delivery_feature_matrix"] == ("computed", 2, 2, 1)


def test_interrupted_study_run_resumes_from_committed_stages(
    spark, hostile, tmp_path, settings
):
    with losing_the_commit_of("predelivery_labs"):
        study_run.study_run_manifest(spark, hostile, output=str(tmp_path))
    initial_markers = list_commit_markers(tmp_path)
    assert len(initial_markers) == 20

    resumed_df = study_run.study_run_manifest(spark, hostile, output=str(tmp_path))
    assert_matches_sql(resumed_df, "study_run_manifest", hostile)
    stages = study_run.run_study(Study.open(spark, hostile), str(tmp_path))
    assert [
        path.parent.parent.name
        for path in list_commit_markers(tmp_path) - initial_markers
    ] == ["predelivery_labs"]

    empty_period = StudyPeriod(date(1980, 1, 1), date(1981, 1, 1))
    manifest_df = study_run.study_run_manifest(
        spark, hostile, period=empty_period, output=str(tmp_path)
    )
    assert [row.row_count for row in manifest_df.collect()] == [0] * 21

    settings(NO_BROADCAST_SETTINGS)
    matrix_df = assemble_matrix(stages, Site())
    plan = get_final_plan(matrix_df)
    assert (
        plan.count("SortMergeJoin") == 18
        and "Exchange" not in plan
        and "Sort [" not in plan
    )
    assert_matches_sql(matrix_df, "delivery_feature_matrix", hostile)


def test_input_or_config_changes_invalidate_dependent_stages(spark, tmp_path):
    source_dir = write_warehouse(tmp_path)

    def get_changed_stages(site_json="{}", period=None):
        fingerprints = study_run.fingerprints(
            Study.open(spark, source_dir, period, Site.from_json(site_json))
        )
        return {
            name
            for name, fingerprint in fingerprints.items()
            if fingerprint != baseline[name]
        }

    baseline = study_run.fingerprints(Study.open(spark, source_dir))
    downstream = {"delivery_feature_matrix", "codebook"}
    assert (
        get_changed_stages()
        == get_changed_stages('{"limits": {"age": [10, 70]}}')
        == set()
    )
    assert get_changed_stages('{"chart": {"pulse": "88"}}') == {
        "admission_vitals",
        *downstream,
    }
    assert get_changed_stages('{"wording": {"breech": ["Footling"]}}') == downstream
    assert (
        get_changed_stages(period=StudyPeriod.parse("2023-07-06/2024-03-01"))
        == baseline.keys()
    )
    append_table_file(
        source_dir,
        "order_results",
        make_lab_order(1, "A", "2023-08-01", [("93", "11")])["order_results"],
    )
    assert get_changed_stages() == {*LAB_STAGES, *downstream}
    append_table_file(source_dir, "patient", [{"pat_id": "new"}])
    assert get_changed_stages() == baseline.keys()


def test_invalid_sources_are_rejected_before_any_write(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    for table in HOSPITAL_SCHEMAS.keys() - {"order_med"}:
        append_table_file(source_dir, table, [])
    path = next((source_dir / "patient.parquet").iterdir())
    pq.write_table(pq.read_table(path).drop_columns(["birth_date"]), path)
    with pytest.raises(
        SourceError, match=r"patient\.birth_date .* table order_med is missing"
    ):
        study_run.study_run_manifest(spark, str(source_dir), output=str(output_dir))
    assert not output_dir.exists()


def test_period_upsert_is_idempotent(spark, hostile, study_of, tmp_path):
    study = study_of(hostile)
    incremental.study_period_upsert.on(study, output=str(tmp_path))
    cohort = StoredTable(spark, tmp_path / "cohort", key=["csn"])
    incremental.upsert_period(
        study, cohort, StudyPeriod(date(2023, 10, 1), date(2024, 2, 1)), run=2
    )
    assert_matches_sql(cohort.read(), "study_period_upsert", hostile)


def test_separate_upsert_calls_match_single_call(spark, hostile, study_of, tmp_path):
    for period in (
        "2023-07-06/2023-11-01",
        "2023-10-01/2024-02-01",
        "2023-10-01/2024-02-01",
    ):
        incremental.study_period_upsert.on(
            study_of(hostile), periods=[StudyPeriod.parse(period)], output=str(tmp_path)
        )
    assert_matches_sql(
        StoredTable(spark, tmp_path / "cohort").read(), "study_period_upsert", hostile
    )


def test_refresh_handles_backdated_load_times_and_cohort_changes(spark, tmp_path):
    def refresh_and_collect():
        incremental.late_row_feature_refresh(spark, source_dir, output=str(tmp_path))
        features_df = StoredTable(spark, tmp_path / "features").read()
        return sorted(
            collect_rows(
                features_df.select("csn", "measurements", "charted_loss", "max_pulse")
            )
        )

    def filter_source_file(table, predicate):
        path = tmp_path / "source" / f"{table}.parquet" / "part-000.parquet"
        pq.write_table(pq.read_table(path).filter(predicate), path)

    initial_flowsheet = make_flowsheet(
        1, 1, [("1221", "400", "2023-08-10 13:00"), ("8", "99", "2023-08-10 11:30")]
    )
    stays = [make_delivery(csn, "A", "2023-08-10 12:00") for csn in (1, 2)]
    source_dir = write_warehouse(
        tmp_path / "source",
        mother("A"),
        *stays,
        initial_flowsheet,
        make_flowsheet(2, 2, [("1221", "50", None)]),
    )
    assert refresh_and_collect() == [(1, 2, 400, 99), (2, 1, 50, None)]

    append_table_file(
        source_dir,
        "flowsheet_meas",
        make_flowsheet(3, 1, [("1221", "900", None)])["flowsheet_meas"]
        + initial_flowsheet["flowsheet_meas"],
    )
    filter_source_file("ob_delivery", pc.field("delivery_date_csn") == 1)
    assert refresh_and_collect() == [(1, 3, 1300, 99)]
    append_table_file(
        source_dir,
        "flowsheet_meas",
        make_flowsheet(4, 1, [("1221", "7", None)], loaded=at("2020-01-01"))[
            "flowsheet_meas"
        ],
    )
    assert refresh_and_collect() == [(1, 4, 1307, 99)]
    append_table_file(
        source_dir,
        "ob_delivery",
        make_birth_record(1, "2023-08-10 11:00", record=11)["ob_delivery"],
    )
    assert refresh_and_collect() == [(1, 4, 1307, None)]
    filter_source_file("flowsheet_meas", pc.scalar(False))
    pq.write_table(
        pq.read_table(path := f"{source_dir}/flowsheet_meas.parquet/part-001.parquet")[
            :1
        ],
        path,
    )
    assert refresh_and_collect() == [(1, 2, 907, None)]


def test_dataset_run_extracts_each_large_table_once_and_builds_feature_matrix(
    spark, hostile, tmp_path, monkeypatch
):
    original_init = DataFrameWriter.__init__
    plan_leaves = []

    def record_plan_leaves(writer, df):
        scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
        plan_leaves.extend(scans.apply(i).toString() for i in range(scans.size()))
        original_init(writer, df)

    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan_leaves)
    monkeypatch.setattr("natalytics.cli.build_session", lambda: session)
    main(
        [
            "study_dataset_run",
            hostile,
            "--output",
            str(tmp_path),
            "--period",
            "2023-07-06/2024-02-01",
        ]
    )
    # Lab results are scanned in three branches that read disjoint rows.
    for table, expected_scans in {
        "flowsheet_meas": 1,
        "order_results": 3,
        "mar_admin_info": 1,
    }.items():
        assert (
            sum(f"{hostile}/{table}.parquet" in leaf for leaf in plan_leaves)
            == expected_scans
        )

    initial_markers = list_commit_markers(tmp_path)
    codebook_df = study_run.study_dataset_run(spark, hostile, output=str(tmp_path))
    assert (
        list_commit_markers(tmp_path) == initial_markers and len(initial_markers) == 23
    )
    matrix_df = StoredTable(spark, tmp_path / "delivery_feature_matrix").read()
    assert_matches_sql(matrix_df, "delivery_feature_matrix", hostile)
    expected = []
    for column_no, ((name, dtype), cells) in enumerate(
        zip(matrix_df.dtypes, zip(*collect_rows(matrix_df))), 1
    ):
        values = [cell for cell in cells if cell is not None]
        total = (
            float(sum(values))
            if values and dtype not in ("string", "timestamp_ntz") and name != "csn"
            else None
        )
        text_bounds = (
            (min(values), max(values)) if values and dtype == "string" else (None, None)
        )
        distinct_count = None if dtype == "double" else len(set(values))
        expected.append(
            (
                name,
                column_no,
                len(cells),
                len(values),
                distinct_count,
                total,
                *text_bounds,
            )
        )
    assert_same_rows(collect_rows(codebook_df), expected)


def test_run_without_deliveries_or_rules_warns_and_describes_every_column(spark, empty):
    with pytest.warns(EmptyFeatureWarning, match="has no rules") as caught:
        codebook_df = study_run.study_dataset_run(spark, empty).sort("column_no")
    assert "the lab feature hemoglobin has no rules" in {
        str(warning.message) for warning in caught
    }
    assert [
        (row.column_name, row.row_count, row.total) for row in codebook_df.collect()
    ] == [(n, 0, None) for n in MATRIX_COLUMNS]


def test_incremental_refresh_matches_full_rebuild_with_late_arriving_data(
    spark, tmp_path
):
    tables = generate_adversarial_tables(seed=1)
    flowsheet_rows = sorted(tables["flowsheet_meas"], key=lambda row: row["load_time"])
    split_index = sum(
        row["load_time"].date() < date(2023, 11, 2) for row in flowsheet_rows
    )
    birth_records = tables["ob_delivery"]
    source_dir = write_warehouse(
        tmp_path / "source",
        tables
        | {
            "flowsheet_meas": flowsheet_rows[:split_index],
            "ob_delivery": birth_records[::2],
        },
    )
    incremental.late_row_feature_refresh(spark, source_dir, output=str(tmp_path))

    append_table_file(source_dir, "flowsheet_meas", flowsheet_rows[split_index:])
    append_table_file(source_dir, "ob_delivery", birth_records[1::2])
    for _ in range(2):
        refreshed_df = incremental.late_row_feature_refresh(
            spark, source_dir, output=str(tmp_path)
        )
        assert_matches_sql(refreshed_df, "late_row_feature_refresh", source_dir)


def test_loaded_and_quarantined_rows_match_source_after_rerun(
    spark, hostile, study_of, tmp_path
):
    study = study_of(hostile)
    for _ in range(2):
        typed_load.flowsheet_typed_load.on(study, output=str(tmp_path))
    loaded_df, quarantine_df = (
        StoredTable(spark, tmp_path / name).read() for name in ("loaded", "quarantine")
    )
    raw_df = study["flowsheet_meas"]
    assert_same_rows(
        collect_rows(loaded_df.select(raw_df.columns))
        + collect_rows(quarantine_df.drop("outcome")),
        collect_rows(raw_df),
    )
    blood_pressure = loaded_df.where("meas_value = '165 / 111'").first()
    assert (
        blood_pressure.number,
        blood_pressure.systolic,
        blood_pressure.diastolic,
    ) == (None, 165, 111)
    assert list(tmp_path.glob("loaded/*/entry_year=2023/*.parquet"))
