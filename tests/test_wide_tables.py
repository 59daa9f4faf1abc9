"""Tests for the leak-free, frozen and pseudonymized feature tables, and for the required feature check."""

from __future__ import annotations

import hashlib
from datetime import timedelta
from decimal import Decimal

import pytest

from natalytics import StoredTable, Study
from natalytics.config import Site
from natalytics.plans.freeze import data_freeze_changes
from natalytics.plans.leak_free import leak_free_feature_table
from natalytics.plans.matrix import (
    MATRIX_COLUMNS,
    assemble_matrix,
    compute_stages,
    delivery_feature_matrix,
    delivery_feature_table,
)
from natalytics.plans.release import pseudonymized_study_release
from natalytics.quality.required import EmptyFeatureWarning, required_feature_check
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)
from tests.hostile import generate_adversarial_tables
from tests.warehouses import (
    at,
    make_delivery,
    make_master_code,
    make_lab_order,
    mother,
    rules,
    write_warehouse,
)

NOON = "2023-08-10 12:00"
CORRECTIONS = (
    "cesareans",
    "admissions",
    "social_history",
    "obstetric_history",
    "blood_type",
    "labs",
    "diagnoses",
)


def test_current_cesarean_and_hemorrhage_do_not_leak_into_risk_factors(spark, tmp_path):
    surgery = {"log_id": "1", "procedure_date": at("2023-08-10"), "or_proc_id": "cut"}
    pending_order = make_lab_order(
        2, "A", "2023-08-10 11:00", [("93", "6.1"), ("2512", "O")]
    )
    for result in pending_order["order_results"]:
        result["result_date"] = at("2023-08-10 12:01")
    folder = write_warehouse(
        tmp_path,
        mother("A"),
        make_delivery(1, "A", NOON, {"or_logs": [surgery], "dx_ids": ["bled"]}),
        make_master_code("or_proc", "cut", mapped=["59514"]),
        make_master_code("dx", "bled", mapped=["O72.1"]),
        rules(
            ("diagnosis", "prior_hemorrhage", "prefix", "O72."),
            ("lab", "hemoglobin", "exact", "93"),
        ),
        make_lab_order(1, "A", "2023-08-01", [("93", "11.5")]),
        pending_order,
    )
    columns = ["prior_cd", "prior_hemorrhage", "ob_parity", "hemoglobin", "blood_type"]
    assert collect_rows(delivery_feature_table(spark, folder).select(columns)) == [
        (1, 1, -1, "6.1", "O")
    ]
    assert collect_rows(leak_free_feature_table(spark, folder).select(columns)) == [
        (0, 0, None, Decimal("11.5"), None)
    ]


def test_prior_admission_flags_earlier_stay_unless_corrected(spark, tmp_path):
    stay = {"episode_id": 9, "adt_pat_class_c": "101", "adt_patient_stat_c": 1}
    deliveries = [
        make_delivery(csn, "A", f"2023-08-0{csn} 12:00", stay, ob_del_preg_epi_id=9)
        for csn in (1, 2)
    ]
    study = Study.open(spark, write_warehouse(tmp_path, mother("A"), *deliveries))
    stages = compute_stages(study)
    for options, expected in (
        ({}, [(1, 1), (2, 0)]),
        ({"own_admissions": True}, [(1, 0), (2, 1)]),
    ):
        assert (
            sorted(
                collect_rows(
                    assemble_matrix(stages, study.site, **options).select(
                        "csn", "prior_hosp"
                    )
                )
            )
            == expected
        )


def test_disabling_corrections_reproduces_delivery_feature_table(
    spark, hostile, study_of, tmp_path
):
    leak_free_feature_table.on(
        study_of(hostile), output=str(tmp_path), **dict.fromkeys(CORRECTIONS, False)
    )
    stored = StoredTable(spark, tmp_path / "features").read()
    assert stored.columns == [*MATRIX_COLUMNS, "risk_factors"]
    assert_matches_sql(stored.drop("risk_factors"), "delivery_feature_table", hostile)


def test_data_freeze_matches_warehouse_without_later_loads(
    spark, hostile, study_of, tmp_path
):
    tables = generate_adversarial_tables(seed=0)
    cutoff = sorted(row["load_time"] for row in tables["flowsheet_meas"])[
        len(tables["flowsheet_meas"]) // 2
    ]
    snapshot = {
        name: [row for row in rows if row.get("load_time", at(NOON)) < cutoff]
        for name, rows in tables.items()
    }
    changes = data_freeze_changes.on(
        study_of(hostile), freeze=cutoff, output=str(tmp_path)
    )
    stored = StoredTable(spark, tmp_path / "frozen").read()
    assert {row.freeze_time for row in stored.collect()} == {cutoff}
    folder = write_warehouse(tmp_path / "then", snapshot)
    assert_matches_sql(stored.drop("freeze_time"), "delivery_feature_table", folder)

    frozen_by_csn = collect_by_key(stored, "csn")
    expected = []
    for row in delivery_feature_table.on(study_of(hostile)).collect():
        for name in MATRIX_COLUMNS:
            old, new = pair = frozen_by_csn[row.csn][name], row[name]
            if old != (pytest.approx(new, abs=1e-6) if isinstance(new, float) else new):
                change_type = (
                    "filled" if old is None else "cleared" if new is None else "changed"
                )
                text_values = [
                    value if isinstance(value, str) else None for value in pair
                ]
                numeric_values = [
                    None if isinstance(value, str | None) else float(value)
                    for value in pair
                ]
                expected.append(
                    (row.csn, name, change_type, *text_values, *numeric_values)
                )
    assert {row[2] for row in expected} >= {"filled", "changed"}
    assert_same_rows(collect_rows(changes), expected)


def test_release_drops_identifiers_preserves_intervals_and_suppresses_rare_attributes(
    spark, tmp_path
):
    # The secret and medical record numbers are synthetic test values.
    def make_token(text):
        return hashlib.sha256(f"made-up:{text}".encode()).hexdigest()

    birth_dates = {"A": "1990-05-05", "B": "1990-05-05", "C": "1980-01-01"}
    mothers = [
        mother(pat_id, birth_date, pat_mrn_id=f"MRN-{pat_id}")
        for pat_id, birth_date in birth_dates.items()
    ]
    deliveries = [
        make_delivery(csn, pat_id, NOON) for csn, pat_id in enumerate(birth_dates, 1)
    ]
    folder = write_warehouse(
        tmp_path / "source",
        *mothers,
        *deliveries,
        make_delivery(4, "C", "2024-01-30 08:00"),
    )
    output_paths = {
        "output": str(tmp_path / "out"),
        "crosswalk": str(tmp_path / "keys"),
    }
    result = pseudonymized_study_release(
        spark, folder, secret="made-up", least_patients=2, **output_paths
    )
    rows_by_token = collect_by_key(result, "delivery_token")
    first, _, third, fourth = (
        rows_by_token[make_token(f"csn:{csn}")] for csn in range(1, 5)
    )

    assert (first.patient_token, first.age_band, first.suppressed) == (
        make_token("pat:A"),
        30,
        0,
    )
    assert first.delivery_time == at(NOON) - timedelta(
        1 + int(make_token("shift:A")[:8], 16) % 365
    )
    assert fourth.delivery_time - third.delivery_time == at("2024-01-30 08:00") - at(
        NOON
    )
    assert (third.age_band, third.suppressed, third.hosp_disch_time) == (None, 1, None)
    release = StoredTable(spark, tmp_path / "out" / "release").read()
    assert len(release.columns) == 178 and not {
        "csn",
        "pat_id",
        "pat_mrn_id",
        "pat_age",
    } & set(release.columns)
    assert not any(
        sensitive_text in str(release.collect())
        for sensitive_text in ("MRN", "made-up")
    )
    assert (
        collect_by_key(StoredTable(spark, tmp_path / "keys").read(), "csn")[
            1
        ].delivery_token
        == first.delivery_token
    )


def test_reports_features_without_rules_or_matches(spark, tmp_path):
    lab_order = make_lab_order(1, "A", NOON, [("93", "11"), ("930", "12")])
    specs = [
        ("hemoglobin", "exact", "93"),
        ("hemoglobin", "prefix", "9"),
        ("wbc", "exact", "5"),
        ("na", "like", "93"),
    ]
    site_rules = rules(
        *(("lab", *spec) for spec in specs), ("lab", "Hemoglobin", "exact", "93")
    )
    folder = write_warehouse(
        tmp_path, site_rules, order_results=2 * lab_order["order_results"]
    )
    with pytest.warns(EmptyFeatureWarning) as caught:
        report = collect_by_key(
            required_feature_check(spark, folder), "rule_set", "feature"
        )
    assert len(report) == 67 and report["lab", "hemoglobin"][2:] == (
        2,
        2,
        2,
        at(NOON),
        "ok",
    )
    statuses = [
        report["lab", feature].status for feature in ("wbc", "na", "k", "Hemoglobin")
    ]
    assert statuses == ["no_match", "no_rules", "no_rules", "not_required"]
    messages = {
        str(warning.message)
        for warning in caught
        if warning.category is EmptyFeatureWarning
    }
    assert (
        len(messages) == 65
        and "the lab feature wbc matches nothing in the data" in messages
    )


def test_applies_site_column_aliases_when_enabled(spark, tmp_path):
    folder = write_warehouse(tmp_path, mother("A"), make_delivery(1, "A", NOON))
    wide_df = delivery_feature_matrix(
        spark, folder, site=Site.from_json('{"aliases": {"csn": "stay"}}'), aliased=True
    )
    renamed = {
        old: new
        for old, new in zip(MATRIX_COLUMNS, wide_df.columns, strict=True)
        if old != new
    }
    assert renamed == {
        "csn": "stay",
        "min_dbp": "in_dbp",
        "pp_hemoglobin": "pp_hemoblogin",
    }
    assert [row.stay for row in wide_df.collect()] == [1]


@pytest.mark.parametrize(
    ("aliases", "complaint"),
    [({"cns": "stay"}, "no column cns"), ({"csn": "RACE"}, "same name")],
)
def test_rejects_unknown_and_conflicting_aliases(aliases, complaint, spark, empty):
    with pytest.raises(ValueError, match=complaint):
        delivery_feature_table(spark, empty, site=Site(aliases=aliases), aliased=True)
