"""Tests for the feature tables, using a few synthetic patients and hand-computed expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from natalytics import Site, Study, StudyPeriod
from natalytics.features import (
    births,
    blood_bank,
    diagnoses,
    flowsheet,
    history,
    labs,
    medications,
)
from natalytics.plans.matrix import (
    assemble_matrix,
    compute_stages,
    delivery_feature_table,
)
from tests.comparing import collect_by_key
from tests.warehouses import (
    at,
    make_birth_record,
    make_delivery,
    drug_order,
    make_master_code,
    make_lab_order,
    mother,
    rules,
    make_flowsheet,
    write_warehouse,
)

# Patient A has twins in encounter 1, at noon on 10 August, and another baby in encounter 2.
# Patient B delivers on the first day of the study (encounter 3) and the day after it ends (encounter 4).
TWINS, SECOND, FIRST_DAY = 1, 2, 3


def _make_registries():
    operations = [
        {"log_id": log_id, "procedure_date": at(day), "or_proc_id": "cut"}
        for log_id, day in (
            ("old", "2020-08-10"),
            ("now", "2023-08-10"),
            ("now", "2023-08-10"),
        )
    ]
    twin_encounter = {"payor_id": "7", "or_logs": operations, "dx_ids": ["fibroid"]}
    admission = {
        "pat_id": "A",
        "episode_id": 5,
        "adt_pat_class_c": "101",
        "hosp_admsn_time": at("2023-07-01"),
    }
    contacts = [
        {"contact_date": at("2020-01-01"), "social": {"smoking_tob_use_c": "1"}},
        {"contact_date": at("2023-08-01"), "social": {"smoking_tob_use_c": "2"}},
        {
            "contact_date": at("2024-01-31"),
            "hx_link_enc_csn_id": SECOND,
            "ob": {"ob_parity": 3, "ob_premature": 1},
        },
    ]
    return [
        mother("A", "1992-08-11", patient_race_c=[4, 9, 6], ethnic_group_c=5),
        mother("B", patient_race_c=[1, 2]),
        make_delivery(
            TWINS,
            "A",
            "2023-08-10 12:20",
            twin_encounter,
            loss="1200",
            ob_hx_gest_age=259,
            ob_del_preg_epi_id=5,
        ),
        make_birth_record(
            TWINS,
            "2023-08-10 12:00",
            11,
            "900",
            ob_hx_gest_age=258,
            ob_hx_outcome_c=3,
            ob_del_deliv_meth_c="5",
        ),
        make_delivery(SECOND, "A", "2024-01-31 23:59", anesthesia_c=["2", "1"]),
        make_delivery(FIRST_DAY, "B", "2023-07-06 00:30", anesthesia_c=["2"]),
        make_delivery(4, "B", "2024-02-01 00:00"),
        {"pat_enc": [admission | {"pat_enc_csn_id": 50, "adt_patient_stat_c": 1}]},
        {
            "pat_enc": [
                admission | {"pat_enc_csn_id": 51, "adt_patient_stat_c": 6},
                admission | {"pat_enc_csn_id": 52},
            ]
        },
        {
            "pat_history": [
                contact | {"hx_csn_id": i, "pat_id": "A"}
                for i, contact in enumerate(contacts)
            ]
        },
        {
            "problem_list": [
                {
                    "problem_list_id": 1,
                    "pat_id": "A",
                    "dx_id": "atony",
                    "date_of_entry": at("2023-08-10 12:00"),
                }
            ]
        },
    ]


def _make_flowsheets():
    preadmission_readings = [
        ("11", "64", "2019-01-01"),
        ("14", "2400.5", "2023-07-01"),
        ("301070", "28", "2023-06-30 23:59"),
    ]
    admission_readings = [
        ("6", "98.6", "2023-08-10 08:00"),
        ("5", "120", "2023-08-10 08:00"),
        ("5", "150/95", "2023-08-10 12:00"),
        ("5", "190/120", "2023-08-10 12:00:01"),
        ("12305", "1+", "2023-08-10 09:00"),
        ("12305", "2+", "2023-08-10 09:00"),
        ("1020100688", "Low lying placenta", "2023-08-10 09:00"),
        ("1020100688", "No", "2023-08-10 10:00"),
        ("1020100687", "Placenta percreta", "2023-08-10 10:00"),
        ("1221", "100.5", "2023-08-10 13:00"),
        ("1221", "200.5", None),
        ("1221", "a lot", "2023-08-10 14:00"),
    ]
    return [
        make_flowsheet(1, None, preadmission_readings, "A"),
        make_flowsheet(2, TWINS, admission_readings, "A"),
    ]


def _make_orders():
    def make_transfusion(order_id, status, *scans):
        units = [
            {"blood_unit_num": unit, "blood_start_instant": at(f"2023-08-10 {time}")}
            for unit, time in scans
        ]
        rbc_order = {"pat_enc_csn_id": TWINS, "proc_id": "58666"}
        return rbc_order | {
            "order_proc_id": order_id,
            "order_status_c": status,
            "blood_admin": units,
        }

    return [
        make_lab_order(
            1,
            "A",
            "2023-07-01 00:00",
            [("93", "9.8"), ("4570", "10.2"), ("885", "90"), ("13385", "Positive")],
        ),
        make_lab_order(
            2, "A", "2023-06-30 23:59", [("244", "35"), ("13413", "AB NEG GEL")]
        ),
        make_lab_order(3, "A", "2023-08-01 00:00", [("13385", "Negative")]),
        make_lab_order(4, "A", "2023-08-10 15:59", [("93", "5")]),
        make_lab_order(
            5,
            "A",
            "2023-08-10 16:00",
            [("93", "9.8"), ("4570", "10.2"), ("13413", "ON")],
        ),
        make_lab_order(6, "A", "2023-08-12 12:59", [("93", "8.1")]),
        make_lab_order(7, "A", "2023-08-12 13:00", [("93", "6")]),
        {
            "order_proc": [
                make_transfusion(
                    8, "5", ("u1", "11:59"), ("u2", "12:00"), ("u2", "13:00")
                )
            ]
        },
        {
            "order_proc": [
                make_transfusion(9, "4", ("u3", "13:00")),
                make_transfusion(10, None, ("u4", "13:00")),
            ]
        },
        drug_order(
            1,
            TWINS,
            "drip",
            [
                ("6", "2023-08-10 10:00", "10", None),
                ("8", "2023-08-10 10:30", None, None),
            ],
            conc_name_c="81",
        ),
        drug_order(
            2,
            TWINS,
            "drip",
            [
                ("9", "2023-08-10 11:45", "4", None),
                ("9", "2023-08-10 12:30", "99", None),
            ],
        ),
        drug_order(3, TWINS, "drip", [("1", "2023-08-10 12:00", None, "10")]),
        drug_order(4, TWINS, "penicillin", [("1", "2023-08-10 09:00", None, "1")]),
    ]


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    codes = [
        make_master_code("payor", "7", parent="3"),
        make_master_code("or_proc", "cut", mapped=["59514", "59515"]),
        make_master_code("dx", "atony", mapped=["O72.1"]),
        make_master_code("dx", "fibroid", mapped=["d25.9"]),
        make_master_code("smoking", "1", "Never"),
        make_master_code("smoking", "2", "Daily"),
        make_master_code("anesthesia", "1", "Epidural"),
        make_master_code("anesthesia", "2", "General"),
        make_master_code("delivery_type", "5", "Repeat C-section"),
        make_master_code("generic", "1", "oxytocin in saline"),
        make_master_code("generic", "3015", "penicillin G"),
        make_master_code("medication", "drip", parent="1"),
        make_master_code(
            "medication", "penicillin", parent="3015", mapped=["4080000030"]
        ),
        rules(
            ("diagnosis", "prior_hemorrhage", "prefix", "O72."),
            ("diagnosis", "leiomyomas", "prefix", "D25."),
            ("lab", "hemoglobin", "exact", "93"),
            ("lab", "hemoglobin", "exact", "4570"),
            ("lab", "hematocrit", "exact", "244"),
            ("lab", "glucose", "exact", "885"),
        ),
    ]
    warehouse_dir = write_warehouse(
        tmp_path_factory.mktemp("ward"),
        *codes,
        *_make_registries(),
        *_make_flowsheets(),
        *_make_orders(),
    )
    return Study.open(spark, warehouse_dir)


@pytest.fixture(scope="module")
def stages(study):
    return compute_stages(study)


def get_twin_delivery_values(df, *columns):
    row = collect_by_key(df, "csn")[TWINS]
    return tuple(row[name] for name in columns)


def test_study_period_includes_start_and_excludes_end(stages):
    assert set(collect_by_key(stages["delivery_cohort"], "csn")) == {
        TWINS,
        SECOND,
        FIRST_DAY,
    }


def test_twin_births_aggregate_to_one_delivery_with_min_values(stages):
    cohort_df = stages["delivery_cohort"]
    assert get_twin_delivery_values(
        cohort_df, "delivery_time", "ob_del_blood_loss", "preterm"
    ) == (at("2023-08-10 12:00"), 900, 0)
    assert get_twin_delivery_values(
        cohort_df, "gest_age_weeks", "gest_age_days", "pat_age", "insurance"
    ) == (36, 0, 30, "Government")


def test_period_and_site_are_configurable(spark, study):
    site = Site.from_json(
        '{"registry": {"insurance": {"Government": [], "State plan": ["3"]}}}'
    )
    period = StudyPeriod(date(2023, 8, 1), date(2023, 9, 1))
    cohort_df = births.delivery_cohort(
        spark, study.source.folder, period=period, site=site
    )
    assert [(row.csn, row.insurance) for row in cohort_df.collect()] == [
        (TWINS, "State plan")
    ]


@pytest.mark.parametrize("staging", ["lazy", "cache"])
def test_study_accepts_dict_of_dataframes(spark, study, staging):
    study_from_dfs = Study(spark, dict(study.tables), staging=staging)
    assert get_twin_delivery_values(
        medications.predelivery_doses.on(study_from_dfs), "oxytocin_total"
    ) == (21,)
    study_from_dfs.deliveries.unpersist()


def test_race_codes_in_same_group_are_not_labeled_multiple(stages):
    assert sorted(stages["race_ethnicity"].collect()) == [
        ("A", "Asian", "Hispanic"),
        ("B", "Multiple", None),
    ]


def test_prior_admissions_are_filtered_by_patient_status(stages):
    assert set(collect_by_key(stages["prior_admissions"], "csn", "prior_csn")) == {
        (TWINS, 50)
    }


def test_history_per_patient_and_per_delivery(study, stages):
    assert {row.csn: row.tobacco_use for row in stages["social_history"].collect()} == {
        TWINS: "Never",
        FIRST_DAY: None,
    }
    assert {
        row.csn: row.ob_parity for row in stages["obstetric_history"].collect()
    } == {SECOND: 2, FIRST_DAY: -1}
    history_by_csn = {
        row.csn: (row.tobacco_use, row.ob_parity)
        for row in history.history_as_of_delivery.on(study).collect()
    }
    assert history_by_csn == {
        TWINS: ("Daily", None),
        SECOND: ("Daily", 3),
        FIRST_DAY: (None, None),
    }


def test_current_cesarean_counts_as_prior_unless_strict(study, stages):
    assert get_twin_delivery_values(stages["prior_cesarean_count"], "prior_cd_cpt") == (
        2,
    )
    strict_df = history.strict_prior_cesareans.on(study)
    assert get_twin_delivery_values(
        strict_df, "prior_cesareans", "same_day_cesareans", "days_since_last"
    ) == (1, 1, 1095)


def test_diagnoses_count_only_strictly_before_delivery(study, stages):
    def collect_flags(df):
        return {row.csn: (row.prior_hemorrhage, row.leiomyomas) for row in df.collect()}

    assert collect_flags(stages["diagnosis_flags"]) == {TWINS: (0, 0), SECOND: (1, 0)}
    assert collect_flags(diagnoses.diagnosis_flags.on(study, zero_fill=True))[
        FIRST_DAY
    ] == (0, 0)


def test_site_supports_case_insensitive_matching(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path,
        mother("A"),
        make_delivery(
            1, "A", "2023-08-10 12:00", {"dx_ids": ["fibroid"]}, ob_del_deliv_meth_c="8"
        ),
        make_flowsheet(
            1,
            1,
            [
                ("1020100688", "PLACENTA PREVIA", "2023-08-10"),
                ("1020100682", "yES", "2023-08-10"),
            ],
        ),
        make_lab_order(
            1, "A", "2023-08-01", [("13385", "POSITIVE"), ("13413", "ab pos")]
        ),
        drug_order(1, 1, "drip", [("1", "2023-08-10 09:00", None, "1")]),
        make_master_code("dx", "fibroid", mapped=["d25.9"]),
        make_master_code("delivery_type", "8", "C-SECTION"),
        make_master_code("generic", "1", "Oxytocin"),
        make_master_code("medication", "drip", parent="1"),
        rules(("diagnosis", "leiomyomas", "prefix", "D25.")),
    )
    features_df = delivery_feature_table(
        spark, warehouse_dir, site=Site.from_json('{"ignore_case": true}')
    )
    [row] = features_df.collect()
    assert (
        row.leiomyomas
        == row.cesarean_delivery
        == row.checklist_placenta_previa
        == row.gbs
        == row.oxytocin
        == 1
    )
    assert (row.blood_type, row.rh_factor, row.fibroids) == ("AB", "Positive", "yES")
    assert "collate" not in features_df.schema.simpleString()


def test_vitals_window_includes_delivery_time(study, stages):
    vitals_df = stages["admission_vitals"]
    assert get_twin_delivery_values(vitals_df, "first_sbp", "max_sbp", "min_dbp") == (
        None,
        150,
        95,
    )
    assert get_twin_delivery_values(
        vitals_df, "first_temp", "max_temp", "dtr_lle", "dtr_rle"
    ) == ("98.6", 99, "2+", None)
    assert get_twin_delivery_values(
        flowsheet.admission_vitals.on(study, whole=False), "max_temp"
    ) == (Decimal("98.6"),)


def test_weight_and_bmi_expire_but_height_does_not(stages):
    actual = get_twin_delivery_values(
        stages["preadmission_vitals"], "first_height", "first_weight", "first_bmi"
    )
    assert actual == ("64", pytest.approx(2401 * 0.0283495), None)


def test_checklist_grades_and_flags(stages):
    actual = get_twin_delivery_values(
        stages["nursing_checklist"],
        "placenta_previa",
        "prior_hemorrhage",
        "family_hx",
        "placenta_percreta",
    )
    assert actual == (2, None, 0, 1)


def test_blood_loss_is_rounded_before_summing(study, stages):
    assert get_twin_delivery_values(stages["blood_loss_totals"], "ebl", "tbl") == (
        302,
        0,
    )
    assert get_twin_delivery_values(
        flowsheet.blood_loss_totals.on(study, whole=False), "ebl"
    ) == (301,)


def test_labs_default_to_string_comparison_and_calendar_boundary_expiry(study, stages):
    analytes = ("hemoglobin", "hematocrit", "glucose")
    assert get_twin_delivery_values(stages["predelivery_labs"], *analytes) == (
        "9.8",
        None,
        None,
    )
    numeric_df = labs.predelivery_labs.on(study, numeric=True, counting="elapsed")
    assert get_twin_delivery_values(numeric_df, *analytes) == (
        Decimal("10.2"),
        35,
        None,
    )
    assert get_twin_delivery_values(stages["pregnancy_labs"], "gbs") == (1,)


def test_postpartum_lab_window_spans_4_to_48_hour_boundaries(study, stages):
    first_time = at("2023-08-10 16:00")
    last_time = at("2023-08-12 12:59")
    string_results = {
        row.result_date: row.pp_hemoglobin
        for row in stages["postpartum_labs"].collect()
    }
    assert string_results == {first_time: "10.2", last_time: "8.1"}
    assert collect_by_key(labs.postpartum_labs.on(study, numeric=True), "result_date")[
        first_time
    ].pp_hemoglobin == Decimal("9.8")


def test_blood_type_with_and_without_delivery_cutoff(study, stages):
    assert get_twin_delivery_values(
        stages["blood_type"], "blood_type", "rh_factor"
    ) == ("O", "Negative")
    predelivery_df = blood_bank.blood_type_before_delivery.on(study)
    groups_by_csn = {
        row.csn: (row.groups_seen, row.conflicting) for row in predelivery_df.collect()
    }
    assert groups_by_csn == {
        TWINS: (["AB"], 0),
        SECOND: (["AB", "O"], 1),
        FIRST_DAY: ([], 0),
    }


def test_counts_distinct_units_transfused_after_delivery(stages):
    assert get_twin_delivery_values(stages["transfusion_units"], "rbc", "ffp") == (1, 0)


def test_predelivery_and_postpartum_doses(stages):
    assert get_twin_delivery_values(
        stages["medication_flags"], "oxytocin", "antibiotic"
    ) == (1, 0)
    # 30 minutes at 10 mL/h and 2 units/mL, 15 minutes at 4 mL/h, and one dose exactly at delivery time.
    assert get_twin_delivery_values(
        stages["predelivery_doses"], "oxytocin_total", "magnesium_total"
    ) == (10 + 1 + 10, None)
    # The dose at delivery time counts toward both totals; the infusion with no stop time adds nothing here.
    assert get_twin_delivery_values(
        stages["postpartum_doses"], "oxytocin_total_postpartum", "txa_postpartum"
    ) == (10, 0)


def test_matrix_fans_out_per_baby_and_postpartum_lab(study, stages):
    matrix_df = assemble_matrix(stages, study.site)
    assert len(set(matrix_df.columns)) == len(matrix_df.columns) == 177
    actual = sorted(
        (row.cesarean_delivery, row.pp_hemoglobin)
        for row in matrix_df.collect()
        if row.csn == TWINS
    )
    assert actual == [(0, "10.2"), (0, "8.1"), (1, "10.2"), (1, "8.1")]


def test_matrix_with_single_row_per_delivery(study, stages):
    rows_by_csn = collect_by_key(
        assemble_matrix(stages, study.site, single_row=True, own_admissions=True), "csn"
    )

    def get_values(column):
        return [rows_by_csn[csn][column] for csn in (TWINS, SECOND, FIRST_DAY)]

    assert get_values("pp_hemoglobin") == ["8.1", None, None]
    assert get_values("cesarean_delivery") == get_values("prior_hosp") == [1, 0, 0]
    assert (
        get_values("epidural_analgesia")
        == get_values("prior_preterm_birth")
        == [0, 1, 0]
    )
    assert get_values("general_anesthesia") == [0, 0, 1]
    assert get_values("height") == ["64", "64", None]
    assert get_values("prior_hemorrhage") == [0, 1, None]
    assert get_values("gbs") == [1, 1, 0]
    assert get_values("invasive_placentation") == [0, 0, 0]
    assert get_values("oxytocin_total_postpartum") == [10, 0, 0]
