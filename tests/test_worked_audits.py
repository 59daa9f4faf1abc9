"""Hand-computed test cases for each boundary condition and tie-breaking rule of the data quality reports."""

from __future__ import annotations

import math

import pytest

from natalytics import Site
from natalytics.quality import cohort_checks, integrity, localization, validation
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tests.ward import NOON, born, drug, after_noon, make_problem_list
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
)


def test_cohort_attrition_excludes_one_record_per_criterion(run):
    attrition_df = run(
        cohort_checks.cohort_attrition,
        born(1, ob_delivery_date=at("2023-07-06")),
        make_birth_record(1, NOON, record=11),
        born(2, ob_del_epis_type_c=None),
        born(3, ob_delivery_date=at("2024-02-01")),
        make_birth_record(4, NOON),
        make_delivery(5, "nobody", NOON),
        born(6, ob_del_birth_dttm=None),
    )
    assert sorted(collect_rows(attrition_df)) == [
        (1, "all_records", 7, 6, 0),
        (2, "delivery_type", 6, 5, 1),
        (3, "in_period", 5, 4, 1),
        (4, "encounter_found", 4, 3, 1),
        (5, "patient_found", 3, 2, 1),
        (6, "birth_time_known", 2, 1, 1),
    ]


def test_delivery_record_audit_flags_only_values_beyond_thresholds(run):
    valid_fields = {"loss": "300", "ob_hx_gest_age": 140}
    findings = run(
        cohort_checks.delivery_record_audit,
        born(
            1,
            {"hosp_admsn_time": at(NOON), "hosp_disch_time": at(NOON)},
            **valid_fields,
        )
        | mother("1", "2011-08-10"),
        born(2, loss="0", ob_hx_gest_age=308) | mother("2", "1962-08-11"),
        born(3, loss="0", ob_hx_gest_age=139) | mother("3", "2011-08-11"),
        born(4, loss="0", ob_hx_gest_age=309) | mother("4", "1962-08-10"),
        born(5, {"hosp_disch_time": at("2023-08-09")}, **valid_fields),
        born(6, {"hosp_admsn_time": None}, ob_del_birth_dttm=None),
        born(7, **valid_fields),
        make_birth_record(7, NOON, record=71),
        make_delivery(8, "7", NOON, **valid_fields),
        make_birth_record(8, NOON, record=81, loss="301"),
    ).collect()
    assert {
        row.csn: {other.finding for other in findings if other.csn == row.csn}
        for row in findings
    } == {
        3: {"implausible_age", "implausible_gestation"},
        4: {"implausible_age", "implausible_gestation"},
        5: {"discharge_before_admission", "birth_outside_stay"},
        6: {"no_admission_time", "no_delivery_time", "no_recorded_loss"},
        7: {"several_births", "repeat_patient"},
        8: {"several_births", "repeat_patient", "conflicting_loss"},
    }


def test_source_reference_audit_matches_keys_exactly_within_category(run):
    problems = [("A", "d"), ("a", "m"), ("a", "m"), ("", None), (None, "d")]
    codes = make_master_code("dx", "d"), make_master_code("medication", "m")
    audit_df = run(
        integrity.source_reference_audit,
        mother("A"),
        *codes,
        make_problem_list(*((*row, NOON) for row in problems)),
    )
    counts_by_foreign_key = {
        foreign_key: counts for foreign_key, *counts in collect_rows(audit_df)
    }
    assert (
        counts_by_foreign_key.pop("problem_list.pat_id"),
        counts_by_foreign_key.pop("problem_list.dx_id"),
    ) == ([5, 1, 3, 2], [5, 1, 2, 1])
    assert list(counts_by_foreign_key.values()) == [[0, 0, 0, 0]] * 12


def test_unreadable_value_report_counts_parse_failures(run):
    values = [
        ("5", "118 / 76"),
        ("5", "120"),
        ("5", "90/palp"),
        ("5", "120"),
        ("5", None),
        ("8", " 72"),
        ("8", ""),
    ]
    flowsheet = make_flowsheet(
        1, 1, [(item, value, NOON) for item, value in [*values, ("880002", "a note")]]
    )
    lab_order = make_lab_order(
        1, "1", NOON, [("10", ">200"), ("10", "7"), ("20", "POS")]
    )
    lab_rules = rules(("lab", "k", "exact", "10"), ("lab", "na", "prefix", "1"))
    assert sorted(
        collect_rows(
            run(
                integrity.unreadable_value_report,
                flowsheet,
                flowsheet,
                lab_order,
                lab_rules,
            )
        )
    ) == [
        ("flowsheet_meas", "5", "120", 2, 0.5),
        ("flowsheet_meas", "5", "90/palp", 1, 0.25),
        ("flowsheet_meas", "8", "", 1, 0.5),
        ("order_results", "10", ">200", 1, 0.5),
    ]


def test_quantiles_include_duplicates_and_are_not_rounded(run):
    pulses = [
        ("8", value, NOON)
        for value in ["60.5"] * 40 + ["80"] * 20 + ["99.25"] * 40 + ["refused"]
    ]
    quantiles_df = run(
        integrity.approx_measure_quantiles,
        make_flowsheet(1, 1, pulses),
        make_flowsheet(1, 1, pulses),
    )
    assert collect_rows(quantiles_df) == [
        ("flowsheet_meas", "8", 200, 60.5, 99.25, 60.5, 60.5, 80, 99.25, 99.25)
    ]


def test_unmapped_code_report_ranks_ties_equally_with_gaps(run):
    lab_order = make_lab_order(
        1,
        "1",
        NOON,
        [(component, "1") for component in ["10", "a", "a", "b", "b", "c", None]],
    )
    report_df = run(
        localization.unmapped_code_report,
        rules(("lab", "k", "exact", "10")),
        lab_order,
        lab_order,
        drug("1182"),
        drug_order(
            1,
            1,
            "m1182",
            [("6", NOON, "5", None), ("8", after_noon(1), "0", None)],
            conc_name_c="99",
        ),
        drug_order(2, 1, "other", [("1", NOON, None, "1")], conc_name_c="98"),
        make_master_code("dx", "coded", mapped=["I10"]),
        make_master_code("dx", "blank", mapped=[None]),
        born(1, {"dx_ids": ["coded", "blank", "blank", None]}),
    )
    assert sorted(collect_rows(report_df)) == [
        ("action", "8", 1, 1),
        ("component", "a", 2, 1),
        ("component", "b", 2, 1),
        ("component", "c", 1, 3),
        ("concentration", "99", 1, 1),
        ("diagnosis", "blank", 1, 1),
        ("medication", "other", 1, 1),
    ]


def test_rule_is_needed_only_if_it_uniquely_matches_a_code_within_its_feature(run):
    rule_specs = [
        ("f", "prefix", "O7"),
        ("f", "exact", "O72.1"),
        ("f", "exact", "o72.1"),
        *[("g", "exact", "O70")] * 2,
    ]
    coverage_df = run(
        localization.code_rule_coverage,
        rules(
            *(("diagnosis", *spec) for spec in rule_specs), ("lab", "k", "exact", "O70")
        ),
        make_master_code("dx", "both", mapped=["O72.1", "O70"]),
        make_master_code("dx", "one", mapped=["O72.1"]),
        make_problem_list(
            ("A", "both", NOON),
            ("A", "one", NOON),
            ("A", "one", after_noon(24)),
            ("B", "one", NOON),
        ),
    )
    assert [row[5:] for row in sorted(collect_rows(coverage_df))] == [
        (4, 2, 2, 1, "needed"),
        (3, 2, 1, 0, "redundant"),
        (0, 0, 0, 0, "dead"),
        *[(1, 1, 1, 0, "redundant")] * 2,
    ]


def test_birth_time_cutoff_is_inclusive_for_answers_and_exclusive_for_diagnoses(run):
    answers = {
        1: ("Yes", NOON),
        2: ("Yes", NOON),
        3: ("yes", NOON),
        4: ("No", NOON),
        5: ("Yes", after_noon(seconds=1)),
    }
    report_df = run(
        validation.checklist_diagnosis_agreement,
        rules(("diagnosis", "polyhydramnios", "prefix", "O40")),
        make_master_code("dx", "d", mapped=["O40.1"]),
        make_problem_list(("1", "d", after_noon(seconds=-1)), ("2", "d", NOON)),
        *(
            born(csn) | make_flowsheet(csn, csn, [("1020100685", *answer)])
            for csn, answer in answers.items()
        ),
    )
    metrics_by_factor = {
        factor: metrics for factor, *metrics in collect_rows(report_df)
    }
    assert metrics_by_factor.pop("polyhydramnios") == pytest.approx(
        [1, 1, 0, 2, 0.75, 0.5]
    )
    assert list(metrics_by_factor.values()) == [[0, 0, 0, 0, None, None]] * 6


def test_outcome_code_validation_blood_loss_threshold_is_inclusive(run):
    report_df = run(
        validation.outcome_code_validation,
        make_master_code("dx", "dotted", mapped=["O72.1"]),
        make_master_code("dx", "bare", mapped=["O72"]),
        born(1, {"dx_ids": ["dotted"]}, loss="1000"),
        born(2, {"dx_ids": ["bare"]}, loss="500"),
        born(3, loss="499.99") | make_problem_list(("3", "dotted", NOON)),
        born(4, {"dx_ids": ["dotted"]}),
    )
    expected_other = [
        (500, 1, 0, 1, 1, 0.5, 1.0, 1.0),
        (1000, 1, 0, 0, 2, 1.0, 1.0, 1.0),
        (1500, 0, 1, 0, 2, None, 2 / 3, 0.0),
    ]
    expected_cesarean = [
        (threshold, "cesarean", 0, 0, 0, 0, None, None, None)
        for threshold in (500, 1000, 1500)
    ]
    assert_same_rows(
        collect_rows(report_df),
        [(threshold, "other", *metrics) for threshold, *metrics in expected_other]
        + expected_cesarean,
    )


def test_leakage_report_counts_encounter_diagnosis_as_new_unless_previously_recorded(
    run,
):
    report_df = run(
        validation.diagnosis_leakage_report,
        rules(("diagnosis", "prior_hemorrhage", "prefix", "O72.")),
        make_master_code("dx", "d", mapped=["O72.1"]),
        *(
            born(csn, {"dx_ids": ["d"]}, loss=loss)
            for csn, loss in enumerate(["200", "1000", "999", None], 1)
        ),
        make_problem_list(("1", "d", "2023-08-09")),
    )
    assert collect_rows(report_df) == [("prior_hemorrhage", 4, 3, 0.75, 0, 0.5)]


def test_bias_and_limits_of_agreement(run):
    losses = {1: ("900", "1000"), 2: ("1000", "1300"), 3: (None, "50")}
    deliveries = (
        born(csn, loss=loss) | make_flowsheet(csn, csn, [("1221", charted_loss, NOON)])
        for csn, (loss, charted_loss) in losses.items()
    )
    [(mode, *metrics)] = collect_rows(
        run(validation.loss_source_agreement, *deliveries, born(4, loss="100"))
    )
    margin = 1.96 * 100 * math.sqrt(2)
    assert (mode, metrics) == (
        "other",
        pytest.approx([2, 200, 200 - margin, 200 + margin, 1, 1, 0, 0, 0], abs=0.01),
    )


def test_dose_unit_audit_deduplicates_single_doses(run):
    def make_order_with_duplicate_doses(order_id, unit, amounts):
        tables = drug_order(
            order_id,
            1,
            "m957",
            [("1", NOON, None, amount) for amount in amounts] + [("6", NOON, "5", "9")],
        )
        return tables | {
            "mar_admin_info": [
                row | {"dose_unit_c": unit} for row in tables["mar_admin_info"]
            ]
            * 2
        }

    orders = make_order_with_duplicate_doses(
        1, "mcg", ["200", "800", "800"]
    ), make_order_with_duplicate_doses(2, "mg", ["1"])
    audit_df = run(localization.dose_unit_audit, born(1), drug("957"), *orders)
    assert sorted(collect_rows(audit_df)) == [
        ("cytotec", "mcg", 3, 1, 200, 800, 0.75),
        ("cytotec", "mg", 1, 1, 1, 1, 0.25),
    ]


@pytest.mark.filterwarnings("ignore:.*has no rules")
def test_feature_completeness_counts_multi_row_delivery_once(run):
    lab_orders = [
        make_lab_order(
            hours, "1", after_noon(hours), [(Site().labs.hemoglobin[0], str(hours))]
        )
        for hours in (5, 6)
    ]
    report_df = run(
        cohort_checks.feature_completeness,
        born(1),
        born(2),
        born(3, ob_del_birth_dttm=None),
        *lab_orders,
    )
    rows_by_key = collect_by_key(report_df, "column_name", "delivery_month")
    assert len(rows_by_key) == 2 * 176
    assert rows_by_key["delivery_time", "2023-08"][2:] == (2, 2, 1, 0)
    assert rows_by_key["pp_hemoglobin", "2023-08"][2:] == (2, 1, 0.5, 1)
    assert rows_by_key["delivery_time", "unknown"][2:] == (1, 0, 0, 0)
