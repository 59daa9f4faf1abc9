"""Hand-computed test cases for the jobs that build flowsheet, lab, diagnosis and medication timelines."""

from __future__ import annotations

from decimal import Decimal

from natalytics import Study
from natalytics.features import diagnoses, event_log, flowsheet, labs, medications
from natalytics.monitoring import infusions, orders
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tests.ward import NOON, born, drug, after_noon, make_problem_list
from tests.warehouses import (
    at,
    drug_order,
    make_master_code,
    make_df,
    make_lab_order,
    rules,
    make_flowsheet,
)


def hour(offset):
    return at(after_noon(offset))


def test_contiguous_infusions_merge_into_one_course(run, either_path):
    courses_df = run(
        infusions.infusion_courses,
        drug("9"),
        drug_order(
            1,
            1,
            "m9",
            [
                ("6", NOON, "2", None),
                ("9", after_noon(1), "4", None),
                ("8", after_noon(2), "9", None),
            ],
        ),
        drug_order(
            2, 1, "m9", [("6", after_noon(2), "3", None)], order_end_time=hour(3)
        ),
        drug_order(
            3,
            1,
            "m9",
            [("6", after_noon(3), "0", None), ("6", after_noon(4), "1", None)],
            order_end_time=hour(5),
        ),
        drug_order(
            4, 1, "m9", [("6", after_noon(5), "7", None)], order_end_time=hour(5)
        ),
        drug_order(5, 1, "m9", [("6", NOON, "8", None)]),
    )
    assert sorted(collect_rows(courses_df)) == [
        (1, "9", hour(0), hour(3), 3, 2, 4),
        (1, "9", hour(4), hour(5), 1, 1, 1),
    ]


def test_vitals_during_infusion_includes_interval_start_and_excludes_end(
    run, either_path
):
    readings = [
        ("8", "80.5", NOON),
        ("301240", "90", after_noon(0, 59)),
        ("8", "x", NOON),
        ("9", "11.5", after_noon(1)),
    ]
    vitals_flowsheet = make_flowsheet(1, 1, [*readings, ("10", "85", after_noon(2))])
    actions = [("6", NOON, "2", None), ("9", after_noon(1), "4", None)]
    drug_orders = (
        drug_order(order_id, 1, f"m{order_id}", actions, order_end_time=hour(2))
        for order_id in (1, 2)
    )
    result_df = run(
        infusions.vitals_during_infusion,
        drug("1", "oxytocin"),
        drug("2", "Oxytocin"),
        *drug_orders,
        vitals_flowsheet,
        vitals_flowsheet,
    )
    assert sorted(collect_rows(result_df)) == [
        (1, 1, 1, hour(0), hour(1), 2, 85.25, None, None),
        (1, 2, 1, hour(1), hour(2), 0, None, 11.5, None),
    ]


def test_order_chains_resolve_roots_and_detect_missing_parents_and_cycles(run):
    parent_by_order = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 6, 7: 8, 8: 7, 9: 8}
    order_rows = [
        {"order_proc_id": order_id, "parent_order_id": parent_id}
        for order_id, parent_id in parent_by_order.items()
    ]
    assert sorted(
        collect_rows(run(orders.order_chain_roots, {"order_proc": order_rows}))
    ) == [
        *[(1, 1, 0, "complete"), (2, 1, 1, "complete"), (3, 1, 2, "complete")],
        *[(4, 4, 0, "broken"), (5, 4, 1, "broken")],
        *[(order_id, None, None, "loop") for order_id in (6, 7, 8, 9)],
    ]


def test_blood_pressure_splits_on_first_slash(run):
    expected_by_text = {
        "118 / 76": (118, 76),
        "90/palp": (90, None),
        "122/78/93": (122, None),
        "99.5/-0.5": (100, -1),
    }
    expected_by_text |= dict.fromkeys(["120", None], (None, None))
    vitals_flowsheet = make_flowsheet(
        1, None, [*(("5", text, None) for text in expected_by_text), ("8", "1/2", NOON)]
    )
    rows_by_key = collect_by_key(
        run(flowsheet.blood_pressure_readings, vitals_flowsheet, vitals_flowsheet),
        "line_no",
        "measure",
    )
    pairs = [
        (
            rows_by_key[line_no, "systolic"].reading,
            rows_by_key[line_no, "diastolic"].reading,
        )
        for line_no in range(1, 7)
    ]
    assert (pairs, len(rows_by_key)) == (list(expected_by_text.values()), 12)


def test_item_summary_breaks_timestamp_ties_by_flowsheet_then_line(run, either_path):
    second_flowsheet = make_flowsheet(
        2,
        1,
        [
            ("8", "9.5", NOON),
            ("8", "100", after_noon(1)),
            ("8", None, after_noon(1)),
            ("8", "1", None),
        ],
    )
    summary_df = run(
        flowsheet.encounter_item_summary,
        second_flowsheet,
        second_flowsheet,
        make_flowsheet(1, 1, [("8", "refused", NOON)]),
    )
    assert collect_rows(summary_df) == [
        (1, "8", 4, 2, hour(0), "refused", hour(1), None, 9.5, 100)
    ]


def test_anesthesia_administrations_include_all_given_doses_regardless_of_time(run):
    anesthetic_order = drug_order(
        1,
        1,
        "m11025",
        [
            ("1", NOON, None, "1"),
            ("124", after_noon(99), None, "1"),
            ("7", NOON, None, "1"),
        ],
    )
    unrelated_orders = drug_order(2, 1, "m9", [("1", NOON, None, "1")]), drug_order(
        3, 2, "m11025", [("1", NOON, None, "1")]
    )
    duplicate_dose = {"mar_admin_info": anesthetic_order["mar_admin_info"][:1]}
    result_df = run(
        medications.anesthesia_administrations,
        born(1),
        drug("11025"),
        drug("9"),
        anesthetic_order,
        duplicate_dose,
        *unrelated_orders,
    )
    assert collect_rows(result_df) == [(1, "1", 1, None, "a drug")] * 3


def test_administration_intervals_sort_by_time_then_line_and_count_minute_boundaries(
    run, either_path
):
    action_times = [
        ("c", after_noon(0, 1)),
        ("a", after_noon(0, 0, 59)),
        (None, after_noon(0, 0, 59)),
    ]
    mar_rows = drug_order(
        1, 1, "m", [(action, time, None, None) for action, time in action_times]
    )["mar_admin_info"]
    intervals_df = run(
        medications.administration_intervals, {"mar_admin_info": mar_rows * 2}
    )
    actual = collect_rows(
        intervals_df.select("sequence_no", "line_no", "next_action_c", "minutes")
    )
    assert sorted(actual) == [(1, 2, None, 0), (2, 3, "c", 1), (3, 1, None, None)]


def test_diagnosis_events_union_encounter_and_problem_list_sources(run):
    day = "2023-08-10"
    events_df = run(
        diagnoses.diagnosis_events,
        make_master_code("dx", "a", mapped=["I10", "i10", None]),
        make_master_code("dx", "b", mapped=["I10", "E66"]),
        born(1, {"dx_ids": ["a", "a", "unknown"]}),
        make_problem_list(
            ("1", "b", day), ("1", "b", day), ("1", "a", None), (None, "a", day)
        ),
    )
    expected = [("E66", 1, 0), ("I10", 1, 1), ("i10", 0, 1)]
    assert sorted(collect_rows(events_df)) == [
        ("1", at(day), *event) for event in expected
    ]


def test_phenotype_matching_ignores_only_ascii_case_and_uses_preadmission_diagnoses(
    run, either_path
):
    rule_specs = [
        ("fat", "prefix", " e66"),
        ("fat", "exact", "E66.1"),
        ("any", "prefix", ""),
        ("accent", "exact", "É1"),
    ]
    problems = [
        (" e66.1 ", "2023-01-01"),
        ("E66.1", "2023-02-01"),
        ("é1", "2023-08-09"),
        ("E66.9", "2023-08-10"),
    ]
    hits_df = run(
        diagnoses.phenotype_hits_at_admission,
        born(1),
        rules(*(("phenotype", *spec) for spec in rule_specs)),
        *(make_master_code("dx", code, mapped=[code]) for code, _ in problems),
        make_problem_list(*(("1", *problem) for problem in problems)),
    )
    first_date = at("2023-01-01")
    assert sorted(collect_rows(hits_df)) == [
        (1, "any", 2, first_date, at("2023-08-09")),
        (1, "fat", 1, first_date, at("2023-02-01")),
    ]


def test_predelivery_labs_flag_mismatch_between_string_and_numeric_max(
    run, either_path
):
    labs_df = run(
        labs.predelivery_labs_numeric,
        born(1),
        rules(
            ("lab", "hemoglobin", "prefix", "h"),
            ("lab", "glucose", "prefix", "g"),
            ("lab", "k", "exact", "k"),
        ),
        make_lab_order(1, "1", "2023-06-30 23:59", [("h3", "20")]),
        make_lab_order(2, "1", "2023-07-01 00:00", [("h1", "9.8"), ("k", "4")]),
        make_lab_order(3, "1", after_noon(-24, -1), [("g1", "300")]),
        make_lab_order(4, "1", after_noon(-24), [("g2", "90")]),
        make_lab_order(5, "1", NOON, [("h2", "5"), ("h2", "10.2"), ("k", None)]),
        make_lab_order(6, "1", after_noon(seconds=1), [("h1", "7")]),
    )
    expected_hemoglobin = (
        1,
        "hemoglobin",
        2,
        "9.8",
        Decimal("9.8"),
        Decimal("10.2"),
        1,
    )
    assert sorted(collect_rows(labs_df)) == [
        (1, "glucose", 1, "90", 90, 90, 0),
        expected_hemoglobin,
        (1, "k", 1, None, None, None, 0),
    ]


def test_lookback_windows_by_calendar_boundaries_and_elapsed_time(run, either_path):
    recent_times = [
        after_noon(seconds=1),
        after_noon(-24),
        after_noon(-24, -59),
        after_noon(-25),
    ]
    times = [
        *recent_times,
        "2023-07-01",
        "2023-06-10 12:01",
        "2023-06-10 12:00",
        "2022-10-10 12:01",
        "2022-10-10 12:00",
    ]
    lab_orders = (
        make_lab_order(order_id, "1", time, [("k", "4")])
        for order_id, time in enumerate(times)
    )
    result_df = run(
        labs.lab_recency_windows,
        born(1),
        rules(("lab", "k", "exact", "k")),
        *lab_orders,
    )
    expected = [
        ("k", "24 hours", 1, 2, 1, 1),
        ("k", "1 month", 4, 5, 1, 1),
        ("k", "9 months", 6, 7, 1, 1),
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_purchase_anchor_windows_count_hour_boundaries(spark):
    events_by_user = {
        1: [
            (1, "2024-01-09 23:59", "purchase", 1.0),
            (2, "2024-01-11 10:59", "purchase", 2.0),
            (3, "2024-01-01", "view", float("nan")),
            (5, "2024-01-02", "view", 1.0),
            (4, "2024-01-02", "view", 9.0),
            (6, "2024-01-11 10:59", "view", 4.0),
            (6, "2024-01-11 10:59", "view", 3.0),
            (7, "2024-01-11 11:00", "view", 99.0),
            (8, "2024-01-10 10:00", "error", None),
            (9, "2024-01-11 13:59", "purchase", 1000.0),
            *[(10, "2024-01-11 14:00", "purchase", 10.0)] * 2,
            (11, "2024-01-13 10:59", "purchase", float("inf")),
            (12, "2024-01-13 11:00", "purchase", 1000.0),
        ],
        2: [
            (13, "2024-01-10", "purchase", None),
            (14, "2024-01-09", "click", 7.0),
            (15, "2024-01-10", "click", None),
            (16, "2024-01-08 23:59", "error", 1.0),
            (17, None, "view", 5.0),
        ],
        3: [(18, "2024-01-12", "Purchase", 1.0)],
        None: [(19, "2024-01-12", "purchase", 1.0)],
    }
    rows = [
        (user_id, event_id, ts and at(ts), *rest)
        for user_id, user_events in events_by_user.items()
        for event_id, ts, *rest in user_events
    ]
    events_df = make_df(
        spark,
        rows,
        "user_id long, event_id long, ts timestamp_ntz, event_type string, value double",
    )
    assert sorted(
        collect_rows(
            event_log.purchase_anchor_features.on(Study(spark, {"events": events_df}))
        )
    ) == [
        (1, at("2024-01-11 10:59"), 9.0, 4.0, 1.0, 9.0, 4.0, 1, 3, 20.0),
        (2, at("2024-01-10"), None, None, None, None, 7.0, 0, 0, 0.0),
    ]
