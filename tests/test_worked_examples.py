"""Hand-computed test cases for each boundary condition and tie-breaking rule of the outcome and monitoring jobs."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from natalytics.analysis.discovery import make_hypergeometric_sf
from natalytics.analysis.follow_up import readmission_curve
from natalytics.analysis.outcomes import hemoglobin_drop, hemorrhage_outcomes
from natalytics.analysis.response import hemorrhage_response_times
from natalytics.analysis.risk_factors import risk_factor_odds_ratios
from natalytics.features.births import delivery_details
from natalytics.monitoring.orders import massive_transfusion
from natalytics.monitoring.vitals import (
    hourly_vitals_grid,
    severe_pressure_episodes,
    shock_index_peaks,
)
from tests.comparing import collect_by_key, collect_rows
from tests.ward import NOON, born, drug, after_noon
from tests.warehouses import (
    at,
    make_birth_record,
    drug_order,
    make_master_code,
    make_df,
    make_lab_order,
    rules,
    make_flowsheet,
)

DRUGS = [drug("1182"), drug("2263")]


def red_cells(order_id, csn, units, **columns):
    """Build a red cell transfusion order from (unit number, start time) scans."""
    scans = [
        {"blood_unit_num": unit, "blood_start_instant": at(time)}
        for unit, time in units
    ]
    row = {
        "order_proc_id": order_id,
        "pat_enc_csn_id": csn,
        "proc_id": "58666",
        "order_status_c": "5",
    }
    return {"order_proc": [row | {"blood_admin": scans} | columns]}


def test_hemorrhage_outcomes(run):
    boundary_flowsheet = make_flowsheet(
        3,
        3,
        [
            ("1221", "499.5", NOON),
            ("8605", "500", after_noon(24)),
            ("25204", "900", NOON),
        ],
    )
    outcomes_df = run(
        hemorrhage_outcomes,
        *DRUGS,
        make_master_code("dx", "atony", mapped=["O72.1"]),
        make_master_code("dx", "longer", mapped=["O72.10"]),
        born(1, {"dx_ids": ["atony"]}, loss="1000"),
        born(2, {"dx_ids": ["atony"]}, loss="999.99"),
        make_flowsheet(
            2,
            2,
            [
                ("1221", "5000", after_noon(seconds=-1)),
                ("1221", "5000", after_noon(24, seconds=1)),
            ],
        ),
        born(3, {"dx_ids": ["longer"]}),
        boundary_flowsheet,
        boundary_flowsheet,
        drug_order(
            1,
            3,
            "m1182",
            [("1", after_noon(24, seconds=1), None, "1"), ("7", NOON, None, "1")],
        ),
        born(4),
        red_cells(
            1,
            4,
            [
                ("u1", NOON),
                ("u1", after_noon(1)),
                (None, NOON),
                ("u2", after_noon(seconds=-1)),
            ],
        ),
        drug_order(2, 4, "m1182", [("1", after_noon(24), None, "1")]),
        born(5),
        red_cells(2, 5, [("u3", NOON)], order_status_c="4"),
        red_cells(3, 5, [("u4", NOON)], order_status_c=None),
        red_cells(4, 5, [("u5", NOON)], future_or_stand="S"),
        born(6, ob_del_birth_dttm=None),
        make_flowsheet(6, 6, [("1221", "5000", NOON)]),
    )
    assert collect_rows(outcomes_df.sort("csn")) == [
        (1, 1000, None, 0, 0, 1, 1, 1),
        (2, Decimal("999.99"), None, 0, 0, 1, 0, 0),
        (3, None, 1000, 0, 0, 0, 1, 0),
        (4, None, None, 1, 1, 0, 1, 1),
        (5, None, None, 0, 0, 0, 0, 0),
        (6, None, None, 0, 0, 0, 0, 0),
    ]


def test_hemoglobin_drop(run):
    drops_df = run(
        hemoglobin_drop,
        born(1),
        make_lab_order(11, "1", NOON, [("93", "14")]),
        make_lab_order(
            12, "1", NOON, [("93", "13"), ("4570", "12"), ("93", "25.1"), ("244", "20")]
        ),
        make_lab_order(13, "1", after_noon(3, 59), [("93", "5")]),
        make_lab_order(15, "1", after_noon(4), [("93", "10"), ("93", "1.9")]),
        make_lab_order(14, "1", after_noon(5), [("93", "10")]),
        born(2, loss="1000"),
        make_lab_order(21, "2", "2023-07-01 00:00", [("93", "25")]),
        make_lab_order(22, "2", after_noon(48, 59), [("93", "2")]),
        born(3),
        make_lab_order(31, "3", "2023-06-30 23:59", [("93", "12")]),
        make_lab_order(32, "3", after_noon(5), [("93", "9")]),
        born(4),
        make_lab_order(41, "4", NOON, [("93", "12")]),
        make_lab_order(42, "4", after_noon(49), [("93", "9")]),
        # The delivery date is within the study period, but the birth timestamp is years before it.
        born(5, ob_del_birth_dttm=at("2019-01-31 23:00")),
        make_lab_order(51, "5", "2018-12-01 00:00", [("93", "9")]),
        make_lab_order(52, "5", "2019-02-02 23:59", [("93", "11")]),
    )
    assert collect_rows(drops_df.sort("csn")) == [
        (1, 12, at(NOON), 10, at(after_noon(4)), 2, 1),
        (2, 25, at("2023-07-01"), 2, at(after_noon(48, 59)), 23, 0),
        (5, 9, at("2018-12-01"), 11, at("2019-02-02 23:59"), -2, 0),
    ]


def test_readmission_curve(run):
    def make_discharged_delivery(csn, time="2024-01-20 10:00", loss="300"):
        return born(csn, {"hosp_disch_time": at(time)}, loss=loss)

    def make_admission(csn, pat_id, time, patient_class="101", status=2):
        admission_fields = {
            "hosp_admsn_time": at(time),
            "adt_pat_class_c": patient_class,
            "adt_patient_stat_c": status,
        }
        return {
            "pat_enc": [{"pat_enc_csn_id": csn, "pat_id": pat_id} | admission_fields]
        }

    curve_df = run(
        readmission_curve,
        *map(make_discharged_delivery, (1, 2, 3)),
        make_discharged_delivery(4, "2024-01-30 10:00"),
        make_discharged_delivery(5, "2024-02-01 00:00", loss="1000"),
        make_discharged_delivery(6, loss=None),
        make_admission(11, "1", "2024-01-20 23:59"),
        make_admission(12, "1", "2024-01-21 08:00"),
        make_admission(21, "2", "2024-01-20 10:00"),
        make_admission(22, "2", "2024-01-22 00:00", patient_class="104"),
        make_admission(31, "3", "2024-01-21 08:00", status=6),
        make_admission(32, "3", "2024-01-21 08:00", status=None),
        make_admission(33, "3", "2024-01-21 08:00", patient_class="102"),
        make_admission(34, "3", "2024-02-01 00:00"),
    )
    rows_by_key = collect_by_key(curve_df, "outcome_group", "day_no")
    assert set(rows_by_key) == {("control", day) for day in range(43)}
    expected = [
        (4, 1, 0.75),
        (3, 0, 0.75),
        (2, 1, 0.375),
        (1, 0, 0.375),
        (0, 0, 0.375),
        (0, 0, 0.375),
    ]
    assert [rows_by_key["control", day][2:] for day in (0, 1, 2, 11, 12, 42)] == list(
        map(pytest.approx, expected)
    )


def test_risk_factor_odds_ratios(run):
    # The 2x2 contingency table counts are 2, 1, 1, 1 for cesareans and 1, 1, 1, 3 for other deliveries.
    counts_by_method = {"cut": (2, 1, 1, 1), None: (1, 1, 1, 3)}
    delivery_specs = [
        (method, cell)
        for method, counts in counts_by_method.items()
        for cell in range(4)
        for _ in range(counts[cell])
    ]
    datasets = [
        make_master_code("delivery_type", "cut", "C-section, low"),
        make_master_code("dx", "d", mapped=["D50"]),
    ]
    datasets.append(
        rules(
            ("diagnosis", "anemia", "exact", "D50"),
            ("diagnosis", "asthma", "prefix", "J45"),
        )
    )
    for csn, (method, cell) in enumerate(delivery_specs, 1):
        datasets.append(
            born(csn, loss="300" if cell % 2 else "1500", ob_del_deliv_meth_c=method)
        )
        entry_date = at("2023-08-09" if cell < 2 else "2023-08-10")
        problem = {
            "problem_list_id": csn,
            "pat_id": str(csn),
            "dx_id": "d",
            "date_of_entry": entry_date,
        }
        datasets.append({"problem_list": [problem]})
    rows_by_key = collect_by_key(
        run(risk_factor_odds_ratios, *datasets), "feature", "outcome"
    )

    ci_factor = math.exp(1.96 * math.sqrt(1 / 3 + 1 / 2 + 1 / 2 + 1 / 4))
    assert rows_by_key["anemia", "all_cause"][2:] == pytest.approx(
        (3, 2, 2, 4, 3, 3 / ci_factor, 3 * ci_factor, 27 / 11)
    )
    assert rows_by_key["asthma", "all_cause"][2:7] == pytest.approx(
        (0, 0, 5, 6, 6.5 / 5.5)
    )
    assert (
        rows_by_key["anemia", "atonic"][2:6] == (0, 5, 0, 6)
        and rows_by_key["anemia", "atonic"].adjusted_odds_ratio is None
    )


def test_shock_index_peaks(run):
    pressures = [
        ("5", "200/90", NOON),
        ("5", "99.5/x", NOON),
        ("5", "39/20", NOON),
        ("5", "301/20", NOON),
    ]
    pulses = [
        ("8", "99", after_noon(minutes=1)),
        ("301240", "100", after_noon(minutes=15)),
        ("8", "251", NOON),
        ("8", "19", NOON),
    ]
    unmatched_pulses = [
        ("8", "200", after_noon(seconds=-1)),
        ("8", "200", after_noon(minutes=15, seconds=1)),
    ]
    duplicated_flowsheet = make_flowsheet(
        1, 1, [("8", "20", NOON), *pressures, *pulses, *unmatched_pulses]
    )
    peaks_df = run(
        shock_index_peaks,
        duplicated_flowsheet,
        duplicated_flowsheet,
        make_flowsheet(2, 2, [("5", "40/20", NOON), ("8", "250", NOON)]),
        make_flowsheet(3, 3, [("5", "300/20", NOON), ("8", "150", NOON)]),
        make_flowsheet(4, 4, [("5", "120", NOON), ("8", "150", NOON)]),
    )
    expected = [
        (1, 3, 1, 1, at(after_noon(minutes=15))),
        (2, 1, 6.25, 1, at(NOON)),
        (3, 1, 0.5, 0, None),
    ]
    assert collect_rows(peaks_df.sort("csn")) == expected


def test_severe_pressure_episodes(run):
    def make_pressure_flowsheet(fsd_id, csn, *entries):
        return make_flowsheet(
            fsd_id,
            csn,
            [("5", text, after_noon(minutes=minutes)) for minutes, text in entries],
        )

    duplicated_flowsheet = make_pressure_flowsheet(
        1, 1, (0, "159.5/80"), (5, "120"), (6, "100/palp"), (15, "120/110")
    )
    episodes_df = run(
        severe_pressure_episodes,
        duplicated_flowsheet,
        duplicated_flowsheet,
        make_pressure_flowsheet(
            2, 1, (75, "170/90"), (135.01, "180/90"), (150, "180/90")
        ),
        make_pressure_flowsheet(
            3, 2, (0, "170/90"), (20, "159/109"), (20, "171/90"), (40, "172/90")
        ),
    )
    assert collect_rows(episodes_df.sort("csn")) == [
        (1, at(NOON), at(after_noon(minutes=75)), 3, 170, 110),
        (2, at(after_noon(minutes=20)), at(after_noon(minutes=40)), 2, 172, 90),
    ]


def test_hourly_vitals_grid(run):
    pulses = [
        ("8", "60", after_noon(-16)),
        ("8", "70", NOON),
        ("8", "71.5", NOON),
        ("8", "refused", after_noon(1)),
    ]
    other_vitals = [
        ("5", "118/x", after_noon(seconds=1)),
        ("10", "97", after_noon(12)),
        ("6", "98", after_noon(-16, seconds=-1)),
    ]
    grid_df = run(
        hourly_vitals_grid,
        born(1),
        make_flowsheet(1, 1, pulses + other_vitals),
        born(2),
        born(3, ob_del_birth_dttm=None),
    )
    rows_by_key = collect_by_key(grid_df, "csn", "hour_offset")

    def get_non_null_values(vital_sign):
        return {
            key: row[vital_sign]
            for key, row in rows_by_key.items()
            if row[vital_sign] is not None
        }

    assert len(rows_by_key) == 50 and rows_by_key[2, -12].grid_time == at(
        "2023-08-10 00:00"
    )
    assert get_non_null_values("pulse") == {(1, -12): 60} | {
        (1, hour): Decimal("71.5") for hour in range(5)
    }
    assert get_non_null_values("sbp") == {(1, hour): 118 for hour in range(1, 5)}
    assert (
        get_non_null_values("o2sat") == {(1, 12): 97}
        and get_non_null_values("temperature") == {}
    )


def test_delivery_details(run):
    induction_codes = [
        make_master_code("induction", code, name)
        for code, name in {"1": "b & c", "2": "Z;", "3": None, "4": " a"}.items()
    ]
    details_df = run(
        delivery_details,
        *induction_codes,
        make_master_code("delivery_type", "1", "Vaginal"),
        born(
            1,
            ob_del_deliv_meth_c="1",
            induction_c=["1", "2", None, "1", "3", "9", "4"],
            ob_del_2nd_stage_m=7,
        ),
        make_birth_record(
            1,
            "2024-03-01 00:10",
            record=11,
            ob_del_deliv_meth_c="9",
            induction_c=["3"],
            anesthesia_c=["1"],
        ),
        make_birth_record(1, NOON, record=12, ob_del_epis_type_c=9),
    )
    detail_columns = [
        "delivery_method",
        "induction",
        "anesthesia_type",
        "ob_del_2nd_stage_m",
    ]
    result_df = details_df.select("delivery_episode_id", *detail_columns)
    assert sorted(collect_rows(result_df)) == [
        (10, "Vaginal", " a;Z;;b & c;b & c", None, 7),
        (11, None, None, None, None),
    ]


def test_massive_transfusion(run):
    result_df = run(
        massive_transfusion,
        red_cells(
            1,
            1,
            [
                ("a", NOON),
                ("a", after_noon(1)),
                ("b", after_noon(1)),
                ("c", after_noon(1)),
                ("d", after_noon(1)),
            ],
        ),
        red_cells(
            2,
            2,
            [
                ("a", after_noon(seconds=1)),
                ("b", after_noon(1)),
                ("c", after_noon(1)),
                ("C", after_noon(1)),
            ],
        ),
        red_cells(3, 3, [(str(unit), after_noon(2 * unit)) for unit in range(13)]),
    )
    assert collect_rows(result_df.sort("csn")) == [
        (1, 4, 3, 4, None),
        (2, 4, 4, 4, at(after_noon(1))),
        (3, 13, 1, 12, at(after_noon(18))),
    ]


def test_hemorrhage_response_times(run):
    loss_entries = [
        ("1221", "600", after_noon(1)),
        ("1221", "-500", after_noon(1)),
        ("8605", "400", after_noon(2)),
    ]
    flowsheet = make_flowsheet(1, 1, [*loss_entries, ("1221", "50", after_noon(24))])
    responses_df = run(
        hemorrhage_response_times,
        *DRUGS,
        born(1),
        flowsheet,
        flowsheet,
        drug_order(
            1,
            1,
            "m1182",
            [
                ("1", after_noon(seconds=-1), None, "1"),
                ("1", after_noon(seconds=30), None, "1"),
            ],
        ),
        drug_order(2, 1, "m2263", [("1", after_noon(24), None, "1")]),
        red_cells(1, 1, [("u", after_noon(-1)), ("u", after_noon(3))]),
        born(2, loss="3000"),
        make_flowsheet(2, 2, [("1221", "999", NOON)]),
    )
    assert sorted(collect_rows(responses_df)) == [
        (1, "red_cells", at(after_noon(2)), None, None, None),
        (1, "second_line", at(after_noon(2)), at(after_noon(seconds=30)), -119.5, 0),
        (1, "txa", at(after_noon(2)), at(after_noon(24)), 1320, 1050),
    ]


def test_hypergeometric_sf_matches_combinatorial_formula(spark):
    cases = [
        (0, 5, 0),
        (3, 5, 400),
        (0, 900, 400),
        (300, 900, 400),
        (390, 900, 400),
        (200, 200, 400),
    ]
    cases_df = make_df(spark, cases, "hits long, draws long, marked long")
    expected = [
        sum(
            math.comb(total_successes, n) * math.comb(1000 - total_successes, draws - n)
            for n in range(observed, draws + 1)
        )
        / math.comb(1000, draws)
        for observed, draws, total_successes in cases
    ]
    actual = [
        p_value
        for (p_value,) in cases_df.select(
            make_hypergeometric_sf(1000)(*cases_df.columns)
        ).collect()
    ]
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)
