"""Hand-computed test cases for the descriptive and comparative analyses."""

from __future__ import annotations

import math

import pytest

from natalytics.analysis import (
    descriptive,
    discovery,
    follow_up,
    risk_factors,
    treatment,
)
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tests.ward import NOON, born, drug, after_noon, make_problem_list
from tests.warehouses import (
    at,
    make_birth_record,
    make_delivery,
    drug_order,
    make_master_code,
    mother,
    rules,
)


def make_deliveries_with_factors(*deliveries):
    """Build deliveries from (blood loss, factors) tuples.

    Each letter in ``factors`` names a risk factor, and its uppercase form is the mother's diagnosis code.
    """
    return [
        rules(*(("diagnosis", factor, "exact", factor.upper()) for factor in "abc")),
        *(make_master_code("dx", factor, mapped=[factor.upper()]) for factor in "abc"),
        *(born(csn, loss=loss) for csn, (loss, _) in enumerate(deliveries, 1)),
        make_problem_list(
            *(
                (str(csn), dx, "2023-08-09")
                for csn, (_, factors) in enumerate(deliveries, 1)
                for dx in factors
            )
        ),
    ]


def test_discovery_scan_requires_five_exposed_deliveries(run):
    cases = ["abc", "abc", "a", "a", "a"]
    controls = ["bc", "bc", "b", "", ""]
    cohort = make_deliveries_with_factors(
        *(("1000", factors) for factors in cases),
        *(("0", factors) for factors in controls),
    )
    rows_by_key = collect_by_key(
        run(discovery.risk_factor_discovery_scan, *cohort),
        "outcome",
        "kind",
        "candidate",
    )
    assert {key[2] for key in rows_by_key} == {"A", "B"} and len(rows_by_key) == 8
    # Of the C(10, 5) = 252 possible exposed groups, one contains all five cases and 26 contain fewer than two.
    assert rows_by_key["all_cause", "code", "A"][3:] == pytest.approx(
        (5, 5, 2.5, 1 / 252, 2 / 252)
    )
    assert rows_by_key["all_cause", "category", "B"][3:] == pytest.approx(
        (5, 2, 2.5, 226 / 252, 226 / 252)
    )
    assert rows_by_key["atonic", "code", "A"][3:] == pytest.approx((5, 0, 0, 1, 1))


def test_baseline_interpolates_quartiles_and_treats_negative_durations_as_missing(run):
    discharges = [
        {"hosp_disch_time": at(time)} for time in ("2023-08-11 06:30", "2023-08-09")
    ]
    controls = (
        born(1, discharges[0], loss="100"),
        born(2, discharges[1], loss="200"),
        born(3, loss="600"),
    )
    baseline_df = run(
        descriptive.baseline_characteristics, *controls, born(4, loss="1000"), born(5)
    )
    metrics_by_key = {
        (group, name): metrics for group, name, *metrics in collect_rows(baseline_df)
    }
    assert metrics_by_key["control", "recorded_loss"] == pytest.approx(
        [3, 0, 300, math.sqrt(70_000), 150, 200, 400]
    )
    assert metrics_by_key["control", "stay_hours"] == [
        1,
        2,
        30.5,
        None,
        30.5,
        30.5,
        30.5,
    ]
    assert metrics_by_key["case", "age"] == [1, 0, 33, None, 33, 33, 33]
    assert metrics_by_key["unknown", "recorded_loss"] == [0, 1, *[None] * 5]


def test_rate_cube_counts_twin_delivery_once_and_excludes_missing_loss_from_rates(run):
    cube_df = run(
        descriptive.hemorrhage_rate_cube,
        make_master_code("delivery_type", "c", "Repeat C-section"),
        born(1, loss="1000"),
        make_birth_record(1, NOON, record=11, loss="1400", ob_del_deliv_meth_c="c"),
        born(2, loss="400"),
        born(3, ob_del_birth_dttm=None),
    )
    cells = {
        row[:2]: row[4:]
        for row in collect_rows(cube_df)
        if row[2:4] == ("all", "unknown")
    }
    assert cells["all", "all"] == (3, 2, 1, 0.5, 700)
    assert cells["2023-08", "cesarean"] == (1, 1, 1, 1, 1000)
    assert cells["unknown", "other"] == (1, 0, 0, None, None)
    assert len(cells) == 8


def test_recurrence_ignores_study_period_and_breaks_ties_by_encounter(run, either_path):
    history = [
        (5, "01", "1000"),
        (1, "11", "1500"),
        (2, "11", "2000"),
        (4, "31", None),
        (3, "21", "999"),
    ]
    deliveries = (
        make_delivery(csn, "A", f"2019-01-{day} 12:00", loss=loss)
        for csn, day, loss in history
    )
    assert sorted(
        collect_rows(run(follow_up.hemorrhage_recurrence, mother("A"), *deliveries))
    ) == [
        ("case", 1, 1, 1, 1, 1, 10),
        ("case", 2, 2, 2, 1, 0.5, 5),
        ("control", 2, 1, 0, 0, None, 10),
        ("none", 0, 1, 1, 1, 1, None),
    ]


def test_dose_band_upper_bound_is_inclusive(run):
    dose_loss_pairs = [
        ("0", "1000"),
        ("2", "1000"),
        ("2.0001", "200"),
        ("5", "400"),
        ("10", "100"),
        ("10.0001", "1200"),
    ]
    treated_deliveries = (
        born(csn, loss=loss)
        | drug_order(csn, csn, "m1", [("1", after_noon(-1), None, dose)])
        for csn, (dose, loss) in enumerate(dose_loss_pairs, 1)
    )
    bands_df = run(
        treatment.oxytocin_dose_response,
        drug("1", "oxytocin"),
        *treated_deliveries,
        born(8, loss="0"),
        born(9),
    )
    expected = [
        (2, 1, 0.5, 500, 1),
        (1, 1, 1, 1000, 2),
        (2, 0, 0, 300, 0),
        (1, 0, 0, 100, 0),
        (1, 1, 1, 1200, 2),
    ]
    assert sorted(collect_rows(bands_df)) == [
        ("other", band, *metrics) for band, metrics in enumerate(expected)
    ]


def test_uterotonic_sequences_break_timestamp_ties_alphabetically(run):
    times_by_generic = {
        "1182": [NOON, after_noon(5)],
        "957": [NOON],
        "2263": [after_noon(24)],
        "1185": [after_noon(0, -1), after_noon(24, 0, 1)],
    }
    drug_orders = (
        drug(generic_id)
        | drug_order(
            int(generic_id),
            1,
            f"m{generic_id}",
            [("1", time, None, "1") for time in times],
        )
        for generic_id, times in times_by_generic.items()
    )
    sequences_df = run(
        treatment.uterotonic_sequences, born(1, loss="1000"), born(2), *drug_orders
    )
    assert sorted(collect_rows(sequences_df)) == [
        ("cytotec>methergine>txa", 1, 1, 1440),
        ("none", 1, 0, None),
    ]


def test_roc_auc_gives_ties_half_weight(run):
    cohort = make_deliveries_with_factors(
        ("1000", "ab"), ("1000", "aa"), ("999.99", "b"), ("0", ""), (None, "abc")
    )
    expected = [
        (0, 2, 2, 1.0, 0.0, 0.5, 0.875),
        (1, 2, 1, 1.0, 0.5, 2 / 3, 0.875),
        (2, 1, 0, 0.5, 1.0, 1.0, 0.875),
    ]
    assert_same_rows(collect_rows(run(risk_factors.risk_count_roc, *cohort)), expected)


def test_frequent_itemsets_require_five_deliveries_with_recorded_loss(run):
    cohort = make_deliveries_with_factors(
        *[("1000", "abc")] * 4,
        ("0", "ab"),
        *[("0", "a")] * 3,
        *[("0", "")] * 2,
        (None, "abc"),
    )
    expected = [
        ("a", 1, 8, 4, 0.5, 1.25),
        ("b", 1, 5, 4, 0.8, 2.0),
        ("a;b", 2, 5, 4, 0.8, 2.0),
    ]
    assert_same_rows(
        collect_rows(run(risk_factors.frequent_risk_factor_sets, *cohort)), expected
    )
