"""Tests for approximation and sampling jobs against exact results and expected invariants."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from natalytics.analysis.descriptive import approx_patients_per_diagnosis
from natalytics.analysis.sampling import (
    bootstrap_rate_intervals,
    chart_review_sample,
    matched_controls,
)
from natalytics.models.clusters import risk_profile_clusters
from natalytics.quality.integrity import approx_measure_quantiles
from tests.comparing import (
    run_reference_query,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)
from tests.hostile import generate_adversarial_tables
from tests.warehouses import append_table_file, write_warehouse


@pytest.fixture(params=["generated", "hostile"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_measure_quantiles(folder, study_of):
    groups = run_reference_query(
        folder,
        """SELECT source, code, list(num::DOUBLE) FROM (
               SELECT 'flowsheet_meas' AS source, flo_meas_id AS code, num FROM chart
               UNION ALL SELECT 'order_results', r.component_id, num
               FROM order_results JOIN result_once r USING (order_proc_id, line_no)
           ) WHERE num IS NOT NULL AND code IS NOT NULL GROUP BY ALL""",
    )
    expected = [
        (
            source,
            code,
            len(values),
            min(values),
            max(values),
            *np.quantile(values, [0.01, 0.25, 0.5, 0.75, 0.99]),
        )
        for source, code, values in groups
    ]
    assert_same_rows(
        collect_rows(approx_measure_quantiles.on(study_of(folder))), expected
    )


def test_patients_per_diagnosis(folder, study_of):
    estimates = collect_by_key(
        approx_patients_per_diagnosis.on(study_of(folder)), "icd_category", "event_year"
    )
    exact_rows = run_reference_query(
        folder,
        """SELECT left(icd_code, 3), event_year, count(DISTINCT pat_id), min(event_time), max(event_time)
           FROM (SELECT *, unnest([strftime(event_time, '%Y'), 'all']) AS event_year FROM dx_event) GROUP BY ALL""",
    )
    assert len(estimates) == len(exact_rows) > 0
    for category, year, patient_count, first_time, last_time in exact_rows:
        assert estimates[category, year][2:] == (
            pytest.approx(patient_count, rel=0.05, abs=2),
            first_time,
            last_time,
        )


def test_controls_are_assigned_round_robin_within_strata(folder, study_of):
    strata = run_reference_query(
        folder,
        """SELECT (floor(age / 5) * 5)::INT, (gestation < 259)::INT, (delivery_mode = 'cesarean')::INT,
                  list(csn ORDER BY csn) FILTER (outcome_group = 'case'), list(csn) FILTER (outcome_group = 'control')
           FROM delivery_with_mode WHERE age IS NOT NULL AND gestation IS NOT NULL GROUP BY ALL""",
    )
    expected, stratum_by_control = [], {}
    for *stratum, cases, controls in strata:
        stratum_by_control |= dict.fromkeys(controls or [], tuple(stratum))
        expected += [
            (case, rank, *stratum) for rank in range(1, 5) for case in cases or []
        ][: len(controls or [])]
    matches = collect_by_key(matched_controls.on(study_of(folder)), "control_csn")
    assert expected
    assert_same_rows([row[:5] for row in matches.values()], expected)
    assert all(
        stratum_by_control[control] == row[2:5] for control, row in matches.items()
    )


def test_chart_sample_is_stratified(folder, study_of):
    deliveries = run_reference_query(
        folder,
        "SELECT outcome_group, delivery_mode, csn, pat_id FROM delivery_with_mode",
    )
    population = {row[2]: row for row in deliveries}
    stratum_sizes = Counter(row[:2] for row in population.values())
    sample = collect_by_key(chart_review_sample.on(study_of(folder)), "csn")
    assert all(
        population[csn] == (*row[:2], csn, row.pat_id) for csn, row in sample.items()
    )
    expected = [
        (*stratum, i + 1, size, size / min(size, 25))
        for stratum, size in stratum_sizes.items()
        for i in range(min(size, 25))
    ]
    assert_same_rows([(*row[:3], *row[5:]) for row in sample.values()], expected)


def test_chart_sample_changes_with_seed(generated, study_of):
    first_sample, second_sample = (
        set(
            collect_by_key(
                chart_review_sample.on(study_of(generated), seed=seed), "csn"
            )
        )
        for seed in (1, 2)
    )
    assert len(first_sample - second_sample) >= 25


def test_bootstrap_intervals_match_normal_approximation(data_dir, study_of):
    warehouse_dir = str(data_dir / "sf0.1")
    counts_by_feature = defaultdict(list)
    for feature, *counts in run_reference_query(
        warehouse_dir,
        """SELECT feature, count(*), count(*) FILTER (outcome_group = 'case')
           FROM risk_factor JOIN delivery USING (csn) WHERE recorded_loss IS NOT NULL GROUP BY feature, pat_id""",
    ):
        counts_by_feature[feature].append(counts)
    intervals = collect_by_key(
        bootstrap_rate_intervals.on(study_of(warehouse_dir)), "feature"
    )
    assert intervals.keys() == counts_by_feature.keys()
    num_compared = 0
    for feature, row in intervals.items():
        deliveries, cases = np.array(counts_by_feature[feature]).T
        assert row[1:4] == (
            deliveries.sum(),
            cases.sum(),
            cases.sum() / deliveries.sum(),
        )
        assert 0 <= row.ci_low <= row.ci_high <= 1
        if min((cases > 0).sum(), (cases == 0).sum()) >= 30:
            std_err = (
                math.sqrt(((cases - row.rate * deliveries) ** 2).sum())
                / deliveries.sum()
            )
            assert row[4:] == pytest.approx(
                (row.rate - 1.96 * std_err, row.rate + 1.96 * std_err),
                abs=0.6 * std_err,
            )
            num_compared += 1
    assert num_compared >= 5


@pytest.mark.parametrize(
    "job",
    [
        matched_controls,
        chart_review_sample,
        bootstrap_rate_intervals,
        risk_profile_clusters,
    ],
)
def test_randomized_jobs_are_independent_of_row_order_and_partitioning(
    job, spark, hostile, study_of, tmp_path, settings
):
    expected = collect_rows(job.on(study_of(hostile)))
    tables = generate_adversarial_tables(seed=0)
    warehouse_dir = write_warehouse(
        tmp_path, {name: rows[::-2] for name, rows in tables.items()}
    )
    for name, rows in tables.items():
        append_table_file(warehouse_dir, name, rows[-2::-2])
    settings(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert expected
    assert_same_rows(collect_rows(job(spark, warehouse_dir)), expected)
