"""Test that each job with a SQL definition returns the same columns, types and rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from natalytics import Study
from natalytics.catalog import discover_jobs
from natalytics.sql_definitions import list_sql_jobs
from tests.comparing import assert_matches_sql
from tests.conftest import LOW_LIMITS, NO_BROADCAST_SETTINGS

JOBS = discover_jobs()
# Jobs that need a model, or return rows even without deliveries; they have dedicated tests.
TESTED_ELSEWHERE = ("bedside_risk_score", "study_dataset_run", "study_selective_rerun")

# Jobs that use a different code path when a group is large or a patient has many deliveries.
KEY_SPLITTING_JOBS = """
    administration_intervals baseline_characteristics blood_type_before_delivery hemoglobin_drop hemorrhage_recurrence
    history_as_of_delivery infusion_courses lab_recency_windows massive_transfusion phenotype_hits_at_admission
    postpartum_doses preadmission_vitals predelivery_doses predelivery_labs pregnancy_labs prior_cesarean_count
    hemorrhage_response_times leak_free_feature_table risk_factor_discovery_scan specified_order_features
    severe_pressure_episodes shock_index_peaks stream_blood_loss_alerts strict_prior_cesareans vitals_during_infusion
""".split()

# Jobs that use a different code path when the cohort or a source is too large to broadcast.
PREFILTERING_JOBS = """
    admission_vitals blood_loss_totals delivery_feature_matrix hemoglobin_drop hemorrhage_outcomes hourly_vitals_grid
    medication_flags postpartum_doses predelivery_labs purchase_anchor_features specified_order_features
    diagnosis_flags history_as_of_delivery postpartum_labs prior_admissions readmission_curve transfusion_units
""".split()

CASES = [
    *(("generated", name) for name in list_sql_jobs()),
    *(("hostile", name) for name in list_sql_jobs()),
    *(("hot keys", name) for name in KEY_SPLITTING_JOBS),
    *(("large tables", name) for name in PREFILTERING_JOBS),
    *(("empty", name) for name in JOBS if name not in TESTED_ELSEWHERE),
]


def check(study, name, is_empty):
    result = JOBS[name].on(study)
    if name in list_sql_jobs():
        assert assert_matches_sql(result, name, study.source.folder) > 0 or is_empty
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, generated, hostile, empty, study_of):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    low_limits_session = spark.newSession()
    no_broadcast_session = spark.newSession()
    for session, settings in (
        (low_limits_session, LOW_LIMITS),
        (no_broadcast_session, NO_BROADCAST_SETTINGS),
    ):
        for key, value in settings.items():
            session.conf.set(key, value)
    studies = {
        "generated": study_of(generated),
        "hostile": study_of(hostile),
        "hot keys": Study.open(low_limits_session, hostile),
        "large tables": Study.open(no_broadcast_session, hostile),
        "empty": study_of(empty),
    }
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (dataset, job): pool.submit(
                check, studies[dataset], job, dataset == "empty"
            )
            for dataset, job in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(case, checks):
    checks[case].result()
