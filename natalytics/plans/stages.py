"""Definitions of the 21 study stages, with their source tables, settings and keys."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from operator import attrgetter
from typing import Any

from pyspark.sql import DataFrame

from natalytics.cohort import REGISTRIES
from natalytics.config import Site
from natalytics.features import (
    births,
    blood_bank,
    diagnoses,
    flowsheet,
    history,
    labs,
    medications,
)
from natalytics.sources.layout import Layout
from natalytics.study import Job, Study

DELIVERY_KEY = ("csn",)

_COHORT_SETTINGS = ("registry.delivery_episode_type", "registry.preterm_outcome")
_DELIVERIES_PER_BUCKET = 250_000
_MOST_BUCKETS = 1 << 16


def choose_bucket_count(num_deliveries: int) -> int:
    """Return a power-of-two bucket count that gives enough parallelism and fits each wide bucket in task memory.

    The count depends only on cohort size, so stages written by different runs have compatible bucketing.
    """
    target_buckets = max(
        num_deliveries / _DELIVERIES_PER_BUCKET, math.sqrt(num_deliveries) / 16, 1
    )
    return min(1 << math.ceil(math.log2(target_buckets)), _MOST_BUCKETS)


@dataclass(frozen=True)
class Stage:
    """A job, its key, and the source tables and site settings it depends on in addition to the cohort's."""

    job: Job
    own_sources: str = ""
    own_settings: str = ""
    key: tuple[str, ...] = DELIVERY_KEY

    def on(self, study: Study) -> DataFrame:
        """Run the stage's job on ``study``."""
        return self.job.on(study)

    @property
    def sources(self) -> tuple[str, ...]:
        """All source tables the stage depends on."""
        return (*REGISTRIES, *self.own_sources.split())

    def settings(self, site: Site) -> dict[str, Any]:
        """Return all settings the stage depends on, keyed by attribute path in `Site`."""
        return {
            path: attrgetter(path)(site)
            for path in (*_COHORT_SETTINGS, *self.own_settings.split())
        }

    def layout(self, study: Study) -> Layout:
        """Return the table layout. Only stages with one row per delivery are bucketed, as others risk key skew."""
        return Layout(
            self.key,
            choose_bucket_count(study.size) if self.key == DELIVERY_KEY else None,
        )


_CHART = "flowsheet_meas"
_LABS = "order_proc order_results"
_DRUGS = "order_med mar_admin_info master_code"
_VITALS_SETTINGS = """
    chart.measurements chart.observations chart.pressure chart.pulse chart.monitor_rate chart.respirations chart.oxygen
    chart.temperature chart.height chart.weight chart.bmi"""
_PHARMACY_SETTINGS = "pharmacy ignore_case"
_SCREENING_SETTINGS = "labs.strep labs.strep_positive labs.strep_negative labs.glucose_tolerance ignore_case"

STAGES: dict[str, Stage] = {
    stage.job.__name__: stage
    for stage in (
        Stage(births.delivery_cohort, "master_code", "registry.insurance"),
        Stage(births.delivery_details, "master_code", key=("delivery_episode_id",)),
        Stage(
            history.prior_admissions,
            own_settings="registry.inpatient_classes registry.not_admitted_status",
            key=("csn", "prior_csn"),
        ),
        Stage(flowsheet.blood_loss_totals, _CHART, "chart.volumes"),
        Stage(history.social_history, "pat_history master_code"),
        Stage(
            births.race_ethnicity,
            own_settings="registry.race registry.ethnicity",
            key=("pat_id",),
        ),
        Stage(history.obstetric_history, "pat_history"),
        Stage(
            history.prior_cesarean_count, "master_code", "registry.cesarean_procedures"
        ),
        Stage(
            diagnoses.diagnosis_flags,
            "problem_list master_code code_rule",
            "ignore_case",
        ),
        Stage(flowsheet.admission_vitals, _CHART, _VITALS_SETTINGS),
        Stage(
            flowsheet.preadmission_vitals, _CHART, "chart.height chart.weight chart.bmi"
        ),
        Stage(flowsheet.nursing_checklist, _CHART, "checklist.questions ignore_case"),
        Stage(labs.pregnancy_labs, _LABS, _SCREENING_SETTINGS),
        Stage(labs.predelivery_labs, f"{_LABS} code_rule"),
        Stage(
            blood_bank.blood_type,
            _LABS,
            "labs.abo labs.rh labs.abo_with_rh ignore_case",
        ),
        Stage(
            labs.postpartum_labs,
            _LABS,
            "labs.hemoglobin labs.hematocrit",
            key=("csn", "result_date"),
        ),
        Stage(blood_bank.transfusion_units, "order_proc", "blood_bank"),
        Stage(medications.medication_flags, _DRUGS, _PHARMACY_SETTINGS),
        Stage(medications.predelivery_doses, _DRUGS, _PHARMACY_SETTINGS),
        Stage(
            medications.anesthesia_administrations, _DRUGS, _PHARMACY_SETTINGS, key=()
        ),
        Stage(medications.postpartum_doses, _DRUGS, _PHARMACY_SETTINGS),
    )
}

_LARGE_SOURCES = ("flowsheet_meas", "order_results", "mar_admin_info")
# Stages that read the flowsheet, lab results or medication administrations.
LARGE_SOURCE_STAGES = tuple(
    name for name, stage in STAGES.items() if {*_LARGE_SOURCES} & {*stage.sources}
)


def order_stages(names: Collection[str]) -> list[str]:
    """Order stages so that a small pool's threads do not all block on the same large table's extract.

    One reader of each large table runs first. Its other readers run last, when the extract is likely to be ready.
    """
    first_readers = {
        next((name for name in names if table in STAGES[name].sources), None)
        for table in _LARGE_SOURCES
    }
    return sorted(
        names, key=lambda name: (name not in first_readers, name in LARGE_SOURCE_STAGES)
    )
