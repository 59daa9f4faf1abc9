"""Build the wide table with corrections that prevent a birth and its outcome from leaking into its risk factors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.features.blood_bank import (
    blood_type_before_delivery,
    get_rh_before_delivery,
)
from natalytics.features.diagnoses import CONDITIONS, with_risk_factors
from natalytics.features.history import (
    history_as_of_delivery,
    get_latest_obstetric_contacts,
    strict_prior_cesareans,
)
from natalytics.features.labs import predelivery_labs
from natalytics.functions.columns import flag, named
from natalytics.operators.codes import CodedColumn, lookup_labels
from natalytics.operators.staging import stage
from natalytics.plans.extracts import with_extracts
from natalytics.plans.matrix import COLUMN_GROUPS, assemble_matrix, compute_stages
from natalytics.plans.stages import DELIVERY_KEY
from natalytics.sources.layout import Layout
from natalytics.sources.scratch import new_scratch_path
from natalytics.sources.stored import StoredTable
from natalytics.study import Study, job

_SOCIAL_COLUMNS = ("marital_status", "education_level", "tobacco_use", "drug_use")
_OBSTETRIC_COLUMNS = ("ob_parity", "prior_preterm_birth")
_ROUTINE_LABS = tuple(
    name for name in COLUMN_GROUPS["labs"] if not name.startswith("glucose_")
)


def _leak_free_prior_cesareans(study: Study) -> DataFrame:
    return strict_prior_cesareans.on(study).select(
        "csn", F.col("prior_cesareans").alias("prior_cd")
    )


def _leak_free_social_history(study: Study) -> DataFrame:
    history = history_as_of_delivery.on(study).join(
        study["patient"].select("pat_id", "marital_status_c"), "pat_id"
    )
    coded_columns = {
        "marital_status": CodedColumn("marital_status_c", "marital_status")
    }
    return lookup_labels(history, study["master_code"], coded_columns).select(
        "csn", *_SOCIAL_COLUMNS
    )


def _leak_free_obstetric_history(study: Study) -> DataFrame:
    """Return obstetric history excluding the current birth, which the charted counts include."""
    parity = F.when(F.col("ob_parity") < 1, 0).otherwise(F.col("ob_parity") - 1)
    columns = {
        "ob_parity": parity,
        "prior_preterm_birth": (F.col("ob_premature") > F.col("preterm")).cast("int"),
    }
    return study.deliveries.join(
        get_latest_obstetric_contacts(study), ["pat_id", "csn"]
    ).select("csn", *named(columns))


def _leak_free_blood_type(study: Study) -> DataFrame:
    blood_types = blood_type_before_delivery.on(study).select("csn", "blood_type")
    return blood_types.join(get_rh_before_delivery(study), "csn", "left")


@job
def leak_free_feature_table(
    study: Study,
    *,
    cesareans: bool = True,
    admissions: bool = True,
    social_history: bool = True,
    obstetric_history: bool = True,
    blood_type: bool = True,
    labs: bool = True,
    diagnoses: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Write `delivery_feature_table` with risk factors as known before the birth, and return the affected columns.

    Each correction can be disabled. ``cesareans`` counts only operations before the delivery date.
    ``admissions`` makes ``prior_hosp`` indicate whether that specific delivery had a prior admission.
    ``social_history`` and ``obstetric_history`` resolve history per delivery, with nulls where none was recorded.
    ``blood_type`` and ``labs`` use only results reported by the delivery time, and lab values become numeric.
    ``diagnoses`` derives each delivery's flags from its ``risk_factors``, which exclude the delivery stay's codes.
    The table ``<output>/features`` contains all 177 columns plus ``risk_factors``.
    """
    risk_factors = stage(
        with_risk_factors(study, study.deliveries.select("csn")),
        "risk-factors",
        study.staging,
    )
    flags = named(
        {name: flag(F.array_contains("risk_factors", name)) for name in CONDITIONS}
    )
    stage_overrides = {
        "prior_cesarean_count": cesareans and _leak_free_prior_cesareans,
        "social_history": social_history and _leak_free_social_history,
        "obstetric_history": obstetric_history and _leak_free_obstetric_history,
        "blood_type": blood_type and _leak_free_blood_type,
        "predelivery_labs": labs
        and partial(predelivery_labs.on, numeric=True, reported=True),
        "diagnosis_flags": diagnoses and (lambda _: risk_factors.select("csn", *flags)),
    }
    stages = compute_stages(
        with_extracts(study),
        instead={name: builder for name, builder in stage_overrides.items() if builder},
    )
    table = StoredTable(
        study.spark, f"{output or new_scratch_path(study.spark, 'leak-free')}/features"
    )
    wide_df = assemble_matrix(
        stages, study.site, single_row=True, own_admissions=admissions
    )
    output_df = wide_df.join(risk_factors.hint("merge"), "csn").select(
        *wide_df.columns, "risk_factors"
    )
    table.replace(output_df, write=Layout(DELIVERY_KEY).write)
    history_columns = ("prior_cd", "prior_hosp", *_SOCIAL_COLUMNS, *_OBSTETRIC_COLUMNS)
    lab_columns = ("blood_type", "rh_factor", *_ROUTINE_LABS)
    return table.read().select(
        "csn", *history_columns, *lab_columns, "prior_hemorrhage", "risk_factors"
    )
