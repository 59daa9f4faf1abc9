"""The cohort table and delivery features derived from birth records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.cohort import get_birth_records, is_delivery_in_period
from natalytics.functions.labels import collapse_labels, contains_any, recode
from natalytics.operators.assembly import add_exists_flag
from natalytics.operators.codes import CodedColumn, lookup_labels, rollup_labels
from natalytics.study import Study, job

DELIVERY_MODES = ("other", "cesarean")

_LABEL_LISTS = {
    "induction": CodedColumn("induction_c", "induction"),
    "augmentation": CodedColumn("augmentation_c", "augmentation"),
    "placenta_removal": CodedColumn("placenta_removal_c", "placenta_removal"),
    "presentation": CodedColumn("presentation_c", "presentation"),
    "episiotomy": CodedColumn("episiotomy_c", "episiotomy"),
    "lacerations": CodedColumn("laceration_c", "laceration"),
    "anesthesia_type": CodedColumn("anesthesia_c", "anesthesia"),
}
_STAGE_DURATIONS = (
    "ob_del_1st_stage_hr",
    "ob_del_1st_stage_m",
    "ob_del_2nd_stage_hr",
    "ob_del_2nd_stage_m",
    "ob_del_3rd_stage_m",
)


def with_insurance(study: Study, deliveries_df: DataFrame) -> DataFrame:
    """Add the ``insurance`` category, derived from the financial class of the encounter's payor."""
    insurance = recode("parent_code", study.site.registry.insurance)
    payors_df = study.dictionary("payor").select(
        F.col("code").alias("payor_id"), insurance.alias("insurance")
    )
    return deliveries_df.join(payors_df, "payor_id", "left")


def with_delivery_mode(study: Study, deliveries_df: DataFrame) -> DataFrame:
    """Add the ``cesarean`` flag (1 if any baby was born by cesarean) and its label ``delivery_mode``."""
    is_cesarean = contains_any(
        study.site.comparable("code_name"), study.site.wording.cesarean
    )
    cesarean_codes_df = study.dictionary("delivery_type").where(is_cesarean)
    births_df = get_birth_records(study.tables, study.site.registry).where(
        is_delivery_in_period(study.period)
    )
    cesareans_df = births_df.join(
        cesarean_codes_df, F.col("ob_del_deliv_meth_c") == F.col("code"), "left_semi"
    )
    flagged_df = add_exists_flag(deliveries_df, "csn", cesareans_df, "cesarean")
    return flagged_df.withColumn(
        "delivery_mode", F.get(F.lit(list(DELIVERY_MODES)), "cesarean")
    )


def get_demographics(study: Study) -> DataFrame:
    """Return the ``race`` and ``ethnicity`` group of every patient."""
    codes = study.site.registry
    race_groups = F.transform("patient_race_c", lambda code: recode(code, codes.race))
    ethnicity = recode("ethnic_group_c", codes.ethnicity)
    return study["patient"].select(
        "pat_id",
        collapse_labels(race_groups).alias("race"),
        ethnicity.alias("ethnicity"),
    )


@job
def delivery_cohort(study: Study) -> DataFrame:
    """List the period's deliveries with maternal age, gestational age, insurance and the feature anchor time.

    Returns one row per delivery encounter. For twins, each column is the minimum across their birth records.
    """
    return with_insurance(study, study.deliveries).select(
        "csn",
        "pat_id",
        "pat_mrn_id",
        "pregnancy_episode",
        "delivery_episode_id",
        F.col("age").alias("pat_age"),
        "delivery_time",
        F.col("gestation").alias("gest_age_days_total"),
        (F.col("gestation") / 7).cast("int").alias("gest_age_weeks"),
        "gest_age_days",
        "ped_gest_age",
        "preterm",
        "insurance",
        F.col("recorded_loss").alias("ob_del_blood_loss"),
        "hosp_admsn_time",
        "hosp_disch_time",
    )


@job
def delivery_details(study: Study, *, separator: str | None = ";") -> DataFrame:
    """Return each birth's delivery method, labor stage durations and seven label lists.

    Returns one row per birth record on a delivery encounter, so twins produce two rows even if the second is
    dated after the period. The lists are sorted and joined with ``separator``, or left as arrays if it is None.
    """
    records_df = get_birth_records(study.tables, study.site.registry)
    births_df = study.during_stay(
        records_df.withColumnRenamed("summary_block_id", "delivery_episode_id")
    )
    method_lookup = {
        "delivery_method": CodedColumn("ob_del_deliv_meth_c", "delivery_type")
    }
    births_df = lookup_labels(births_df, study["master_code"], method_lookup)
    key_cols = ["delivery_episode_id", "csn", "pat_id", "delivery_method"]
    labeled_df = rollup_labels(
        births_df,
        [*key_cols, *_STAGE_DURATIONS],
        study["master_code"],
        _LABEL_LISTS,
        separator,
    )
    return labeled_df.select(*key_cols, *_LABEL_LISTS, *_STAGE_DURATIONS)


@job
def race_ethnicity(study: Study) -> DataFrame:
    """Return each mother's race and ethnicity group; races spanning several groups map to 'Multiple'."""
    return get_demographics(study).join(
        study.deliveries.select("pat_id").distinct(), "pat_id"
    )
