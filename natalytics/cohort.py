"""Build the delivery cohort from birth records. Deliveries are the anchor events of every study."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.config import RegistryCodes, StudyPeriod
from natalytics.functions.clock import completed_years, in_window
from natalytics.functions.columns import flag
from natalytics.operators.cohorts import build_cohort

# Source tables that determine cohort membership.
REGISTRIES = ("patient", "pat_enc", "ob_delivery")


def is_delivery_record(codes: RegistryCodes) -> Column:
    """Return a predicate for ``ob_delivery`` rows whose episode type is a delivery."""
    return F.col("ob_del_epis_type_c") == codes.delivery_episode_type


def is_delivery_in_period(period: StudyPeriod) -> Column:
    """Return a predicate for ``ob_delivery`` rows dated within the study period."""
    return in_window("ob_delivery_date", period.start, period.end)


def get_birth_records(
    tables: Mapping[str, DataFrame], codes: RegistryCodes
) -> DataFrame:
    """Return the birth records in ``ob_delivery``, with the mother's encounter ID renamed to ``csn``."""
    return (
        tables["ob_delivery"]
        .where(is_delivery_record(codes))
        .withColumnRenamed("delivery_date_csn", "csn")
    )


def with_birth_time(births_df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Add ``ped_gest_age`` and ``birth_time``, preferring the baby's patient record over the birth record."""
    babies_df = patients_df.select(
        F.col("pat_id").alias("ob_delivery_baby_id"), "birth_date", "ped_gest_age"
    )
    return (
        births_df.join(babies_df, "ob_delivery_baby_id", "left")
        .withColumn("birth_time", F.coalesce("birth_date", "ob_del_birth_dttm"))
        .drop("birth_date")
    )


def find_deliveries(
    tables: Mapping[str, DataFrame], codes: RegistryCodes, period: StudyPeriod | None
) -> DataFrame:
    """Return one row per encounter with births in the period, provided the encounter and its patient exist.

    Twins have one record each, and their values may differ. Each column is aggregated independently,
    generally with ``min``, so the first birth sets ``delivery_time`` and blood loss entered on both records
    is not double-counted. If ``period`` is None, all dated births are included.
    """
    aggregations = {
        "pregnancy_episode": F.min("ob_del_preg_epi_id"),
        "delivery_episode_id": F.min("summary_block_id"),
        "delivery_date": F.min("ob_delivery_date"),
        "delivery_time": F.min("birth_time"),
        "gestation": F.min("ob_hx_gest_age"),
        "gest_age_days": F.min(F.col("ob_hx_gest_age") % 7),
        "ped_gest_age": F.min("ped_gest_age"),
        "preterm": F.min(flag(F.col("ob_hx_outcome_c") == codes.preterm_outcome)),
        "recorded_loss": F.min("ob_del_blood_loss"),
        "greatest_recorded_loss": F.max("ob_del_blood_loss"),
        "birth_count": F.count("*"),
    }
    births_df = with_birth_time(get_birth_records(tables, codes), tables["patient"])
    encounters_df = tables["pat_enc"].select(
        F.col("pat_enc_csn_id").alias("csn"),
        "pat_id",
        "contact_date",
        "hosp_admsn_time",
        "hosp_disch_time",
        "payor_id",
    )
    mothers_df = tables["patient"].select("pat_id", "pat_mrn_id", "birth_date")
    start, end = (period.start, period.end) if period else (None, None)
    deliveries_df = build_cohort(
        births_df,
        "csn",
        aggregations,
        time="ob_delivery_date",
        start=start,
        end=end,
        required={"csn": encounters_df, "pat_id": mothers_df},
    )
    return deliveries_df.withColumn(
        "age", completed_years("birth_date", "delivery_date")
    ).drop("birth_date")
