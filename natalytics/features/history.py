"""Maternal history features: social and obstetric history, prior admissions and prior cesareans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.config import RegistryCodes
from natalytics.functions.clock import to_calendar_date
from natalytics.operators.anchored import distinct_count, highest, latest
from natalytics.operators.assembly import assemble_features
from natalytics.operators.codes import CodedColumn, lookup_labels
from natalytics.operators.rows import select_one_per_group
from natalytics.operators.skew import join_summary
from natalytics.study import Study, job

_SOCIAL_LABELS = {
    "education_level": CodedColumn("social.edu_level_c", "edu_level"),
    "tobacco_use": CodedColumn("social.smoking_tob_use_c", "smoking"),
    "drug_use": CodedColumn("social.ill_drug_user_c", "yes_no"),
}
_CONTACT_SORT_COLUMNS = ("contact_date", "hx_csn_id")


def is_inpatient_admission(codes: RegistryCodes) -> Column:
    """Check whether a ``pat_enc`` row is an inpatient admission. Rows with a null status do not qualify."""
    is_admitted = F.col("adt_patient_stat_c") != codes.not_admitted_status
    return F.col("adt_pat_class_c").isin(*codes.inpatient_classes) & is_admitted


def _get_social_history_contacts(study: Study) -> DataFrame:
    history = study["pat_history"].where(
        F.col("social").isNotNull() & F.col("contact_date").isNotNull()
    )
    return study.mothers.sift(
        history.select("pat_id", *_CONTACT_SORT_COLUMNS, "social")
    )


def get_latest_obstetric_contacts(study: Study) -> DataFrame:
    """Return the latest obstetric history per mother and encounter. The result may include other patients."""
    history = study.mothers.sift(study["pat_history"].where(F.col("ob").isNotNull()))
    contacts = history.select(
        "pat_id",
        F.col("hx_link_enc_csn_id").alias("csn"),
        *_CONTACT_SORT_COLUMNS,
        "ob.*",
    )
    return select_one_per_group(
        contacts, ["pat_id", "csn"], _CONTACT_SORT_COLUMNS, "last"
    )


def _get_cesarean_surgeries(study: Study) -> DataFrame:
    """Return one row per surgical procedure billed as a cesarean."""
    has_cesarean_code = F.arrays_overlap(
        "mapped_codes", F.lit(list(study.site.registry.cesarean_procedures))
    )
    cesarean_codes = study.dictionary("or_proc").where(has_cesarean_code)
    procedures = (
        study["pat_enc"]
        .select("pat_id", F.inline("or_logs"))
        .where(F.col("log_id").isNotNull())
    )
    return study.mothers.sift(procedures).join(
        cesarean_codes, F.col("or_proc_id") == F.col("code"), "left_semi"
    )


@job
def prior_admissions(study: Study) -> DataFrame:
    """List the inpatient admissions in each delivery's pregnancy episode that began before the delivery stay."""
    admissions = (
        study["pat_enc"]
        .where(is_inpatient_admission(study.site.registry))
        .select(
            F.col("pat_enc_csn_id").alias("prior_csn"),
            F.col("episode_id").alias("pregnancy_episode"),
            F.col("hosp_admsn_time").alias("prior_admsn_time"),
        )
    )
    return study.anchors.earlier_linked(
        admissions, "pregnancy_episode", time="prior_admsn_time", at="hosp_admsn_time"
    ).select("csn", "prior_csn", "pat_id", "prior_admsn_time")


@job
def social_history(study: Study) -> DataFrame:
    """Return each mother's marital status, plus education, tobacco and drug use at the earliest history contact.

    The output has one row per patient, linked to a single delivery: the lowest ``csn`` with no contact at
    or before the delivery, falling back to the lowest ``csn`` overall. Use `history_as_of_delivery` for
    one row per delivery with the latest values.
    """
    first_contacts = select_one_per_group(
        _get_social_history_contacts(study), ["pat_id"], _CONTACT_SORT_COLUMNS, "first"
    )
    deliveries = study.deliveries.select("pat_id", "csn", "delivery_time")
    predelivery_social = F.when(
        F.col("contact_date") <= F.col("delivery_time"), F.col("social")
    )
    delivery_contacts = join_summary(deliveries, first_contacts, "pat_id").select(
        "pat_id", "csn", predelivery_social.alias("social")
    )
    selected_deliveries = select_one_per_group(
        delivery_contacts, ["pat_id"], [F.col("social").isNotNull(), "csn"], "first"
    )
    labels = {
        "marital_status": CodedColumn("marital_status_c", "marital_status"),
        **_SOCIAL_LABELS,
    }
    coded_history = selected_deliveries.join(
        study["patient"].select("pat_id", "marital_status_c"), "pat_id"
    )
    return lookup_labels(coded_history, study["master_code"], labels).select(
        "pat_id", "csn", *labels
    )


@job
def obstetric_history(study: Study) -> DataFrame:
    """Return each mother's gravidity, and her parity and preterm birth count before the delivery.

    The output has one row per patient, for the delivery whose stay has the latest history contact. Charted
    counts include the current birth, so it is subtracted. A missing history therefore yields a parity of -1.
    """
    deliveries = study.deliveries.select("pat_id", "csn", "delivery_time", "preterm")
    delivery_contacts = deliveries.join(
        get_latest_obstetric_contacts(study), ["pat_id", "csn"], "left"
    )
    csn_descending = F.bitwise_not("csn")
    return select_one_per_group(
        delivery_contacts, ["pat_id"], [*_CONTACT_SORT_COLUMNS, csn_descending], "last"
    ).select(
        "pat_id",
        "csn",
        "delivery_time",
        "contact_date",
        "ob_gravidity",
        (F.zeroifnull("ob_parity") - 1).alias("ob_parity"),
        (F.zeroifnull("ob_premature") - F.col("preterm")).alias("ob_premature"),
    )


@job
def history_as_of_delivery(study: Study) -> DataFrame:
    """Return the latest social history as of each delivery and the obstetric history recorded during its stay."""
    aggregations = {"contact": latest(_CONTACT_SORT_COLUMNS, "social")}
    latest_social = study.anchors.as_of(
        _get_social_history_contacts(study),
        aggregations,
        time="contact_date",
        at="delivery_time",
    ).select(
        "csn",
        F.col("contact.contact_date").alias("social_contact_date"),
        "contact.social",
    )
    coded_history = (
        study.deliveries.select("csn", "pat_id")
        .join(get_latest_obstetric_contacts(study), ["pat_id", "csn"], "left")
        .join(latest_social, "csn", "left")
    )
    return lookup_labels(coded_history, study["master_code"], _SOCIAL_LABELS).select(
        "csn",
        "pat_id",
        "social_contact_date",
        *_SOCIAL_LABELS,
        "ob_gravidity",
        "ob_parity",
    )


@job
def prior_cesarean_count(study: Study) -> DataFrame:
    """Count the mother's cesarean surgeries as of each delivery.

    Surgery dates have day granularity, so the count includes the current delivery's surgery. Use
    `strict_prior_cesareans` when the count is needed as a predictor.
    """
    aggregations = {"prior_cd_cpt": distinct_count("log_id")}
    counts = study.anchors.as_of(
        _get_cesarean_surgeries(study),
        aggregations,
        time="procedure_date",
        at="delivery_time",
    )
    deliveries = study.deliveries.select("csn", "pat_id")
    return assemble_features(
        deliveries,
        "csn",
        [counts.select("csn", *aggregations)],
        zero_fill=list(aggregations),
    )


@job
def strict_prior_cesareans(study: Study) -> DataFrame:
    """Count cesareans before the delivery date and on that date separately, to avoid target leakage."""
    surgeries = _get_cesarean_surgeries(study).select(
        "pat_id", "log_id", to_calendar_date("procedure_date").alias("day")
    )
    aggregations = {
        "prior_cesareans": distinct_count("log_id"),
        "last_day": highest("day"),
    }
    prior_stats = study.anchors.as_of(
        surgeries,
        aggregations,
        time="day",
        at=to_calendar_date("delivery_time"),
        inclusive=False,
    )
    daily_counts = surgeries.groupBy("pat_id", "day").agg(
        F.count_distinct("log_id").alias("same_day_cesareans")
    )
    delivery_dates = study.deliveries.select(
        "csn", "pat_id", to_calendar_date("delivery_time").alias("day")
    )
    count_columns = ["prior_cesareans", "same_day_cesareans"]
    features = assemble_features(
        join_summary(delivery_dates, daily_counts, ["pat_id", "day"]),
        "csn",
        [prior_stats.select("csn", *aggregations)],
        count_columns,
    )
    return features.select(
        "csn", *count_columns, F.datediff("day", "last_day").alias("days_since_last")
    )
