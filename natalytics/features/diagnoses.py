"""Coded diagnoses from problem lists and encounters, and the risk factors derived from them.

Rules are matched once against the diagnosis lookup table, so patient diagnoses need only a single
join on ``dx_id``, regardless of the number of rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.functions.columns import flag
from natalytics.functions.labels import normalize_code
from natalytics.operators.anchored import distinct_count, highest, lowest
from natalytics.operators.codes import match_rules
from natalytics.operators.rows import union_all, union_events
from natalytics.operators.staging import stage
from natalytics.study import Study, job

# Features in the 'diagnosis' rule set that are output as flag columns.
CONDITIONS = tuple("""
    prior_hemorrhage prior_atonic_hemorrhage chronic_hypertension gest_hypertension pree_nosf pree_sf eclampsia hellp
    chronic_dm gest_dm anemia obesity leiomyomas polyhydramnios multiple_gest placenta_previa placental_abruption
    placenta_accreta placenta_increta placenta_percreta antepartum_hemorrhage fetal_demise chorioamnionitis art
    small_for_gest_age large_for_gest_age seizure_disorder tobacco_use drug_use heart_disease thyroid_disease
    renal_disease asthma depression gi_disease thrombocytopenia coagulopathy breech prom gbs
    """.split())


def get_icd_codes(study: Study) -> DataFrame:
    """Return one row per ``dx_id`` and mapped ``icd_code`` in the diagnosis lookup table."""
    codes_df = study.dictionary("dx").select(
        F.col("code").alias("dx_id"), F.explode("mapped_codes").alias("icd_code")
    )
    return codes_df.where(F.col("icd_code").isNotNull())


def _get_diagnoses_by_source(study: Study) -> dict[str, DataFrame]:
    problems_df = study["problem_list"].select(
        "pat_id", F.col("date_of_entry").alias("event_time"), "dx_id"
    )
    encounters_df = study["pat_enc"].select(
        "pat_id",
        F.col("contact_date").alias("event_time"),
        F.explode("dx_ids").alias("dx_id"),
    )
    is_valid = F.col("pat_id").isNotNull() & F.col("event_time").isNotNull()
    return {
        "in_problem_list": problems_df.where(is_valid),
        "in_encounter": encounters_df.where(is_valid),
    }


def get_diagnosis_events(study: Study) -> DataFrame:
    """Union problem list and encounter diagnoses as ``pat_id``, ``event_time`` and ``dx_id``, keeping duplicates."""
    return union_all(*_get_diagnoses_by_source(study).values())


def get_encounters_with_codes(study: Study, codes_df: DataFrame) -> DataFrame:
    """Return the ``csn`` of encounters with a code in ``codes_df``, a subset of `get_icd_codes`; not deduplicated."""
    diagnoses_df = study["pat_enc"].select(
        F.col("pat_enc_csn_id").alias("csn"), F.explode("dx_ids").alias("dx_id")
    )
    return diagnoses_df.join(codes_df, "dx_id", "left_semi").select("csn")


def get_condition_onsets(study: Study) -> DataFrame:
    """Return one row per delivery and 'diagnosis' ``feature`` ever recorded for the patient, with its ``onset``.

    Only the first occurrence of a feature matters, so events are aggregated to one row per patient and feature
    before the join to deliveries. A null feature represents any diagnosis, whether or not it matches a rule.
    """
    codes_df = get_icd_codes(study)
    matches_df = match_rules(
        codes_df, "icd_code", study.rules("diagnosis"), fold=study.site.ignore_case
    )
    lookup_df = stage(
        union_all(
            matches_df.select("dx_id", "feature"), codes_df.select("dx_id")
        ).distinct(),
        "conditions",
    )
    events_df = study.mothers.sift(get_diagnosis_events(study)).join(lookup_df, "dx_id")
    onsets_df = events_df.groupBy("pat_id", "feature").agg(
        F.min("event_time").alias("onset")
    )
    return study.deliveries.join(onsets_df, "pat_id")


def get_conditions_before(study: Study, cutoff_col: str) -> DataFrame:
    """Return a sorted ``conditions`` array for each delivery with any diagnosis before ``cutoff_col``."""
    prior_onsets_df = get_condition_onsets(study).where(
        F.col("onset") < F.col(cutoff_col)
    )
    return prior_onsets_df.groupBy("csn").agg(
        F.sort_array(F.collect_list("feature")).alias("conditions")
    )


def with_risk_factors(study: Study, deliveries_df: DataFrame) -> DataFrame:
    """Add ``risk_factors``, a sorted array of conditions diagnosed before the first day of the delivery encounter.

    All of an encounter's codes are dated to its first day, even those that arose after the birth, so they are excluded.
    """
    risk_factors = F.coalesce("conditions", F.array().cast("array<string>"))
    joined_df = deliveries_df.join(
        get_conditions_before(study, "contact_date"), "csn", "left"
    )
    return joined_df.withColumn("risk_factors", risk_factors).drop("conditions")


@job
def diagnosis_events(study: Study) -> DataFrame:
    """Union all patients' problem list and encounter diagnoses into deduplicated, dated ICD-10 codes."""
    codes_df = get_icd_codes(study)
    sources = {
        source: diagnoses_df.join(codes_df, "dx_id").select(
            "pat_id", "event_time", "icd_code"
        )
        for source, diagnoses_df in _get_diagnoses_by_source(study).items()
    }
    return union_events(sources)


@job
def diagnosis_flags(study: Study, *, zero_fill: bool = False) -> DataFrame:
    """Flag 40 conditions diagnosed before each delivery, using the site's code sets.

    Deliveries with no prior diagnosis are omitted, since missing data does not imply that a condition is absent.
    Set ``zero_fill`` to include them with all flags set to 0.
    """
    conditions_df = get_conditions_before(study, "delivery_time")
    flags = (
        flag(F.array_contains("conditions", name)).alias(name) for name in CONDITIONS
    )
    return study.deliveries.join(
        conditions_df, "csn", "left" if zero_fill else "inner"
    ).select("csn", "pat_id", *flags)


@job
def phenotype_hits_at_admission(study: Study) -> DataFrame:
    """List the phenotypes matched (case-insensitively) by each mother's diagnoses before the delivery encounter."""
    matches_df = match_rules(
        get_icd_codes(study), "icd_code", study.rules("phenotype"), fold=True
    )
    lookup_df = stage(
        matches_df.select(
            "dx_id", "feature", normalize_code("icd_code").alias("code")
        ).distinct(),
        "phenotypes",
    )
    measures = {
        "codes": distinct_count("code"),
        "first_time": lowest("event_time"),
        "last_time": highest("event_time"),
    }
    events_df = study.mothers.sift(get_diagnosis_events(study)).join(lookup_df, "dx_id")
    hits_df = study.anchors.as_of(
        events_df,
        measures,
        time="event_time",
        at="contact_date",
        by=["feature"],
        inclusive=False,
    )
    return hits_df.select("csn", "feature", *measures)
