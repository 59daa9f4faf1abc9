"""Matching, sampling and resampling. Randomness is derived from key hashes, so results are reproducible."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalytics.analysis.outcomes import (
    build_case_aggregates,
    is_case,
    get_deliveries_with_blood_loss,
    outcome_group,
)
from natalytics.features.births import with_delivery_mode
from natalytics.features.diagnoses import with_risk_factors
from natalytics.functions.columns import flag, named, ratio
from natalytics.operators.ordered import row_position, scan
from natalytics.operators.staging import stage
from natalytics.study import Study, job

_AGE_BAND_YEARS = 5
_TERM_GESTATION_DAYS = 259


@job
def matched_controls(
    study: Study, *, controls_per_case: int = 4, seed: int = 0
) -> DataFrame:
    """Match each hemorrhage case to controls with the same age band, preterm status and delivery mode.

    Within each stratum, controls are randomly ordered and assigned round-robin to cases in ``csn`` order, so no
    control is reused and every case gets one before any gets a second. A control's rank determines its case,
    which avoids a pairwise comparison of cases and controls.
    """
    strata = {
        "age_band": F.col("age") - F.pmod("age", F.lit(_AGE_BAND_YEARS)),
        "preterm": flag(F.col("gestation") < _TERM_GESTATION_DAYS),
        "cesarean": F.col("cesarean"),
    }
    sort_key = F.when(is_case(), 0).otherwise(F.xxhash64(F.lit(seed), "csn"))
    eligible = with_delivery_mode(
        study, get_deliveries_with_blood_loss(study).dropna(subset=["age", "gestation"])
    )
    deliveries = eligible.select(
        "csn", *named(strata | {"is_case": is_case(), "turn": sort_key})
    )
    ranked = stage(
        scan(
            deliveries, [*strata, "is_case"], ["turn", "csn"], {"place": row_position()}
        ),
        "piles",
    )

    cases = ranked.where("is_case").select(
        *strata, F.col("csn").alias("case_csn"), (F.col("place") - 1).alias("seat")
    )
    # Safe to broadcast: one row per stratum, and the date range bounds the age bands regardless of data volume.
    case_counts = F.broadcast(cases.groupBy(*strata).agg(F.count("*").alias("seats")))
    assignment = {
        "seat": (F.col("place") - 1) % F.col("seats"),
        "match_no": F.ceil(F.col("place") / F.col("seats")),
    }
    controls = (
        ranked.where(~F.col("is_case"))
        .join(case_counts, list(strata))
        .withColumns(assignment)
    )
    return (
        controls.where(F.col("match_no") <= controls_per_case)
        .join(cases, [*strata, "seat"])
        .select(
            "case_csn",
            F.col("match_no").cast("int"),
            *strata,
            F.col("csn").alias("control_csn"),
        )
    )


@job
def chart_review_sample(
    study: Study, *, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample for manual chart review, stratified by outcome and delivery mode.

    ``weight`` is the sampling weight: the number of deliveries that each sampled row represents.
    """
    stratum_cols = ["outcome_group", "delivery_mode"]
    deliveries = with_delivery_mode(study, study.deliveries).withColumn(
        "outcome_group", outcome_group()
    )
    # Safe to broadcast: at most six rows.
    stratum_sizes = F.broadcast(
        deliveries.groupBy(*stratum_cols).agg(F.count("*").alias("stratum_size"))
    )
    # For limits up to spark.sql.optimizer.windowGroupLimitThreshold, each input partition shuffles only its top rows.
    window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), "csn"), "csn"
    )
    selected = deliveries.withColumn("draw_no", F.row_number().over(window)).where(
        F.col("draw_no") <= per_stratum
    )
    weight = ratio("stratum_size", F.least("stratum_size", F.lit(per_stratum)))
    sample = selected.join(stratum_sizes, stratum_cols).withColumn("weight", weight)
    return sample.select(
        *stratum_cols, "draw_no", "csn", "pat_id", "stratum_size", "weight"
    )


@job
def bootstrap_rate_intervals(
    study: Study, *, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each risk factor's hemorrhage rate, resampling patients.

    For a given factor, patients with the same delivery and case counts are interchangeable. Spark counts
    the patients in each such group, and each resample is then one multinomial draw over these few groups.
    This has the same distribution as resampling all patients, without replicating the data for every resample.
    """
    deliveries = get_deliveries_with_blood_loss(study)
    num_patients = deliveries.select("pat_id").distinct().count()
    patient_groups = (
        with_risk_factors(study, deliveries)
        .withColumn("feature", F.explode("risk_factors"))
        .groupBy("feature", "pat_id")
        .agg(*build_case_aggregates("deliveries", "cases"))
        .groupBy("feature", "deliveries", "cases")
        .agg(F.count("*").alias("patients"))
    )

    def compute_interval(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["deliveries", "cases"])
        feature = pdf["feature"].iloc[0]
        patient_counts = pdf["patients"].to_numpy()
        per_patient = pdf[["deliveries", "cases"]].to_numpy()
        probs = (
            np.append(patient_counts, num_patients - patient_counts.sum())
            / num_patients
        )
        draws = np.random.default_rng([seed, *feature.encode()]).multinomial(
            num_patients, probs, size=resamples
        )
        exposed, exposed_cases = (draws[:, :-1] @ per_patient).T
        ci_low, ci_high = np.percentile(
            exposed_cases[exposed > 0] / exposed[exposed > 0], [2.5, 97.5]
        )
        num_deliveries, num_cases = patient_counts @ per_patient
        return pd.DataFrame(
            [
                (
                    feature,
                    num_deliveries,
                    num_cases,
                    num_cases / num_deliveries,
                    ci_low,
                    ci_high,
                )
            ]
        )

    schema = "feature string, deliveries bigint, cases bigint, rate double, ci_low double, ci_high double"
    return patient_groups.groupBy("feature").applyInPandas(compute_interval, schema)
