"""Cohort attrition, delivery record audits, and completeness profiling of the wide table."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.cohort import is_delivery_in_period, is_delivery_record, with_birth_time
from natalytics.functions.clock import format_year_month
from natalytics.functions.columns import named, ratio
from natalytics.functions.labels import matching_labels, classify
from natalytics.operators.skew import join_summary
from natalytics.plans.matrix import REPEATING_COLUMNS, delivery_feature_matrix
from natalytics.study import Study, job

_PLAUSIBLE_AGE_YEARS = (12, 60)
_PLAUSIBLE_GESTATION_DAYS = (140, 308)

# State of a column across a delivery's rows. _VARYING implies at least one non-null value.
_EMPTY, _CONSTANT, _VARYING = 0, 1, 2
_MASK_BITS = 16


@job
def cohort_attrition(study: Study) -> DataFrame:
    """Report how many birth records each cohort criterion removes, for the study's flow diagram."""
    criteria = {
        "all_records": F.lit(True),
        "delivery_type": is_delivery_record(study.site.registry),
        "in_period": is_delivery_in_period(study.period),
        "encounter_found": F.col("pat_enc_csn_id").isNotNull(),
        "patient_found": F.col("mother_id").isNotNull(),
        "birth_time_known": F.col("birth_time").isNotNull(),
    }
    failure_conditions = {
        index: ~criterion.eqNullSafe(True)
        for index, criterion in enumerate(criteria.values())
    }
    mothers = study["patient"].select(F.col("pat_id").alias("mother_id"))
    records = (
        with_birth_time(study["ob_delivery"], study["patient"])
        .join(
            study["pat_enc"],
            F.col("delivery_date_csn") == F.col("pat_enc_csn_id"),
            "left",
        )
        .join(mothers, F.col("pat_id") == F.col("mother_id"), "left")
        .select(
            "delivery_date_csn",
            classify(failure_conditions, len(criteria)).alias("passed"),
        )
    )
    retained_counts = {
        name: F.count_if(F.col("passed") >= step)
        for step, name in enumerate(criteria, 1)
    }
    encounters = records.groupBy("delivery_date_csn").agg(*named(retained_counts))

    def summarize_step(step: int, name: str, previous_name: str) -> Column:
        fields = {
            "step_no": F.lit(step),
            "step_name": F.lit(name),
            "records": F.zeroifnull(F.sum(name)),
            "encounters": F.count(F.when(F.col(name) > 0, F.col("delivery_date_csn"))),
            "records_removed": F.zeroifnull(F.sum(previous_name) - F.sum(name)),
        }
        return F.struct(*named(fields))

    names = list(criteria)
    step_summaries = [
        summarize_step(index + 1, name, names[max(index - 1, 0)])
        for index, name in enumerate(names)
    ]
    return encounters.agg(F.array(*step_summaries).alias("lines")).select(
        F.inline("lines")
    )


@job
def delivery_record_audit(study: Study) -> DataFrame:
    """List deliveries with incomplete, implausible or inconsistent records, one row per finding."""
    born, admitted, discharged = (
        F.col(name) for name in ("delivery_time", "hosp_admsn_time", "hosp_disch_time")
    )
    findings = {
        "no_delivery_time": born.isNull(),
        "no_admission_time": admitted.isNull(),
        "discharge_before_admission": discharged < admitted,
        "birth_outside_stay": (born < admitted) | (born > discharged),
        "implausible_age": ~F.col("age").between(*_PLAUSIBLE_AGE_YEARS),
        "implausible_gestation": ~F.col("gestation").between(
            *_PLAUSIBLE_GESTATION_DAYS
        ),
        "no_recorded_loss": F.col("recorded_loss").isNull(),
        "several_births": F.col("birth_count") > 1,
        "conflicting_loss": F.col("greatest_recorded_loss") > F.col("recorded_loss"),
        "repeat_patient": F.col("deliveries") > 1,
    }
    delivery_counts = study.deliveries.groupBy("pat_id").agg(
        F.count("*").alias("deliveries")
    )
    joined = join_summary(study.deliveries, delivery_counts, "pat_id")
    return joined.select(
        "csn", F.explode(matching_labels(findings)).alias("finding"), "pat_id"
    )


def profile_matrix(matrix: DataFrame) -> DataFrame:
    """Compute the `feature_completeness` report for an existing wide table."""
    constant_cols = [
        name for name in matrix.columns if name not in ("csn", *REPEATING_COLUMNS)
    ]

    def classify_state(name: str) -> Column:
        is_constant = (F.count(name) == F.count("*")) & (F.min(name) == F.max(name))
        return classify({_EMPTY: F.count(name) == 0, _CONSTANT: is_constant}, _VARYING)

    # Most columns are constant within a delivery, so only a bitmask of their non-null flags is sorted or shuffled.
    bits = {
        name: (f"_mask{index // _MASK_BITS}", 1 << index % _MASK_BITS)
        for index, name in enumerate(constant_cols)
    }
    masks = defaultdict(lambda: F.lit(0))
    for name, (mask, bit) in bits.items():
        masks[mask] = masks[mask].bitwiseOR(F.when(F.isnotnull(name), bit).otherwise(0))
    month = F.coalesce(format_year_month("delivery_time"), F.lit("unknown")).alias(
        "delivery_month"
    )
    packed = matrix.select("csn", month, *named(masks), *REPEATING_COLUMNS)
    states = packed.groupBy("csn", "delivery_month", *masks).agg(
        *(classify_state(name).alias(name) for name in REPEATING_COLUMNS)
    )

    def summarize_column(name: str) -> Column:
        if name in bits:
            mask, bit = bits[name]
            filled = F.count_if(F.col(mask).bitwiseAND(bit) != 0)
            varying = F.lit(0).cast("long")
        else:
            filled = F.count_if(F.col(name) != _EMPTY)
            varying = F.count_if(F.col(name) == _VARYING)
        return F.struct(
            *named(
                {
                    "column_name": F.lit(name),
                    "filled": filled,
                    "varying_deliveries": varying,
                }
            )
        )

    # Unpivot columns to rows only after aggregating the deliveries.
    column_summaries = F.array(
        *map(summarize_column, [*constant_cols, *REPEATING_COLUMNS])
    )
    monthly = states.groupBy("delivery_month").agg(
        F.count("*").alias("deliveries"), column_summaries.alias("lines")
    )
    profile = monthly.select("delivery_month", "deliveries", F.inline("lines"))
    fill_rate = ratio("filled", "deliveries").alias("filled_share")
    return profile.select(
        "column_name",
        "delivery_month",
        "deliveries",
        "filled",
        fill_rate,
        "varying_deliveries",
    )


@job
def feature_completeness(study: Study) -> DataFrame:
    """Report each wide-table column's monthly fill rate and the number of deliveries within which it varies."""
    return profile_matrix(delivery_feature_matrix.on(study))
