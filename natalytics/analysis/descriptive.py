"""Descriptive statistics: cohort characteristics and hemorrhage rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.analysis.outcomes import build_case_aggregates, outcome_group
from natalytics.features.births import (
    get_demographics,
    with_delivery_mode,
    with_insurance,
)
from natalytics.features.diagnoses import (
    get_diagnosis_events,
    get_icd_codes,
    with_risk_factors,
)
from natalytics.functions.clock import elapsed, format_year_month
from natalytics.functions.columns import named, ratio
from natalytics.operators.quantiles import describe_exact
from natalytics.study import Study, job

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# HyperLogLog sketches with 2^13 registers have a standard error of about 1.2%.
_SKETCH_LG_CONFIG_K = 13

# Dimension columns used to group deliveries in reports.
DIMENSIONS = ("delivery_month", "delivery_mode", "insurance", "race")


def get_deliveries_with_dimensions(study: Study) -> DataFrame:
    """Return deliveries with the `DIMENSIONS` columns, filling nulls in them with 'unknown'."""
    return (
        with_insurance(study, with_delivery_mode(study, study.deliveries))
        .join(get_demographics(study), "pat_id")
        .withColumn("delivery_month", format_year_month("delivery_time"))
        .fillna("unknown", subset=list(DIMENSIONS))
    )


@job
def baseline_characteristics(study: Study) -> DataFrame:
    """Compute means and exact quartiles of baseline characteristics for cases, controls and unknown outcomes."""

    def hours_from_admission(end_col: str) -> Column:
        hours = elapsed("hosp_admsn_time", end_col, "hour")
        return F.when(hours >= 0, hours)

    characteristics = {
        "age": F.col("age"),
        "gestation": F.col("gestation"),
        "recorded_loss": F.col("recorded_loss"),
        "risk_factors": F.size("risk_factors"),
        "stay_hours": hours_from_admission("hosp_disch_time"),
        "hours_to_delivery": hours_from_admission("delivery_time"),
    }
    unpivoted = (
        with_risk_factors(study, study.deliveries)
        .withColumn("outcome_group", outcome_group())
        .withColumns(
            {name: value.cast("double") for name, value in characteristics.items()}
        )
        .unpivot("outcome_group", list(characteristics), "characteristic", "value")
    )
    summary = describe_exact(
        unpivoted, ["outcome_group", "characteristic"], "value", _QUARTILES
    )
    return summary.drop("min_value", "max_value")


@job
def hemorrhage_rate_cube(study: Study) -> DataFrame:
    """Compute hemorrhage rates by month, delivery mode, insurance and race, with subtotals labelled 'all'."""
    dimensions = list(DIMENSIONS)
    deliveries = get_deliveries_with_dimensions(study)
    count_cols = ["deliveries", "measured", "cases"]
    # Pre-aggregate to the finest grain, because the cube expands each input row 16 times.
    cells = deliveries.groupBy(*dimensions).agg(
        *build_case_aggregates(*count_cols), F.sum("recorded_loss").alias("loss")
    )
    aggs = {name: F.sum(name) for name in count_cols}
    aggs |= {
        "rate": ratio(F.sum("cases"), F.sum("measured")),
        "mean_loss": ratio(F.sum("loss"), F.sum("measured")),
    }
    return cells.cube(*dimensions).agg(*named(aggs)).fillna("all", subset=dimensions)


@job
def approx_patients_per_diagnosis(study: Study) -> DataFrame:
    """Estimate distinct patient counts for each three-character ICD-10 category, per year and overall.

    Intended for feasibility counts. The overall estimate merges the yearly HLL sketches to avoid a second scan.
    """
    events = get_diagnosis_events(study).join(get_icd_codes(study), "dx_id")
    category = F.substring("icd_code", 1, 3).alias("icd_category")
    yearly_sketches = events.groupBy(category, F.year("event_time").alias("year")).agg(
        F.hll_sketch_agg(F.xxhash64("pat_id"), _SKETCH_LG_CONFIG_K).alias("sketch"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return (
        yearly_sketches.withColumn(
            "event_year",
            F.explode(F.array(F.format_string("%04d", "year"), F.lit("all"))),
        )
        .groupBy("icd_category", "event_year")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )
