"""Validation of risk factors and outcomes against a second source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.analysis.outcomes import (
    HEMORRHAGE_THRESHOLD_ML,
    compute_charted_blood_loss,
    is_case,
    get_deliveries_with_blood_loss,
)
from natalytics.features.births import DELIVERY_MODES, with_delivery_mode
from natalytics.features.diagnoses import (
    get_condition_onsets,
    get_conditions_before,
    get_encounters_with_codes,
    get_icd_codes,
)
from natalytics.features.flowsheet import (
    build_checklist_aggregate,
    get_flowsheet_before_delivery,
    is_flowsheet_item,
)
from natalytics.functions.columns import named, ratio
from natalytics.functions.contingency import Z_95, ContingencyTable
from natalytics.operators.assembly import add_exists_flag
from natalytics.operators.rows import build_label_grid, union_all
from natalytics.study import Study, job

_HEMORRHAGE_THRESHOLDS_ML = (500, 1000, 1500)


@job
def checklist_diagnosis_agreement(study: Study) -> DataFrame:
    """Compute agreement and kappa between the nursing checklist and coded diagnoses for seven risk factors.

    Each factor includes only deliveries where its checklist question was answered.
    """
    questions = study.site.checklist.counterparts
    flowsheet = get_flowsheet_before_delivery(
        study, [question.item for question in questions.values()]
    )
    answers = {
        factor: F.when(
            F.bool_or(is_flowsheet_item(question.item)),
            build_checklist_aggregate(question, study.site) == 1,
        )
        for factor, question in questions.items()
    }
    assessments = (
        flowsheet.where(F.col("meas_value").isNotNull())
        .groupBy("csn")
        .agg(*named(answers))
        .join(get_conditions_before(study, "delivery_time"), "csn", "left")
        .unpivot("conditions", list(questions), "factor", "on_checklist")
        .withColumn(
            "diagnosed",
            F.array_contains("conditions", F.col("factor")).eqNullSafe(True),
        )
    )
    table = ContingencyTable.count(F.col("on_checklist"), F.col("diagnosed"))
    return (
        union_all(build_label_grid(study.spark, factor=list(questions)), assessments)
        .groupBy("factor")
        .agg(
            *table.named(
                "both_positive", "checklist_only", "diagnosis_only", "neither"
            ),
            table.agreement().alias("agreement"),
            table.kappa().alias("kappa"),
        )
    )


@job
def outcome_code_validation(study: Study) -> DataFrame:
    """Measure how well a hemorrhage code on the stay identifies heavy recorded blood loss, by delivery mode."""
    site = study.site
    codes = get_icd_codes(study).where(
        site.comparable("icd_code").startswith(site.registry.hemorrhage_code_prefix)
    )
    deliveries_with_loss = with_delivery_mode(
        study, study.deliveries.where(F.col("recorded_loss").isNotNull())
    )
    comparisons = add_exists_flag(
        deliveries_with_loss, "csn", get_encounters_with_codes(study, codes), "coded"
    ).select(
        "delivery_mode",
        "coded",
        "recorded_loss",
        F.explode(F.lit(list(_HEMORRHAGE_THRESHOLDS_ML))).alias("threshold_ml"),
    )
    table = ContingencyTable.count(
        F.col("coded") == 1, F.col("recorded_loss") >= F.col("threshold_ml")
    )
    label_grid = build_label_grid(
        study.spark,
        threshold_ml=_HEMORRHAGE_THRESHOLDS_ML,
        delivery_mode=DELIVERY_MODES,
    )
    return (
        union_all(label_grid, comparisons)
        .groupBy(*label_grid.columns)
        .agg(
            *table.named("true_pos", "false_pos", "false_neg", "true_neg"),
            *table.accuracy(),
        )
    )


@job
def diagnosis_leakage_report(study: Study) -> DataFrame:
    """Report how much each flag in `diagnosis_flags` depends on diagnoses from the delivery stay itself.

    Codes are dated to the first day of the stay even if they arose after the birth, so a hemorrhage can leak into
    its own risk factors. A flag that is mostly ``new_in_stay``, with a higher rate in that group, should not be used
    as a predictor. Rates are the fraction of cases among deliveries with a measured blood loss.
    """
    flags = get_condition_onsets(study).where(
        F.col("feature").isNotNull() & (F.col("onset") < F.col("delivery_time"))
    )
    is_new = ~(F.col("onset") < F.col("contact_date")).eqNullSafe(True)
    table = ContingencyTable.count(is_new, is_case())
    metrics = {
        "flagged": F.count("*"),
        "new_in_stay": F.count_if(is_new),
        "new_share": ratio(F.count_if(is_new), F.count("*")),
        "rate_if_known": ratio(table.second_only, table.second_only + table.neither),
        "rate_if_new": ratio(table.both, table.both + table.first_only),
    }
    return flags.groupBy("feature").agg(*named(metrics))


@job
def loss_source_agreement(study: Study) -> DataFrame:
    """Compare blood loss on the birth record with blood loss charted in the first 24 hours, by delivery mode.

    For deliveries with both values, report the mean difference (charted minus recorded), the Bland-Altman
    95% limits of agreement, and how often the two sources disagree on whether a hemorrhage occurred.
    """
    paired = with_delivery_mode(study, get_deliveries_with_blood_loss(study)).join(
        compute_charted_blood_loss(study).dropna(), "csn"
    )
    difference = (F.col("charted_loss") - F.col("recorded_loss")).cast("double")
    bias = F.avg(difference)
    margin = Z_95 * F.stddev(difference)
    metrics = {
        "deliveries": F.count("*"),
        "bias_ml": bias,
        "low_ml": bias - margin,
        "high_ml": bias + margin,
    }
    table = ContingencyTable.count(
        F.col("charted_loss") >= HEMORRHAGE_THRESHOLD_ML, is_case()
    )
    case_counts = table.named("both_cases", "charted_only", "recorded_only", "neither")
    return paired.groupBy("delivery_mode").agg(
        *named(metrics), *case_counts, table.kappa().alias("kappa")
    )
