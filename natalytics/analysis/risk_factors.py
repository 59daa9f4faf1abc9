"""Associations between hemorrhage and risk factors, individually and in combination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalytics.analysis.outcomes import (
    build_case_aggregates,
    hemorrhage_outcomes,
    is_case,
    get_deliveries_with_blood_loss,
)
from natalytics.features.births import DELIVERY_MODES, with_delivery_mode
from natalytics.features.diagnoses import with_risk_factors
from natalytics.functions.columns import named, ratio
from natalytics.functions.contingency import ContingencyTable
from natalytics.operators.itemsets import find_frequent_itemsets
from natalytics.operators.rows import union_all
from natalytics.operators.staging import stage
from natalytics.study import Study, job

_OUTCOMES = ["all_cause", "atonic"]
# Minimum support for a frequent itemset: it must meet both an absolute count and a rate of 1 in N deliveries.
_FREQUENT_MIN_DELIVERIES = 5
_FREQUENT_RATE_DENOMINATOR = 200


def risk_profiles(study: Study) -> DataFrame:
    """Count ``deliveries`` and ``cases`` per distinct ``risk_factors`` set, among deliveries with a recorded loss."""
    deliveries = with_risk_factors(study, get_deliveries_with_blood_loss(study))
    return stage(
        deliveries.groupBy("risk_factors").agg(
            *build_case_aggregates("deliveries", "cases")
        ),
        "risk-profiles",
    )


@job
def risk_factor_odds_ratios(study: Study) -> DataFrame:
    """Compute each risk factor's crude and delivery-mode-adjusted odds ratios for all-cause and atonic hemorrhage."""
    labels = hemorrhage_outcomes.on(study).select("csn", *_OUTCOMES)
    # Append a null feature to every delivery, so that the null group holds the stratum totals.
    features = F.explode(F.array_append("risk_factors", F.lit(None).cast("string")))
    exposures = with_risk_factors(study, with_delivery_mode(study, labels)).withColumn(
        "feature", features
    )
    modes = F.explode(F.lit(list(DELIVERY_MODES))).alias("delivery_mode")
    all_strata = study.rules("diagnosis").select("feature", modes)
    counts = (
        union_all(exposures, all_strata)
        .unpivot(["feature", "delivery_mode"], _OUTCOMES, "outcome", "label")
        .groupBy("feature", "outcome", "delivery_mode")
        .agg(
            F.count_if(F.col("label") == 1).alias("cases"),
            F.count_if(F.col("label") == 0).alias("controls"),
        )
    )
    stratum_window = Window.partitionBy("outcome", "delivery_mode")
    cells = {f"exposed_{group}": F.col(group) for group in ("cases", "controls")}
    cells |= {
        f"unexposed_{group}": F.max(group).over(stratum_window) - F.col(group)
        for group in ("cases", "controls")
    }
    strata = counts.withColumns(cells).where(F.col("feature").isNotNull())
    table = ContingencyTable(*(F.col(name) for name in cells))
    return (
        strata.groupBy("feature", "outcome")
        .agg(
            *(F.sum(name).alias(name) for name in cells),
            table.pooled_odds_ratio().alias("adjusted_odds_ratio"),
        )
        .select(
            "feature", "outcome", *cells, *table.odds_ratio(), "adjusted_odds_ratio"
        )
    )


@job
def risk_count_roc(study: Study) -> DataFrame:
    """Evaluate the unweighted risk factor count as a score, with accuracy metrics at every cutoff and the ROC AUC."""
    deliveries = with_risk_factors(study, get_deliveries_with_blood_loss(study))
    scores = deliveries.groupBy(F.size("risk_factors").alias("score")).agg(
        F.count_if(is_case()).alias("cases"), F.count_if(~is_case()).alias("controls")
    )
    # Unpartitioned windows are safe here: one row per score, so at most the number of risk factors plus one.
    cumulative_window = Window.orderBy(F.desc("score"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = {
        f"flagged_{group}": F.sum(group).over(cumulative_window)
        for group in ("cases", "controls")
    }
    totals = {
        f"all_{group}": F.sum(group).over(full_window)
        for group in ("cases", "controls")
    }
    cutoffs = scores.withColumns(flagged | totals)

    false_neg = F.col("all_cases") - F.col("flagged_cases")
    true_neg = F.col("all_controls") - F.col("flagged_controls")
    table = ContingencyTable(
        F.col("flagged_cases"), F.col("flagged_controls"), false_neg, true_neg
    )
    mann_whitney_u = F.sum(F.col("cases") * (true_neg + F.col("controls") / 2)).over(
        full_window
    )
    auc = ratio(
        mann_whitney_u, F.col("all_cases").cast("double") * F.col("all_controls")
    )
    return cutoffs.select("score", *flagged, *table.accuracy(), auc.alias("auc"))


@job
def frequent_risk_factor_sets(study: Study) -> DataFrame:
    """Find all frequent itemsets of risk factors, with their hemorrhage rate and lift."""
    profiles = risk_profiles(study)
    num_deliveries, overall_rate = profiles.agg(
        F.sum("deliveries"), ratio(F.sum("cases"), F.sum("deliveries"))
    ).first()
    min_support = max(
        _FREQUENT_MIN_DELIVERIES, (num_deliveries or 0) / _FREQUENT_RATE_DENOMINATOR
    )
    rate = ratio("cases", "deliveries")
    columns = {
        "factor_set": F.array_join("itemset", ";"),
        "set_size": F.size("itemset"),
        "deliveries": "deliveries",
        "cases": "cases",
        "rate": rate,
        "lift": ratio(rate, F.lit(overall_rate).cast("double")),
    }
    return find_frequent_itemsets(
        profiles, "risk_factors", ["deliveries", "cases"], min_support
    ).select(*named(columns))
