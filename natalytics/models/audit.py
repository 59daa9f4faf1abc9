"""Fairness audit of risk model performance across patient subgroups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.analysis.descriptive import DIMENSIONS, get_deliveries_with_dimensions
from natalytics.functions.columns import named, ratio
from natalytics.models.prediction import risk_model_cross_validation
from natalytics.operators.ordered import running_sum, scan
from natalytics.study import Study, job

_GROUP_COLUMNS = ["dimension", "label"]


def compute_accuracy_metrics(
    scored_df: DataFrame, keys: list[str], cutoff: float
) -> DataFrame:
    """Evaluate ``risk`` against the binary ``outcome`` per group. Rows with a null risk contribute only to counts.

    The AUC is exact. It uses a running count over each group's distinct risks instead of pairwise comparisons.
    """
    counts = {"ones": F.sum("outcome"), "zeros": F.sum(1 - F.col("outcome"))}
    risk = F.col("risk")
    positives = F.col("ones")
    negatives = F.col("zeros")
    running_counts = {
        "lower_zeros": running_sum(F.when(risk.isNotNull(), negatives), before=True)
    }
    counts_by_risk = scan(
        scored_df.groupBy(*keys, "risk").agg(*named(counts)),
        keys,
        ["risk"],
        running_counts,
    )

    def sum_scored(count: Column) -> Column:
        return F.sum(F.when(risk.isNotNull(), count)).cast("double")

    mann_whitney_u = F.sum(positives * (F.zeroifnull("lower_zeros") + negatives / 2))
    metrics = {
        "deliveries": F.sum(positives + negatives),
        "cases": F.sum(positives),
        "mean_risk": ratio(
            F.sum(risk * (positives + negatives)), sum_scored(positives + negatives)
        ),
        "brier": ratio(
            F.sum(positives * (1 - risk) ** 2 + negatives * risk**2),
            sum_scored(positives + negatives),
        ),
        "auc": ratio(mann_whitney_u, sum_scored(positives) * sum_scored(negatives)),
        "sensitivity": ratio(
            F.sum(F.when(risk >= cutoff, positives).otherwise(0)), sum_scored(positives)
        ),
        "specificity": ratio(
            F.sum(F.when(risk < cutoff, negatives).otherwise(0)), sum_scored(negatives)
        ),
    }
    return counts_by_risk.groupBy(*keys).agg(*named(metrics))


@job
def risk_model_subgroup_audit(study: Study, *, cutoff: float = 0.2) -> DataFrame:
    """Compare the cross-validated model's calibration and accuracy by month, delivery mode, insurance and race.

    Every subgroup and the 'all' row use the same predictions. A risk of at least ``cutoff`` is classified as positive.
    """
    subgroups_df = get_deliveries_with_dimensions(study).select(
        "csn", *DIMENSIONS, F.lit("all").alias("all")
    )
    scored_df = risk_model_cross_validation.on(study).join(subgroups_df, "csn")
    return compute_accuracy_metrics(
        scored_df.unpivot(["outcome", "risk"], [*DIMENSIONS, "all"], *_GROUP_COLUMNS),
        _GROUP_COLUMNS,
        cutoff,
    )
