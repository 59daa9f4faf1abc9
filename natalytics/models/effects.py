"""Covariate-adjusted effect estimation: odds ratios and propensity score weights."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.analysis.risk_factors import risk_profiles
from natalytics.features.diagnoses import with_risk_factors
from natalytics.features.medications import get_administered_doses
from natalytics.functions.columns import nested_literal, ratio
from natalytics.models.linear import INTERCEPT, fit_model
from natalytics.models.predictors import (
    factor_terms,
    history_terms,
    get_timed_deliveries,
)
from natalytics.operators.assembly import add_exists_flag
from natalytics.operators.staging import stage
from natalytics.study import Study, job

# Propensity scores are clipped to this range, which caps each delivery's weight at 100.
_PROPENSITY_RANGE = (0.01, 0.99)
# Regularization leaves residual covariate imbalance, so the penalty is only large enough to keep the fit finite.
_PROPENSITY_PENALTY = 0.01


@job
def adjusted_odds_ratios(study: Study) -> DataFrame:
    """Estimate each risk factor's odds ratio for hemorrhage, adjusted for all others by ridge logistic regression.

    Deliveries with identical risk factors are aggregated into one weighted row before fitting.
    """
    profiles = risk_profiles(study)
    model = fit_model(
        profiles,
        factor_terms(study),
        ratio("cases", "deliveries"),
        weight=F.col("deliveries"),
    )
    odds_ratios = nested_literal(
        {term.name: math.exp(term.coefficient) for term in model.terms},
        "map<string, double>",
    )
    return (
        profiles.withColumn(
            "term", F.explode(F.array_append("risk_factors", INTERCEPT.name))
        )
        .groupBy("term")
        .agg(F.sum("deliveries").alias("deliveries"), F.sum("cases").alias("cases"))
        .withColumn("odds_ratio", odds_ratios[F.col("term")])
        .dropna(subset="odds_ratio")
    )


@job
def oxytocin_propensity_weights(study: Study) -> DataFrame:
    """Compute inverse propensity weights for oxytocin in labor, to balance age, gestation and risk factors."""
    labor_doses = study.during_stay(get_administered_doses(study, ["oxytocin"])).where(
        F.col("taken_time") < F.col("delivery_time")
    )
    deliveries = with_risk_factors(study, get_timed_deliveries(study))
    deliveries = stage(
        add_exists_flag(deliveries, "csn", labor_doses, "treated"), "predictors"
    )
    model = fit_model(
        deliveries, history_terms(study), F.col("treated"), penalty=_PROPENSITY_PENALTY
    )

    raw_propensity = F.col("chance")
    propensity = F.col("propensity")
    lower, upper = _PROPENSITY_RANGE
    clipped = F.when(raw_propensity < lower, lower).when(raw_propensity > upper, upper)
    return (
        deliveries.withColumn("chance", model.probability())
        .select("csn", "treated", clipped.otherwise(raw_propensity).alias("propensity"))
        .withColumn(
            "weight",
            1 / F.when(F.col("treated") == 1, propensity).otherwise(1 - propensity),
        )
    )
