"""Hemorrhage and blood loss prediction from predelivery features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.analysis.outcomes import is_case, get_deliveries_with_blood_loss
from natalytics.features.births import with_delivery_mode
from natalytics.features.diagnoses import with_risk_factors
from natalytics.features.history import strict_prior_cesareans
from natalytics.features.labs import predelivery_labs
from natalytics.functions.clock import timestamp_literal
from natalytics.functions.columns import named
from natalytics.functions.labels import classify
from natalytics.models.linear import (
    LinearModel,
    Term,
    fit_model,
    fit_models,
    logistic,
    predict_by_model,
)
from natalytics.models.predictors import (
    TRAINING_END,
    bedside_terms,
    history_terms,
    get_timed_deliveries,
    with_bedside_values,
)
from natalytics.operators.assembly import assemble_features
from natalytics.operators.staging import stage
from natalytics.sources.scratch import new_scratch_path
from natalytics.sources.stored import StoredTable
from natalytics.study import Study, job

_CESAREAN_TERM = Term("cesarean", "number")
_UPPER_QUANTILE = 0.9


@job
def hemorrhage_risk_model(
    study: Study, *, split: date = TRAINING_END, output: str | None = None
) -> DataFrame:
    """Train a logistic model of hemorrhage on the deliveries before ``split``, and score the later ones.

    Predictors are age, gestation, risk factors and the last vital signs before delivery. The model is
    saved to ``<output>/model`` and reloaded from there for scoring.
    """
    deliveries = with_bedside_values(
        study, with_risk_factors(study, get_timed_deliveries(study))
    )
    deliveries = stage(deliveries, "predictors")
    is_train = F.col("delivery_time") < timestamp_literal(split)
    model_table = StoredTable(
        study.spark, f"{output or new_scratch_path(study.spark, 'risk')}/model"
    )
    fit_model(
        deliveries.where(is_train),
        [*history_terms(study), *bedside_terms(study)],
        is_case(),
    ).save(model_table)
    risk = LinearModel.load(model_table).probability()
    return deliveries.where(~is_train).select(
        "csn", is_case().cast("int").alias("outcome"), risk.alias("risk")
    )


@job
def risk_model_cross_validation(
    study: Study, *, folds: int = 5, seed: int = 0
) -> DataFrame:
    """Compute out-of-fold hemorrhage risk for every delivery with a recorded blood loss.

    Predictors are age, gestation and risk factors. Folds are grouped by patient to prevent leakage.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), "pat_id"), F.lit(folds)).cast("int")
    deliveries = stage(
        with_risk_factors(study, get_deliveries_with_blood_loss(study)).withColumn(
            "fold", fold
        ),
        "predictors",
    )
    other_folds = F.array_remove(F.lit(list(range(folds))), F.col("fold"))
    models = fit_models(deliveries, history_terms(study), is_case(), models=other_folds)
    risk = logistic(predict_by_model(models, F.col("fold")))
    return deliveries.select(
        "csn",
        "pat_id",
        is_case().cast("int").alias("outcome"),
        "fold",
        risk.alias("risk"),
    )


@job
def blood_loss_regression(study: Study, *, split: date = TRAINING_END) -> DataFrame:
    """Predict typical blood loss and a 90% upper prediction bound for deliveries on or after ``split``.

    The model is linear in log blood loss. The upper bound adds the empirical 90th percentile of the
    training residuals, because blood loss is more heavy-tailed than a normal distribution.
    """
    deliveries = stage(
        with_risk_factors(
            study, with_delivery_mode(study, get_timed_deliveries(study))
        ),
        "predictors",
    )
    is_train = F.col("delivery_time") < timestamp_literal(split)
    train_df = deliveries.where(is_train & (F.col("recorded_loss") >= 0))
    log_blood_loss = F.log1p("recorded_loss")
    log_prediction = fit_model(
        train_df,
        [*history_terms(study), _CESAREAN_TERM],
        log_blood_loss,
        family="linear",
    ).predict()
    margin = train_df.agg(
        F.percentile_approx(log_blood_loss - log_prediction, _UPPER_QUANTILE)
    ).first()[0]
    log_estimates = {
        "predicted_ml": F.col("typical"),
        "upper_ml": F.col("typical") + max(margin or 0.0, 0.0),
    }
    estimates_ml = {
        name: F.when(value < 0, 0.0).otherwise(F.expm1(value))
        for name, value in log_estimates.items()
    }
    test_df = deliveries.where(~is_train).withColumn("typical", log_prediction)
    return test_df.select("csn", "recorded_loss", *named(estimates_ml))


@job
def bedside_risk_score(
    study: Study, *, model: str, medium_from: float, high_from: float
) -> DataFrame:
    """Score every delivery with the hospital's hemorrhage model, and assign a low, medium or high risk tier.

    The library ships no clinical model, so the hospital must provide the path to its own saved `LinearModel` and
    the tier thresholds. The model may use the risk factors, ``age``, ``gestation``, the columns of
    `bedside_terms`, the numeric analytes of `predelivery_labs`, and ``prior_cesareans``.
    """
    if not 0 < medium_from <= high_from < 1:
        raise ValueError(
            "the tiers must begin at risks between 0 and 1, the medium one first"
        )
    risk_model = LinearModel.load(StoredTable(study.spark, model))
    if not risk_model.terms:
        raise ValueError(f"the model at {model} has no terms")
    feature_dfs = [
        predelivery_labs.on(study, numeric=True, reported=True).drop("pat_id"),
        strict_prior_cesareans.on(study).select("csn", "prior_cesareans"),
    ]
    deliveries = assemble_features(
        with_bedside_values(study, with_risk_factors(study, study.deliveries)),
        "csn",
        feature_dfs,
    )
    tier = classify(
        {"high": F.col("risk") >= high_from, "medium": F.col("risk") >= medium_from},
        "low",
    )
    return deliveries.withColumn("risk", risk_model.probability()).select(
        "csn", "pat_id", "risk", tier.alias("risk_tier")
    )
