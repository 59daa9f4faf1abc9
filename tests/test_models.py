"""Tests for the models: optimality conditions, held-out accuracy and data leakage."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from natalytics import StoredTable
from natalytics.analysis.descriptive import DIMENSIONS, get_deliveries_with_dimensions
from natalytics.functions.numbers import number
from natalytics.models import audit, effects, imputation, prediction
from natalytics.models.augmentation import ConvergenceWarning, impute
from natalytics.models.clusters import risk_profile_clusters
from natalytics.models.linear import LinearModel, Term, fit_model
from natalytics.operators.staging import stage
from natalytics.plans.matrix import COLUMN_GROUPS, build_measurement_table
from tests.comparing import (
    run_reference_query,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)
from tests.hostile import generate_adversarial_tables
from tests.warehouses import (
    make_delivery,
    make_df,
    make_lab_order,
    mother,
    rules,
    make_flowsheet,
    write_warehouse,
)


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def build_factor_matrix(folder):
    """Return the 0/1 risk factor indicators for every delivery, indexed by csn."""
    pairs = pd.DataFrame(
        run_reference_query(folder, "SELECT csn, feature FROM risk_factor")
    )
    deliveries = [
        csn for (csn,) in run_reference_query(folder, "SELECT csn FROM delivery")
    ]
    return pd.crosstab(pairs[0], pairs[1]).reindex(deliveries, fill_value=0)


def outcomes(folder, condition="true"):
    """Return hemorrhage labels, indexed by csn, for deliveries with a recorded loss that match ``condition``."""
    query = f"SELECT csn, recorded_loss >= 1000 FROM delivery WHERE recorded_loss IS NOT NULL AND {condition}"
    return pd.Series(dict(run_reference_query(folder, query)))


def compute_auc(scored):
    is_case = scored["outcome"] == 1
    return (scored["risk"].rank()[is_case].mean() - (is_case.sum() + 1) / 2) / (
        ~is_case
    ).sum()


def write_warehouse_with_losses(folder, transform):
    """Write the adversarial warehouse, replacing each birth record's blood loss with ``transform(csn, loss)``."""
    tables = generate_adversarial_tables(seed=0)
    for record in tables["ob_delivery"]:
        record["ob_del_blood_loss"] = transform(
            record["delivery_date_csn"], record["ob_del_blood_loss"]
        )
    return write_warehouse(folder, tables)


@pytest.mark.parametrize("source", ["large", "hostile"])
def test_adjusted_odds_ratios_minimize_penalized_loss(source, request, study_of):
    folder = request.getfixturevalue(source)
    outcome = outcomes(folder)
    x = build_factor_matrix(folder).loc[outcome.index].assign(**{"(intercept)": 1})
    x = x.loc[:, x.any()]
    fitted = (
        effects.adjusted_odds_ratios.on(study_of(folder)).toPandas().set_index("term")
    )
    assert fitted["deliveries"].to_dict() == x.sum().to_dict()
    assert fitted["cases"].to_dict() == x[outcome].sum().to_dict()
    coefficients = np.log(fitted["odds_ratio"])[x.columns]
    gradient = x.T @ (1 / (1 + np.exp(-x @ coefficients)) - outcome) + coefficients * (
        x.columns != "(intercept)"
    )
    assert gradient.abs().max() < 1e-7


def test_fit_model_handles_perfect_separation(spark):
    df = make_df(
        spark,
        [(-900.0, 0, 10**6), (900.0, 1, 1), (None, 0, 5)],
        "x double, y int, n int",
    )
    model = fit_model(df, [Term("x", "number")], F.col("y"), weight=F.col("n"))
    risks = [risk for (risk,) in df.sort("x").select(model.probability()).collect()]
    assert risks == pytest.approx([0, 0, 1], abs=1e-3)


def test_risk_model_discriminates_and_is_calibrated(spark, large, study_of, tmp_path):
    scored = prediction.hemorrhage_risk_model.on(
        study_of(large), output=str(tmp_path)
    ).toPandas()
    held_out = run_reference_query(
        large, "SELECT csn FROM delivery WHERE delivery_time >= '2023-12-01'"
    )
    assert sorted(scored["csn"]) == sorted(csn for (csn,) in held_out)
    assert scored["risk"].between(0, 1).all()
    labeled = scored.dropna()
    assert compute_auc(labeled) >= 0.72
    assert labeled["risk"].mean() == pytest.approx(labeled["outcome"].mean(), abs=0.04)
    saved_model = LinearModel.load(StoredTable(spark, tmp_path / "model"))
    assert {"age", "last_pulse", "anemia"} <= {term.name for term in saved_model.terms}


def test_cross_validation_groups_folds_by_patient_and_meets_auc_threshold(
    large, study_of
):
    scored = prediction.risk_model_cross_validation.on(study_of(large)).toPandas()
    assert [(len(scored),)] == run_reference_query(
        large, "SELECT count(recorded_loss) FROM delivery"
    )
    assert (scored.groupby("pat_id")["fold"].nunique() == 1).all()
    assert scored["fold"].value_counts(normalize=True).between(0.15, 0.25).all()
    assert compute_auc(scored) >= 0.72


def test_blood_loss_regression_beats_baseline_with_calibrated_upper_bound(
    large, study_of
):
    scored = (
        prediction.blood_loss_regression.on(study_of(large)).toPandas().astype(float)
    )
    assert (
        (scored["predicted_ml"] >= 0) & (scored["predicted_ml"] <= scored["upper_ml"])
    ).all()
    labeled = scored.dropna()
    training_clause = (
        "FROM delivery WHERE delivery_time < '2023-12-01' AND recorded_loss >= 0"
    )
    [(train_mean,)] = run_reference_query(
        large, f"SELECT avg(ln(1 + recorded_loss)) {training_clause}"
    )
    y_true = np.log1p(labeled["recorded_loss"])
    assert ((np.log1p(labeled["predicted_ml"]) - y_true) ** 2).mean() <= 0.75 * (
        (train_mean - y_true) ** 2
    ).mean()
    assert 0.85 <= (labeled["recorded_loss"] <= labeled["upper_ml"]).mean() <= 0.95


@pytest.mark.parametrize(
    ("job", "held_out", "predictions"),
    [
        (prediction.hemorrhage_risk_model, "true", ["risk"]),
        (prediction.blood_loss_regression, "true", ["predicted_ml", "upper_ml"]),
        (prediction.risk_model_cross_validation, "fold = 1", ["risk"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    job, held_out, predictions, spark, hostile, study_of, tmp_path
):
    expected = collect_rows(
        job.on(study_of(hostile)).where(held_out).select("csn", *predictions)
    )
    scored_csns = {row[0] for row in expected}
    assert expected and all(None not in row for row in expected)
    modified = write_warehouse_with_losses(
        tmp_path, lambda csn, loss: Decimal(4000) if csn in scored_csns else loss
    )
    assert_same_rows(
        collect_rows(job(spark, modified).where(held_out).select("csn", *predictions)),
        expected,
    )


def test_models_return_no_estimates_without_positive_cases(study_of, tmp_path):
    study = study_of(
        write_warehouse_with_losses(tmp_path, lambda csn, loss: Decimal(300))
    )
    assert effects.adjusted_odds_ratios.on(study).collect() == []
    for job in (
        prediction.hemorrhage_risk_model,
        prediction.risk_model_cross_validation,
    ):
        assert {row.risk for row in job.on(study).collect()} == {None}


def test_every_timestamped_delivery_gets_inverse_propensity_weight(hostile, study_of):
    weights = (
        effects.oxytocin_propensity_weights.on(study_of(hostile))
        .toPandas()
        .set_index("csn")
    )
    treated_query = """
        SELECT csn, (bool_or(is_oxytocin AND is_given AND taken_time < delivery_time) IS TRUE)::INT
        FROM delivery LEFT JOIN drug_order USING (csn) LEFT JOIN drug_action USING (order_med_id)
        WHERE delivery_time IS NOT NULL GROUP BY csn"""
    assert weights["treated"].to_dict() == dict(
        run_reference_query(hostile, treated_query)
    )
    assert weights["propensity"].between(0.01, 0.99).all()
    assert np.allclose(
        1 / weights["weight"], (1 - weights["treated"] - weights["propensity"]).abs()
    )


def test_propensity_weights_balance_every_risk_factor(large, study_of):
    weights = (
        effects.oxytocin_propensity_weights.on(study_of(large))
        .toPandas()
        .set_index("csn")
    )
    assert weights["propensity"].between(0.01, 0.99).all()
    factors = build_factor_matrix(large)
    prevalences = [
        np.average(factors.loc[group.index], axis=0, weights=group["weight"])
        for _, group in weights.groupby("treated")
    ]
    assert np.abs(prevalences[0] - prevalences[1]).max() <= 0.01


@pytest.mark.parametrize("source", ["large", "hostile"])
def test_clusters_explain_variance_and_report_centroid_distances(
    source, request, study_of
):
    folder = request.getfixturevalue(source)
    factors = build_factor_matrix(folder)
    clusters = (
        risk_profile_clusters.on(study_of(folder))
        .toPandas()
        .set_index("csn")
        .loc[factors.index]
    )
    assert set(clusters["cluster_id"]) == set(range(8))
    assert (clusters["factor_count"] == factors.sum(axis=1)).all()
    assert (
        clusters.groupby(factors.apply(tuple, axis=1))["cluster_id"].nunique() == 1
    ).all()
    distances = (
        (factors - factors.groupby(clusters["cluster_id"]).transform("mean")) ** 2
    ).sum(axis=1)
    assert np.allclose(clusters["squared_distance"], distances, rtol=1e-12)
    assert distances.sum() <= 0.88 * ((factors - factors.mean()) ** 2).to_numpy().sum()


def test_bedside_score_uses_saved_model_coefficients(
    spark, hostile, study_of, tmp_path
):
    # These coefficients are made up for the test and have no clinical meaning.
    terms = (
        Term("(intercept)", "intercept", coefficient=-3.0),
        Term("leiomyomas", "factor", coefficient=2.5),
    )
    LinearModel(terms).save(StoredTable(spark, tmp_path))
    scored = prediction.bedside_risk_score.on(
        study_of(hostile), model=str(tmp_path), medium_from=0.1, high_from=0.25
    )
    scores = collect_by_key(scored, "csn")
    fibroids = build_factor_matrix(hostile)["leiomyomas"]
    assert len(scores) == len(fibroids) and fibroids.nunique() == 2
    for csn, has_fibroids in fibroids.items():
        risk = pytest.approx(1 / (1 + math.exp(3 - 2.5 * has_fibroids)))
        assert scores[csn][2:] == (risk, "high" if has_fibroids else "low")


def test_bedside_score_requires_model_and_tier_thresholds(hostile, study_of, tmp_path):
    with pytest.raises(TypeError, match="'model', 'medium_from', and 'high_from'"):
        prediction.bedside_risk_score.on(study_of(hostile))
    with pytest.raises(FileNotFoundError):
        prediction.bedside_risk_score.on(
            study_of(hostile), model=str(tmp_path), medium_from=0.1, high_from=0.2
        )


def test_out_of_range_values_are_clipped_and_flagged(spark):
    terms = Term("sbp", "number", center=120, scale=20).limited(60, 260)
    pressures = make_df(spark, [(55,), (60,), (None,), (900,)], "sbp int")
    features = pressures.select(*(term.value() for term in terms))
    assert collect_rows(features) == [(-3, 1, 0), (-3, 0, 0), (0, 0, 0), (7, 0, 1)]


def test_accuracy_metrics_count_ties_as_half_and_skip_unscored_rows(spark, either_path):
    rows = [
        ("a", 1, 0.5),
        ("a", 0, 0.5),
        ("a", 0, 0.0),
        ("a", 1, None),
        ("b", 0, 0.2),
        ("c", 1, None),
    ]
    rows += [("d", i % 2, i / 100) for i in range(20)]
    scored = make_df(spark, rows, "key string, outcome int, risk double")
    metrics = collect_by_key(
        audit.compute_accuracy_metrics(scored, ["key"], 0.2), "key"
    )
    assert metrics["a"][1:] == pytest.approx((4, 2, 1 / 3, 1 / 6, 0.75, 1, 0.5))
    assert metrics["b"][1:] == (1, 0, 0.2, pytest.approx(0.04), None, None, 0)
    assert metrics["c"][1:] == (1, 1, None, None, None, None, None)
    assert metrics["d"].auc == 0.55


def test_subgroup_audit_uses_cross_validated_risks(large, study_of):
    study = study_of(large)
    metrics = (
        audit.risk_model_subgroup_audit.on(study)
        .toPandas()
        .set_index(["dimension", "label"])
    )
    labels = get_deliveries_with_dimensions(study).select("csn", *DIMENSIONS)
    scored = (
        prediction.risk_model_cross_validation.on(study)
        .join(labels, "csn")
        .toPandas()
        .assign(all="all")
    )
    assert (metrics.groupby("dimension")["deliveries"].sum() == len(scored)).sum() == 5
    for (dimension, label), row in metrics.dropna().iterrows():
        assert row["auc"] == pytest.approx(
            compute_auc(scored[scored[dimension] == label])
        )
    assert metrics.loc[("all", "all"), "mean_risk"] == pytest.approx(
        scored["outcome"].mean(), abs=0.02
    )


def test_imputation_recovers_mean_and_variance_of_missing_values(spark):
    rng = np.random.default_rng(0)
    group = rng.integers(2, size=3000)
    truth = rng.multivariate_normal([0, 0], [[1, 0.8], [0.8, 1]], size=3000) + np.outer(
        group, [0, 1]
    )
    # The second value is missing more often when the first is high, which biases the complete-case mean.
    is_missing = rng.random(3000) < np.where(truth[:, 0] > 0, 0.6, 0.1)
    rows = [
        (key, [1.0, float(group[key])], [first, None if is_missing[key] else second])
        for key, (first, second) in enumerate(truth.tolist())
    ]
    inputs = stage(
        make_df(
            spark, rows, "key long, covariates array<double>, values array<double>"
        ),
        "inputs",
    )
    imputed = impute(inputs, "key", (2, 2), imputations=4, passes=30, seed=0).sort(
        "imputation", "key"
    )
    draws = np.array([row["values"] for row in imputed.collect()]).reshape(4, 3000, 2)

    assert imputed.first().converged
    assert (draws[:, ~is_missing] == truth[~is_missing]).all()
    assert abs(truth[~is_missing, 1].mean() - truth[:, 1].mean()) > 0.2
    assert draws[:, :, 1].mean() == pytest.approx(truth[:, 1].mean(), abs=0.04)
    # Imputed and true values each have a residual standard deviation of 0.6 given the other columns.
    assert (draws[:, is_missing, 1] - truth[is_missing, 1]).std() == pytest.approx(
        0.6 * math.sqrt(2), rel=0.06
    )


def test_imputation_fills_every_delivery_with_valid_values_and_preserves_observed_ones(
    generated, study_of
):
    study = study_of(generated)
    with pytest.warns(ConvergenceWarning):
        imputed = imputation.imputed_measurements.on(
            study, imputations=2, passes=3
        ).toPandas()
    source = build_measurement_table(study).join(
        study.deliveries.select("csn", "age", "gestation"), "csn"
    )
    source = source.withColumns(
        {name: number(name) for name, dtype in source.dtypes if dtype == "string"}
    )
    observed = source.toPandas().set_index("csn").astype(float)
    assert (
        set(observed) == set(imputation.MEASURES) >= set(COLUMN_GROUPS["vital signs"])
    )
    assert len(imputed) == 2 * len(observed) and not imputed["converged"].any()

    first, second = (
        table.set_index("csn").reindex_like(observed)
        for _, table in imputed.groupby("imputation")
    )
    assert (first["hemoglobin"] != second["hemoglobin"]).any()
    for table in (first, second):
        assert table.notna().all(axis=None) and (
            (table == observed) | observed.isna()
        ).all(axis=None)
        draws = table[observed.isna()]
        assert (
            draws.min(axis=None) >= 0
            and draws[["first_o2sat", "max_o2sat"]].max(axis=None) <= 100
        )
        assert not (draws["min_pulse"] > table["first_pulse"] + 0.5).any()
        assert not (draws["max_pulse"] < table["first_pulse"] - 0.5).any()


def test_imputation_keeps_extreme_values_and_rejects_impossible_ones_only_when_enabled(
    spark, tmp_path
):
    parts = [rules(("lab", "ast", "exact", "1"))]
    for csn, (ast, oxygen) in enumerate(
        [("400", "78"), ("-1", "970"), *[("20", "98"), ("25", "97")] * 20], 1
    ):
        parts += [mother(str(csn)), make_delivery(csn, str(csn), "2023-08-10 12:00")]
        parts += [
            make_lab_order(csn, str(csn), "2023-08-09", [("1", ast)]),
            make_flowsheet(csn, csn, [("10", oxygen, "2023-08-10")]),
        ]
    folder = write_warehouse(tmp_path, *parts)

    def run_imputation(**options):
        df = imputation.imputed_measurements(
            spark, folder, imputations=1, passes=5, **options
        )
        return (
            df.where("csn <= 2")
            .sort("csn")
            .select("ast", "min_o2sat", "rejected")
            .collect()
        )

    assert run_imputation() == [(400, 78, []), (-1, 970, [])]
    extreme_row, invalid_row = run_imputation(reject_impossible=True)
    assert (
        extreme_row == (400, 78, [])
        and invalid_row.ast >= 20
        and 78 <= invalid_row.min_o2sat <= 98
    )
    assert set(invalid_row.rejected) == {"ast", "first_o2sat", "min_o2sat", "max_o2sat"}


def test_confidence_intervals_widen_with_missing_information():
    critical_values = [imputation.t_critical_value(dof) for dof in (1, 4, 30, 1e6)]
    assert critical_values == pytest.approx([12.7062, 2.7764, 2.0423, 1.96], abs=1e-4)
    pooled = imputation.pool_estimates(
        [
            Term("x", "number", coefficient=b, standard_error=math.sqrt(3))
            for b in (-1.0, 1.0)
        ]
    )
    assert pooled["degrees_of_freedom"] == pytest.approx(4)
    assert math.log(pooled["ci_high"]) == pytest.approx(2.7764 * math.sqrt(6), abs=1e-3)


def test_pooled_estimates_follow_rubins_rules(hostile, study_of):
    pooled = imputation.matrix_multiple_imputation.on(
        study_of(hostile), imputations=3, passes=2
    )
    pooled = pooled.toPandas().set_index("term")
    assert (pooled["imputations"] == 3).all() and pooled.loc[
        "hemoglobin", "between_variance"
    ] > 0
    assert np.allclose(
        pooled["standard_error"] ** 2,
        pooled["within_variance"] + 4 / 3 * pooled["between_variance"],
    )
    assert (
        (pooled["ci_low"] < pooled["odds_ratio"])
        & (pooled["odds_ratio"] < pooled["ci_high"])
    ).all()
