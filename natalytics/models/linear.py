"""L2-regularized linear and logistic regression, with models represented as small, readable tables of terms.

Fitting uses Newton's method, which reaches machine precision in under ten passes over the data, yields
standard errors, and handles all folds or imputations in the same passes. Scoring is a plain Spark
expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalytics.functions.columns import flag, nested_literal, named
from natalytics.models.sums import sum_by_model
from natalytics.operators.staging import stage
from natalytics.sources.stored import StoredTable

_TERMS_SCHEMA = """
    array<struct<name: string, kind: string, center: double, scale: double, low: double, high: double,
                 coefficient: double, standard_error: double>>"""
_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so a final step this small leaves an error of about 1e-10.
_STEP_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Term:
    """A predictor with its preprocessing parameters and, once fitted, its coefficient.

    A 'factor' is 1 if the ``risk_factors`` array contains ``name``. A 'number' is the column ``name``, clipped to
    [``low``, ``high``], minus ``center``, divided by ``scale``; nulls are treated as ``center``.
    'below' and 'above' are indicators that are 1 if that column is less than ``low`` or greater than ``high``.
    """

    name: str
    kind: Literal["intercept", "factor", "number", "below", "above"]
    center: float = 0.0
    scale: float = 1.0
    low: float | None = None
    high: float | None = None
    coefficient: float | None = None
    standard_error: float | None = None

    def value(self) -> Column:
        """Return the preprocessed predictor, which is never null."""
        if self.kind == "intercept":
            return F.lit(1.0)
        if self.kind == "factor":
            return flag(F.array_contains("risk_factors", self.name))
        raw = F.col(self.name).cast("double")
        out_of_range = {"below": raw < F.lit(self.low), "above": raw > F.lit(self.high)}
        if self.kind in out_of_range:
            return flag(out_of_range[self.kind])
        clipped = (
            F.when(out_of_range["below"], self.low)
            .when(out_of_range["above"], self.high)
            .otherwise(raw)
        )
        return F.zeroifnull((clipped - self.center) / self.scale)

    def limited(self, low: float, high: float) -> list[Term]:
        """Return this term clipped to the limits, plus indicator terms that model the effect of out-of-range values."""
        return [
            replace(self, kind=kind, low=low, high=high)
            for kind in ("number", "below", "above")
        ]


INTERCEPT = Term("(intercept)", "intercept")


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear or logistic model. A model that could not be fitted has no terms and predicts null."""

    terms: tuple[Term, ...] = ()

    def predict(self) -> Column:
        """Return the linear predictor."""
        return predict_by_model({0: self}, F.lit(0))

    def probability(self) -> Column:
        """Return the predicted probability of a logistic model."""
        return logistic(self.predict())

    def save(self, table: StoredTable) -> None:
        """Save the model as one row per term, including the preprocessing parameters."""
        table.replace(terms_to_df(table.spark, self.terms))

    @classmethod
    def load(cls, table: StoredTable) -> LinearModel:
        """Load a model written by `save`."""
        return cls(tuple(Term(**row.asDict()) for row in table.read().collect()))


def terms_to_df(spark: SparkSession, terms: Sequence[Term]) -> DataFrame:
    """Return a DataFrame with one row per term and one column per field."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal([asdict(term) for term in terms], _TERMS_SCHEMA))
    )


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def predict_by_model(models: Mapping[int, LinearModel], model_id_col: Column) -> Column:
    """Return the linear predictor of the model in ``model_id_col``, or null. All models must have the same terms."""
    fitted = {model_id: model for model_id, model in models.items() if model.terms}
    if not fitted:
        return F.lit(None).cast("double")
    coefficients = {
        model_id: [term.coefficient for term in model.terms]
        for model_id, model in fitted.items()
    }
    row_coefficients = nested_literal(coefficients, "map<string, array<double>>")[
        model_id_col.cast("string")
    ]
    products = F.zip_with(
        _feature_vector(next(iter(fitted.values())).terms),
        row_coefficients,
        lambda x, coef: x * coef,
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _feature_vector(terms: Sequence[Term]) -> Column:
    return F.array(*(term.value() for term in terms)).cast("array<double>")


def fit_models(
    df: DataFrame,
    terms: Sequence[Term],
    response: Column,
    *,
    models: Column,
    family: Literal["logistic", "linear"] = "logistic",
    weight: Column | None = None,
    penalty: float = 1.0,
) -> dict[int, LinearModel]:
    """Fit an intercept and ``terms`` for each model ID, using the rows whose ``models`` array contains that ID.

    The fit minimizes the total loss plus ``penalty`` / 2 times the sum of the squared coefficients of ``terms``.
    A logistic response may be a proportion of ``weight`` observations. Rows with a null response are dropped,
    and a logistic model is omitted if its rows contain only one class.
    """
    terms = [INTERCEPT, *terms]
    num_terms = len(terms)
    weight = F.lit(1) if weight is None else weight
    columns = {
        "x": _feature_vector(terms),
        "y": response.cast("double"),
        "w": weight.cast("double"),
    }
    design_df = stage(
        df.where(response.isNotNull()).select(models.alias("models"), *named(columns)),
        "design",
    )
    penalties = np.array([0.0] + [penalty] * (num_terms - 1))
    solvers = _init_solvers(design_df, family, num_terms)

    for _ in range(_MAX_ITERATIONS):
        trial_coefficients = {
            model_id: solver.trial
            for model_id, solver in solvers.items()
            if not solver.done
        }
        if not trial_coefficients:
            return {
                model_id: solver.result(terms) for model_id, solver in solvers.items()
            }
        for model_id, sums in _loss_and_derivatives(
            design_df, trial_coefficients, family
        ).items():
            solvers[model_id].advance(
                sums[0],
                sums[1 : num_terms + 1],
                sums[num_terms + 1 :].reshape(num_terms, num_terms),
                penalties,
            )
            solvers[model_id].done |= family == "linear"
    raise ArithmeticError(
        f"the regression did not converge in {_MAX_ITERATIONS} passes"
    )


def fit_model(
    df: DataFrame, terms: Sequence[Term], response: Column, **options: object
) -> LinearModel:
    """Fit a single model. See `fit_models` for the options."""
    return fit_models(df, terms, response, models=F.lit([0]), **options).get(
        0, LinearModel()
    )


class _NewtonSolver:
    """Newton's method for a single model, with step halving when the objective increases."""

    def __init__(self, start: np.ndarray) -> None:
        self.trial = self.best = start
        self.objective = np.inf
        self.covariance = np.empty(0)
        self.done = False

    def advance(
        self,
        loss: float,
        gradient: np.ndarray,
        hessian: np.ndarray,
        penalties: np.ndarray,
    ) -> None:
        objective = loss + penalties @ self.trial**2 / 2
        if objective > self.objective * (1 + 1e-9):
            self.trial = (self.trial + self.best) / 2
            return
        self.best, self.objective = self.trial, objective
        self.covariance = np.linalg.inv(hessian + np.diag(penalties))
        step = self.covariance @ (gradient + penalties * self.best)
        self.trial = self.best - step
        self.done = bool(np.abs(step).max() < _STEP_TOLERANCE)

    def result(self, terms: Sequence[Term]) -> LinearModel:
        fitted = zip(
            terms,
            self.trial.tolist(),
            np.sqrt(np.diag(self.covariance)).tolist(),
            strict=True,
        )
        return LinearModel(
            tuple(
                replace(term, coefficient=coef, standard_error=se)
                for term, coef, se in fitted
            )
        )


def _init_solvers(
    design_df: DataFrame, family: str, num_terms: int
) -> dict[int, _NewtonSolver]:
    """Create a solver for each model that can be fitted, initialized at its intercept-only solution."""
    solvers = {}
    exploded_df = design_df.withColumn("model", F.explode("models"))
    for model_id, mean in (
        exploded_df.groupBy("model")
        .agg(F.sum(F.col("y") * F.col("w")) / F.sum("w"))
        .collect()
    ):
        if family == "linear" or 0 < mean < 1:
            intercept = mean if family == "linear" else np.log(mean / (1 - mean))
            solvers[model_id] = _NewtonSolver(
                np.array([intercept] + [0.0] * (num_terms - 1))
            )
    return solvers


def _loss_and_derivatives(
    design_df: DataFrame, coefficients: Mapping[int, np.ndarray], family: str
) -> dict[int, np.ndarray]:
    def compute_partial_sums(
        model_id: int, x: np.ndarray, y: np.ndarray, w: np.ndarray
    ) -> np.ndarray:
        score = x @ coefficients[model_id]
        if family == "linear":
            loss = (score - y) ** 2 / 2
            mean = score
            curvature = w
        else:
            log_normalizer = np.logaddexp(0, score)
            loss = log_normalizer - y * score
            mean = np.exp(score - log_normalizer)
            curvature = w * mean * (1 - mean)
        return np.concatenate(
            [[w @ loss], x.T @ (w * (mean - y)), ((x.T * curvature) @ x).ravel()]
        )

    return sum_by_model(
        design_df.withColumn(
            "models", F.array_intersect("models", F.lit(list(coefficients)))
        ),
        compute_partial_sums,
    )
