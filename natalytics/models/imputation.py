"""Multiple imputation of the wide table's missing values, so that estimates use every delivery.

Measures are transformed to normal scores by their rank among the plausible observed values, imputed, and then
transformed back. This quantile transform handles both skewed and bounded measures, keeps imputed values within the
observed range, and limits the influence of data entry errors without modifying them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist, fmean, variance

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.analysis.outcomes import is_case
from natalytics.config import Site
from natalytics.features.diagnoses import with_risk_factors
from natalytics.functions.columns import flag, nested_literal, named
from natalytics.functions.numbers import number
from natalytics.models.augmentation import impute
from natalytics.models.linear import INTERCEPT, Term, fit_models
from natalytics.models.predictors import factor_terms
from natalytics.operators.staging import stage
from natalytics.plans.matrix import COLUMN_GROUPS, build_measurement_table
from natalytics.study import Study, job

_VITAL_SIGNS = tuple(
    name.removeprefix("first_")
    for name in COLUMN_GROUPS["vital signs"]
    if name.startswith("first_")
)
_TEXT_MEASURES = (
    "height",
    "admission_bmi",
    *(f"first_{sign}" for sign in _VITAL_SIGNS),
    *COLUMN_GROUPS["labs"],
)
_VITAL_EXTREMES = tuple(
    f"{stat}_{sign}" for sign in _VITAL_SIGNS for stat in ("max", "min")
)
_NUMERIC_MEASURES = ("age", "gestation", "admission_weight", *_VITAL_EXTREMES)
MEASURES = (*_NUMERIC_MEASURES, *_TEXT_MEASURES)

# The measures in the pooled model. Each odds ratio is reported per increase of ``scale`` units.
_ANALYSIS_TERMS = (
    Term("age", "number", center=30, scale=5),
    Term("gestation", "number", center=273, scale=7),
    Term("admission_bmi", "number", center=30, scale=5),
    Term("first_sbp", "number", center=120, scale=10),
    Term("first_pulse", "number", center=85, scale=10),
    Term("hemoglobin", "number", center=12, scale=1),
    Term("platelet", "number", center=225, scale=50),
)
_POOLED_SCHEMA = """
    array<struct<term: string, per_units: double, imputations: int, coefficient: double, standard_error: double,
                 degrees_of_freedom: double, odds_ratio: double, ci_low: double, ci_high: double,
                 within_variance: double, between_variance: double, missing_information: double>>"""

# The normal scores at which a measure's quantiles are computed.
_NORMAL_SCORE_GRID = np.linspace(-3, 3, 121)
# Beyond this many degrees of freedom, Student's t-distribution is effectively normal.
_MAX_DEGREES_OF_FREEDOM = 1e6

# Maps a measure's index in `MEASURES` to its interpolation knots and their normal scores.
Scales = dict[int, tuple[np.ndarray, np.ndarray]]


def _get_plausible_range(site: Site, measure: str) -> tuple[float, float]:
    """Return the site's limits for a measure or its underlying vital sign, defaulting to a non-negative range."""
    return site.limits.get(measure) or site.limits.get(
        measure.partition("_")[2], (0, 1e9)
    )


def delivery_measures(study: Study) -> DataFrame:
    """Return deliveries with `MEASURES` as a numeric array, and a ``possible`` copy with implausible values nulled."""
    df = with_risk_factors(study, study.deliveries).join(
        build_measurement_table(study), "csn", "left"
    )
    parsed = F.transform(
        F.array(*_TEXT_MEASURES), lambda text: number(text).cast("double")
    )
    limits = nested_literal(
        [_get_plausible_range(study.site, name) for name in MEASURES],
        "array<array<double>>",
    )
    plausible = F.zip_with(
        "measures",
        limits,
        lambda value, limit: F.when(value.between(limit[0], limit[1]), value),
    )
    df = df.withColumn("measures", F.concat(F.array(*_NUMERIC_MEASURES), parsed))
    df = df.select(
        "csn",
        "delivery_time",
        "recorded_loss",
        "risk_factors",
        "measures",
        plausible.alias("possible"),
    )
    return stage(df, "measures")


def _fit_normal_score_scales(df: DataFrame) -> Scales:
    """Fit a normal score transform for each measure with any plausible value. Ties get their mean score."""
    probabilities = [NormalDist().cdf(z) for z in _NORMAL_SCORE_GRID]
    density = np.exp(-(_NORMAL_SCORE_GRID**2) / 2)
    values_df = df.select(F.posexplode("possible").alias("place", "value")).dropna()
    scales = {}
    for pos, quantiles in sorted(
        values_df.groupBy("place")
        .agg(F.percentile_approx("value", probabilities))
        .collect()
    ):
        knots, knot_indices = np.unique(quantiles, return_inverse=True)
        scales[pos] = knots, np.bincount(
            knot_indices, density * _NORMAL_SCORE_GRID
        ) / np.bincount(knot_indices, density)
    return scales


def _rescale(values: Column, mappings: list[tuple[np.ndarray, np.ndarray]]) -> Column:
    """Linearly interpolate each array element using its (source, target) knots, preserving nulls."""

    def interpolate(arrays: pa.Array) -> pa.Array:
        original = (
            arrays.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(arrays), len(mappings))
        )
        rescaled = np.array(
            [
                np.interp(column, *mapping)
                for column, mapping in zip(original.T, mappings)
            ]
        ).T
        offsets = np.arange(len(arrays) + 1) * len(mappings)
        return pa.ListArray.from_arrays(
            offsets, pa.array(rescaled.ravel(), mask=np.isnan(original).ravel())
        )

    return F.arrow_udf(interpolate, "array<double>")(values)


def _in_order(observed: dict[str, Column]) -> dict[str, Column]:
    """Return the vital sign columns with imputed values clipped so the first reading lies between the min and max."""
    columns = {}
    for sign in _VITAL_SIGNS:
        min_col, first_col, max_col = (
            f"{stat}_{sign}" for stat in ("min", "first", "max")
        )
        columns[first_col] = F.coalesce(
            observed[first_col],
            F.least(F.greatest(first_col, observed[min_col]), observed[max_col]),
        )
        columns[min_col] = F.coalesce(
            observed[min_col], F.round(F.least(min_col, columns[first_col]))
        )
        columns[max_col] = F.coalesce(
            observed[max_col], F.round(F.greatest(max_col, columns[first_col]))
        )
    return columns


def _impute_measures(
    study: Study,
    factors: list[Term],
    imputations: int,
    passes: int,
    seed: int,
    reject_impossible: bool,
) -> DataFrame:
    measures_df = delivery_measures(study)
    scales = _fit_normal_score_scales(measures_df)
    accepted = F.col("possible" if reject_impossible else "measures")
    imputable = F.transform(
        nested_literal(list(scales), "array<int>"), lambda pos: accepted[pos]
    )
    scores = _rescale(imputable, list(scales.values()))
    # Include the outcome as a covariate; otherwise imputation would bias associations with it toward zero.
    covariates = [
        INTERCEPT.value(),
        flag(is_case()),
        flag(is_case().isNull()),
        *(term.value() for term in factors),
    ]
    input_df = measures_df.select(
        "csn", F.array(*covariates).alias("covariates"), scores.alias("values")
    )
    imputed_df = impute(
        input_df,
        "csn",
        (len(covariates), len(scales)),
        imputations=imputations,
        passes=passes,
        seed=seed,
    )
    imputed_df = imputed_df.withColumn(
        "values", _rescale(F.col("values"), [scale[::-1] for scale in scales.values()])
    )

    observed = {name: accepted[pos] for pos, name in enumerate(MEASURES)}
    filled = {
        MEASURES[pos]: F.coalesce(accepted[pos], F.col("values")[index])
        for index, pos in enumerate(scales)
    }
    audit_columns = {
        "imputed_values": F.size(F.filter(imputable, F.isnull)),
        "rejected": F.filter(
            F.lit(list(MEASURES)),
            lambda _, pos: ~accepted[pos].eqNullSafe(F.col("measures")[pos]),
        ),
    }
    return (
        measures_df.join(imputed_df.hint("merge"), "csn")
        .withColumns(observed | filled)
        .withColumns(_in_order(observed))
        .select(
            "imputation",
            "csn",
            "recorded_loss",
            "risk_factors",
            "converged",
            *named(audit_columns),
            *MEASURES,
        )
    )


@job
def imputed_measurements(
    study: Study,
    *,
    imputations: int = 5,
    passes: int = 80,
    seed: int = 0,
    reject_impossible: bool = False,
) -> DataFrame:
    """Generate multiple imputations of the labs, vital signs and body measures of every delivery.

    Returns one row per imputation and delivery. Parseable values are preserved. Missing and unparseable ones are
    sampled conditional on the delivery's other measures, risk factors and outcome, and are not meaningful for an
    individual patient. With ``reject_impossible``, values outside the site's limits are also imputed, and their
    measures are listed in ``rejected``. A measure with no plausible values at all is not imputed. ``converged``
    indicates whether the chains converged within ``passes``.
    """
    imputed_df = _impute_measures(
        study, factor_terms(study), imputations, passes, seed, reject_impossible
    )
    return imputed_df.drop("recorded_loss", "risk_factors")


def t_critical_value(dof: float, confidence: float = 0.95) -> float:
    """Return the two-sided critical value of Student's t-distribution with ``dof`` degrees of freedom."""
    # With t = sqrt(dof) * tan(angle), the angle's density is proportional to a power of its cosine.
    angles = np.linspace(0, min(math.pi / 2, 12 / math.sqrt(dof)), 20_001)
    cumulative_mass = np.cumsum(np.cos((angles[1:] + angles[:-1]) / 2) ** (dof - 1))
    return math.sqrt(dof) * math.tan(
        np.interp(confidence * cumulative_mass[-1], cumulative_mass, angles[1:])
    )


def pool_estimates(fits: Sequence[Term]) -> dict[str, object]:
    """Pool one term's estimates across imputations using Rubin's rules, including the degrees of freedom."""
    estimate = fmean(fit.coefficient for fit in fits)
    between_var = variance(fit.coefficient for fit in fits)
    within_var = fmean(fit.standard_error**2 for fit in fits)
    missing_var = (1 + 1 / len(fits)) * between_var
    standard_error = math.sqrt(within_var + missing_var)
    missing_information = missing_var / (within_var + missing_var)
    dof = 1 / max(missing_information**2 / (len(fits) - 1), 1 / _MAX_DEGREES_OF_FREEDOM)
    margin = t_critical_value(dof) * standard_error
    return {
        "term": fits[0].name,
        "per_units": fits[0].scale,
        "imputations": len(fits),
        "coefficient": estimate,
        "standard_error": standard_error,
        "degrees_of_freedom": dof,
        "odds_ratio": math.exp(estimate),
        "ci_low": math.exp(estimate - margin),
        "ci_high": math.exp(estimate + margin),
        "within_variance": within_var,
        "between_variance": between_var,
        "missing_information": missing_information,
    }


@job
def matrix_multiple_imputation(
    study: Study,
    *,
    imputations: int = 5,
    passes: int = 80,
    seed: int = 0,
    reject_impossible: bool = False,
) -> DataFrame:
    """Estimate adjusted odds ratios of hemorrhage on `imputed_measurements`, pooled by Rubin's rules.

    Returns one row per risk factor and analyzed measure, fitted on deliveries with a recorded blood loss.
    ``odds_ratio`` is for an increase of ``per_units`` within the site's limits; out-of-range values get separate
    indicator terms, which are not reported. ``missing_information`` is the fraction of the estimate's variance due to
    missing data, and ``converged`` indicates whether the imputation chains converged within ``passes``.
    """
    if imputations < 2:
        raise ValueError("pooling needs at least two imputations")
    factors = factor_terms(study)
    numeric_terms = [
        term
        for measure in _ANALYSIS_TERMS
        for term in measure.limited(*_get_plausible_range(study.site, measure.name))
    ]
    imputed_df = _impute_measures(
        study, factors, imputations, passes, seed, reject_impossible
    )
    models = fit_models(
        imputed_df, [*numeric_terms, *factors], is_case(), models=F.array("imputation")
    )
    fits_by_term = zip(*(model.terms for model in models.values()))
    pooled = [
        pool_estimates(fits)
        for fits in fits_by_term
        if fits[0].kind in ("number", "factor")
    ]
    return (
        imputed_df.select("converged")
        .limit(1)
        .select(F.inline(nested_literal(pooled, _POOLED_SCHEMA)), "converged")
    )
