"""A compact points-based hemorrhage risk score that a hospital's EHR system can compute on its own.

Criteria are picked by forward selection on the co-occurrence matrix of a few hundred candidates, computed in one pass
over the training deliveries. Points are the rounded coefficients of a logistic regression on the selected criteria.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.analysis.outcomes import is_case
from natalytics.functions.clock import timestamp_literal
from natalytics.functions.columns import flag, nested_literal
from natalytics.functions.labels import classify
from natalytics.models.imputation import MEASURES, delivery_measures
from natalytics.models.predictors import TRAINING_END
from natalytics.models.sums import sum_by_model
from natalytics.sources.scratch import new_scratch_path
from natalytics.sources.stored import StoredTable
from natalytics.study import Study, job

MOST_CRITERIA, MOST_POINTS = 15, 10

_FACTOR_PREFIX = "dx:"
# Candidate thresholds for a measure: at or above each quantile q, or below the quantile 1 - q.
_UPPER_QUANTILES = (0.5, 0.75, 0.9, 0.95)
# Minimum z-score to select a criterion. Stricter for measures, which involve ten times as many comparisons.
_FACTOR_EVIDENCE, _MEASURE_EVIDENCE = 2.0, 3.0
# Maximum percentage of training deliveries at or above each tier.
_TIER_PERCENT = {"medium_from": 30, "high_from": 10}
_NEWTON_STEPS = 25
_SCHEMA = """
    array<struct<variable: string, comparison: string, threshold: decimal(18,6), points: int,
                 train_deliveries: bigint, train_cases: bigint, medium_from: int, high_from: int, auc: double>>"""


class Criterion(NamedTuple):
    """A threshold test ('>=' or '<') on a measure or a 0/1 risk factor. Null values never meet a criterion."""

    variable: str
    comparison: str
    threshold: float

    def is_met(self) -> Column:
        """Return 1 if a `delivery_measures` row meets the criterion, otherwise 0."""
        value = _variable_column(self.variable)
        threshold = float(self.threshold)
        return flag(
            value >= threshold if self.comparison == ">=" else value < threshold
        )


def _variable_column(variable: str) -> Column:
    if variable.startswith(_FACTOR_PREFIX):
        return F.array_contains(
            "risk_factors", variable.removeprefix(_FACTOR_PREFIX)
        ).cast("double")
    return F.col("measures")[MEASURES.index(variable)]


def _build_candidate_criteria(train_df: DataFrame) -> list[Criterion]:
    """Build criteria for age >= 35, each observed risk factor, and rounded quantiles of each measure."""
    factors = train_df.select(F.explode("risk_factors")).distinct().collect()
    candidates = {
        Criterion("age", ">=", 35.0),
        *(Criterion(_FACTOR_PREFIX + factor, ">=", 1.0) for (factor,) in factors),
    }
    cutoffs = [(">=", q) for q in _UPPER_QUANTILES] + [
        ("<", 1 - q) for q in _UPPER_QUANTILES
    ]
    values_df = train_df.select(
        F.posexplode("measures").alias("place", "value")
    ).dropna()
    quantiles_df = values_df.groupBy("place").agg(
        F.percentile_approx("value", [q for _, q in cutoffs])
    )
    for idx, quantiles in quantiles_df.collect():
        candidates |= {
            Criterion(MEASURES[idx], op, float(f"{value:.3g}"))
            for (op, _), value in zip(cutoffs, quantiles)
        }
    return sorted(candidates)


def _cooccurrence_matrix(
    train_df: DataFrame, candidates: Sequence[Criterion]
) -> np.ndarray:
    """Count deliveries for each pair of indicators: the candidates, the case label, and a constant 1."""
    variables, indices = np.unique(
        [candidate.variable for candidate in candidates], return_inverse=True
    )
    is_upper = np.array([candidate.comparison == ">=" for candidate in candidates])
    thresholds = np.array([candidate.threshold for candidate in candidates])

    def compute_gram(_: int, values: np.ndarray, cases: np.ndarray) -> np.ndarray:
        is_met = np.where(
            is_upper, values[:, indices] >= thresholds, values[:, indices] < thresholds
        )
        design = np.column_stack([is_met, cases, np.ones(len(cases))])
        return design.T @ design

    values = F.array(*map(_variable_column, variables.tolist())).alias("values")
    sums = sum_by_model(
        train_df.select(
            F.lit([0]).alias("models"), values, flag(is_case()).alias("case")
        ),
        compute_gram,
    )
    size = len(candidates) + 2
    return sums.get(0, np.zeros(size * size)).reshape(size, size)


def _chosen(cooccurrence: np.ndarray, min_z_scores: np.ndarray) -> list[int]:
    """Return candidate indices by forward selection, adding the one that raises risk most given those selected."""
    num_deliveries = cooccurrence[-1, -1]
    selected = []
    residual = (
        cooccurrence[:-1, :-1]
        - np.outer(cooccurrence[-1, :-1], cooccurrence[-1, :-1]) / num_deliveries
    )
    while len(selected) < MOST_CRITERIA and residual[-1, -1] > 1e-6:
        variances = residual.diagonal()[:-1]
        z_scores = residual[-1, :-1] / np.sqrt(
            variances.clip(1e-6) * residual[-1, -1] / num_deliveries
        )
        z_scores[variances <= 1e-6] = 0
        if not (z_scores >= min_z_scores).any():
            return selected or [int(z_scores.argmax())]
        selected.append(
            best := int(np.where(z_scores >= min_z_scores, z_scores, 0).argmax())
        )
        residual = (
            residual - np.outer(residual[best], residual[best]) / residual[best, best]
        )
    return selected


def _points(train_df: DataFrame, criteria: Sequence[Criterion]) -> list[int]:
    """Return points proportional to ridge logistic coefficients, fitted on counts of at most 2 ** 15 patterns."""
    pattern = F.array(*(criterion.is_met() for criterion in criteria))
    patterns, counts, cases = zip(
        *train_df.groupBy(pattern).agg(F.count("*"), F.count_if(is_case())).collect()
    )
    design = np.column_stack([np.ones(len(counts)), patterns])
    counts = np.array(counts)
    cases = np.array(cases)
    penalty = np.diag([0.0] + [1.0] * len(criteria))
    coefficients = np.zeros(len(criteria) + 1)
    for _ in range(_NEWTON_STEPS):
        risk = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (counts * risk * (1 - risk)) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (cases - counts * risk) - penalty @ coefficients
        )
        coefficients += step / max(np.abs(step).max(), 1)
    effects = coefficients[1:]
    return (
        np.rint(MOST_POINTS * effects / max(effects.max(), 1e-6))
        .clip(1, MOST_POINTS)
        .astype(int)
        .tolist()
    )


def _total_points(criteria: Sequence[Criterion], points: Sequence[int]) -> Column:
    return sum(
        (criterion.is_met() * weight for criterion, weight in zip(criteria, points)),
        F.lit(0),
    )


def _compute_tiers_and_auc(
    df: DataFrame, score: Column, trains: Column
) -> dict[str, int | float | None]:
    """Compute the tier cutoffs on the training set and the AUC on the validation set."""
    counts = np.zeros((2, 2, MOST_CRITERIA * MOST_POINTS + 2))
    for *cell, count in (
        df.groupBy(flag(trains), flag(is_case()), score).count().collect()
    ):
        counts[tuple(cell)] = count
    tail_counts = counts[1].sum(axis=0)[::-1].cumsum()[::-1]
    tiers = {
        name: int((100 * tail_counts <= percent * tail_counts[0]).argmax())
        for name, percent in _TIER_PERCENT.items()
    }
    controls, cases = counts[0]
    num_pairs = cases.sum() * controls.sum()
    return tiers | {
        "auc": (
            cases @ (controls.cumsum() - controls / 2) / num_pairs
            if num_pairs
            else None
        )
    }


def fit_scorecard(df: DataFrame, trains: Column) -> DataFrame:
    """Fit a scorecard on the labeled `delivery_measures` rows where ``trains`` is true, and validate it on the rest.

    Returns one row per criterion, or no rows if the training set lacks cases or controls.
    """
    train_df, records = df.where(trains), []
    candidates = _build_candidate_criteria(train_df)
    cooccurrence = _cooccurrence_matrix(train_df, candidates)
    if 0 < cooccurrence[-2, -2] < cooccurrence[-1, -1]:
        is_factor = [
            candidate.variable.startswith(_FACTOR_PREFIX) for candidate in candidates
        ]
        selected_indices = _chosen(
            cooccurrence, np.where(is_factor, _FACTOR_EVIDENCE, _MEASURE_EVIDENCE)
        )
        criteria = [candidates[idx] for idx in selected_indices]
        points = _points(train_df, criteria)
        tiers_and_auc = _compute_tiers_and_auc(
            df, _total_points(criteria, points), trains
        )
        for idx, weight in zip(selected_indices, points):
            num_cases, num_deliveries = cooccurrence[idx, -2:].astype(int).tolist()
            criterion_stats = {
                "points": weight,
                "train_deliveries": num_deliveries,
                "train_cases": num_cases,
            }
            records.append(candidates[idx]._asdict() | criterion_stats | tiers_and_auc)
    return df.sparkSession.range(1, numPartitions=1).select(
        F.inline(nested_literal(records, _SCHEMA))
    )


def apply_scorecard(df: DataFrame, scorecard_df: DataFrame) -> DataFrame:
    """Return ``score`` and ``tier`` per ``csn`` of `delivery_measures`. An empty scorecard gives 0 and a null tier."""
    records = scorecard_df.collect()
    criteria = [
        Criterion(row.variable, row.comparison, row.threshold) for row in records
    ]
    score = F.col("score")
    tier = F.lit(None).cast("string")
    if records:
        tier = classify(
            {
                "high": score >= records[0].high_from,
                "medium": score >= records[0].medium_from,
            },
            "low",
        )
    return df.select(
        "csn", _total_points(criteria, [row.points for row in records]).alias("score")
    ).withColumn("tier", tier)


@job
def bedside_scorecard(
    study: Study, *, split: date = TRAINING_END, output: str | None = None
) -> DataFrame:
    """Derive a points score with three risk tiers from the deliveries before ``split``, and validate it on the rest.

    Up to 15 criteria on the risk factors, age, gestation, body measures, labs and vital signs are worth 1 to 10 points
    each. The medium and high tiers begin at the lowest scores that at most 30% and 10% of the training deliveries
    reach. The scorecard is written to ``<output>/scorecard``. Every delivery in the study is then scored from that
    stored table alone, and the results are written to ``<output>/scores``.
    """
    measures_df, output = delivery_measures(study), output or new_scratch_path(
        study.spark, "scorecard"
    )
    scorecard_table, scores_table = (
        StoredTable(study.spark, f"{output}/{name}") for name in ("scorecard", "scores")
    )
    labeled_df = measures_df.dropna(subset=["delivery_time", "recorded_loss"])
    scorecard_table.replace(
        fit_scorecard(
            labeled_df, trains=F.col("delivery_time") < timestamp_literal(split)
        )
    )
    scores_table.replace(apply_scorecard(measures_df, scorecard_table.read()))
    return scorecard_table.read()
