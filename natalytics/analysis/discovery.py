"""Screening of all diagnoses and drugs for risk factors not yet included in the study."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.analysis.outcomes import hemorrhage_outcomes
from natalytics.features.diagnoses import get_diagnosis_events, get_icd_codes
from natalytics.features.medications import get_administered_doses
from natalytics.functions.columns import named
from natalytics.operators.ordered import running_min, running_sum, scan
from natalytics.operators.rows import union_all
from natalytics.operators.skew import join_summary
from natalytics.operators.staging import stage
from natalytics.study import Study, job

_OUTCOMES = ("all_cause", "atonic")
_MIN_P_VALUE = 1e-300


def make_hypergeometric_sf(population: int) -> Callable[..., Column]:
    """Return an Arrow UDF of (observed, draws, successes) for the hypergeometric tail probability P(X >= observed)."""

    def sf(observed: int, draws: int, successes: int) -> float:
        # By Hoeffding's bound, the probability of counts beyond this radius from the mean underflows a double.
        mean = draws * successes / population
        radius = 20 * math.sqrt(min(draws, successes)) + 1
        lower = max(0, draws + successes - population, math.floor(mean - radius))
        counts = np.arange(
            lower, min(draws, successes, math.ceil(mean + radius)), dtype=float
        )
        # Compute the PMF by recurrence to avoid factorials and their rounding error.
        ratios = (
            (draws - counts)
            * (successes - counts)
            / ((counts + 1) * (population - draws - successes + counts + 1))
        )
        log_weights = np.concatenate([[0], np.cumsum(np.log(ratios))])
        weights = np.exp(log_weights - log_weights.max())
        return weights[max(observed - lower, 0) :].sum() / weights.sum()

    def sf_batch(observed: pa.Array, draws: pa.Array, successes: pa.Array) -> pa.Array:
        tables, inverse = np.unique(
            np.column_stack([observed, draws, successes]), axis=0, return_inverse=True
        )
        return pa.array(
            np.array([sf(*table) for table in tables.tolist()])[inverse.ravel()]
        )

    return F.arrow_udf(sf_batch, "double")


def _get_exposures(study: Study) -> DataFrame:
    """Return the distinct (``csn``, ``kind``, ``candidate``) exposures of all deliveries."""
    diagnoses = (
        get_diagnosis_events(study)
        .groupBy("pat_id", "dx_id")
        .agg(F.min("event_time").alias("onset"))
    )
    prior_diagnoses = diagnoses.join(study.deliveries, "pat_id").where(
        F.col("onset") < F.col("contact_date")
    )
    code_cols = {"code": F.col("icd_code"), "category": F.substring("icd_code", 1, 3)}
    codes = prior_diagnoses.join(get_icd_codes(study), "dx_id").unpivot(
        "csn", named(code_cols), "kind", "candidate"
    )
    doses = study.during_stay(get_administered_doses(study)).where(
        F.col("taken_time") < F.col("delivery_time")
    )
    drugs = doses.select(
        "csn", F.lit("drug").alias("kind"), F.col("generic_code").alias("candidate")
    )
    return union_all(codes, drugs).distinct()


def _with_q_values(tests: DataFrame, tests_per_outcome: int) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value``, computed as a running minimum in descending p-value order."""
    p_value_counts = (
        tests.groupBy("outcome", "p_value")
        .count()
        .withColumn("falling", -F.col("p_value"))
    )
    fdr = (
        tests_per_outcome
        * F.col("p_value")
        / (tests_per_outcome - F.zeroifnull("larger"))
    )
    steps = {"larger": running_sum("count", before=True)}, {"q_value": running_min(fdr)}
    q_values = scan(
        p_value_counts, ["outcome"], ["falling"], *steps, census=tests
    ).select("outcome", "p_value", "q_value")
    return join_summary(tests, q_values, ["outcome", "p_value"]).select(
        *tests.columns, "q_value"
    )


@job
def risk_factor_discovery_scan(study: Study, *, least_exposed: int = 5) -> DataFrame:
    """Screen every diagnosis code, diagnosis category and drug for excess all-cause or atonic hemorrhage.

    Exposures are diagnoses made before the stay and drugs given before delivery. A candidate needs at least
    ``least_exposed`` exposed deliveries. ``p_value`` is from a one-sided Fisher's exact test, and ``q_value`` is the
    false discovery rate at which the candidate would be reported. Results are not adjusted for confounding and
    are exploratory only.
    """
    outcomes = stage(
        hemorrhage_outcomes.on(study).select("csn", *_OUTCOMES), "outcomes"
    )
    aggs = named(
        {"exposed": F.count("*")}
        | {name: F.zeroifnull(F.sum(name)) for name in _OUTCOMES}
    )
    totals = outcomes.agg(*aggs).first()
    counts = (
        _get_exposures(study)
        .join(outcomes, "csn")
        .groupBy("kind", "candidate")
        .agg(*aggs)
    )
    candidates = counts.where(F.col("exposed") >= least_exposed)
    candidates = candidates.unpivot(
        ["kind", "candidate", "exposed"], list(_OUTCOMES), "outcome", "exposed_cases"
    )

    total_cases = F.coalesce(
        *(F.when(F.col("outcome") == name, totals[name]) for name in _OUTCOMES)
    )
    expected = F.col("exposed") * F.try_divide(total_cases, F.lit(totals["exposed"]))
    p_value = F.greatest(
        make_hypergeometric_sf(totals["exposed"])(
            "exposed_cases", "exposed", total_cases
        ),
        F.lit(_MIN_P_VALUE),
    )
    stat_cols = named({"expected_cases": expected, "p_value": p_value})
    tests = stage(
        candidates.select(
            "outcome", "kind", "candidate", "exposed", "exposed_cases", *stat_cols
        ),
        "tests",
    )
    return _with_q_values(tests, tests.count() // len(_OUTCOMES))
