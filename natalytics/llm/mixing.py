"""Fit per-document sampling rates that match a corpus to target domain weights, using soft domain membership."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.functions.columns import nested_literal
from natalytics.llm.frames import (
    broadcast_if_small,
    deterministic_uniform,
    select_docs_with_id,
    with_lookup,
)
from natalytics.llm.language import SubwordClassifier
from natalytics.llm.tasks import to_list_array, to_struct_array, make_text_udf
from natalytics.llm.text import TextBuffer
from natalytics.operators.staging import stage


class MixtureWarning(UserWarning):
    """Issued when a domain falls noticeably short of its token target or the fit does not converge."""


@dataclass(frozen=True)
class Mixture:
    """The fitted sampling ``rates``, with the target (``wanted``) and ``expected`` token counts per domain.

    ``rates`` has ``doc_id``, ``n_tokens``, the most likely ``domain``, the ``posterior`` over all domains in the order
    of ``wanted``, the expected number of copies ``rate``, and ``copies``, the stochastically rounded rate.
    ``converged`` is false if the fit reached its step limit before converging.
    """

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]
    converged: bool


def _predict_domain_memberships(
    docs: DataFrame, classifier: SubwordClassifier
) -> DataFrame:
    def predict_batch(batch: pa.Array) -> pa.StructArray:
        posteriors = classifier.posteriors(batch)
        return to_struct_array(
            n_tokens=TextBuffer.of(batch).words().counts,
            domain=pa.array(classifier.labels).take(posteriors.argmax(axis=1)),
            posterior=to_list_array(
                posteriors.ravel(), np.full(len(batch), len(classifier.labels))
            ),
        )

    predict_udf = make_text_udf(
        docs.sparkSession,
        predict_batch,
        "n_tokens long, domain string, posterior array<double>",
    )
    return (
        select_docs_with_id(docs)
        .select("doc_id", predict_udf("text").alias("found"))
        .select("doc_id", "found.*")
    )


def _compute_expected_tokens(
    memberships: DataFrame, rate: Column, n_domains: int
) -> np.ndarray:
    """Return the expected token count per domain at the given sampling rates."""
    weighted = memberships.select(
        (rate * F.col("n_tokens")).alias("tokens"), "posterior"
    )
    totals = weighted.agg(
        *(F.sum(F.col("tokens") * F.col("posterior")[i]) for i in range(n_domains))
    ).first()
    return np.array([total or 0.0 for total in totals])


def _apply_gradient_steps(
    initial_rate: float, updates: list[list[float]], max_rate: float
) -> Column:
    """Return a column with each document's rate after applying the gradient ``updates``.

    Each step adds the dot product of the document's posterior and an update vector shared by all documents, then
    clips to the allowed range. Replaying these few vectors is cheaper than materializing all rates after every step.
    """

    def apply_step(rate: Column, update: Column) -> Column:
        unclipped = sum(
            (F.col("posterior")[i] * update[i] for i in range(len(updates[0]))), rate
        )
        return F.least(F.greatest(unclipped, F.lit(0.0)), F.lit(max_rate))

    rate = (
        F.aggregate(
            nested_literal(updates, "array<array<double>>"),
            F.lit(initial_rate),
            apply_step,
        )
        if updates
        else F.lit(initial_rate)
    )
    return F.when(F.col("n_tokens") > 0, rate).otherwise(0.0)


def _resolve_target_shares(weights: np.ndarray, available: np.ndarray) -> np.ndarray:
    """Return each domain's target share. Domains with a NaN weight keep their corpus share; the rest is split by weight."""
    corpus_shares = available / max(available.sum(), 1)
    has_target = ~np.isnan(weights)
    shares = np.where(
        has_target,
        corpus_shares[has_target].sum() * weights / (np.nansum(weights) or 1),
        corpus_shares,
    )
    return shares / (shares.sum() or 1)


def _cap_and_redistribute(
    target_tokens: np.ndarray, max_tokens: np.ndarray
) -> np.ndarray:
    """Cap each domain at ``max_tokens`` and redistribute the excess proportionally among the uncapped domains."""
    is_capped = np.zeros(len(target_tokens), bool)
    allocation = target_tokens
    while (allocation > max_tokens).any():
        is_capped |= allocation > max_tokens
        remaining = target_tokens.sum() - max_tokens[is_capped].sum()
        allocation = np.where(
            is_capped,
            max_tokens,
            target_tokens * remaining / (target_tokens[~is_capped].sum() or 1),
        )
    return allocation


def fit_mixture(
    docs: DataFrame,
    classifier: SubwordClassifier,
    targets: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
    budget_share: float = 1.0,
) -> Mixture:
    """Fit a sampling rate from 0 to ``max_rate`` per document so that the domains' token shares match ``targets``.

    Tokens are words. A document contributes its token count to each domain, weighted by the classifier's posterior.
    Starting from uniform rates, projected gradient descent minimizes the squared errors of the domain totals, each
    divided by the domain's size; each step is one aggregation over a narrow staged table. It stops when all errors are
    within ``tolerance`` times ``budget`` or the totals stop changing. The default budget is ``budget_share`` of the
    corpus's tokens.

    Targets are relative weights, and only a target of 0 removes a domain. A domain without a target keeps its share of
    the corpus. A domain with too few tokens is capped and its shortfall is redistributed, so it never reduces the
    total. A shortfall or reaching ``max_steps`` without converging issues a `MixtureWarning`. Targets for domains
    unknown to the classifier are ignored.

    Texts are not truncated. Null and blank texts get rate 0, identical texts get identical rates, and ties between
    domains are broken by the classifier's label order. Duplicate rows each count, rows with a null id are dropped,
    other columns are ignored, and empty input gives empty output.
    """
    if min(max_rate, budget_share) <= 0 or min(targets.values(), default=0) < 0:
        raise ValueError(
            "max_rate and budget_share must be positive, and targets must not be negative"
        )
    memberships = stage(_predict_domain_memberships(docs, classifier), "memberships")
    domains = classifier.labels
    available = _compute_expected_tokens(memberships, F.lit(1.0), len(domains))
    budget = budget_share * available.sum() if budget is None else budget
    target_tokens = budget * _resolve_target_shares(
        np.array([targets.get(domain, np.nan) for domain in domains], float), available
    )

    allocation = _cap_and_redistribute(target_tokens, max_rate * available)
    abs_tol = tolerance * budget
    initial_rate = float(min(budget / max(available.sum(), 1), max_rate))
    updates = []
    expected = initial_rate * available
    converged = np.abs(allocation - expected).max() <= abs_tol
    while not converged and len(updates) < max_steps:
        # Posteriors sum to 1, so the scaled gradient has Lipschitz constant 1 and a step size of 1 is safe.
        updates.append(((allocation - expected) / np.maximum(available, 1)).tolist())
        previous = expected
        expected = _compute_expected_tokens(
            memberships,
            _apply_gradient_steps(initial_rate, updates, max_rate),
            len(domains),
        )
        converged = (
            np.abs(allocation - expected).max() <= abs_tol
            or np.abs(expected - previous).max() < abs_tol / 100
        )

    messages = [] if converged else [f"the fit has not settled after {max_steps} steps"]
    for i in np.flatnonzero(expected < target_tokens - 2 * abs_tol):
        messages.append(
            f"{domains[i]} gets {expected[i] / target_tokens[i]:.0%} of its target"
        )
    if messages:
        warnings.warn("; ".join(messages), MixtureWarning, stacklevel=2)
    rates = memberships.withColumn(
        "rate", _apply_gradient_steps(initial_rate, updates, max_rate)
    )
    rates = rates.withColumn(
        "copies",
        F.floor(F.col("rate") + deterministic_uniform("copies", "doc_id")).cast("int"),
    )
    return Mixture(
        rates,
        dict(zip(domains, target_tokens.tolist())),
        dict(zip(domains, expected.tolist())),
        bool(converged),
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row by its document's ``copies``, numbering them from 1 in a new or overwritten ``copy`` column."""
    copy_counts = (
        mixture.rates.where(F.col("copies") > 0).groupBy("doc_id").agg(F.max("copies"))
    )
    copy_counts = broadcast_if_small(copy_counts, mixture.rates.count())
    sampled = with_lookup(docs, copy_counts, lambda copies: {"copy": copies}).where(
        F.col("copy").isNotNull()
    )
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copy")))
