"""Tests for linear-chain CRF training and inference, with brute-force enumeration as the inference reference."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from natalytics.llm.crf import (
    ForwardBackwardResult,
    TrainingBatch,
    mark_chain_starts,
    fit_crf,
)
from natalytics.models.augmentation import ConvergenceWarning


def brute_force_inference(scores, transitions):
    """Compute one chain's log partition, marginals and expected transitions by enumerating all label sequences."""
    paths = np.array(list(product((0, 1), repeat=len(scores))))
    transition_counts = np.array(
        [np.bincount(2 * path[:-1] + path[1:], minlength=4) for path in paths]
    )
    weights = np.exp(paths @ scores + transition_counts @ transitions.ravel())
    return (
        np.log(weights.sum()),
        weights @ paths / weights.sum(),
        weights @ transition_counts / weights.sum(),
    )


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 0, 1, 6, 1, 4]])
def test_forward_backward_matches_brute_force(lengths):
    rng = np.random.default_rng(len(lengths))
    scores = rng.normal(0, 3, sum(lengths))
    transitions = rng.normal(0, 2, (2, 2))
    expected = [
        brute_force_inference(scores[start:end], transitions)
        for start, end in pairwise(np.cumsum([0, *lengths]))
        if start < end
    ]
    log_partitions, marginals, transition_counts = zip(*expected)
    result = ForwardBackwardResult.of(
        scores, mark_chain_starts(np.array(lengths)), transitions
    )
    assert result.log_partition() == pytest.approx(sum(log_partitions))
    assert result.marginals() == pytest.approx(np.concatenate(marginals))
    assert result.expected_transitions().ravel() == pytest.approx(
        sum(transition_counts)
    )


def test_long_chain_with_extreme_scores_is_numerically_stable():
    scores = np.random.default_rng(0).choice([-1e4, 1e4], 300_000)
    marginals = ForwardBackwardResult.of(
        scores,
        mark_chain_starts(np.array([len(scores)])),
        np.array([[8.0, -8], [-8, 8]]),
    ).marginals()
    assert np.allclose(marginals, scores > 0)


def sample_training_chains(num_batches):
    """Sample 6,000 chains of length 3 from a CRF with known parameters and split them into batches."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 3, 2))
    paths = np.array(list(product((0, 1), repeat=3)))
    path_scores = features @ [1.5, -0.5] @ paths.T + (
        paths[:, 1:] == paths[:, :-1]
    ).sum(axis=1)
    states = paths[
        (path_scores + rng.gumbel(size=path_scores.shape)).argmax(axis=1)
    ].ravel()
    splits = (
        np.split(array, num_batches)
        for array in (
            features.reshape(-1, 2),
            states,
            mark_chain_starts(np.full(6000, 3)),
        )
    )
    return [
        TrainingBatch(matrix.dot, matrix.T.dot, labels, is_start)
        for matrix, labels, is_start in zip(*splits)
    ]


def test_fit_is_independent_of_batching():
    for unbatched, batched in zip(
        fit_crf(sample_training_chains(1), 0.01),
        fit_crf(sample_training_chains(8), 0.01),
    ):
        assert batched == pytest.approx(unbatched, abs=1e-6)


def test_fit_warns_when_iteration_limit_is_reached():
    with pytest.warns(ConvergenceWarning, match="in 2 steps"):
        fit_crf(sample_training_chains(1), 0.01, steps=2)


def test_fit_recovers_true_parameters():
    weights, transitions = fit_crf(sample_training_chains(1), penalty=0.01)
    assert weights == pytest.approx([1.5, -0.5], abs=0.08)
    assert (transitions - transitions[0, 1]).ravel() == pytest.approx(
        [1, 0, 0, 1], abs=0.15
    )
