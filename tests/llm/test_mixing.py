"""Test that fitted sampling rates give each domain its target share of tokens."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from natalytics.llm.language import train_classifier
from natalytics.llm.mixing import MixtureWarning, fit_mixture, resample
from tests.llm.corpora import (
    documents,
    make_labels_df,
    generate_prose,
    add_conflicting_columns,
)

LANGUAGES = ["aa"] * 400 + ["bb"] * 120 + ["cc"] * 80


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    monolingual = [generate_prose(rng, language=language) for language in LANGUAGES]
    bilingual = [
        f"{generate_prose(rng, 1, 'aa')} {generate_prose(rng, 1, 'cc')}"
        for _ in range(100)
    ]
    return documents(
        spark,
        [
            *monolingual,
            *bilingual,
            (900, None),
            (901, " "),
            (None, monolingual[0]),
            (902, monolingual[1]),
            (902, monolingual[1]),
        ],
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    return train_classifier(docs, make_labels_df(spark, LANGUAGES, "string"))


def compute_domain_tokens(rates, column):
    return (rates[column] * rates["n_tokens"]).to_numpy() @ np.stack(rates["posterior"])


def test_expected_and_sampled_token_shares_match_targets(docs, classifier):
    mixture = fit_mixture(docs, classifier, {"aa": 2, "bb": 1, "cc": 1, "unknown": 5})
    rates = mixture.rates.toPandas()
    total_tokens = rates["n_tokens"].sum()
    assert compute_domain_tokens(rates, "rate") / total_tokens == pytest.approx(
        [0.5, 0.25, 0.25], abs=1e-3
    )
    assert compute_domain_tokens(rates, "rate") == pytest.approx(
        list(mixture.expected.values())
    )
    assert compute_domain_tokens(rates, "copies") / total_tokens == pytest.approx(
        [0.5, 0.25, 0.25], abs=0.04
    )
    assert (
        rates["rate"].between(0, 4).all()
        and ((rates["copies"] - rates["rate"]).abs() < 1).all()
    )
    assert (np.stack(rates["posterior"]).max(axis=1)[rates["n_tokens"] > 0] < 0.9).any()
    assert rates["rate"][rates["doc_id"].isin([900, 901])].tolist() == [0, 0]
    assert len(rates) == docs.count() - 1

    sampled_rows = resample(
        add_conflicting_columns(docs, "copy", "copies", "rate"), mixture
    ).collect()
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        rates["doc_id"].repeat(rates["copies"])
    )
    assert {row.copies for row in sampled_rows} == {"mine"} and {1, 2} <= {
        row["copy"] for row in sampled_rows
    }


def test_unclipped_rates_match_closed_form_least_squares(docs, classifier):
    mixture = fit_mixture(docs, classifier, {"aa": 2, "bb": 1, "cc": 1}, tolerance=1e-6)
    rates = mixture.rates.where("n_tokens > 0").toPandas()
    posteriors = np.stack(rates["posterior"])
    tokens = rates["n_tokens"].to_numpy()
    residuals = tokens.sum() * np.array([0.5, 0.25, 0.25]) - tokens @ posteriors
    expected_rates = 1 + posteriors @ np.linalg.solve(
        posteriors.T * tokens @ posteriors, residuals
    )
    assert mixture.converged and rates["rate"].to_numpy() == pytest.approx(
        expected_rates, abs=1e-4
    )


def test_underrepresented_domain_hits_max_rate_and_others_fill_budget(docs, classifier):
    with pytest.warns(MixtureWarning, match="^bb gets [67].% of its target$"):
        mixture = fit_mixture(
            docs,
            classifier,
            {"aa": 1, "bb": 1, "cc": 0},
            max_rate=1.0,
            budget_share=0.5,
        )
    rates = mixture.rates.toPandas()
    shares = compute_domain_tokens(rates, "rate") / rates["n_tokens"].sum()
    assert (shares.sum(), shares[2]) == pytest.approx((0.5, 0), abs=0.005)
    assert (
        rates["rate"].max() <= 1 and rates["rate"][rates["domain"] == "bb"].min() > 0.99
    )


def test_untargeted_domain_keeps_its_share_and_unconverged_fit_warns(docs, classifier):
    with pytest.warns(MixtureWarning, match="not settled after 0 steps"):
        mixture = fit_mixture(docs, classifier, {"aa": 1, "bb": 1}, max_steps=0)
    target_tokens = mixture.wanted
    assert not mixture.converged
    assert (target_tokens["aa"], target_tokens["cc"]) == pytest.approx(
        (target_tokens["bb"], mixture.expected["cc"])
    )


def test_infeasible_budget_uses_max_rate_and_warns(docs, classifier):
    with pytest.warns(MixtureWarning, match="cc gets 0% of its target"):
        mixture = fit_mixture(
            docs, classifier, {"aa": 1, "bb": 1, "cc": 1}, budget=1e9, max_rate=2.0
        )
    assert {row.rate for row in mixture.rates.where("n_tokens > 0").collect()} == {2}
    assert mixture.expected["cc"] < mixture.wanted["cc"] / 1000


def test_handles_corpora_without_tokens_or_targeted_domains(spark, classifier):
    def fit_rates(texts):
        return [
            row.rate
            for row in fit_mixture(
                documents(spark, texts), classifier, {"cc": 1}
            ).rates.collect()
        ]

    assert fit_rates([]) == []
    assert fit_rates([None, ""]) == [0, 0]
    assert fit_rates([generate_prose(random.Random(0), 10_000, "aa")]) == [
        pytest.approx(1)
    ]
