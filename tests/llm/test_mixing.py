"""Tests for soft-membership domain mixing: held-out posteriors and fitted sampling rates."""

from collections import Counter

import numpy as np
import pytest

from hazecast.llm.mixing import (
    compute_domain_posteriors,
    fit_mixture,
    resample,
    train_domain_classifier,
)
from hazecast.session import create_local_df
from tests.llm.corpora import index_by_id, documents, generate_text

DOMAINS = ("east", "north", "south")
MEMBERSHIPS_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"


@pytest.fixture(scope="module")
def memberships(spark):
    """Soft domain memberships, with two thirds of the probability mass in the middle domain."""
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.2, 1, 0.3], 2000)
    token_counts = rng.integers(1, 400, 2000)
    return create_local_df(
        spark,
        list(zip(range(2000), token_counts.tolist(), posteriors.tolist())),
        MEMBERSHIPS_SCHEMA,
    )


def mixture_to_arrays(mixture) -> tuple[np.ndarray, ...]:
    """Return each document's token counts by domain, sampling rate and number of copies."""
    rows = mixture.rates.collect()
    tokens = [
        [row.n_tokens * row.posteriors[domain] for domain in DOMAINS] for row in rows
    ]
    return np.array(tokens), *np.array([(row.rate, row.copies) for row in rows]).T


def test_posteriors_identify_domain_and_are_soft_for_mixed_text(spark):
    labelled_rows = [
        (n, generate_text(60, n, DOMAINS[n % 3]), DOMAINS[n % 3]) for n in range(300)
    ]
    docs_df = documents(
        spark, [*labelled_rows, (300, None, "east"), (301, "x", None)], "domain string"
    )
    classifier = train_domain_classifier(docs_df, docs_df, max_training_rows=240)
    mixed_text = (
        f"{generate_text(300, 1000, 'north')} {generate_text(300, 1001, 'south')}"
    )
    held_out_rows = [
        (1, generate_text(100_000, 999, "east")),
        (2, mixed_text),
        (3, None),
        (4, " la  mi "),
        (4, "ra"),
        (None, ""),
    ]
    results = index_by_id(
        compute_domain_posteriors(documents(spark, held_out_rows), classifier)
    )

    assert {doc_id: row.n_tokens for doc_id, row in results.items()} == {
        1: 100_000,
        2: 600,
        3: 0,
        4: 3,
        None: 0,
    }
    assert results[1].posteriors[0] > 0.999 and results[4].posteriors[2] > 0.99
    assert min(results[2].posteriors[1:]) > 0.01 and sum(
        results[2].posteriors
    ) == pytest.approx(1)
    assert results[3].posteriors == pytest.approx([101 / 301, 100 / 301, 100 / 301])


def test_expected_and_sampled_tokens_meet_feasible_targets(spark, memberships):
    mixture = fit_mixture(
        memberships, DOMAINS, {"east": 7, "north": 6, "south": 7, "absent": 9}
    )
    tokens, rates, copies = mixture_to_arrays(mixture)
    assert rates.min() == 0 and rates.max() <= 4
    np.testing.assert_allclose(
        rates @ tokens / tokens.sum(), [0.35, 0.3, 0.35], atol=1e-3
    )
    np.testing.assert_allclose(rates @ tokens, list(mixture.expected_tokens.values()))
    np.testing.assert_allclose(copies @ tokens, rates @ tokens, rtol=0.05)

    docs_df = documents(spark, [(n, "") for n in range(2000)])
    resampled_df = resample(docs_df, mixture)
    assert resampled_df.columns == docs_df.columns
    expected = Counter(dict(mixture.rates.select("doc_id", "copies").collect()))
    assert Counter(row.doc_id for row in resampled_df.collect()) == expected


def test_infeasible_targets_give_least_squares_solution(memberships):
    mixture = fit_mixture(
        memberships, DOMAINS, {"east": 1}, token_share=0.5, max_rate=1
    )
    tokens, rates, _ = mixture_to_arrays(mixture)
    domain_totals = tokens.sum(axis=0)
    targets = np.array([tokens.sum() / 2, 0, 0])
    optimal_rates = np.full(len(rates), 0.5)
    for _ in range(5000):
        optimal_rates = np.clip(
            optimal_rates
            - tokens
            @ ((optimal_rates @ tokens - targets) / domain_totals)
            / tokens.sum(axis=1),
            0,
            1,
        )
    errors = [
        ((solution @ tokens - targets) ** 2 / domain_totals).sum()
        for solution in (rates, optimal_rates)
    ]
    assert errors[0] == pytest.approx(errors[1], rel=0.01)


def test_reports_missed_targets_and_missing_domains(spark, caplog):
    memberships_df = create_local_df(
        spark, [(1, 10, [1.0, 0.0, 0.0]), (2, 90, [0.0, 1.0, 0.0])], MEMBERSHIPS_SCHEMA
    )
    assert (
        fit_mixture(
            memberships_df, DOMAINS, {"east": 1, "north": 1}, max_rate=np.inf
        ).missed
        == {}
    )
    assert caplog.messages == []
    mixture = fit_mixture(
        memberships_df, DOMAINS, dict.fromkeys(DOMAINS, 1), max_rate=2
    )
    assert mixture.missed == pytest.approx({"east": -30})
    assert caplog.messages == [
        "the mixture lacks south: no tokens were found",
        "east misses its target: 20 tokens instead of 50",
    ]


def test_preserves_corpus_proportions_without_labels(spark):
    docs_df = documents(spark, [(1, "a b", None), (2, None, None)], "domain string")
    classifier = train_domain_classifier(docs_df, docs_df)
    mixture = fit_mixture(
        compute_domain_posteriors(docs_df, classifier),
        classifier.domains,
        {"east": 1},
        0.5,
    )
    assert dict(mixture.rates.select("doc_id", "rate").collect()) == {1: 0.5, 2: 0}


def test_reports_limiting_and_unweighted_domains(spark, caplog):
    rows = zip(range(3), (10, 490, 500), np.eye(3).tolist())
    memberships_df = create_local_df(spark, list(rows), MEMBERSHIPS_SCHEMA)
    mixture = fit_mixture(
        memberships_df, DOMAINS, {"east": 1, "north": 2}, token_share=None, max_rate=1
    )
    assert (mixture.limiting_domain, mixture.kept_share) == (
        "east",
        pytest.approx(0.03),
    )
    assert caplog.messages == [
        "south has no weight, so its 500 tokens are left out",
        "east limits the mixture to 3.0% of all tokens",
    ]


def test_posteriors_match_reference_naive_bayes(spark):
    labelled_rows = [
        (1, "a a b c", "east"),
        (2, "a b", "east"),
        (3, "c c c d", "north"),
    ]
    docs_df = documents(spark, labelled_rows, "domain string")
    word_freqs = {
        "a": (3 / 6, 0),
        "b": (2 / 6, 0),
        "c": (1 / 6, 3 / 4),
        "d": (0, 1 / 4),
    }

    def compute_expected_posteriors(words: list[str]) -> np.ndarray:
        likelihoods = np.array(
            [word_freqs[word] for word in words if word in word_freqs]
        )
        smoothed = 0.9 * likelihoods + 0.1 * likelihoods.mean(axis=1, keepdims=True)
        unnormalized = np.array([2, 1]) * np.prod(smoothed, axis=0) ** min(
            20 / len(words), 1
        )
        return unnormalized / unnormalized.sum()

    texts = ["a d", "c unseen", "a c c d b " * 10]
    classifier = train_domain_classifier(docs_df, docs_df)
    results = index_by_id(
        compute_domain_posteriors(documents(spark, enumerate(texts)), classifier)
    )
    for doc_id, text in enumerate(texts):
        assert results[doc_id].posteriors == pytest.approx(
            compute_expected_posteriors(text.split())
        )
