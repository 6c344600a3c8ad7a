"""Test Dirichlet prior fitting against exact products and text sampled from Polya urns of known concentration."""

import random
from collections import defaultdict

import numpy as np
import pytest

from closebell.llm.dirichlet import STRONGEST, WEAKEST, FrequencySpectrum


@pytest.mark.parametrize("prior", [WEAKEST, 30.0, STRONGEST])
def test_expected_pairs_match_exact_product(prior):
    counts = [1, 1, 1, 2, 7, 7, 400]
    alphas = [prior * (count + 1) / (sum(counts) + len(counts) + 1) for count in counts]
    exact = sum(
        1 - np.prod(1 - alpha / (prior + np.arange(num_draws)))
        for num_draws in counts
        for alpha in alphas
    )
    spectrum = FrequencySpectrum(np.array([3, 1, 2, 1]), np.array([3, 2, 14, 400]))
    assert spectrum.expected_pairs(prior) == pytest.approx(exact, rel=1e-3)


@pytest.mark.parametrize("prior", [5, 50, 500])
def test_fit_prior_recovers_known_concentration(prior):
    rng = random.Random(prior)
    successors = defaultdict(list)
    token = 0
    for _ in range(50_000):
        history = successors[token]
        token = (
            rng.randrange(500)
            if rng.random() < prior / (prior + len(history))
            else rng.choice(history)
        )
        history.append(token)
    counts, num_types = np.unique(
        list(map(len, successors.values())), return_counts=True
    )
    num_pairs = sum(len(set(next_tokens)) for next_tokens in successors.values())
    assert FrequencySpectrum(num_types, counts * num_types).fit_prior(
        num_pairs
    ) == pytest.approx(prior, rel=0.15)


def test_rare_tokens_retain_precision_in_trillion_token_corpus():
    counts = 2 ** np.arange(40)
    spectrum = FrequencySpectrum(counts[::-1], counts * counts[::-1])
    expected = [spectrum.expected_pairs(prior) for prior in (100.0, 100.01, 100.02)]
    assert np.diff(expected)[0] == pytest.approx(np.diff(expected)[1], rel=1e-3)
    assert spectrum.fit_prior(round(expected[0])) == pytest.approx(100)


def test_fit_prior_clamps_to_bounds_for_out_of_range_counts():
    spectrum = FrequencySpectrum(np.array([10]), np.array([1_000]))
    assert [spectrum.fit_prior(num_pairs) for num_pairs in (10, 100)] == pytest.approx(
        [WEAKEST, STRONGEST]
    )
