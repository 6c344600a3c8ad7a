"""Method-of-moments estimation of the concentration of a Dirichlet prior over next tokens.

With a high concentration, next tokens follow the unigram distribution in every context, giving many distinct bigrams.
With a low one, each context tends to repeat the same next tokens, giving few. The estimate is the concentration at which
the expected number of distinct bigrams equals the observed number. This only needs a histogram of token counts, so it
uses all of the training text without a second pass.
"""

from dataclasses import dataclass

import numpy as np

WEAKEST, STRONGEST = 1.0, 2.0**24
BISECTION_STEPS = 32


@dataclass(frozen=True)
class FrequencySpectrum:
    """Token frequency histogram: the number of ``distinct`` tokens and their total ``occurrences`` per bucket."""

    distinct: np.ndarray
    occurrences: np.ndarray

    def expected_pairs(self, concentration: float) -> float:
        """Return the expected number of distinct bigrams, modelling each context's next tokens as a Polya urn."""
        mean_counts = self.occurrences / self.distinct
        pseudocounts = (
            concentration
            * (mean_counts + 1)
            / (self.occurrences.sum() + self.distinct.sum() + 1)
        )
        log_prob_unseen = _log_gamma_difference(
            concentration, pseudocounts
        ) - _log_gamma_difference(concentration + mean_counts[:, None], pseudocounts)
        return float(self.distinct @ -np.expm1(log_prob_unseen) @ self.distinct)

    def fit_prior(self, distinct_pairs: int) -> float:
        """Bisect between ``WEAKEST`` and ``STRONGEST`` for the concentration that best fits ``distinct_pairs``."""
        low, high = WEAKEST, STRONGEST
        for _ in range(BISECTION_STEPS):
            mid = (low * high) ** 0.5
            low, high = (
                (mid, high) if self.expected_pairs(mid) < distinct_pairs else (low, mid)
            )
        return high


def _log_gamma_difference(x: float | np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Approximate ``lgamma(x) - lgamma(x - delta)`` with Stirling's series, preserving precision when delta << x."""
    shifted = x + 1
    series = delta * (np.log(shifted) - 1 - 1 / (12 * shifted * (shifted - delta)))
    return (
        series
        - (shifted - delta - 0.5) * np.log1p(-delta / shifted)
        + np.log1p(-delta / x)
    )
