"""Exact inference in a linear-chain conditional random field (CRF) with the two tags *clean* and *toxic*.

The score of a tag sequence is the sum of ``emissions`` over its toxic tokens, plus ``transitions[i]``
wherever tokens ``i - 1`` and ``i`` are both toxic. Any two-tag transition matrix can be written this way.
A transition score of 0 makes adjacent tokens independent, so many texts can be batched into one chain.
"""

import numpy as np

_MAX_LOG_ODDS = 100.0


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the marginals P(token is toxic) and P(token and its predecessor are toxic), and the log partition."""
    odds = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition_factors = np.exp(np.clip(transitions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    forward = _filtered_odds(odds, transition_factors)
    backward = _filtered_odds(odds[::-1], np.roll(transition_factors, -1)[::-1])[::-1]
    posterior_odds = forward * backward / odds
    marginals = posterior_odds / (1 + posterior_odds)
    prev_odds = np.append(0, forward)[:-1] * transition_factors
    return marginals, marginals * prev_odds / (1 + prev_odds), np.log1p(forward).sum()


def _filtered_odds(odds: np.ndarray, transition_factors: np.ndarray) -> np.ndarray:
    """Return the odds of each token given the preceding tokens.

    The recurrence is r[i] = odds[i] (1 + transition_factors[i] r[i - 1]) / (1 + r[i - 1]).
    """
    return _prefix_scan(odds * transition_factors, odds, np.ones(len(odds)))


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Apply the maps r -> (a r + b) / (c r + 1) in sequence, starting from 0, and return every intermediate result.

    These maps are closed under composition, so adjacent pairs are composed to halve the chain at each level.
    """
    if len(a) < 2:
        return b
    (a1, a2), (b1, b2), (c1, c2) = (
        (values[:-1:2], values[1::2]) for values in (a, b, c)
    )
    scale = 1 / (c2 * b1 + 1)
    results = np.empty(len(a))
    results[1::2] = _prefix_scan(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    prev_results = np.append(0, results[1:-1:2])
    results[::2] = (a[::2] * prev_results + b[::2]) / (c[::2] * prev_results + 1)
    return results
