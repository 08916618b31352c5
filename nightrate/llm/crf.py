"""A linear-chain conditional random field (CRF) with two tags: outside (0) and inside (1).

A tag sequence scores ``emissions[t]`` for each token inside a span, plus a weight for each enter,
leave and stay transition; outside-to-outside scores zero. Every sequence starts from outside.
"""

from __future__ import annotations

import numpy as np

from nightrate.llm.fitting import minimise

_EMISSION_LIMIT = 40.0


class Lattice:
    """Forward-backward messages for a batch of concatenated sequences.

    With two tags, each message is a scalar: the odds of the inside tag. Each step applies the
    transition matrix ``[[1, enter], [leave, stay]]``, whose rows are equal at sequence starts.
    """

    def __init__(
        self, emissions: np.ndarray, seq_starts: np.ndarray, transitions: np.ndarray
    ):
        potentials = np.exp(np.clip(emissions, -_EMISSION_LIMIT, _EMISSION_LIMIT))
        enter, leave, stay = np.exp(transitions)
        self.enter = enter * potentials
        self.stay = stay * potentials
        self.leave = np.full(len(potentials), leave)
        self.leave[seq_starts], self.stay[seq_starts] = 1, self.enter[seq_starts]
        self.firsts = seq_starts

        self.forward = _propagate_odds(self.enter, self.leave, self.stay)
        transposed = (
            np.append(1.0, step[:0:-1]) for step in (self.leave, self.enter, self.stay)
        )
        self.backward = _propagate_odds(*transposed)[::-1][: len(potentials)]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability that each token is inside a span."""
        odds = self.forward * self.backward
        return odds / (1 + odds)

    def log_partition(self) -> float:
        return np.log1p(self.forward * np.append(self.leave[1:], 1)).sum()

    def expected_transitions(self) -> np.ndarray:
        prev_forward = np.append(0, self.forward[:-1])
        prev_forward[self.firsts] = 0
        backward = self.backward
        path_weights = np.stack(
            [
                self.enter * backward,
                prev_forward * self.leave,
                prev_forward * self.stay * backward,
            ]
        )
        return path_weights @ (1 / (1 + path_weights.sum(axis=0)))


def _propagate_odds(
    enter: np.ndarray, leave: np.ndarray, stay: np.ndarray
) -> np.ndarray:
    """Return the message after each step, using a pairwise prefix scan to vectorize the loop."""
    odds, n = enter.copy(), len(enter)
    if n > 1:
        b1, c1, d1 = (step[: n - 1 : 2] for step in (enter, leave, stay))
        b2, c2, d2 = (step[1::2] for step in (enter, leave, stay))
        scale = 1 / (1 + b1 * c2)
        pair_products = (
            (b2 + b1 * d2) * scale,
            (c1 + d1 * c2) * scale,
            (c1 * b2 + d1 * d2) * scale,
        )
        odds[1::2] = _propagate_odds(*pair_products)
        prev_odds = odds[1 : n - 1 : 2]
        odds[2::2] = (enter[2::2] + prev_odds * stay[2::2]) / (
            1 + prev_odds * leave[2::2]
        )
    return odds


def train(
    features: np.ndarray,
    tags: np.ndarray,
    seq_starts: np.ndarray,
    l2_penalty: float,
    max_steps: int = 50,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit the feature weights, bias and transitions by L2-regularized maximum likelihood.

    ``features`` has one column of zero-based feature indices for each of the boolean ``tags``.
    """
    objective = likelihood_objective(features, tags, seq_starts, l2_penalty)
    initial_params = np.zeros(features.max() + 5)
    initial_params[-4] = np.log((tags.sum() + 1) / (len(tags) - tags.sum() + 1))
    fitted_params = minimise(objective, initial_params, max_steps)
    return fitted_params[:-4], float(fitted_params[-4]), fitted_params[-3:]


def likelihood_objective(
    features: np.ndarray, tags: np.ndarray, seq_starts: np.ndarray, l2_penalty
):
    """Return a function mapping the weights, bias and three transitions to the loss and gradient."""
    prev_tags = np.roll(tags, 1)
    prev_tags[seq_starts] = False
    observed_counts = np.array(
        [(~prev_tags & tags).sum(), (prev_tags & ~tags).sum(), (prev_tags & tags).sum()]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-4]
        bias = params[-4]
        transitions = params[-3:]
        emissions = np.clip(
            weights[features].sum(axis=0) + bias, -_EMISSION_LIMIT, _EMISSION_LIMIT
        )
        lattice = Lattice(emissions, seq_starts, transitions)
        loss = (
            lattice.log_partition()
            - emissions[tags].sum()
            - observed_counts @ transitions
        )
        residuals = lattice.marginals() - tags
        weight_gradient = sum(
            np.bincount(row, residuals, len(weights)) for row in features
        )
        gradient = np.hstack(
            [
                weight_gradient,
                residuals.sum(),
                lattice.expected_transitions() - observed_counts,
            ]
        )
        l2_gradient = l2_penalty * params
        l2_gradient[-4] = 0
        return loss + l2_gradient @ params / 2, gradient + l2_gradient

    return objective
