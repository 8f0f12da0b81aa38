"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

The log-potential of a labeling is the sum of its positive tokens' scores, plus `coupling` for each
adjacent positive pair. With two labels, any transition matrix reduces to this term and a bias.
Sequences are concatenated, and `has_prev` marks tokens that continue the previous token's sequence.
"""

from typing import NamedTuple

import numpy as np

_MAX_SCORE = 30


class LinearChainCRF(NamedTuple):
    """A fitted CRF model. A token's score is `bias` plus the `weights` of its features."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Return each token's probability of the positive label.

        `features` has one column of feature indices per token.
        """
        potentials, _, forward, backward = self._forward_backward(features, has_prev)
        return 1 - potentials / (potentials + forward * backward)

    def expectations(
        self, features: np.ndarray, has_prev: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the marginals and the expected number of adjacent positive pairs."""
        potentials, edge_potentials, forward, backward = self._forward_backward(
            features, has_prev
        )
        pair_odds = edge_potentials[1:] * forward[:-1] * backward[1:]
        pair_probs = pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds)
        return (
            1 - potentials / (potentials + forward * backward),
            pair_probs[has_prev[1:]].sum(),
        )

    def _forward_backward(self, features: np.ndarray, has_prev: np.ndarray) -> tuple:
        """Return the node and edge potentials, and each token's forward and backward odds."""
        scores = self.weights.take(features).sum(axis=0, dtype=np.float64) + self.bias
        potentials = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
        edge_potentials = np.where(has_prev, np.exp(self.coupling), 1.0)
        ones = np.ones(len(edge_potentials))
        forward = _solve_recurrence(potentials * edge_potentials, potentials, ones)
        backward = _solve_recurrence(
            (potentials * np.roll(edge_potentials, -1))[::-1], potentials[::-1], ones
        )
        return potentials, edge_potentials, forward, backward[::-1]


def fit_crf(
    features: np.ndarray,
    has_prev: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float = 0.3,
    iterations: int = 60,
) -> LinearChainCRF:
    """Maximize the likelihood of `labels` under an L2 `penalty` by resilient propagation (Rprop).

    Rprop uses only the sign of each gradient, so rare features are learned as fast as common ones.
    If there are no positive labels, the model predicts no positives.
    """
    weights = np.zeros(n_features, np.float32)
    if not labels.any():
        return LinearChainCRF(weights, -_MAX_SCORE, 0.0)
    feature_ids, dense_ids = np.unique(features, return_inverse=True)
    observed_pairs = np.count_nonzero(labels[:-1] & labels[1:] & has_prev[1:])
    params = np.zeros(len(feature_ids) + 2)
    signs = np.zeros(len(feature_ids) + 2)
    params[-2] = np.log(labels.mean())
    steps = np.full(len(params), 0.1)
    for _ in range(iterations):
        marginals, expected_pairs = LinearChainCRF(
            params[:-2], *params[-2:]
        ).expectations(dense_ids, has_prev)
        errors = labels - marginals
        weight_grad = np.bincount(dense_ids.ravel(), np.tile(errors, len(dense_ids)))
        gradient = (
            np.append(weight_grad, [errors.sum(), observed_pairs - expected_pairs])
            - penalty * params
        )
        agreement = np.sign(gradient) * signs
        steps = np.minimum(
            steps * np.array([0.5, 1.0, 1.2])[agreement.astype(int) + 1], 1.0
        )
        signs = np.where(agreement < 0, 0, np.sign(gradient))
        params += signs * steps
    weights[feature_ids] = params[:-2]
    return LinearChainCRF(weights, *map(float, params[-2:]))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1) for all t, with initial state 0.

    Two steps compose into one of the same form. Pairing them halves the problem, so the work is
    linear and takes only O(log n) array operations, however long any one sequence is.
    """
    if len(a) <= 1:
        return b
    a1, b1, c1 = a[:-1:2], b[:-1:2], c[:-1:2]
    a2, b2, c2 = a[1::2], b[1::2], c[1::2]
    scale = 1 / (c2 * b1 + 1)
    values = b.copy()
    values[1::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values
