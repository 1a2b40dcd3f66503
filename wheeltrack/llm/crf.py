"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

Based on Lafferty, McCallum and Pereira, "Conditional random fields" (2001). With two labels, each
message of the forward-backward algorithm is a scalar: the log odds of label 1.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-5


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _pass_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    indices: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Pass messages along all sequences in parallel, starting from `indices`."""
    log_odds = emissions.copy()
    for position in range(1, lengths.max(initial=0)):
        is_active = lengths > position
        indices = indices[is_active]
        lengths = lengths[is_active]
        next_scores = np.logaddexp(
            transitions[0], log_odds[indices, None] + transitions[1]
        )
        indices = indices + step
        log_odds[indices] += next_scores[:, 1] - next_scores[:, 0]
    return log_odds


@dataclass(frozen=True)
class LinearChainCRF:
    """`weights` map features to label 1's emission score; `transitions[a, b]` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each element's probability of label 1, given its whole sequence's features."""
        emissions, forward, backward = self._messages(features, offsets)
        return _sigmoid(forward + backward - emissions)

    def _messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        emissions = np.einsum("ij,j->i", features, self.weights)
        lengths = np.diff(offsets)
        forward = _pass_messages(emissions, self.transitions, offsets[:-1], lengths, 1)
        backward = _pass_messages(
            emissions, self.transitions.T, offsets[1:] - 1, lengths, -1
        )
        return emissions, forward, backward

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights, then transitions)."""
        emissions, forward, backward = self._messages(features, offsets)
        last_indices = np.unique(offsets)[1:] - 1
        edge_starts = np.delete(np.arange(len(labels)), last_indices)
        log_partition = (
            np.logaddexp(
                self.transitions[0, 0], forward[edge_starts] + self.transitions[1, 0]
            ).sum()
            + np.logaddexp(0, forward[last_indices]).sum()
        )
        observed = np.bincount(
            2 * labels[edge_starts] + labels[edge_starts + 1], minlength=4
        )

        alpha = forward[edge_starts]
        beta = backward[edge_starts + 1]
        pair_scores = np.stack([np.zeros(len(edge_starts)), beta, alpha, alpha + beta])
        pair_scores += self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)

        errors = _sigmoid(forward + backward - emissions) - labels
        loss = (
            log_partition
            - (emissions * labels).sum()
            - self.transitions.ravel() @ observed
        )
        return loss, np.concatenate(
            [np.einsum("i,ij->j", errors, features), expected - observed]
        )


def fit_crf(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with L2 regularisation."""

    def build_crf(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_crf(parameters).loss(features, offsets, labels)
        return (
            loss + penalty * parameters @ parameters / 2,
            gradient + penalty * parameters,
        )

    return build_crf(_minimise_lbfgs(objective, np.zeros(features.shape[1] + 4)))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex `objective` returning (value, gradient) by backtracking L-BFGS."""
    value, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        improvement = value - trial[0]
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
        if improvement <= _TOLERANCE * value:
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
