"""A linear-chain conditional random field with binary labels.

The score of a label sequence is the sum of the feature weights of the items labelled true, plus a transition reward
wherever consecutive items share a label. The reward depends on the transition type (*step*) between them. With binary
labels, this is as expressive as full emission and transition tables.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

WEIGHT_PENALTY = 1.0
TOLERANCE = 1e-4


@dataclass(frozen=True)
class ChainModel:
    """Feature ``weights`` and transition ``rewards``, keyed by name. Unknown names default to 0."""

    weights: dict[str, float]
    rewards: dict[str, float]

    def decode(
        self, features: Sequence[Sequence[str]], steps: Sequence[str]
    ) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to false."""
        best_false = best_true = 0.0
        backpointers = []
        for names, step in zip(features, steps, strict=True):
            reward = self.rewards.get(step, 0.0)
            emission = sum(map(self.weights.get, names, repeat(0.0)))
            backpointers.append(
                (best_true > best_false + reward, best_true + reward > best_false)
            )
            best_false, best_true = (
                max(best_false + reward, best_true),
                max(best_false, best_true + reward) + emission,
            )
        labels, label = [], best_true > best_false
        for previous in reversed(backpointers):
            labels.append(label)
            label = previous[label]
        return labels[::-1]


class LabelledChains:
    """Labelled training sequences, concatenated so that forward-backward is vectorized across them."""

    def __init__(
        self,
        features: Sequence[Sequence[str]],
        steps: Sequence[str],
        labels: Sequence[bool],
        lengths: Sequence[int],
    ):
        self.feature_names, self._features = _index_names(
            [name for names in features for name in names]
        )
        self._owners = np.repeat(
            np.arange(len(features)), [len(names) for names in features]
        )
        self.step_names, self._steps = _index_names(steps)
        self._labels = np.array(labels, bool)
        positions = np.concatenate([np.arange(length) for length in lengths])
        self._by_position = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]
        self._later = np.flatnonzero(positions > 0)
        self._lasts = np.flatnonzero(np.append(positions[1:], 0) == 0)

    def loss(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the L2-regularized negative log likelihood and its gradient.

        ``parameters`` holds the feature weights followed by the transition rewards.
        """
        weights, rewards = np.split(parameters, [len(self.feature_names)])
        emission = np.bincount(self._owners, weights[self._features], len(self._labels))
        reward = rewards[self._steps]
        # Log odds of each item's label, given the prefix ending at it (forward) or suffix starting at it (backward).
        forward = emission.copy()
        backward = emission.copy()
        for indices in self._by_position:
            forward[indices] += _message(forward[indices - 1], reward[indices])
        for indices in reversed(self._by_position):
            backward[indices - 1] += _message(backward[indices], reward[indices])
        left = forward[self._later - 1]
        right = backward[self._later]
        reward = reward[self._later]
        same_label = self._labels[self._later] == self._labels[self._later - 1]
        log_partition = (
            np.logaddexp(left, reward).sum()
            + np.logaddexp(0, forward[self._lasts]).sum()
        )
        nll = log_partition - emission @ self._labels - reward @ same_label
        label_errors = _sigmoid(forward + backward - emission) - self._labels
        step_errors = (
            _sigmoid(reward + np.logaddexp(0, left + right) - np.logaddexp(left, right))
            - same_label
        )
        gradient = np.concatenate(
            [
                np.bincount(self._features, label_errors[self._owners], len(weights)),
                np.bincount(self._steps[self._later], step_errors, len(rewards)),
            ]
        )
        return (
            nll + WEIGHT_PENALTY / 2 * parameters @ parameters,
            gradient + WEIGHT_PENALTY * parameters,
        )

    def fit(self) -> ChainModel:
        """Fit a model by minimizing the regularized negative log likelihood."""
        n_weights = len(self.feature_names)
        parameters = _minimize(
            self.loss, np.zeros(n_weights + len(self.step_names))
        ).tolist()
        return ChainModel(
            dict(zip(self.feature_names, parameters[:n_weights], strict=True)),
            dict(zip(self.step_names, parameters[n_weights:], strict=True)),
        )


def _index_names(names: Sequence[str]) -> tuple[list[str], np.ndarray]:
    name_to_index = {name: index for index, name in enumerate(sorted(set(names)))}
    return list(name_to_index), np.fromiter(map(name_to_index.get, names), np.intp)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _message(log_odds: np.ndarray, reward: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, log_odds + reward) - np.logaddexp(reward, log_odds)


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strongly convex function using L-BFGS with a backtracking line search, starting from ``x``."""
    loss, gradient = loss_fn(x)
    history = deque(maxlen=20)
    while gradient @ gradient > 2 * WEIGHT_PENALTY * TOLERANCE * loss:
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        else:
            direction /= np.linalg.norm(gradient)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas), strict=True):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        while (trial := loss_fn(x + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x
