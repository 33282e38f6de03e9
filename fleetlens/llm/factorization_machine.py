"""A second-order factorization machine (Rendle, 2010) for binary classification of sparse vectors.

    margin = bias + sum of w[i] x[i] + sum over pairs of <v[i], v[j]> x[i] x[j]

The pairwise interaction term is computed in linear time, as half the difference between the square of a sum and
the sum of squares. It is divided by the squared norm of x so that it does not dominate the linear term in long texts.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from fleetlens.llm.arrays import lengths_to_offsets, concat_ranges
from fleetlens.session import register_module_by_value

register_module_by_value(__name__)


class SparseRows(NamedTuple):
    """Sparse examples: each row's distinct ``features`` and their ``values``, concatenated, plus the row ``sizes``."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        entries = concat_ranges(
            lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return SparseRows(
            self.features[entries], self.values[entries], self.sizes[indices]
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. An L1 penalty of ``sparsity / sqrt(examples)`` zeroes out the many uninformative features."""

    factors: int = 4
    steps: int = 400
    batch_size: int = 256
    learning_rate: float = 0.2
    sparsity: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias, one linear weight per feature, and ``factors`` of shape (factors, features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, examples: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each example."""
        return self._forward(examples)[0]

    def _forward(
        self, examples: SparseRows
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return each example's probability, per-factor sums and interaction scale."""
        features, values, sizes = examples
        sum_by_row = partial(np.bincount, examples.owners(), minlength=len(sizes))
        factor_sums = [sum_by_row(factor[features] * values) for factor in self.factors]
        sum_of_squares = sum_by_row(
            np.square(self.factors).sum(axis=0)[features] * values**2
        )
        scale = 1 / np.maximum(sum_by_row(values**2), 1)
        interactions = (np.square(factor_sums).sum(axis=0) - sum_of_squares) / 2
        margins = (
            self.bias
            + sum_by_row(self.weights[features] * values)
            + scale * interactions
        )
        return np.exp(-np.logaddexp(0, -margins)), factor_sums, scale

    def gradient(self, examples: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the flattened gradient of the mean log loss with respect to the bias, weights and factors."""
        probabilities, factor_sums, scale = self._forward(examples)
        errors = (probabilities - labels) / len(labels)
        row_indices = examples.owners()
        sum_by_feature = partial(
            np.bincount, examples.features, minlength=len(self.weights)
        )
        pair_errors = (errors * scale)[row_indices] * examples.values
        self_terms = sum_by_feature(pair_errors * examples.values)
        sum_terms = (
            sum_by_feature(pair_errors * factor_sum[row_indices])
            for factor_sum in factor_sums
        )
        factor_grads = [
            sum_term - self_terms * factor
            for sum_term, factor in zip(sum_terms, self.factors)
        ]
        return np.concatenate(
            [
                [errors.sum()],
                sum_by_feature(errors[row_indices] * examples.values),
                *factor_grads,
            ]
        )


def fit_factorization_machine(
    examples: SparseRows, labels: np.ndarray, n_features: int, config: TrainingConfig
) -> FactorizationMachine:
    """Fit with Adam on random mini-batches and a proximal L1 step. The smoothed prior slightly favours label 0."""
    rng = np.random.default_rng(config.seed)
    prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    params = np.concatenate(
        [[prior], np.zeros(n_features), rng.normal(0, 0.5, config.factors * n_features)]
    )
    penalty = np.append(
        0, np.full(len(params) - 1, config.sparsity / max(len(labels), 1) ** 0.5)
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)

    def build_model() -> FactorizationMachine:
        bias, weights, factors = np.split(params, [1, 1 + n_features])
        return FactorizationMachine(
            float(bias[0]), weights, factors.reshape(config.factors, n_features)
        )

    for step in range(1, config.steps + 1 if len(labels) else 0):
        batch = rng.choice(
            len(labels), min(config.batch_size, len(labels)), replace=False
        )
        grad = build_model().gradient(examples.take(batch), labels[batch])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        decayed_lr = config.learning_rate * (1 - (step - 1) / config.steps)
        step_size = decayed_lr / (
            np.sqrt(second_moment / (1 - 0.99**step)) + penalty + 1e-8
        )
        params = params - step_size * first_moment / (1 - 0.9**step)
        params = np.sign(params) * np.maximum(np.abs(params) - step_size * penalty, 0)
    return build_model()
