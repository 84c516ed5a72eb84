"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each feature has a weight and a latent vector, and two features interact through the dot product of their
vectors. The sum over all pairs equals half of (the square of the sum minus the sum of the squares), so scoring a
row is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass

import numpy as np

from tallyworks.llm.batches import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """Rows of (feature, value) entries in CSR format, delimited by ``offsets``. Every row must have at least one entry."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``row_indices``, in the given order."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` within each row."""
        return np.add.reduceat(entry_values, self.offsets[:-1])

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once for each entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss. Small datasets get extra epochs to reach ``min_steps``."""

    rank: int = 8
    passes: int = 4
    min_steps: int = 300
    batch_rows: int = 64
    rate: float = 0.1
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias, one weight per feature, and latent ``factors`` of shape (rank, features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        margins = self.bias + rows.sums(self.weights[rows.features] * rows.values)
        for factor in self.factors:
            terms = factor[rows.features] * rows.values
            margins += (rows.sums(terms) ** 2 - rows.sums(terms**2)) / 2
        return margins

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return (1 + np.tanh(self.margins(rows) / 2)) / 2

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        settings: TrainingSettings,
    ) -> "FactorizationMachine":
        """Fit a model to 0/1 labels. Deterministic for a given row order; with no rows, the model always predicts 0.5."""
        if not len(labels):
            return cls(0.0, np.zeros(n_features), np.zeros((settings.rank, n_features)))
        rng = np.random.default_rng(settings.seed)
        parameters = np.vstack(
            [np.zeros(n_features), rng.normal(0, 0.01, (settings.rank, n_features))]
        )
        model = cls(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            parameters[0],
            parameters[1:],
        )
        squared_gradient_sums = np.full_like(parameters, 1e-4)
        n_batches = -(-len(labels) // settings.batch_rows)
        for _ in range(max(settings.passes, -(-settings.min_steps // n_batches))):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), n_batches
            ):
                active_features, gradient = model._gradient(
                    rows.take(batch_indices), labels[batch_indices]
                )
                gradient += settings.penalty * parameters[:, active_features]
                squared_gradient_sums[:, active_features] += gradient**2
                parameters[:, active_features] -= (
                    settings.rate
                    * gradient
                    / np.sqrt(squared_gradient_sums[:, active_features])
                )
        return model

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in ``rows`` and the gradient of the mean loss with respect to their weights and factors."""
        active_features, inverse_indices = np.unique(rows.features, return_inverse=True)
        weighted_residuals = (
            rows.spread(self.probabilities(rows) - labels) * rows.values / len(labels)
        )
        gradient = [np.bincount(inverse_indices, weighted_residuals)]
        for factor in self.factors:
            terms = factor[rows.features] * rows.values
            gradient.append(
                np.bincount(
                    inverse_indices,
                    weighted_residuals * (rows.spread(rows.sums(terms)) - terms),
                )
            )
        return active_features, np.array(gradient)
