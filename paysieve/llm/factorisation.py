"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each pair of features has the interaction weight ``<v_i, v_j>``. The sum over all pairs equals
``((sum_i v_i x_i)^2 - sum_i (v_i x_i)^2) / 2``, so the cost per row is linear in its number of non-zero features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paysieve.llm.batches import lengths_to_offsets, concat_ranges

_MINI_BATCH_SIZE = 64
_MAX_DEVIATIONS = 6.0


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> CsrMatrix:
        """Return the submatrix with the given row indices."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return CsrMatrix(
            lengths_to_offsets(lengths), self.columns[indices], self.values[indices]
        )

    def after(self, dense: np.ndarray) -> CsrMatrix:
        """Return a new matrix with the columns of ``dense`` prepended."""
        num_rows, num_cols = dense.shape
        row_starts = np.repeat(self.offsets[:-1], num_cols)
        return CsrMatrix(
            self.offsets + np.arange(num_rows + 1) * num_cols,
            np.insert(
                self.columns + num_cols,
                row_starts,
                np.tile(np.arange(num_cols), num_rows),
            ),
            np.insert(self.values, row_starts, dense.ravel()),
        )


class FactorisationMachine:
    """A binary classifier over standardised dense features (at least one) and any number of sparse features."""

    def __init__(
        self, num_dense: int, num_sparse: int, factors: int = 4, seed: int = 0
    ):
        self._seed = seed
        self.centre = np.zeros(num_dense)
        self.spread = np.ones(num_dense)
        self.bias = 0.0
        self.weights = np.zeros(num_dense + num_sparse)
        self.factors = np.zeros((factors, len(self.weights)))

    def predict(self, dense: np.ndarray, sparse: CsrMatrix) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return self._forward(self.design(dense, sparse))[0]

    def design(self, dense: np.ndarray, sparse: CsrMatrix) -> CsrMatrix:
        """Build the design matrix. Non-finite dense values are imputed with the training mean."""
        z_scores = np.where(np.isfinite(dense), dense - self.centre, 0) / self.spread
        return sparse.after(np.clip(z_scores, -_MAX_DEVIATIONS, _MAX_DEVIATIONS))

    def fit(
        self,
        dense: np.ndarray,
        sparse: CsrMatrix,
        labels: np.ndarray,
        learning_rate: float = 0.1,
        l2_penalty: float = 1e-3,
        tolerance: float = 1e-3,
    ) -> None:
        """Minimise the L2-regularised log loss with AdaGrad until the per-epoch improvement is below ``tolerance``."""
        if not len(labels):
            return
        finite = np.ma.masked_invalid(dense)
        self.centre, self.spread = finite.mean(axis=0).filled(0), np.maximum(
            finite.std(axis=0).filled(np.inf), 0.01
        )
        features = self.design(dense, sparse)
        rng = np.random.default_rng(self._seed)
        self.factors = rng.normal(0, 0.01, self.factors.shape)
        squared_gradients = np.full((1 + len(self.factors), len(self.weights)), 0.01)
        previous_loss, loss = np.inf, np.finfo(float).max
        while previous_loss - loss >= tolerance:
            previous_loss, loss = loss, 0.0
            for batch in np.array_split(
                rng.permutation(len(labels)), -(-len(labels) // _MINI_BATCH_SIZE)
            ):
                errors, active_cols, gradients = self._gradients(
                    features.take(batch), labels[batch]
                )
                gradients += l2_penalty * np.vstack(
                    [self.weights[active_cols], self.factors[:, active_cols]]
                )
                squared_gradients[:, active_cols] += gradients**2
                updates = (
                    learning_rate
                    * gradients
                    / np.sqrt(squared_gradients[:, active_cols])
                )
                self.weights[active_cols] -= updates[0]
                self.factors[:, active_cols] -= updates[1:]
                self.bias -= errors.mean()
                loss -= np.log(np.maximum(1 - np.abs(errors), 1e-12)).sum() / len(
                    labels
                )

    def _forward(
        self, features: CsrMatrix
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted probabilities, the ``v_i x_i`` terms and their per-row sums."""
        starts = features.offsets[:-1]
        terms = self.factors.take(features.columns, axis=1) * features.values
        sums = np.add.reduceat(terms, starts, axis=1)
        unary = np.add.reduceat(
            self.weights[features.columns] * features.values
            - (terms**2).sum(axis=0) / 2,
            starts,
        )
        logits = self.bias + unary + (sums**2).sum(axis=0) / 2
        return (1 + np.tanh(logits / 2)) / 2, terms, sums

    def _gradients(
        self, features: CsrMatrix, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-row errors, the active feature indices, and those features' weight and factor gradients."""
        probabilities, terms, sums = self._forward(features)
        errors = probabilities - labels
        lengths = np.diff(features.offsets)
        weight_grads = np.repeat(errors / len(labels), lengths) * features.values
        factor_grads = weight_grads * (np.repeat(sums, lengths, axis=1) - terms)
        active_cols, inverse = np.unique(features.columns, return_inverse=True)
        return (
            errors,
            active_cols,
            np.array(
                [np.bincount(inverse, grads) for grads in (weight_grads, *factor_grads)]
            ),
        )
