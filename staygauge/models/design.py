"""Linear algebra on a batch of encoded rows, without materialising the wide, sparse one-hot matrix."""

from collections.abc import Sequence

import numpy as np


class DesignMatrix:
    """Design matrix for a batch of rows: an intercept column followed by the feature columns."""

    def __init__(self, codes: np.ndarray, indicator_counts: Sequence[int]):
        n_scalars = codes.shape[1] - len(indicator_counts)
        self.width = 1 + n_scalars + sum(indicator_counts)
        self._dense = np.column_stack([np.ones(len(codes)), codes[:, :n_scalars]])
        # Each row's one-hot column index, per categorical feature. Unseen values point one past the last column.
        offsets = 1 + n_scalars + np.cumsum([0, *indicator_counts])
        self._ones = [
            np.where(index < count, offset + index, self.width).astype(np.int64)
            for index, offset, count in zip(
                codes[:, n_scalars:].T, offsets, indicator_counts
            )
        ]

    def features(self) -> np.ndarray:
        """Return the features as a dense matrix, excluding the intercept."""
        matrix = np.zeros((len(self._dense), self.width + 1))
        matrix[:, : self._dense.shape[1]] = self._dense
        for indices in self._ones:
            matrix[np.arange(len(matrix)), indices] = 1
        return matrix[:, 1:-1]

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X b``, with one value per row."""
        padded = np.append(coefficients, 0.0)
        return self._dense @ coefficients[: self._dense.shape[1]] + sum(
            padded[indices] for indices in self._ones
        )

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted column sums ``X' w``."""
        sums = np.zeros(self.width + 1)
        sums[: self._dense.shape[1]] = weights @ self._dense
        for indices in self._ones:
            np.add.at(sums, indices, weights)
        return sums[:-1]

    def products(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix ``X' W X``."""
        n_dense = self._dense.shape[1]
        size = self.width + 1
        weighted = self._dense * weights[:, None]
        gram = np.zeros((size, size))
        gram[:n_dense, :n_dense] = self._dense.T @ weighted
        for indices in self._ones:
            np.add.at(
                gram.reshape(-1),
                (indices[:, None] * size + np.arange(n_dense)).ravel(),
                weighted.ravel(),
            )
            for other_indices in self._ones:
                np.add.at(gram.reshape(-1), indices * size + other_indices, weights)
        gram[:n_dense, n_dense:] = gram[n_dense:, :n_dense].T
        return gram[:-1, :-1]
