"""Logistic regression on a bounded sample of sparse rows. Features are computed in Spark; only training is local."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemill.llm import arrays

SPARSE_ROW_SCHEMA = "features array<int>, values array<float>"
_ENTRIES_PER_BATCH = 1 << 18


class SparseRows(NamedTuple):
    """Sparse matrix in coordinate (COO) format: each entry's row index, feature index and value, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    row_count: int

    @classmethod
    def counted(
        cls, rows: np.ndarray, features: np.ndarray, row_count: int
    ) -> SparseRows:
        """Build a count matrix from (row, feature) index pairs."""
        packed_indices, counts = np.unique(rows << 32 | features, return_counts=True)
        return cls(packed_indices >> 32, packed_indices & 0xFFFFFFFF, counts, row_count)

    @classmethod
    def from_table(cls, table: pa.Table) -> SparseRows:
        rows = np.repeat(
            np.arange(len(table), dtype=np.int32),
            pc.list_value_length(table["features"]).to_numpy(),
        )
        return cls(
            rows,
            *(
                pc.list_flatten(table[name]).to_numpy()
                for name in ("features", "values")
            ),
            len(table),
        )

    def to_columns(self) -> dict[str, pa.Array]:
        row_lengths = np.bincount(self.rows, minlength=self.row_count)
        entries = {
            "features": self.features.astype(np.int32),
            "values": self.values.astype(np.float32),
        }
        return {
            name: arrays.to_list_array(values, row_lengths)
            for name, values in entries.items()
        }

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self._product(self.rows, self.features, weights, self.row_count)

    def transposed_times(self, errors: np.ndarray, feature_count: int) -> np.ndarray:
        return self._product(self.features, self.rows, errors, feature_count)

    def _product(
        self, targets: np.ndarray, sources: np.ndarray, vector: np.ndarray, size: int
    ) -> np.ndarray:
        product = np.zeros(size)
        for start in range(0, len(self.values), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            product += np.bincount(
                targets[batch], self.values[batch] * vector[sources[batch]], size
            )
        return product


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return sigmoid(rows.times(self.weights) + self.bias)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit(
    rows: SparseRows,
    targets: np.ndarray,
    spreads: np.ndarray,
    invariances: SparseRows | None = None,
) -> LinearModel:
    """Fit to ``targets`` in [0, 1], using Gaussian priors on the weights with standard deviations ``spreads``.

    Half the squared logit of each row of ``invariances`` is added to the loss. A weak prior on the bias keeps
    the fit well defined for single-class data. With no training rows, the model always predicts 0.5.
    """

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1] * spreads, params[-1]
        logits = rows.times(weights) + bias
        errors = sigmoid(logits) - targets
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + (params[:-1] @ params[:-1] + bias**2 / 100) / 2
        )
        weight_gradient = rows.transposed_times(errors, len(spreads))
        if invariances is not None:
            logit_diffs = invariances.times(weights)
            loss = loss + logit_diffs @ logit_diffs / 2
            weight_gradient = weight_gradient + invariances.transposed_times(
                logit_diffs, len(spreads)
            )
        return loss, np.append(
            weight_gradient * spreads + params[:-1], errors.sum() + bias / 100
        )

    solution = _minimise_lbfgs(loss_and_gradient, np.zeros(len(spreads) + 1))
    return LinearModel(solution[:-1] * spreads, float(solution[-1]))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective until it stops improving."""
    (loss, gradient), history, stalled_steps = objective(params), deque(maxlen=10), 0
    while stalled_steps < 3 and (grad_norm := np.linalg.norm(gradient)) > 1e-6:
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= (
            history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / grad_norm
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
        while (trial := objective(params - direction))[
            0
        ] > loss - 1e-4 * direction @ gradient:
            direction /= 2
        if direction @ (gradient - trial[1]) > 0:
            history.append((-direction, trial[1] - gradient))
        stalled_steps = stalled_steps + 1 if loss - trial[0] < 1e-5 * (1 + loss) else 0
        params, (loss, gradient) = params - direction, trial
    return params
