"""A classifier chain of sparse logistic models, each using earlier predictions as features.

Based on Read et al., "Classifier chains for multi-label classification" (2011). Each model is
trained on the out-of-fold probabilities of the preceding models, so their weights reflect how well
they generalise to unseen rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_L1, _L2, _STEPS = 0.01, 0.1, 300


class SparseBinaryMatrix(NamedTuple):
    """A binary feature matrix in coordinate (COO) format.

    ``exposure`` measures how many opportunities each row had to match a feature by chance.
    """

    row: np.ndarray
    column: np.ndarray
    n_columns: int
    exposure: np.ndarray

    def first_inputs(self) -> np.ndarray:
        """Return the first model's dense features: a row of ones for the bias, and the exposure."""
        return np.stack([np.ones(len(self.exposure)), self.exposure])


class LogisticModel(NamedTuple):
    """Logistic regression weights for sparse (``of_marks``) and dense (``of_inputs``) features."""

    of_marks: np.ndarray
    of_inputs: np.ndarray

    def probabilities(
        self, sparse: SparseBinaryMatrix, dense: np.ndarray
    ) -> np.ndarray:
        """Predict the positive-class probability of each sample.

        ``dense`` holds the first model's dense features, then a probability row per earlier model.
        """
        margin = np.bincount(sparse.row, self.of_marks[sparse.column], dense.shape[1])
        return 0.5 + 0.5 * np.tanh((margin + self.of_inputs @ dense) / 2)


def predict_chain(
    chain: Sequence[LogisticModel], sparse: SparseBinaryMatrix
) -> np.ndarray:
    """Return predicted probabilities with one row per model."""
    dense = sparse.first_inputs()
    for model in chain:
        dense = np.vstack([dense, model.probabilities(sparse, dense)])
    return dense[-len(chain) :]


def fit_chain(
    sparse: SparseBinaryMatrix,
    targets: np.ndarray,
    folds: np.ndarray,
    feature_masks: np.ndarray,
) -> list[LogisticModel]:
    """Fit one model per row of ``targets``, whose labels are 0, 1 or NaN if missing.

    ``feature_masks[f]`` marks the features selected with fold ``f`` held out. The last mask is for
    the final models, which are trained on all folds.
    """
    chain, dense = [], sparse.first_inputs()
    for target in targets:
        labelled = ~np.isnan(target)
        out_of_fold = np.zeros(len(target))
        chain.append(
            _fit_logistic_regression(sparse, dense, target, labelled, feature_masks[-1])
        )
        if len(chain) < len(targets):
            for fold, feature_mask in enumerate(feature_masks[:-1]):
                model = _fit_logistic_regression(
                    sparse, dense, target, labelled & (folds != fold), feature_mask
                )
                out_of_fold[folds == fold] = model.probabilities(sparse, dense)[
                    folds == fold
                ]
            dense = np.vstack([dense, out_of_fold])
    return chain


def _fit_logistic_regression(
    sparse: SparseBinaryMatrix,
    dense: np.ndarray,
    target: np.ndarray,
    row_mask: np.ndarray,
    feature_mask: np.ndarray,
) -> LogisticModel:
    """Fit elastic-net logistic regression on the selected data by accelerated proximal gradient."""
    mask = row_mask[sparse.row] & feature_mask[sparse.column]
    n_sparse = sparse.n_columns
    sparse = sparse._replace(
        row=(np.cumsum(row_mask) - 1)[sparse.row[mask]], column=sparse.column[mask]
    )
    dense, target = dense[:, row_mask], target[row_mask]
    if not target.any():
        return LogisticModel(
            np.zeros(n_sparse), np.append(-np.inf, np.zeros(len(dense) - 1))
        )

    def transpose_dot(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(sparse.column, vector[sparse.row], n_sparse), dense @ vector
        )

    # Derive a safe step size for each weight from an upper bound on the loss curvature.
    row_sums = np.bincount(sparse.row, minlength=len(target)) + dense.sum(axis=0)
    step = 1 / (transpose_dot(row_sums) / 4 + _L2)
    weights = lookahead = np.zeros(len(step))
    for i in range(_STEPS):
        errors = (
            LogisticModel(lookahead[:n_sparse], lookahead[n_sparse:]).probabilities(
                sparse, dense
            )
            - target
        )
        updated = lookahead - step * (transpose_dot(errors) + _L2 * lookahead)
        updated -= np.clip(updated, -step * _L1, step * _L1)
        weights, lookahead = updated, updated + (updated - weights) * i / (i + 3)
    return LogisticModel(weights[:n_sparse], weights[n_sparse:])
