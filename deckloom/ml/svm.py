"""A Gaussian-kernel support vector machine for datasets too large for a full kernel matrix.

The kernel is approximated with random Fourier features (Rahimi and Recht, "Random features for large-scale kernel
machines", 2007). A linear SVM is trained on these features for all decks, using Newton's method with a smoothed hinge
loss (Chapelle, "Training a support vector machine in the primal", 2007). The features are recomputed from the sparse
vectors on every pass, so they are never stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np

from deckloom.functions.draws import DEFAULT_SEED
from deckloom.ml.arrays import Block, row_slices
from deckloom.ml.linear import minimize_newton
from deckloom.ml.models import ArrayModel
from deckloom.ml.sparse import Examples, SparseRows

NUM_FREQUENCIES = 512
COST = 3.0
# Maps the half-width of the loss's quadratic region to a solver tolerance. The wider fit warm-starts the narrower one.
_SMOOTHING_SCHEDULE = {1.0: 0.1, 0.25: 3e-3}
# Avoid small shards, since each returns one Hessian per class whose size is quadratic in the feature count.
_LEAST_SHARD_DECKS = 8_000
_SLICE_ROWS = 4_096
# The Hessian is accumulated in single precision. This relative diagonal damping outweighs the rounding error.
_DAMPING = 1e-5


@dataclass(frozen=True)
class KernelSvm(ArrayModel):
    """A one-vs-rest SVM. Each row of `weights` holds the cosine coefficients, sine coefficients and intercept."""

    frequencies: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        training_set: Examples,
        cost: float = COST,
        frequencies: int = NUM_FREQUENCIES,
        seed: int = DEFAULT_SEED,
    ) -> KernelSvm:
        """Fit the SVM with kernel gamma = 1 / (feature count * variance of all feature values)."""
        with training_set.blocks(_LEAST_SHARD_DECKS) as blocks:
            sums = blocks.sum(
                lambda block: np.array(
                    [block["values"].sum(), np.square(block["values"]).sum()]
                )
            )
            mean, mean_square = sums / (training_set.count * training_set.width)
            gamma = 1 / (training_set.width * (mean_square - mean**2) or 1)
            projection = np.random.default_rng(seed).normal(
                0, np.sqrt(2 * gamma), (training_set.width, frequencies)
            )
            projection, initial_weights = projection.astype(np.float32), np.zeros(
                (training_set.classes, 2 * frequencies + 1)
            )
            for smoothing, tolerance in _SMOOTHING_SCHEDULE.items():
                terms_fn, objective_fn = partial(
                    _hinge_terms, projection, smoothing
                ), partial(_objective, cost)
                # Samples cluster at the margin where the loss reaches zero. Rescale the warm start to keep them there.
                weights = minimize_newton(
                    blocks,
                    terms_fn,
                    objective_fn,
                    initial_weights * (1 + smoothing),
                    tolerance,
                )
                initial_weights = weights / (1 + smoothing)
        return cls(projection, weights)

    def scores(self, features: SparseRows) -> np.ndarray:
        """Return the one-vs-rest margin for each class."""
        frequencies = self.frequencies.astype(np.float64)
        batches = (
            features[row_slice] for row_slice in row_slices(len(features), _SLICE_ROWS)
        )
        return np.vstack(
            [fourier_features(batch, frequencies) @ self.weights.T for batch in batches]
        )


def fourier_features(rows: SparseRows, frequencies: np.ndarray) -> np.ndarray:
    angles = rows @ frequencies
    features = np.hstack([np.cos(angles), np.sin(angles), angles[:, :1]])
    features *= angles.shape[1] ** -0.5
    features[:, -1] = 1
    return features


def _objective(
    cost: float,
    weights: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    triangles: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the value, gradient and Hessian of `cost * loss + ||w||^2 / 2`, where w excludes the intercept."""
    hessians = np.empty((*weights.shape, weights.shape[1]), np.float32)
    lower_mask = np.tri(weights.shape[1], dtype=bool)
    for hessian, triangle in zip(hessians, triangles):
        hessian[lower_mask] = hessian.T[lower_mask] = triangle
    penalized = weights * (np.arange(weights.shape[1]) < weights.shape[1] - 1)
    identity = np.eye(weights.shape[1])
    hessians = hessians * (cost + cost * _DAMPING * identity) + identity
    return (
        cost * loss + np.square(penalized).sum() / 2,
        cost * gradient + penalized,
        hessians,
    )


def _hinge_terms(
    frequencies: np.ndarray, rounding: float, weights: np.ndarray, block: Block
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a block's smoothed hinge loss, its gradient and the lower triangle of each class's Hessian.

    Only rows within the smoothing half-width (`rounding`) of the hinge point contribute to the Hessians.
    """
    rows, weights, loss, gradient = (
        SparseRows.of(block),
        weights.astype(np.float32),
        0.0,
        np.zeros(weights.shape),
    )
    hessians = np.zeros((*weights.shape, weights.shape[1]), np.float32)
    for row_slice in row_slices(len(rows), _SLICE_ROWS):
        features = fourier_features(rows[row_slice], frequencies)
        signs = np.where(
            block["target"][row_slice] == np.arange(len(weights))[:, None], 1.0, -1.0
        )
        slack = 1 - signs * (weights @ features.T)
        slopes = ((slack + rounding) / (2 * rounding)).clip(0, 1)
        loss += (rounding * slopes**2 + (slack - rounding).clip(min=0)).sum()
        gradient -= (signs * slopes).astype(np.float32) @ features
        for hessian, is_near_margin in zip(hessians, np.abs(slack) <= rounding):
            margin_features = features[is_near_margin]
            hessian += margin_features.T @ margin_features
    lower_mask = np.tri(weights.shape[1], dtype=bool)
    return loss, gradient, np.array([hessian[lower_mask] for hessian in hessians])
