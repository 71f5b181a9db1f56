"""L2-regularized logistic regression, fitted from gradients and Hessians aggregated on the executors.

Newton's method takes about ten steps, whereas a first-order solver needs hundreds of passes on the strongly correlated
polynomial terms. With too many features for a Hessian, fitting falls back to Spark ML's sparse L-BFGS, which reaches
the same optimum. Intercepts are not regularized; they are the last column of a model's weights.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.ml.classification import LogisticRegression

from deckloom.ml.arrays import Block, CachedBlocks, log_softmax
from deckloom.ml.models import ArrayModel
from deckloom.ml.sparse import Examples, SparseRows

MAX_NEWTON_ITERATIONS = 100
MAX_NEWTON_FEATURES = 512
_MIN_WIDE_SHARD_DECKS = 8_000
# Newton's method stops once the predicted relative decrease in loss falls below this value.
_TOLERANCE = 1e-9
# Hessians are collected to the driver only if they have at most this many entries across all shards.
_MAX_DIRECT_ENTRIES = 2**19


@dataclass(frozen=True)
class Logistic(ArrayModel):
    """A multinomial logistic regression model with one row of weights per class."""

    weights: np.ndarray

    @classmethod
    def fit(cls, training_set: Examples, penalty: float = 1.0) -> Logistic:
        """Minimize the summed cross-entropy of `target` plus `penalty / 2` times the sum of squared weights."""
        if training_set.width > MAX_NEWTON_FEATURES:
            params = {
                "family": "multinomial",
                "standardization": False,
                "maxIter": 3000,
                "tol": _TOLERANCE,
            }
            model = LogisticRegression(
                labelCol="target", regParam=penalty / training_set.count, **params
            )
            model = model.fit(training_set.sharded(_MIN_WIDE_SHARD_DECKS))
            return cls(
                np.column_stack(
                    [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
                )
            )

        num_classes = training_set.classes
        num_features = training_set.width
        penalties = np.tile(_build_penalty_vector(num_features, penalty), num_classes)
        # The loss is invariant to shifting all intercepts equally. Adding curvature there keeps the Hessian invertible.
        is_intercept = np.tile(np.arange(num_features + 1) == num_features, num_classes)

        def objective(
            weights: np.ndarray, loss: float, gradient: np.ndarray, hessian: np.ndarray
        ) -> tuple:
            penalty_hessian = np.diag(penalties) + np.outer(is_intercept, is_intercept)
            return (
                loss + penalties @ weights**2 / 2,
                gradient + penalties * weights,
                hessian + penalty_hessian,
            )

        def compute_terms(weights: np.ndarray, block: Block) -> tuple:
            return _cross_entropy_terms(weights.reshape(num_classes, -1), block)

        with training_set.blocks() as blocks:
            weights = minimize_newton(
                blocks,
                compute_terms,
                objective,
                np.zeros(len(penalties)),
                _TOLERANCE,
                _MAX_DIRECT_ENTRIES,
            )
        return cls(weights.reshape(num_classes, -1))

    def scores(self, features: SparseRows) -> np.ndarray:
        """Return the class probabilities."""
        return np.exp(
            log_softmax(features @ self.weights[:, :-1].T + self.weights[:, -1])
        )

    def importances(self, num_features: int) -> np.ndarray:
        """Return the absolute weights of the first `num_features` features, summed over the classes."""
        return np.abs(self.weights[:, :num_features]).sum(axis=0)


def minimize_newton(
    blocks: CachedBlocks,
    compute_terms: Callable[..., tuple],
    objective: Callable[..., tuple],
    weights: np.ndarray,
    tolerance: float,
    max_direct_entries: int = 0,
) -> np.ndarray:
    """Minimize a convex loss with Newton's method until the predicted relative decrease is within `tolerance`.

    `objective(weights, *sums)` returns (loss, gradient, Hessian) from the sums of `compute_terms(weights, block)`. If
    the shards' Hessians together exceed `max_direct_entries`, a task solves for the step so they are never collected.

    When a step increases the loss, the step size is divided by three and then recovers gradually. Independent rows of
    weights may each have their own Hessian.
    """

    def propose_step(
        candidate: np.ndarray, best_loss: float, sums: tuple
    ) -> tuple[float, np.ndarray, np.ndarray] | None:
        loss, gradient, hessian = objective(candidate, *sums)
        return (
            None
            if loss > best_loss
            else (loss, gradient, np.linalg.solve(hessian, gradient[..., None])[..., 0])
        )

    solve_on_driver = (
        blocks.shards * weights.size * weights.shape[-1] <= max_direct_entries
    )
    step, step_size, best_loss = np.zeros_like(weights), 1.0, np.inf
    for _ in range(MAX_NEWTON_ITERATIONS):
        candidate = weights - step_size * step
        map_fn = partial(compute_terms, candidate)
        finalize_fn = partial(propose_step, candidate, best_loss)
        if not (
            proposal := (
                finalize_fn(blocks.sum(map_fn))
                if solve_on_driver
                else blocks.conclude(map_fn, finalize_fn)
            )
        ):
            step_size /= 3
            continue
        weights, (best_loss, gradient, step), step_size = (
            candidate,
            proposal,
            min(1.4 * step_size, 1.0),
        )
        if (gradient * step).sum() <= tolerance * best_loss:
            return weights - step_size * step
    raise RuntimeError(f"the model did not converge in {MAX_NEWTON_ITERATIONS} passes")


def _cross_entropy_terms(
    weights: np.ndarray, block: Block
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a block's loss, gradient and Hessian. The Hessian sums one weighted Gram matrix per pair of classes."""
    inputs = _add_intercept(SparseRows.of(block).dense())
    one_hot = np.eye(len(weights))[block["target"]]
    log_probs = log_softmax(inputs @ weights.T)
    probs = np.exp(log_probs)
    hessian = np.zeros(weights.shape * 2)
    for i, j in combinations(range(len(weights)), 2):
        weighted = inputs * np.sqrt(probs[:, [i]] * probs[:, [j]])
        gram = weighted.T @ weighted
        hessian[[i, j], :, [i, j]] += gram
        hessian[[i, j], :, [j, i]] -= gram
    return (
        -(one_hot * log_probs).sum(),
        ((probs - one_hot).T @ inputs).ravel(),
        hessian.reshape(weights.size, -1),
    )


def _build_penalty_vector(num_features: int, penalty: float) -> np.ndarray:
    return np.append(np.full(num_features, penalty), 0.0)


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])
