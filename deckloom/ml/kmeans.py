"""K-means with multiple initializations, for one or more values of k, in shared passes over the data.

Spark ML fits one run at a time, so ten initializations for fourteen values of k would scan the data thousands of times.
Here each pass advances every active run by one Lloyd step. Each initialization picks its own centers from candidates
sampled from all decks by k-means|| (Bahmani, Moseley, Vattani, Kumar and Vassilvitskii, "Scalable k-means++", 2012).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, count, groupby

import numpy as np
from pyspark.sql import DataFrame

from deckloom.functions.draws import DEFAULT_SEED
from deckloom.ml.arrays import (
    Block,
    map_vectors,
    find_nearest_centers,
    row_slices,
    squared_distances,
)
from deckloom.ml.encoding import Encoding
from deckloom.ml.vectors import VectorBlocks

NUM_INITS = 10
MAX_ITERATIONS = 300
# A run has converged once its relative decrease in inertia falls below this value.
TOLERANCE = 2e-5

_SEEDING_PASSES = 2
_CANDIDATES_PER_PASS = 256
_SEEDING_TRIALS = 4
_MAX_STACKED_CENTERS = 160
# Squared distances below this are treated as zero: they are matrix-product rounding error between equal vectors.
_ZERO_TOLERANCE = 1e-11

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Clustering:
    """Assigns each deck to the nearest row of `centers`. `means` and `inertia` describe the resulting clusters."""

    centers: np.ndarray
    means: np.ndarray
    inertia: float = math.inf
    gain: float = math.inf

    def clusters_of(self, features: np.ndarray) -> np.ndarray:
        return find_nearest_centers(features, self.centers)

    def assign(self, decks: DataFrame, encoding: Encoding) -> DataFrame:
        """Add `cluster` and `sq_distance`, the squared distance of a deck's vector to its cluster's mean."""

        def assign_batch(packed: np.ndarray) -> np.ndarray:
            features = encoding.unpack(packed)
            cluster = self.clusters_of(features)
            return np.column_stack(
                [cluster, np.square(features - self.means[cluster]).sum(axis=1)]
            )

        assigned_df = decks.withColumn(
            "_place", map_vectors(assign_batch, encoding.packed())
        )
        return assigned_df.selectExpr(
            "* EXCEPT (_place)", "int(_place[0]) AS cluster", "_place[1] AS sq_distance"
        )


def fit(
    vectors: VectorBlocks,
    k_values: Sequence[int],
    num_inits: int = NUM_INITS,
    seed: int = DEFAULT_SEED,
    max_iter: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Return the lowest-inertia clustering of the deduplicated vectors for each k.

    With fewer than k vectors, each gets its own cluster. All runs use the same tolerance, and any that have not
    converged after `max_iter` passes are logged in a warning.
    """
    moments = vectors.sum(_compute_moments)
    if moments is None:
        return dict.fromkeys(
            k_values, Clustering(np.empty((0, 0)), np.empty((0, 0)), 0.0)
        )
    num_decks, feature_sums, squared_norms = moments
    candidates = _sample_candidates(
        vectors, feature_sums / num_decks, max(k_values), num_inits, seed
    )
    centers = [
        _init_centers(block, max(k_values), np.random.default_rng([seed, init]))
        for init, block in enumerate(candidates)
    ]
    runs = {
        (k, init): Clustering(centers[init][k - 1], centers[init][k - 1])
        for k in k_values
        for init in range(num_inits)
    }

    active_keys = list(runs)
    for _ in range(max_iter):
        results = vectors.sum(
            partial(_cluster_sums, [runs[key].means for key in active_keys])
        )
        for key, (sizes, sums) in zip(active_keys, results):
            runs[key] = _lloyd_step(runs[key], sizes, sums, squared_norms)
        if not (
            active_keys := [key for key in active_keys if runs[key].gain > TOLERANCE]
        ):
            break
    else:
        logger.warning(
            "k-means did not converge in %d passes for these (k, start): %s",
            max_iter,
            active_keys,
        )
    return {k: runs[_select_best_run(runs, k)] for k in k_values}


def _select_best_run(
    runs: dict[tuple[int, int], Clustering], k: int
) -> tuple[int, int]:
    """Return the first (k, init) with the lowest inertia. Rounding stops summation order from breaking ties."""
    return min(
        (key for key in runs if key[0] == k),
        key=lambda key: np.float32(runs[key].inertia),
    )


def _lloyd_step(
    run: Clustering, sizes: np.ndarray, sums: np.ndarray, squared_norms: float
) -> Clustering:
    """Return the clustering centered on the run's means. Stop the run instead if a cluster would become empty."""
    if not sizes.all():
        return replace(run, gain=0.0)
    means = sums / sizes[:, None]
    inertia = max(float(squared_norms - (sums * means).sum()), 0.0)
    return Clustering(
        run.means,
        means,
        inertia,
        gain=1 - inertia / run.inertia if run.inertia else 0.0,
    )


def _init_centers(
    candidates: Block, max_k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return initial centers for every k up to `max_k`, each set extending the previous one by greedy k-means++.

    Each round samples a few points in proportion to squared distance and adds the one that lowers inertia most. A
    Lloyd step after each addition lets a distant outlier outweigh the variance within the existing clusters.
    """
    points = candidates["features"]
    weights = candidates["decks"]
    center_sets = [np.average(points, axis=0, weights=weights, keepdims=True)]
    while len(center_sets) < min(max_k, len(points) - 1):
        sq_distances = squared_distances(center_sets[-1], points).min(axis=0)
        trial_points = rng.choice(
            points, _SEEDING_TRIALS, p=weights * sq_distances / (weights @ sq_distances)
        )
        inertias = (
            np.minimum(squared_distances(trial_points, points), sq_distances) @ weights
        )
        centers = np.vstack([center_sets[-1], trial_points[inertias.argmin()]])
        ((sizes, sums),) = _cluster_sums([centers], candidates)
        center_sets.append(
            sums / sizes[:, None]
            if sizes.all()
            else rng.choice(points, len(centers), replace=False)
        )
    return center_sets + [points] * (max_k - len(center_sets))


def _compute_moments(block: Block) -> tuple[float, np.ndarray, float]:
    features = block["features"]
    weights = block["decks"]
    return weights.sum(), weights @ features, weights @ np.square(features).sum(axis=1)


def _sample_candidates(
    vectors: VectorBlocks, mean: np.ndarray, max_k: int, num_inits: int, seed: int
) -> list[Block]:
    """Sample k-means|| candidates for each initialization, weighting each by the number of decks nearest to it."""
    candidates = [mean[None]] * num_inits

    def compute_costs(block: Block) -> list[np.ndarray]:
        batches = [block["features"][rows] for rows in row_slices(len(block["decks"]))]
        sq_distances = (
            np.concatenate([_min_squared_distances(batch, points) for batch in batches])
            for points in candidates
        )
        return [
            block["decks"] * np.where(sq_distance < _ZERO_TOLERANCE, 0, sq_distance)
            for sq_distance in sq_distances
        ]

    def sample_block(
        rates: list[float], multipliers: np.ndarray, block: Block
    ) -> tuple[list, ...]:
        # Reuse the low-order digits of each row's random value as new random values, independent of partitioning.
        probabilities = (
            rate * costs for rate, costs in zip(rates, compute_costs(block))
        )
        return tuple(
            [block["features"][block["draw"] * multiplier % 1 < p]]
            for multiplier, p in zip(multipliers, probabilities)
        )

    for pass_index in count():
        if pass_index >= _SEEDING_PASSES and all(
            len(points) > max_k + 1 for points in candidates
        ):
            break
        total_costs = vectors.sum(lambda block: np.sum(compute_costs(block), axis=1))
        if not total_costs.any():
            break
        rates = [
            max(_CANDIDATES_PER_PASS, 4 * max_k) / total if total else 0.0
            for total in total_costs
        ]
        sampled = vectors.sum(
            partial(
                sample_block,
                rates,
                np.random.default_rng([seed, pass_index]).uniform(1e4, 1e5, num_inits),
            )
        )
        candidates = [
            np.unique(np.vstack([points, *new_points]), axis=0)
            for points, new_points in zip(candidates, sampled)
        ]
    stats = vectors.sum(partial(_cluster_sums, candidates))
    return [
        {
            "features": sums[sizes > 0] / sizes[sizes > 0, None],
            "decks": sizes[sizes > 0],
        }
        for sizes, sums in stats
    ]


def _min_squared_distances(features: np.ndarray, points: np.ndarray) -> np.ndarray:
    offsets = features - points[find_nearest_centers(features, points)]
    return np.einsum("ij,ij->i", offsets, offsets)


def _cluster_sums(
    all_centers: list[np.ndarray], block: Block
) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Return the deck count and vector sum of every cluster, for each set of centers.

    Sets of equal size are stacked, since two large matrix products are much faster than two small ones per set. Both
    products skip columns that are all zero in the batch. For a large set, such as the initialization candidates, the
    membership matrix would be nearly all zeros, so each vector is added directly to its nearest center's sum.
    """
    stacks = [
        np.array(center_sets)
        for size, group in groupby(all_centers, len)
        for center_sets in batched(group, max(_MAX_STACKED_CENTERS // size, 1))
    ]
    # Multiplying [1, x] by these coefficients gives x's squared distance to each center, minus its squared norm.
    coefficients = [
        np.vstack(np.dstack([np.square(stack).sum(axis=2), -2 * stack])).T.copy()
        for stack in stacks
    ]
    totals = [np.zeros(coef.shape) for coef in coefficients]
    for rows in row_slices(len(block["decks"])):
        features = block["features"][rows]
        active_cols = np.flatnonzero(np.append(True, features.any(axis=0)))
        vectors = np.vstack([np.ones(len(features)), features.T[active_cols[1:] - 1]])
        weighted = vectors * block["decks"][rows]
        for stack, coef, sums in zip(stacks, coefficients, totals):
            if (size := stack.shape[1]) > _MAX_STACKED_CENTERS:
                flat_indices = (vectors.T @ coef[active_cols]).argmin(
                    axis=1
                ) + size * active_cols[:, None]
                np.add.at(sums.ravel(), flat_indices.ravel(), weighted.ravel())
            else:
                membership = _first_minima(
                    (coef[active_cols].T @ vectors).reshape(*stack.shape[:2], -1)
                )
                sums[active_cols] += weighted @ membership.reshape(
                    -1, len(features)
                ).T.astype(np.float64)
    per_set = (
        stats
        for stack, sums in zip(stacks, totals)
        for stats in np.split(sums.T, len(stack))
    )
    return tuple((stats[:, 0], stats[:, 1:]) for stats in per_set)


def _first_minima(values: np.ndarray) -> np.ndarray:
    """One-hot encode the `argmin` along axis 1. Comparing with the minimum is a fast path when there are no ties."""
    is_min = values == values.min(axis=1, keepdims=True)
    if np.count_nonzero(is_min) * values.shape[1] == values.size:
        return is_min
    return values.argmin(axis=1, keepdims=True) == np.arange(values.shape[1])[:, None]
