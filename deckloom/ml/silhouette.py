"""Silhouette scores, which measure how much closer a deck is to its own group than to the nearest other group.

With squared Euclidean distance, a few per-group aggregates give every deck's exact silhouette in linear time.

Euclidean distance needs all pairwise distances, which takes quadratic time. Instead, sampled decks (`probes`) are
scored exactly against all decks, in one bounded batch per pass. A `max_error` of 0 selects every deck. Otherwise the
sample is random: silhouettes lie in [-1, 1], so a sample size of `1 / max_error**2` keeps the standard error of the
mean within `max_error` regardless of dataset size. Each mean is reported with its actual standard error, which is
typically a fifth of that bound, and zero if all decks were sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckloom.ml.arrays import Block, map_vectors, row_slices
from deckloom.ml.vectors import VectorBlocks, collect_sample

MAX_ERROR = 0.01
SAMPLES_PER_PASS = 16_384

_TILE_ROWS = 256
# Squared distances below this are treated as zero: they are matrix product rounding error between identical vectors.
_ZERO_TOLERANCE = 1e-11


class Estimate(NamedTuple):
    mean: float | None = None
    standard_error: float | None = None


@dataclass(frozen=True)
class Grouping:
    """A group assignment: the number of groups and a function that returns the group ID of each row in a block."""

    groups: int
    of_block: Callable[[Block], np.ndarray]

    def members(self, block: Block) -> np.ndarray:
        return np.eye(self.groups)[self.of_block(block)] * block["decks"][:, None]


def with_squared_silhouettes(
    df: DataFrame, vector_col: Column, group_col: str
) -> DataFrame:
    """Add own_mean, next_group, next_mean and silhouette to a materialized DataFrame with an integer `group_col`.

    own_mean and next_mean are the mean squared distances to the rest of a row's group and to the nearest other group.
    Both derive from the squared distance to the group's centroid plus its variance, which avoids pairwise comparisons.
    Singleton groups get a null own_mean and a silhouette of 0. With only one group, all but own_mean are null.
    """
    by_dimension = df.select(group_col, F.posexplode(vector_col)).groupBy(
        group_col, "pos"
    )
    moments = sorted(
        by_dimension.agg(F.count("*"), F.avg("col"), F.var_pop("col")).collect()
    )
    moments = np.array(moments or [[0] * 5], np.float64)
    group_ids, _, sizes, centroids, variances = moments.T.reshape(
        5, len(np.unique(moments[:, 0])), -1
    )
    group_ids, sizes = group_ids[:, 0], sizes[:, 0]

    def compute_distances(batch: np.ndarray) -> np.ndarray:
        group_indices = np.searchsorted(group_ids, batch[:, 0])
        features = batch[:, 1:]
        means = np.column_stack(
            [np.square(features - centroid).sum(axis=1) for centroid in centroids]
        )
        means += variances.sum(axis=1)
        means[means < _ZERO_TOLERANCE] = 0
        is_member = group_indices[:, None] == np.arange(len(group_ids))
        inter_means = np.where(is_member, np.inf, means)
        return np.column_stack(
            [
                sizes[group_indices],
                means[is_member],
                group_ids[inter_means.argmin(axis=1)],
                inter_means.min(axis=1),
            ]
        )

    has_multiple_groups = len(group_ids) > 1
    distances_df = df.withColumn(
        "_found",
        map_vectors(
            compute_distances,
            F.array_prepend(vector_col, F.col(group_col).cast("double")),
        ),
    )
    return distances_df.selectExpr(
        "* EXCEPT (_found)",
        "try_divide(_found[1] * _found[0], _found[0] - 1) AS own_mean",
        f"if({has_multiple_groups}, int(_found[2]), NULL) AS next_group",
        f"if({has_multiple_groups}, _found[3], NULL) AS next_mean",
    ).withColumn(
        "silhouette",
        F.expr(
            f"if({has_multiple_groups}, coalesce(try_divide(next_mean - own_mean, greatest(next_mean, own_mean)), 0), NULL)"
        ),
    )


def estimate_overall(
    vectors: VectorBlocks,
    num_decks: int,
    groupings: Sequence[Grouping],
    max_error: float = MAX_ERROR,
) -> list[Estimate]:
    """Estimate the mean silhouette per grouping of `distinct_vectors`; it is None for one group or all singletons."""
    if not num_decks:
        return [Estimate()] * len(groupings)
    fraction = 1 / max(max_error**2 * num_decks, 1)
    return [
        (
            _estimate_mean(sums.sum(axis=0))
            if 1 < np.count_nonzero(sizes) < num_decks
            else Estimate()
        )
        for sizes, sums in _compute_sample_sums(
            vectors, groupings, lambda block: fraction, fraction * num_decks
        )
    ]


def estimate_per_group(
    vectors: VectorBlocks, grouping: Grouping, max_error: float = MAX_ERROR
) -> dict[int, tuple[int, Estimate]]:
    """Return the size and estimated mean silhouette of each non-empty group. The mean is None for a single group."""
    sizes = vectors.sum(lambda block: grouping.members(block).sum(axis=0))
    nonempty_groups = [] if sizes is None else np.flatnonzero(sizes).tolist()
    if len(nonempty_groups) < 2:
        return {group: (int(sizes[group]), Estimate()) for group in nonempty_groups}
    fractions = 1 / np.maximum(max_error**2 * sizes, 1)
    ((_, sums),) = _compute_sample_sums(
        vectors,
        [grouping],
        lambda block: fractions[grouping.of_block(block)],
        fractions @ sizes,
    )
    return {
        group: (int(sizes[group]), _estimate_mean(sums[group]))
        for group in nonempty_groups
    }


def _compute_sample_sums(
    vectors: VectorBlocks,
    groupings: Sequence[Grouping],
    fraction_fn: Callable[[Block], np.ndarray | float],
    probes: float,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each grouping, return the group sizes and the per-group sample sums that `_estimate_mean` needs."""
    num_passes = math.ceil(probes / SAMPLES_PER_PASS)
    totals = [np.zeros((grouping.groups, 5)) for grouping in groupings]
    for pass_index in range(num_passes):
        sample = collect_sample(vectors, fraction_fn, pass_index, num_passes)
        weights = sample["decks"]
        var_weights = (1 - sample["chance"]) * sample["decks"] ** 2
        results = _compute_silhouettes(vectors, sample, groupings)
        for grouping, sums, (_, scores) in zip(groupings, totals, results):
            terms = np.column_stack(
                [
                    weights,
                    weights * scores,
                    var_weights,
                    var_weights * scores,
                    var_weights * scores**2,
                ]
            )
            np.add.at(sums, grouping.of_block(sample), terms)
    return [(sizes, sums) for (sizes, _), sums in zip(results, totals)]


def _estimate_mean(sums: np.ndarray) -> Estimate:
    """Return the weighted mean of independent samples, with a standard error based on their inclusion probabilities."""
    total_weight, mean = sums[0], sums[1] / sums[0]
    return Estimate(
        float(mean),
        float(math.sqrt(max(sums[2:] @ [mean**2, -2 * mean, 1], 0)) / total_weight),
    )


def _compute_silhouettes(
    vectors: VectorBlocks, sample: Block, groupings: Sequence[Grouping]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each grouping, return the group sizes and the silhouette of each sampled row."""
    all_sizes, all_sums = vectors.sum(
        partial(_distance_sums, sample["features"], groupings)
    )
    split_indices = np.cumsum([grouping.groups for grouping in groupings])[:-1]
    results = []
    for grouping, sizes, sums in zip(
        groupings,
        np.split(all_sizes, split_indices),
        np.split(all_sums, split_indices, axis=1),
    ):
        labels = grouping.of_block(sample)
        is_member = labels[:, None] == np.arange(grouping.groups)
        intra_dist = sums[is_member] / np.maximum(sizes[labels] - 1, 1)
        inter_dist = np.where(
            is_member | (sizes == 0), np.inf, sums / np.maximum(sizes, 1)
        ).min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (sizes[labels] > 1) & (max_dist > 0) & np.isfinite(max_dist)
        results.append(
            (
                sizes,
                np.divide(
                    inter_dist - intra_dist,
                    max_dist,
                    out=np.zeros(len(labels)),
                    where=is_defined,
                ),
            )
        )
    return results


def _distance_sums(
    probes: np.ndarray, groupings: Sequence[Grouping], block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's deck count per group and each sampled vector's total distance to each group's decks.

    Rows are sorted by group so that each tile spans few groups and has few nonzero columns.
    """
    membership = np.hstack([grouping.members(block) for grouping in groupings])
    order = np.lexsort(membership.T > 0)
    sums = np.zeros((membership.shape[1], len(probes)))
    factors = np.vstack(
        [-2 * probes.T, np.ones(len(probes)), np.square(probes).sum(axis=1)]
    ).copy()
    for row_slice in row_slices(len(order), _TILE_ROWS):
        features = block["features"][order[row_slice]]
        weights = membership[order[row_slice]]
        augmented = np.column_stack(
            [features, np.square(features).sum(axis=1), np.ones(len(features))]
        )
        column_mask = augmented.any(axis=0)
        group_mask = weights.any(axis=0)
        augmented = augmented[:, column_mask]
        tile_factors = factors[column_mask]
        weights = weights[:, group_mask].T
        tile_sums = []
        for sample_slice in row_slices(max(len(probes), 1), _TILE_ROWS):
            squared_dist = augmented @ tile_factors[:, sample_slice]
            squared_dist[squared_dist < _ZERO_TOLERANCE] = 0
            tile_sums.append(weights @ np.sqrt(squared_dist, out=squared_dist))
        sums[group_mask] += np.hstack(tile_sums)
    return membership.sum(axis=0), sums.T
