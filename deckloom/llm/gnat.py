"""Geometric near-neighbour access tree, or GNAT (Brin, "Near neighbor search in large metric spaces", 1995).

Each node has several split points, and every point is assigned to the subtree of the nearest one. Each split point stores
its minimum and maximum distance to the points of every sibling subtree. A range search covers an annulus around the
query and prunes a subtree as soon as one split point's bounds show that none of its points can lie in the annulus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from deckloom.llm.batches import extend_hash
from deckloom.ml.arrays import squared_distances

MAX_SPLIT_POINTS = 16
# Upper bound on the rounding error of a computed distance, given that points lie in the unit ball.
_ROUNDING_TOLERANCE = 1e-6


@dataclass
class Gnat:
    """A subtree covering the leaf ids in `leaves`. `nearest[i, j]` and `farthest[i, j]` bound the distances from
    split point i to subtree j. The range is empty until `measure` is called with points in that subtree.
    """

    leaves: range
    splits: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))
    subtrees: list[Gnat] = field(default_factory=list)
    salt: int = 0

    def __post_init__(self) -> None:
        self.nearest = np.full((len(self.subtrees),) * 2, np.inf)
        self.farthest = -self.nearest

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        leaf_size: float,
        rng: np.random.Generator,
        first_leaf_id: int = 0,
    ) -> Gnat:
        """Recursively partition at random split points until leaves fit `leaf_size`. Larger nodes get more splits."""
        if len(points) <= max(leaf_size, 1):
            return cls(range(first_leaf_id, first_leaf_id + 1))
        degree = min(
            int(np.ceil(len(points) / leaf_size)), MAX_SPLIT_POINTS, len(points)
        )
        splits = rng.choice(points, degree, replace=False)
        subtrees = []
        next_leaf_id = first_leaf_id
        assignments = _find_nearest_split(
            points, splits, rng.integers(2**63, size=len(points), dtype=np.uint64)
        )
        for i in range(degree):
            subtrees.append(
                cls.grow(points[assignments == i], leaf_size, rng, next_leaf_id)
            )
            next_leaf_id = subtrees[-1].leaves.stop
        return cls(
            range(first_leaf_id, next_leaf_id),
            splits,
            subtrees,
            int(rng.integers(2**63)),
        )

    def place(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each point's leaf id. Ties are broken by hashing the point's id, which spreads duplicates across leaves."""
        leaf_ids = np.full(len(points), self.leaves.start)
        if self.subtrees and len(points):
            assignments = _find_nearest_split(
                points,
                self.splits,
                extend_hash(ids.view(np.uint64), np.uint64(self.salt)),
            )
            for i, subtree in enumerate(self.subtrees):
                leaf_ids[assignments == i] = subtree.place(
                    points[assignments == i], ids[assignments == i]
                )
        return leaf_ids

    def measure(self, points: np.ndarray, leaf_ids: np.ndarray) -> None:
        """Update the distance bounds to cover points assigned to the given leaves."""
        for i, subtree in enumerate(self.subtrees):
            in_subtree = (leaf_ids >= subtree.leaves.start) & (
                leaf_ids < subtree.leaves.stop
            )
            if in_subtree.any():
                distances = _euclidean_distances(self.splits, points[in_subtree])
                self.nearest[:, i] = np.minimum(
                    self.nearest[:, i], distances.min(axis=1)
                )
                self.farthest[:, i] = np.maximum(
                    self.farthest[:, i], distances.max(axis=1)
                )
                subtree.measure(points[in_subtree], leaf_ids[in_subtree])

    def visit(
        self, queries: np.ndarray, annuli: np.ndarray, query_idx: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf that may hold points in an annulus, with the subset of `query_idx` that must search it.

        `annuli` has an inner and an outer radius per query. The caller may narrow them between yields.
        """
        if not self.subtrees:
            yield self.leaves.start, query_idx
            return
        split_distances = _euclidean_distances(queries[query_idx], self.splits)
        for nearest, farthest, subtree in zip(
            self.nearest.T, self.farthest.T, self.subtrees
        ):
            min_dist = np.maximum(
                nearest - split_distances, split_distances - farthest
            ).max(axis=1)
            max_dist = (split_distances + farthest).min(axis=1)
            inner, outer = annuli[query_idx].T
            remaining = query_idx[
                (min_dist <= outer + 3 * _ROUNDING_TOLERANCE)
                & (max_dist >= inner - 3 * _ROUNDING_TOLERANCE)
            ]
            if len(remaining):
                yield from subtree.visit(queries, annuli, remaining)

    def inner_nodes(self) -> list[Gnat]:
        return (
            [
                self,
                *(node for subtree in self.subtrees for node in subtree.inner_nodes()),
            ]
            if self.subtrees
            else []
        )


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distances(left, right))


def _find_nearest_split(
    points: np.ndarray, splits: np.ndarray, tie_breakers: np.ndarray
) -> np.ndarray:
    distances = _euclidean_distances(points, splits)
    tie_ranks = (
        distances <= distances.min(axis=1, keepdims=True) + _ROUNDING_TOLERANCE
    ).cumsum(axis=1, dtype=np.uint64)
    return (tie_ranks > tie_breakers[:, None] % tie_ranks[:, -1:]).argmax(axis=1)
