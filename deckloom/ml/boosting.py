"""Histogram-based multiclass gradient boosting. Features are binned once, and each pass sums all classes' gradients.

Growing trees sequentially takes one pass per tree and level, and the number of passes dominates runtime on a cluster.
Boosting steps are therefore pipelined: each pass starts one step's trees and adds a level to those of the previous
four. A tree's upper splits use gradients that are up to four steps stale. Its last splits and leaf values use current
gradients, because all earlier trees are finished by then, so every step is still an exact Newton step on the log loss.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from deckloom.functions.draws import DEFAULT_SEED
from deckloom.ml.arrays import Block, sum_partials, log_softmax, row_slices
from deckloom.ml.bins import FeatureBins
from deckloom.ml.models import ArrayModel
from deckloom.ml.sparse import Examples, SparseRows

BOOSTING_STEPS = 100
LEARNING_RATE = 0.1
MAX_DEPTH = 5
MIN_LEAF_DECKS = 20
_L2_REGULARIZATION = 1.0
# Each shard produces a few megabytes of histograms, so avoid very small shards.
_LEAST_SHARD_DECKS = 8_000
# Finished trees are re-evaluated in every pass until this many steps accumulate and are added to the cached margins.
_CACHE_INTERVAL = 5
# Gradients are rounded to multiples of this, which makes their sums exact and order-independent.
_QUANTIZATION_STEP = 2.0**-20
# For up to this many rows, the deck count can be packed exactly into the bits above the Hessian sum.
_MAX_PACKED_ROWS = 2**15


@dataclass(frozen=True)
class BoostedTrees(ArrayModel):
    """One complete binary tree per step and class. Node n has children 2n + 1 (<= threshold) and 2n + 2 (above it)."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, examples: Examples, steps: int = BOOSTING_STEPS, seed: int = DEFAULT_SEED
    ) -> BoostedTrees:
        """Grow the trees in `steps` + 4 passes. During training, thresholds are bin offsets as in `FeatureBins.of`."""
        bins = FeatureBins.fit(examples, seed)
        shape = (steps, examples.classes, 2**MAX_DEPTH - 1)
        trees = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros((*shape[:2], 2**MAX_DEPTH)),
        )
        cached_steps = 0
        with examples.blocks(_LEAST_SHARD_DECKS, bins.of) as blocks:
            for pass_idx in range(steps + MAX_DEPTH - 1):
                active = range(
                    max(pass_idx - MAX_DEPTH + 1, 0), min(pass_idx + 1, steps)
                )
                if active.start - cached_steps == _CACHE_INTERVAL:
                    blocks.advance(
                        partial(_with_margins, trees._steps(cached_steps, active.start))
                    )
                    cached_steps = active.start
                levels = [pass_idx - step for step in active]
                finished, unfinished = trees._steps(
                    cached_steps, active.start
                ), trees._steps(active.start, active.stop)
                histogram_fn = partial(
                    _compute_histograms, bins, finished, unfinished, levels
                )
                updates = blocks.conclude(
                    histogram_fn, partial(_grow_level, bins, unfinished, levels)
                )
                for array, update in zip(
                    (trees.features, trees.thresholds, trees.leaves), updates
                ):
                    array[active.start : active.stop] = update
        is_split = np.isfinite(trees.thresholds)
        split_bins = bins.zeros[trees.features] + np.where(
            is_split, trees.thresholds, 0
        ).astype(np.int64)
        return replace(
            trees, thresholds=np.where(is_split, bins.tops[split_bins], np.inf)
        )

    def scores(self, features: SparseRows) -> np.ndarray:
        """Return the class probabilities."""
        margins = np.vstack(
            [self._margins(features[rows]) for rows in row_slices(len(features))]
        )
        return np.exp(log_softmax(margins))

    def _steps(self, start: int, stop: int) -> BoostedTrees:
        return BoostedTrees(
            *(
                array[start:stop].copy()
                for array in (self.features, self.thresholds, self.leaves)
            )
        )

    def _walk(self, rows: SparseRows) -> np.ndarray:
        """Return the leaf index for each step, class and row. A node without a split sends all rows to the left."""
        used_features, feature_indices = np.unique(
            self.features.ravel(), return_inverse=True
        )
        values = rows.dense(used_features).T.ravel()
        thresholds = self.thresholds.ravel()
        roots = np.arange(0, len(thresholds), 2**MAX_DEPTH - 1)[:, None]
        nodes = np.zeros((len(roots), len(rows)), np.int64)
        has_split = np.isfinite(thresholds).reshape(len(roots), 2**MAX_DEPTH - 1)
        for level in range(MAX_DEPTH):
            # Unfinished trees come last and have no splits on their deeper levels, so skip those comparisons.
            num_trees = (
                np.flatnonzero(has_split[:, 2**level - 1 :].any(axis=1)).max(initial=-1)
                + 1
            )
            flat_idx = roots[:num_trees] + nodes[:num_trees]
            nodes += nodes + 1
            nodes[:num_trees] += (
                values[(feature_indices * len(rows))[flat_idx] + np.arange(len(rows))]
                > thresholds[flat_idx]
            )
        return (nodes - (2**MAX_DEPTH - 1)).reshape(*self.features.shape[:2], len(rows))

    def _margins(self, rows: SparseRows) -> np.ndarray:
        return np.take_along_axis(self.leaves, self._walk(rows), axis=2).sum(axis=0).T

    def _deepen(
        self,
        step: int,
        level: int,
        bins: FeatureBins,
        histograms: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        """Split one level of a step's trees. Both arrays are indexed by (gradient, Hessian, count), class and node."""
        totals = totals[..., None]
        first_bins = np.flatnonzero(np.diff(bins.features, prepend=-1))
        histograms[..., bins.zeros] = totals - np.add.reduceat(
            histograms, first_bins, axis=-1
        )
        # Each feature's bins sum to the totals, so subtracting those at a feature's first bin resets the running sum.
        histograms[..., first_bins[1:]] -= totals
        left = histograms.cumsum(axis=-1)
        gains = (
            _loss_reduction(left)
            + _loss_reduction(totals - left)
            - _loss_reduction(totals)
        )
        gains[np.minimum(left[2], totals[2] - left[2]) < MIN_LEAF_DECKS] = 0
        split_bins = gains.argmax(axis=-1)
        is_split = gains.max(axis=-1) > 0

        nodes = np.s_[step, :, 2**level - 1 : 2 ** (level + 1) - 1]
        self.features[nodes] = bins.features[split_bins]
        self.thresholds[nodes] = np.where(
            is_split, split_bins - bins.zeros[bins.features[split_bins]], np.inf
        )
        if level == MAX_DEPTH - 1:
            left = np.where(
                is_split[..., None],
                np.take_along_axis(left, split_bins[None, ..., None], axis=-1),
                totals,
            )
            gradient, hessian, _ = np.concatenate(
                [left, totals - left], axis=-1
            ).reshape(3, len(split_bins), -1)
            self.leaves[step] = (
                -LEARNING_RATE * gradient / (hessian + _L2_REGULARIZATION)
            )


def _grow_level(
    bins: FeatureBins, unfinished: BoostedTrees, levels: list[int], sums: tuple
) -> tuple[np.ndarray, ...]:
    """Add a level to the unfinished trees and return their arrays, reducing megabytes of histograms to kilobytes."""
    trees = unfinished._steps(0, len(levels))
    for step, (level, (histograms, totals)) in enumerate(zip(levels, sums)):
        trees._deepen(step, level, bins, histograms, totals)
    return trees.features, trees.thresholds, trees.leaves


def _loss_reduction(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _with_margins(finished: BoostedTrees, block: Block) -> Block:
    return {
        **block,
        "margins": block.get("margins", 0) + finished._margins(SparseRows.of(block)),
    }


def _compute_histograms(
    bins: FeatureBins,
    finished: BoostedTrees,
    unfinished: BoostedTrees,
    levels: list[int],
    block: Block,
) -> tuple:
    """Aggregate a block by (class, node, bin) and by (class, node) for the current level of each unfinished step."""
    rows = SparseRows.of(block)
    probs = np.exp(log_softmax(_with_margins(finished, block)["margins"])).T
    gradients = probs - (block["target"] == np.arange(len(probs))[:, None])
    gradients, hessians = (
        np.round(np.stack([gradients, probs * (1 - probs)]) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )
    packed_stats = gradients + 1j * (hessians + _MAX_PACKED_ROWS)
    leaves = unfinished._walk(rows)
    chunks = row_slices(len(rows), _MAX_PACKED_ROWS)
    return sum_partials(
        _aggregate_level(
            bins, levels, rows[chunk], packed_stats[:, chunk], leaves[..., chunk]
        )
        for chunk in chunks
    )


def _aggregate_level(
    bins: FeatureBins,
    levels: list[int],
    rows: SparseRows,
    packed_stats: np.ndarray,
    all_leaves: np.ndarray,
) -> tuple:
    """Sum gradients, Hessians and counts, packed as complex numbers so one addition per entry updates all three."""

    def unpack_stats(packed: np.ndarray) -> np.ndarray:
        counts = np.floor(packed.imag / _MAX_PACKED_ROWS)
        return np.stack([packed.real, packed.imag - _MAX_PACKED_ROWS * counts, counts])

    row_indices = rows.rows()
    bin_indices = bins.numbers(rows)
    entry_stats = packed_stats.take(row_indices, axis=-1)
    sums = []
    for level, leaves in zip(levels, all_leaves):
        totals = np.zeros((len(packed_stats), 2**level), complex)
        histograms = np.zeros((len(packed_stats), 2**level * len(bins)), complex)
        for class_idx, nodes in enumerate(leaves >> (MAX_DEPTH - level)):
            np.add.at(
                histograms[class_idx],
                (nodes * len(bins))[row_indices] + bin_indices,
                entry_stats[class_idx],
            )
            np.add.at(totals[class_idx], nodes, packed_stats[class_idx])
        sums.append(
            (unpack_stats(histograms.reshape(*totals.shape, -1)), unpack_stats(totals))
        )
    return tuple(sums)
