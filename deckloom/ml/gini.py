"""Level-wise training of a Gini decision tree: build histograms by node and bin, then select splits from them.

Each stats vector in `tallies` holds the weighted count (decks) of each class, followed by the row count. Stats are
additive, so the result is the same whether one task holds all rows of a node or Spark aggregates across many tasks.
A node's candidate features depend only on its position in the tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from deckloom.ml.bins import MAX_BINS, FeatureBins

LEAF = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CACHED_COMPARISONS = 1_024
# Finished rows and nodes with identical vectors do not affect the result, so they are only dropped every few levels.
_COMPACTION_INTERVAL = 4


class Histogram(NamedTuple):
    """Stats by node and bin. For a split, the stats are cumulative up to and including the bin."""

    nodes: np.ndarray
    bins: np.ndarray
    tallies: np.ndarray


@dataclass(frozen=True)
class BinnedSample:
    """Binned training rows, weighted by `decks`. Sparse entry i places row `owners[i]` in bin `bins[i]`.

    Frequent features (`common`) are instead stored as columns of the dense matrix `grid`, as offsets from each
    feature's first bin. This lets a node read only the columns of its candidate features.
    """

    owners: np.ndarray
    bins: np.ndarray
    targets: np.ndarray
    decks: np.ndarray
    common: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    grid: np.ndarray | None = None
    _comparisons: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def __len__(self) -> int:
        return len(self.decks)

    def with_grid(self, bins: FeatureBins, dense_features: np.ndarray) -> BinnedSample:
        """Convert `dense_features`, which must be sorted ascending, from sparse entries to a dense matrix."""
        first_bins = bins.borders[dense_features]
        columns = _columns(bins, dense_features)[bins.features[self.bins]]
        grid = np.tile(
            (bins.zeros[dense_features] - first_bins).astype(np.uint8), (len(self), 1)
        )
        is_dense = columns >= 0
        grid[self.owners[is_dense], columns[is_dense]] = (
            self.bins[is_dense] - first_bins[columns[is_dense]]
        )
        return BinnedSample(
            self.owners[~is_dense],
            self.bins[~is_dense],
            self.targets,
            self.decks,
            dense_features,
            grid,
        )

    def where(self, mask: np.ndarray) -> BinnedSample:
        rows = np.flatnonzero(mask)
        entries = np.flatnonzero(mask[self.owners])
        new_indices = np.empty(len(self), np.int64)
        new_indices[rows] = np.arange(len(rows))
        entry_rows = new_indices[self.owners[entries]]
        grid = None if self.grid is None else self.grid.take(rows, axis=0)
        return BinnedSample(
            entry_rows,
            self.bins[entries],
            self.targets[rows],
            self.decks[rows],
            self.common,
            grid,
        )

    def total(self, num_classes: int) -> np.ndarray:
        return np.append(
            np.bincount(self.targets, self.decks, num_classes),
            float(np.count_nonzero(self.decks)),
        )

    def above(self, bins: FeatureBins, threshold: int) -> np.ndarray:
        """Return a bitmap of the rows above bin `threshold`. Samples that differ only in `decks` share the cache."""
        if threshold not in self._comparisons:
            if len(self._comparisons) == _MAX_CACHED_COMPARISONS:
                self._comparisons.clear()
            if (feature := bins.features[threshold]) in self.common:
                is_above = self.grid[:, np.searchsorted(self.common, feature)] > int(
                    threshold - bins.borders[feature]
                )
            else:
                is_above = np.full(len(self), bins.zeros[feature] > threshold)
                entries = np.flatnonzero(bins.features[self.bins] == feature)
                is_above[self.owners[entries]] = self.bins[entries] > threshold
            self._comparisons[threshold] = np.packbits(is_above)
        return self._comparisons[threshold]

    def fingerprints(self) -> np.ndarray:
        """Return a hash of each row's feature vector."""
        hashes = np.bincount(
            self.owners, _mix_hash(self.bins.astype(np.uint64) + 1) >> 20, len(self)
        ).astype(np.uint64)
        if len(self.common):
            for word in (
                np.pad(self.grid, [(0, 0), (0, -len(self.common) % 8)])
                .view(np.uint64)
                .T
            ):
                hashes = _mix_hash(hashes + 1) + word
        return hashes


class TreeBuilder:
    """Builds a tree or subtree. Rows above bin `cuts[node]` go to child `lefts[node] + 1`, others to `lefts[node]`.

    `paths` holds a hash of each node's path from the root of the full tree; `levels` holds when it is first evaluated.
    """

    def __init__(
        self,
        bins: FeatureBins,
        seed: tuple[int, ...],
        root_stats: np.ndarray,
        path: int = 1,
        level: int = 0,
    ) -> None:
        self.bins = bins
        self.seed = seed
        self.level = level
        self.tallies = root_stats[None]
        self.paths = np.array([path], np.uint64)
        self.levels = np.array([level])
        self.cuts, self.lefts, self._is_mixed = (
            np.array([0]),
            np.array([LEAF]),
            _is_mixed(self.tallies),
        )

    def is_open(self) -> np.ndarray:
        """Return a mask of the open nodes: leaves that contain more than one class."""
        return (self.lefts == LEAF) & self._is_mixed

    def finish(self, sample: BinnedSample) -> None:
        """Grow the tree from all of the root's rows until every leaf is pure or contains only identical vectors.

        Each level processes only its open nodes. `slots` maps each row to its node's index among them, or 0 if finished.
        """
        packer = _CountPacker(self.tallies.shape[1] - 1, self.tallies[0, :-1].max())
        packed = packer.decks(sample)
        row_hashes = sample.fingerprints()
        slots = np.ones(len(sample), np.int64)
        nodes = np.array([LEAF, 0])
        paths = self.paths.repeat(2)
        num_nodes = 1
        level_results = []
        totals = packed.sum(axis=1, keepdims=True) * [0, 1]
        while len(nodes) > 1:
            subsets = _FeatureSubsets(self, paths, sample, slots)
            split_slots, thresholds, left = _find_best_splits(
                self.bins, packer, totals, *subsets.tally(packed, totals)
            )
            child_slots = subsets.sides(split_slots, thresholds)
            children = (2 * split_slots[:, None] + np.arange(2)).ravel()
            parents = nodes[split_slots]
            nodes = nodes.repeat(2)
            paths = paths.repeat(2)
            totals = totals.repeat(2, axis=1)
            totals[:, 2 * split_slots] = left
            totals[:, 1::2] -= totals[:, ::2]
            nodes[children], paths[children] = np.arange(
                num_nodes, num_nodes := num_nodes + len(children)
            ), _hash_child_paths(paths[2 * split_slots])
            stats = np.array(
                [*packer.unpack(totals), np.bincount(child_slots, minlength=len(nodes))]
            ).T
            self.level += 1
            level_results.append(
                (
                    parents,
                    thresholds,
                    stats[children],
                    paths[children],
                    np.full(len(children), self.level),
                )
            )

            is_open = _is_mixed(stats)
            if len(level_results) % _COMPACTION_INTERVAL == 0:
                is_open &= _has_distinct_vectors(row_hashes, child_slots, len(nodes))
                is_active = is_open.take(child_slots)
                if 8 * len(rows := np.flatnonzero(is_active)) < 7 * len(sample):
                    sample = sample.where(is_active)
                    packed = packed.take(rows, 1)
                    row_hashes = row_hashes[rows]
                    child_slots = child_slots[rows]
            slots = (is_open.cumsum() * is_open).take(child_slots)
            active_slots = np.append(0, np.flatnonzero(is_open))
            nodes = nodes[active_slots]
            paths = paths[active_slots]
            totals = totals.take(active_slots, 1)

        parents, thresholds, *child_arrays = map(np.concatenate, zip(*level_results))
        self._attach(parents, thresholds, *child_arrays)

    def locate(self, sample: BinnedSample) -> np.ndarray:
        """Return each row's leaf in a small tree. Node membership is a bitmap, so depth adds almost no cost."""
        bit_planes = np.zeros(
            ((len(self.lefts) - 1).bit_length(), -(-len(sample) // 8)), np.uint8
        )
        stack = [(0, np.full(bit_planes.shape[1], 255, np.uint8))]
        while stack:
            node, bitmap = stack.pop()
            if (left := int(self.lefts[node])) == LEAF:
                bit_planes[
                    [bit for bit in range(len(bit_planes)) if node >> bit & 1]
                ] |= bitmap
            else:
                right_bitmap = bitmap & sample.above(self.bins, self.cuts[node])
                stack += [(left, bitmap ^ right_bitmap), (left + 1, right_bitmap)]
        nodes = np.zeros(len(sample), np.min_scalar_type(len(self.lefts)))
        for bit_plane in bit_planes[::-1]:
            nodes += nodes + np.unpackbits(bit_plane, count=len(sample))
        return nodes.astype(np.int64)

    def cells(
        self, sample: BinnedSample, nodes: np.ndarray, node_mask: np.ndarray
    ) -> Histogram:
        """Build the histogram of the selected nodes' candidate features at this level, skipping zero-weight rows."""
        selected_nodes = np.append(0, np.flatnonzero(node_mask))
        slots = (node_mask.cumsum() * node_mask).take(nodes) * (sample.decks > 0)
        sample = sample.where(slots > 0)
        slots = slots.take(np.flatnonzero(slots > 0))
        packer = _CountPacker(self.tallies.shape[1], sample.decks.sum())
        packed = packer.decks(sample) + packer.units[:, -1:]
        slots, bins, packed = _FeatureSubsets(
            self, self.paths[selected_nodes], sample, slots
        ).tally(packed)
        return Histogram(
            selected_nodes[slots], bins, np.column_stack(packer.unpack(packed))
        )

    def best_splits(self, histogram: Histogram) -> Histogram:
        """Return each node's highest-gain split, given a fully aggregated histogram grouped by node and feature.

        A node whose candidate features are all constant is not split, and is retried with new ones at the next level.
        """
        nodes, bins, stats = self._with_zero_bins(histogram)
        is_first = self._is_first_of_feature(nodes, bins)
        cumulative = stats.cumsum(axis=0)
        group_starts = np.flatnonzero(is_first)
        candidates = np.flatnonzero(~is_first[1:])
        if not len(candidates):
            return Histogram(nodes[candidates], bins[candidates], stats[candidates])
        group_offsets = cumulative.take(group_starts, axis=0) - stats.take(
            group_starts, axis=0
        )
        left = cumulative.take(candidates, axis=0) - group_offsets.take(
            candidates - np.arange(len(candidates)), axis=0
        )
        purity = _gini_purity(left.T[:-1]) + _gini_purity(
            (self.tallies.take(nodes[candidates], axis=0) - left).T[:-1]
        )
        is_new_node = np.diff(nodes[candidates], prepend=-1) > 0
        best = np.flatnonzero(
            purity
            == np.maximum.reduceat(purity, is_new_node.nonzero()[0])[
                is_new_node.cumsum() - 1
            ]
        )
        best = best[np.diff(nodes[candidates[best]], prepend=-1) > 0]
        midpoints = (bins[candidates[best]] + bins[candidates[best] + 1] - 1) // 2
        return Histogram(nodes[candidates[best]], midpoints, left[best])

    def split(self, splits: Histogram) -> None:
        """Apply the splits and advance to the next level."""
        nodes = splits.nodes
        num_children = 2 * len(splits.nodes)
        self.level += 1
        child_stats = np.hstack([splits.tallies, self.tallies[nodes] - splits.tallies])
        child_stats = child_stats.reshape(num_children, self.tallies.shape[1])
        self._attach(
            nodes,
            splits.bins,
            child_stats,
            _hash_child_paths(self.paths[nodes]),
            np.full(num_children, self.level),
        )

    def gains(self) -> np.ndarray:
        """Return each node's decrease in Gini impurity, weighted by its deck count."""
        purity = _gini_purity(self.tallies.T[:-1])
        return np.where(
            self.lefts == LEAF, 0, purity[self.lefts] + purity[self.lefts + 1] - purity
        ).clip(min=0)

    def _attach(
        self,
        parents: np.ndarray,
        thresholds: np.ndarray,
        stats: np.ndarray,
        paths: np.ndarray,
        levels: np.ndarray,
    ) -> None:
        """Append two children for each parent. A parent may itself be one of the new nodes."""
        left_children = len(self.lefts) + np.arange(0, len(paths), 2)
        num_children = len(paths)
        self.tallies, self._is_mixed = np.vstack([self.tallies, stats]), np.append(
            self._is_mixed, _is_mixed(stats)
        )
        self.paths, self.levels = np.append(self.paths, paths), np.append(
            self.levels, levels
        )
        self.cuts, self.lefts = np.append(
            self.cuts, np.full(num_children, 0)
        ), np.append(self.lefts, np.full(num_children, LEAF))
        self.cuts[parents], self.lefts[parents] = thresholds, left_children

    def _with_zero_bins(self, histogram: Histogram) -> Histogram:
        """Add the implicit zeros: rows with no sparse entry for a feature belong to its zero bin."""
        group_starts = np.flatnonzero(
            self._is_first_of_feature(histogram.nodes, histogram.bins)
        )
        zero_stats = self.tallies[histogram.nodes[group_starts]] - np.add.reduceat(
            histogram.tallies, group_starts
        )
        group_starts = group_starts[zero_stats[:, -1] > 0]
        zero_stats = zero_stats[zero_stats[:, -1] > 0]
        zeros = Histogram(
            histogram.nodes[group_starts],
            self.bins.zeros[self.bins.features[histogram.bins[group_starts]]],
            zero_stats,
        )
        nodes, bins, stats = map(np.concatenate, zip(histogram, zeros))
        order = np.argsort(nodes * len(self.bins) + bins, kind="stable")
        return Histogram(nodes[order], bins[order], stats.take(order, axis=0))

    def _is_first_of_feature(self, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
        return (
            np.diff(nodes * len(self.bins) + self.bins.features[bins], prepend=-1) != 0
        )


class _CountPacker:
    """Bit-packs integer counts up to `max_count` into as few 64-bit words as possible, to add several at once."""

    def __init__(self, counts: int, max_count: float) -> None:
        self._bits = max(int(max_count).bit_length(), 1)
        self._words, positions = np.divmod(np.arange(counts), 63 // self._bits)
        self._shifts = positions * self._bits
        self.units = (
            np.arange(self._words[-1] + 1)[:, None] == self._words
        ) << self._shifts

    def decks(self, sample: BinnedSample) -> np.ndarray:
        """Pack each row's weight into the counter for its class. The result has shape (words, rows)."""
        return self.units.take(sample.targets, 1) * sample.decks.astype(np.int64)

    def unpack(self, packed: np.ndarray) -> list[np.ndarray]:
        counts = (
            packed[word] >> shift & 2**self._bits - 1
            for word, shift in zip(self._words, self._shifts)
        )
        return [count.astype(np.float64) for count in counts]


class _FeatureSubsets:
    """The sqrt(num_features) candidate features of each node at the tree's current level.

    Each level shuffles the features into a ring, and each node takes a contiguous window from a random offset. Row i
    belongs to the node with path `paths[slots[i]]`. Slot 0 has no candidate features and is reserved for excluded rows.
    """

    def __init__(
        self,
        tree: TreeBuilder,
        paths: np.ndarray,
        sample: BinnedSample,
        slots: np.ndarray,
    ) -> None:
        bins = tree.bins
        num_features = len(tree.bins.zeros)
        self.bins = bins
        self.draw = sample
        self.numbers = slots
        positions = np.random.default_rng([*tree.seed, tree.level]).permutation(
            num_features
        )
        starts = (_mix_hash(paths + tree.level) % num_features).astype(np.int64)
        ends = starts + math.isqrt(num_features)
        ends[0] = starts[0]

        # Lay out the ring's bins twice to handle wraparound. A single table concatenates the windows of all nodes.
        ring = np.tile(positions.argsort(), 2)
        bin_counts = np.diff(bins.borders)[ring]
        bin_offsets = np.append(0, bin_counts.cumsum())
        self._ring_bins = np.arange(bin_offsets[-1]) + (
            bins.borders[ring] - bin_offsets[:-1]
        ).repeat(bin_counts)
        window_starts = bin_offsets[starts]
        window_lengths = bin_offsets[ends] - bin_offsets[starts]
        self._offsets = np.append(0, window_lengths.cumsum())
        self._shifts = self._offsets[:-1] - window_starts

        self._columns = _columns(bins, sample.common)
        dense_positions = np.flatnonzero(self._columns[ring] >= 0)
        self._grid_columns = self._columns[ring[dense_positions]]
        self._grid_borders = bin_offsets[dense_positions]
        dense_offsets = np.append(0, np.cumsum(self._columns[ring] >= 0))
        self._first_gridded = dense_offsets[starts]
        self._gridded = dense_offsets[ends] - dense_offsets[starts]

        entry_slots = slots.take(sample.owners)
        entry_offsets = (
            np.arange(len(bins))
            + (bin_offsets[positions] - bins.borders[:-1])[bins.features]
        ).take(sample.bins)
        entry_offsets -= window_starts.take(entry_slots)
        entry_offsets += len(bins) * (entry_offsets < 0)
        selected = np.flatnonzero(entry_offsets < window_lengths.take(entry_slots))
        self._entry_rows = sample.owners[selected]
        self._entry_numbers = entry_slots[selected]
        self._entry_bins = sample.bins[selected]
        self._entry_keys = self._offsets[self._entry_numbers] + entry_offsets[selected]

    def tally(
        self, packed: np.ndarray, totals: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node slot, bin and packed counts of each non-empty histogram cell, grouped by node and feature.

        Rows with no sparse entry for a feature are omitted, unless the node `totals` are given to derive its zero bin.
        """
        table = np.zeros((len(packed), self._offsets[-1]), np.int64)
        zero_keys = (
            self._entry_keys
            + self.bins.zeros[self.bins.features[self._entry_bins]]
            - self._entry_bins
        )
        for word, increments in enumerate(packed.take(self._entry_rows, 1)):
            if totals is not None:
                table[word, zero_keys] = totals[word, self._entry_numbers]
                np.subtract.at(table[word], zero_keys, increments)
            np.add.at(table[word], self._entry_keys, increments)

        rows = np.flatnonzero((self._gridded > 0).take(self.numbers))
        for offset in range(self._gridded.max()):
            row_slots = self.numbers.take(rows)
            dense_indices = self._first_gridded + offset
            columns = self._grid_columns.take(dense_indices, mode="clip").take(
                row_slots
            )
            columns += rows * len(self.draw.common)
            keys = (
                self._shifts + self._grid_borders.take(dense_indices, mode="clip")
            ).take(row_slots)
            keys += self.draw.grid.take(columns)
            for sums, increments in zip(table, packed):
                np.add.at(sums, keys, increments.take(rows))
            rows = rows.take(
                np.flatnonzero((self._gridded > offset + 1).take(row_slots))
            )

        nonempty = np.flatnonzero((table != 0).any(axis=0))
        slots = np.arange(len(self._shifts)).repeat(
            np.diff(np.searchsorted(nonempty, self._offsets))
        )
        return (
            slots,
            self._ring_bins.take(nonempty - self._shifts.take(slots)),
            table.take(nonempty, 1),
        )

    def sides(self, split_slots: np.ndarray, split_bins: np.ndarray) -> np.ndarray:
        """Return each row's child slot: 2 * slot, plus 1 if its node is split and the row is above the threshold."""
        bins, num_nodes = self.bins, len(self._shifts)
        features = np.full(num_nodes, -1)
        thresholds = np.zeros(num_nodes, np.int64)
        features[split_slots], thresholds[split_slots] = (
            bins.features[split_bins],
            split_bins,
        )
        columns = self._columns[features]
        is_dense = (features >= 0) & (columns >= 0)
        is_sparse = (features >= 0) & (columns < 0)
        child_slots = (
            2 * np.arange(num_nodes) + (is_sparse & (bins.zeros[features] > thresholds))
        ).take(self.numbers)
        if is_dense.any():
            flat_indices = np.maximum(columns, 0).take(self.numbers)
            flat_indices += np.arange(0, self.draw.grid.size, len(self.draw.common))
            dense_thresholds = np.where(
                is_dense, thresholds - bins.borders[features], MAX_BINS
            ).astype(np.uint8)
            child_slots += self.draw.grid.take(flat_indices) > dense_thresholds.take(
                self.numbers
            )
        entries = np.flatnonzero(
            features[self._entry_numbers] == bins.features[self._entry_bins]
        )
        entry_slots = self._entry_numbers[entries]
        child_slots[self._entry_rows[entries]] = 2 * entry_slots + (
            self._entry_bins[entries] > thresholds[entry_slots]
        )
        return child_slots


def _find_best_splits(
    bins: FeatureBins,
    packer: _CountPacker,
    totals: np.ndarray,
    slots: np.ndarray,
    cell_bins: np.ndarray,
    packed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `TreeBuilder.best_splits`, for packed `_FeatureSubsets.tally` output. Return (slots, bins, left counts)."""
    group_keys = slots * len(bins) + bins.features.take(cell_bins)
    is_same_group = group_keys[1:] == group_keys[:-1]
    candidates = np.flatnonzero(is_same_group)
    group_ends = np.flatnonzero(~is_same_group)
    if not len(candidates):
        return candidates, candidates, packed[:, :0]
    # Each feature's cells sum to the node total, so subtracting it at the last cell resets the cumulative sum.
    packed[:, group_ends] -= totals.take(slots[group_ends], 1)
    left = packed.cumsum(axis=1).take(candidates, 1)
    slots = slots.take(candidates)
    purity = _gini_purity(packer.unpack(left)) + _gini_purity(
        packer.unpack(totals.take(slots, 1) - left)
    )
    max_purity = np.zeros(totals.shape[1])
    min_bins = np.full(totals.shape[1], len(bins))
    np.maximum.at(max_purity, slots, purity)
    best = np.flatnonzero(purity == max_purity.take(slots))
    np.minimum.at(min_bins, slots[best], cell_bins[candidates[best]])
    best = best[cell_bins[candidates[best]] == min_bins[slots[best]]]
    return (
        slots[best],
        (cell_bins[candidates[best]] + cell_bins[candidates[best] + 1] - 1) // 2,
        left.take(best, 1),
    )


def _has_distinct_vectors(
    row_hashes: np.ndarray, nodes: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return a mask of the nodes that contain more than one distinct feature vector."""
    reference_hashes = np.empty(num_nodes, np.uint64)
    has_distinct = np.zeros(num_nodes, bool)
    reference_hashes[nodes] = row_hashes
    has_distinct[nodes[row_hashes != reference_hashes.take(nodes)]] = True
    return has_distinct


def _hash_child_paths(paths: np.ndarray) -> np.ndarray:
    return _mix_hash(2 * paths[:, None] + np.arange(2, dtype=np.uint64)).ravel() >> 1


def _columns(bins: FeatureBins, dense_features: np.ndarray) -> np.ndarray:
    """Return each feature's column index in the dense matrix, or -1 for sparse features."""
    columns = np.full(len(bins.zeros), -1)
    columns[dense_features] = np.arange(len(dense_features))
    return columns


def _is_mixed(stats: np.ndarray) -> np.ndarray:
    return np.count_nonzero(stats[:, :-1], axis=1) > 1


def _gini_purity(class_counts: Sequence[np.ndarray]) -> np.ndarray:
    """Return total weight * (1 - Gini impurity), given the weighted count of each class."""
    return sum(count * count for count in class_counts) / sum(class_counts)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * _HASH_MULTIPLIER
        values ^= values >> 32
    return values
