"""Tests that boosting histograms accumulate gradients, Hessians and counts together without losing precision."""

import numpy as np

from deckloom.ml import boosting
from deckloom.ml.bins import FeatureBins
from deckloom.ml.sparse import SparseRows


def test_large_block_histograms_are_exact_with_one_addition_per_entry(monkeypatch):
    num_rows, rng = 70_000, np.random.default_rng(6)
    bins = FeatureBins(np.zeros(3, int), np.array([0.5, 1.5, 9.0]), np.array([0]))
    rows = SparseRows(
        np.arange(num_rows + 1),
        np.zeros(num_rows, int),
        1 + (np.arange(num_rows) > 40_000),
        1,
    )
    block = vars(rows) | {
        "target": rng.integers(0, 2, num_rows),
        "margins": rng.normal(size=(num_rows, 2)),
    }
    trees = boosting.BoostedTrees(
        np.zeros((1, 2, 31), int), np.full((1, 2, 31), np.inf), np.zeros((1, 2, 32))
    )
    input_sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda indices, *args: input_sizes.append(len(indices))
        or bincount(indices, *args),
    )
    ((histograms, totals),) = boosting._compute_histograms(
        bins, trees._steps(0, 0), trees, [0], block
    )

    probs = np.exp(boosting.log_softmax(block["margins"])).T
    row_stats = np.stack(
        [
            probs - np.eye(2)[:, block["target"]],
            probs * (1 - probs),
            np.ones_like(probs),
        ]
    )
    row_stats = np.round(row_stats * 2**20) / 2**20
    np.testing.assert_array_equal(
        histograms[:, :, 0], row_stats @ np.eye(3)[rows.values]
    )
    np.testing.assert_array_equal(totals[:, :, 0], row_stats.sum(axis=2))
    assert sum(input_sizes) <= 4 * num_rows
