import numpy as np
import pytest

from deckloom.ml.bins import FeatureBins
from deckloom.ml.gini import BinnedSample, TreeBuilder
from tests.test_trees import TARGETS, VECTORS


@pytest.mark.parametrize("common", [[], [1], [0, 1, 2], [2, 4, 8], range(9)])
def test_moving_common_features_to_dense_grid_does_not_change_tree(common):
    bins = FeatureBins(
        np.arange(9).repeat(6), np.tile(np.arange(-2, 4) + 0.5, 9), np.arange(9) * 6 + 2
    )
    row_indices, features = np.nonzero(VECTORS)
    sparse_sample = BinnedSample(
        row_indices,
        bins.zeros[features] + VECTORS[row_indices, features].astype(int),
        TARGETS,
        1 + np.arange(900) % 3,
    )
    grid_sample = sparse_sample.with_grid(bins, np.array(common, np.int64))
    assert len(grid_sample.bins) == np.count_nonzero(~np.isin(features, common))

    expected, actual = (
        TreeBuilder(bins, (1,), sparse_sample.total(3)) for _ in range(2)
    )
    expected.finish(sparse_sample)
    actual.finish(grid_sample)
    for name in ("lefts", "cuts", "tallies"):
        np.testing.assert_array_equal(getattr(actual, name), getattr(expected, name))
    np.testing.assert_array_equal(
        actual.locate(grid_sample), expected.locate(sparse_sample)
    )


@pytest.mark.parametrize("copies", [1, 2**22])
def test_finish_assembles_tree_once_and_matches_level_wise_splitting(
    copies, monkeypatch
):
    bins = FeatureBins(
        np.arange(9).repeat(6), np.tile(np.arange(-2, 4) + 0.5, 9), np.arange(9) * 6 + 2
    )
    vectors, unique_indices = np.unique(VECTORS, axis=0, return_index=True)
    row_indices, features = np.nonzero(vectors)
    weights = np.where(unique_indices == 0, copies, 1 + unique_indices % 3)
    sample = BinnedSample(
        row_indices,
        bins.zeros[features] + vectors[row_indices, features].astype(int),
        TARGETS[unique_indices],
        weights,
    )
    sample = sample.with_grid(bins, np.array([0, 1]))
    expected, actual = (TreeBuilder(bins, (1,), sample.total(3)) for _ in range(2))

    stacked_row_counts = []
    original_vstack = np.vstack
    monkeypatch.setattr(
        np,
        "vstack",
        lambda arrays: stacked_row_counts.append(sum(map(len, arrays)))
        or original_vstack(arrays),
    )
    actual.finish(sample)
    assert sum(stacked_row_counts) == len(actual.lefts)

    while expected.is_open().any():
        expected.split(
            expected.best_splits(
                expected.cells(sample, expected.locate(sample), expected.is_open())
            )
        )
    for name in ("paths", "cuts", "tallies", "levels"):
        np.testing.assert_array_equal(
            *(getattr(tree, name)[tree.paths.argsort()] for tree in (actual, expected))
        )
