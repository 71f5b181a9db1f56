"""Check random forests and boosted trees against reference traversals and exhaustive searches on small random data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.classic.dataframe import DataFrame

from deckloom.ml.bins import FeatureBins
from deckloom.ml.boosting import BoostedTrees
from deckloom.ml.forest import SUBTREE_LINK, Forest
from deckloom.ml.gini import LEAF, BinnedSample, TreeBuilder
from deckloom.ml.sparse import Examples
from tests import dense

RANDOM = np.random.default_rng(5)
VECTORS = np.column_stack(
    [RANDOM.integers(-2, 4, (900, 3)), RANDOM.random((900, 5)) < 0.2, np.zeros(900)]
)
VECTORS[::3] = VECTORS[0]
TARGETS = np.digitize(
    VECTORS[:, 0] * VECTORS[:, 1] + 3 * VECTORS[:, 3] + RANDOM.normal(size=900), [0, 2]
)


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.createDataFrame(
        pa.table({"id": range(900), "features": list(VECTORS), "target": TARGETS})
    )
    return Examples(df.withColumn("features", array_to_vector("features")), 900, 9, 3)


def predict_scores(model, examples):
    scored_df = model.with_scores(examples.rows, "features", "scores").select(
        "id", "scores"
    )
    return np.array([scores for _, scores in sorted(scored_df.collect())])


def impurity(targets):
    return len(targets) - np.square(np.bincount(targets)).sum() / len(targets)


def test_splits_are_optimal_for_their_feature_and_tree_is_fully_grown():
    values = np.arange(-2, 4)
    bins = FeatureBins(
        np.arange(9).repeat(6), np.tile(values + 0.5, 9), np.arange(9) * 6 + 2
    )
    row_indices, features = np.nonzero(VECTORS)
    sample = BinnedSample(
        row_indices,
        bins.zeros[features] + VECTORS[row_indices, features].astype(int),
        TARGETS,
        np.ones(900),
    )
    tree = TreeBuilder(bins, (1,), sample.total(3))
    tree.finish(sample)
    rows_by_node = {0: np.arange(900)}
    for node, (left, split_bin, gain) in enumerate(
        zip(tree.lefts, tree.cuts, tree.gains())
    ):
        rows = rows_by_node[node]
        column, targets = VECTORS[rows, bins.features[split_bin]], TARGETS[rows]
        assert list(tree.tallies[node]) == [
            *np.bincount(targets, minlength=3),
            len(rows),
        ]
        if left == LEAF:
            assert impurity(targets) == 0 or not np.ptp(VECTORS[rows], axis=0).any()
            continue
        min_impurity = min(
            impurity(targets[column <= x]) + impurity(targets[column > x])
            for x in np.unique(column)[:-1]
        )
        assert gain == pytest.approx(impurity(targets) - min_impurity, abs=1e-9)
        rows_by_node[left], rows_by_node[left + 1] = (
            rows[column <= bins.tops[split_bin]],
            rows[column > bins.tops[split_bin]],
        )


def test_distributed_trees_match_single_task_trees_and_reference_traversal(
    examples, monkeypatch
):
    single_task_forest = Forest.fit(examples, trees=3)
    distributed_forest = Forest.fit(examples, trees=3, subtree_rows=200)
    subtrees = {
        (subtree.tree, subtree.root): subtree
        for subtree in distributed_forest.pieces.collect()
    }
    assert single_task_forest.pieces.count() == 3 and len(subtrees) >= 9

    def predict_proba(vector, tree, root=0):
        subtree, node = subtrees[tree, root], 0
        while subtree.lefts[node] >= 0:
            node = subtree.lefts[node] + (
                vector[subtree.features[node]] > subtree.thresholds[node]
            )
        if subtree.lefts[node] == SUBTREE_LINK:
            return predict_proba(vector, tree, node)
        class_counts = np.reshape(subtree.leaf_decks, (-1, 3))[
            subtree.lefts[:node].count(LEAF)
        ]
        return class_counts / class_counts.sum()

    expected = np.mean(
        [[predict_proba(vector, tree) for tree in range(3)] for vector in VECTORS],
        axis=1,
    )
    monkeypatch.setattr("deckloom.ml.forest._SHARD_DECKS", 400)
    np.testing.assert_allclose(
        predict_scores(distributed_forest, examples), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        predict_scores(single_task_forest, examples), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        distributed_forest.importances(9), single_task_forest.importances(9)
    )


def test_forest_is_not_collected_to_driver_or_serialized_in_closures(
    examples, monkeypatch
):
    payload_sizes = []

    def track_result_size(cls, method_name, size_fn):
        def wrapper(*args):
            payload_sizes.append(size_fn(result := original(*args)))
            return result

        original = getattr(cls, method_name)
        monkeypatch.setattr(cls, method_name, wrapper)

    track_result_size(CloudPickleSerializer, "dumps", len)
    track_result_size(DataFrame, "toArrow", lambda table: table.nbytes)
    track_result_size(DataFrame, "collect", lambda rows: len(repr(rows)))
    forest = Forest.fit(examples, trees=60)
    assert (predict_scores(forest, examples).argmax(axis=1) == TARGETS)[
        1::3
    ].mean() > 0.9
    assert (
        max(payload_sizes)
        < 100_000
        < 16 * forest.pieces.selectExpr("sum(size(lefts))").first()[0]
    )


def test_boosting_takes_newton_steps_on_best_splits_in_about_one_job_per_step(
    spark, examples
):
    spark.sparkContext.setJobGroup("boosting", "counted")
    model = BoostedTrees.fit(examples, steps=12)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting"))
        <= 12 + 4 + 8
    )

    margins = np.zeros((900, 3))
    one_hot_targets = np.eye(3)[TARGETS]
    for step, trees in enumerate(zip(model.features, model.thresholds, model.leaves)):
        probs = dense.softmax(margins)
        for target, (features, thresholds, leaves) in enumerate(zip(*trees)):
            grad_hess = np.column_stack(
                [(probs - one_hot_targets)[:, target], (probs * (1 - probs))[:, target]]
            )
            nodes = np.zeros(900, int)
            for level in range(5):
                goes_right = (
                    VECTORS[np.arange(900), features[nodes]] > thresholds[nodes]
                )
                for node in np.unique(nodes) if step == 0 or level == 4 else ():
                    assert_best_split(
                        VECTORS[nodes == node],
                        grad_hess[nodes == node],
                        goes_right[nodes == node],
                    )
                nodes = 2 * nodes + 1 + goes_right
            gradient, hessian = (
                np.bincount(nodes - 31, derivative, 32) for derivative in grad_hess.T
            )
            np.testing.assert_allclose(
                leaves, -0.1 * gradient / (hessian + 1), atol=1e-5
            )
            assert np.unique(nodes, return_counts=True)[1].min() >= 20
            margins[:, target] += leaves[nodes - 31]
    np.testing.assert_allclose(
        predict_scores(model, examples), dense.softmax(margins), atol=1e-9
    )


def assert_best_split(vectors, grad_hess, goes_right):
    def score_split(mask):
        return sum(
            grad_hess[rows, 0].sum() ** 2 / (grad_hess[rows, 1].sum() + 1)
            for rows in (mask, ~mask)
        )

    candidate_splits = [
        column > value for column in vectors.T for value in np.unique(column)
    ]
    valid_splits = [
        mask
        for mask in candidate_splits
        if not mask.any() or 20 <= mask.sum() <= len(mask) - 20
    ]
    assert score_split(goes_right) == pytest.approx(
        max(map(score_split, valid_splits)), abs=1e-3
    )


def test_high_cardinality_feature_gets_balanced_bins_regardless_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "array(sqrt(id) - 50, double(id % 3)) AS features"
    )
    df = df.select(array_to_vector("features").alias("features"))
    bins, repartitioned_bins = (
        FeatureBins.fit(Examples(df.repartition(num_partitions), 20_000, 2, 2), seed=1)
        for num_partitions in (1, 5)
    )
    assert (bins.tops == repartitioned_bins.tops).all() and list(
        bins.tops[bins.features == 1][:-1]
    ) == [0.5, 1.5]
    bin_sizes = np.bincount(
        np.searchsorted(bins.tops[bins.features == 0], np.sqrt(np.arange(20_000)) - 50)
    )
    assert len(bin_sizes) == 255 and bin_sizes.max() < 6 * bin_sizes.mean()
