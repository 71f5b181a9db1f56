"""Tests for scoring forests whose trees are split into subtrees, as is always the case on large datasets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector

from deckloom.ml import forest
from deckloom.ml.sparse import Examples
from tests.test_trees import TARGETS, VECTORS, predict_scores


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.createDataFrame(
        pa.table({"id": range(900), "features": list(VECTORS), "target": TARGETS})
    )
    return Examples(
        df.withColumn("features", array_to_vector("features")).coalesce(2), 900, 9, 3
    )


@pytest.fixture(scope="module")
def divided(examples):
    return forest.Forest.fit(examples, trees=3, subtree_rows=300)


def test_decks_are_not_shuffled_once_per_tree(divided, examples, monkeypatch):
    shuffled_counts = []
    original_stream_past = forest.stream_past

    def stream_past_spy(buffered_df, streamed_df, *args, **kwargs):
        shuffled_counts.append(streamed_df.count())
        return original_stream_past(buffered_df, streamed_df, *args, **kwargs)

    monkeypatch.setattr(forest, "stream_past", stream_past_spy)
    np.testing.assert_allclose(
        predict_scores(divided, examples).sum(axis=1), np.ones(900)
    )
    assert divided.pieces.where("root > 0").count() >= 6 and sum(shuffled_counts) == 2


def test_saved_forest_scores_match_when_trees_exceed_task_node_limit(
    spark, divided, examples, tmp_path, monkeypatch
):
    expected = predict_scores(divided, examples)
    divided.save(spark, str(tmp_path / "forest"))
    monkeypatch.setattr(forest, "_GROVE_NODES", 100)
    assert divided.pieces.selectExpr("sum(size(lefts))").first()[0] > 3 * 200
    np.testing.assert_array_equal(
        predict_scores(forest.Forest.load(spark, str(tmp_path / "forest")), examples),
        expected,
    )


def test_large_node_passes_reuse_bootstrap_samples(examples, monkeypatch):
    original_tally_level = forest._Nursery._tally_level

    class ZeroSaltTrainer(forest._Nursery):
        def _tally_level(self, top_trees, batches):
            # With a different salt, the trees only match if the cached bootstrap samples are reused.
            salted_batches = (
                batch.set_column(0, "salt", pa.array([0] * len(batch)))
                for batch in batches
            )
            return original_tally_level(self, top_trees, salted_batches)

    expected = sorted(
        forest.Forest.fit(examples, trees=1, subtree_rows=300).pieces.collect()
    )
    monkeypatch.setattr(forest, "_Nursery", ZeroSaltTrainer)
    assert len(expected) > 2
    assert (
        sorted(forest.Forest.fit(examples, trees=1, subtree_rows=300).pieces.collect())
        == expected
    )
