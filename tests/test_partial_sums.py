"""Tests that model training reduces and consumes large partial aggregates on the executors."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from deckloom.ml import network
from deckloom.ml.arrays import as_blocks, repartition_into_shards
from deckloom.ml.boosting import BoostedTrees
from deckloom.ml.linear import Logistic
from deckloom.ml.sparse import Examples
from deckloom.ml.svm import KernelSvm


@pytest.fixture
def collected(monkeypatch):
    """Record the serialized size in bytes of each RDD result collected to the driver."""
    sizes, original_collect = [], RDD.collect

    def collect_spy(rdd):
        sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return sizes


def random_examples(spark, num_rows, num_features):
    vectors = np.random.default_rng(3).normal(size=(num_rows, num_features))
    df = spark.createDataFrame(
        pa.table({"features": list(vectors), "target": vectors[:, :3].argmax(axis=1)})
    )
    return Examples(
        df.withColumn("features", array_to_vector("features")).coalesce(1),
        num_rows,
        num_features,
        3,
    )


def accuracy(model, examples):
    predictions = (
        model.with_scores(examples.rows, "features", "scores")
        .select("scores", "target")
        .collect()
    )
    return np.mean([np.argmax(scores) == target for scores, target in predictions])


def test_tree_aggregation_preserves_shard_order(spark, monkeypatch):
    monkeypatch.setattr("deckloom.ml.arrays.PARTIALS_PER_TASK", 2)
    with as_blocks(spark.range(4, numPartitions=5)) as blocks:
        assert blocks.conclude(lambda block: block["id"].tolist(), tuple) == (
            0,
            1,
            2,
            3,
        )
    with as_blocks(spark.range(0)) as blocks:
        assert blocks.conclude(lambda block: block["id"].tolist(), tuple) is None


def test_wide_logistic_regression_collects_updates_not_hessians(spark, collected):
    examples = random_examples(spark, 2_000, 200)
    model = Logistic.fit(examples, penalty=20)
    assert max(collected) < 20_000 and accuracy(model, examples) > 0.9


def test_boosting_collects_trees_not_histograms(spark, collected, monkeypatch):
    monkeypatch.setattr("deckloom.ml.boosting._LEAST_SHARD_DECKS", 400)
    examples = random_examples(spark, 900, 4)
    model = BoostedTrees.fit(examples, steps=2)
    assert max(collected) < 20_000 and accuracy(model, examples) > 0.8


def test_packing_shards_into_fewer_tasks_preserves_network_weights(spark):
    columns = (
        "array(sin(deck_id), cos(deck_id)) AS features",
        "deck_id % 3 AS target",
        "deck_id % 9 > 0 AS is_train",
    )
    decks = spark.range(500).toDF("deck_id")
    configs = [network.TrainingConfig((4,), max_epochs=2, batch_size=4)]
    packed_df = network.assign_shards(decks, 500, 20)
    baseline_df = repartition_into_shards(decks, 500, size=20)
    assert (packed_df.rdd.getNumPartitions(), baseline_df.rdd.getNumPartitions()) == (
        13,
        25,
    )
    assert (
        packed_df.collect()
        == baseline_df.withColumn("shard", F.spark_partition_id()).collect()
    )
    (actual,), (expected,) = (
        network.train(df.selectExpr("*", *columns), 2, 3, configs)
        for df in (packed_df, baseline_df)
    )
    np.testing.assert_allclose(
        actual.best.parameters, expected.best.parameters, atol=1e-6
    )


def test_kernel_svm_collects_updates_not_hessians(spark, collected, monkeypatch):
    monkeypatch.setattr("deckloom.ml.svm._LEAST_SHARD_DECKS", 400)
    examples = random_examples(spark, 900, 4)
    model = KernelSvm.fit(examples, frequencies=64)
    assert max(collected) < 20_000 and accuracy(model, examples) > 0.9
