import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from deckloom.operators import splits
from deckloom.operators.partitions import with_row_index
from deckloom.plans import features
from tests import dense
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("polynomial", [False, True])
def test_vectors_match_the_dense_encoding(spark, input_dir, store, polynomial):
    job = features.features_polynomial if polynomial else features.features_encode
    decks = dense.feature_frame(input_dir)
    result = dense.collect_by_deck(job(spark, input_dir, store.root))
    assert result.index.equals(decks.index)
    expected = dense.encode(decks, polynomial=polynomial)
    np.testing.assert_allclose(np.stack(result.features), expected, rtol=0, atol=1e-9)

    names_df = store.read("polynomial_feature_names" if polynomial else "feature_names")
    names = [feature for _, feature in sorted(names_df.collect())]
    assert len(set(names)) == expected.shape[1] and "main_tribe=None" in names
    assert names[-2:] == (
        ["color_g color_c", "color_c^2"] if polynomial else ["color_g", "color_c"]
    )


def test_saved_encoding_is_applied_unchanged_to_new_decks(spark, input_dir):
    decks = dense.feature_frame(input_dir)
    result = dense.collect_by_deck(features.features_encode_new_decks(spark, input_dir))
    train_decks = decks[decks.label.notna()]
    new_decks = decks[decks.label.isna()]
    assert result.index.equals(new_decks.index)
    np.testing.assert_allclose(
        np.stack(result.features),
        dense.encode(new_decks, train_decks),
        rtol=0,
        atol=1e-9,
    )
    unseen_counts = sum(
        (~new_decks[name].isin(train_decks[name])).astype(int)
        for name in ("dominant_type", "main_tribe")
    )
    assert unseen_counts.any() and (result.unseen_values == unseen_counts).all()


def assert_proportional(sample, population, size):
    assert len(sample) == size
    for label, count in population.label.value_counts().items():
        assert abs((sample.label == label).sum() - size * count / len(population)) < 1


def assert_even_folds(decks):
    assert np.ptp(np.bincount(decks.fold.astype(int), minlength=5)) <= 1


def test_stratified_split_has_exact_sizes_and_even_folds(spark, input_dir):
    result = dense.collect_by_deck(features.split_stratified(spark, input_dir))
    assert result.label.equals(dense.feature_frame(input_dir).label.dropna())
    test = result[result.split == "test"]
    train = result[result.split == "train"]
    assert_proportional(test, result, math.ceil(len(result) / 5))
    assert test.fold.isna().all() and len(test) + len(train) == len(result)
    for _, decks in [*train.groupby("label"), (None, train)]:
        assert_even_folds(decks)


def test_three_way_split_samples_validation_from_non_test_rows(spark, input_dir):
    result = dense.collect_by_deck(features.split_train_val_test(spark, input_dir))
    train_val = result[result.split != "test"]
    assert_proportional(
        result[result.split == "test"], result, math.ceil(len(result) / 10)
    )
    assert_proportional(
        train_val[train_val.split == "val"], train_val, math.ceil(len(train_val) / 9)
    )


def test_plain_split_is_uncorrelated_with_deck_order(spark, sample_dir):
    result = dense.collect_by_deck(features.split_plain(spark, sample_dir))
    assert result.index.equals(dense.feature_frame(sample_dir).index)
    assert (result.split == "test").sum() == math.ceil(len(result) / 5)
    assert_even_folds(result[result.split == "train"])
    assert abs(np.corrcoef(result.split == "test", np.arange(len(result)))[0, 1]) < 0.05


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_split_depends_on_the_seed_but_not_on_partitioning(spark, many_partitions):
    decks = spark.range(997).selectExpr(
        "id AS deck_id", "IF(id % 9 = 0, 'rare', 'common') AS label"
    )
    baseline_df = splits.train_test_split(decks, "label")
    assert_same_rows(
        splits.train_test_split(
            decks.orderBy(F.desc("deck_id")).repartition(5), "label"
        ),
        baseline_df,
    )
    assert (
        not splits.train_test_split(decks, "label", seed=1)
        .exceptAll(baseline_df)
        .isEmpty()
    )


def test_row_index_has_no_gaps_across_partitions(spark, many_partitions):
    indexed_df = with_row_index(spark.range(5000).repartition(7), "index", F.desc("id"))
    assert indexed_df.rdd.getNumPartitions() > 1
    assert sorted(map(tuple, indexed_df.collect())) == [
        (value, 4999 - value) for value in range(5000)
    ]


@pytest.mark.parametrize(
    ("share", "expected"),
    [(Fraction(1, 5), [32958, 5733, 16031]), (Fraction(1, 10), [16479, 2867, 8015])],
)
def test_apportion_uses_largest_remainder_method(share, expected):
    sizes = [164790, 28666, 80153]
    assert splits.apportion(math.ceil(share * sum(sizes)), sizes) == expected
