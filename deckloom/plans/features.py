"""ML preprocessing jobs: feature encoding and train/holdout splits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED
from deckloom.ml.encoding import Encoding
from deckloom.operators import splits
from deckloom.operators.reuse import materialize
from deckloom.plans import datasets
from deckloom.sources.store import Store


def features_encode(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode decks as vectors of one-hot and standardized numeric features, and write the feature names."""
    return _encode(spark, input_dir, output_dir, "feature_names", polynomial=False)


def features_polynomial(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode decks with a degree-2 polynomial expansion of numeric features, for linear models with interactions."""
    return _encode(
        spark, input_dir, output_dir, "polynomial_feature_names", polynomial=True
    )


def features_encode_new_decks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the encoding on labelled decks, then reload it and apply it to unlabelled decks."""
    features = materialize(datasets.deck_feature_frame(spark, input_dir))
    fitted = Encoding.fit(features.where("label IS NOT NULL"))
    reloaded = Encoding.load(
        spark,
        Store(spark, output_dir).publish(
            "models/encoding", partial(fitted.save, spark)
        ),
    )
    new_decks = features.where(F.col("label").isNull() & F.lit(reloaded.decks > 0))
    return new_decks.select(
        "deck_id", reloaded.vector(), reloaded.unseen_values().alias("unseen_values")
    )


def split_stratified(
    spark: SparkSession, input_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split labelled decks 80/20 with exact stratification and assign the training decks to five balanced folds."""
    return splits.train_test_split(
        datasets.read_labelled_deck_ids(spark, input_dir), "label", seed
    )


def split_train_val_test(
    spark: SparkSession, input_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split labelled decks 80/10/10 into training, validation and test sets with exact stratification."""
    return splits.train_val_test_split(
        datasets.read_labelled_deck_ids(spark, input_dir), "label", seed
    )


def split_plain(
    spark: SparkSession, input_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split all decks 80/20 with exact sizes and assign the training decks to five folds, for regression."""
    return splits.train_test_split(
        datasets.read_stored_deck_ids(spark, input_dir), seed=seed
    )


def _encode(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    names_table: str,
    polynomial: bool,
) -> DataFrame:
    features = materialize(datasets.read_deck_features(spark, input_dir))
    encoding = Encoding.fit(features, polynomial=polynomial)
    Store(spark, output_dir).replace(names_table, encoding.names_table(spark))
    return features.select("deck_id", encoding.vector())
