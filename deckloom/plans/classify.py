"""Jobs that classify decks as Aggro, Midrange or Control.

The single-model jobs return one prediction per labelled deck. The feature encoding and the model are fitted on the
training split only, so the rows with split 'test' show how well the model generalizes. Jobs that use a random forest
take `max_training_decks`, which caps its training set but not the number of decks scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.ml import metrics, svm
from deckloom.ml.arrays import create_small_dataframe
from deckloom.ml.boosting import BOOSTING_STEPS
from deckloom.ml.classifier import MODEL_TYPES, Classifier, build_pipeline
from deckloom.ml.forest import NUM_TREES
from deckloom.ml.selection import SavedFolds
from deckloom.ml.stages import PROBABILITY_COLUMNS, MacroF1Evaluator
from deckloom.operators import labels, splits
from deckloom.operators.reuse import materialize
from deckloom.plans import datasets
from deckloom.session import run_in_parallel
from deckloom.sources.inputs import read_input
from deckloom.sources.store import Store

TOP_FEATURES = 20
SELECTED_MODEL_PATH = "models/archetype_classifier"


def archetype_logistic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify decks with multinomial logistic regression, the linear baseline."""
    return _fit_and_predict(spark, input_dir, "LogReg")


def archetype_logistic_poly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify decks with logistic regression, adding a degree-2 polynomial expansion of the numeric features."""
    return _fit_and_predict(spark, input_dir, "LogReg+Poly")


def archetype_random_forest(
    spark: SparkSession,
    input_dir: str,
    *,
    trees: int = NUM_TREES,
    max_training_decks: int | None = None,
) -> DataFrame:
    """Classify decks with a random forest."""
    return _fit_and_predict(
        spark,
        input_dir,
        "RandomForest",
        trees=trees,
        max_training_decks=max_training_decks,
    )


def archetype_boosted_trees(
    spark: SparkSession, input_dir: str, *, steps: int = BOOSTING_STEPS
) -> DataFrame:
    """Classify decks with gradient-boosted trees."""
    return _fit_and_predict(spark, input_dir, "HistGB", steps=steps).drop(
        *PROBABILITY_COLUMNS
    )


def archetype_rbf_svm(
    spark: SparkSession, input_dir: str, *, frequencies: int = svm.NUM_FREQUENCIES
) -> DataFrame:
    """Classify decks with a support vector machine whose RBF kernel is approximated by random Fourier features."""
    return _fit_and_predict(spark, input_dir, "SVC-RBF", frequencies=frequencies)


def archetype_extended_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify all decks with logistic regression plus card indicators, as an example of adding custom features.

    An extra pipeline stage adds a binary indicator for every card in the training set. The full pipeline is saved as
    `models/archetype_extended` and reloaded for prediction; test metrics are written under `extended_model/`. Each deck
    also gets counts of its in-vocabulary and out-of-vocabulary cards. Predictions are null if the training set is empty.
    """
    store = Store(spark, output_dir)
    features = datasets.deck_feature_frame(spark, input_dir).join(
        datasets.read_played_cards(spark, input_dir), "deck_id"
    )
    decks = split_labelled(materialize(features))
    card_vectorizer = CountVectorizer(
        inputCol="cards", outputCol="indicators", binary=True, vocabSize=2**31 - 1
    )
    custom_features = {
        "feature_steps": [card_vectorizer],
        "feature_columns": ["indicators"],
    }
    trained_model = Classifier.fit(
        "LogReg", decks.where("split = 'train'"), **custom_features
    )
    loaded_model = Classifier.load(
        spark,
        store.publish("models/archetype_extended", partial(trained_model.save, spark)),
    )

    known_count = F.size(F.unwrap_udt("indicators")["values"])
    card_counts = (
        known_count.alias("known_cards"),
        (F.size("cards") - known_count).alias("unseen_cards"),
    )
    predicted = predict_if_trained(
        loaded_model, decks, "deck_id", "label", "split", *card_counts
    )
    store.replace_all(
        {
            f"extended_model/{name}": df
            for name, df in build_holdout_tables(predicted).items()
        }
    )
    return predicted


def archetype_cross_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    models: Sequence[str] = tuple(MODEL_TYPES),
    folds: Sequence[int] = tuple(range(splits.NUM_FOLDS)),
    max_training_decks: int | None = None,
) -> DataFrame:
    """Return each classifier's out-of-fold prediction for every training deck, fitting only folds not yet saved.

    Cross-validation can therefore be resumed, or split across runs with `folds`; `reused` flags results from an earlier
    run. A later model selection in the same directory also reuses these folds. Each model's mean macro-F1 (null until
    all its folds are complete) and a best-model flag are written to `cross_validation/models`.
    """
    store = Store(spark, output_dir)
    saved_folds = _create_saved_folds(
        store, _split_decks(spark, input_dir), models, max_training_decks
    )
    cv_results = saved_folds.run(folds)
    ranking = (
        (model, cv_results.mean(model), model == cv_results.best) for model in models
    )
    ranking = create_small_dataframe(
        spark, ranking, "model string, cv_f1 double, is_best boolean"
    )
    store.replace(
        "cross_validation/models",
        ranking.withColumn("is_best", F.expr("is_best AND cv_f1 IS NOT NULL")),
    )
    return saved_folds.predictions().selectExpr(
        "model",
        "deck_id",
        "label",
        "fold",
        "predicted",
        "if(predicted IS NULL, NULL, score) AS fold_f1",
        "reused",
    )


def archetype_model_selection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    models: Sequence[str] = tuple(MODEL_TYPES),
    max_training_decks: int | None = None,
) -> DataFrame:
    """Compare classifiers by cross-validated macro-F1, refit the best and evaluate it on held-out decks.

    The best model is saved with its feature encoding as `models/archetype_classifier`. Its test predictions, metrics
    and top features are written to tables under `model_selection/`. Each fold is saved on completion, so an interrupted
    run can resume.
    """
    store = Store(spark, output_dir)
    decks = _split_decks(spark, input_dir)
    cv_results = _create_saved_folds(store, decks, models, max_training_decks).run()
    best_model = Classifier.fit(
        cv_results.best, decks.where("split = 'train'"), max_training_decks
    )
    test_predictions = best_model.predict(
        decks.where("split = 'test'"), "deck_id", "label"
    )
    test_predictions, _ = run_in_parallel(
        [
            partial(
                store.replace, "model_selection/test_predictions", test_predictions
            ),
            partial(
                store.publish, SELECTED_MODEL_PATH, partial(best_model.save, spark)
            ),
        ]
    )
    confusion_matrix = metrics.compute_confusion_matrix(test_predictions)
    top_features = create_small_dataframe(
        spark,
        best_model.top_features(TOP_FEATURES),
        "place int, feature string, weight double",
    )
    tables = {
        **build_evaluation_tables(decks, confusion_matrix),
        "top_features": top_features,
    }
    store.replace_all({f"model_selection/{name}": df for name, df in tables.items()})
    return create_small_dataframe(
        spark,
        cv_results.rows(list(metrics.macro_scores(confusion_matrix).values())),
        """model string, train_decks bigint, test_decks bigint, fold_f1 array<double>, cv_f1 double, is_best boolean,
           test_accuracy double, test_precision double, test_recall double, test_f1 double""",
    )


def forest_top_features(
    spark: SparkSession,
    input_dir: str,
    *,
    top: int = TOP_FEATURES,
    trees: int = NUM_TREES,
    max_training_decks: int | None = None,
) -> DataFrame:
    """Return the top deck features by random forest feature importance."""
    train_decks = _split_decks(spark, input_dir).where("split = 'train'")
    forest = Classifier.fit(
        "RandomForest", train_decks, max_training_decks, trees=trees
    )
    return create_small_dataframe(
        spark, forest.top_features(top), "place int, feature string, importance double"
    )


def logistic_top_features(
    spark: SparkSession, input_dir: str, *, top: int = TOP_FEATURES
) -> DataFrame:
    """Return the deck features with the largest weights in a logistic regression fitted on all labelled decks."""
    logistic = Classifier.fit(
        "LogReg", materialize(datasets.read_labelled_features(spark, input_dir))
    )
    ranked = create_small_dataframe(
        spark, logistic.top_features(top), "place int, feature string, score double"
    )
    return ranked.select("feature", "score", "place")


def archetype_tag_unlabeled(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = NUM_TREES,
    max_training_decks: int | None = None,
) -> DataFrame:
    """Train, save and reload a random forest, then use it to tag every deck that no site or curator has labelled.

    The new tags replace those decks' previous model tags in a copy of the tag table; all other tags are preserved.
    """
    store = Store(spark, output_dir)
    features = materialize(datasets.deck_feature_frame(spark, input_dir))
    trained_model = Classifier.fit(
        "RandomForest",
        features.where("label IS NOT NULL"),
        max_training_decks,
        trees=trees,
    )
    loaded_model = Classifier.load(
        spark,
        store.publish("models/archetype_forest", partial(trained_model.save, spark)),
    )
    unlabelled = features.where(
        F.col("label").isNull() & F.lit(loaded_model.is_trained)
    )
    predicted_tags = materialize(
        loaded_model.predict(unlabelled, "deck_id").selectExpr(
            "deck_id",
            "'model' AS source",
            "predicted AS archetype_name",
            f"greatest({', '.join(PROBABILITY_COLUMNS)}) AS confidence",
        )
    )
    tags = read_input(spark, input_dir, "stored_deck_tags")
    store.replace("stored_deck_tags", labels.replace_model_tags(tags, predicted_tags))
    return predicted_tags


def archetype_predict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify all decks with a saved model, without training or reading tags.

    Loads the model from `model_dir` if given, otherwise the best model saved by model selection in the output directory.
    If that does not exist yet, model selection runs first. A model fitted on an empty training set produces no rows.
    """
    store = Store(spark, output_dir)
    if not (model_dir or store.has(SELECTED_MODEL_PATH)):
        archetype_model_selection(spark, input_dir, store.root)
    loaded_model = Classifier.load(
        spark, model_dir or store.folder(SELECTED_MODEL_PATH)
    )
    decks = datasets.read_deck_features(spark, input_dir).where(
        F.lit(loaded_model.is_trained)
    )
    predicted = loaded_model.predict(
        decks.withColumn("model", F.lit(loaded_model.kind)), "deck_id", "model"
    )
    return store.replace("deck_predictions", predicted).select(
        "deck_id", "model", "predicted"
    )


def build_evaluation_tables(
    decks: DataFrame, confusion_matrix: np.ndarray
) -> dict[str, DataFrame]:
    """Build the class counts table and the test set's classification report and confusion table."""
    return {
        "class_counts": labels.count_by_class(decks),
        "test_report": metrics.build_classification_report(
            decks.sparkSession, confusion_matrix
        ),
        "test_confusion": metrics.build_confusion_table(
            decks.sparkSession, confusion_matrix
        ),
    }


def build_holdout_tables(predicted: DataFrame) -> dict[str, DataFrame]:
    """Build the evaluation tables (see `build_evaluation_tables`) from materialized predictions for all decks."""
    confusion_matrix = metrics.compute_confusion_matrix(
        predicted.where("split = 'test'")
    )
    return build_evaluation_tables(
        predicted.where("label IS NOT NULL"), confusion_matrix
    )


def split_labelled(features: DataFrame) -> DataFrame:
    """Add a train/test split to a materialized feature DataFrame. Unlabelled decks are kept with a null split."""
    labelled = splits.train_test_split(features.where("label IS NOT NULL"), "label")
    return labelled.unionByName(
        features.where("label IS NULL"), allowMissingColumns=True
    )


def predict_if_trained(
    classifier: Classifier, decks: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return materialized predictions, which are null if the classifier had no training data."""
    outputs = {
        name: F.when(F.lit(classifier.is_trained), F.col(name))
        for name in ("predicted", *PROBABILITY_COLUMNS)
    }
    return materialize(classifier.predict(decks, *columns).withColumns(outputs))


def _split_decks(spark: SparkSession, input_dir: str) -> DataFrame:
    return splits.train_test_split(
        datasets.read_labelled_features(spark, input_dir), "label"
    )


def _fit_and_predict(
    spark: SparkSession, input_dir: str, kind: str, **options: Any
) -> DataFrame:
    decks = _split_decks(spark, input_dir)
    return Classifier.fit(kind, decks.where("split = 'train'"), **options).predict(
        decks, "deck_id", "label", "split"
    )


def _create_saved_folds(
    store: Store,
    decks: DataFrame,
    model_types: Sequence[str],
    max_training_decks: int | None,
) -> SavedFolds:
    return SavedFolds(
        store,
        decks,
        {name: build_pipeline(name) for name in model_types},
        MacroF1Evaluator(),
        max_training_decks,
    )
