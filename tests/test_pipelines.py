"""Tests for classifiers as Spark ML pipelines: persistence, custom stages and cross-validation."""

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from deckloom.ml.classifier import Classifier, build_pipeline
from deckloom.ml.stages import MacroF1Evaluator
from deckloom.operators import splits
from deckloom.plans import classify, datasets
from tests import dense
from tests.helpers import assert_same_rows, input_rows, rows_of, run_statement

SMALL_MODELS = {
    "LogReg": {},
    "LogReg+Poly": {},
    "RandomForest": {"trees": 5},
    "HistGB": {"steps": 3},
    "SVC-RBF": {"frequencies": 32},
}
PREDICT_IN_A_NEW_SESSION = """
import json, sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark, (_, folder, *kinds) = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate(), sys.argv
decks = spark.read.parquet(f"{folder}/decks")
for kind in kinds:
    scored = PipelineModel.load(f"{folder}/{kind}").transform(decks).drop("features", *decks.drop("deck_id").columns)
    with open(f"{folder}/{kind}.json", "w") as file:
        json.dump([row.asDict() for row in scored.collect()], file)
"""


@pytest.fixture(scope="module")
def tiny_split(spark, tiny_dir):
    return splits.train_test_split(
        datasets.read_labelled_features(spark, tiny_dir), "label"
    )


def test_saved_models_give_same_predictions_in_new_session(spark, tiny_split, tmp_path):
    tiny_split.write.parquet(f"{tmp_path}/decks")
    expected = {}
    for kind, params in SMALL_MODELS.items():
        model = Classifier.fit(kind, tiny_split.where("split = 'train'"), **params)
        model.save(spark, f"{tmp_path}/{kind}")
        expected[model.kind] = rows_of(model.predict(tiny_split, "deck_id"))
    command = [sys.executable, "-c", PREDICT_IN_A_NEW_SESSION, tmp_path, *SMALL_MODELS]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert process.returncode == 0, process.stderr[-2000:]
    for kind in SMALL_MODELS:
        assert_same_rows(
            json.loads((tmp_path / f"{kind}.json").read_text()), expected[kind]
        )


def test_stages_and_evaluator_work_with_spark_cross_validator(tiny_split):
    pipeline = build_pipeline("LogReg")
    decks = tiny_split.where("split = 'train'").withColumn("fold", F.col("fold") % 2)
    grid = (
        ParamGridBuilder().addGrid(pipeline.getStages()[-1].penalty, [1e6, 1.0]).build()
    )
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=MacroF1Evaluator(),
        parallelism=2,
    )
    high_penalty_f1, baseline_f1 = (
        cv.setFoldCol("fold").setNumFolds(2).fit(decks).avgMetrics
    )

    scores = []
    folds = [fold for _, fold in dense.collect_by_deck(decks).groupby("fold")]
    for train, validation in (folds, folds[::-1]):
        weights, intercepts = dense.fit_logistic(dense.encode(train), train.label)
        predicted = dense.CLASSES[
            (dense.encode(validation, train) @ weights + intercepts).argmax(axis=1)
        ]
        scores.append(dense.macro_f1(validation.label, predicted))
    assert high_penalty_f1 < baseline_f1 == pytest.approx(np.mean(scores))


def test_approximate_kernel_svm_agrees_with_exact_svm(tiny_split):
    result = Classifier.fit("SVC-RBF", tiny_split.where("split = 'train'")).predict(
        tiny_split, *tiny_split.columns
    )
    decks = dense.collect_by_deck(result)
    train = decks[decks.split == "train"]
    margins = dense.kernel_svm_margins(
        dense.encode(train), train.label, dense.encode(decks, train)
    )
    assert (dense.CLASSES[margins.argmax(axis=1)] == decks.predicted).mean() >= 0.95


def test_model_with_card_indicators_matches_dense_reference(spark, tiny_dir, store):
    result = dense.collect_by_deck(
        classify.archetype_extended_model(spark, tiny_dir, store.root)
    )
    decks = dense.feature_frame(tiny_dir)
    is_train = (result.split == "train").to_numpy()
    assert result.label.equals(decks.label) and result.split.isna().equals(
        result.label.isna()
    )

    oracle_ids = {
        card["card_id"]: card["oracle_id"] for card in run_statement(tiny_dir, "cards")
    }
    cards_by_deck = {deck_id: set() for deck_id in decks.index}
    for line in input_rows(tiny_dir, "stored_deck_cards"):
        if (
            line["board"] == "main"
            and (line["copies"] or 0) > 0
            and line["card_id"] in oracle_ids
        ):
            cards_by_deck[line["deck_id"]].add(oracle_ids[line["card_id"]])
    vocabulary = set().union(
        *(cards_by_deck[deck_id] for deck_id in decks.index[is_train])
    )
    assert list(result.known_cards) == [
        len(cards & vocabulary) for cards in cards_by_deck.values()
    ]
    assert list(result.unseen_cards) == [
        len(cards - vocabulary) for cards in cards_by_deck.values()
    ]

    indicators = [
        [card in cards for card in vocabulary] for cards in cards_by_deck.values()
    ]
    vectors = np.hstack([dense.encode(decks, decks[is_train]), indicators])
    # The optimum lies in the span of the training vectors, which has far fewer dimensions.
    vectors = vectors @ np.linalg.svd(vectors[is_train], full_matrices=False)[2].T
    weights, intercepts = dense.fit_logistic(vectors[is_train], decks.label[is_train])
    np.testing.assert_allclose(
        result[dense.PROBABILITIES],
        dense.softmax(vectors @ weights + intercepts),
        atol=2e-3,
    )
    test_count = (
        store.read("extended_model/test_confusion").agg(F.sum("decks")).first()[0]
    )
    assert test_count == (result.split == "test").sum()


class FitTrackingEstimator(Estimator):
    """Stub estimator that predicts a constant class, records each held-out fold and optionally fails on one."""

    def __init__(self, prediction, fit_calls, failing_fold=None):
        super().__init__()
        self.answer = prediction
        self._fits = fit_calls
        self._failing = failing_fold

    def _fit(self, decks):
        (held_out_fold,) = {0, 1, 2, 3, 4} - {
            fold for (fold,) in decks.select("fold").collect()
        }
        if held_out_fold == self._failing:
            raise InterruptedError
        self._fits.append((self.answer, held_out_fold))
        return SQLTransformer(
            statement=f"SELECT *, '{self.answer}' AS predicted FROM __THIS__"
        )
