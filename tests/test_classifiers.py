import numpy as np
import pytest
from pyspark.sql import functions as F

from deckloom.ml import metrics
from deckloom.ml.classifier import Classifier
from deckloom.operators import splits
from deckloom.plans import classify, datasets
from tests import dense
from tests.helpers import assert_same_rows, input_rows, select_columns, rows_of


def held_out_f1(result):
    test = result[result.split == "test"]
    return dense.macro_f1(test.label, test.predicted)


@pytest.mark.parametrize("polynomial", [False, True])
def test_logistic_models_converge_to_optimum(spark, sample_dir, polynomial):
    job = (
        classify.archetype_logistic_poly if polynomial else classify.archetype_logistic
    )
    result = dense.collect_by_deck(job(spark, sample_dir))
    decks = dense.feature_frame(sample_dir).dropna()
    assert result.label.equals(decks.label)
    train = decks[result.split == "train"]
    weights, intercepts = dense.fit_logistic(
        dense.encode(train, polynomial=polynomial), train.label
    )
    expected = dense.softmax(
        dense.encode(decks, train, polynomial) @ weights + intercepts
    )
    np.testing.assert_allclose(result[dense.PROBABILITIES], expected, atol=1e-3)
    assert (
        result.predicted
        == dense.CLASSES[result[dense.PROBABILITIES].to_numpy().argmax(axis=1)]
    ).all()
    assert held_out_f1(result) > (0.7 if polynomial else 0.6)


def test_logistic_top_features_have_largest_absolute_weights(spark, sample_dir):
    decks = dense.feature_frame(sample_dir).dropna()
    scores = np.abs(dense.fit_logistic(dense.encode(decks), decks.label)[0]).sum(axis=1)
    result = (
        classify.logistic_top_features(spark, sample_dir)
        .toPandas()
        .sort_values("place")
    )
    np.testing.assert_allclose(result.score, np.sort(scores)[::-1][:20], atol=1e-6)
    assert result.set_index("feature").score["avg_cmc"] == pytest.approx(scores[-15])


@pytest.mark.parametrize(
    ("job", "floor"),
    [
        (classify.archetype_random_forest, 0.72),
        (classify.archetype_boosted_trees, 0.7),
        (classify.archetype_rbf_svm, 0.7),
    ],
)
def test_nonlinear_models_generalize(spark, sample_dir, job, floor):
    result = dense.collect_by_deck(job(spark, sample_dir))
    decks = dense.feature_frame(sample_dir).dropna()
    assert result.label.equals(decks.label)
    assert floor < held_out_f1(result) < 0.97
    decks_by_features = decks.assign(predicted=result.predicted).groupby(
        list(decks.columns.drop(["label", "label_index"]))
    )
    assert decks_by_features.predicted.nunique().max() == 1


@pytest.fixture(scope="module")
def independent_forest(sample_dir):
    """Return a NumPy reference random forest's predictions for unlabelled decks and its importances by feature name."""
    decks = dense.feature_frame(sample_dir)
    labelled = decks.dropna()
    unlabelled = decks[decks.label.isna()]
    probs, importances = dense.forest(
        dense.encode(labelled), labelled.label, dense.encode(unlabelled, labelled)
    )
    one_hot_names = [
        f"{name}={value}"
        for name in dense.CATEGORIES
        for value in sorted(set(labelled[name]))
    ]
    feature_names = [*one_hot_names, *dense.numbers(decks).columns]
    return dict(zip(unlabelled.index, dense.CLASSES[probs.argmax(axis=1)])), dict(
        zip(feature_names, importances)
    )


def test_predicted_tags_mostly_match_reference_forest(
    spark, sample_dir, independent_forest
):
    predictions, (expected, _) = (
        classify.archetype_tag_unlabeled(spark, sample_dir).collect(),
        independent_forest,
    )
    assert len(predictions) == len(expected)
    assert (
        np.mean([row.archetype_name == expected[row.deck_id] for row in predictions])
        >= 0.85
    )


def test_forest_importances_are_ranked_normalized_and_close_to_reference(
    spark, sample_dir, independent_forest
):
    result = classify.forest_top_features(spark, sample_dir).toPandas()
    np.testing.assert_allclose(
        result.importance, result.feature.map(independent_forest[1]), atol=0.08
    )
    assert list(result.place) == list(range(1, 21)) and result.feature.is_unique
    assert (
        result.importance.is_monotonic_decreasing
        and 0.8 < result.importance.sum() <= 1 + 1e-9
    )


@pytest.fixture(scope="module")
def tiny_split(spark, tiny_dir):
    return splits.train_test_split(
        datasets.read_labelled_features(spark, tiny_dir), "label"
    )


@pytest.mark.parametrize(
    ("kind", "options"),
    [
        ("LogReg+Poly", {}),
        ("RandomForest", {"trees": 55}),
        ("HistGB", {"steps": 2}),
        ("SVC-RBF", {}),
    ],
)
def test_binary_classifier_predictions_match_after_save_and_load(
    spark, tiny_split, tmp_path, kind, options
):
    model = Classifier.fit(kind, tiny_split.where("label != 'Aggro'"), **options)
    model.save(spark, str(tmp_path))
    predictions = rows_of(model.predict(tiny_split, "deck_id"))
    assert_same_rows(
        Classifier.load(spark, str(tmp_path)).predict(tiny_split, "deck_id"),
        predictions,
    )
    assert {row["predicted"] for row in predictions} == {"Midrange", "Control"}
    assert all(row.get("p_aggro", 0) == 0 for row in predictions)


def test_max_training_decks_preserves_class_proportions_and_scores_every_deck(
    tiny_split,
):
    class_counts = dict(tiny_split.groupBy("label").count().collect())
    sampled_counts = dict(
        splits.stratified_sample(tiny_split, "label", 60)
        .groupBy("label")
        .count()
        .collect()
    )
    assert sampled_counts == pytest.approx(
        {
            label: 60 * count / sum(class_counts.values())
            for label, count in class_counts.items()
        },
        abs=1,
    )
    model = Classifier.fit("RandomForest", tiny_split, max_training_decks=60, trees=3)
    assert model.encoding.decks == 60 and len(
        model.predict(tiny_split, "deck_id").collect()
    ) == sum(class_counts.values())


def test_single_class_is_always_predicted(tiny_split):
    model = Classifier.fit("HistGB", tiny_split.where("label = 'Control'"))
    assert model.predict(tiny_split, "deck_id").drop(
        "deck_id"
    ).distinct().collect() == [("Control", 0.0, 0.0, 1.0)]
    assert model.top_features(20) == []


def test_replaces_model_tags_of_unlabelled_decks_and_preserves_other_tags(
    spark, odd_dir, store
):
    predictions = rows_of(classify.archetype_tag_unlabeled(spark, odd_dir, store.root))
    decks = dense.feature_frame(odd_dir)
    unlabelled_ids = set(decks.index[decks.label.isna()])
    assert sorted(row["deck_id"] for row in predictions) == sorted(unlabelled_ids)
    assert all(1 / 3 <= row["confidence"] <= 1 for row in predictions)
    tags = input_rows(odd_dir, "stored_deck_tags")
    preserved_tags = [
        tag
        for tag in tags
        if tag["source"] != "model" or tag["deck_id"] not in unlabelled_ids
    ]
    assert_same_rows(
        store.read("stored_deck_tags"),
        preserved_tags
        + select_columns(predictions, "deck_id", "archetype_name", "source"),
    )


def test_model_selection_scores_folds_and_saves_best_model(
    spark, sample_dir, store, independent_forest
):
    rows = rows_of(classify.archetype_model_selection(spark, sample_dir, store.root))
    assert [row["model"] for row in rows] == [
        "LogReg",
        "LogReg+Poly",
        "RandomForest",
        "HistGB",
        "SVC-RBF",
    ]
    (best,) = (row for row in rows if row["is_best"])
    assert (
        best["cv_f1"]
        == max(row["cv_f1"] for row in rows)
        == pytest.approx(np.mean(best["fold_f1"]))
    )
    assert [row["test_f1"] is not None for row in rows] == [
        row["is_best"] for row in rows
    ]

    split_df = splits.train_test_split(
        datasets.read_labelled_features(spark, sample_dir), "label"
    )
    decks = dense.collect_by_deck(split_df)
    assert (
        len(decks) >= 1000
        and all(0.6 < row["cv_f1"] < 0.97 for row in rows)
        and 0.7 < best["test_f1"] < 0.97
    )
    train = decks[decks.split == "train"]
    assert (best["train_decks"], best["test_decks"]) == (
        len(train),
        len(decks) - len(train),
    )
    for fold, score in enumerate(rows[0]["fold_f1"]):
        fold_train = train[train.fold != fold]
        fold_val = train[train.fold == fold]
        weights, intercepts = dense.fit_logistic(
            dense.encode(fold_train), fold_train.label
        )
        predicted = dense.CLASSES[
            (dense.encode(fold_val, fold_train) @ weights + intercepts).argmax(axis=1)
        ]
        assert score == pytest.approx(dense.macro_f1(fold_val.label, predicted))

    test_predictions_df = store.read("model_selection/test_predictions")
    saved_model = Classifier.load(spark, store.folder("models/archetype_classifier"))
    assert_same_rows(
        saved_model.predict(split_df.where("split = 'test'"), "deck_id", "label"),
        test_predictions_df,
    )
    assert best["test_f1"] == pytest.approx(
        dense.macro_f1(
            *zip(*test_predictions_df.select("label", "predicted").collect())
        )
    )
    assert (
        store.read("model_selection/test_confusion").agg(F.sum("decks")).first()[0]
        == best["test_decks"]
    )

    predicted = classify.archetype_predict(spark, sample_dir, store.root)
    assert predicted.groupBy("model").count().collect() == [
        (best["model"], len(dense.feature_frame(sample_dir)))
    ]
    assert (
        test_predictions_df.join(predicted, ["deck_id", "predicted"]).count()
        == best["test_decks"]
    )
    assert store.superseded(classify.SELECTED_MODEL_PATH) == []
    predicted_labels = dense.collect_by_deck(predicted).predicted
    assert 0.75 < dense.macro_f1(decks.label, predicted_labels[decks.index]) < 0.98
    assert (
        np.mean(
            [
                predicted_labels[deck_id] == expected
                for deck_id, expected in independent_forest[0].items()
            ]
        )
        >= 0.8
    )

    cv_results = classify.archetype_cross_validation(
        spark, sample_dir, store.root
    ).toPandas()
    assert cv_results.reused.all() and len(cv_results) == 5 * len(train)
    for (model, fold), fold_results in cv_results.groupby(["model", "fold"]):
        (score,) = (row["fold_f1"][fold] for row in rows if row["model"] == model)
        assert set(fold_results.deck_id) == set(
            train.index[train.fold == fold]
        ) and set(fold_results.fold_f1) == {score}
        assert score == pytest.approx(
            dense.macro_f1(fold_results.label, fold_results.predicted)
        )
    assert_same_rows(
        store.read("cross_validation/models"),
        select_columns(rows, "model", "cv_f1", "is_best"),
    )


def test_classification_report_for_known_confusion_matrix(spark):
    counts = np.array([[8, 1, 1], [2, 0, 0], [0, 0, 0]])
    report = {
        row.entry: tuple(row[1:])
        for row in metrics.build_classification_report(spark, counts).collect()
    }
    assert report["Aggro"] == pytest.approx((0.8, 0.8, 0.8, 10))
    assert report["Midrange"] == (0, 0, 0, 2) and report["Control"] == (0, 0, 0, 0)
    assert report["macro avg"] == pytest.approx((0.8 / 3,) * 3 + (12,))
    assert (
        report["weighted avg"]
        == report["accuracy"]
        == pytest.approx((8 / 12,) * 3 + (12,))
    )


def test_macro_scores_ignore_classes_that_never_occur():
    assert metrics.macro_scores(np.array([[3, 0, 0], [0, 0, 0], [1, 0, 1]]))[
        "f1"
    ] == pytest.approx((6 / 7 + 2 / 3) / 2)
