"""Classification and regression metrics. Each requires a single aggregation over the predictions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from deckloom.ml.arrays import create_small_dataframe
from deckloom.operators.labels import CLASSES

_VARIANCE_TOLERANCE = 1e-24


def compute_confusion_matrix(predictions: DataFrame) -> np.ndarray:
    """Count rows by `label` and `predicted` into a matrix over `CLASSES`, with one row per true class."""
    counts_df = (
        predictions.where(f"label IN {CLASSES} AND predicted IN {CLASSES}")
        .groupBy("label", "predicted")
        .count()
    )
    matrix = np.zeros((len(CLASSES), len(CLASSES)), dtype=np.int64)
    for label, predicted, count in counts_df.collect():
        matrix[CLASSES.index(label), CLASSES.index(predicted)] = count
    return matrix


def build_confusion_table(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return a (true_label, predicted_label, decks) row for every pair of classes, including zero counts."""
    rows = (
        (CLASSES[label], CLASSES[predicted], int(count))
        for (label, predicted), count in np.ndenumerate(matrix)
    )
    return create_small_dataframe(
        spark, rows, "true_label string, predicted_label string, decks bigint"
    )


def build_classification_report(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return precision, recall, F1 and support per class, then 'macro avg', 'weighted avg' and 'accuracy' rows."""
    scores = _class_scores(matrix)
    support = matrix.sum(axis=1)
    num_decks = int(matrix.sum())
    rows = [
        *(
            (name, *scores[index], int(support[index]))
            for index, name in enumerate(CLASSES)
        ),
        ("macro avg", *scores.mean(axis=0), num_decks),
        ("weighted avg", *(support @ scores / max(num_decks, 1)), num_decks),
        ("accuracy", *[_accuracy(matrix)] * 3, num_decks),
    ]
    return create_small_dataframe(
        spark,
        rows,
        "entry string, precision_score double, recall_score double, f1_score double, support bigint",
    )


def macro_scores(matrix: np.ndarray) -> dict[str, float]:
    """Return accuracy and macro-averaged precision, recall and F1 over the classes seen in labels or predictions."""
    num_observed_classes = np.count_nonzero(matrix.sum(axis=0) + matrix.sum(axis=1))
    means = _class_scores(matrix).sum(axis=0) / max(num_observed_classes, 1)
    return {
        "accuracy": _accuracy(matrix),
        **dict(zip(("precision", "recall", "f1"), means.tolist())),
    }


def regression_scores(
    predictions: DataFrame, target_col: str = "wr"
) -> dict[str, float | None]:
    """Return the R2, MAE and RMSE of `predicted`. Undefined metrics are None."""
    error_exprs = (
        f"avg(abs({target_col} - predicted))",
        f"avg(pow({target_col} - predicted, 2))",
    )
    scored_df = predictions.where("predicted IS NOT NULL")
    mae, mse, variance, num_decks = scored_df.selectExpr(
        *error_exprs, f"var_pop({target_col})", "count(*)"
    ).first()
    if not num_decks:
        return {"r2": None, "mae": None, "rmse": None}
    return {
        "r2": r_squared(mse, variance, num_decks),
        "mae": mae,
        "rmse": math.sqrt(mse),
    }


def r_squared(mse: float, variance: float, num_decks: float) -> float | None:
    """Return R2, or None for fewer than two decks. A constant target (up to rounding) gives 1 if fit exactly, else 0."""
    if num_decks < 2:
        return None
    return float(
        1 - mse / variance
        if variance > _VARIANCE_TOLERANCE
        else mse <= _VARIANCE_TOLERANCE
    )


def _class_scores(matrix: np.ndarray) -> np.ndarray:
    """Return one row of precision, recall and F1 per class. Division by zero gives 0."""
    tp = matrix.diagonal()
    support = matrix.sum(axis=1)
    pred_counts = matrix.sum(axis=0)
    return np.column_stack([tp, tp, 2 * tp]) / np.column_stack(
        [pred_counts, support, pred_counts + support]
    ).clip(min=1)


def _accuracy(matrix: np.ndarray) -> float:
    return float(matrix.trace() / max(matrix.sum(), 1))
