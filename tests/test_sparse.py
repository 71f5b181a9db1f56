"""Sparse vectors use storage proportional to their nonzero entries and produce the same results as dense vectors."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deckloom.ml.classifier import Classifier
from deckloom.ml.encoding import Encoding
from deckloom.ml.sparse import Examples, SparseRows
from deckloom.ml.svm import fourier_features
from deckloom.operators.stats import NUMERIC_FEATURES
from tests import dense


def as_sparse_rows(matrix):
    """Convert a matrix to SparseRows via a sliced Arrow array of alternating sparse and dense vectors."""
    vectors = [
        (
            {"size": len(row), "indices": np.flatnonzero(row), "values": row[row != 0]}
            if i % 2
            else {"values": row}
        )
        for i, row in enumerate([matrix[0], *matrix])
    ]
    return SparseRows.from_arrow(pa.array(vectors)[1:])


def tribal_decks(spark, num_decks, num_tribes):
    return spark.range(num_decks, numPartitions=2).selectExpr(
        "id AS deck_id",
        *(
            f"double(pmod(hash(id, {i}), 7)) AS {name}"
            for i, name in enumerate(NUMERIC_FEATURES)
        ),
        "'Creature' AS dominant_type",
        f"concat('tribe ', id % {num_tribes}) AS main_tribe",
        "array('Aggro', 'Midrange', 'Control')[(pmod(hash(id, 0), 7) + int(id % 3)) DIV 3] AS label",
    )


def test_sparse_rows_match_dense_matrix():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1200, 40)) * (rng.random((1200, 40)) < 0.04)
    weights = rng.normal(size=(40, 3))
    rows = as_sparse_rows(matrix)
    assert (
        len(rows.values) == np.count_nonzero(matrix) and (rows.dense() == matrix).all()
    )
    assert (rows[700:5000].dense(np.array([7, 2])) == matrix[700:, [7, 2]]).all()
    np.testing.assert_allclose(rows @ weights, matrix @ weights, atol=1e-12)


def test_fourier_features_approximate_the_gaussian_kernel():
    rng, gamma = np.random.default_rng(0), 0.1
    matrix = rng.normal(size=(50, 6))
    features = fourier_features(
        as_sparse_rows(matrix), rng.normal(0, np.sqrt(2 * gamma), (6, 8000))
    )[:, :-1]
    np.testing.assert_allclose(
        features @ features.T,
        np.exp(-gamma * dense.pairwise_distances(matrix, matrix) ** 2),
        atol=0.04,
    )


def test_high_cardinality_encoding_keeps_row_size_constant_and_reaches_dense_optimum(
    spark,
):
    def bytes_per_deck(encoding, decks_df):
        training_df = encoding.assemble(decks_df).withColumn("target", F.lit(0))
        with Examples(training_df, 20_000, len(encoding.names), 3).blocks(
            least=10_000
        ) as blocks:
            return blocks.sum(lambda block: len(pickle.dumps(block))) / 20_000

    few_tribes_df = tribal_decks(spark, 20_000, 20)
    many_tribes_df = tribal_decks(spark, 20_000, 20_000)
    classifier = Classifier.fit("LogReg", many_tribes_df)
    assert bytes_per_deck(classifier.encoding, many_tribes_df) == pytest.approx(
        bytes_per_deck(Encoding.fit(few_tribes_df), few_tribes_df), rel=0.01
    )

    decks = dense.collect_by_deck(
        classifier.predict(many_tribes_df, *many_tribes_df.columns)
    )
    residuals = decks[dense.PROBABILITIES].to_numpy() - (
        decks.label.to_numpy()[:, None] == dense.CLASSES
    )
    numeric_features = dense.encode(decks.assign(main_tribe=""))[:, 2:]
    tribe_indices = decks.main_tribe.rank().to_numpy(int)
    weights = classifier.model.weights.T
    vectors = np.column_stack(
        [
            np.ones(200),
            tribe_indices[:200, None] == np.arange(1, 20_001),
            numeric_features[:200],
            np.ones(200),
        ]
    )
    np.testing.assert_allclose(
        decks[dense.PROBABILITIES][:200], dense.softmax(vectors @ weights), atol=1e-9
    )
    # Each tribe has one deck, so at the optimum its residuals cancel the L2 penalty gradient on the tribe's weights.
    np.testing.assert_allclose(residuals, -weights[tribe_indices], atol=2e-3)
    np.testing.assert_allclose(
        numeric_features.T @ residuals, -weights[20_001:-1], atol=0.05
    )


@pytest.mark.parametrize(
    ("kind", "options"),
    [
        ("RandomForest", {"trees": 4}),
        ("HistGB", {"steps": 8}),
        ("SVC-RBF", {"frequencies": 128}),
    ],
)
def test_nonlinear_models_learn_from_high_dimensional_vectors(spark, kind, options):
    decks_df = tribal_decks(spark, 3000, 1500)
    predictions_df = Classifier.fit(kind, decks_df, **options).predict(
        decks_df, "label"
    )
    assert predictions_df.selectExpr("avg(int(label = predicted))").first()[0] > 0.6
