"""K-means and PCA never store a deck's dense feature vector, regardless of the number of tribes."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql.classic.dataframe import DataFrame

from deckloom.ml import kmeans
from deckloom.ml.encoding import Encoding
from deckloom.ml.pca import PrincipalComponents
from deckloom.ml.vectors import distinct_vectors
from deckloom.operators.reuse import materialize
from deckloom.operators.stats import NUMERIC_FEATURES


@pytest.fixture(scope="module")
def tribal(spark):
    """Return random decks spanning 60 tribes, their fitted encoding and their feature matrix."""
    decks = pd.DataFrame(
        np.random.default_rng(4).random((700, 15)), columns=NUMERIC_FEATURES
    )
    decks = decks.assign(
        dominant_type="Creature", main_tribe=[f"tribe {i % 60}" for i in decks.index]
    )
    decks = materialize(spark.createDataFrame(decks).coalesce(2))
    encoding = Encoding.fit(decks)
    return (
        decks,
        encoding,
        np.array([vector for (vector,) in decks.select(encoding.vector()).collect()]),
    )


def test_cluster_sums_use_packed_vectors_and_assign_ties_to_first_center(tribal):
    decks_df, encoding, features = tribal
    center_sets = [features[:3], features[3:6], features[[7, 7, 8, 9]], features[:200]]
    with distinct_vectors(decks_df, encoding) as vectors:
        assert (
            vectors.blocks.sum(
                lambda block: sum(array.nbytes for array in block.values())
            )
            < features.nbytes / 3
        )
        results = vectors.sum(partial(kmeans._cluster_sums, center_sets))
    for centers, (sizes, sums) in zip(center_sets, results, strict=True):
        membership = np.eye(len(centers))[
            np.square(features[:, None] - centers).sum(axis=2).argmin(axis=1)
        ]
        np.testing.assert_array_equal(sizes, membership.sum(axis=0))
        np.testing.assert_allclose(sums, membership.T @ features, atol=1e-9)


def test_pca_fits_without_caching_vectors(tribal, monkeypatch):
    decks_df, encoding, features = tribal
    for cls in (DataFrame, RDD):
        monkeypatch.setattr(
            cls, "persist", lambda *_: pytest.fail("vectors were cached")
        )
    components = PrincipalComponents.fit(decks_df, encoding)
    variances = np.linalg.eigvalsh(np.cov(features.T))[::-1]
    np.testing.assert_allclose(components.mean, features.mean(axis=0), atol=1e-12)
    np.testing.assert_allclose(
        components.ratios, variances / variances.sum(), atol=1e-12
    )


def test_cluster_sums_avoid_membership_matrix_for_large_k(tribal, monkeypatch):
    *_, features = tribal
    monkeypatch.setattr(
        kmeans,
        "_first_minima",
        lambda _: pytest.fail("every deck was marked for every centre"),
    )
    weights = 1.0 + np.arange(len(features)) % 3
    ((sizes, sums),) = kmeans._cluster_sums(
        [features[:200]], {"features": features, "decks": weights}
    )
    membership = (
        np.eye(200)[
            np.square(features[:, None] - features[:200]).sum(axis=2).argmin(axis=1)
        ]
        * weights[:, None]
    )
    np.testing.assert_array_equal(sizes, membership.sum(axis=0))
    np.testing.assert_allclose(sums, membership.T @ features, atol=1e-9)
