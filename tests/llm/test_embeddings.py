import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from deckloom.llm import jobs
from deckloom.llm.embeddings import (
    select_cheapest_hashing,
    estimate_replication_factor,
    group_similar_embeddings,
)
from deckloom.llm.polytopes import CrossPolytopeHash, rotate
from tests.helpers import assert_same_rows
from tests.llm.corpora import find_component_ids


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    """Return random unit vectors with exactly the given cosine similarities to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosines * vectors + np.sqrt(1 - np.square(cosines)) * orthogonal


def reference_deduplication(ids, vectors):
    valid_indices = [
        i
        for i, vec in enumerate(vectors)
        if vec and None not in vec and any(vec) and np.isfinite(vec).all()
    ]
    pairs = []
    for dim in {len(vectors[i]) for i in valid_indices}:
        indices = np.array([i for i in valid_indices if len(vectors[i]) == dim])
        matrix = units(np.array([vectors[i] for i in indices]))
        pairs += [
            (left, right)
            for left, right in indices[np.argwhere(matrix @ matrix.T >= 0.95)]
            if left != right
        ]
    link_counts = Counter(left for left, _ in pairs)
    return [
        {
            "vec_id": vec_id,
            "n_links": link_counts[i],
            "component_id": component,
            "kept": vec_id == component,
        }
        for i, (vec_id, component) in enumerate(
            zip(ids, find_component_ids(ids, pairs))
        )
    ]


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    )


def test_edge_case_vectors_match_brute_force(spark, corpus, corpus_dir):
    ids, vectors = (
        [row[name] for row in corpus["embeddings"]] for name in ("vec_id", "embedding")
    )
    assert_same_rows(
        jobs.near_duplicate_embeddings(spark, corpus_dir),
        reference_deduplication(ids, vectors),
    )


def test_dense_clusters_have_exact_link_counts_across_cores_and_blocks(spark):
    rng = np.random.default_rng(2)
    background = units(rng.standard_normal((300, 48)))
    tight_cluster = rotate_vectors(
        np.repeat(background[:1], 500, axis=0), rng.uniform(0.96, 0.9999, (500, 1)), rng
    )
    wide_cluster = rotate_vectors(np.repeat(background[1:2], 400, axis=0), 0.975, rng)
    vectors = np.vstack(
        [background, tight_cluster, wide_cluster, tight_cluster[:50], background[5:9]]
    ).tolist()
    result_df = group_similar_embeddings(
        make_embeddings_df(spark, vectors), recall=1 - 1e-9
    )
    assert_same_rows(result_df, reference_deduplication(range(len(vectors)), vectors))


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    rng = np.random.default_rng(3)
    vectors = units(rng.standard_normal((2000, 64)))
    neighbours = rotate_vectors(
        vectors, np.repeat([[0.9501], [0.9499]], 1000, axis=0), rng
    )
    groups = group_similar_embeddings(
        make_embeddings_df(spark, np.vstack([vectors, neighbours]).tolist())
    ).collect()
    linked_components = {row.component_id for row in groups if row.n_links}
    assert linked_components <= set(range(1000)) and len(linked_components) >= 980


def test_anisotropic_embeddings_keep_bounded_replication_and_high_recall_at_10x_scale(
    spark,
):
    rng = np.random.default_rng(6)
    make_hashing = partial(CrossPolytopeHash.tuned, 1024, 0.95, 0.99, 4, 1)
    for count in (2_000, 20_000):
        vectors = rotate_vectors(
            np.repeat(units(np.ones((1, 64))), count, axis=0), math.sqrt(0.75), rng
        )
        embeddings_df = make_embeddings_df(spark, list(vectors))
        hashing = select_cheapest_hashing(embeddings_df, make_hashing, 128)
        assert (
            hashing.extra > 0
            and estimate_replication_factor(embeddings_df, hashing, 128) < 2.5
        )
        signatures = hashing.sign(
            np.vstack([vectors[:500], rotate_vectors(vectors[:500], 0.95, rng)])
        )
        collisions = [
            signatures.meet(*np.arange(1000).reshape(2, -1), table)
            for table in range(hashing.tables)
        ]
        assert np.any(collisions, axis=0).mean() >= 0.95
    assert estimate_replication_factor(embeddings_df, make_hashing(), 128) > 8


@pytest.mark.parametrize(
    "cells, length", [(1, 64), (5_000, 64), (5_000, 300), (1_000_000, 64)]
)
def test_tuning_preserves_recall_as_cell_count_grows(cells, length):
    rng = np.random.default_rng(4)
    vectors = units(rng.standard_normal((1000, length)))
    hashing = CrossPolytopeHash.tuned(cells, 0.95, 0.99, 4, seed=1)
    signatures = hashing.sign(np.vstack([vectors, rotate_vectors(vectors, 0.95, rng)]))
    collisions = [
        signatures.meet(*np.arange(2000).reshape(2, -1), table)
        for table in range(hashing.tables)
    ]
    assert 2**hashing.cell_bits >= cells and np.any(collisions, axis=0).mean() >= 0.97


def test_rotation_preserves_inner_products_and_spreads_basis_vectors():
    rotated = rotate(np.eye(100), 128, seed=1)
    assert np.allclose(rotated @ rotated.T, np.eye(100)) and np.abs(
        rotated
    ).max() < 5 / math.sqrt(128)


def test_empty_table(spark, empty_corpus_dir):
    assert jobs.near_duplicate_embeddings(spark, empty_corpus_dir).collect() == []
