import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deckloom.llm import jobs
from deckloom.llm.gnat import Gnat
from deckloom.llm.negatives import ScoreIndex, mine_hard_negatives
from tests.llm import corpora


def reference_triples(rows, anchor_stride=50):
    """Compute the expected triples by scoring every anchor against every row with exact Python integers."""
    valid_rows = {}
    for row in rows:
        values = row["embedding"]
        if None not in (row["vec_id"], row["label"], values, *(values or ())) and all(
            map(math.isfinite, values)
        ):
            entry = (
                row["label"],
                [math.floor(256 * float(np.float32(x))) for x in values],
            )
            if sum(x * x for x in entry[1]) < 9e18:
                valid_rows[row["vec_id"]] = max(
                    entry, valid_rows.get(row["vec_id"], entry)
                )
    triples = []
    for anchor, (label, query) in valid_rows.items():
        if anchor % anchor_stride == 0:
            scores = {
                vec_id: math.sumprod(query[: len(vec)], vec[: len(query)])
                for vec_id, (_, vec) in valid_rows.items()
            }
            ranked_ids = sorted(
                scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
            )
            for positive in [
                vec_id for vec_id in ranked_ids if valid_rows[vec_id][0] == label
            ][:5]:
                lower_bound, upper_bound = 50 * scores[positive], 95 * scores[positive]
                candidates = (
                    vec_id
                    for vec_id in ranked_ids
                    if lower_bound <= 100 * scores[vec_id] <= upper_bound
                )
                for rank, negative in enumerate(
                    [vec_id for vec_id in candidates if valid_rows[vec_id][0] != label][
                        :3
                    ],
                    1,
                ):
                    triples.append(
                        (
                            anchor,
                            positive,
                            rank,
                            negative,
                            scores[positive],
                            scores[negative],
                        )
                    )
    return sorted(triples)


def make_labelled_table(vectors, labels):
    columns = {
        "vec_id": np.arange(len(vectors)) - 100,
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
    }
    return pa.table({**columns, "label": labels})


def test_report_matches_brute_force(spark, corpus, corpus_dir):
    result = jobs.hard_negative_report(spark, corpus_dir)
    expected = reference_triples(corpus["embeddings"])
    assert len(expected) > 100 and sorted(result.collect()) == expected
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]


@pytest.mark.parametrize(
    ("width", "spread"), [(3, 1.0), (2, 0.01), (24, 1.0), (4, 5e5)]
)
def test_sharded_mining_matches_brute_force_with_ties_large_scores_and_duplicates(
    spark, width, spread
):
    rng = np.random.default_rng(width)
    vectors = (
        rng.normal(size=(3000, width)) * rng.uniform(0.5, 2, (3000, 1)) * spread
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    table = make_labelled_table(vectors, rng.choice(["cat", "dog", "eel"], 3000))
    result = mine_hard_negatives(
        spark.createDataFrame(table),
        F.expr("vec_id % 40 = 0"),
        shard_rows=100 * width**2,
    )
    assert sorted(result.collect()) == reference_triples(table.to_pylist(), 40) != []


def test_ignores_invalid_rows_and_pads_short_vectors(spark):
    vectors = [
        [1, 1],
        [1, 0.9],
        [0.8, 0.8],
        [1.5],
        [],
        [0, 0],
        [0, 0, 1],
        [-1, -1],
        [0.7, 0.7, 5],
        [0.7, 0.7],
    ]
    vectors += [None, [None, 1], [math.nan, 1], [math.inf, 1], [3e30, 1]]
    rows = [
        {"vec_id": i, "embedding": vector, "label": i // 2 % 2}
        for i, vector in enumerate(vectors)
    ]
    rows += [
        rows[1],
        rows[2] | {"label": 0},
        rows[2] | {"vec_id": None},
        rows[2] | {"vec_id": 99, "label": None},
    ]
    table = pa.Table.from_pylist(rows, pa.schema(corpora.SCHEMAS["embeddings"]))
    assert (
        sorted(mine_hard_negatives(spark.createDataFrame(table), F.lit(True)).collect())
        == reference_triples(rows, 1)
        != []
    )


def test_empty_table_returns_no_triples(spark, empty_corpus_dir):
    assert jobs.hard_negative_report(spark, empty_corpus_dir).collect() == []


def test_duplicate_vectors_are_split_across_bounded_shards(spark):
    df = spark.range(6000).selectExpr(
        "id AS vec_id", "0 AS label", "if(id % 2 = 0, array(7L), array(id)) AS vector"
    )
    shard_sizes = [
        size
        for _, size in ScoreIndex.build(df, shard_rows=200)
        .rows.groupBy("block")
        .count()
        .collect()
    ]
    assert sum(shard_sizes) == 6000 and max(shard_sizes) < 250


def test_range_search_prunes_only_leaves_that_do_not_overlap_the_annulus():
    rng = np.random.default_rng(0)
    points = rng.uniform(-0.7, 0.7, (20_000, 2))
    query = np.zeros((1, 2))
    tree = Gnat.grow(points, 20, rng)
    leaves = tree.place(points, np.arange(len(points)))
    tree.measure(points, leaves)
    visited = np.isin(
        leaves,
        [leaf for leaf, _ in tree.visit(query, np.array([[0.4, 0.42]]), np.arange(1))],
    )
    distances = np.linalg.norm(points, axis=1)
    assert visited[(distances >= 0.4) & (distances <= 0.42)].all()
    assert (
        visited[distances < 0.3].mean() < 0.02
        and visited[distances > 0.52].mean() < 0.02
    )
