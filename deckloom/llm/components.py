"""Connected components for graphs of any size, computed by iterative partition-local edge contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.operators.reuse import materialize, materialize_with_metrics
from deckloom.operators.skew import salted_join

_BATCHES_PER_CHUNK = 100


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components joined by the edges and return the updated roots. A root is its component's smallest index."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node in the `left` and `right` columns, where root is the smallest reachable node.

    Each iteration merges the edges within a task into local components. A node in several components connects their
    roots, and those edges form the next iteration's graph. They are sorted by a pseudorandom endpoint, so adjacent
    edges are co-located and chains shrink geometrically, the edges of a high-degree node are spread across tasks, and
    a retried task produces the same components.
    """
    levels = []
    while True:
        local_roots = edges.select("left", "right").mapInArrow(
            _contract_edges, "node long, root long"
        )
        local_roots, metrics = materialize_with_metrics(
            local_roots.groupBy("node").agg(
                F.expr("sort_array(collect_set(root)) AS roots")
            ),
            shared=F.expr("count_if(size(roots) > 1)"),
        )
        levels.append(local_roots.selectExpr("node", "roots[0] AS root"))
        if not metrics["shared"]:
            break
        edges = local_roots.selectExpr(
            "roots[0] AS left", "explode(slice(roots, 2, size(roots))) AS right"
        ).distinct()
        endpoint_hashes = [
            F.xxhash64(F.lit(len(levels)), endpoint) for endpoint in ("left", "right")
        ]
        edges = edges.orderBy(F.least(*endpoint_hashes), F.greatest(*endpoint_hashes))
    roots = levels.pop()
    for level in reversed(levels):
        roots = materialize(_compress_paths(level, roots, "node"))
    return roots


def label_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `leader` column with the smallest `member` in the connected component of each row's `node`.

    Multiple members may share a node, and `member` must not be null. A row with a null node is its own leader.
    """
    with_roots = materialize(
        _compress_paths(
            members.withColumn("root", F.col("node")),
            connected_components(edges),
            "member",
        )
    )
    leaders = with_roots.groupBy("root").agg(F.min("member").alias("leader"))
    labeled = salted_join(with_roots, leaders, "root", F.col("member"))
    return labeled.withColumn("leader", F.coalesce("leader", "member")).drop("root")


def _compress_paths(df: DataFrame, roots: DataFrame, salt_col: str) -> DataFrame:
    """Replace each row's root with the root it maps to in `roots`, if any."""
    joined = salted_join(df, roots.toDF("root", "next_root"), "root", F.col(salt_col))
    return joined.withColumn("root", F.coalesce("next_root", "root")).drop("next_root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        nodes, (left, right) = np.unique(
            [edges["left"].to_numpy(), edges["right"].to_numpy()], return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[union_components(np.arange(len(nodes)), left, right)],
            }
        )
