"""Exact hard negative mining for contrastive training, using a single distributed `Gnat` index.

Adding one coordinate maps all vectors onto the unit sphere (Bachrach et al., "Speeding up the Xbox recommender system
using a Euclidean transformation for inner-product spaces", 2014). A range of inner products with an anchor then
corresponds to an annulus around it. The top-level tree routes each anchor only to the shards that its annulus may
intersect. Each shard builds a local subtree within a task and computes integer scores for the rows in its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED, uniform
from deckloom.llm.batches import extend_hash, sizes_to_offsets
from deckloom.llm.gnat import Gnat
from deckloom.operators.blocks import stream_past
from deckloom.operators.reuse import (
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

SHARD_ROWS = 16_384
LEAF_ROWS = 512
# Approximate cap on the sample used to pick the routing tree's split points. Its distance ranges cover all vectors.
MAX_SAMPLE = 65_536
_SAMPLE_PER_SHARD = 64
# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
_MAX_SQUARED_NORM = 9e18
_RANGE_SCHEMA = "node long, at long, nearest double, farthest double"
_SEARCH_RESULT_SCHEMA = "vec_id long, window_id long, found_id long, score long"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: float = 256,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Mine (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, embedding, label).

    A row's score is its inner product with the anchor after quantizing each component x to floor(`scale` * x). Rows
    are ranked by descending score, with ties broken by ascending vec_id. `is_anchor` is a predicate on vec_id and
    label. Each anchor is paired with the top `num_positives` other rows that share its label. Each positive is paired
    with the top `num_negatives` rows that have a different label and score within `window_percent` of its score. This
    selects negatives that are similar enough to be hard, but not so similar that they are likely mislabelled.

    A row is excluded if its id, label, vector or any component is null, if a component is not finite, or if its scores
    could overflow 64 bits. Rows are deduplicated by id, keeping the greatest (label, vector). Short or empty vectors
    are zero-padded. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    index = ScoreIndex.build(_quantize_embeddings(embeddings, scale), shard_rows)
    anchors = index.rows.drop("block").where(is_anchor)
    positive_queries = anchors.selectExpr(
        "*", "0L AS window_id", f"{-2**63 + 1}L AS lowest", f"{2**63 - 1}L AS highest"
    )
    positives = materialize(
        index.search(positive_queries, num_positives, same_label=True)
    ).selectExpr("vec_id", "found_id AS window_id", "score AS positive_score")
    low, high = (f"{percent}BD * positive_score / 100" for percent in window_percent)
    negative_queries = anchors.join(positives, "vec_id").selectExpr(
        *anchors.columns,
        "window_id",
        f"bigint(ceil({low})) AS lowest",
        f"bigint(floor({high})) AS highest",
    )
    negatives = index.search(
        negative_queries.where("lowest <= highest"), num_negatives, same_label=False
    )
    return negatives.join(positives, ["vec_id", "window_id"]).selectExpr(
        "vec_id AS anchor_id",
        "window_id AS positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _UnitBallTransform:
    """Maps integer vectors with at most `width` components and squared norm at most `square` into the unit ball."""

    width: int
    square: float

    def vectors(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the vectors as a zero-padded matrix, using the much faster float64 when its products are exact."""
        list_array = pa.chunked_array(rows["vector"]).combine_chunks()
        matrix = np.zeros(
            (len(list_array), self.width),
            np.float64 if self.square < 2**52 else np.int64,
        )
        matrix[
            np.arange(self.width) < list_array.value_lengths().to_numpy()[:, None]
        ] = list_array.flatten().to_numpy()
        return matrix

    def points(self, vectors: np.ndarray) -> np.ndarray:
        points = self.queries(vectors)
        points[:, -1] = np.sqrt((1 - np.square(points).sum(axis=1)).clip(min=0))
        return points

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors / np.sqrt(self.square), np.zeros(len(vectors))])

    def annuli(
        self, queries: np.ndarray, min_scores: np.ndarray, max_scores: np.ndarray
    ) -> np.ndarray:
        scores = np.column_stack([max_scores, min_scores]) / self.square
        return np.sqrt(
            (1 + np.square(queries).sum(axis=1, keepdims=True) - 2 * scores).clip(min=0)
        )


@dataclass(frozen=True)
class _RoutingTree:
    """Top-level tree of the index. Rows in leaf n are hash-partitioned into the shards starting at `first_shards[n]`."""

    sphere: _UnitBallTransform
    tree: Gnat
    first_shards: np.ndarray

    def shards_of(self, leaves: np.ndarray, ids: np.ndarray) -> pa.Array:
        hashes = (
            extend_hash(ids.view(np.uint64), np.uint64(DEFAULT_SEED)) >> np.uint64(1)
        ).view(np.int64)
        return pa.array(
            self.first_shards[leaves] + hashes % np.diff(self.first_shards)[leaves]
        )

    def deal_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = self.shards_of(
                batch["leaf"].to_numpy(), batch["vec_id"].to_numpy()
            )
            yield batch.drop_columns("leaf").append_column("block", shard_ids)

    def send_home(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return self.deal_rows(_assign_leaves(self.sphere, self.tree, batches))

    def send_elsewhere(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each query to every shard that cannot be pruned, except the one already searched (`block`)."""
        for batch in batches:
            queries = self.sphere.queries(self.sphere.vectors(batch))
            local_shards = batch["block"].to_numpy()
            annuli = self.sphere.annuli(
                queries, batch["lowest"].to_numpy(), batch["highest"].to_numpy()
            )
            for leaf, query_idx in self.tree.visit(
                queries, annuli, np.arange(len(batch))
            ):
                for shard in range(*self.first_shards[leaf : leaf + 2]):
                    routed = batch.drop_columns("block").take(
                        query_idx[local_shards[query_idx] != shard]
                    )
                    yield routed.append_column("block", pa.repeat(shard, len(routed)))


@dataclass(frozen=True)
class ScoreIndex:
    """Sharded index of integer (vec_id, label, vector) rows with unique ids. The `block` column holds the shard id."""

    rows: DataFrame
    crown: _RoutingTree

    @classmethod
    def build(cls, df: DataFrame, shard_rows: int = SHARD_ROWS) -> ScoreIndex:
        """Index all rows. Routing tree leaves with more than `shard_rows` rows are split into multiple shards."""
        df, metrics = materialize_with_metrics(
            df,
            size=F.count("*"),
            width=F.expr("coalesce(max(size(vector)), 0)"),
            square=F.expr(
                "greatest(max(aggregate(vector, 0D, (total, x) -> total + double(x) * x)), 1D)"
            ),
        )
        sphere = _UnitBallTransform(metrics["width"], metrics["square"])
        sample_fraction = min(
            _SAMPLE_PER_SHARD / shard_rows, MAX_SAMPLE / max(metrics["size"], 1), 1
        )
        sample = (
            df.where(uniform(DEFAULT_SEED, "split points", "vec_id") < sample_fraction)
            .toArrow()
            .sort_by("vec_id")
        )
        tree = Gnat.grow(
            sphere.points(sphere.vectors(sample)),
            sample_fraction * shard_rows,
            np.random.default_rng(DEFAULT_SEED),
        )

        with_leaves = materialize(
            df.mapInArrow(
                partial(_assign_leaves, sphere, tree),
                _schema_with_int_column(df, "leaf"),
            )
        )
        ranges = with_leaves.mapInArrow(
            partial(_compute_distance_ranges, sphere, tree), _RANGE_SCHEMA
        ).groupBy("node", "at")
        nodes = tree.inner_nodes()
        for node_id, flat_idx, min_distance, max_distance in ranges.agg(
            F.min("nearest"), F.max("farthest")
        ).collect():
            (
                nodes[node_id].nearest.flat[flat_idx],
                nodes[node_id].farthest.flat[flat_idx],
            ) = (min_distance, max_distance)
        leaf_sizes = dict(with_leaves.groupBy("leaf").count().collect())
        router = _RoutingTree(
            sphere,
            tree,
            sizes_to_offsets(
                [-(-leaf_sizes.get(leaf, 1) // shard_rows) for leaf in tree.leaves]
            ),
        )
        return cls(
            materialize(
                with_leaves.mapInArrow(
                    router.deal_rows, _schema_with_int_column(df, "block")
                )
            ),
            router,
        )

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return (vec_id, window_id, found_id, score, rank) for the top k other rows within each query's score range.

        A query is an index row plus `window_id`, `lowest` and `highest`. Its own shard is searched first, and the k-th
        best score from that shard narrows the annulus used to search the remaining shards.
        """
        key_cols = ["vec_id", "window_id"]
        num_shards = int(self.crown.first_shards[-1])
        search_shard = partial(_search_shard, self.crown.sphere, k, same_label)
        with eager_shuffle_cleanup(queries.sparkSession):
            local_queries = materialize(
                queries.mapInArrow(
                    self.crown.send_home, _schema_with_int_column(queries, "block")
                )
            )
            local_matches = materialize(
                stream_past(
                    self.rows,
                    local_queries,
                    search_shard,
                    _SEARCH_RESULT_SCHEMA,
                    num_shards,
                )
            )
        kth_scores = local_matches.groupBy(*key_cols).agg(
            F.expr(f"if(count(*) = {k}, min(score), NULL) AS reached")
        )
        narrowed = local_queries.join(kth_scores, key_cols, "left").withColumn(
            "lowest", F.greatest("lowest", "reached")
        )
        remote_queries = narrowed.select(local_queries.columns).mapInArrow(
            self.crown.send_elsewhere, local_queries.schema
        )
        matches = local_matches.union(
            stream_past(
                self.rows,
                remote_queries,
                search_shard,
                _SEARCH_RESULT_SCHEMA,
                num_shards,
            )
        )
        rank_window = Window.partitionBy(*key_cols).orderBy(F.desc("score"), "found_id")
        return matches.withColumn("rank", F.row_number().over(rank_window)).where(
            f"rank <= {k}"
        )


def _quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Filter, quantize and deduplicate embeddings. The squared norm check also rejects null or non-finite components."""
    squared_norm_sql = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale}D * x) + 1, 2))"
    )
    return (
        embeddings.where(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm_sql} < {_MAX_SQUARED_NORM}D"
        )
        .groupBy(F.expr("bigint(vec_id) AS vec_id"))
        .agg(
            F.expr(
                f"max(struct(label, transform(embedding, x -> floor({scale}D * x)) AS vector)) AS row"
            )
        )
        .select("vec_id", "row.*")
    )


def _schema_with_int_column(df: DataFrame, col_name: str) -> str:
    """Return the DDL schema of `df` with a long column appended."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in [*df.dtypes, (col_name, "long")]
    )


def _assign_leaves(
    sphere: _UnitBallTransform, tree: Gnat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = tree.place(
            sphere.points(sphere.vectors(batch)), batch["vec_id"].to_numpy()
        )
        yield batch.append_column("leaf", pa.array(leaves))


def _compute_distance_ranges(
    sphere: _UnitBallTransform, tree: Gnat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the distance ranges for one partition, using the task-local copy of the tree."""
    for batch in batches:
        tree.measure(sphere.points(sphere.vectors(batch)), batch["leaf"].to_numpy())
    for node_id, node in enumerate(tree.inner_nodes()):
        flat_idx = np.flatnonzero(np.isfinite(node.nearest))
        ranges = {
            "nearest": node.nearest.flat[flat_idx],
            "farthest": node.farthest.flat[flat_idx],
        }
        yield pa.record_batch(
            {"node": np.full(len(flat_idx), node_id), "at": flat_idx, **ranges}
        )


def _search_shard(
    sphere: _UnitBallTransform,
    k: int,
    same_label: bool,
    shard: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build the shard's subtree and yield each query's top k matches within the shard."""
    vectors = sphere.vectors(shard)
    ids = shard["vec_id"].to_numpy()
    labels = shard["label"].to_numpy()
    points = sphere.points(vectors)
    tree = Gnat.grow(points, LEAF_ROWS, np.random.default_rng(DEFAULT_SEED))
    leaves = tree.place(points, ids)
    tree.measure(points, leaves)
    for batch in batches:
        query_cols = {
            name: np.array(batch[name])
            for name in ("vec_id", "label", "lowest", "highest")
        }
        query_vectors = sphere.vectors(batch)
        queries = sphere.queries(query_vectors)
        top_k = _TopK(len(batch), k)
        annuli = sphere.annuli(queries, query_cols["lowest"], query_cols["highest"])
        for leaf, query_idx in tree.visit(queries, annuli, np.arange(len(batch))):
            members = np.flatnonzero(leaves == leaf)
            scores = (query_vectors[query_idx] @ vectors[members].T).astype(np.int64)
            is_match = (scores >= query_cols["lowest"][query_idx, None]) & (
                scores <= query_cols["highest"][query_idx, None]
            )
            is_match &= (
                query_cols["label"][query_idx, None] == labels[members]
            ) == same_label
            query_pos, member_pos = np.nonzero(
                is_match & (query_cols["vec_id"][query_idx, None] != ids[members])
            )
            filled_idx = top_k.offer(
                query_idx[query_pos],
                ids[members[member_pos]],
                scores[query_pos, member_pos],
            )
            query_cols["lowest"][filled_idx] = top_k.scores[filled_idx, -1]
            annuli[filled_idx] = sphere.annuli(
                queries[filled_idx],
                query_cols["lowest"][filled_idx],
                query_cols["highest"][filled_idx],
            )
        occupied_slots = np.nonzero(top_k.is_taken)
        matches = batch.select(["vec_id", "window_id"]).take(occupied_slots[0])
        yield matches.append_column(
            "found_id", top_k.ids[occupied_slots]
        ).append_column("score", top_k.scores[occupied_slots])


class _TopK:
    """Tracks the running top k matches for each query in a batch."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.ids, self.scores = np.zeros((2, num_queries, k), np.int64)
        self.is_taken = np.zeros((num_queries, k), bool)

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Merge in new candidates and return the indices of the affected queries that now have k matches."""
        affected = np.unique(query_idx)
        query_pos, slot_pos = np.nonzero(self.is_taken[affected])
        existing = (affected[query_pos], slot_pos)
        query_idx, ids, scores = map(
            np.append,
            (query_idx, ids, scores),
            (existing[0], self.ids[existing], self.scores[existing]),
        )
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        order = order[ranks < self.ids.shape[1]]
        ranks = ranks[ranks < self.ids.shape[1]]
        slots = (query_idx[order], ranks)
        self.ids[slots], self.scores[slots], self.is_taken[slots] = (
            ids[order],
            scores[order],
            True,
        )
        return affected[self.is_taken[affected, -1]]
