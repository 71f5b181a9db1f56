"""A random forest stored as a Parquet table throughout, since fully grown trees are as large as their training data.

Training follows Panda et al., "PLANET: massively parallel learning of tree ensembles with MapReduce", 2009. Large nodes
are split using histograms aggregated by Spark. Once a node is small enough, its rows are shuffled to one task, which
builds and writes that subtree. For scoring, serialized batches of decks are streamed through one tree group (`grove`)
at a time: as many trees, or as much of one tree, as fits in a task. Votes are then summed across groups for each batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED
from deckloom.ml.arrays import (
    from_matrix,
    from_parcel,
    row_slices,
    repartition_into_shards,
    to_numpy,
    serialize_arrays,
)
from deckloom.ml.bins import FeatureBins
from deckloom.ml.gini import LEAF, Histogram, BinnedSample, TreeBuilder
from deckloom.ml.sparse import Examples, SparseRows
from deckloom.operators.blocks import stream_past, replicate_to_blocks
from deckloom.operators.partitions import repartition_fixed
from deckloom.operators.reuse import materialize, materialize_with_metrics
from deckloom.session import run_in_parallel
from deckloom.sources.folders import new_run_folder

NUM_TREES = 400
TREES_PER_GROUP = 50
MAX_SUBTREE_ROWS = 250_000
# Sentinel in `lefts` for a top-tree leaf that links to the subtree whose `root` is that leaf's node ID.
SUBTREE_LINK = -2

_SHARD_DECKS = 250_000
_MAX_CONCURRENT_GROUPS = 4
_NODES_PER_TASK = 1_024
# A feature is dense if it is present in at least one in this many rows.
_DENSE_FEATURE_DIVISOR = 8
_GROVE_NODES = 4_000_000
# Scoring tasks stream decks instead of holding them in memory, so each can process this many shards.
_STREAMED_SHARDS = 16
_TRAVERSALS_PER_BATCH = 2**15
_VALUES_PER_BATCH = 2**20
_STEPS_PER_CHECK = 4
# Votes are fixed-point integers with this scale, so their sum does not depend on the order of the tree groups.
_VOTE_SCALE = 2**40
_SUBTREE_SCHEMA = """tree long, root long, features array<int>, thresholds array<double>, lefts array<int>, gains array<double>,
    leaf_decks array<double>"""
_SHARD_SCHEMA = "salt long, parcel binary"
_PAYLOAD_SCHEMA = "first_row long, parcel binary"
_HISTOGRAM_SCHEMA = "tree long, nodes long, bins long, tallies array<double>"
_SUBTREE_SAMPLE_SCHEMA = "tree long, root long, path long, level long, parcel binary"


@dataclass(frozen=True)
class Forest:
    """A random forest. `pieces` has one row per top tree (a tree's upper levels, with `root` 0) and one per subtree.

    A row's arrays are indexed by node. A vector moves to the child in `lefts`, or to the node after that child if its
    feature exceeds the threshold. `leaf_decks` holds the training deck counts per class, flattened in leaf order.
    """

    pieces: DataFrame

    @classmethod
    def fit(
        cls,
        training_set: Examples,
        trees: int = NUM_TREES,
        seed: int = DEFAULT_SEED,
        subtree_rows: int = MAX_SUBTREE_ROWS,
    ) -> Forest:
        """Train Gini trees of unlimited depth on Poisson bootstrap samples, trying sqrt(n) of the n features per node.

        `subtree_rows` limits the distinct rows that one task holds in memory. It does not affect the resulting trees.
        """
        spark = training_set.rows.sparkSession
        bins = FeatureBins.fit(training_set, seed)

        @F.arrow_udf("array<int>")
        def to_bin_ids(vectors: pa.Array) -> pa.Array:
            binned = bins.of(SparseRows.from_arrow(vectors))
            return pa.ListArray.from_arrays(
                binned.starts, bins.numbers(binned).astype(np.int32)
            )

        binned_df = training_set.rows.select(
            to_bin_ids(F.unwrap_udt("features")).alias("bins"), "target"
        )
        binned_df = binned_df.groupBy("bins", "target").agg(F.count("*").alias("decks"))
        shards_df = repartition_into_shards(
            binned_df, training_set.count, ("bins", "target"), _SHARD_DECKS
        )
        shards_df, metrics = materialize_with_metrics(shards_df, rows=F.count("*"))
        shards_df = shards_df.withColumn(
            "salt", F.shiftrightunsigned(F.xxhash64("bins", "target"), 1)
        )
        trainer = _Nursery(
            bins,
            _find_dense_features(shards_df, metrics["rows"], bins),
            training_set.classes,
            seed,
            subtree_rows,
        )
        shards_df, folder = materialize(
            shards_df.mapInArrow(trainer.pack, _SHARD_SCHEMA)
        ), new_run_folder(spark)

        def train_group(first_tree: int) -> str:
            tree_ids = range(first_tree, min(first_tree + TREES_PER_GROUP, trees))
            trainer.grow(shards_df, tree_ids, training_set.count).write.parquet(
                f"{folder}/{first_tree}"
            )
            return f"{folder}/{first_tree}"

        group_paths = run_in_parallel(
            (partial(train_group, start) for start in range(0, trees, TREES_PER_GROUP)),
            _MAX_CONCURRENT_GROUPS,
        )
        return cls(spark.read.schema(_SUBTREE_SCHEMA).parquet(*group_paths))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forest:
        return cls(spark.read.schema(_SUBTREE_SCHEMA).parquet(folder))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.pieces.write.parquet(folder)

    def with_scores(self, rows: DataFrame, features: str, output_col: str) -> DataFrame:
        """Add a column of class probabilities, averaged over the leaves that each row reaches."""
        tree_stats_df = self.pieces.groupBy("tree").agg(
            F.expr("sum(size(lefts)) AS nodes"),
            F.expr(
                f"sum(size(leaf_decks)) DIV sum(size(lefts) - size(array_remove(lefts, {LEAF}))) AS classes"
            ),
        )
        num_trees, max_nodes, num_classes = tree_stats_df.selectExpr(
            "max(tree) + 1", "max(nodes)", "max(classes)"
        ).first()
        trees_per_group = min(max(_GROVE_NODES // max_nodes, 1), TREES_PER_GROUP)
        num_parts = -(-max_nodes // _GROVE_NODES)
        num_groups = -(-num_trees // trees_per_group) * num_parts
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        rows, metrics = materialize_with_metrics(
            rows.withColumn("_row", F.monotonically_increasing_id()), count=F.count("*")
        )
        num_shards = metrics["count"] // _SHARD_DECKS + 1
        num_shards = max(
            -(-num_shards // _STREAMED_SHARDS),
            min(num_shards, -(-parallelism // num_groups)),
        )

        # Each part of a tree gets the top tree and some of its subtrees. A task scores one shard with one tree group.
        part = F.expr(
            f"explode(if(root = 0, sequence(0, {num_parts - 1}), array(pmod(hash(root), {num_parts}))))"
        )
        model_df = self.pieces.drop("gains").withColumn("part", part)
        model_df = model_df.withColumn(
            "grove", F.expr(f"tree DIV {trees_per_group} * {num_parts} + part")
        )
        payloads_df = rows.select(
            "_row", F.unwrap_udt(features).alias("vector")
        ).mapInArrow(_pack_vectors, _PAYLOAD_SCHEMA)
        sharded_df = payloads_df.withColumn(
            "shard", F.pmod(F.xxhash64("first_row"), num_shards)
        )
        sides = (
            model_df.withColumn("shard", replicate_to_blocks(num_shards)),
            sharded_df.withColumn("grove", replicate_to_blocks(num_groups)),
        )
        sides = (
            side.withColumn("block", F.col("shard") * num_groups + F.col("grove"))
            for side in sides
        )
        votes = stream_past(
            *sides,
            partial(_predict_votes, num_classes),
            _PAYLOAD_SCHEMA,
            num_shards * num_groups,
        )
        votes = repartition_fixed(votes, "first_row").groupBy("first_row")
        vote_totals_df = votes.applyInArrow(
            lambda payloads: _sum_votes(payloads), "_row long, votes array<long>"
        )
        probabilities = F.expr(
            "transform(votes, own -> own / aggregate(votes, 0L, (total, vote) -> total + vote))"
        )
        return rows.join(
            vote_totals_df.select("_row", probabilities.alias(output_col)), "_row"
        ).drop("_row")

    def importances(self, width: int) -> np.ndarray:
        """Return feature importances as the mean decrease in impurity, normalized per tree."""
        splits_df = self.pieces.selectExpr(
            "tree", "inline(arrays_zip(features, gains))"
        ).where("gains > 0")
        gains_df = splits_df.groupBy("tree", "features").agg(
            F.sum("gains").alias("gain")
        )
        normalized_df = gains_df.withColumn(
            "share", F.col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
        )
        features, totals = map(
            to_numpy, normalized_df.groupBy("features").sum("share").toArrow().columns
        )
        return np.bincount(features, totals / totals.sum(), width)


@dataclass(frozen=True)
class _Nursery:
    """Trains tree groups on shards of distinct (bins, target) rows, weighted by their `decks` count."""

    bins: FeatureBins
    common: np.ndarray
    classes: int
    seed: int
    subtree_rows: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize a shard into a single row for `grow`, using the salt of its first row."""
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            row_indices = np.arange(len(table)).repeat(
                table["bins"].combine_chunks().value_lengths().to_numpy()
            )
            sample = BinnedSample(
                row_indices,
                _flatten_to_numpy(table["bins"]),
                to_numpy(table["target"]),
                to_numpy(table["decks"]),
            )
            payload = _serialize_sample(sample.with_grid(self.bins, self.common))
            yield pa.record_batch(
                {"salt": [table["salt"][0].as_py()], "parcel": [payload]}
            )

    def grow(self, shards_df: DataFrame, trees: range, decks: int) -> DataFrame:
        """Train the given trees and return their `pieces` rows. Only the top trees are held on the driver."""
        # Trees that each fit in one task share a single empty root, so it is serialized only once.
        top_trees = dict.fromkeys(
            trees, TreeBuilder(self.bins, (self.seed,), np.zeros(self.classes + 1))
        )
        if decks > self.subtree_rows:
            shards_df = materialize(
                shards_df.mapInArrow(
                    partial(self._keep_draws, trees), f"{_SHARD_SCHEMA}, drawn binary"
                )
            )
            root_counts_df = shards_df.mapInArrow(
                partial(self._tally_roots, trees), "tree long, tallies array<double>"
            )
            totals = (
                root_counts_df.groupBy("tree")
                .agg(_sum_elementwise("tallies", self.classes + 1))
                .collect()
            )
            top_trees = {
                tree: TreeBuilder(self.bins, (self.seed, tree), np.array(total))
                for tree, total in sorted(totals)
            }
        while trees_to_split := {
            tree: top
            for tree, top in top_trees.items()
            if (top.is_open() & self._is_large(top)).any()
        }:
            self._split_level(shards_df, trees_to_split)

        samples_df = repartition_fixed(
            shards_df.mapInArrow(
                partial(self._deal, top_trees), _SUBTREE_SAMPLE_SCHEMA
            ),
            "tree",
            "root",
        )
        subtrees_df = samples_df.groupBy("tree", "root").applyInArrow(
            lambda samples: self._finish(samples), _SUBTREE_SCHEMA
        )
        top_tables = [
            _subtree_to_table(tree, 0, top, ~self._is_large(top))
            for tree, top in top_trees.items()
            if self._is_large(top)[0]
        ]
        return (
            subtrees_df.union(
                shards_df.sparkSession.createDataFrame(pa.concat_tables(top_tables))
            )
            if top_tables
            else subtrees_df
        )

    def _is_large(self, top: TreeBuilder) -> np.ndarray:
        """Flag nodes too large for one task. These can always be split, as equal vectors use at most one row per class."""
        return top.tallies[:, -1] > max(self.subtree_rows, self.classes)

    def _split_level(
        self, shards_df: DataFrame, top_trees: Mapping[int, TreeBuilder]
    ) -> None:
        def find_best_splits(histogram_table: pa.Table) -> pa.Table:
            tree = histogram_table["tree"][0].as_py()
            return pa.table(
                _histogram_to_batch(
                    tree, top_trees[tree].best_splits(self._cells(histogram_table))
                )
            )

        histogram_df = shards_df.mapInArrow(
            partial(self._tally_level, top_trees), _HISTOGRAM_SCHEMA
        )
        histogram_df = histogram_df.groupBy("tree", "nodes", "bins").agg(
            _sum_elementwise("tallies", self.classes + 1)
        )
        task_groups = histogram_df.withColumn(
            "task", F.expr(f"nodes DIV {_NODES_PER_TASK}")
        ).groupBy("tree", "task")
        splits = task_groups.applyInArrow(find_best_splits, _HISTOGRAM_SCHEMA).toArrow()
        for tree, top in top_trees.items():
            top.split(self._cells(splits.filter(to_numpy(splits["tree"]) == tree)))

    def _cells(self, rows: pa.Table) -> Histogram:
        rows = rows.sort_by([("nodes", "ascending"), ("bins", "ascending")])
        counts = _flatten_to_numpy(rows["tallies"]).reshape(-1, self.classes + 1)
        return Histogram(to_numpy(rows["nodes"]), to_numpy(rows["bins"]), counts)

    def _keep_draws(
        self, trees: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Cache each shard's bootstrap weights in `drawn`. Resampling on every pass would cost more than the histograms."""
        for shard in (
            batch.take([row]) for batch in batches for row in range(len(batch))
        ):
            weights_by_tree = {
                tree: _downcast(sample.decks)
                for tree, sample in self._draws(trees, [shard])
            }
            yield shard.append_column(
                "drawn",
                pa.array(
                    [serialize_arrays(np.array(trees), *weights_by_tree.values())]
                ),
            )

    def _draws(
        self, trees: Iterable[int], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, BinnedSample]]:
        """Yield a bootstrap sample per shard and tree, seeded by the shard's salt. Out-of-bag rows have zero weight."""
        for batch, row in (
            (batch, row) for batch in batches for row in range(len(batch))
        ):
            full_sample = self._unpack([batch["parcel"][row]])
            cached_weights = {}
            if "drawn" in batch.column_names:
                tree_ids, *tree_weights = from_parcel(batch["drawn"][row])
                cached_weights = dict(zip(tree_ids.tolist(), tree_weights))
            for tree in trees:
                rng = np.random.default_rng(
                    [batch["salt"][row].as_py(), self.seed, tree]
                )
                weights = cached_weights.get(tree)
                while weights is None or not weights.any():
                    weights = rng.poisson(full_sample.decks)
                yield tree, replace(full_sample, decks=weights)

    def _unpack(self, payloads: Iterable[pa.BinaryScalar]) -> BinnedSample:
        row_lengths, bins, targets, weights, dense_bins = map(
            np.concatenate, zip(*map(from_parcel, payloads))
        )
        row_indices = np.arange(len(row_lengths)).repeat(row_lengths)
        return BinnedSample(
            row_indices,
            bins.astype(np.int64),
            targets,
            weights.astype(np.float64),
            self.common,
            dense_bins,
        )

    def _tally_roots(
        self, trees: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tree, sample in self._draws(trees, batches):
            yield pa.record_batch(
                {"tree": [tree], "tallies": [sample.total(self.classes)]}
            )

    def _tally_level(
        self, top_trees: Mapping[int, TreeBuilder], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tree, sample in self._draws(top_trees, batches):
            top = top_trees[tree]
            yield _histogram_to_batch(
                tree,
                top.cells(
                    sample, top.locate(sample), top.is_open() & self._is_large(top)
                ),
            )

    def _deal(
        self, top_trees: Mapping[int, TreeBuilder], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition each bootstrap sample by top-tree leaf, emitting one serialized row per leaf that fits in a task."""
        for tree, sample in self._draws(top_trees, batches):
            top = top_trees[tree]
            nodes, sample = top.locate(sample).take(
                np.flatnonzero(sample.decks > 0)
            ), sample.where(sample.decks > 0)
            roots = np.flatnonzero(
                (np.bincount(nodes, minlength=len(top.lefts)) > 0)
                & ~self._is_large(top)
            )
            yield pa.record_batch(
                {
                    "tree": np.full(len(roots), tree),
                    "root": roots,
                    "path": top.paths[roots].astype(np.int64),
                    "level": top.levels[roots],
                    "parcel": pa.array(
                        [
                            _serialize_sample(subset)
                            for subset in _divide(sample, nodes, roots)
                        ],
                        pa.binary(),
                    ),
                }
            )

    def _finish(self, samples: pa.Table) -> pa.Table:
        tree, root, path, level = (
            samples[name][0].as_py() for name in ("tree", "root", "path", "level")
        )
        sample = self._unpack(samples["parcel"])
        subtree = TreeBuilder(
            self.bins, (self.seed, tree), sample.total(self.classes), path, level
        )
        subtree.finish(sample)
        return _subtree_to_table(tree, root, subtree)


def _find_dense_features(rows: DataFrame, count: int, bins: FeatureBins) -> np.ndarray:
    bin_ids, bin_counts = map(
        to_numpy,
        rows.select(F.explode("bins")).groupBy("col").count().toArrow().columns,
    )
    return np.flatnonzero(
        np.bincount(bins.features[bin_ids], bin_counts) * _DENSE_FEATURE_DIVISOR
        >= count
    )


def _serialize_sample(sample: BinnedSample) -> bytes:
    arrays = (
        np.bincount(sample.owners, minlength=len(sample)),
        sample.bins,
        sample.targets,
        sample.decks,
    )
    return serialize_arrays(*map(_downcast, arrays), sample.grid)


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _divide(
    sample: BinnedSample, nodes: np.ndarray, selected_nodes: np.ndarray
) -> Iterator[BinnedSample]:
    """Yield the subset of `sample` assigned to each of `selected_nodes`."""
    index_map = np.empty(len(sample), np.int64)
    for rows, entries in zip(
        _find_key_indices(nodes, selected_nodes),
        _find_key_indices(nodes[sample.owners], selected_nodes),
    ):
        index_map[rows] = np.arange(len(rows))
        row_indices = index_map[sample.owners[entries]]
        dense_bins = sample.grid.take(rows, axis=0)
        yield BinnedSample(
            row_indices,
            sample.bins[entries],
            sample.targets[rows],
            sample.decks[rows],
            sample.common,
            dense_bins,
        )


def _subtree_to_table(
    tree: int, root: int, builder: TreeBuilder, has_subtree: np.ndarray | bool = False
) -> pa.Table:
    left_children = np.where(
        (builder.lefts == LEAF) & has_subtree, SUBTREE_LINK, builder.lefts
    )
    arrays = {
        "features": builder.bins.features[builder.cuts].astype(np.int32),
        "thresholds": builder.bins.tops[builder.cuts],
        "lefts": left_children.astype(np.int32),
        "gains": builder.gains(),
        "leaf_decks": builder.tallies[left_children == LEAF, :-1].ravel(),
    }
    return pa.table(
        {
            "tree": [tree],
            "root": [root],
            **{name: from_matrix(array[None]) for name, array in arrays.items()},
        }
    )


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = SparseRows.from_arrow(batch["vector"])
        row_lengths = np.diff(vectors.starts)
        width = np.array(vectors.width)
        yield _to_payload_row(
            batch["_row"].to_numpy(),
            row_lengths,
            vectors.columns,
            vectors.values,
            width,
        )


def _to_payload_row(rows: np.ndarray, *arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"first_row": rows[:1], "parcel": [serialize_arrays(rows, *arrays)]}
    )


def _predict_votes(
    classes: int, grove: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each vector's class votes over a tree group. Paths leading to another group's subtree cast no vote here."""
    left_children = _flatten_to_numpy(grove["lefts"])
    node_counts = grove["lefts"].combine_chunks().value_lengths().to_numpy()
    trees = to_numpy(grove["tree"])
    roots = to_numpy(grove["root"])
    offsets = node_counts.cumsum() - node_counts
    used_features = np.unique(features := _flatten_to_numpy(grove["features"]))
    feature_indices = np.searchsorted(used_features, features).astype(np.int32)
    # Terminal nodes point to themselves, so traversal stops there.
    children = np.where(
        left_children >= 0,
        left_children + offsets.repeat(node_counts),
        np.arange(len(left_children)),
    )
    thresholds = np.where(
        left_children >= 0, _flatten_to_numpy(grove["thresholds"]), np.inf
    )
    top_offsets = dict(zip(trees[roots == 0], offsets[roots == 0]))
    for tree, root, offset in zip(
        trees[roots > 0], roots[roots > 0], offsets[roots > 0]
    ):
        children[top_offsets[tree] + root] = offset

    class_counts = _flatten_to_numpy(grove["leaf_decks"]).reshape(-1, classes)
    votes = np.zeros((len(class_counts) + 1, classes), np.int64)
    votes[1:] = np.round(
        _VOTE_SCALE * class_counts / class_counts.sum(axis=1, keepdims=True)
    )
    # The top tree is replicated to every part, so its leaves vote only in the first part.
    has_vote = (left_children == LEAF) & (
        (roots > 0) | (to_numpy(grove["part"]) == 0)
    ).repeat(node_counts)
    vote_indices = (left_children == LEAF).cumsum(dtype=np.int32) * has_vote

    def traverse_trees(vectors: SparseRows) -> np.ndarray:
        values = vectors.dense(used_features).ravel()
        end_nodes = offsets[roots == 0].repeat(len(vectors))
        nodes = end_nodes
        active = np.arange(len(end_nodes))
        row_offsets = np.tile(
            np.arange(len(vectors)) * len(used_features), len(top_offsets)
        )
        while len(active):
            for _ in range(_STEPS_PER_CHECK):
                prev_nodes = nodes
                nodes = children.take(nodes) + (
                    values.take(row_offsets + feature_indices.take(nodes))
                    > thresholds.take(nodes)
                )
            end_nodes[active], moved = nodes, np.flatnonzero(nodes != prev_nodes)
            nodes = nodes.take(moved)
            active = active.take(moved)
            row_offsets = row_offsets.take(moved)
        return (
            votes.take(vote_indices.take(end_nodes), axis=0)
            .reshape(len(top_offsets), -1, classes)
            .sum(axis=0)
        )

    chunk_size = max(
        min(
            _TRAVERSALS_PER_BATCH // len(top_offsets),
            _VALUES_PER_BATCH // len(used_features),
        ),
        1,
    )
    for row_ids, row_lengths, columns, values, width in (
        from_parcel(payload) for batch in batches for payload in batch["parcel"]
    ):
        vectors = SparseRows(
            np.append(0, row_lengths.cumsum()), columns, values, int(width)
        )
        yield _to_payload_row(
            row_ids,
            np.vstack(
                [
                    traverse_trees(vectors[chunk])
                    for chunk in row_slices(len(row_ids), chunk_size)
                ]
            ),
        )


def _sum_votes(payloads: pa.Table) -> pa.Table:
    row_ids, total = from_parcel(payloads["parcel"][0])
    total = sum((from_parcel(payload)[1] for payload in payloads["parcel"][1:]), total)
    return pa.table({"_row": row_ids, "votes": from_matrix(total)})


def _sum_elementwise(array_col: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(array_col)[i]) for i in range(size))).alias(array_col)


def _histogram_to_batch(tree: int, histogram: Histogram) -> pa.RecordBatch:
    columns = histogram._asdict() | {"tallies": from_matrix(histogram.tallies)}
    return pa.record_batch({"tree": np.full(len(histogram.nodes), tree), **columns})


def _find_key_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> list[np.ndarray]:
    """Return the indices in `keys` of each lookup key. Downcasting lets small integers be sorted in linear time."""
    order = _downcast(keys).argsort(kind="stable")
    return [
        order[start:end]
        for start, end in zip(
            *np.searchsorted(keys[order], [lookup_keys, lookup_keys + 1])
        )
    ]


def _flatten_to_numpy(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy()
