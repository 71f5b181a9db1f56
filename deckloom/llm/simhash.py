"""Near-duplicate detection using SimHash fingerprints and exact search with vantage-point trees.

Each node splits fingerprints at a Hamming radius around a vantage point. By the triangle inequality, two fingerprints
within `max_distance` of each other cannot have one inside the radius and the other more than `max_distance` beyond it.
Extending the inner branch by that margin therefore keeps every matching pair together in at least one branch, so no
cross-branch comparisons are needed. The upper levels of the tree partition fingerprints into overlapping shards, and
each shard's task builds the remaining levels.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deckloom.functions.draws import DEFAULT_SEED, uniform
from deckloom.llm.batches import to_list_array, flatten_to_numpy
from deckloom.llm.components import label_components, union_components
from deckloom.llm.corpus import document_key, unpack_row, pack_row
from deckloom.operators.reuse import as_lookup, materialize, materialize_with_metrics
from deckloom.operators.skew import Lookup

SHINGLE_SEED = 42
SHARD_SIZE = 16_384
# Each tree is fitted on SAMPLE_PER_SHARD fingerprints per shard, capped at roughly MAX_SAMPLE in total. Above the cap,
# oversized shards are split recursively. Sampling affects only shard balance, never which pairs are found.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 262_144
_LEAF = (0, 0, 0)
_LEAF_SIZE = 256
_VANTAGE_TRIALS = 4


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle counts. Text with fewer
    than `shingle_words` words forms a single shingle, and null or blank text has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text.as_py() or b"", shingle_words)
                for text in texts.cast("binary")
            ],
            pa.int64(),
        )

    return simhash(text)


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning (key, doc_id, fingerprint, component_id, is_leader) for each input row.

    Documents whose fingerprints differ in at most `max_distance` bits are connected. component_id is the smallest
    doc_id in the connected component, or null if all are null. Null and empty texts share a component. The leader is
    the document with that ID, with ties broken by the smallest text hash. Duplicate rows get identical results. Each
    text is hashed in full by a single task, other columns are ignored, and empty input yields no rows.
    """
    members = materialize(
        docs.select(
            F.struct(F.isnull("doc_id").alias("nameless"), document_key()).alias(
                "member"
            ),
            fingerprint("text", shingle_words).alias("node"),
        )
    )

    def find_spanning_edges(shard: pa.Table) -> pa.Table:
        """Return edges that span the shard's connected components. Dense clusters need far fewer edges than pairs."""
        points = np.sort(flatten_to_numpy(shard["points"]))
        roots = np.arange(len(points))
        for left, right in _find_close_pairs(points, max_distance):
            roots = union_components(
                roots, np.searchsorted(points, left), np.searchsorted(points, right)
            )
        return pa.table({"left": points[roots], "right": points}).filter(
            points[roots] != points
        )

    shards = _build_overlapping_shards(members.select("node"), max_distance, shard_size)
    return label_components(
        members, shards.applyInArrow(find_spanning_edges, "left long, right long")
    ).selectExpr(
        "member.key AS key",
        "member.key.doc_id AS doc_id",
        "node AS fingerprint",
        "leader.key.doc_id AS component_id",
        "member = leader AS is_leader",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `group_by_simhash` group: its leader, deduplicated if it occurs more than once.

    The keys to drop are broadcast if their measured size allows, in which case only duplicated leaders are shuffled.
    """
    packed_df = docs.select(document_key(), pack_row())
    key_counts = (
        group_by_simhash(docs, shingle_words, max_distance)
        .groupBy("key", "is_leader")
        .count()
    )
    duplicate_keys = as_lookup(
        key_counts.where("NOT is_leader OR count > 1").drop("count")
    )
    deduplicated_df = packed_df.join(duplicate_keys, "key", "left_anti")
    duplicate_leaders = duplicate_keys.where("is_leader")
    if not duplicate_leaders.isEmpty():
        deduplicated_df = deduplicated_df.union(
            packed_df.join(duplicate_leaders, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return unpack_row(deduplicated_df)


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return (left, right, distance) for all pairs of `fingerprint` values within `max_distance`, with left < right."""

    def search_shard(shard: pa.Table) -> pa.Table:
        pairs = _find_close_pairs(flatten_to_numpy(shard["points"]), max_distance)
        return pa.table(
            list(np.hstack([np.empty((2, 0), np.int64), *pairs])), ["left", "right"]
        )

    shards = _build_overlapping_shards(
        fingerprints.select("fingerprint").dropna(), max_distance, shard_size
    )
    pairs = shards.applyInArrow(search_shard, "left long, right long").distinct()
    return pairs.withColumn(
        "distance", F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    )


@dataclass(frozen=True)
class _VantageSplit:
    vantage: np.int64
    radius: int
    overlap: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = _hamming_distances(points, self.vantage)
        return (
            points[distances <= self.radius + self.overlap],
            points[distances > self.radius],
        )


def _find_best_split(
    points: np.ndarray, overlap: int, rng: np.random.Generator
) -> _VantageSplit | None:
    """Return the split that minimizes comparisons over a few vantage points and all radii, or None if none helps."""
    sample = points[:: -(-len(points) // (4 * _LEAF_SIZE))]
    random_vantages = rng.integers(-(2**63), 2**63, _VANTAGE_TRIALS)
    vantages = np.concatenate([rng.choice(points, _VANTAGE_TRIALS), random_vantages])
    cumulative_counts = np.cumsum(
        [
            np.bincount(_hamming_distances(sample, vantage), minlength=65 + overlap)
            for vantage in vantages
        ],
        1,
    )
    pair_counts = (
        cumulative_counts[:, overlap:] ** 2
        + (len(sample) - cumulative_counts[:, :65]) ** 2
    )
    trial, radius = np.unravel_index(pair_counts.argmin(), pair_counts.shape)
    return (
        _VantageSplit(vantages[trial], int(radius), overlap)
        if pair_counts.min() < 0.98 * len(sample) ** 2
        else None
    )


def _build_overlapping_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> GroupedData:
    """Group distinct fingerprints, as `points` arrays, into one overlapping shard per leaf of the top-level tree."""
    points, metrics = materialize_with_metrics(
        fingerprints.toDF("point").distinct(), count=F.count("*")
    )
    target_rate = SAMPLE_PER_SHARD / shard_size
    sample_rate = min(target_rate, MAX_SAMPLE / max(metrics["count"], 1))
    sample = (
        points.where(uniform(DEFAULT_SEED, "vantage", "point") < sample_rate)
        .toArrow()["point"]
        .to_numpy()
    )
    tree = _build_vp_tree(sample, max_distance)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _route_to_leaves(tree, max_distance, batch["point"].to_numpy())
            )

    shards = points.mapInArrow(route_batches, "shard long, points array<long>")
    return (
        _split_oversized_shards(shards, max_distance, shard_size)
        if sample_rate < target_rate
        else shards
    ).groupBy("shard")


def _split_oversized_shards(
    shards: DataFrame, overlap: int, shard_size: int, level: int = 1
) -> DataFrame:
    """Split each shard larger than twice `shard_size`, using a tree fitted on an executor from a sample of the shard.

    Shards are routed in slices, so no task holds an entire oversized shard. If the sample was capped again, the new
    shards are split recursively. A cluster stays oversized only if it is too dense for any split to save comparisons.
    """

    def fit_tree(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        tree = _build_vp_tree(sample["point"].to_numpy(), overlap)
        return pa.table(
            {
                "shard": [key[0]],
                "size": [key[1]],
                "tree": to_list_array(tree.ravel(), [tree.size]),
            }
        )

    def route_slice(shard_slice: pa.Table, tree_table: pa.Table) -> pa.Table:
        if not len(shard_slice):
            return pa.table({})
        tree = (
            flatten_to_numpy(tree_table["tree"]).reshape(-1, 3)
            if len(tree_table)
            else np.array([_LEAF])
        )
        routed = _route_to_leaves(tree, overlap, shard_slice["point"].to_numpy())
        parent = shard_slice.take(np.zeros(len(routed["shard"]), int))
        return pa.table(routed | {"parent": parent["shard"], "size": parent["size"]})

    shards = materialize(shards)
    sizes = Lookup.of(
        shards.groupBy("shard").agg(F.sum(F.size("points")).alias("size"))
    )
    is_oversized = F.col("size") > 2 * shard_size
    target_rate = F.lit(SAMPLE_PER_SHARD / shard_size)
    if sizes.rows.where(is_oversized).isEmpty():
        return shards
    sample_rate = F.least(target_rate, MAX_SAMPLE / F.col("size"))
    num_slices = F.ceil(F.col("size") / MAX_SAMPLE)
    shards_with_size = sizes.join(shards, "shard", F.col("points"))
    points = shards_with_size.where(is_oversized).select(
        "shard", "size", F.explode("points").alias("point")
    )
    samples = points.where(
        uniform(DEFAULT_SEED, f"vantage {level}", "point") < sample_rate
    ).groupBy("shard", "size")
    trees = samples.applyInArrow(fit_tree, "shard long, size long, tree array<long>")
    child_shards = materialize(
        points.withColumn("slice", F.pmod(F.xxhash64("point"), num_slices))
        .groupBy("shard", "slice")
        .cogroup(
            trees.withColumn(
                "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
            ).groupBy("shard", "slice")
        )
        .applyInArrow(
            route_slice, "shard long, points array<long>, parent long, size long"
        )
    )
    # Node 0 is the root, so points assigned to it were not split at all.
    needs_recursion = (sample_rate < target_rate) & (F.col("shard") > 0)
    child_id = F.xxhash64("parent", "shard").alias("shard")
    resplit_shards = _split_oversized_shards(
        child_shards.where(needs_recursion).select(child_id, "points"),
        overlap,
        shard_size,
        level + 1,
    )
    leaf_shards = child_shards.where(~needs_recursion).select(child_id, "points")
    return (
        shards_with_size.where(~is_oversized)
        .select("shard", "points")
        .union(leaf_shards)
        .union(resplit_shards)
    )


def _build_vp_tree(sample: np.ndarray, overlap: int) -> np.ndarray:
    """Build a tree as breadth-first (vantage, radius, inner child index) rows. The outer child follows the inner."""
    rng = np.random.default_rng(DEFAULT_SEED)
    queue = deque([np.sort(sample)])
    nodes = []
    while queue:
        node_points = queue.popleft()
        if len(node_points) > SAMPLE_PER_SHARD and (
            split := _find_best_split(node_points, overlap, rng)
        ):
            nodes.append((split.vantage, split.radius, len(nodes) + len(queue) + 1))
            queue.extend(split.branches(node_points))
        else:
            nodes.append(_LEAF)
    return np.array(nodes, np.int64)


def _route_to_leaves(
    tree: np.ndarray, overlap: int, points: np.ndarray
) -> dict[str, pa.Array]:
    """Route points through the tree and return the ID (`shard`) and `points` of each leaf reached."""
    stack, leaves = [(0, points)], {}
    while stack:
        node, node_points = stack.pop()
        vantage, radius, inner_child = tree[node]
        if inner_child:
            branches = _VantageSplit(vantage, int(radius), overlap).branches(
                node_points
            )
            stack.extend(
                (child, branch)
                for child, branch in enumerate(branches, int(inner_child))
                if len(branch)
            )
        else:
            leaves[node] = node_points
    leaf_points = list(leaves.values())
    return {
        "shard": pa.array(list(leaves)),
        "points": to_list_array(
            np.concatenate(leaf_points), list(map(len, leaf_points))
        ),
    }


def _find_close_pairs(points: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield all pairs within `max_distance` in two-row arrays of roughly `len(points)` columns. Pairs may repeat."""
    rng = np.random.default_rng(DEFAULT_SEED)
    stack = [points]
    pair_buffer = []
    num_buffered = 0
    while stack:
        node_points = stack.pop()
        if len(node_points) > _LEAF_SIZE and (
            split := _find_best_split(node_points, max_distance, rng)
        ):
            stack.extend(split.branches(node_points))
            continue
        for start in range(0, len(node_points), _LEAF_SIZE):
            chunk = node_points[start : start + _LEAF_SIZE]
            left, right = np.nonzero(
                _hamming_distances(chunk[:, None], node_points) <= max_distance
            )
            pair_buffer.append(
                np.array([chunk[left], node_points[right]])[
                    :, chunk[left] < node_points[right]
                ]
            )
            num_buffered += pair_buffer[-1].shape[1]
            if num_buffered > len(points):
                yield np.hstack(pair_buffer)
                pair_buffer, num_buffered = [], 0
    if pair_buffer:
        yield np.hstack(pair_buffer)


def _hamming_distances(left: np.ndarray, right: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
