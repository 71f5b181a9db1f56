"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH, with every candidate pair verified.

Exact duplicates are merged first. Each distinct vector is then hashed to one cell per table and compared with the
buckets it probes. A pair is counted only in the first table where it collides, so tasks can return edge counts and
spanning edges instead of pairs. Tables run sequentially, so only one shuffled copy of the vectors is on disk at a time.

To handle skew, a hot cell is split into blocks and each block pair is compared in its own task. Hot cells mostly hold
near-duplicates. Vectors within half the threshold angle of a hot cell's centroid form its core. They all match by the
triangle inequality, so they are only compared with vectors outside the core. Vectors that merely share a direction also
cause hot cells. Those are split by adding polytopes, with more tables to preserve recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED
from deckloom.llm.batches import flatten_to_numpy, matrix_to_list_array
from deckloom.llm.components import label_components, union_components
from deckloom.llm.corpus import sql_let
from deckloom.llm.polytopes import CrossPolytopeHash, Signatures
from deckloom.operators.reuse import as_lookup, materialize, eager_shuffle_cleanup
from deckloom.operators.skew import salted_join

# Only the largest hot cells get a core. The rest are compared block by block, with the same result.
MAX_CORES = 256
_MIN_BLOCK_SIZE = 128
_PAIR_BATCH_SIZE = 2**20
_NO_CORE = -1
_TRIAL_TABLES = 4
_IS_VALID_EMBEDDING_SQL = """forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"""
_DIGEST_SQL = "named_struct('high', xxhash64(embedding), 'low', xxhash64(1, embedding))"


def group_similar_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    num_probes: int = 4,
    cell_size: int = 2_048,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every input row of `vec_id` and `embedding`.

    Rows match if their double-precision cosine similarity is at least `threshold`. A pair exactly at the threshold is
    found with probability `recall` regardless of row count, and closer pairs almost surely. `cell_size` bounds the
    average number of vectors per cell. n_links counts the other rows matched directly, and component_id is the smallest
    vec_id in the connected component, or null if all are null. `kept` is true if that is the row's own id.

    Null, empty and zero vectors, and those with a null or non-finite value, match nothing. Vectors of different
    dimensions never match. Duplicate rows match each other and get identical results. Other columns are ignored
    regardless of name, and empty input returns no rows.
    """
    cleaned_df = vectors_df.selectExpr(
        "vec_id", f"if({_IS_VALID_EMBEDDING_SQL}, embedding, NULL) AS embedding"
    )
    row_count = cleaned_df.count()
    make_hasher = partial(
        CrossPolytopeHash.tuned,
        row_count / cell_size,
        threshold,
        recall,
        num_probes,
        seed,
    )
    hasher = make_hasher()
    block_size = max(4 * row_count >> hasher.cell_bits, _MIN_BLOCK_SIZE)
    valid_df = cleaned_df.select("embedding").where("embedding IS NOT NULL")
    with eager_shuffle_cleanup(vectors_df.sparkSession):
        centroids = _find_hot_cell_centroids(valid_df, hasher, block_size)
        core_id = _assign_core(centroids, threshold)
        if centroids:
            hasher = select_cheapest_hashing(
                valid_df.where(core_id == _NO_CORE), make_hasher, block_size
            )
        nodes_df = _build_signature_nodes(valid_df, hasher, core_id)
        hot_cells_df = _find_hot_cells(nodes_df, block_size)
        matches = [
            _search_table(nodes_df, hot_cells_df, table_idx, num_probes, threshold)
            for table_idx in range(hasher.tables)
        ]
    core_nodes_df = nodes_df.where(F.col("core") != _NO_CORE).select(
        "node", "core", "copies"
    )
    core_stats_df = core_nodes_df.groupBy("core").agg(
        F.sum("copies").alias("core_rows"), F.min("node").alias("root")
    )
    matches.append(
        core_nodes_df.join(F.broadcast(core_stats_df), "core").selectExpr(
            "node", "core_rows - copies", "root"
        )
    )
    matches = reduce(DataFrame.union, matches)
    link_counts_df = (
        nodes_df.select("digest", "node", "copies")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr("digest", "node", "coalesce(links, 0) + copies - 1 AS n_links")
    )
    members_df = cleaned_df.selectExpr(
        "struct(vec_id IS NULL AS nameless, vec_id) AS member",
        f"if(embedding IS NULL, NULL, {_DIGEST_SQL}) AS digest",
    )
    members_df = salted_join(
        members_df, link_counts_df, "digest", F.col("member")
    ).drop("digest")
    edges_df = matches.where("node != root").selectExpr("node AS left", "root AS right")
    return label_components(members_df, edges_df).selectExpr(
        "member.vec_id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "leader.vec_id AS component_id",
        "member = leader AS kept",
    )


def select_cheapest_hashing(
    df: DataFrame, make_hasher: Callable[..., CrossPolytopeHash], block_size: int
) -> CrossPolytopeHash:
    """Add polytopes while the reduction in block pairs outweighs the extra tables needed to preserve recall."""
    best = make_hasher()
    best_cost = best.tables * estimate_replication_factor(df, best, block_size)
    while (candidate := make_hasher(best.extra + 1)).tables < best_cost:
        if (
            cost := candidate.tables
            * estimate_replication_factor(df, candidate, block_size)
        ) >= best_cost:
            break
        best, best_cost = candidate, cost
    return best


def estimate_replication_factor(
    vectors_df: DataFrame, hasher: CrossPolytopeHash, block_size: int
) -> float:
    """Estimate the average number of block pairs that a distinct `embedding` is replicated to per table."""
    cells = F.explode(
        _lsh_signature(replace(hasher, tables=_TRIAL_TABLES))["cells"]
    ).alias("cell")
    cell_sizes_df = (
        vectors_df.select(F.xxhash64("embedding"), cells)
        .distinct()
        .groupBy("cell")
        .count()
    )
    return cell_sizes_df.selectExpr(
        f"coalesce(sum(count * ceil(count / {block_size})) / sum(count), 1)"
    ).first()[0]


def _build_signature_nodes(
    valid_df: DataFrame, hasher: CrossPolytopeHash, core_id: Column
) -> DataFrame:
    """Deduplicate the vectors and add a node id, digest, copy count, core id and LSH signatures to each."""
    distinct_df = valid_df.groupBy("embedding").agg(F.count("*").alias("copies"))
    return materialize(
        distinct_df.withColumns(
            {"signature": _lsh_signature(hasher), "core": core_id}
        ).selectExpr(
            "monotonically_increasing_id() AS node",
            f"{_DIGEST_SQL} AS digest",
            "* EXCEPT (signature)",
            "signature.*",
        )
    )


def _lsh_signature(hasher: CrossPolytopeHash) -> Column:
    """Return a struct of each vector's cell per table and its probe buckets, flattened in table order."""

    @F.arrow_udf("cells array<long>, probes array<byte>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        cells = np.empty((len(embeddings), hasher.tables), np.int64)
        probes = np.empty((len(embeddings), hasher.tables * hasher.probes), np.int8)
        for mask, unit_vectors in _normalize_by_dimension(embeddings):
            signatures = hasher.sign(unit_vectors)
            cells[mask], probes[mask] = signatures.cells, signatures.probes.reshape(
                len(unit_vectors), -1
            )
        return pa.StructArray.from_arrays(
            [matrix_to_list_array(cells), matrix_to_list_array(probes)],
            ["cells", "probes"],
        )

    return compute_signatures("embedding")


def _find_hot_cell_centroids(
    valid_df: DataFrame, hasher: CrossPolytopeHash, block_size: int
) -> list[np.ndarray]:
    """Return the normalized centroid of the distinct vectors in each of one table's largest hot cells."""
    hashed_df = valid_df.withColumn(
        "cell", _lsh_signature(replace(hasher, tables=1))["cells"][0]
    )
    cell_sizes_df = hashed_df.groupBy("cell").agg(
        F.count_distinct(F.xxhash64("embedding")).alias("size")
    )
    hot_cells = cell_sizes_df.where(F.col("size") > block_size).orderBy(
        F.desc("size"), "cell"
    )
    hot_cells = [row.cell for row in hot_cells.limit(MAX_CORES).collect()]
    if not hot_cells:
        return []
    unit_sql = sql_let(
        "transform(embedding, x -> x / norm)",
        norm="aggregate(embedding, 0D, (norm, x) -> hypot(norm, x))",
    )
    cell_sums = (
        hashed_df.where(F.col("cell").isin(hot_cells))
        .distinct()
        .selectExpr("cell", f"posexplode({unit_sql}) AS (axis, value)")
        .groupBy("cell", "axis")
        .agg(F.sum("value").alias("total"))
        .groupBy("cell")
        .agg(F.expr("sort_array(collect_list(struct(axis, total))).total"))
    )
    cell_sums = dict(cell_sums.collect())
    return [
        np.array(cell_sums[cell]) / np.linalg.norm(cell_sums[cell])
        for cell in hot_cells
    ]


def _assign_core(centroids: list[np.ndarray], threshold: float) -> Column:
    """Return the index of the first centroid whose core contains each vector, or `_NO_CORE`."""
    # Cosine of half the threshold angle, with a margin for rounding error.
    min_similarity = math.sqrt((1 + threshold) / 2) + 1e-9

    @F.arrow_udf("int")
    def find_core_ids(embeddings: pa.Array) -> pa.Array:
        core_ids = np.full(len(embeddings), _NO_CORE, np.int32)
        for mask, unit_vectors in _normalize_by_dimension(embeddings):
            if indices := [
                i
                for i, centroid in enumerate(centroids)
                if len(centroid) == unit_vectors.shape[1]
            ]:
                in_core = (
                    unit_vectors @ np.array([centroids[i] for i in indices]).T
                    >= min_similarity
                )
                core_ids[mask] = np.where(
                    in_core.any(axis=1),
                    np.array(indices)[in_core.argmax(axis=1)],
                    _NO_CORE,
                )
        return pa.array(core_ids)

    return find_core_ids("embedding") if centroids else F.lit(_NO_CORE)


def _find_hot_cells(nodes_df: DataFrame, block_size: int) -> DataFrame:
    """Return the cells in any table that exceed `block_size`, with their largest core and block counts."""
    return as_lookup(
        nodes_df.select(F.explode("cells").alias("cell"), "core")
        .groupBy("cell", "core")
        .count()
        .groupBy("cell")
        .agg(
            F.sum("count").alias("total"),
            F.expr(f"max(if(core = {_NO_CORE}, NULL, struct(count, core))) AS top"),
        )
        .where(F.col("total") > block_size)
        .selectExpr(
            "cell",
            "top.core AS main_core",
            f"ceil(coalesce(top.count, 0) / {block_size}) AS core_blocks",
            f"greatest(ceil((total - coalesce(top.count, 0)) / {block_size}), 1) AS loose_blocks",
        )
    )


def _search_table(
    nodes_df: DataFrame,
    hot_cells_df: DataFrame,
    table_idx: int,
    num_probes: int,
    threshold: float,
) -> DataFrame:
    """Return (node, links, root) for pairs that first collide in this table. Later tables' signatures are not shuffled."""
    hashed_df = nodes_df.select(
        F.col("cells")[table_idx].alias("cell"),
        "node",
        "copies",
        "core",
        "embedding",
        F.slice("cells", 1, table_idx + 1).alias("cells"),
        F.slice("probes", 1, (table_idx + 1) * num_probes).alias("probes"),
    )
    return materialize(
        _replicate_to_block_pairs(hashed_df, hot_cells_df)
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda group: _verify_candidates(group, table_idx, threshold),
            "node long, links long, root long",
        )
    )


def _replicate_to_block_pairs(
    hashed_df: DataFrame, hot_cells_df: DataFrame
) -> DataFrame:
    """Replicate each vector to every block pair (cell, low, high) that it belongs to.

    The blocks of a cell's largest core are numbered after its other blocks and are never paired with each other.
    """
    block_sql = "if(core <=> main_core, loose_blocks + pmod(hash(node), core_blocks), pmod(hash(node), loose_blocks))"
    partners_sql = "explode(sequence(0, loose_blocks + if(core <=> main_core, 0, core_blocks) - 1))"
    return (
        hashed_df.join(hot_cells_df, "cell", "left")
        .fillna({"core_blocks": 0, "loose_blocks": 1})
        .selectExpr(
            *hashed_df.columns, f"{block_sql} AS block", f"{partners_sql} AS partner"
        )
        .selectExpr(
            *hashed_df.columns,
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _verify_candidates(group: pa.Table, table_idx: int, threshold: float) -> pa.Table:
    """Verify the pairs this task owns and return each matched vector's matching row count and local component root."""
    node_ids, copies, core_ids, block_ids = (
        group[name].to_numpy() for name in ("node", "copies", "core", "block")
    )
    is_self_join = group["low"][0] == group["high"][0]
    unit_vectors = _l2_normalize(group["embedding"])
    shape = (len(node_ids), table_idx + 1)
    signatures = Signatures(
        flatten_to_numpy(group["cells"]).reshape(shape),
        flatten_to_numpy(group["probes"]).reshape(*shape, -1),
    )
    link_counts = np.zeros(len(node_ids), np.int64)
    roots = np.arange(len(node_ids))
    for query_idx, match_idx in _find_similar_pairs(
        unit_vectors, signatures.probes[:, table_idx], threshold
    ):
        is_owned = (core_ids[query_idx] != core_ids[match_idx]) | (
            core_ids[query_idx] == _NO_CORE
        )
        is_owned &= is_self_join | (block_ids[query_idx] != block_ids[match_idx])
        is_owned &= (query_idx < match_idx) | ~signatures.visits(
            match_idx, query_idx, table_idx
        )
        query_idx = query_idx[is_owned]
        match_idx = match_idx[is_owned]
        for prev_table_idx in range(table_idx):
            is_new = ~signatures.meet(query_idx, match_idx, prev_table_idx)
            query_idx = query_idx[is_new]
            match_idx = match_idx[is_new]
        np.add.at(link_counts, query_idx, copies[match_idx])
        np.add.at(link_counts, match_idx, copies[query_idx])
        roots = union_components(roots, query_idx, match_idx)
    return pa.table(
        {"node": node_ids, "links": link_counts, "root": node_ids[roots]}
    ).filter(link_counts > 0)


def _find_similar_pairs(
    unit_vectors: np.ndarray, probes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of (probing vector, bucket member) indices with cosine similarity of at least `threshold`."""
    for bucket in np.unique(probes[:, 0]):
        members, queries = (
            np.flatnonzero(probes[:, 0] == bucket),
            np.nonzero(probes == bucket)[0],
        )
        batch_size = max(_PAIR_BATCH_SIZE // len(members), 1)
        for batch in (
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        ):
            left, right = np.nonzero(
                (unit_vectors[batch] @ unit_vectors[members].T >= threshold)
                & (batch[:, None] != members)
            )
            if len(left):
                yield batch[left], members[right]


def _normalize_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, _l2_normalize(embeddings.filter(dims == dim))


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors of equal dimension to unit length. Dividing by the largest magnitude first prevents overflow."""
    matrix = flatten_to_numpy(embeddings).reshape(len(embeddings), -1).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
