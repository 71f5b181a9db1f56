"""Conversions between DataFrames and NumPy, for processing vector columns in tasks and building small result tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckloom.functions.draws import DEFAULT_SEED, shuffle_key
from deckloom.sources.folders import get_checkpoint_folder

# A shard below the minimum costs more to schedule than to compute; one above the maximum strains a task's memory.
MIN_SHARD_ROWS = 1_000
MAX_SHARD_ROWS = 250_000
# Up to this many partial results are summed on the driver; more are first combined on the executors.
MAX_DIRECT_PARTIALS = 64
PARTIALS_PER_TASK = 24
_ADVANCES_PER_CHECKPOINT = 25

# One Arrow batch as arrays keyed by column name: 2-D for vector columns, 1-D for all others.
Block = dict[str, np.ndarray]


class CachedBlocks:
    """Rows cached on the executors as NumPy blocks, for iterative training.

    Each pass sends the model to the executors and returns a model-sized aggregate, so rows are never moved. The
    blocks are stored in an RDD because repeating the DataFrame-to-Arrow conversion would dominate every pass.
    """

    def __init__(self, blocks: RDD[Block], is_reused: bool = True) -> None:
        self._cached = [
            blocks.persist(StorageLevel.MEMORY_AND_DISK) if is_reused else blocks
        ]
        self._advances = 0
        self.shards = blocks.getNumPartitions()

    def sum(self, block_fn: Callable[[Block], Any]) -> Any:
        """Sum `block_fn` over all blocks, or return None if empty. Tuples add element-wise; lists concatenate."""
        partials = self._cached[-1].mapPartitions(
            lambda shard: [sum_partials(map(block_fn, shard))]
        )
        sum_on_driver = self.shards <= MAX_DIRECT_PARTIALS
        total = (
            sum_partials(partials.collect())
            if sum_on_driver
            else partials.treeAggregate(None, _add, _add, depth=3)
        )
        self.release(keep=1)
        return total

    def conclude(
        self, block_fn: Callable[[Block], Any], finalize: Callable[[Any], Any]
    ) -> Any:
        """Compute `finalize(sum(block_fn))` on the executors, so that a large sum is never collected to the driver."""
        return self.conclude_shards(
            lambda shard: sum_partials(map(block_fn, shard)), finalize
        )

    def conclude_shards(
        self, shard_fn: Callable[[Iterator[Block]], Any], finalize: Callable[[Any], Any]
    ) -> Any:
        """Like `conclude`, for a function that needs all blocks of a shard. Shards are summed in a fixed order."""
        sums = self._cached[-1].mapPartitions(lambda shard: [shard_fn(shard)])
        num_tasks = self.shards
        while num_tasks > 1:
            num_tasks = -(-num_tasks // PARTIALS_PER_TASK)
            indexed = sums.mapPartitionsWithIndex(
                lambda index, partials: [(index, sum_partials(partials))]
            )
            grouped = indexed.partitionBy(
                num_tasks, lambda index: index // PARTIALS_PER_TASK
            )
            sums = grouped.mapPartitions(
                lambda pairs: [
                    sum_partials(part for _, part in sorted(pairs, key=itemgetter(0)))
                ]
            )
        results = sums.filter(lambda total: total is not None).map(finalize).collect()
        self.release(keep=1)
        return results[0] if results else None

    def advance(self, transform: Callable[[Block], Block]) -> None:
        """Lazily replace each block with `transform(block)`. The next pass computes these and unpersists the old ones."""
        self._cached.append(
            self._cached[-1].map(transform).persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._advances += 1
        if self._advances % _ADVANCES_PER_CHECKPOINT == 0:
            get_checkpoint_folder(SparkSession.active())
            self._cached[-1].checkpoint()

    @contextmanager
    def recast(self, transform: Callable[[Block], Block]) -> Iterator[CachedBlocks]:
        """Cache transformed blocks alongside the originals for the duration of the context."""
        blocks = CachedBlocks(self._cached[-1].map(transform))
        try:
            yield blocks
        finally:
            blocks.release()

    def release(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _batch_to_block(batch: pa.RecordBatch) -> Block:
    return {
        name: to_numpy(column)
        for name, column in zip(batch.column_names, batch.columns)
    }


@contextmanager
def as_blocks(
    rows: DataFrame,
    as_block: Callable[[pa.RecordBatch], Block] = _batch_to_block,
    is_reused: bool = True,
) -> Iterator[CachedBlocks]:
    """Cache rows as `CachedBlocks` for the duration of the context. Lost blocks are recomputed from lineage.

    If `is_reused` is False, the blocks are streamed through a single pass and never persisted.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [pickle.dumps(as_block(batch))]})

    blocks = CachedBlocks(
        rows.mapInArrow(serialize_batches, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        ),
        is_reused,
    )
    try:
        yield blocks
    finally:
        blocks.release()


def take(block: Block, rows: np.ndarray | slice) -> Block:
    return {name: column[rows] for name, column in block.items()}


def concatenate_blocks(blocks: Sequence[Block]) -> Block:
    return (
        {name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]}
        if blocks
        else {}
    )


def repartition_into_shards(
    rows: DataFrame,
    row_count: int,
    key: Sequence[str] = ("deck_id",),
    size: int | None = None,
) -> DataFrame:
    """Hash-partition rows by a unique key into evenly mixed shards, sorted independently of the input order.

    Pass `size` if the training result depends on the sharding. Otherwise, shards are sized to use all cores.
    """
    num_shards = (
        max(1, -(-row_count // size))
        if size
        else shard_count(rows.sparkSession, row_count)
    )
    hash_key = shuffle_key(DEFAULT_SEED, "shard", *key)
    return rows.repartition(num_shards, hash_key).sortWithinPartitions(hash_key)


def shard_count(
    spark: SparkSession, row_count: int, min_rows: int = MIN_SHARD_ROWS
) -> int:
    """Return a shard count that uses all cores, subject to `min_rows` per shard, and fits each shard in task memory."""
    return max(
        1,
        min(row_count // min_rows, spark.sparkContext.defaultParallelism),
        -(-row_count // MAX_SHARD_ROWS),
    )


def map_vectors(
    function: Callable[[np.ndarray], np.ndarray], vectors: Column | str
) -> Column:
    """Apply a matrix-to-matrix function to an array<double> column, one batch of rows at a time."""

    @F.arrow_udf("array<double>")
    def transform_vectors(batch: pa.Array) -> pa.Array:
        return from_matrix(np.asarray(function(to_numpy(batch)), np.float64))

    return transform_vectors(vectors)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix, and any other column to a 1-D array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def serialize_arrays(*arrays: np.ndarray | pa.Table) -> bytes:
    """Serialize arrays into one compressed binary value that Spark can move without per-element processing."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(pickle.dumps(arrays))
    return sink.getvalue().to_pybytes()


def from_parcel(parcel: pa.BinaryScalar) -> tuple[np.ndarray | pa.Table, ...]:
    return pickle.loads(
        pa.CompressedInputStream(pa.BufferReader(parcel.as_buffer()), "zstd").read()
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product over the non-zero columns of `left`."""
    left_norms, right_norms = (
        np.einsum("ij,ij->i", rows, rows) for rows in (left, right)
    )
    nonzero_cols = left.any(axis=0)
    left = np.column_stack([left[:, nonzero_cols], left_norms, np.ones(len(left))])
    sq_distances = (
        left
        @ np.column_stack(
            [-2 * right[:, nonzero_cols], np.ones(len(right)), right_norms]
        ).T
    )
    return np.abs(sq_distances, out=sq_distances)


def find_nearest_centers(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of the nearest center for each vector."""
    chunks = (vectors[rows] for rows in row_slices(max(len(vectors), 1)))
    return np.concatenate(
        [squared_distances(chunk, centers).argmin(axis=1) for chunk in chunks]
    )


def row_slices(row_count: int, rows: int = 512) -> list[slice]:
    """Split a row range into slices of at most `rows` rows, to keep per-chunk matrix products small."""
    return [slice(start, start + rows) for start in range(0, row_count, rows)]


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model scores, in one partition so it is written as a single file."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(1)


def sum_partials(values: Iterable[Any]) -> Any:
    """Sum partial results using the same rules as `CachedBlocks.sum`."""
    total = None
    for value in values:
        total = _add(total, value)
    return total


def _add(left: Any, right: Any) -> Any:
    if left is None or right is None:
        return right if left is None else left
    return tuple(map(_add, left, right)) if isinstance(left, tuple) else left + right
