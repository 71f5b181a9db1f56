"""Streaming cogroup: process any number of rows against an in-memory block without materializing the row pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckloom.operators.partitions import get_shuffle_partitions
from deckloom.operators.skew import SALT_BUCKETS_PER_PARTITION, find_skewed_keys

CogroupFunction = Callable[
    [pa.Table, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]
]


def stream_past(
    held: DataFrame,
    passing: DataFrame,
    meet: CogroupFunction,
    schema: str,
    blocks: int | None = None,
) -> DataFrame:
    """Cogroup by `block` and apply `meet(held_rows, passing_batches)` to each block present on both sides.

    `held` is the build side: a task loads one block of it into memory at a time, so the caller must bound the
    block size. `passing` is streamed in batches and can be arbitrarily large. Blocks are assigned to partitions
    round-robin by id. Pass the block count as `blocks` to avoid idle tasks.
    """

    def pack_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.col("block").cast("long"), F.struct(*df.drop("block").columns).alias(name)
        )

    combined = pack_side(held, "held").unionByName(
        pack_side(passing, "passing"), allowMissingColumns=True
    )
    num_partitions = get_shuffle_partitions(held.sparkSession)
    num_partitions = min(num_partitions, blocks or num_partitions)
    partitioned = combined.repartitionById(
        num_partitions, F.pmod("block", num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("block", F.isnull("held")).mapInArrow(
        partial(_cogroup_partition, meet), schema
    )


def split_skewed_blocks(
    held: DataFrame, passing: DataFrame, salt_by: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt the block ids on both sides, splitting a skewed block's `passing` rows and replicating its `held` rows."""
    skewed_blocks = find_skewed_keys(passing, "block").withColumnRenamed(
        "heavy_key", "block"
    )
    num_salts = F.coalesce("slices", F.lit(1))
    stride = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(held.sparkSession) + 1

    def salt_block_ids(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(skewed_blocks, "block", "left").withColumn("slice", salt)
        return salted.withColumn(
            "block", F.col("block").cast("long") * stride + F.col("slice")
        ).drop("slice", "slices")

    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    row_salt = F.pmod(F.xxhash64(salt_by), num_salts)
    return salt_block_ids(held, all_salts), salt_block_ids(passing, row_salt)


def replicate_to_blocks(blocks: int) -> Column:
    """Return an expression that replicates each row once per block id, from 0 to `blocks - 1`."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _cogroup_partition(
    meet: CogroupFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    loaded_block_id, build_table = None, None
    for (block_id, side), group in groupby(
        _split_batches_by_key(batches), key=itemgetter(0)
    ):
        group_batches = map(itemgetter(1), group)
        if side == "held":
            loaded_block_id = block_id
            build_table = pa.Table.from_batches(group_batches).combine_chunks()
        elif block_id == loaded_block_id:
            yield from meet(build_table, group_batches)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, str], pa.RecordBatch]]:
    """Split the batches wherever the (block, side) key changes."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        is_build_side = batch["held"].is_valid().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(2 * block_ids + is_build_side, prepend=-1))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            side = "held" if is_build_side[start] else "passing"
            yield (block_ids[start], side), pa.RecordBatch.from_struct_array(
                batch[side][start:end]
            )
