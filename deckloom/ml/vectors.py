"""Distinct feature vectors for a set of decks. Many decks are duplicates, so each vector is processed only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED, uniform
from deckloom.ml.arrays import (
    Block,
    CachedBlocks,
    as_blocks,
    concatenate_blocks,
    repartition_into_shards,
    take,
    to_numpy,
)
from deckloom.ml.encoding import FEATURES, Encoding
from deckloom.operators.stats import CATEGORICAL_FEATURES


@dataclass(frozen=True)
class VectorBlocks:
    """Vector blocks cached in `packed` form to save memory and unpacked into `features` on every pass."""

    blocks: CachedBlocks
    encoding: Encoding

    def sum(self, block_fn: Callable[[Block], Any]) -> Any:
        """Apply `block_fn` to each unpacked block and sum the results. See `CachedBlocks.sum`."""
        unpack = self.encoding.unpack
        return self.blocks.sum(
            lambda block: block_fn({**block, "features": unpack(block["packed"])})
        )


@contextmanager
def distinct_vectors(
    decks: DataFrame, encoding: Encoding, *columns: str, seed: int = DEFAULT_SEED
) -> Iterator[VectorBlocks]:
    """Yield blocks with one row per distinct `features` and `columns`, with a `decks` count and a uniform `draw`."""
    group_cols = (*FEATURES, *columns)
    vector_counts = repartition_into_shards(
        decks.groupBy(*group_cols).agg(F.expr("double(count(*)) AS decks")),
        encoding.decks,
        group_cols,
    )
    draw = uniform(seed, "vector", *group_cols).alias("draw")
    with as_blocks(
        vector_counts.select(encoding.packed(), "decks", draw, *columns),
        _sort_by_category,
    ) as blocks:
        yield VectorBlocks(blocks, encoding)


def _sort_by_category(batch: pa.RecordBatch) -> Block:
    """Sort by categorical features so adjacent rows share indicators and matrix products can skip most columns."""
    block = {name: to_numpy(batch[name]) for name in batch.column_names}
    return take(block, np.lexsort(block["packed"].T[: len(CATEGORICAL_FEATURES)]))


def collect_sample(
    vectors: VectorBlocks,
    deck_rate_fn: Callable[[Block], np.ndarray | float],
    split_index: int,
    num_splits: int,
) -> Block:
    """Collect one split of a random sample, with each row's inclusion probability (`chance`) and reweighted `decks`."""

    def sample_block(block: Block) -> list[Block]:
        probabilities = np.minimum(block["decks"] * deck_rate_fn(block), 1.0)
        is_sampled = np.floor(block["draw"] / probabilities * num_splits) == split_index
        return [
            take(
                {
                    **block,
                    "decks": block["decks"] / probabilities,
                    "chance": probabilities,
                },
                is_sampled,
            )
        ]

    sample = concatenate_blocks(vectors.sum(sample_block))
    return take(sample, sample["draw"].argsort())
