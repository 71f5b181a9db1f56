"""Spark ML vectors in compressed sparse row (CSR) format, so task cost scales with nonzeros, not feature count."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckloom.ml.arrays import (
    MIN_SHARD_ROWS,
    Block,
    CachedBlocks,
    as_blocks,
    from_matrix,
    row_slices,
    shard_count,
)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row i is stored in the slice `starts[i]:starts[i + 1]` of `columns` and `values`."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> SparseRows:
        """Build a matrix from a column of dense or sparse vectors unwrapped with `unwrap_udt`."""
        indices = vectors.field("indices")
        values = vectors.field("values")
        row_lengths = values.value_lengths().to_numpy()
        starts = np.append(0, row_lengths.cumsum())
        columns = (np.arange(starts[-1]) - starts[:-1].repeat(row_lengths)).astype(
            np.int32
        )
        columns[np.array(indices.is_valid()).repeat(row_lengths)] = (
            indices.flatten().to_numpy()
        )
        width = int(
            np.maximum(vectors.field("size").fill_null(0).to_numpy(), row_lengths).max(
                initial=0
            )
        )
        return cls(starts, columns, values, width).with_values(
            values.flatten().to_numpy()
        )

    @classmethod
    def of(cls, block: Block) -> SparseRows:
        return cls(block["starts"], block["columns"], block["values"], block["width"])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def __getitem__(self, rows: slice) -> SparseRows:
        starts = self.starts[rows.start : rows.stop + 1]
        entries = slice(starts[0], starts[-1])
        return SparseRows(
            starts - starts[0], self.columns[entries], self.values[entries], self.width
        )

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply slice by slice. A few hundred rows have few nonzero columns, so each dense product is small."""
        product = np.empty((len(self), matrix.shape[1]), matrix.dtype)
        for row_slice in row_slices(len(self)):
            nonzero_cols = np.flatnonzero(np.bincount(self[row_slice].columns))
            product[row_slice] = (
                self[row_slice].dense(nonzero_cols).astype(matrix.dtype, copy=False)
                @ matrix[nonzero_cols]
            )
        return product

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.arange(len(self)).repeat(np.diff(self.starts))

    def with_values(self, values: np.ndarray) -> SparseRows:
        """Return a copy with the stored values replaced and any zeros dropped."""
        is_nonzero = values != 0
        return SparseRows(
            np.append(0, is_nonzero.cumsum())[self.starts],
            self.columns[is_nonzero],
            values[is_nonzero],
            self.width,
        )

    def dense(self, columns: np.ndarray | None = None) -> np.ndarray:
        """Return a dense array of the given columns, which must be distinct. Defaults to all columns."""
        columns = np.arange(self.width) if columns is None else columns
        output_indices = np.full(self.width, len(columns))
        output_indices[columns] = np.arange(len(columns))
        transposed = np.zeros((len(columns) + 1, len(self)), self.values.dtype)
        transposed[output_indices[self.columns], self.rows()] = self.values
        return transposed[:-1].T


@dataclass(frozen=True)
class Examples:
    """Classifier training data: `count` rows with a `features` vector of size `width` and a `target`."""

    rows: DataFrame
    count: int
    width: int
    classes: int

    def sharded(self, least: int = MIN_SHARD_ROWS) -> DataFrame:
        return self.rows.repartition(
            shard_count(self.rows.sparkSession, self.count, least)
        )

    def blocks(
        self,
        least: int = MIN_SHARD_ROWS,
        transform: Callable[[SparseRows], SparseRows] | None = None,
    ) -> AbstractContextManager[CachedBlocks]:
        """Repartition into shards of at least `least` rows and return their `sparse_blocks`."""
        return sparse_blocks(
            self.sharded(least).select("features", "target"), transform
        )


def sparse_blocks(
    rows: DataFrame,
    transform: Callable[[SparseRows], SparseRows] | None = None,
    is_reused: bool = True,
) -> AbstractContextManager[CachedBlocks]:
    """Return cached blocks with `features` in CSR format (see `SparseRows.of`) and the remaining numeric columns."""
    other_cols = [name for name in rows.columns if name != "features"]

    def to_block(batch: pa.RecordBatch) -> Block:
        features = SparseRows.from_arrow(batch["features"])
        return vars(transform(features) if transform else features) | {
            name: batch[name].to_numpy() for name in other_cols
        }

    return as_blocks(
        rows.select(F.unwrap_udt("features").alias("features"), *other_cols),
        to_block,
        is_reused,
    )


def map_sparse(
    func: Callable[[SparseRows], np.ndarray], vector_col: Column | str
) -> Column:
    """Apply `func` to each `SparseRows` batch of a vector column and return an array<double> column."""

    @F.arrow_udf("array<double>")
    def transform_vectors(batch: pa.Array) -> pa.Array:
        return from_matrix(func(SparseRows.from_arrow(batch)).astype(np.float64))

    return transform_vectors(F.unwrap_udt(vector_col))
