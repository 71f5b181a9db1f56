"""The interface for fitted classifiers, and a base class for models backed by fixed-size arrays."""

from __future__ import annotations

from typing import Protocol, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from deckloom.ml.arrays import create_small_dataframe
from deckloom.ml.sparse import SparseRows, map_sparse

_ARRAY_SCHEMA = (
    "name string, part int, type string, shape array<long>, values array<double>"
)
_VALUES_PER_ROW = 65_536


class Scorer(Protocol):
    """A fitted model that computes per-class scores for each feature vector."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self: ...

    def save(self, spark: SparkSession, path: str) -> None: ...

    def with_scores(
        self, df: DataFrame, features_col: str, scores_col: str
    ) -> DataFrame:
        """Add the array<double> column `scores_col`, computed from the vector column `features_col`."""


class ArrayModel:
    """Base class for a `Scorer` that is a dataclass of arrays whose size is independent of the training set size."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        chunks_pdf = (
            spark.read.schema(_ARRAY_SCHEMA)
            .parquet(path)
            .toArrow()
            .sort_by("part")
            .to_pandas()
        )
        arrays = {
            name: np.concatenate(list(chunks["values"]))
            .astype(chunks["type"].iat[0])
            .reshape(chunks["shape"].iat[0])
            for name, chunks in chunks_pdf.groupby("name")
        }
        return cls(**arrays)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the arrays as one Parquet table, chunking each into rows of bounded length."""
        rows = (
            (name, part, array.dtype.name, array.shape, values.astype(np.float64))
            for name, array in vars(self).items()
            for part, values in enumerate(
                np.array_split(array.ravel(), array.size // _VALUES_PER_ROW + 1)
            )
        )
        create_small_dataframe(spark, rows, _ARRAY_SCHEMA).write.parquet(path)

    def scores(self, features: SparseRows) -> np.ndarray:
        raise NotImplementedError

    def with_scores(
        self, df: DataFrame, features_col: str, scores_col: str
    ) -> DataFrame:
        return df.withColumn(scores_col, map_sparse(self.scores, features_col))
