"""Encode deck features as numeric vectors: one-hot encoded categories followed by standardized numeric terms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations_with_replacement, islice

import numpy as np
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.functions.text import string_array_literal
from deckloom.ml.arrays import create_small_dataframe
from deckloom.operators.stats import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from deckloom.session import run_in_parallel

FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
# A standard deviation this small relative to the mean is floating-point error in a constant column.
_CONSTANT_TOLERANCE = 1e-12
_ENCODING_SCHEMA = "position int, decks long, factors array<string>, category string, mean double, scale double"


@dataclass(frozen=True)
class Encoding:
    """A fitted feature encoding. Each numeric term is computed as (product of its factors - mean) / scale."""

    decks: int
    categories: dict[str, list[str]]
    terms: list[list[str]]
    means: list[float]
    scales: list[float]

    @classmethod
    def fit(
        cls, decks: DataFrame, *, polynomial: bool = False, standardize: bool = True
    ) -> Encoding:
        """Compute the categories, means and population standard deviations of `decks`, which should be materialized.

        `polynomial` adds all squares and pairwise products of the numeric features.
        """
        terms = [[name] for name in NUMERIC_FEATURES]
        if polynomial:
            terms += map(list, combinations_with_replacement(NUMERIC_FEATURES, 2))
        # One row per term keeps the aggregate narrow enough for code generation; a column per term would not.
        values_df = decks.selectExpr(
            f"posexplode(array({', '.join(map(' * '.join, terms))})) AS (term, value)"
        )
        stats_df = values_df.groupBy("term").agg(
            F.expr("count(*) AS decks"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_pop(value) AS deviation"),
        )
        term_stats, categories = run_in_parallel(
            [stats_df.collect, partial(_collect_categories, decks)]
        )

        means = [0.0] * len(terms)
        scales = [1.0] * len(terms)
        if standardize:
            for row in term_stats:
                means[row.term] = row.mean
                scales[row.term] = (
                    row.deviation
                    if row.deviation > _CONSTANT_TOLERANCE * abs(row.mean)
                    else 1.0
                )
        return cls(
            term_stats[0].decks if term_stats else 0, categories, terms, means, scales
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoding:
        rows = sorted(spark.read.schema(_ENCODING_SCHEMA).parquet(folder).collect())
        categories = {
            name: [row.category for row in rows if row.factors == [name]]
            for name in CATEGORICAL_FEATURES
        }
        terms = (
            (row.factors, row.mean, row.scale) for row in rows if row.category is None
        )
        return cls(rows[0].decks, categories, *map(list, zip(*terms)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write a Parquet table with one row per position in the feature vector."""
        rows = [
            ([name], value, None, None)
            for name, values in self.categories.items()
            for value in values
        ]
        rows += (
            (term, None, mean, scale)
            for term, mean, scale in zip(self.terms, self.means, self.scales)
        )
        create_small_dataframe(
            spark,
            ((i, self.decks, *row) for i, row in enumerate(rows)),
            _ENCODING_SCHEMA,
        ).write.parquet(folder)

    @property
    def names(self) -> list[str]:
        """Feature names in vector order, such as 'main_tribe=Elf', 'cmc_1', 'cmc_1^2' or 'cmc_1 color_w'."""
        one_hot_names = [
            f"{column}={value}"
            for column, values in self.categories.items()
            for value in values
        ]
        return one_hot_names + [
            f"{term[0]}^2" if term[1:] == term[:1] else " ".join(term)
            for term in self.terms
        ]

    def names_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, enumerate(self.names), "position int, feature string"
        )

    def heaviest(
        self, weights: Sequence[float], top_n: int
    ) -> list[tuple[int, str, float]]:
        """Return (rank, name, weight) for the `top_n` features with the largest absolute weight."""
        ranked = sorted(
            zip(self.names, map(float, weights)), key=lambda pair: -abs(pair[1])
        )
        return [
            (rank, name, weight)
            for rank, (name, weight) in enumerate(ranked[:top_n], 1)
        ]

    def vector(self) -> Column:
        """Build the array<double> `features` column. Categories not seen during fitting are encoded as all zeros."""
        one_hot_cols = (
            _one_hot_encode(column, values)
            for column, values in self.categories.items()
            if values
        )
        return F.concat(
            *one_hot_cols, F.expr(f"array({', '.join(self._numbers())})")
        ).alias("features")

    def assemble(
        self,
        decks: DataFrame,
        extra_cols: Sequence[str] = (),
        output_col: str = "features",
    ) -> DataFrame:
        """Add a Spark ML vector of the encoded features followed by `extra_cols`, stored as sparse if that is smaller.

        Categories use a hash lookup, so time and memory per deck do not grow with their cardinality.
        """
        numeric_vector = array_to_vector(F.expr(f"array({', '.join(self._numbers())})"))
        df = decks.select(
            "*",
            numeric_vector.alias(
                "_numbers", metadata={"ml_attr": {"num_attrs": len(self.terms)}}
            ),
        )
        categories = {
            name: values for name, values in self.categories.items() if values
        }
        index_cols, one_hot_cols = (
            [f"_{name}_{suffix}" for name in categories]
            for suffix in ("place", "indicators")
        )
        for (name, values), index_col in zip(categories.items(), index_cols):
            df = StringIndexerModel.from_labels(
                values, name, index_col, "keep"
            ).transform(df)
        if categories:
            # Unseen categories get the last index, which OneHotEncoder drops.
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, "_numbers", *extra_cols], outputCol=output_col
        )
        return assembler.transform(df).drop("_numbers", *index_cols, *one_hot_cols)

    def packed(self) -> Column:
        """Build a compact vector with a category index in place of each one-hot group, to reduce shuffle size."""
        index_cols = (
            _category_index(column, values).cast("double")
            for column, values in self.categories.items()
        )
        return F.concat(
            F.array(*index_cols), F.expr(f"array({', '.join(self._numbers())})")
        ).alias("packed")

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Expand a matrix of `packed` vectors into full feature vectors."""
        *offsets, one_hot_width = accumulate(
            map(len, self.categories.values()), initial=0
        )
        vectors = np.zeros((len(packed), one_hot_width + len(self.terms)))
        vectors[:, one_hot_width:] = packed[:, len(offsets) :]
        for offset, indices in zip(offsets, packed.T):
            known_rows = np.flatnonzero(indices > 0)
            vectors[known_rows, offset + indices[known_rows].astype(np.int64) - 1] = 1
        return vectors

    def dot(self, weights: np.ndarray) -> Column:
        """Compute the dot product of a deck's feature vector and `weights` without building the vector."""
        literals = (f"{weight!r}D" for weight in weights.tolist())
        category_weights = [
            F.expr(f"array({', '.join(['0D', *islice(literals, len(values))])})")[
                _category_index(column, values)
            ]
            for column, values in self.categories.items()
        ]
        return sum(
            category_weights,
            F.expr(" + ".join(map(" * ".join, zip(self._numbers(), literals)))),
        )

    def unseen_values(self) -> Column:
        """Count a deck's categorical values that were not seen during fitting."""
        return sum(
            (~F.col(column).isin(values)).cast("int")
            for column, values in self.categories.items()
        )

    def _numbers(self) -> list[str]:
        """Return a SQL expression for each standardized numeric term."""
        return [
            f"({' * '.join(factors)} - {mean!r}D) * {1 / scale!r}D"
            for factors, mean, scale in zip(self.terms, self.means, self.scales)
        ]


def _collect_categories(decks: DataFrame) -> dict[str, list[str]]:
    """Collect distinct categories. They come from card type lines, so the catalogue bounds them at any deck count."""
    rows = sorted(
        decks.selectExpr(f"posexplode(array({', '.join(CATEGORICAL_FEATURES)}))")
        .distinct()
        .collect()
    )
    return {
        name: [value for i, value in rows if i == index]
        for index, name in enumerate(CATEGORICAL_FEATURES)
    }


def _category_index(column: str, values: list[str]) -> Column:
    """Return the 1-based index of the column's value in `values`, or 0 if it is not found."""
    return F.array_position(string_array_literal(values), F.col(column)).cast("int")


def _one_hot_encode(column: str, values: list[str]) -> Column:
    """One-hot encode a column by slicing a constant array with a single 1, avoiding a comparison per category."""
    zeros = f"array_repeat(0D, {len(values)})"
    return F.slice(
        F.expr(f"{zeros} || array(1D) || {zeros}"),
        len(values) + 2 - _category_index(column, values),
        len(values),
    )
