"""One-time feature binning for histogram-based tree training."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from deckloom.functions.draws import uniform
from deckloom.ml.sparse import Examples, SparseRows

MAX_BINS = 255


@dataclass(frozen=True)
class FeatureBins:
    """Bins indexed consecutively across all features. Each has a feature index and an upper bound in `tops`.

    Sparse rows omit the bins that contain zero; histograms recover those by subtraction.
    """

    features: np.ndarray
    tops: np.ndarray
    zeros: np.ndarray

    @classmethod
    def fit(cls, examples: Examples, seed: int) -> FeatureBins:
        """Create one bin per distinct value, using a frequency-weighted sample for high-cardinality features.

        This approximates quantiles but, unlike a quantile sketch, does not depend on row order.
        """
        entries_df = (
            examples.rows.select(F.unwrap_udt("features").alias("vector"))
            .selectExpr("vector.indices", "posexplode(vector.values) AS (at, value)")
            .selectExpr("coalesce(indices[at], at) AS feature", "value")
        )
        counts_df = entries_df.where("value != 0").groupBy("feature", "value").count()
        sample_window = Window.partitionBy("feature").orderBy(
            -F.log(uniform(seed, "bin", "feature", "value")) / F.col("count")
        )
        sample = (
            counts_df.withColumn("place", F.row_number().over(sample_window))
            .where(f"place < {MAX_BINS}")
            .toArrow()
        )

        centers = np.sort(
            np.append(
                _to_sort_keys(sample["feature"], sample["value"]),
                np.arange(examples.width),
            )
        )
        features = centers.real.astype(np.int64)
        values = centers.imag
        is_last = np.diff(features, append=examples.width) > 0
        upper_bounds = np.where(
            is_last, np.finfo(float).max, values / 2 + np.roll(values, -1) / 2
        )
        return cls(features, upper_bounds, np.flatnonzero(values == 0))

    def __len__(self) -> int:
        return len(self.tops)

    @cached_property
    def borders(self) -> np.ndarray:
        """The offset of each feature's first bin, followed by the total number of bins."""
        return np.searchsorted(self.features, np.arange(len(self.zeros) + 1))

    def of(self, rows: SparseRows) -> SparseRows:
        """Replace each value with the signed offset of its bin from the feature's zero bin."""
        bins = np.searchsorted(
            _to_sort_keys(self.features, self.tops),
            _to_sort_keys(rows.columns, rows.values),
        )
        return rows.with_values((bins - self.zeros[rows.columns]).astype(np.int16))

    def numbers(self, binned: SparseRows) -> np.ndarray:
        """Return the global bin index of each entry in the output of `of`."""
        return self.zeros[binned.columns] + binned.values


def _to_sort_keys(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode (feature, value) pairs as complex numbers, which NumPy sorts and searches by real part first."""
    return np.asarray(features) + 1j * np.asarray(values)
