"""Principal component analysis (PCA) of encoded decks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from deckloom.ml.arrays import Block, as_blocks
from deckloom.ml.encoding import Encoding

# Loadings are compared at this many decimal places. Ties are broken by the lowest feature index.
TIE_DECIMALS = 9


@dataclass(frozen=True)
class PrincipalComponents:
    """`loadings` has one unit-norm row per component, by descending variance. `ratios` is None for zero variance."""

    mean: np.ndarray
    loadings: np.ndarray
    ratios: np.ndarray | None

    @classmethod
    def fit(cls, decks: DataFrame, encoding: Encoding) -> PrincipalComponents:
        """Aggregate the covariance matrix on the executors and decompose it.

        The matrix size depends only on the feature count. It is computed in one pass that expands one batch of decks
        at a time into vectors without storing them. Eigenvector signs are arbitrary, so each is chosen to make the
        largest-magnitude loading positive.
        """
        num_features = len(encoding.names)
        if encoding.decks < 2:
            return cls(
                np.zeros(num_features), np.zeros((num_features, num_features)), None
            )
        packed_df = decks.select(encoding.packed())
        origin = encoding.unpack(np.array(packed_df.first()))[0]
        with as_blocks(packed_df, is_reused=False) as blocks:
            count, sums, gram_matrix = blocks.sum(
                partial(_compute_moments, encoding, origin)
            )
        _, variances, loadings = np.linalg.svd(
            gram_matrix - np.outer(sums, sums) / count
        )
        max_abs_indices = np.abs(loadings).round(TIE_DECIMALS).argmax(axis=1)
        signs = np.sign(loadings[np.arange(num_features), max_abs_indices])
        ratios = variances / variances.sum() if gram_matrix.any() else None
        return cls(origin + sums / count, loadings * signs[:, None], ratios)

    def scores(self, encoding: Encoding, num_components: int = 2) -> list[Column]:
        """Return columns `pc1`, `pc2`, ... that project each deck's centered vector onto the components."""
        return [
            (encoding.dot(loading) - float(self.mean @ loading)).alias(f"pc{component}")
            for component, loading in enumerate(self.loadings[:num_components], 1)
        ]

    def explained_variance(self) -> list[tuple[int, float | None, float | None]]:
        """Return (component, explained variance ratio, cumulative percentage) for each component."""
        if self.ratios is None:
            return [
                (component, None, None) for component in range(1, len(self.mean) + 1)
            ]
        cumulative = self.ratios.cumsum()
        return list(
            zip(
                range(1, len(self.mean) + 1),
                self.ratios,
                100 * (cumulative / cumulative[-1]),
            )
        )

    def top_loadings(
        self, feature_names: list[str], top_n: int, num_components: int = 2
    ) -> list[tuple[int, int, str, float]]:
        """Return (component, rank, feature, loading) for each component's `top_n` largest signed loadings."""
        return [
            (component, rank, feature_names[index], loading[index])
            for component, loading in enumerate(self.loadings[:num_components], 1)
            for rank, index in enumerate(
                np.argsort(-loading.round(TIE_DECIMALS), kind="stable")[:top_n], 1
            )
        ]


def _compute_moments(
    encoding: Encoding, origin: np.ndarray, block: Block
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, column sums and Gram matrix of a block shifted by `origin`.

    Using one of the decks as the origin keeps the sums small, and exactly zero if all decks are identical.
    """
    shifted = encoding.unpack(block["packed"]) - origin
    return len(shifted), shifted.sum(axis=0), shifted.T @ shifted
