"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Three rounds of random sign flips and a fast Hadamard transform approximate a random rotation. Each polytope hashes a
vector to the index and sign of its largest-magnitude rotated coordinate. In each table, the leading polytopes select
the cell and the last selects the bucket within it. Multi-probe lookup also checks the buckets of the next largest
coordinates, all in the same cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from deckloom.llm.batches import extend_hash

COORDINATES = 64
_FULL_BITS = 7
_TUNING_PAIRS = 4_000
_VALUES_PER_CHUNK = 2**18


@dataclass(frozen=True)
class Signatures:
    """The cell and probe buckets for each vector and table. The first probe is the vector's own bucket."""

    cells: np.ndarray
    probes: np.ndarray

    def visits(self, query: np.ndarray, target: np.ndarray, table: int) -> np.ndarray:
        return (self.probes[query, table] == self.probes[target, table, :1]).any(axis=1)

    def meet(self, left: np.ndarray, right: np.ndarray, table: int) -> np.ndarray:
        """Return whether each pair collides in the given table, making it a candidate pair."""
        same_cell = self.cells[left, table] == self.cells[right, table]
        return same_cell & (
            self.visits(left, right, table) | self.visits(right, left, table)
        )


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope LSH with `tables` independent hash tables of 2 ** `cell_bits` cells each.

    Each `extra` polytope is hashed into the cell ID, which redistributes the vectors of a skewed cell across all cells.
    """

    cell_bits: int
    tables: int
    probes: int
    seed: int
    extra: int = 0

    @classmethod
    def tuned(
        cls,
        min_cells: float,
        threshold: float,
        recall: float,
        num_probes: int,
        seed: int,
        extra_polytopes: int = 0,
    ) -> CrossPolytopeHash:
        """Create a hash with at least `min_cells` cells and enough tables to reach `recall` for pairs at `threshold`.

        The per-table collision probability is estimated on simulated pairs, since after rotation it depends only on
        the angle between the vectors.
        """
        single_table = cls(
            max(math.ceil(math.log2(max(min_cells, 1))), _FULL_BITS),
            1,
            num_probes,
            seed,
            extra_polytopes,
        )
        first, noise = np.random.default_rng(seed).standard_normal(
            (2, _TUNING_PAIRS, single_table._coordinates)
        )
        second = threshold * first + math.sqrt(1 - threshold**2) * noise
        left, right = np.arange(2 * _TUNING_PAIRS).reshape(2, -1)
        collision_rate = (
            single_table._read(np.vstack([first, second]), 0)
            .meet(left, right, 0)
            .mean()
            .clip(1e-3, 0.99)
        )
        return replace(
            single_table,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_rate)),
        )

    def sign(self, vectors: np.ndarray) -> Signatures:
        """Compute signatures for vectors of equal dimension. Cell IDs are disjoint across tables and dimensions."""
        chunks = np.array_split(
            vectors,
            len(vectors) * max(self._coordinates, vectors.shape[1]) // _VALUES_PER_CHUNK
            + 1,
        )
        signatures = [
            self._read(rotate(chunk, self._coordinates, self.seed), vectors.shape[1])
            for chunk in chunks
        ]
        return Signatures(
            np.vstack([sig.cells for sig in signatures]),
            np.vstack([sig.probes for sig in signatures]),
        )

    @property
    def _leading_bits(self) -> list[int]:
        """Bits per leading polytope. The last may use fewer coordinates, so the cell count can be any power of two."""
        return [
            min(self.cell_bits - used_bits, _FULL_BITS)
            for used_bits in range(0, self.cell_bits, _FULL_BITS)
        ]

    @property
    def _coordinates(self) -> int:
        return self.tables * (len(self._leading_bits) + self.extra + 1) * COORDINATES

    def _read(self, rotated: np.ndarray, dim: int) -> Signatures:
        polytopes = rotated.reshape(
            len(rotated),
            self.tables,
            len(self._leading_bits) + self.extra + 1,
            COORDINATES,
        )
        cells = 0
        for i, bits in enumerate(self._leading_bits):
            cells = (cells << bits) + _nearest_vertices(
                polytopes[:, :, i, : 2 ** (bits - 1)], 1
            )[..., 0]
        for vertices in _nearest_vertices(polytopes[:, :, -1 - self.extra : -1], 1)[
            ..., 0
        ].transpose(2, 0, 1):
            cells = extend_hash(
                cells.astype(np.uint64), vertices.astype(np.uint64)
            ).astype(np.int64)
        cells = (
            cells % 2**self.cell_bits
            + (dim * self.tables + np.arange(self.tables)) * 2**self.cell_bits
        )
        return Signatures(
            cells, _nearest_vertices(polytopes[:, :, -1], self.probes).astype(np.int8)
        )


def rotate(vectors: np.ndarray, output_dim: int, seed: int) -> np.ndarray:
    """Zero-pad each row to a power of two, apply independent rotations, and return `output_dim` coordinates per row."""
    num_vectors, dim = vectors.shape
    padded_dim = max(1 << (dim - 1).bit_length(), COORDINATES)
    num_rotations = -(-output_dim // padded_dim)
    values = np.zeros((num_rotations, padded_dim, num_vectors))
    values[:, :dim] = vectors.T
    for signs in np.random.default_rng([seed, padded_dim]).choice(
        [-1.0, 1.0], (3, num_rotations, padded_dim, 1)
    ):
        values *= signs / math.sqrt(padded_dim)
        for step in range(padded_dim.bit_length() - 1):
            halves = values.reshape(
                num_rotations * padded_dim >> (step + 1), 2, num_vectors << step
            )
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return values.reshape(num_rotations * padded_dim, num_vectors)[:output_dim].T


def _nearest_vertices(coordinates: np.ndarray, num_vertices: int) -> np.ndarray:
    magnitudes, vertices = np.abs(coordinates), []
    for _ in range(num_vertices):
        axes = magnitudes.argmax(axis=-1, keepdims=True)
        vertices.append(2 * axes + (np.take_along_axis(coordinates, axes, -1) < 0))
        np.put_along_axis(magnitudes, axes, -1, -1)
    return np.concatenate(vertices, axis=-1)
