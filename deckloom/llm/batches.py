"""Executor-side array helpers for splitting Arrow batches into size-bounded chunks and tokenizing text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word delimiter sets: ASCII whitespace, and all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        split_points = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(values)])
        )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into balanced, contiguous chunks that each exceed `limit` by at most one item."""
    offsets = sizes_to_offsets(np.asarray(sizes, np.int64) + 1)
    total_size = max(offsets[-1], 1)
    return iter_run_slices(offsets[:-1] * -(-total_size // limit) // total_size)


def chunk_texts(texts: pa.Array, limit_bytes: int) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        (lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists)
        .flatten()
        .to_numpy()
    )


def tokenize_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split on `separators`, which must include the space. Null texts yield no tokens.

    Returns the vocabulary, the vocabulary index of each token in order, and the token count of each text.
    """
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(
        b" ".join([*encoded_texts, b""]).translate(translation_table), np.uint8
    )
    token_mask = data != ord(" ")
    starts, ends = np.flatnonzero(np.diff(token_mask, prepend=False)).reshape(-1, 2).T
    buffers = map(pa.py_buffer, (sizes_to_offsets(ends - starts), data[token_mask]))
    tokens = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    token_counts = np.diff(
        np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in encoded_texts])
        )
    )
    return tokens.dictionary.cast(pa.string()), tokens.indices.to_numpy(), token_counts


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hash of each sequence after appending one value to it."""
    mixed = (
        (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + values
    ) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))
