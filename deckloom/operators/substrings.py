"""Batch substring search over names, using binary search in suffix arrays. A probe is a substring to search for.

A suffix array's memory use is linear in the total text size, regardless of the length of any one name, and lookup cost
does not depend on how many names share the probe's prefix. Names are hash-partitioned into shards of bounded size
(`shelf_bytes`), each with its own suffix array.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckloom.operators.blocks import stream_past, replicate_to_blocks
from deckloom.operators.partitions import get_shuffle_partitions
from deckloom.operators.reuse import broadcast_limit, materialize_with_metrics
from deckloom.operators.skew import salted_join

SHARD_BYTES = 2**22
# This byte never occurs in UTF-8, so a probe cannot match across two names.
_SEPARATOR = b"\xff"
_PROBES_PER_BATCH = 256


class SuffixArray:
    """Suffix array over multiple texts, built by prefix doubling (Manber and Myers, 1993)."""

    def __init__(self, texts: Sequence[str]) -> None:
        encoded = [text.encode() + _SEPARATOR for text in texts]
        self._joined = b"".join(encoded)
        ranks = np.frombuffer(self._joined, np.uint8).astype(np.int64)
        prefix_len = 1
        unique_pairs = ()
        while len(unique_pairs) < len(ranks):
            rank_pairs = ranks << 32
            rank_pairs[:-prefix_len] += ranks[prefix_len:] + 1
            (unique_pairs, ranks), prefix_len = (
                np.unique(rank_pairs, return_inverse=True),
                2 * prefix_len,
            )
        self._starts = ranks.argsort().astype(np.int32)
        self._owners = np.arange(len(encoded), dtype=np.int32).repeat(
            list(map(len, encoded))
        )[self._starts]

    def containing(self, probe: str | None) -> np.ndarray:
        """Return the sorted indices of the texts that contain `probe`. A null or empty probe matches nothing."""
        pattern = (probe or "").encode()

        def get_prefix(start: int) -> bytes:
            return self._joined[start : start + len(pattern)]

        left = bisect_left(self._starts, pattern, key=get_prefix)
        right = (
            bisect_right(self._starts, pattern, left, key=get_prefix)
            if pattern
            else left
        )
        return np.unique(self._owners[left:right])


@dataclass(frozen=True)
class NameSearch:
    """Case-insensitive substring search over names. Each name has an `entry` struct that is returned on a match."""

    names: DataFrame
    size: int
    shelf_bytes: int

    @classmethod
    def of(
        cls, names: DataFrame, *entry_columns: str, shelf_bytes: int = SHARD_BYTES
    ) -> NameSearch:
        """Build a search from a DataFrame with a `name` column, packing `entry_columns` into the `entry` struct."""
        df = names.select(
            F.lower("name").alias("text"), F.struct(*entry_columns).alias("entry")
        ).where("text != ''")
        df, metrics = materialize_with_metrics(
            df, size=F.expr("coalesce(sum(octet_length(text) + 1), 0)")
        )
        return cls(df, metrics["size"], shelf_bytes)

    def matches(self, probes: DataFrame) -> DataFrame:
        """Return (probe, entry) for every name that contains a probe. `probe` values must be distinct and lowercase."""
        num_shards = self.size // self.shelf_bytes + 1
        # With few shards most tasks would be idle, so replicate each shard across several slices of the probes.
        num_slices = -(-get_shuffle_partitions(probes.sparkSession) // num_shards)
        name_blocks = self.names.withColumn(
            "slice", replicate_to_blocks(num_slices)
        ).selectExpr(
            "text",
            "entry",
            f"pmod(xxhash64(text), {num_shards}) * {num_slices} + slice AS block",
        )
        probe_blocks = probes.withColumn(
            "shelf", replicate_to_blocks(num_shards)
        ).selectExpr(
            "probe",
            f"shelf * {num_slices} + pmod(xxhash64(probe), {num_slices}) AS block",
        )
        schema = f"probe string, entry {dict(self.names.dtypes)['entry']}"
        return stream_past(
            name_blocks, probe_blocks, _search_shard, schema, num_shards * num_slices
        )

    def with_first_name(
        self, df: DataFrame, probes: Sequence[Column], output_column: str
    ) -> DataFrame:
        """Add the `name` of the smallest entry that matches any of a row's probes, or null if none matches.

        Names that fit in one shard and under the broadcast limit are shipped to the executors in a UDF. Otherwise the
        distinct probes are shuffled and the matches joined back, which scans `df` again.
        """
        probes = F.array(*map(F.lower, probes))
        if self.size < min(self.shelf_bytes, broadcast_limit(df.sparkSession)):
            name_rows = sorted(self.names.collect(), key=lambda row: row.entry)
            suffixes = SuffixArray([row.text for row in name_rows])
            names = [row.entry.name for row in name_rows]

            @F.arrow_udf("string")
            def find_first_match(batch: pa.Array) -> pa.Array:
                first_index = cache(
                    lambda probe: suffixes.containing(probe).min(initial=len(names))
                )
                return pa.array([*names, None], pa.string()).take(
                    [min(map(first_index, row)) for row in batch.to_pylist()]
                )

            return df.withColumn(output_column, find_first_match(probes))

        df = df.withColumn("_probes", probes)
        exploded = (
            df.select("_probes").distinct().withColumn("probe", F.explode("_probes"))
        )
        first_matches = (
            self.matches(exploded.select("probe").distinct())
            .groupBy("probe")
            .agg(F.min("entry").alias("entry"))
        )
        matched = salted_join(exploded, first_matches, "probe", F.col("_probes"))
        matched = matched.groupBy("_probes").agg(
            F.min("entry")["name"].alias(output_column)
        )
        return salted_join(df, matched, "_probes", F.struct("*")).drop("_probes")


def _search_shard(
    shelf: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    suffixes = SuffixArray(shelf["text"].to_pylist())
    entries = shelf["entry"].combine_chunks()
    for batch in batches:
        for start in range(0, len(batch), _PROBES_PER_BATCH):
            probes = batch["probe"][start : start + _PROBES_PER_BATCH]
            matches = list(map(suffixes.containing, probes.to_pylist()))
            probe_indices = np.arange(len(matches)).repeat(list(map(len, matches)))
            yield pa.record_batch(
                {
                    "probe": probes.take(probe_indices),
                    "entry": entries.take(np.concatenate(matches)),
                }
            )
