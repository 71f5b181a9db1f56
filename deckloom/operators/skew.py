"""Joins for skewed data, where a single join key (including null) may account for a large share of the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckloom.operators.partitions import get_shuffle_partitions
from deckloom.operators.reuse import materialize, materialize_and_check_size

SALT_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that uses a broadcast join if its measured size allows, or else a salted join."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        return cls(*materialize_and_check_size(df))

    def join(
        self, df: DataFrame, join_key: str, salt_by: Column, how: str = "left"
    ) -> DataFrame:
        """Join like `salted_join`, broadcasting if possible. Both strategies handle hot keys, e.g. a card in every deck."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), join_key, how)
        return salted_join(df, self.rows, join_key, salt_by, how)


def find_skewed_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return (heavy_key, slices) for the keys that would fill more than a quarter of a shuffle partition.

    `slices` is the number of salt buckets needed to bring the key within that size. There are always fewer than
    four such keys per shuffle partition, so the result has a broadcast hint.
    """
    counts_df = df.groupBy(F.col(key_col).alias("heavy_key")).count()
    num_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    rows_per_bucket = counts_df.agg(F.ceil(F.sum("count") / num_buckets)).scalar()
    buckets_df = counts_df.select(
        "heavy_key",
        F.ceil(F.col("count") / rows_per_bucket).cast("int").alias("slices"),
    )
    return F.broadcast(materialize(buckets_df.where("slices > 1")))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one or a few rows per key, salting skewed keys. Null keys never match.

    Rows with a skewed key are assigned to salt buckets by the hash of `salt_by`, and the matching lookup rows are
    replicated to each bucket. `df` is scanned twice. `how` is 'left' or 'inner'.
    """
    skewed_keys_df = find_skewed_keys(df, join_key)
    is_skewed = F.expr("key <=> heavy_key")
    salted_df = (
        df.select(
            F.col(join_key).alias("key"),
            F.struct("*").alias("own"),
            F.xxhash64(salt_by).alias("spread"),
        )
        .join(skewed_keys_df, is_skewed, "left")
        .selectExpr("key", "int(pmod(spread, coalesce(slices, 1))) AS slice", "own")
    )
    replicated_df = (
        lookup_df.select(F.col(join_key).alias("key"), F.struct("*").alias("found"))
        .join(skewed_keys_df, is_skewed, "left")
        .selectExpr(
            "key", "explode(sequence(0, coalesce(slices, 1) - 1)) AS slice", "found"
        )
    )
    lookup_cols = [
        F.col("found")[name].alias(name)
        for name in lookup_df.columns
        if name != join_key
    ]
    return salted_df.join(replicated_df, ["key", "slice"], how).select(
        "own.*", *lookup_cols
    )
