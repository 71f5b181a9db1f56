"""Shared helpers for corpus operators: reading tables, building document keys and sampling training data.

A document table has `doc_id` and `text` columns. Both are nullable and may contain duplicates. Operators pack all other
columns into one struct to avoid name collisions with intermediate columns. An output column replaces an input column
of the same name.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.functions.draws import uniform

_BINS_PER_HALVING = 64


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def document_key() -> Column:
    """Return the join key for a document's results. It is never null, and equal only for the same ID and text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def pack_row() -> Column:
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, /, **outputs: Column | str) -> DataFrame:
    """Select the columns packed by `pack_row`, followed by `outputs`, given as Columns or SQL expressions."""
    packed_cols = {
        name: F.col("row")[name] for name in rows.schema["row"].dataType.names
    }
    retained_cols = {
        name: value
        for name, value in packed_cols.items()
        if name in outputs or name.lower() not in outputs
    }
    output_cols = {
        name: F.expr(value) if isinstance(value, str) else value
        for name, value in outputs.items()
    }
    return rows.select(
        *(value.alias(name) for name, value in (retained_cols | output_cols).items())
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to a lowercase name until it does not collide with an existing column."""
    return (
        unique_column_name(rows, f"{name}_")
        if name in map(str.lower, rows.columns)
        else name
    )


def sql_let(body: str, /, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order.

    Catalyst would otherwise inline the bindings into lambdas and evaluate them once per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases only A-Z. For ASCII text it uses `lower`, which is equivalent and much faster."""
    return f"""if(length({text}) = octet_length({text}), lower({text}),
        translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))"""


def bounded_sample(
    rows: DataFrame, budget: int, size: Column, key: Column, stratum: Column, seed: int
) -> DataFrame:
    """Sample whole rows by the hash of `key`, up to a total size of `budget` split equally across strata.

    Only a histogram of the hash values is collected. Its bins are logarithmic, so the resolution is the same for a
    billion rows as for a thousand. A bin too large to fit, such as one with many duplicates, is skipped unless no
    other bin in its stratum fits.
    """
    hash_bin = F.floor(
        F.log2(uniform(seed, "training sample", key)) * _BINS_PER_HALVING
    )
    histograms = defaultdict(list)
    for name, bin_id, bin_size in (
        rows.groupBy(stratum.alias("stratum"), hash_bin.alias("draw"))
        .agg(F.sum(size))
        .collect()
    ):
        histograms[name].append((bin_id, bin_size))
    if not histograms:
        return rows
    stratum_budget = budget / len(histograms)
    cutoffs = {}
    skipped_bins = []
    for name, histogram in histograms.items():
        selected, sampled_size = [], 0
        for bin_id, bin_size in sorted(histogram):
            if sampled_size + bin_size <= stratum_budget:
                selected.append(bin_id)
                sampled_size += bin_size
            elif sampled_size > stratum_budget / 2:
                break
        cutoffs[name] = max(selected, default=min(histogram)[0])
        skipped_bins += [
            f"{bin_id} {name}"
            for bin_id, _ in histogram
            if bin_id < cutoffs[name] and bin_id not in selected
        ]
    cutoff = F.map_from_arrays(F.lit(list(cutoffs)), F.lit(list(cutoffs.values())))[
        stratum
    ]
    return rows.where(
        (hash_bin <= cutoff) & ~F.concat_ws(" ", hash_bin, stratum).isin(skipped_bins)
    )
