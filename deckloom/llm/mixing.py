"""Weighted mixing of corpus sources with exact word budgets.

Each document gets a hash-based random key. The keys are uniform, so equal-width key ranges are balanced and a source
of any size can be range-sorted without sampling. A document's prefix sum is the total of the preceding ranges plus a
running sum within its own range. Each source is truncated where that sum reaches its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED, uniform
from deckloom.llm.corpus import unique_column_name, unpack_row, pack_row
from deckloom.operators.partitions import get_shuffle_partitions, with_row_index
from deckloom.operators.reuse import materialize, evaluate_once
from deckloom.operators.skew import Lookup

Weights = Mapping[str | None, float] | Sequence[float]

_RANGES_PER_PARTITION = 4


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's word count, its source's size and target, and `taken`, the number of words it contributes.

    `weights` is either a mapping from `source` to weight (unlisted sources get zero) or a sequence that is cycled over
    the sources in code point order. Null is a separate source and sorts last. The total budget is `fraction` of all
    words, split across sources by weight. Each target is capped at `max_epochs` times the source's size, and the
    excess is redistributed to the other sources.

    For each source, `taken` sums to the rounded target: every document is included once per full epoch, and the
    remainder is filled in key order, truncating the last document. Words are delimited by ASCII whitespace; null and
    empty texts have none. Duplicate rows are counted separately and are interchangeable at the cutoff. The result does
    not depend on partitioning. Texts are counted in full regardless of length, empty input returns no rows, and
    existing columns are replaced only if their names collide with an output column.
    """
    planned = _allocate_word_budget(
        *_build_ranges(docs, weights, fraction, max_epochs, seed)
    )
    return unpack_row(
        planned, size="size", source_size="source_size", target="target", taken="taken"
    )


def expand_mix(plan: DataFrame) -> DataFrame:
    """Expand a plan into the mixed corpus: one row per document and zero-based `epoch`, with its word count in `taken`.

    The text at a source's cutoff is truncated after its last selected word. Documents that contribute no words are
    omitted.
    """
    return _expand_epochs(plan.select(pack_row(), "size", "taken"), "taken", "epoch")


def mix_corpus(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the rows of `plan_mix` followed by `expand_mix`, without the planning columns or a full corpus shuffle.

    Only the range containing a source's cutoff needs sorting; the other ranges are resolved map-side. Existing columns
    are never replaced: if `taken` or `epoch` already exists, the new column gets a trailing underscore.
    """
    keyed_docs, range_offsets = _build_ranges(docs, weights, fraction, max_epochs, seed)
    remainder = F.expr("try_mod(bigint(round(target)), source_size)")
    cutoffs = Lookup.of(
        range_offsets.where(
            remainder.between(
                F.col("range_start"), F.expr("range_start + range_size - 1")
            )
        )
    )
    joined = replace(cutoffs, rows=cutoffs.rows.withColumnRenamed("range", "cut")).join(
        keyed_docs, "origin", F.col("draw")
    )
    epochs = F.expr(
        "bigint(round(target)) DIV source_size + int(range < cut) AS epochs"
    )
    other_docs = joined.where("range != cut").select(
        "row", epochs, evaluate_once(F.col("size")).alias("size")
    )
    other_docs = other_docs.selectExpr("row", "size", "epochs * size AS taken")
    cutoff_docs = _allocate_word_budget(
        joined.where("range = cut").select(keyed_docs.columns), cutoffs.rows
    ).select(other_docs.columns)
    return _expand_epochs(
        other_docs.union(cutoff_docs),
        unique_column_name(docs, "taken"),
        unique_column_name(docs, "epoch"),
    )


def _build_ranges(
    docs: DataFrame, weights: Weights, fraction: float, max_epochs: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their key, range and size, and the ranges with their prefix sum and source target."""
    range_count = _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    keyed_docs = docs.select(
        pack_row(),
        F.struct("source").alias("origin"),
        uniform(seed, "mix", "doc_id", "text").alias("draw"),
        F.col("doc_id").alias("tiebreak"),
        F.expr(r"bigint(coalesce(regexp_count(text, r'\S+'), 0)) AS size"),
    ).withColumn("range", F.floor(F.col("draw") * range_count))
    ranges = materialize(
        keyed_docs.groupBy("origin", "range").agg(F.sum("size").alias("range_size"))
    )
    sources = _assign_source_weights(
        ranges.groupBy("origin").agg(F.sum("range_size").alias("source_size")), weights
    )
    range_offsets = ranges.join(
        _compute_source_targets(materialize(sources), fraction, max_epochs), "origin"
    ).withColumn(
        "range_start",
        F.sum("range_size").over(Window.partitionBy("origin").orderBy("range"))
        - F.col("range_size"),
    )
    return keyed_docs, range_offsets


def _allocate_word_budget(keyed_docs: DataFrame, range_offsets: DataFrame) -> DataFrame:
    running_window = (
        Window.partitionBy("origin", "range")
        .orderBy("draw", "tiebreak")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = keyed_docs.join(
        range_offsets.hint("shuffle_hash"), ["origin", "range"]
    ).withColumns(
        {
            "start": F.col("range_start")
            + F.sum("size").over(running_window)
            - F.col("size"),
            "budget": F.round("target").cast("long"),
        }
    )
    partial_epoch_sql = "least(size, greatest(budget % source_size - start, 0))"
    return with_offsets.withColumn(
        "taken",
        F.expr(
            f"if(size = 0, 0, (budget DIV source_size) * size + {partial_epoch_sql})"
        ),
    )


def _expand_epochs(planned: DataFrame, taken_col: str, epoch_col: str) -> DataFrame:
    exploded = planned.selectExpr(
        "*",
        "explode(if(taken > 0, sequence(0, int((taken - 1) DIV size)), NULL)) AS epoch",
    )
    exploded = exploded.withColumn("words", F.expr("least(size, taken - epoch * size)"))
    truncate_sql = (
        r"regexp_extract(row.text, concat(r'^(?:\s*+\S++){', words, '}+'), 0)"
    )
    return unpack_row(
        exploded,
        text=f"if(words = size, row.text, {truncate_sql})",
        **{taken_col: "words", epoch_col: "epoch"},
    )


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    ranked = with_row_index(sources, "rank", F.asc_nulls_last("origin.source"))
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    )


def _compute_source_targets(
    sources: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute word targets by water-filling, redistributing the excess from capped sources until convergence."""
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    prev_uncapped_count = None
    while True:
        is_uncapped = (F.col("weight") > 0) & (F.col("weight") * words_per_weight < cap)
        uncapped_count, uncapped_weight, remaining_words = sources.agg(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.sum("source_size") * float(fraction)
            - F.sum(F.when(~is_uncapped & (F.col("weight") > 0), cap).otherwise(0.0)),
        ).first()
        if uncapped_count in (0, prev_uncapped_count):
            return sources.select(
                "origin",
                "source_size",
                F.least(cap, F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_uncapped_count = uncapped_count
