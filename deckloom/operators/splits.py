"""Reproducible train, validation and test splits with exact sizes and exact class proportions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from deckloom.functions.draws import DEFAULT_SEED, shuffle_key
from deckloom.operators.partitions import with_grouped_row_index

NUM_FOLDS = 5


def train_test_split(
    decks_df: DataFrame, stratify_by: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out 20% as 'test' and assign the 'train' decks to five folds."""
    return assign_splits(decks_df, {"test": Fraction(1, 5)}, stratify_by, seed=seed)


def train_val_test_split(
    decks_df: DataFrame, stratify_by: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out 10% as 'test' and another 10% (1/9 of the remainder) as 'val'."""
    return assign_splits(
        decks_df,
        {"test": Fraction(1, 10), "val": Fraction(1, 9)},
        stratify_by,
        seed=seed,
    ).drop("fold")


def assign_splits(
    df: DataFrame,
    holdouts: Mapping[str, Fraction],
    stratify_by: str | None = None,
    *,
    key: str = "deck_id",
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a `split` column and, for training rows, a `fold`. `key` must be unique.

    Each holdout in turn takes its fraction of the remaining rows, rounded up; the rest is 'train'. Rows are indexed
    by class and then by a hash of their key, so each split is a contiguous index range within a class. Folds are
    assigned round-robin, continuing across classes, which balances them within each class and overall.
    """
    indexed_df, remaining_sizes = with_grouped_row_index(
        df, "_place", stratify_by, shuffle_key(seed, "split", key), key
    )
    holdout_sizes = {}
    for name, fraction in holdouts.items():
        holdout_sizes[name] = apportion(
            math.ceil(fraction * sum(remaining_sizes)), remaining_sizes
        )
        remaining_sizes = [
            size - allocated
            for size, allocated in zip(remaining_sizes, holdout_sizes[name])
        ]

    ranges, end, num_held_out = [], 0, 0
    for class_index, train_size in enumerate(remaining_sizes):
        for name, sizes in holdout_sizes.items():
            end, num_held_out = (
                end + sizes[class_index],
                num_held_out + sizes[class_index],
            )
            ranges.append((end, name, "NULL"))
        end += train_size
        ranges.append((end, "train", f"(_place - {num_held_out}) % {num_folds}"))
    split_cases = " ".join(
        f"WHEN _place < {end} THEN '{name}'" for end, name, _ in ranges
    )
    fold_cases = " ".join(f"WHEN _place < {end} THEN {fold}" for end, _, fold in ranges)
    return indexed_df.selectExpr(
        "* EXCEPT (_place)",
        f"CASE {split_cases} END AS split" if ranges else "string(NULL) AS split",
        f"int(CASE {fold_cases} END) AS fold" if ranges else "int(NULL) AS fold",
    )


def stratified_sample(
    df: DataFrame,
    stratify_by: str,
    max_rows: int,
    key: str = "deck_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a hash-based stratified sample of exactly `max_rows` rows, or all if fewer. `key` must be unique."""
    indexed_df, class_sizes = with_grouped_row_index(
        df, "_place", stratify_by, shuffle_key(seed, "draw", key), key
    )
    ranges = zip(
        accumulate(class_sizes, initial=0),
        apportion(min(max_rows, sum(class_sizes)), class_sizes),
    )
    predicate = " OR ".join(
        f"_place BETWEEN {start} AND {start + sample_size - 1}"
        for start, sample_size in ranges
    )
    return indexed_df.where(predicate or "false").drop("_place")


def apportion(total: int, sizes: Sequence[int]) -> list[int]:
    """Allocate `total` among groups in proportion to their sizes, using the largest-remainder method."""
    quotas = [divmod(total * size, sum(sizes) or 1) for size in sizes]
    unallocated = total - sum(quotient for quotient, _ in quotas)
    rounded_up_groups = set(
        sorted(range(len(sizes)), key=lambda group: -quotas[group][1])[:unallocated]
    )
    return [
        quotient + (group in rounded_up_groups)
        for group, (quotient, _) in enumerate(quotas)
    ]
