"""Deduplicate and compare rows by key. All operations use aggregates, so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _select_per_key("min_by", df, key_cols, order_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _select_per_key("max_by", df, key_cols, order_by)


def find_changed_keys(old_df: DataFrame, new_df: DataFrame, key_col: str) -> DataFrame:
    """Return the distinct keys whose rows differ between two DataFrames, taking duplicate counts into account."""
    signed_df = old_df.withColumn("_sign", F.lit(-1)).unionByName(
        new_df.withColumn("_sign", F.lit(1))
    )
    return (
        signed_df.groupBy(old_df.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .where("_sign != 0")
        .select(key_col)
        .distinct()
    )


def _select_per_key(
    agg_func: str, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    columns = df.columns
    values_sql = ", ".join(f"`{name}`" for name in columns if name not in key_cols)
    agg_expr = F.expr(
        f"{agg_func}(struct({values_sql}), struct({', '.join(order_by)})) AS _row"
    )
    return (
        df.groupBy(*key_cols)
        .agg(agg_expr)
        .selectExpr(*(f"`{c}`" if c in key_cols else f"_row.`{c}`" for c in columns))
    )
