"""Repartition for CPU-intensive work and assign row indexes without a single-partition sort."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.operators.reuse import materialize

# `monotonically_increasing_id` stores the per-partition row number in this many low bits and the partition ID above.
_ROW_BITS = 33
_SPLIT_BYTES = 32 * 2**20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs have enough splits."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        > parallelism * _SPLIT_BYTES
    ):
        return df
    return df.repartition(parallelism)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_fixed(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by key with a fixed partition count that AQE won't coalesce, for CPU-heavy steps on small data."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key_cols)


def with_row_index(df: DataFrame, index_col: str, *order_by: Column | str) -> DataFrame:
    """Add a zero-based row index. `order_by` must define a total order."""
    return with_grouped_row_index(df, index_col, None, *order_by)[0]


def with_grouped_row_index(
    df: DataFrame, index_col: str, group_col: str | None, *order_by: Column | str
) -> tuple[DataFrame, list[int]]:
    """Add a global zero-based row index and return the DataFrame along with the group sizes.

    Rows are sorted by the low-cardinality `group_col` and then by `order_by`, which must define a total order.

    `row_number` would sort all rows in a single task. Instead, rows are range-partitioned and numbered within each
    partition, and only the counts are collected to compute offsets. The checkpoint fixes the range boundaries,
    which Spark resamples whenever it plans a sort.
    """
    group_cols = [group_col] if group_col else []
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumn(
            index_col, F.monotonically_increasing_id()
        )
    )
    partition_sql = f"int(shiftright({index_col}, {_ROW_BITS}))"
    counts_df = sorted_df.groupBy(
        F.expr(f"{partition_sql} AS part"), F.expr(f"{group_col or 'NULL'} AS value")
    ).agg(F.expr(f"min({index_col}) AS first_row"), F.expr("count(*) AS size"))
    partition_sizes = Counter()
    group_sizes = Counter()
    for row in sorted(counts_df.collect(), key=lambda row: row.first_row):
        partition_sizes[row.part] += row.size
        group_sizes[row.value] += row.size
    offsets = accumulate(
        (partition_sizes[part] for part in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_sql}]"
    )
    return sorted_df.withColumn(
        index_col, F.expr(f"{offset_sql} + {index_col} % {2**_ROW_BITS}L")
    ), list(group_sizes.values())
