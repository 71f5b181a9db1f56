"""Materialize DataFrames for reuse and broadcast them based on their measured size."""

from __future__ import annotations

from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deckloom.session import overridden
from deckloom.sources.folders import get_checkpoint_folder

BROADCAST_LIMIT_SETTING = "spark.deckloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared checkpoint folder so they survive executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute aggregates over them in the same pass."""
    observation = Observation()
    rows = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return rows, observation.get


def as_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the small side of a join and add a broadcast hint if it is within the broadcast limit.

    Larger inputs get no hint and use a regular shuffle join. If the join key may be skewed, use `skew.Lookup`.
    """
    rows, can_broadcast = materialize_and_check_size(rows)
    return F.broadcast(rows) if can_broadcast else rows


def materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized rows and whether they are small enough to broadcast."""
    rows, metrics = materialize_with_metrics(
        rows, size=F.coalesce(F.sum(_estimate_row_bytes(rows)), F.lit(0))
    )
    return rows, metrics["size"] <= broadcast_limit(rows.sparkSession)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes for the null bitmap, 8 per column, plus variable-length values."""
    size = F.lit(8 + 8 * len(rows.columns)).cast("long")
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            size += F.coalesce(F.octet_length(f"`{name}`"), F.lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            size += F.coalesce(2 * F.octet_length(F.to_json(f"`{name}`")), F.lit(0))
    return size


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action instead of at garbage collection."""
    return overridden(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every predicate that it pushes down. It cannot push a predicate
    through a generator, so the value is emitted by exploding a single-element array.
    """
    return F.explode(F.array(expr))
