"""Spark session configuration and a helper for running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Use RocksDB because streaming state holds one entry per key ever seen and outgrows the heap.
# With changelog checkpointing, each micro-batch uploads only the entries it changed.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ROCKSDB_STATE_SETTINGS,
}
MAX_PARALLEL_ACTIONS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("deckloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(
    actions: Iterable[Callable[[], Any]], max_workers: int = MAX_PARALLEL_ACTIONS
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently to keep executors busy, and return their results in input order.

    The actions inherit the caller's job group and scheduler pool. The first failure in input order is raised.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers) as pool:
        # Create a decorator per action: all targets of one decorator share a copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)
