"""Shared streaming utilities: the file source, the micro-batch loop, and state tracking each URL's latest fetch.

Late rows are always accepted, so there are no watermarks. Spark replays interrupted batches, so every job's
writes are idempotent.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.operators.documents import FETCH_ORDER
from deckloom.operators.reuse import materialize
from deckloom.sources.inputs import SCHEMAS
from deckloom.sources.store import Change, Store


@dataclass(frozen=True)
class FileStreamSource:
    """A Parquet streaming source that reads from `folder`, which defaults to the input table's folder.

    With an `interval` such as '5 minutes', the job polls indefinitely. Without one, it processes all new files,
    `files_per_batch` at a time, and returns. Each batch adds files to the job's tables, so they are compacted
    every `compact_every` batches.
    """

    folder: str | None = None
    files_per_batch: int | None = None
    interval: str | None = None
    compact_every: int = 1_000

    def read(self, spark: SparkSession, input_dir: str, table: str) -> DataFrame:
        """Return a streaming DataFrame with the input table's declared schema."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        folder = self.folder or f"{input_dir}/{table}.parquet"
        return (
            spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(folder)
        )

    def drain(
        self,
        stream_df: DataFrame,
        store: Store,
        table: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call `process_batch(batch_df, batch_id)` on each batch of updated rows, checkpointing to the store.

        `table` is the main table that `process_batch` writes. If no file has ever arrived, an empty batch creates it.

        Each batch is materialized, because every action would otherwise rerun its stateful operators. It is processed
        in the store's session, since a stateful stream's session has adaptive query execution disabled.
        """
        view_name = f"batch_{uuid.uuid4().hex}"

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            materialize(batch_df).createOrReplaceGlobalTempView(view_name)
            try:
                process_batch(store.spark.table(f"global_temp.{view_name}"), batch_id)
            finally:
                store.spark.catalog.dropGlobalTempView(view_name)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(materialize_and_process)
            .trigger(**trigger)
        )
        writer.start(
            checkpointLocation=f"{store.root}/streams/{table}"
        ).awaitTermination()
        if not store.has(table):
            process_batch(store.spark.createDataFrame([], stream_df.schema), -1)

    def upsert(
        self,
        store: Store,
        batch_id: int,
        changes: Mapping[str, Change],
        seen_before: DataFrame | None = None,
    ) -> None:
        """Upsert a batch's changes. `seen_before` holds the changed keys that were already in the streaming state.

        A change with a different key supplies these through its own `present`. While `is_state_in_sync` holds, only
        these keys are looked up, so a batch of entirely new keys needs no reads. Otherwise, all keys are looked up.
        """
        tables = list(changes)
        last_batch_id = _get_last_batch_id(store, list(changes))
        is_tracked = seen_before is not None and last_batch_id is not None

        def get_existing_keys(change: Change) -> DataFrame | None:
            known_keys_df = seen_before if change.present is None else change.present
            return known_keys_df if is_tracked and last_batch_id < batch_id else None

        store.upsert_all(
            {
                name: replace(change, present=get_existing_keys(change))
                for name, change in changes.items()
            }
        )
        if batch_id > 0 and batch_id % self.compact_every == 0:
            store.replace_all({name: store.read(name) for name in changes})
        if is_tracked:
            store.report(
                f"streams/{tables[0]}",
                {"batch_id": batch_id, "contents": _fingerprint_tables(store, tables)},
            )


DEFAULT_STREAM_SOURCE = FileStreamSource()


def is_state_in_sync(store: Store, tables: Sequence[str], batch_id: int) -> bool:
    """Return whether the tables are unchanged since this stream's previous batch, so its state covers all their keys."""
    last_batch_id = _get_last_batch_id(store, tables)
    return last_batch_id is not None and last_batch_id < batch_id


def with_count_offsets(per_url_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Append a -1 offset row per new fetch to a streaming aggregate that counts each URL's fetches in `so_far`."""
    return per_url_df.unionByName(
        fetches_df.selectExpr("url", "-1L AS so_far"), allowMissingColumns=True
    )


def get_previously_seen_urls(batch_df: DataFrame) -> DataFrame:
    """Return the URLs in a `with_count_offsets` batch that also appeared in an earlier batch."""
    return materialize(
        batch_df.groupBy("url")
        .agg(F.sum("so_far").alias("earlier"))
        .where("earlier > 0")
        .select("url")
    )


def with_latest_versions(fetches_df: DataFrame) -> DataFrame:
    """Append one row per URL to each batch of a fetch stream, with the URL's latest fetch version in `newest`.

    The state holds only that version and a count, not the document, and no table lookup is needed to find it.
    """
    latest_df = fetches_df.groupBy("url").agg(
        F.max(F.struct(*FETCH_ORDER)).alias("newest"), F.count("*").alias("so_far")
    )
    return fetches_df.unionByName(latest_df, allowMissingColumns=True)


def get_latest_fetches(batch_df: DataFrame) -> DataFrame:
    """Return the fetches in a `with_latest_versions` batch that match their URL's latest version, at most one per URL.

    `seen_before` indicates whether the URL appeared in an earlier batch.
    """
    return (
        batch_df.groupBy("url")
        .agg(
            F.expr("max(newest) AS newest"),
            F.expr("max(so_far) > count(fetch_id) AS seen_before"),
            F.expr(
                f"max(struct(struct({', '.join(FETCH_ORDER)}) AS version, doc)) AS arrived"
            ),
        )
        .where("arrived.version = newest")
        .select("url", "newest.*", "arrived.doc", "seen_before")
    )


def _get_last_batch_id(store: Store, tables: Sequence[str]) -> int | None:
    """Return this stream's batch ID that produced the current tables: -1 if they are new, None if no batch did."""
    report_name = f"streams/{tables[0]}"
    last_commit = (
        store.read_report(report_name)
        if store.has(f"reports/{report_name}")
        else {"batch_id": -1, "contents": None}
    )
    return (
        last_commit["batch_id"]
        if last_commit["contents"] == _fingerprint_tables(store, tables)
        else None
    )


def _fingerprint_tables(store: Store, tables: Sequence[str]) -> str | None:
    query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    folders = [
        path for name in tables if store.has(name) for path in store.folders(name)
    ]
    return (
        hashlib.sha256(repr((query_id, folders)).encode()).hexdigest()
        if folders
        else None
    )
