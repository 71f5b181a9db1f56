"""Exact deduplication of a growing directory of documents, using stateful streaming.

The streaming state is stored on disk and never expires. For each digest it records the first document seen: its ID,
which is stable from then on, and a locator (file path and row index). Texts are neither stored in the state nor
shuffled with the digests. Only when digests match are both texts fetched by their locators and compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deckloom.llm.corpus import unpack_row, pack_row
from deckloom.operators.reuse import as_lookup, materialize, eager_shuffle_cleanup
from deckloom.operators.skew import salted_join
from deckloom.session import ROCKSDB_STATE_SETTINGS, overridden
from deckloom.sources.folders import list_child_names
from deckloom.sources.store import Store
from deckloom.streaming.arrivals import FileStreamSource

_LEDGER_NAME = "sightings"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def update_dedup_ledger(
    spark: SparkSession,
    source: str,
    state_dir: str | None = None,
    max_batches: int = 4,
    hash_fn: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Stream the Parquet files at `source` not yet processed with this `state_dir`, and return the updated ledger.

    The ledger has one row per processed document: doc_id, locator, digest, and the `first_id` and `first_locator`
    stored in the state for that digest. `colliding_text` is null unless the document's bytes differ from the first
    document's, so different texts are never merged, however weak `hash_fn` is.

    Null text is treated as empty, and texts of any length are hashed and compared in full. Columns other than doc_id
    and text are ignored regardless of name, and empty files add no rows. Files must not change once processed. Each
    micro-batch rereads the earlier files in which it has digest matches, so a backlog is processed in at most
    `max_batches` batches. An interrupted call resumes from its unfinished batch.
    """
    store = Store(spark, state_dir)
    source_df = spark.read.parquet(source).select("doc_id", "text")
    files_per_batch = max(-(-len(source_df.inputFiles()) // max_batches), 1)
    docs = spark.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    docs = docs.parquet(_to_stream_path(spark, source))
    digests = docs.select(
        hash_fn(F.expr("coalesce(text, '')")).alias("digest"),
        _row_locator(docs),
        "doc_id",
    )
    # The batch timestamp is checkpointed with the batch's files, so a replay selects the same first documents.
    timestamped = digests.withColumn("seen_at", F.current_timestamp())
    first_seen = timestamped.groupBy("digest").agg(
        F.expr("min(struct(seen_at, locator, doc_id)) AS first")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if (
            not store.has(_LEDGER_NAME)
            or store.read(_LEDGER_NAME).where(f"batch_id = {batch_id}").isEmpty()
        ):
            with eager_shuffle_cleanup(spark):
                store.append(
                    _LEDGER_NAME,
                    _verify_batch(batch, source_df.schema).withColumn(
                        "batch_id", F.expr(f"{batch_id}L")
                    ),
                )

    with overridden(spark, ROCKSDB_STATE_SETTINGS):
        FileStreamSource().drain(
            digests.unionByName(first_seen, allowMissingColumns=True),
            store,
            _LEDGER_NAME,
            write_batch,
        )
    return store.read(_LEDGER_NAME)


def label_duplicate_groups(ledger: DataFrame) -> DataFrame:
    """Add each duplicate group's `group_size`, its largest doc_id as `keep_id`, and a `kept` flag to the ledger.

    Null IDs sort first. Exactly one row is kept per distinct text; ties on the largest ID go to the last in file order.
    """
    keyed_ledger = ledger.withColumn(
        "content", F.struct("first_locator", "colliding_text")
    )
    last_record = F.expr("max(struct(doc_id, locator)) AS last")
    groups = keyed_ledger.groupBy("content").agg(
        F.expr("count(*) AS group_size"), last_record
    )
    return salted_join(keyed_ledger, groups, "content", F.col("locator")).selectExpr(
        *ledger.columns,
        "last.doc_id AS keep_id",
        "group_size",
        "locator = last.locator AS kept",
    )


def drop_exact_duplicates(
    spark: SparkSession, source: str, state_dir: str | None = None
) -> DataFrame:
    """Deduplicate documents at `source` using `label_duplicate_groups`, preserving all columns regardless of name."""
    docs = spark.read.parquet(source)
    duplicates = (
        label_duplicate_groups(update_dedup_ledger(spark, source, state_dir))
        .where("NOT kept")
        .select("locator")
    )
    return unpack_row(
        docs.select(pack_row(), _row_locator(docs)).join(
            as_lookup(duplicates), "locator", "left_anti"
        )
    )


def _verify_batch(batch: DataFrame, schema: StructType) -> DataFrame:
    """Check for hash collisions and return ledger rows. The batch holds both new documents and their digests' state."""
    state = batch.where("locator IS NULL").selectExpr(
        "digest", "first.doc_id AS first_id", "first.locator AS first_locator"
    )
    new_docs = materialize(
        salted_join(
            batch.where("first IS NULL").drop("first"),
            state,
            "digest",
            F.col("locator"),
        )
    )
    candidates = new_docs.where("locator != first_locator")
    texts = materialize(
        _fetch_texts(
            candidates.selectExpr("explode(array(locator, first_locator)) AS locator"),
            schema,
        )
    )
    compared = salted_join(
        candidates,
        texts.toDF("first_locator", "first_text"),
        "first_locator",
        F.col("locator"),
    )
    compared = compared.join(texts, "locator", "left").selectExpr(
        *new_docs.columns,
        """CASE WHEN binary(text) = binary(first_text) THEN NULL WHEN binary(text) != binary(first_text) THEN text
           ELSE raise_error(first_locator.file || ' has changed since it was read') END AS colliding_text""",
    )
    return new_docs.where("locator = first_locator").unionByName(
        compared, allowMissingColumns=True
    )


def _fetch_texts(locators: DataFrame, schema: StructType) -> DataFrame:
    """Return (locator, text) for a superset of the given locators, reading only the files they reference."""
    files = [
        _escape_glob(unquote(file))
        for (file,) in locators.select("locator.file").distinct().collect()
    ]
    if not files:
        return locators.selectExpr("locator", "'' AS text")
    docs = locators.sparkSession.read.schema(schema).parquet(*files)
    locator_hashes = as_lookup(
        locators.select(F.xxhash64("locator").alias("mark")).distinct()
    )
    texts = docs.select(_row_locator(docs), F.expr("coalesce(text, '') AS text"))
    return texts.join(
        locator_hashes, F.xxhash64("locator") == F.col("mark"), "left_semi"
    )


def _row_locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _to_stream_path(spark: SparkSession, source: str) -> str:
    """Convert a single-file path to a glob, since a file stream only accepts a directory or a glob pattern."""
    is_file = list_child_names(spark, source) == [source.rpartition("/")[2]]
    return f"{source[:-1]}[{source[-1]}]" if is_file else source
