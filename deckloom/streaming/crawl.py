"""Streaming jobs that incrementally process the output of a running crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.operators import documents, labels, pages
from deckloom.operators.reuse import materialize
from deckloom.sources.inputs import read_input
from deckloom.sources.store import Change, Store
from deckloom.streaming.arrivals import (
    DEFAULT_STREAM_SOURCE,
    FileStreamSource,
    is_state_in_sync,
    get_previously_seen_urls,
    with_count_offsets,
)

_RESULT_TABLES = ("page_results", "error_pages")
_PHRASE_TABLES = ("url_phrases", "phrase_counts")


def stream_crawl_results(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    arrivals: FileStreamSource = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Convert incoming deck pages to crawl results, keeping the latest result and the attempt count per URL.

    A newer failed fetch replaces a deck with an empty result. An unparseable page counts as an attempt and is added
    to `error_pages`, but produces no result. The streaming state holds page IDs and a count per URL, so a batch of
    new URLs needs no table reads. Each URL's row records the last batch applied to it, making replays idempotent.
    """
    store = Store(spark, output_dir)
    fetches_df = pages.filter_deck_pages(arrivals.read(spark, input_dir, "site_pages"))
    results_df = pages.to_crawl_results(pages.read_decks(fetches_df)).dropDuplicates(
        ["page_id"]
    )
    fetch_counts_df = with_count_offsets(
        fetches_df.groupBy("url").agg(F.count("*").alias("so_far")), fetches_df
    )
    result_cols = [
        *pages.PAGE_ORDER,
        "state",
        "name",
        "main_copies",
        "side_copies",
        "doc",
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.where("so_far IS NULL")
        stored_urls_df = _get_possibly_stored_urls(
            store, _RESULT_TABLES, batch_df, batch_id
        )
        attempts_df = incoming_df.selectExpr(
            "url", *result_cols, "1L AS attempts", "bigint(NULL) AS batch_id"
        )
        stored_urls_df = stored_urls_df.join(incoming_df, "url", "left_semi")
        if store.has("page_results"):
            attempts_df = attempts_df.unionByName(
                store.rows_of("page_results", stored_urls_df)
            )
        per_url_df = attempts_df.groupBy("url").agg(
            F.expr(
                f"max(struct(state != 'error' AS is_readable, struct({', '.join(result_cols)}) AS result)) AS newest"
            ),
            F.expr(
                f"coalesce(sum(attempts) FILTER (WHERE batch_id = {batch_id}), sum(attempts)) AS attempts"
            ),
        )
        updates_df = materialize(
            per_url_df.selectExpr(
                "url", "newest.result.*", "attempts", f"{batch_id}L AS batch_id"
            )
        )
        errors_df = incoming_df.where("state = 'error'").select("page_id", "url")
        changes = (
            Change(updates_df, ["url"]),
            Change(errors_df, ["page_id"], present=errors_df.limit(0)),
        )
        arrivals.upsert(
            store, batch_id, dict(zip(_RESULT_TABLES, changes)), stored_urls_df
        )

    arrivals.drain(
        results_df.unionByName(fetch_counts_df, allowMissingColumns=True),
        store,
        "page_results",
        process_batch,
    )
    return (
        store.read("page_results")
        .where("state != 'error'")
        .drop("fetched_at", "doc", "batch_id")
    )


def stream_phrase_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    arrivals: FileStreamSource = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Maintain running counts of archetype phrases in incoming documents, flagging unmapped phrases for the curator.

    Each URL counts toward the phrase in its latest document, so a newer document retracts the previous phrase. A batch
    only applies +1 and -1 deltas to the counts. Counts and URL phrases are updated together, so a replay's deltas sum
    to zero. The previous phrase is looked up only for URLs already in the streaming state.
    """
    store = Store(spark, output_dir)
    mappings_df = read_input(spark, input_dir, "tag_mappings")
    fetches_df = arrivals.read(spark, input_dir, "scraped_decks")
    latest_phrase = F.max_by("phrase", F.struct(*documents.FETCH_ORDER)).alias("phrase")
    per_url_df = (
        documents.parse(fetches_df)
        .groupBy("url")
        .agg(latest_phrase, F.count("*").alias("so_far"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        url_phrases_df = batch_df.where("so_far > 0").drop("so_far")
        stored_urls_df = _get_possibly_stored_urls(
            store, _PHRASE_TABLES, batch_df, batch_id
        )
        counts_df = url_phrases_df.selectExpr("phrase", "1L AS decks")
        if store.has("url_phrases"):
            counts_df = counts_df.union(
                store.rows_of("url_phrases", stored_urls_df).selectExpr("phrase", "-1L")
            )
            counts_df = sum_by_phrase(counts_df)
            counts_df = counts_df.union(
                store.rows_of("phrase_counts", counts_df.select("phrase")).select(
                    "phrase", "decks"
                )
            )
        counts_df = sum_by_phrase(counts_df)
        positive_counts_df = labels.with_is_mapped(
            counts_df.where("decks > 0"), mappings_df
        )
        changes = (
            Change(url_phrases_df, ["url"]),
            Change(
                positive_counts_df, ["phrase"], removed=counts_df, present=counts_df
            ),
        )
        arrivals.upsert(
            store, batch_id, dict(zip(_PHRASE_TABLES, changes)), stored_urls_df
        )

    def sum_by_phrase(counts_df: DataFrame) -> DataFrame:
        return materialize(
            counts_df.dropna().groupBy("phrase").agg(F.sum("decks").alias("decks"))
        )

    arrivals.drain(
        with_count_offsets(per_url_df, fetches_df),
        store,
        "phrase_counts",
        process_batch,
    )
    return store.read("phrase_counts")


def _get_possibly_stored_urls(
    store: Store, tables: tuple[str, ...], batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the batch's URLs that may already exist in the tables. For a replayed batch, return all of its URLs."""
    return (
        get_previously_seen_urls(batch_df)
        if is_state_in_sync(store, tables, batch_id)
        else batch_df.select("url").distinct()
    )
