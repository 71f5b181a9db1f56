"""Crawl jobs that parse stored pages and reconcile the link lists with the saved results."""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.operators import documents, frontier, pages
from deckloom.operators.keyed import last_per_key
from deckloom.operators.reuse import materialize, materialize_with_metrics
from deckloom.session import run_in_parallel
from deckloom.sources import json_files
from deckloom.sources.inputs import read_input
from deckloom.sources.store import Store

NUM_BATCHES = 3
# Number of hash buckets used to prefilter pages by id. This bounds the broadcast size, and a hash collision only
# costs parsing an extra page.
_PAGE_SLOTS = 2**21


def deck_links_harvest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract links to crawl from the stored listing pages of both deck sites and write one JSON list per site."""
    links = materialize(pages.extract_links(read_input(spark, input_dir, "site_pages")))
    entries = links.sortWithinPartitions("page_id", "pos").drop("page_id", "pos")
    Store(spark, output_dir).publish(
        "harvested_links", partial(json_files.write_link_lists, entries)
    )
    return links


def deck_pages_parse_source_a(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract deck records from the tournament site's pages, splitting card lines into main deck and sideboard.

    Valid pages are written as JSON documents. Pages that fail to parse are logged and do not fail the job.
    """
    return _export_site(spark, input_dir, output_dir, pages.TOURNAMENT_SITE).selectExpr(
        "page_id",
        "url",
        "state",
        "event",
        "name",
        "placement",
        "formats[0] AS format_name",
        "weak_archetype",
        "decklist",
        "sideboard",
    )


def deck_pages_parse_source_b(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract deck records, with all their legal formats, from the deck-building site's pages.

    Valid pages are written as JSON documents. Pages that fail to parse are logged and do not fail the job.
    """
    records = _export_site(spark, input_dir, output_dir, pages.BUILDER_SITE)
    return records.select(
        "page_id", "url", "state", "name", "formats", "decklist", "sideboard"
    )


def crawl_round(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    instalments: int = NUM_BATCHES,
) -> DataFrame:
    """Parse the fetched pages of pending links, mark those links processed and return each link's outcome.

    Results are saved to `crawl_results` in `instalments` equal-sized batches, so an interrupted run resumes with the
    unsaved links. A failed fetch is recorded as a result without a document. A page that fails to parse is logged, and
    its link stays pending for a retry.
    """
    store = Store(spark, output_dir)
    links = read_input(spark, input_dir, "deck_links")
    previous_results = documents.get_latest_fetches(
        read_input(spark, input_dir, "scraped_decks")
    ).selectExpr(
        "url",
        "'earlier' AS outcome",
        "bigint(NULL) AS main_copies",
        "bigint(NULL) AS side_copies",
        "doc",
    )
    store.insert_missing("crawl_results", previous_results, ["url"])

    deck_pages = pages.filter_deck_pages(read_input(spark, input_dir, "site_pages"))
    pending_pages = (
        last_per_key(
            deck_pages.select("url", *pages.PAGE_ORDER), ["url"], pages.PAGE_ORDER
        )
        .join(links.selectExpr("link AS url").distinct(), "url")
        .join(store.read("crawl_results"), "url", "left_anti")
    )
    errors = _save_results(
        store, deck_pages, pending_pages.select("page_id"), instalments
    )

    results = store.read("crawl_results")
    run_in_parallel(
        [
            lambda: store.replace(
                "deck_links",
                frontier.apply_status_updates(frontier.reconcile(links, results)),
            ),
            partial(store.log, "error_pages", errors),
        ]
    )
    return frontier.outcomes(links, results, errors)


def crawl_resume(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover an interrupted crawl: requeue links whose result was lost and mark those with a result as processed."""
    store = Store(spark, output_dir)
    reconciled, action_counts = materialize_with_metrics(
        frontier.reconcile(
            read_input(spark, input_dir, "deck_links"),
            read_input(spark, input_dir, "scraped_decks"),
        ),
        requeued=F.expr("count_if(action = 'requeue')"),
        marked=F.expr("count_if(action = 'mark_processed')"),
    )
    store.replace("deck_links", frontier.apply_status_updates(reconciled))
    store.report("crawl_resume", action_counts)
    return reconciled.select("link_no", "site", "link", "action", "new_status")


def crawl_progress(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report crawl progress per site."""
    return frontier.summarize_progress(read_input(spark, input_dir, "deck_links"))


def crawl_site_quotas(
    spark: SparkSession,
    input_dir: str,
    *,
    slots: int = frontier.FETCH_SLOTS,
    site_slots: int = frontier.MAX_SLOTS_PER_SITE,
) -> DataFrame:
    """Allocate fetch slots to sites by backlog, with a per-site cap to avoid overloading any of them."""
    return frontier.allocate_quotas(
        read_input(spark, input_dir, "deck_links"), slots, site_slots
    )


def crawl_fetch_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    slots: int = frontier.FETCH_SLOTS,
    site_slots: int = frontier.MAX_SLOTS_PER_SITE,
) -> DataFrame:
    """Write all pending links as one ordered queue that interleaves the sites by their quotas."""
    queue = frontier.fetch_queue(
        read_input(spark, input_dir, "deck_links"), slots, site_slots
    )
    return Store(spark, output_dir).replace("fetch_queue", queue.orderBy("queue_pos"))


def crawl_frontier_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge newly harvested links into the frontier table, deduplicating them and preserving crawl progress."""
    store = Store(spark, output_dir)
    keys = ["site", "link"]
    existing = frontier.deduplicate_links(read_input(spark, input_dir, "deck_links"))
    harvested = frontier.count_harvested_links(
        pages.extract_links(read_input(spark, input_dir, "site_pages"))
    )
    _, harvested = run_in_parallel(
        [
            partial(store.upsert, "frontier", existing, keys),
            partial(materialize, harvested),
        ]
    )
    store.insert_missing(
        "frontier",
        harvested.selectExpr(*keys, f"'{frontier.STATUS_PENDING}' AS status"),
        keys,
    )
    return (
        store.read("frontier")
        .join(existing.selectExpr(*keys, "true AS is_known"), keys, "left")
        .join(harvested, keys, "left")
        .selectExpr(
            *keys,
            "is_known IS NULL AS is_new",
            "status",
            "coalesce(times_harvested, 0) AS times_harvested",
        )
    )


def _export_site(
    spark: SparkSession, input_dir: str, output_dir: str | None, site: str
) -> DataFrame:
    store = Store(spark, output_dir)
    suffix = site.replace(" ", "_")
    records = materialize(
        pages.READERS[site](read_input(spark, input_dir, "site_pages")).distinct()
    )
    valid_documents = records.where("state = 'ok'").select(pages.to_document_json())
    run_in_parallel(
        [
            partial(
                store.publish, f"deck_documents_{suffix}", valid_documents.write.text
            ),
            partial(store.log, f"error_pages_{suffix}", pages.error_pages(records)),
        ]
    )
    return records


def _save_results(
    store: Store, deck_pages: DataFrame, pending_ids: DataFrame, instalments: int
) -> DataFrame:
    """Parse the pages in `pending_ids`, append their results and return the pages that failed to parse.

    Each batch is a range of page ids, which lets its scan skip most files. Pages are parsed without being shuffled, and
    only the parsed records are joined on page id. Each batch is saved before the next is read.
    """
    quantiles = [i / instalments for i in range(1, instalments)]
    pending_ids, metrics = materialize_with_metrics(
        pending_ids, cuts=F.percentile_approx("page_id", [0.0, *quantiles])
    )
    hash_bucket = F.pmod(F.hash("page_id"), _PAGE_SLOTS).alias("slot")

    def save_batch(start: int, end: int | None) -> DataFrame:
        in_range = f"page_id >= {start}" + (
            f" AND page_id < {end}" if end is not None else ""
        )
        batch_ids = pending_ids.where(in_range)
        candidates = deck_pages.where(in_range).select("*", hash_bucket)
        candidates = candidates.join(
            F.broadcast(batch_ids.select(hash_bucket).distinct()), "slot", "left_semi"
        )
        results = pages.to_crawl_results(pages.read_decks(candidates)).dropDuplicates(
            ["page_id"]
        )
        results = materialize(results.join(batch_ids, "page_id", "left_semi"))
        completed = results.where("state != 'error'")
        store.append(
            "crawl_results",
            completed.selectExpr(
                "url", "state AS outcome", "main_copies", "side_copies", "doc"
            ),
        )
        return pages.error_pages(results)

    ranges = pairwise([*sorted(set(metrics["cuts"] or [0])), None])
    return reduce(DataFrame.union, [save_batch(*bounds) for bounds in ranges])
