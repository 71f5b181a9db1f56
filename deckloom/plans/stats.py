"""Statistics jobs: computing deck features from stored decks, or directly from documents or pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.operators import cleaning, decks, labels, pages, stats
from deckloom.operators.keyed import last_per_key
from deckloom.operators.partitions import get_shuffle_partitions
from deckloom.operators.reuse import materialize
from deckloom.plans import datasets
from deckloom.plans.datasets import BUCKETED_COPIES_PATH, STORED_STATS_PATH
from deckloom.session import run_in_parallel
from deckloom.sources.buckets import replace_bucketed
from deckloom.sources.inputs import read_input
from deckloom.sources.store import Store

HEADLINE_STATS = ("avg_cmc", "dominant_type", "main_tribe")


def deck_stats_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the feature table: average cost, cost curve, colors, dominant type and main tribe of every deck.

    Upserts into `stored/deck_stats` and reports its row count and top decks by average cost as a sanity check.
    """
    store = Store(spark, output_dir)
    store.upsert(
        STORED_STATS_PATH,
        stats.with_audit_columns(datasets.compute_stored_deck_stats(spark, input_dir)),
        ["deck_id"],
    )
    deck_stats = store.read(STORED_STATS_PATH)
    row_count, top_decks = run_in_parallel(
        [deck_stats.count, stats.rank_by_avg_cost(deck_stats).collect]
    )
    store.report(
        "deck_stats",
        {"rows": row_count, "highest_avg_cmc": [deck.asDict() for deck in top_decks]},
    )
    return deck_stats.drop("generated_at")


def deck_stats_bucketed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Write the main-deck lines bucketed by `deck_id`, then compute deck statistics from them without a shuffle.

    If `output_dir` equals `input_dir`, later statistics and model jobs reuse the bucketed table until the source
    files change. Duplicate card lines are pre-aggregated so that a single deck cannot skew its bucket.
    """
    store = Store(spark, output_dir)
    fingerprint = datasets.get_lines_fingerprint(spark, input_dir)
    # Aggregate non-positive copy counts separately so they cannot cancel out a card that the deck contains.
    grouped = datasets.read_main_lines(spark, input_dir).groupBy(
        "deck_id", "card_id", F.expr("copies > 0 AS is_played")
    )
    totals = grouped.agg(F.sum("copies").alias("copies")).drop("is_played")
    lines = replace_bucketed(
        store,
        BUCKETED_COPIES_PATH,
        totals,
        "deck_id",
        buckets or get_shuffle_partitions(spark),
    )
    store.report(BUCKETED_COPIES_PATH, fingerprint)
    return stats.deck_stats(lines, datasets.card_weights(spark, input_dir))


def deck_stats_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, since: str
) -> DataFrame:
    """Recompute `stored/deck_stats` for only the decks that received main-deck lines at or after the time `since`.

    A store without the table first gets that of the earlier lines. Returns every deck with what the refresh did to
    it ('inserted', 'updated' or 'kept') and its average cost before.
    """
    store = Store(spark, output_dir)
    lines = datasets.read_main_lines(spark, input_dir)
    weights = datasets.card_weights(spark, input_dir)
    is_new = F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    if not store.has(STORED_STATS_PATH):
        store.replace(
            STORED_STATS_PATH,
            stats.with_audit_columns(stats.deck_stats(lines.where(~is_new), weights)),
        )
    previous = store.read(STORED_STATS_PATH).selectExpr(
        "deck_id", "avg_cmc AS previous_avg_cmc"
    )
    affected_ids = materialize(stats.get_affected_deck_ids(lines.where(is_new)))
    refreshed = stats.deck_stats(
        lines.join(affected_ids, "deck_id", "left_semi"), weights
    )
    store.upsert(STORED_STATS_PATH, stats.with_audit_columns(refreshed), ["deck_id"])
    action = "CASE WHEN touched IS NULL THEN 'kept' WHEN previous_avg_cmc IS NULL THEN 'inserted' ELSE 'updated' END"
    return (
        store.read(STORED_STATS_PATH)
        .join(affected_ids.withColumn("touched", F.lit(True)), "deck_id", "left")
        .join(previous, "deck_id", "left")
        .selectExpr(
            "deck_id", f"{action} AS action", "previous_avg_cmc", *stats.STAT_COLUMNS
        )
    )


def deck_stats_top_cost(
    spark: SparkSession, input_dir: str, *, top: int = 5
) -> DataFrame:
    """Return the decks with the highest average cost, as a sanity check after a statistics run."""
    return stats.rank_by_avg_cost(
        datasets.compute_stored_deck_stats(spark, input_dir), top
    )


def scraped_decks_to_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build labelled feature rows from raw deck documents: clean, resolve names, compute statistics and map tags."""
    result, deck_stats = _load_with_stats(
        spark, input_dir, datasets.read_valid_decks(spark, input_dir)
    )
    tags = labels.map_deck_tags(
        result.decks, read_input(spark, input_dir, "tag_mappings"), "url"
    )
    deck_labels = labels.choose_labels(
        tags, read_input(spark, input_dir, "archetypes"), "url"
    )
    return Store(spark, output_dir).replace(
        "labelled_features", deck_stats.join(deck_labels.drop("source"), "url", "left")
    )


def pages_to_deck_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute deck statistics directly from the stored pages of both sites, for reprocessing a crawl archive.

    Uses the latest valid page per URL. Unparseable pages and skipped decks are logged.
    """
    store = Store(spark, output_dir)
    records = materialize(pages.read_decks(read_input(spark, input_dir, "site_pages")))
    latest_records = last_per_key(
        records.where("state = 'ok'"), ["url"], pages.PAGE_ORDER
    )
    valid_decks = cleaning.filter_valid_decks(
        latest_records.drop("state"), read_input(spark, input_dir, "name_lists")
    )
    result, deck_stats = _load_with_stats(spark, input_dir, valid_decks)
    logs = {
        "error_pages": pages.error_pages(records),
        "skipped_decks": result.skipped.select("url", "name"),
    }
    archived_decks, _ = run_in_parallel(
        [
            partial(
                store.replace, "archived_decks", result.decks.join(deck_stats, "url")
            ),
            partial(store.log_all, logs),
        ]
    )
    return archived_decks.select(
        "url", "page_id", "site", "deck_hash", "main_copies", *HEADLINE_STATS
    )


def _load_with_stats(
    spark: SparkSession, input_dir: str, kept: DataFrame
) -> tuple[decks.DeckLoad, DataFrame]:
    result, weights = run_in_parallel(
        [
            partial(datasets.deck_load, spark, input_dir, kept),
            partial(datasets.card_weights, spark, input_dir),
        ]
    )
    return result, stats.deck_stats(result.board("main", "url"), weights, "url")
