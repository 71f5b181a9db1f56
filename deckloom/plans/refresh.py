"""Incremental refresh of an existing warehouse from a new card dump and a new crawl."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.functions.decks import deck_id
from deckloom.operators import (
    catalog,
    cleaning,
    decks,
    documents,
    labels,
    listed,
    names,
    stats,
    vocabulary,
)
from deckloom.operators.keyed import find_changed_keys
from deckloom.operators.reuse import as_lookup, materialize, materialize_with_metrics
from deckloom.operators.skew import Lookup
from deckloom.plans import schema, warehouse
from deckloom.plans.catalog import log_rejects
from deckloom.plans.stats import HEADLINE_STATS
from deckloom.plans.tags import log_unmatched
from deckloom.session import run_in_parallel
from deckloom.sources.inputs import read_input
from deckloom.sources.store import Change, Store


class _TargetRows(NamedTuple):
    """The target state of a table for the keys in `scope`, or for all keys if `scope` is None."""

    rows: DataFrame
    key: str
    scope: DataFrame | None = None


def warehouse_refresh(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Merge a new card dump and crawl into the warehouse in `output_dir`, and return the action taken per deck.

    `input_dir` has the same tables as for a full rebuild, but needs only the new entries and fetches. The result
    matches a full rebuild with the new entries ordered last: skipped decks may now load, names may resolve to newer
    printings, and a deck is deleted if its newer document cannot be loaded. Only potentially affected decks are
    reloaded, and only changed rows are replaced. All tables are committed atomically, so an interrupted refresh is
    safe to retry. The refresh is idempotent.
    """
    store = Store(spark, output_dir)
    read = partial(read_input, spark, input_dir)
    previous_decks = store.read(warehouse.STAGED_DECKS)
    (dump, ref_data), new_docs = run_in_parallel(
        [
            partial(_extend_catalogue, store, input_dir),
            partial(_parse_newer_documents, store, read("scraped_decks")),
        ]
    )
    targets = _build_catalogue_targets(dump, input_dir) | _build_deck_targets(
        store, input_dir, dump, ref_data, new_docs
    )
    changes = run_in_parallel(
        partial(_compute_change, store, name, target)
        for name, target in targets.items()
    )
    store.upsert_all({name: change for name, change in zip(targets, changes) if change})

    decks_with_phrase = store.read(warehouse.STAGED_DECKS).where("phrase IS NOT NULL")
    logs = {
        "skipped_decks": store.read(warehouse.STAGED_SKIPS),
        **names.build_audit_logs(store.read(warehouse.STAGED_NAMES)),
    }
    fatal_rules, *_ = run_in_parallel(
        [
            partial(warehouse.validate, store),
            partial(store.log_all, logs),
            partial(log_rejects, store, dump, read("term_lists")),
            lambda: log_unmatched(
                store, labels.with_is_mapped(decks_with_phrase, read("tag_mappings"))
            ),
        ]
    )
    warehouse.raise_on_fatal_rules(fatal_rules)
    return _summarize_deck_actions(store, previous_decks)


def _extend_catalogue(
    store: Store, input_dir: str
) -> tuple[DataFrame, decks.ReferenceData]:
    """Return the combined card dump, with new entries numbered after existing ones, and its reference data."""
    existing = store.read(warehouse.STAGED_DUMP)
    incoming = warehouse.read_dump_with_digests(store.spark, input_dir)
    added = incoming.join(existing, "sent_as", "left_anti")
    last_no = existing.agg(F.expr("coalesce(max(entry_no), 0)")).scalar()
    first_no = added.agg(F.min("entry_no")).scalar()
    dump = materialize(
        existing.unionByName(
            added.withColumn("entry_no", F.col("entry_no") - first_no + last_no + 1)
        )
    )
    entries = catalog.filter_valid_entries(dump)
    name_lists = read_input(store.spark, input_dir, "name_lists")
    resolver = names.NameResolver.of(
        names.build_name_index(
            catalog.build_printed_cards(entries), catalog.build_face_names(entries)
        )
    )
    return dump, decks.ReferenceData(
        resolver, listed.companion_index(name_lists), name_lists
    )


def _parse_newer_documents(store: Store, fetches: DataFrame) -> DataFrame:
    """Parse the latest fetch per URL if the URL is new or the fetch is newer than its staged document."""
    version = F.struct(*documents.FETCH_ORDER)
    staged_versions = store.read(warehouse.STAGED_DOCUMENTS).select(
        "url", version.alias("known")
    )
    latest_fetches = documents.get_latest_fetches(fetches).join(
        staged_versions, "url", "left"
    )
    new_fetches = latest_fetches.where(
        F.isnull("known") | (version > F.col("known"))
    ).drop("known")
    return materialize(warehouse.parse_documents_for_staging(new_fetches))


def _build_catalogue_targets(dump: DataFrame, input_dir: str) -> dict[str, _TargetRows]:
    """Build targets for tables no larger than the catalog, which are recomputed in full and then diffed."""
    read = partial(read_input, dump.sparkSession, input_dir)
    entries = catalog.filter_valid_entries(dump)
    keywords = vocabulary.build_keywords(read("term_lists"))
    types = vocabulary.build_types(read("term_lists"))
    tables = {
        "keywords": keywords,
        "types": types,
        "archetypes": read("archetypes"),
        "cards": catalog.cards(entries),
        "card_faces": catalog.attach_images(
            catalog.build_faces(entries), read("image_files")
        ),
        "card_printings": catalog.build_printings(entries),
        "card_types": catalog.card_types(entries, types),
        "card_keywords": catalog.card_keywords(entries, keywords),
    }
    return _conform_targets(tables) | {
        warehouse.STAGED_DUMP: _TargetRows(dump, "sent_as")
    }


def _build_deck_targets(
    store: Store,
    input_dir: str,
    dump: DataFrame,
    ref_data: decks.ReferenceData,
    new_docs: DataFrame,
) -> dict[str, _TargetRows]:
    """Build targets for potentially affected decks and for the two tables that aggregate over all decks."""
    spark = store.spark
    new_doc_urls = as_lookup(new_docs.select("url"))
    docs = (
        store.read(warehouse.STAGED_DOCUMENTS)
        .join(new_doc_urls, "url", "left_anti")
        .unionByName(new_docs)
    )
    valid_decks = warehouse.filter_staged_decks(docs, ref_data.name_lists)
    digests = warehouse.list_digests(spark, input_dir)
    traits = catalog.build_card_traits(
        catalog.build_card_fronts(catalog.filter_valid_entries(dump))
    )
    resolved, weights = run_in_parallel(
        [
            partial(decks.resolve, valid_decks, ref_data),
            partial(stats.card_weights, traits),
        ]
    )

    if find_changed_keys(store.read(warehouse.STAGED_LISTS), digests, "list").isEmpty():
        urls = new_doc_urls.union(
            _find_urls_affected_by_catalogue(
                store, valid_decks, ref_data, resolved, traits
            )
        ).distinct()
    else:
        urls = docs.select("url")
    scope = as_lookup(urls.withColumn("deck_id", deck_id("url")))
    result = decks.load(
        materialize(valid_decks.join(scope, "url", "left_semi")), ref_data, resolved
    )
    tables = {
        **result.tables(),
        "deck_stats": stats.deck_stats(result.board("main"), weights),
        "deck_archetypes": labels.map_deck_tags(
            result.decks, read_input(spark, input_dir, "tag_mappings")
        ),
        "deck_formats": cleaning.deck_formats(result.decks),
    }

    def merge_with_stored(name: str) -> DataFrame:
        return (
            store.read(name)
            .join(scope, "deck_id", "left_anti")
            .unionByName(tables[name])
        )

    summaries = {
        "decks_deduplicated": decks.deduplicate(merge_with_stored("decks")),
        "formats": merge_with_stored("deck_formats").select("format_name").distinct(),
    }
    staged = warehouse.build_staging_tables(result)
    return {
        **_conform_targets(tables, scope),
        **_conform_targets(summaries),
        warehouse.STAGED_DOCUMENTS: _TargetRows(new_docs, "url", new_doc_urls),
        warehouse.STAGED_DECKS: _TargetRows(
            staged[warehouse.STAGED_DECKS], "url", scope
        ),
        warehouse.STAGED_SKIPS: _TargetRows(
            staged[warehouse.STAGED_SKIPS], "url", scope
        ),
        warehouse.STAGED_NAMES: _TargetRows(resolved.rows, "name"),
        warehouse.STAGED_LISTS: _TargetRows(digests, "list"),
    }


def _find_urls_affected_by_catalogue(
    store: Store,
    kept: DataFrame,
    ref_data: decks.ReferenceData,
    resolved: Lookup,
    traits: DataFrame,
) -> DataFrame:
    """Return the URLs of decks with a name that now resolves differently, or a card that gained its first face."""
    name_mappings = (
        df.select("name", "card_id")
        for df in (store.read(warehouse.STAGED_NAMES), resolved.rows)
    )
    changed_names = Lookup.of(find_changed_keys(*name_mappings, "name"))
    card_names = decks.extract_card_names(
        decks.with_companion(kept, ref_data.companions)
    )
    changed_cards = Lookup.of(
        find_changed_keys(warehouse.read_stored_traits(store), traits, "card_id")
    )
    affected_lines = changed_cards.join(
        store.read("deck_cards_maindeck"), "card_id", F.col("deck_id"), "inner"
    )
    affected_decks = store.read(warehouse.STAGED_DECKS).join(
        affected_lines.select("deck_id").distinct(), "deck_id"
    )
    return (
        changed_names.join(card_names, "name", F.col("url"), "inner")
        .select("url")
        .union(affected_decks.select("url"))
    )


def _conform_targets(
    tables: Mapping[str, DataFrame], scope: DataFrame | None = None
) -> dict[str, _TargetRows]:
    """Build targets that conform to the warehouse schema, using each table's first column as the upsert key."""
    return {
        name: _TargetRows(
            schema.conform_to_schema(name, df), schema.TABLES[name][0].name, scope
        )
        for name, df in tables.items()
    }


def _compute_change(store: Store, name: str, wanted: _TargetRows) -> Change | None:
    """Diff a table against its target, ignoring `generated_at`, and return the change or None if they match."""
    stored = (
        store.read(name)
        if wanted.scope is None
        else store.read(name).join(wanted.scope, wanted.key, "left_semi")
    )
    keys = find_changed_keys(
        stored.drop("generated_at"), wanted.rows.drop("generated_at"), wanted.key
    )
    keys, metrics = materialize_with_metrics(keys, keys=F.count("*"))
    return (
        Change(wanted.rows.join(keys, wanted.key, "left_semi"), [wanted.key], keys)
        if metrics["keys"]
        else None
    )


def _summarize_deck_actions(store: Store, previous_decks: DataFrame) -> DataFrame:
    """Return the action taken and a current summary for every deck present before or after the refresh."""
    version = F.struct("fetch_id", "cards_digest")
    current = store.read(warehouse.STAGED_DECKS).select(
        "deck_id", "url", "fetch_id", version.alias("after")
    )
    main = store.read("deck_cards_maindeck").groupBy("deck_id")
    side = store.read("deck_cards_sideboard").groupBy("deck_id")
    summary = (
        current.join(store.read("decks").select("deck_id", "deck_hash"), "deck_id")
        .join(
            main.agg(
                F.sum("copies").alias("main_copies"),
                F.collect_list("card_id").alias("cards"),
            ),
            "deck_id",
        )
        .join(store.read("deck_stats").select("deck_id", *HEADLINE_STATS), "deck_id")
        .join(side.agg(F.sum("copies").alias("side_copies")), "deck_id", "left")
        .join(
            store.read("deck_archetypes")
            .groupBy("deck_id")
            .agg(F.count("*").alias("tag_rows")),
            "deck_id",
            "left",
        )
        .fillna(0, ["side_copies", "tag_rows"])
    )
    previous = previous_decks.select(
        "deck_id", F.col("url").alias("earlier_url"), version.alias("before")
    )
    return summary.join(previous, "deck_id", "full").selectExpr(
        "coalesce(url, earlier_url) AS url",
        """CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'removed'
                WHEN before = after THEN 'kept' ELSE 'updated' END AS action""",
        *(
            "fetch_id",
            "deck_hash",
            "main_copies",
            "side_copies",
            "sort_array(cards) AS main_card_ids",
        ),
        *HEADLINE_STATS,
        "tag_rows",
    )
