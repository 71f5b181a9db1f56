"""Rebuilding the whole warehouse, from raw catalogues and documents to deck statistics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.operators import catalog, cleaning, decks, documents, labels, stats
from deckloom.operators.constraints import find_violations
from deckloom.plans import catalog as catalog_jobs
from deckloom.plans import datasets, schema
from deckloom.plans.tags import log_unmatched
from deckloom.session import run_in_parallel
from deckloom.sources.inputs import input_fingerprint, read_input
from deckloom.sources.store import Store

INPUTS = (
    "term_lists",
    "card_dump",
    "image_files",
    "scraped_decks",
    "name_lists",
    "tag_mappings",
    "archetypes",
)
# Curators map phrases to tags before they list those tags, so this link is reported but may be broken.
TOLERATED_RULES = ("deck_archetypes.archetype_name in archetypes",)
# What a warehouse was built from, as far as a refresh needs it.
STAGED_DUMP = "staging/card_dump"
STAGED_DOCUMENTS = "staging/documents"
STAGED_LISTS = "staging/list_digests"
STAGED_NAMES = "staging/resolved_names"
STAGED_DECKS = "staging/decks"
STAGED_SKIPS = "staging/skipped_decks"

logger = logging.getLogger(__name__)


def warehouse_rebuild(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the sixteen warehouse tables, run every load and validate the result; returns each table's row count.

    Every finished step leaves a mark in the store, so a restart after a stop goes on with the unfinished ones, as
    long as the input files are the same. After validation, passed or failed, the next call is a new rebuild. Steps
    that do not depend on each other overlap.
    """
    store = Store(spark, output_dir)
    rebuild = (
        store.read_report("rebuild")["finished"] + 1
        if store.has("reports/rebuild")
        else 1
    )
    this_run = {
        "finished": rebuild,
        "inputs": input_fingerprint(spark, input_dir, INPUTS),
    }

    def run_once(step: Callable[[Store, str], None]) -> None:
        mark = f"rebuild_steps/{step.__name__}"
        if store.has(f"reports/{mark}") and store.read_report(mark) == this_run:
            logger.info("%s was finished before the stop", step.__name__)
            return
        step(store, input_dir)
        store.report(mark, this_run)

    store.create({table: schema.get_struct_type(table) for table in schema.TABLES})
    for stage in (
        (load_decks, load_cards, load_vocabularies),
        (load_deck_stats, load_deck_tags, load_deck_formats, load_deduplicated_decks),
    ):
        run_in_parallel(partial(run_once, step) for step in stage)
    fatal = validate(store)
    store.report("rebuild", this_run)
    raise_on_fatal_rules(fatal)

    counts = (
        store.read(table).select(F.lit(table), F.count("*")) for table in schema.TABLES
    )
    return reduce(DataFrame.union, counts).toDF("table_name", "row_count")


def load_vocabularies(store: Store, input_dir: str) -> None:
    catalog_jobs.vocabulary_load(store.spark, input_dir, store.root)
    _replace(store, {"archetypes": read_input(store.spark, input_dir, "archetypes")})


def load_cards(store: Store, input_dir: str) -> None:
    entries = datasets.read_card_entries(store.spark, input_dir)
    faces = catalog.attach_images(
        catalog.build_faces(entries), read_input(store.spark, input_dir, "image_files")
    )
    keyed = {
        "cards": catalog.cards(entries),
        "card_faces": faces,
        "card_printings": catalog.build_printings(entries),
    }
    details = (
        catalog_jobs.card_load_rejects,
        catalog_jobs.card_types_load,
        catalog_jobs.card_keywords_load,
    )
    detail_loads = (partial(job, store.spark, input_dir, store.root) for job in details)
    staging = partial(
        store.replace, STAGED_DUMP, read_dump_with_digests(store.spark, input_dir)
    )
    run_in_parallel([partial(_replace, store, keyed), *detail_loads, staging])


def load_decks(store: Store, input_dir: str) -> None:
    """Load the kept decks. The parsed documents are staged, so that neither later steps nor a refresh parse again."""
    current = documents.get_latest_fetches(
        read_input(store.spark, input_dir, "scraped_decks")
    )
    parsed, dictionaries = run_in_parallel(
        [
            partial(
                store.replace, STAGED_DOCUMENTS, parse_documents_for_staging(current)
            ),
            partial(datasets.dictionaries, store.spark, input_dir),
        ]
    )
    load = decks.load(
        filter_staged_decks(parsed, dictionaries.name_lists), dictionaries
    )
    run_in_parallel(
        [
            partial(_replace, store, load.tables()),
            partial(
                store.replace_all,
                build_staging_tables(load)
                | {STAGED_LISTS: list_digests(store.spark, input_dir)},
            ),
            partial(store.log_all, load.logs()),
        ]
    )


def load_deck_stats(store: Store, input_dir: str) -> None:
    weights = stats.card_weights(read_stored_traits(store))
    _replace(
        store,
        {"deck_stats": stats.deck_stats(store.read("deck_cards_maindeck"), weights)},
    )


def load_deck_tags(store: Store, input_dir: str) -> None:
    mappings = read_input(store.spark, input_dir, "tag_mappings")
    phrased = store.read(STAGED_DECKS).where("phrase IS NOT NULL")
    _replace(store, {"deck_archetypes": labels.map_deck_tags(phrased, mappings)})
    log_unmatched(store, labels.with_is_mapped(phrased, mappings))


def load_deck_formats(store: Store, input_dir: str) -> None:
    played = cleaning.deck_formats(store.read(STAGED_DECKS))
    _replace(
        store,
        {"formats": played.select("format_name").distinct(), "deck_formats": played},
    )


def load_deduplicated_decks(store: Store, input_dir: str) -> None:
    _replace(store, {"decks_deduplicated": decks.deduplicate(store.read("decks"))})


def validate(store: Store) -> list[str]:
    """Write every violation of the declared rules to `warehouse_violations`; returns the rules not tolerated."""
    tables = {table: store.read(table) for table in schema.TABLES}
    found = store.replace(
        "warehouse_violations", find_violations(tables, list(schema.derive_rules()))
    )
    broken = dict(found.groupBy("rule").agg(F.sum("n_rows")).collect())
    store.report("warehouse_violations", broken)
    return sorted(set(broken) - set(TOLERATED_RULES))


def raise_on_fatal_rules(fatal_rules: list[str]) -> None:
    if fatal_rules:
        raise ValueError(f"the warehouse breaks these rules: {', '.join(fatal_rules)}")


def read_dump_with_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """The card dump with a digest of each entry as it was sent, by which a dump that is sent again is recognized."""
    return read_input(spark, input_dir, "card_dump").withColumn(
        "sent_as", F.sha2(F.to_json(F.struct("*")), 256)
    )


def list_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """(list, digest) of the hand-kept tables whose change can affect any deck."""
    digests = (
        read_input(spark, input_dir, table).selectExpr(
            f"'{table}' AS list", "sum(1BD * xxhash64(to_json(struct(*))))"
        )
        for table in ("name_lists", "tag_mappings")
    )
    return reduce(DataFrame.union, digests).toDF("list", "digest")


def parse_documents_for_staging(current_fetches: DataFrame) -> DataFrame:
    return documents.parse(current_fetches).select(
        "url", *documents.FETCH_ORDER, "state", *documents.DECK_FIELDS
    )


def filter_staged_decks(staged: DataFrame, name_lists: DataFrame) -> DataFrame:
    return cleaning.filter_valid_decks(
        staged.where("state = 'ok'").drop("state", "fetched_at"), name_lists
    )


def build_staging_tables(load: decks.DeckLoad) -> dict[str, DataFrame]:
    cards_digest = "sha2(to_json(cards), 256) AS cards_digest"
    return {
        STAGED_DECKS: load.decks.selectExpr(
            "deck_id", "url", "fetch_id", cards_digest, "formats", "phrase"
        ),
        STAGED_SKIPS: load.skipped.select("url", "name"),
        STAGED_NAMES: load.resolved_names,
    }


def read_stored_traits(store: Store) -> DataFrame:
    first_faces = (
        store.read("card_faces").where("face_index = 0").select("card_id", "type_line")
    )
    return catalog.build_card_traits(
        store.read("cards").join(first_faces, "card_id", "left")
    )


def _replace(store: Store, tables: Mapping[str, DataFrame]) -> None:
    store.replace_all(
        {name: schema.conform_to_schema(name, rows) for name, rows in tables.items()}
    )
