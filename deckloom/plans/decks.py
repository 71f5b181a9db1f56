"""Deck jobs: parsing, cleaning, profiling and loading scraped decks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.operators import catalog, cleaning, commanders, decks, documents, listed
from deckloom.operators.partitions import with_row_index
from deckloom.operators.reuse import materialize
from deckloom.plans import datasets
from deckloom.session import run_in_parallel
from deckloom.sources.inputs import read_input
from deckloom.sources.store import Store


def deck_docs_parse(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the latest raw JSON deck document per URL into a typed record, and quarantine malformed documents."""
    latest_fetches = documents.get_latest_fetches(
        read_input(spark, input_dir, "scraped_decks")
    )
    parsed = materialize(documents.keep_malformed_text(documents.parse(latest_fetches)))
    Store(spark, output_dir).replace(
        "malformed_documents", documents.filter_malformed(parsed)
    )
    return parsed.select("url", "fetch_id", "state", *documents.DECK_FIELDS)


def decks_clean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter out empty decks and excluded formats, keep the most restrictive ranked format and flatten the phrase.

    Writes valid decks as JSON documents, along with a list of empty deck URLs. Returns each deck's outcome.
    """
    store = Store(spark, output_dir)
    cleaned = materialize(cleaning.clean(*_read_decks_and_name_lists(spark, input_dir)))
    run_in_parallel(
        [
            partial(
                store.publish,
                "clean_decks",
                documents.to_documents(cleaned.where("outcome = 'kept'")).write.json,
            ),
            partial(
                store.publish,
                "empty_deck_urls",
                cleaned.where("outcome = 'empty'").select("url").write.json,
            ),
        ]
    )
    details = "struct(formats, phrase, size(decklist) AS main_lines, size(sideboard) AS side_lines)"
    summary = cleaned.withColumn(
        "details", F.expr(f"IF(outcome = 'kept', {details}, NULL)")
    )
    return summary.select("url", "outcome", "details.*")


def deck_formats_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the formats of each cleaned deck, by URL, and the table of distinct formats."""
    store = Store(spark, output_dir)
    deck_formats = store.replace(
        "deck_formats",
        cleaning.deck_formats(datasets.read_valid_decks(spark, input_dir)),
    )
    store.replace("formats", deck_formats.select("format_name").distinct())
    return deck_formats.select("url", "format_name", "is_ranked")


def deck_properties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each scraped deck's card count and its singleton, basic-lands-only and companion flags."""
    flagged = cleaning.with_properties(*_read_decks_and_name_lists(spark, input_dir))
    return flagged.select(
        "url", "total_copies", "is_singleton", "is_only_lands", "has_companion"
    )


def deck_commanders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each deck's commander and companion from its first lines, even when the name is shortened."""
    parsed, name_lists = _read_decks_and_name_lists(spark, input_dir)
    commander_index, companion_index = run_in_parallel(
        partial(build_index, name_lists)
        for build_index in (listed.commander_index, listed.companion_index)
    )
    matched = listed.with_leader(
        listed.with_leader(parsed, commander_index, "commander"),
        companion_index,
        "companion",
    )
    return matched.select("url", "commander", "companion")


def commanders_derive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive eligible commanders from the catalog, and count the decks each name matches or is the commander of.

    Writes the eligible names to the `derived/commanders` list and each deck's commander to
    `derived/deck_commanders`.
    """
    store = Store(spark, output_dir)
    fronts = catalog.build_card_fronts(datasets.read_card_entries(spark, input_dir))
    join_inputs = (
        commanders.build_card_names(fronts),
        commanders.probes(datasets.read_parsed_decks(spark, input_dir)),
    )
    names, probes = run_in_parallel(partial(materialize, df) for df in join_inputs)
    matched = materialize(commanders.matches(probes, names))
    eligible = with_row_index(names.where("lead_no IS NOT NULL"), "pos", "lead_no")
    eligible = eligible.selectExpr(
        "'commanders' AS list_name",
        "int(pos) AS pos",
        "name",
        "string(NULL) AS replacement",
    )
    resolved = commanders.resolve_commanders(probes, matched, names)
    store.replace_all(
        {"derived/commanders": eligible, "derived/deck_commanders": resolved}
    )
    return commanders.count_decks_by_name(
        names, probes, matched, store.read("derived/deck_commanders")
    )


def deck_property_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count singleton and commander-style decks per cleaning outcome, to show how many the format filter misses."""
    return cleaning.property_audit(*_read_decks_and_name_lists(spark, input_dir))


def deck_lists_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge duplicate lines in each deck and move its companion from the sideboard into the main deck."""
    parsed, name_lists = _read_decks_and_name_lists(spark, input_dir)
    return decks.normalize_lines(
        decks.with_companion(parsed, listed.companion_index(name_lists))
    ).drop("position")


def decks_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the deck, main-deck and sideboard tables with the scraped decks whose card names all resolve.

    Logs skipped decks and name matches that need review. Returns one summary row per loaded deck.
    """
    store = Store(spark, output_dir)
    result = _load_decks(spark, input_dir)
    run_in_parallel(
        [
            partial(store.replace_all, result.tables()),
            partial(store.log_all, result.logs()),
        ]
    )
    main_cards = "bigint(size(array_remove(cards.board, 'side'))) AS main_cards"
    return result.decks.selectExpr(
        "url",
        "deck_id",
        "deck_hash",
        "source",
        "companion",
        "companion_id",
        main_cards,
        "main_copies",
        "side_copies",
    )


def deck_cards_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the main-deck and sideboard tables and return their rows by URL, with names resolved to card IDs."""
    result = _load_decks(spark, input_dir)
    Store(spark, output_dir).replace_all(result.board_tables())
    return result.cards.drop("deck_id")


def decks_skipped(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log and return the decks rejected during loading, each with its first unresolved card name."""
    skipped = _load_decks(spark, input_dir).skipped
    Store(spark, output_dir).log("skipped_decks", skipped.select("url", "name"))
    return skipped


def decks_deduplicate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored decks by main-deck content hash, keeping one representative per hash."""
    cards = catalog.build_printed_cards(datasets.read_card_entries(spark, input_dir))
    hashes = decks.compute_content_hashes(datasets.main_copies(spark, input_dir), cards)
    return Store(spark, output_dir).replace(
        "decks_deduplicated", decks.deduplicate(hashes)
    )


def _read_decks_and_name_lists(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return datasets.read_parsed_decks(spark, input_dir), read_input(
        spark, input_dir, "name_lists"
    )


def _load_decks(spark: SparkSession, input_dir: str) -> decks.DeckLoad:
    return datasets.deck_load(
        spark, input_dir, datasets.read_parsed_decks(spark, input_dir)
    )
