"""Datasets derived from an input directory and shared by several jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.operators import (
    catalog,
    cleaning,
    decks,
    documents,
    labels,
    listed,
    names,
    stats,
)
from deckloom.operators.reuse import materialize
from deckloom.operators.skew import Lookup
from deckloom.session import run_in_parallel
from deckloom.sources.buckets import read_bucketed
from deckloom.sources.inputs import input_fingerprint, read_input
from deckloom.sources.store import Store

# Statistics for the stored decks. A rebuilt warehouse has different deck ids and uses `deck_stats` instead.
STORED_STATS_PATH = "stored/deck_stats"
BUCKETED_COPIES_PATH = "stored/main_copies_by_deck"
STATS_DIR_SETTING = "spark.deckloom.statsDir"


def read_card_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    return catalog.filter_valid_entries(read_input(spark, input_dir, "card_dump"))


def card_traits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the per-card attributes used in deck statistics: cost bucket, colours, types and creature tribes."""
    return catalog.build_card_traits(
        catalog.build_card_fronts(read_card_entries(spark, input_dir))
    )


def card_weights(spark: SparkSession, input_dir: str) -> Lookup:
    return stats.card_weights(card_traits(spark, input_dir))


def card_name_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the lookup table from card names and face names to the printing that a deck list should use."""
    entries = read_card_entries(spark, input_dir)
    return names.build_name_index(
        catalog.build_printed_cards(entries), catalog.build_face_names(entries)
    )


def name_resolver(spark: SparkSession, input_dir: str) -> names.NameResolver:
    return names.NameResolver.of(card_name_index(spark, input_dir))


def dictionaries(spark: SparkSession, input_dir: str) -> decks.ReferenceData:
    name_lists = read_input(spark, input_dir, "name_lists")
    lookups = run_in_parallel(
        [
            partial(name_resolver, spark, input_dir),
            partial(listed.companion_index, name_lists),
        ]
    )
    return decks.ReferenceData(*lookups, name_lists)


def read_parsed_decks(spark: SparkSession, input_dir: str) -> DataFrame:
    return documents.parse_latest_decks(read_input(spark, input_dir, "scraped_decks"))


def read_valid_decks(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.filter_valid_decks(
        read_parsed_decks(spark, input_dir), read_input(spark, input_dir, "name_lists")
    )


def deck_load(spark: SparkSession, input_dir: str, parsed: DataFrame) -> decks.DeckLoad:
    """Load parsed decks against the input catalogue, materializing them while the reference data is being built."""
    return decks.load(
        *run_in_parallel(
            [partial(materialize, parsed), partial(dictionaries, spark, input_dir)]
        )
    )


def read_main_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "stored_deck_cards").where("board = 'main'")


def main_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read (deck_id, card_id, copies) for the stored main decks, using the input's bucketed table if it is up to date."""
    store = Store(spark, input_dir)
    fingerprint_path = f"reports/{BUCKETED_COPIES_PATH}"
    if store.has(fingerprint_path) and store.read_report(
        BUCKETED_COPIES_PATH
    ) == get_lines_fingerprint(spark, input_dir):
        return read_bucketed(store, BUCKETED_COPIES_PATH)
    return read_main_lines(spark, input_dir).select("deck_id", "card_id", "copies")


def get_lines_fingerprint(spark: SparkSession, input_dir: str) -> int | None:
    return input_fingerprint(spark, input_dir, ["stored_deck_cards"])


def read_played_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return (deck_id, cards): the oracle ids of the known cards with at least one copy in each stored main deck."""
    oracle_ids = Lookup.of(
        catalog.cards(read_card_entries(spark, input_dir)).select(
            "card_id", "oracle_id"
        )
    )
    lines = oracle_ids.join(main_copies(spark, input_dir), "card_id", F.col("deck_id"))
    return lines.groupBy("deck_id").agg(
        F.expr("sort_array(collect_set(oracle_id) FILTER (WHERE copies > 0)) AS cards")
    )


def read_stored_deck_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ids of the decks that have statistics, without computing the statistics."""
    return main_copies(spark, input_dir).select("deck_id").distinct()


def compute_stored_deck_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return stats.deck_stats(
        main_copies(spark, input_dir), card_weights(spark, input_dir)
    )


def deck_label_choice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Choose one training label per deck from conflicting tags, preferring curators to sites and ignoring model tags."""
    tags = read_input(spark, input_dir, "stored_deck_tags")
    return labels.choose_labels(tags, read_input(spark, input_dir, "archetypes"))


def read_labelled_deck_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return (deck_id, label) for the decks that have both statistics and a label."""
    deck_labels = deck_label_choice(spark, input_dir).select("deck_id", "label")
    return deck_labels.join(read_stored_deck_ids(spark, input_dir), "deck_id")


def read_deck_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every deck's features, computed from its card lines.

    If `spark.deckloom.statsDir` points to the output directory of a statistics job or a warehouse rebuild, features are
    read from the table there instead, without scanning deck lines. That table is not checked for staleness.
    """
    if not (stats_dir := spark.conf.get(STATS_DIR_SETTING, None)):
        return stats.to_features(compute_stored_deck_stats(spark, input_dir))
    store = Store(spark, stats_dir)
    return stats_to_features(
        store.read(STORED_STATS_PATH if store.has(STORED_STATS_PATH) else "deck_stats")
    )


def stats_to_features(stats_table: DataFrame) -> DataFrame:
    return stats.to_features(stats_table.select("deck_id", *stats.STAT_COLUMNS))


def deck_feature_frame(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the feature table used by all models: each deck's features with nulls filled, and its label if any."""
    return with_labels(read_deck_features(spark, input_dir), input_dir)


def with_labels(features: DataFrame, input_dir: str) -> DataFrame:
    deck_labels = deck_label_choice(features.sparkSession, input_dir).select(
        "deck_id", "label"
    )
    return features.join(deck_labels, "deck_id", "left").withColumn(
        "label_index", labels.label_to_index("label")
    )


def read_labelled_features(spark: SparkSession, input_dir: str) -> DataFrame:
    return deck_feature_frame(spark, input_dir).where("label IS NOT NULL")
