"""Data quality jobs: validating a store that was loaded without constraint enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckloom.operators.constraints import (
    accepted_values,
    foreign_key,
    not_null,
    unique,
    find_violations,
)
from deckloom.operators.labels import TAG_SOURCES
from deckloom.plans.datasets import read_card_entries
from deckloom.sources.inputs import read_input
from deckloom.sources.store import Store

_LINE_KEY = ("deck_id", "board", "card_id")
CONSTRAINTS = (
    unique("line_key", "stored_deck_cards", *_LINE_KEY),
    not_null("copies_not_null", "stored_deck_cards", "copies", *_LINE_KEY),
    unique("source_url_unique", "stored_decks", "source_url"),
    accepted_values("tag_source_allowed", "stored_deck_tags", "source", TAG_SOURCES),
    unique("card_key", "card_dump", "id"),
    not_null("oracle_id_not_null", "card_dump", "oracle_id", "id"),
)
RELATIONS = (
    foreign_key("line_deck", "stored_deck_cards", "deck_id", "stored_decks", "deck_id"),
    foreign_key("line_card", "stored_deck_cards", "card_id", "accepted_entries", "id"),
    foreign_key("tag_deck", "stored_deck_tags", "deck_id", "stored_decks", "deck_id"),
    foreign_key(
        "tag_archetype", "stored_deck_tags", "archetype_name", "archetypes", "name"
    ),
)


def store_validate_constraints(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate key, uniqueness, not-null and accepted-values constraints, and write the violations to a report."""
    tables = {
        name: read_input(spark, input_dir, name)
        for name in {constraint.table for constraint in CONSTRAINTS}
    }
    return Store(spark, output_dir).replace(
        "constraint_violations", find_violations(tables, CONSTRAINTS)
    )


def store_find_orphans(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check referential integrity of deck IDs, card IDs and tag names, and write the orphaned values to a report."""
    table_names = (
        "stored_deck_cards",
        "stored_deck_tags",
        "stored_decks",
        "archetypes",
    )
    tables = {name: read_input(spark, input_dir, name) for name in table_names}
    orphans = find_violations(
        {**tables, "accepted_entries": read_card_entries(spark, input_dir)}, RELATIONS
    )
    return Store(spark, output_dir).replace(
        "orphans", orphans.toDF("relation", "missing_value", "n_rows")
    )
