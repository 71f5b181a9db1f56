"""Resolve deck commanders against the card catalogue instead of a manually maintained list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.functions.cards import is_commander_eligible
from deckloom.functions.decks import first_card_name
from deckloom.operators.skew import salted_join
from deckloom.operators.substrings import NameSearch

_BOARDS = ("decklist", "sideboard")


def build_card_names(card_fronts: DataFrame) -> DataFrame:
    """Return each distinct name with its first entry number (`name_no`) and first commander-eligible one (`lead_no`)."""
    first_eligible_entry = F.min(
        F.when(is_commander_eligible("type_line"), F.col("entry_no"))
    )
    return card_fronts.groupBy("name").agg(
        F.min("entry_no").alias("name_no"), first_eligible_entry.alias("lead_no")
    )


def probes(decks: DataFrame) -> DataFrame:
    """Return each deck's url and its search terms (probes): the lowercased first card name of each board."""
    return decks.select(
        "url", *(F.lower(first_card_name(board)).alias(board) for board in _BOARDS)
    )


def matches(deck_probes: DataFrame, card_names: DataFrame) -> DataFrame:
    """Return (probe, name_no, lead_no) for each distinct non-empty probe and each name containing it, ignoring case."""
    distinct_probes = deck_probes.select(
        F.explode(F.array(*_BOARDS)).alias("probe")
    ).distinct()
    return (
        NameSearch.of(card_names, "name_no", "lead_no")
        .matches(distinct_probes)
        .select("probe", "entry.*")
    )


def resolve_commanders(
    deck_probes: DataFrame, name_matches: DataFrame, card_names: DataFrame
) -> DataFrame:
    """Return (url, commander), choosing the commander-eligible match that appears first in the catalogue."""
    best_matches = (
        name_matches.groupBy("probe")
        .agg(F.min("lead_no").alias("lead_no"))
        .join(card_names, "lead_no")
    )
    best_matches = best_matches.select("probe", F.struct("lead_no", "name"))
    for board in _BOARDS:
        deck_probes = salted_join(
            deck_probes, best_matches.toDF(board, f"by_{board}"), board, F.col("url")
        )
    return deck_probes.selectExpr(
        "url", "least(by_decklist, by_sideboard).name AS commander"
    )


def count_decks_by_name(
    card_names: DataFrame,
    deck_probes: DataFrame,
    name_matches: DataFrame,
    deck_commanders: DataFrame,
) -> DataFrame:
    """Return (name, may_lead, matched_decks, led_decks) for every name, pre-aggregating decks with the same probes."""
    probe_counts = (
        deck_probes.groupBy(*_BOARDS)
        .count()
        .withColumn("probe", F.explode(F.array(*_BOARDS)))
    )
    match_counts = (
        probe_counts.join(name_matches, "probe")
        .select(*_BOARDS, "count", "name_no")
        .distinct()
    )
    return (
        card_names.selectExpr("name_no", "name", "lead_no IS NOT NULL AS may_lead")
        .join(
            match_counts.groupBy("name_no").agg(F.sum("count").alias("matched_decks")),
            "name_no",
            "left",
        )
        .drop("name_no")
        .join(
            deck_commanders.groupBy(F.col("commander").alias("name")).agg(
                F.count("*").alias("led_decks")
            ),
            "name",
            "left",
        )
        .fillna(0)
    )
