"""Filter and classify parsed decks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.functions.decks import (
    RANKED_FORMATS,
    copies,
    deck_id,
    first_card_name,
    reduce_formats,
)
from deckloom.operators.listed import (
    commander_index,
    get_name_list,
    with_leader,
    with_listed_counts,
)


def clean(decks: DataFrame, name_lists: DataFrame) -> DataFrame:
    """Add `outcome` ('empty', 'excluded' or 'kept') and reduce `formats` to at most one ranked format."""
    decks_with_counts = with_listed_counts(
        decks, get_name_list(name_lists, "excluded_formats"), _excluded=F.col("formats")
    )
    outcome = F.expr(
        "CASE WHEN size(decklist) = 0 THEN 'empty' WHEN _excluded > 0 THEN 'excluded' ELSE 'kept' END"
    )
    return decks_with_counts.withColumns(
        {"outcome": outcome, "formats": reduce_formats("formats")}
    ).drop("_excluded")


def filter_valid_decks(decks: DataFrame, name_lists: DataFrame) -> DataFrame:
    """Clean the decks and drop those that are empty or in an excluded format."""
    return clean(decks, name_lists).where("outcome = 'kept'").drop("outcome")


def deck_formats(decks: DataFrame) -> DataFrame:
    """Return one (deck_id, url, format_name, is_ranked) row per deck and distinct format."""
    formats = decks.select(
        deck_id("url").alias("deck_id"),
        "url",
        F.explode(F.array_distinct("formats")).alias("format_name"),
    )
    return formats.withColumn("is_ranked", F.col("format_name").isin(*RANKED_FORMATS))


def with_properties(decks: DataFrame, name_lists: DataFrame) -> DataFrame:
    """Add `total_copies`, `is_singleton`, `is_only_lands` and `has_companion`. Names must match exactly."""
    decks = decks.withColumn(
        "_repeated", F.expr("filter(decklist, line -> line.count > 1).name")
    )
    decks = with_listed_counts(
        decks,
        get_name_list(name_lists, "basic_lands"),
        _lands=F.col("decklist.name"),
        _repeated_lands=F.col("_repeated"),
    )
    decks = with_listed_counts(
        decks,
        get_name_list(name_lists, "companions"),
        _companions=F.array(first_card_name("decklist"), first_card_name("sideboard")),
    )
    return decks.withColumn("total_copies", copies("decklist")).selectExpr(
        "* EXCEPT (_repeated, _lands, _repeated_lands, _companions)",
        "_repeated_lands = size(_repeated) AS is_singleton",
        "_lands = size(decklist) AS is_only_lands",
        "_companions > 0 AS has_companion",
    )


def property_audit(decks: DataFrame, name_lists: DataFrame) -> DataFrame:
    """Count all decks, singleton decks, and singleton decks with a commander or companion, per cleaning outcome."""
    flagged = with_properties(clean(decks, name_lists), name_lists)
    is_commander_deck = "is_singleton AND commander IS NOT NULL AND NOT has_companion AND NOT is_only_lands"
    return (
        with_leader(flagged, commander_index(name_lists), "commander")
        .groupBy("outcome")
        .agg(
            F.expr("count(*) AS decks"),
            F.expr("count_if(is_singleton) AS singleton"),
            F.expr(f"count_if({is_commander_deck}) AS singleton_commander"),
            F.expr("count_if(is_singleton AND has_companion) AS singleton_companion"),
        )
    )
