"""Map site phrases to archetype tags and resolve conflicting tags to a single training label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckloom.operators.skew import Lookup

# Archetype classes in label index order. When tags conflict, the later class takes precedence.
CLASSES = ("Aggro", "Midrange", "Control")
TAG_SOURCES = ("raw", "manual", "model")
# Sources whose tags may become labels, in ascending order of priority.
LABEL_SOURCES = ("raw", "manual")
# Maps each tag source to its array column in the tag mappings table.
MAPPING_LISTS = {"raw": "mapping_tag", "manual": "manual_tag"}


def label_to_index(label_col: str) -> Column:
    """Return the index of the column's value in `CLASSES`, or null for any other value."""
    return F.expr(
        f"CASE {label_col} {' '.join(f'WHEN {name!r} THEN {i}' for i, name in enumerate(CLASSES))} END"
    )


def index_to_label(index: Column) -> Column:
    return F.get(F.lit(list(CLASSES)), index.cast("int"))


def choose_labels(
    tags_df: DataFrame, archetypes_df: DataFrame, deck_col: str = "deck_id"
) -> DataFrame:
    """Return one (deck, label, source) row per deck tagged with a non-obsolete class by one of `LABEL_SOURCES`."""
    # Names are unique, so the broadcast has at most one row per class.
    active_df = archetypes_df.where(
        f"NOT is_obsolete AND name IN {CLASSES}"
    ).selectExpr("name AS archetype_name")
    eligible_df = tags_df.where(
        f"{deck_col} IS NOT NULL AND source IN {LABEL_SOURCES} AND archetype_name IN {CLASSES}"
    )
    # Encode source priority and class in one integer so Spark uses a hash aggregate instead of a sort aggregate.
    sources = F.lit(list(LABEL_SOURCES))
    rank = (F.array_position(sources, F.col("source")) - 1) * len(
        CLASSES
    ) + label_to_index("archetype_name")
    max_rank_df = (
        eligible_df.join(F.broadcast(active_df), "archetype_name")
        .groupBy(deck_col)
        .agg(F.max(rank).alias("rank"))
    )
    return max_rank_df.select(
        deck_col,
        index_to_label(F.expr(f"rank % {len(CLASSES)}")).alias("label"),
        F.get(sources, F.expr(f"int(rank DIV {len(CLASSES)})")).alias("source"),
    )


def get_model_predictions(tags_df: DataFrame) -> DataFrame:
    """Return one (deck_id, predicted) row per deck that a classifier has tagged with a class."""
    model_tags_df = tags_df.where(
        f"deck_id IS NOT NULL AND source = 'model' AND archetype_name IN {CLASSES}"
    )
    return model_tags_df.groupBy("deck_id").agg(
        index_to_label(F.max(label_to_index("archetype_name"))).alias("predicted")
    )


def replace_model_tags(tags_df: DataFrame, model_tags_df: DataFrame) -> DataFrame:
    """Replace the model tags of the decks in `model_tags_df`, leaving all other tags unchanged."""
    unchanged_df = tags_df.join(
        model_tags_df.select("deck_id", "source"), ["deck_id", "source"], "left_anti"
    )
    return unchanged_df.select(*tags_df.columns).union(
        model_tags_df.select(*tags_df.columns)
    )


def count_by_class(labelled_df: DataFrame) -> DataFrame:
    """Return (label, decks, share) for each class present, ordered by descending deck count."""
    counts_df = labelled_df.groupBy("label").agg(F.count("*").alias("decks"))
    share = F.col("decks") / F.sum("decks").over(Window.partitionBy())
    return counts_df.withColumn("share", share).orderBy(F.desc("decks"), "label")


def with_is_mapped(df: DataFrame, mappings_df: DataFrame) -> DataFrame:
    """Add `is_mapped`, which is true if a curator has mapped the row's `phrase`, even to an empty list."""
    flags_df = mappings_df.selectExpr(
        "phrase", "mapping_tag IS NOT NULL OR manual_tag IS NOT NULL AS is_mapped"
    )
    return (
        Lookup.of(flags_df)
        .join(df, "phrase", F.struct("*"))
        .fillna({"is_mapped": False})
    )


def map_deck_tags(
    decks_df: DataFrame, mappings_df: DataFrame, deck_col: str = "deck_id"
) -> DataFrame:
    """Return one (deck, archetype_name, source) row per tag that a deck's `phrase` maps to."""
    tags_df = Lookup.of(flatten_tag_mappings(mappings_df)).join(
        decks_df.select(deck_col, "phrase"), "phrase", F.col(deck_col), "inner"
    )
    return tags_df.select(deck_col, "archetype_name", "source")


def flatten_tag_mappings(mappings_df: DataFrame) -> DataFrame:
    """Flatten the mappings into (phrase, source, pos, archetype_name) rows, keeping duplicates."""
    stack_args = ", ".join(
        f"'{source}', {column}" for source, column in MAPPING_LISTS.items()
    )
    unpivoted_df = mappings_df.selectExpr(
        "phrase", f"stack({len(MAPPING_LISTS)}, {stack_args}) AS (source, tags)"
    )
    return unpivoted_df.selectExpr(
        "phrase", "source", "posexplode(tags) AS (pos, archetype_name)"
    )
