"""Build the game's keyword and type vocabularies by merging its term lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.operators.keyed import first_per_key

# Maps each term list to its (vocabulary, category). If a term is in several lists, the first takes precedence.
TERM_LISTS = {
    "keyword-abilities": ("keywords", "ability"),
    "keyword-actions": ("keywords", "action"),
    "ability-words": ("keywords", "word"),
    "supertypes": ("types", "supertype"),
    "card-types": ("types", "type"),
    "artifact-types": ("types", "subtype"),
    "battle-types": ("types", "subtype"),
    "creature-types": ("types", "subtype"),
    "enchantment-types": ("types", "subtype"),
    "land-types": ("types", "subtype"),
    "planeswalker-types": ("types", "subtype"),
    "spell-types": ("types", "subtype"),
}


def build_keywords(term_lists: DataFrame) -> DataFrame:
    """Return one row per keyword: (name, category)."""
    return _build_vocabulary(term_lists, "keywords").select("name", "category")


def build_types(term_lists: DataFrame) -> DataFrame:
    """Return one row per type: (name, category, parent_type). Only subtypes have a parent, derived from `list_name`."""
    parent_expr = "IF(category = 'subtype', initcap(substring_index(list_name, '-', 1)), NULL) AS parent_type"
    return _build_vocabulary(term_lists, "types").selectExpr(
        "name", "category", parent_expr
    )


def _build_vocabulary(term_lists: DataFrame, vocabulary: str) -> DataFrame:
    categories = {
        name: category
        for name, (vocab_name, category) in TERM_LISTS.items()
        if vocab_name == vocabulary
    }
    priority = F.array_position(F.lit(list(categories)), F.col("list_name")).cast("int")
    terms = term_lists.where(F.col("list_name").isin(*categories)).select(
        F.col("term").alias("name"),
        "list_name",
        priority.alias("priority"),
        F.element_at(F.lit(list(categories.values())), priority).alias("category"),
    )
    return first_per_key(terms, ["name"], ["priority"])
