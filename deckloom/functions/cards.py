"""Column expressions for parsing a card's mana cost, colours and type line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deckloom.functions.text import trim, words

# The game's colour codes and card types. Card types are listed in tie-break order.
COLORS = ("W", "U", "B", "R", "G", "C")
SPELL_TYPES = (
    "Creature",
    "Instant",
    "Sorcery",
    "Artifact",
    "Enchantment",
    "Planeswalker",
)
CARD_TYPES = (*SPELL_TYPES, "Land")
MAX_COST_BUCKET = 7


def oracle_id(card_oracle_id: Column, face_ids: Column) -> Column:
    """Return the card's oracle id, falling back to its faces' id if there is exactly one distinct value, else null."""
    distinct_ids = F.array_distinct(F.filter(face_ids, lambda face_id: face_id != ""))
    return F.when(card_oracle_id != "", card_oracle_id).when(
        F.size(distinct_ids) == 1, F.get(distinct_ids, 0)
    )


def is_variant(name: Column | str) -> Column:
    """Return whether the card is a rebalanced variant, indicated by an 'A-' name prefix."""
    return F.substring(name, 1, 2).isin("A-", "a-")


def cost_bucket(cmc: Column | str) -> Column:
    """Round the mana cost half-even and cap it at `MAX_COST_BUCKET`."""
    return F.least(F.bround(cmc), F.lit(MAX_COST_BUCKET)).try_cast("int")


def color_letters(color_identity: Column | str) -> Column:
    """Extract the valid colour codes from a comma-separated colour identity, preserving order and duplicates."""
    return F.filter(
        F.transform(F.split(color_identity, ","), trim),
        lambda letter: letter.isin(*COLORS),
    )


def main_types(type_line: Column | str) -> Column:
    """Return the card types before the first whitespace-delimited dash, in `CARD_TYPES` order."""
    return F.array_intersect(
        F.lit(list(CARD_TYPES)), _type_line_part_words(type_line, 0)
    )


def creature_subtypes(type_line: Column | str) -> Column:
    """Return a creature's subtypes, or an empty array for non-creatures."""
    is_creature = F.array_contains(_type_line_part_words(type_line, 0), "Creature")
    return F.when(is_creature, _type_line_part_words(type_line, 1)).otherwise(F.array())


def is_commander_eligible(type_line: Column | str) -> Column:
    """Return whether the card is a legendary creature and can therefore be a commander."""
    types = words(F.substring_index(type_line, "—", 1))
    return F.array_contains(types, "Legendary") & F.array_contains(types, "Creature")


def _type_line_part_words(type_line: Column | str, index: int) -> Column:
    return words(F.get(F.split(type_line, r"(?U)(?<=\s)[—-](?=\s)"), index))
