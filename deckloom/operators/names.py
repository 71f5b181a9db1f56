"""Resolve user-entered card names to cards in the catalogue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckloom.functions.text import (
    normalize_separators,
    name_key,
    split_joined_faces,
    trim,
)
from deckloom.operators.fuzzy import FuzzyIndex
from deckloom.operators.keyed import last_per_key
from deckloom.operators.listed import get_name_list
from deckloom.operators.reuse import as_lookup, materialize


def build_name_index(printed_cards_df: DataFrame, faces_df: DataFrame) -> DataFrame:
    """Build the (kind, name_key, card_id, face_index) lookup table that maps card and face names to cards.

    A card name maps to its latest English printing that is neither promo nor full-art. A face name maps to the
    first card with that face.
    """
    key = name_key("name").alias("name_key")
    card_names_df = printed_cards_df.where(
        "NOT promo AND NOT full_art AND language = 'en'"
    ).select(
        F.expr("'card' AS kind"),
        key,
        "card_id",
        F.expr("int(NULL) AS face_index"),
        F.expr("coalesce(released_at, '') AS released_at"),
    )
    face_names_df = faces_df.where("name IS NOT NULL").select(
        F.lit("face"), key, "card_id", "face_index", F.lit("")
    )
    window = Window.partitionBy("kind", "name_key").orderBy(
        F.desc("released_at"), "card_id", "face_index"
    )
    ranked_df = card_names_df.union(face_names_df).withColumn(
        "place", F.row_number().over(window)
    )
    return ranked_df.where("place = 1").select(
        "kind", "name_key", "card_id", "face_index"
    )


def extract_line_names(decks_df: DataFrame) -> DataFrame:
    """Return the trimmed `name` of every main-deck and sideboard line."""
    return decks_df.selectExpr(
        "explode(concat(decklist.name, sideboard.name)) AS name"
    ).select(trim("name").alias("name"))


@dataclass(frozen=True)
class NameResolver:
    """Exact and fuzzy name matching against the output of `build_name_index`."""

    index: DataFrame
    fuzzy: FuzzyIndex

    @classmethod
    def of(cls, index_df: DataFrame) -> NameResolver:
        index_df = as_lookup(index_df)
        return cls(index_df, FuzzyIndex.of(index_df.select("name_key")))

    def unknown_keys(self, names_df: DataFrame) -> DataFrame:
        """Return the name keys that have no exact match in the index, as `typed_name`."""
        keys_df = names_df.distinct().select(name_key("name").alias("name_key"))
        return keys_df.join(self.index, "name_key", "left_anti").toDF("typed_name")

    def similar_entries(self, typed_names_df: DataFrame) -> DataFrame:
        """Return every index entry that fuzzy-matches an input name, with `typed_name` and `similarity`."""
        return (
            self.fuzzy.search(typed_names_df)
            .toDF("typed_name", "name_key", "similarity")
            .join(self.index, "name_key")
        )

    def closest_entries(self, typed_names_df: DataFrame) -> DataFrame:
        """Return the most similar card name for each input name, falling back to face names if none matches."""
        order_by = ["kind = 'card'", "similarity", "name_key"]
        return last_per_key(
            self.similar_entries(typed_names_df), ["typed_name"], order_by
        )

    def resolve(self, names_df: DataFrame, name_lists: DataFrame) -> DataFrame:
        """Return one (name, method, kind, name_key, card_id, face_index, similarity) row per distinct name.

        Three variants of each name are tried in order. The first one found in the index is used, preferring card
        names to face names. Only unmatched names fall back to fuzzy matching. `method` is 'none' if that also fails.
        """
        aliases_df = get_name_list(name_lists, "aliases").selectExpr(
            "name AS typed_name", "replacement"
        )
        variants = {
            "split": split_joined_faces("name"),
            "alias": "replacement",
            "slash": normalize_separators("name"),
        }
        variant_keys = F.posexplode(F.array(*map(name_key, variants.values()))).alias(
            "attempt", "name_key"
        )
        candidates_df = (
            names_df.distinct()
            .withColumn("typed_name", name_key("name"))
            .join(aliases_df, "typed_name", "left")
            .select("name", "typed_name", variant_keys)
            .join(self.index.where("name_key != ''"), "name_key", "left")
        )
        entry_sql = "kind, name_key, card_id, face_index"
        match_sql = f"struct(array{tuple(variants)}[attempt] AS method, {entry_sql}, double(NULL) AS similarity)"
        first_match = F.expr(
            f"min_by({match_sql}, struct(attempt, kind)) FILTER (WHERE kind IS NOT NULL) AS exact"
        )
        exact_df = materialize(
            candidates_df.groupBy("name", "typed_name").agg(first_match)
        )

        closest_df = self.closest_entries(
            exact_df.where("exact IS NULL").select("typed_name")
        )
        fuzzy_df = closest_df.selectExpr(
            "typed_name", f"struct('fuzzy' AS method, {entry_sql}, similarity) AS fuzzy"
        )
        resolved_df = exact_df.join(fuzzy_df, "typed_name", "left").selectExpr(
            "name", "coalesce(exact, fuzzy) AS hit"
        )
        return resolved_df.select("name", "hit.*").fillna({"method": "none"})


def build_audit_logs(resolved_df: DataFrame) -> dict[str, DataFrame]:
    """Return the matches that need curator review, keyed by audit log name."""
    non_fuzzy_df = resolved_df.where("method != 'fuzzy'")
    return {
        "remapped_names": non_fuzzy_df.where(
            (F.col("kind") == "card") & (F.col("name_key") != name_key("name"))
        ).select("name", "method", "name_key", "card_id"),
        "face_matches": non_fuzzy_df.where("kind = 'face'").select(
            "name", "card_id", "face_index"
        ),
        "fuzzy_matches": resolved_df.where("method = 'fuzzy'").selectExpr(
            "name",
            "name_key",
            "card_id",
            "kind",
            "format_string('%.3f', similarity) AS similarity",
        ),
    }
