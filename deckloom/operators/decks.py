"""Prepare parsed decks for loading: merge lines, detect companions, resolve card ids and compute content hashes."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.functions.decks import content_hash, deck_id, hash_term, merge_cards
from deckloom.functions.text import name_key, trim
from deckloom.operators import names
from deckloom.operators.listed import get_name_list, with_leader
from deckloom.operators.reuse import materialize
from deckloom.operators.skew import Lookup
from deckloom.operators.substrings import NameSearch


@dataclass(frozen=True)
class ReferenceData:
    """Reference data for name resolution: the catalogue, a `listed.companion_index` and the name lists."""

    resolver: names.NameResolver
    companions: NameSearch
    name_lists: DataFrame


@dataclass(frozen=True)
class DeckLoad:
    """The result of a load. Each deck is a single materialized row, so it cannot be partially loaded."""

    outcomes: DataFrame
    resolved_names: DataFrame

    @property
    def decks(self) -> DataFrame:
        """Decks whose card names all resolved, including their input columns."""
        return self.outcomes.where("unresolved_names = 0").drop(
            "unresolved_names", "first_unresolved"
        )

    @property
    def skipped(self) -> DataFrame:
        """Decks with unresolved names, each with the board and name of its first unresolved line."""
        rejected = self.outcomes.where("unresolved_names > 0")
        return rejected.select(
            "url", "first_unresolved.board", "first_unresolved.name", "unresolved_names"
        )

    @property
    def cards(self) -> DataFrame:
        """The cards in the loaded decks, as (deck_id, url, board, card_id, copies)."""
        return self.decks.selectExpr("deck_id", "url", "inline(cards)")

    def board(self, board: str, key_col: str = "deck_id") -> DataFrame:
        """Return (`key_col`, card_id, copies) for the 'main' or 'side' board."""
        return self.cards.where(F.col("board") == board).select(
            key_col, "card_id", "copies"
        )

    def board_tables(self) -> dict[str, DataFrame]:
        return {
            "deck_cards_maindeck": self.board("main"),
            "deck_cards_sideboard": self.board("side"),
        }

    def tables(self) -> dict[str, DataFrame]:
        """Return the store's deck tables, which must be written together."""
        return {
            **self.board_tables(),
            "decks": self.decks.selectExpr(
                "deck_id",
                "deck_hash",
                "source",
                "url AS source_url",
                "companion",
                "companion_id",
                "name AS deck_title",
            ),
        }

    def logs(self) -> dict[str, DataFrame]:
        return {
            "skipped_decks": self.skipped.select("url", "name"),
            **names.build_audit_logs(self.resolved_names),
        }


def with_companion(decks: DataFrame, companions: NameSearch) -> DataFrame:
    """Drop decks with an empty main deck and add a nullable `companion` column."""
    return with_leader(decks.where("size(decklist) > 0"), companions, "companion")


def normalize_lines(decks: DataFrame) -> DataFrame:
    """Return one (url, board, name, copies, position) row per deck, board and trimmed name.

    Expects the output of `with_companion`. The companion is moved from the sideboard to the end of the main deck.
    It is appended with a null count, so it adds one copy only if the main deck does not already list it.
    """
    companion_line = "IF(companion IS NULL, array(), array(named_struct('name', companion, 'count', int(NULL))))"
    exploded = decks.selectExpr(
        "url",
        "companion",
        "size(decklist) + int(companion IS NOT NULL) AS main_lines",
        f"posexplode(concat(decklist, {companion_line}, sideboard)) AS (position, line)",
    )
    name = F.when(F.expr("line.count IS NULL"), F.col("companion")).otherwise(
        trim("line.name")
    )
    return (
        exploded.select(
            "*",
            F.expr("IF(position < main_lines, 'main', 'side') AS board"),
            name.alias("name"),
        )
        .where("board = 'main' OR NOT name <=> companion")
        .groupBy("url", "board", "name")
        .agg(
            F.expr("coalesce(sum(line.count), 1) AS copies"),
            F.expr("min(position) AS position"),
        )
    )


def extract_card_names(decks: DataFrame) -> DataFrame:
    """Return (url, name) for every card and companion name to resolve. Expects the output of `with_companion`."""
    card_names = F.array_append(
        F.transform(F.expr("concat(decklist.name, sideboard.name)"), trim),
        F.col("companion"),
    )
    return decks.select("url", F.explode(F.array_distinct(card_names)).alias("name"))


def resolve(decks: DataFrame, dictionaries: ReferenceData) -> Lookup:
    """Build a lookup of `NameResolver.resolve` results for the decks' distinct names and all companions."""
    line_names = names.extract_line_names(decks.where("size(decklist) > 0"))
    companion_names = get_name_list(dictionaries.name_lists, "companions").select(
        "name"
    )
    return Lookup.of(
        dictionaries.resolver.resolve(
            line_names.union(companion_names), dictionaries.name_lists
        )
    )


def load(
    decks: DataFrame, dictionaries: ReferenceData, name_lookup: Lookup | None = None
) -> DeckLoad:
    """Resolve deck lines to card ids. `decks` must be materialized and have one row per url.

    Each distinct name is resolved once, unless `name_lookup` is provided. Decks are then repartitioned by url, so
    exploding and regrouping their lines needs no further shuffle. A group is never larger than its source document.
    If misspellings make the lookup too large to broadcast, the hot keys (basic lands and null companions) are salted.
    """
    name_lookup = name_lookup or resolve(decks, dictionaries)

    def with_card_id(df: DataFrame, name_col: str, id_col: str) -> DataFrame:
        id_lookup = replace(
            name_lookup,
            rows=name_lookup.rows.select("name", "card_id").toDF(name_col, id_col),
        )
        return id_lookup.join(df, name_col, F.col("url"))

    decks = with_companion(decks, dictionaries.companions)
    main_hash_term = F.when(
        F.expr("board = 'main'"), hash_term(F.lower("name"), "copies")
    )
    deck_contents = (
        with_card_id(normalize_lines(decks.repartition("url")), "name", "card_id")
        .groupBy("url")
        .agg(
            F.expr("collect_list(struct(board, card_id, copies)) AS cards"),
            content_hash(F.collect_list(main_hash_term)).alias("deck_hash"),
            F.expr("sum(IF(board = 'main', copies, 0)) AS main_copies"),
            F.expr("sum(IF(board = 'side', copies, 0)) AS side_copies"),
            F.expr("count_if(card_id IS NULL) AS unresolved_names"),
            F.expr(
                "min(struct(position, board, name)) FILTER (WHERE card_id IS NULL) AS first_unresolved"
            ),
        )
        .withColumn("cards", F.sort_array("cards"))
        .withColumns({"cards": merge_cards("cards"), "deck_id": deck_id("url")})
    )
    deck_metadata = with_card_id(
        decks.drop("decklist", "sideboard"), "companion", "companion_id"
    )
    return DeckLoad(
        materialize(
            deck_contents.join(deck_metadata.fillna({"source": "unknown"}), "url")
        ),
        name_lookup.rows,
    )


def compute_content_hashes(main_lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Return (deck_id, deck_hash) for stored decks, hashing by card name so that printings do not matter.

    Decks with an unknown card are excluded. Copies are summed per name first, so a deck's list of hash terms is
    bounded by the catalogue size, regardless of its line count.
    """
    card_names = Lookup.of(cards.select("card_id", name_key("name").alias("name")))
    return (
        card_names.join(main_lines, "card_id", F.col("deck_id"))
        .groupBy("deck_id", "name")
        .agg(F.expr("coalesce(sum(copies), 0) AS copies"))
        .groupBy("deck_id")
        .agg(
            F.collect_list(hash_term("name", "copies")).alias("terms"),
            F.expr("every(name IS NOT NULL) AS known"),
        )
        .where("known")
        .select("deck_id", content_hash("terms").alias("deck_hash"))
    )


def deduplicate(hashed_decks: DataFrame) -> DataFrame:
    """Return one (deck_hash, representative_deck_id, decks) row per distinct main deck."""
    return hashed_decks.groupBy("deck_hash").agg(
        F.min("deck_id").alias("representative_deck_id"), F.count("*").alias("decks")
    )
