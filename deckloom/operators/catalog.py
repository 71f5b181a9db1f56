"""Flatten the nested card dump into cards, faces, printings, types, keywords and traits.

A dump may contain duplicate ids. Keyed tables are deduplicated by keeping the earliest valid entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.functions import cards as rules
from deckloom.functions.text import join_with_commas, words
from deckloom.operators.keyed import first_per_key
from deckloom.sources.inputs import FACE_FIELDS

# SQL defaults for fields missing from a dump entry.
ENTRY_DEFAULTS = {
    "layout": "''",
    "cmc": "0D",
    "lang": "'en'",
    "full_art": "false",
    "promo": "false",
    "color_identity": "array()",
}
# File extension for each image column of a face.
IMAGE_EXTENSIONS = {"image_art_crop": ".jpg", "image_large": ".png"}


def fill_defaults(dump: DataFrame) -> DataFrame:
    return dump.withColumns(
        {
            name: F.expr(f"coalesce({name}, {value})")
            for name, value in ENTRY_DEFAULTS.items()
        }
    )


def filter_valid_entries(dump: DataFrame) -> DataFrame:
    """Keep entries with a top-level or face-level oracle id and fill in defaults."""
    return fill_defaults(_with_oracle_id(dump).where("oracle_id IS NOT NULL"))


def cards(entries: DataFrame) -> DataFrame:
    """Build the cards table from valid entries."""
    is_variant = rules.is_variant("name")
    rows = entries.select(
        "entry_no",
        F.expr("id AS card_id"),
        "oracle_id",
        "name",
        "layout",
        "cmc",
        join_with_commas("color_identity").alias("color_identity"),
        is_variant.alias("is_variant"),
        F.when(is_variant, F.col("oracle_id")).alias("base_oracle_id"),
    )
    return _deduplicate_entries(rows, "card_id")


def build_printings(entries: DataFrame) -> DataFrame:
    """Build the card_printings table. Cards and printings are one-to-one, so they share an id."""
    rows = entries.selectExpr(
        "entry_no",
        "id AS printing_id",
        "id AS card_id",
        "set_code",
        "collector_number",
        "lang AS language",
        "rarity",
        "frame",
        "concat_ws(',', frame_effects) AS frame_effect",
        "full_art",
        "promo",
        "border_color",
        "watermark",
        "released_at",
        "artist",
    )
    return _deduplicate_entries(rows, "printing_id")


def build_printed_cards(entries: DataFrame) -> DataFrame:
    """Return each card's name and printing attributes, avoiding a join of `cards` and `build_printings`."""
    rows = entries.selectExpr(
        "entry_no",
        "id AS card_id",
        "name",
        "lang AS language",
        "full_art",
        "promo",
        "released_at",
    )
    return _deduplicate_entries(rows, "card_id")


def explode_faces(entries: DataFrame) -> DataFrame:
    """Return one row per face, keeping duplicate ids. An entry without a face list is treated as a single face."""
    default_face = f"struct(oracle_id, {', '.join(FACE_FIELDS)})"
    exploded = entries.selectExpr(
        "entry_no",
        "id",
        "artist",
        f"posexplode(coalesce(card_faces, array({default_face}))) AS (face_index, face)",
    )
    return exploded.selectExpr(
        "entry_no",
        "concat(id, '_', face_index) AS face_id",
        "id AS card_id",
        "face_index",
        *(f"face.{name}" for name in FACE_FIELDS if name != "artist"),
        "coalesce(face.artist, artist) AS artist",
    )


def build_faces(entries: DataFrame) -> DataFrame:
    """Return one row per face id. A later entry for a card can add faces but not update existing ones."""
    rows = (
        explode_faces(entries)
        .drop("keywords")
        .withColumn("produced_mana", join_with_commas("produced_mana"))
    )
    return _deduplicate_entries(rows, "face_id")


def build_face_names(entries: DataFrame) -> DataFrame:
    """Return the key and name columns of `build_faces`, without reading or shuffling the card text."""
    return _deduplicate_entries(
        explode_faces(entries).select(
            "entry_no", "face_id", "card_id", "face_index", "name"
        ),
        "face_id",
    )


def attach_images(faces: DataFrame, image_files: DataFrame) -> DataFrame:
    """Add each face's image file names from the image directory listing, or null if missing."""
    images = image_files.groupBy(
        F.regexp_replace("file_name", r"\.[^.]*\z", "").alias("face_id")
    ).agg(
        *(
            F.expr(
                f"max(file_name) FILTER (WHERE endswith(file_name, '{extension}')) AS {column}"
            )
            for column, extension in IMAGE_EXTENSIONS.items()
        )
    )
    return faces.join(images, "face_id", "left")


def tokenize_type_lines(entries: DataFrame, types: DataFrame) -> DataFrame:
    """Split type lines into one (face_id, type_value, is_subtype, type_category) row per word.

    The first em dash separates supertypes and types from subtypes. `type_category` is null if the word
    is not in the vocabulary for its side of the dash.
    """
    segments = explode_faces(entries).selectExpr(
        "face_id", "posexplode(split(type_line, '—', 2)) AS (side, text)"
    )
    tokens = segments.select(
        "face_id",
        F.explode(words("text")).alias("type_value"),
        F.expr("side = 1 AS is_subtype"),
    )
    vocabulary = types.selectExpr(
        "name AS type_value",
        "category = 'subtype' AS is_subtype",
        "category AS type_category",
    )
    return tokens.join(vocabulary, ["type_value", "is_subtype"], "left")


def explode_keywords(entries: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return a (face_id, keyword, is_known) row for every keyword on every face."""
    face_keywords = explode_faces(entries).selectExpr(
        "face_id", "explode(keywords) AS keyword"
    )
    vocabulary = keywords.selectExpr("name AS keyword", "true AS is_known")
    return face_keywords.join(vocabulary, "keyword", "left").fillna({"is_known": False})


def card_types(entries: DataFrame, types: DataFrame) -> DataFrame:
    known_types = tokenize_type_lines(entries, types).where("type_category IS NOT NULL")
    return known_types.select("face_id", "type_value", "type_category")


def card_keywords(entries: DataFrame, keywords: DataFrame) -> DataFrame:
    return (
        explode_keywords(entries, keywords)
        .where("is_known")
        .select("face_id", "keyword")
    )


def summarize_rejects(
    dump: DataFrame, types: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Summarize the values rejected when loading the dump, as (reason, value, occurrences, card_name)."""
    entries = filter_valid_entries(dump)
    skipped_cards = (
        _with_oracle_id(dump)
        .where("oracle_id IS NULL")
        .selectExpr("'skipped_card' AS reason", "id AS value", "name", "entry_no")
    )
    unknown_subtypes = tokenize_type_lines(entries, types).where(
        "is_subtype AND type_category IS NULL"
    )
    unknown_keywords = explode_keywords(entries, keywords).where("NOT is_known")
    return (
        skipped_cards.union(
            unknown_subtypes.selectExpr("'missing_type'", "type_value", "NULL", "NULL")
        )
        .union(
            unknown_keywords.selectExpr("'missing_keyword'", "keyword", "NULL", "NULL")
        )
        .groupBy("reason", "value")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("min_by(name, entry_no) AS card_name"),
        )
    )


def build_card_fronts(entries: DataFrame) -> DataFrame:
    """Return each card with its first face's type line, aggregating instead of joining `cards` and `build_faces`."""
    return entries.groupBy(F.expr("id AS card_id")).agg(
        F.expr("min(entry_no) AS entry_no"),
        F.expr("min_by(name, entry_no) AS name"),
        F.expr("min_by(cmc, entry_no) AS cmc"),
        F.expr("min_by(concat_ws(',', color_identity), entry_no) AS color_identity"),
        F.expr(
            """min_by(IF(card_faces.type_line IS NULL, type_line, get(card_faces.type_line, 0)), entry_no)
               FILTER (WHERE card_faces.type_line IS NULL OR size(card_faces.type_line) > 0) AS type_line"""
        ),
    )


def build_card_traits(card_fronts: DataFrame) -> DataFrame:
    """Derive the card attributes used in deck statistics: (card_id, cmc, bucket, colors, types, tribes)."""
    return card_fronts.select(
        "card_id",
        "cmc",
        rules.cost_bucket("cmc").alias("bucket"),
        rules.color_letters("color_identity").alias("colors"),
        rules.main_types("type_line").alias("types"),
        rules.creature_subtypes("type_line").alias("tribes"),
    )


def _with_oracle_id(dump: DataFrame) -> DataFrame:
    return dump.withColumn(
        "oracle_id", rules.oracle_id(F.col("oracle_id"), F.col("card_faces.oracle_id"))
    )


def _deduplicate_entries(df: DataFrame, key: str) -> DataFrame:
    return first_per_key(df, [key], ["entry_no"]).drop("entry_no")
