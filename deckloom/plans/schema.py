"""Schemas of the sixteen warehouse tables: columns, defaults, primary keys and foreign keys."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from deckloom.operators.constraints import (
    Constraint,
    accepted_values,
    foreign_key,
    not_null,
    unique,
)
from deckloom.operators.labels import TAG_SOURCES
from deckloom.operators.stats import COLOR_COLUMNS, CURVE_COLUMNS, FEATURES_VERSION


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is the SQL used if the column is missing; `parent` is the table it references."""

    name: str
    type: str = "string"
    is_key: bool = False
    is_required: bool = False
    is_unique: bool = False
    default: str = "NULL"
    values: tuple[str, ...] = ()
    parent: str | None = None


_TYPE_CATEGORIES = ("supertype", "type", "subtype")
_BOARD_FIELDS = (
    Field("deck_id", is_key=True, parent="decks"),
    Field("card_id", is_key=True, parent="cards"),
    Field("copies", "bigint", is_required=True),
)

TABLES: dict[str, tuple[Field, ...]] = {
    "keywords": (Field("name", is_key=True), Field("category")),
    "types": (
        Field("name", is_key=True),
        Field("category", values=_TYPE_CATEGORIES),
        Field("parent_type"),
    ),
    "cards": (
        Field("card_id", is_key=True),
        Field("oracle_id", is_required=True),
        Field("name", is_required=True),
        Field("layout"),
        Field("cmc", "double"),
        Field("color_identity"),
        Field("is_variant", "boolean", default="false"),
        Field("base_oracle_id"),
    ),
    "card_faces": (
        Field("face_id", is_key=True),
        Field("card_id", is_required=True, parent="cards"),
        Field("face_index", "int"),
        *map(
            Field,
            (
                "name",
                "mana_cost",
                "type_line",
                "oracle_text",
                "power",
                "toughness",
                "loyalty",
            ),
        ),
        *map(Field, ("produced_mana", "artist", "image_art_crop", "image_large")),
    ),
    "card_printings": (
        Field("printing_id", is_key=True),
        Field("card_id", is_required=True, parent="cards"),
        *map(Field, ("set_code", "collector_number")),
        Field("language", default="'en'"),
        *map(Field, ("rarity", "frame", "frame_effect")),
        Field("full_art", "boolean"),
        Field("promo", "boolean"),
        *map(Field, ("border_color", "watermark", "released_at", "artist")),
    ),
    "card_types": (
        Field("face_id", is_required=True, parent="card_faces"),
        Field("type_value", is_required=True, parent="types"),
        Field("type_category", values=_TYPE_CATEGORIES),
    ),
    "card_keywords": (
        Field("face_id", is_required=True, parent="card_faces"),
        Field("keyword", is_required=True, parent="keywords"),
    ),
    "decks": (
        Field("deck_id", is_key=True),
        Field("deck_hash", is_required=True),
        Field("source"),
        Field("source_url", is_unique=True),
        Field("companion"),
        Field("companion_id", parent="cards"),
        Field("deck_title"),
    ),
    "deck_cards_maindeck": _BOARD_FIELDS,
    "deck_cards_sideboard": _BOARD_FIELDS,
    "decks_deduplicated": (
        Field("deck_hash", is_key=True),
        Field("representative_deck_id", parent="decks"),
        Field("decks", "bigint"),
    ),
    "formats": (Field("format_name", is_key=True),),
    "deck_formats": (
        Field("deck_id", is_key=True, parent="decks"),
        Field("url"),
        Field("format_name", is_key=True, parent="formats"),
        Field("is_ranked", "boolean", default="false"),
    ),
    "archetypes": (
        Field("name", is_key=True),
        *(
            Field(flag, "boolean", default="false")
            for flag in ("is_main", "is_special", "is_obsolete")
        ),
    ),
    "deck_archetypes": (
        Field("deck_id", parent="decks"),
        Field("archetype_name", parent="archetypes"),
        Field("source", values=TAG_SOURCES),
    ),
    "deck_stats": (
        Field("deck_id", is_key=True, parent="decks"),
        Field("avg_cmc", "double", is_required=True),
        Field("main_tribe"),
        Field("dominant_type"),
        *(
            Field(column, "bigint", default="0")
            for column in (*CURVE_COLUMNS, *COLOR_COLUMNS)
        ),
        Field("features_version", default=f"'{FEATURES_VERSION}'"),
        Field("generated_at", "timestamp", default="current_timestamp()"),
    ),
}


def get_struct_type(table: str) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"{field.name} {field.type}" for field in TABLES[table])
    )


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select and cast the table's declared columns. Missing columns get defaults; existing nulls are preserved."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f.name if f.name in input_columns else f.default} AS {f.type}) AS {f.name}"
            for f in TABLES[table]
        )
    )


def derive_rules() -> Iterator[Constraint]:
    """Yield every constraint implied by the table schemas, with names like 'decks.source_url unique'."""
    for table, fields in TABLES.items():
        key_columns = _get_key_columns(table)
        if key_columns:
            yield unique(f"{table} key", table, *key_columns)
        for field in fields:
            column = f"{table}.{field.name}"
            if field.is_key or field.is_required:
                yield not_null(
                    f"{column} required",
                    table,
                    field.name,
                    *(key_columns or [fields[0].name]),
                )
            if field.is_unique:
                yield unique(f"{column} unique", table, field.name)
            if field.values:
                yield accepted_values(
                    f"{column} allowed", table, field.name, field.values
                )
            if field.parent:
                yield foreign_key(
                    f"{column} in {field.parent}",
                    table,
                    field.name,
                    field.parent,
                    *_get_key_columns(field.parent),
                )


def _get_key_columns(table: str) -> list[str]:
    return [field.name for field in TABLES[table] if field.is_key]
