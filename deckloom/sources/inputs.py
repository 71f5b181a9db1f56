"""Input tables and their schemas. Explicit schemas avoid a schema inference job on every read."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deckloom.sources.folders import exists
from deckloom.sources.store import Store

FACE_FIELDS = {
    "name": "string",
    "mana_cost": "string",
    "type_line": "string",
    "oracle_text": "string",
    "power": "string",
    "toughness": "string",
    "loyalty": "string",
    "produced_mana": "array<string>",
    "keywords": "array<string>",
    "artist": "string",
}
_FACE_DDL = ", ".join(f"{name} {data_type}" for name, data_type in FACE_FIELDS.items())

SCHEMAS = {
    "site_pages": """
        page_id bigint, site string, kind string, url string, fetched_at timestamp_ntz, http_status int,
        html string""",
    "deck_links": "link_no bigint, site string, link string, archetype string, format_name string, status string",
    "scraped_decks": "fetch_id bigint, url string, fetched_at timestamp_ntz, doc string",
    "stored_decks": "deck_id bigint, source string, source_url string, companion_name string, wins int, losses int",
    "stored_deck_cards": "deck_id bigint, board string, card_id string, copies int, loaded_at timestamp_ntz",
    "stored_deck_tags": "deck_id bigint, archetype_name string, source string",
    "card_dump": f"""
        entry_no bigint, dump_date date, id string, oracle_id string, layout string, cmc double,
        color_identity array<string>, {_FACE_DDL}, set_code string, collector_number string, lang string,
        rarity string, frame string, frame_effects array<string>, full_art boolean, promo boolean,
        border_color string, watermark string, released_at string,
        card_faces array<struct<oracle_id string, {_FACE_DDL}>>""",
    "image_files": "file_name string, size_bytes bigint",
    "term_lists": "list_name string, pos int, term string",
    "name_lists": "list_name string, pos int, name string, replacement string",
    "tag_mappings": "phrase string, mapping_tag array<string>, manual_tag array<string>",
    "archetypes": "name string, is_main boolean, is_special boolean, is_obsolete boolean",
}
# Maps each stored_* input to the warehouse tables and column expressions it can be derived from.
_WAREHOUSE_SOURCES = {
    "stored_decks": {
        "decks": (
            "deck_id",
            "source",
            "source_url",
            "companion AS companion_name",
            "int(NULL) AS wins",
            "int(NULL) AS losses",
        ),
    },
    "stored_deck_cards": {
        table: (
            "deck_id",
            f"'{board}' AS board",
            "card_id",
            "copies",
            "CAST(NULL AS timestamp_ntz) AS loaded_at",
        )
        for table, board in (
            ("deck_cards_maindeck", "main"),
            ("deck_cards_sideboard", "side"),
        )
    },
    "stored_deck_tags": {"deck_archetypes": ("deck_id", "archetype_name", "source")},
}


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read `<input_dir>/<table>.parquet` (a file or folder), falling back to an upstream job's output in `input_dir`.

    This lets jobs be chained through one folder: imports feed the warehouse rebuild, which feeds the models.
    """
    parquet_path = f"{input_dir}/{table}.parquet"
    if exists(spark, parquet_path):
        return spark.read.schema(SCHEMAS[table]).parquet(parquet_path)
    store = Store(spark, input_dir)
    source_tables = _get_source_tables(store, table)
    return reduce(
        DataFrame.union,
        (
            store.read(name).selectExpr(*columns)
            for name, columns in source_tables.items()
        ),
    )


def input_fingerprint(
    spark: SparkSession, input_dir: str, tables: Sequence[str]
) -> int | None:
    """Hash the paths, sizes and modification times of the tables' files without reading their contents."""
    store, locations = Store(spark, input_dir), []
    for table in tables:
        if exists(spark, parquet_path := f"{input_dir}/{table}.parquet"):
            locations.append(parquet_path)
        else:
            locations += (
                folder
                for name in _get_source_tables(store, table)
                for folder in store.folders(name)
            )
    files = spark.read.format("binaryFile").load(locations, recursiveFileLookup=True)
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def _get_source_tables(store: Store, table: str) -> dict[str, Sequence[str]]:
    """Return the store tables that back an input table, mapped to the columns to select from each."""
    source_tables = _WAREHOUSE_SOURCES.get(table)
    return (
        source_tables
        if source_tables and all(map(store.has, source_tables))
        else {table: ("*",)}
    )
