"""Readers and writers for the JSON files exchanged with crawlers, curators and the card publisher.

Each file holds one array or object and is not splittable, so files are the unit of parallelism. The writers keep
files small, and imports convert them to Parquet once. Malformed files fail the read instead of silently yielding no rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.sources.inputs import SCHEMAS

ITEMS_PER_FILE = 10_000

_LINK_ENTRY_SCHEMA = (
    "link_no bigint, link string, archetype string, format string, status string"
)
_FAILFAST_OPTIONS = "map('mode', 'FAILFAST')"
_TAG_LISTS_SCHEMA = "struct<mapping_tag array<string>, manual_tag array<string>>"


def read_deck_maps(spark: SparkSession, path: str) -> DataFrame:
    """Read `scraped_decks` rows from files that map URLs to deck documents, or to null for failed fetches.

    The file's modification time is used as the fetch timestamp.
    """
    entries = _read(spark, path, "map<string, string>").selectExpr(
        "explode(content) AS (url, doc)", "file"
    )
    return entries.selectExpr(
        "xxhash64(url, file.file_path, file.file_modification_time) AS fetch_id",
        "url",
        "convert_timezone('UTC', CAST(file.file_modification_time AS timestamp_ntz)) AS fetched_at",
        "doc",
    )


def read_card_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read card dump entries and their `origin` from files that each contain an array of cards.

    `set_code` falls back to the `set` field, and `dump_date` to the file's modification date.
    """
    entries = _read_arrays(spark, path, f"{SCHEMAS['card_dump']}, set string")
    dump_date = F.expr("coalesce(dump_date, date(origin.modified))")
    return entries.withColumns(
        {"set_code": F.coalesce("set_code", "set"), "dump_date": dump_date}
    ).drop("set")


def read_link_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read links and their `origin` from JSON array files in `site=<site>` partition folders."""
    entries = _read_arrays(spark, path, f"{_LINK_ENTRY_SCHEMA}, site string")
    return entries.selectExpr(
        "link_no",
        "site",
        "link",
        "archetype",
        "format AS format_name",
        "status",
        "origin",
    )


def read_tag_mappings(spark: SparkSession, path: str) -> DataFrame:
    """Read (phrase, mapping_tag, manual_tag) from the curated JSON object keyed by phrase."""
    entries = _read(spark, path, f"map<string, {_TAG_LISTS_SCHEMA}>").selectExpr(
        "explode(content) AS (phrase, lists)"
    )
    return entries.select("phrase", "lists.*")


def read_term_lists(
    spark: SparkSession, path: str, list_names: Collection[str]
) -> DataFrame:
    """Read (list_name, pos, term) from the given `<list_name>.json` files, each containing an array of terms."""
    terms_expr = f"posexplode(from_json(value, 'array<string>', {_FAILFAST_OPTIONS})) AS (pos, term)"
    return _read_list_files(spark, path, list_names).selectExpr("list_name", terms_expr)


def read_name_lists(
    spark: SparkSession, path: str, list_names: Collection[str]
) -> DataFrame:
    """Read (list_name, pos, name, replacement) from the given `<list_name>.json` files.

    The aliases file is an object that maps names to their replacements. All other lists are arrays of names.
    """
    entries_expr = f"""IF(list_name = 'aliases', map_entries(from_json(value, 'map<string, string>', {_FAILFAST_OPTIONS})),
        transform(from_json(value, 'array<string>', {_FAILFAST_OPTIONS}), name -> struct(name AS key, string(NULL) AS value)))"""
    entries = _read_list_files(spark, path, list_names).selectExpr(
        "list_name", f"posexplode({entries_expr}) AS (pos, entry)"
    )
    return entries.selectExpr(
        "list_name", "pos", "entry.key AS name", "entry.value AS replacement"
    )


def read_archetypes(spark: SparkSession, path: str) -> DataFrame:
    """Read archetype names, flags and `origin` from files that each contain an array of objects."""
    return _read_arrays(spark, path, SCHEMAS["archetypes"])


def write_link_lists(links: DataFrame, path: str) -> None:
    """Write links partitioned by site, in the layout expected by `read_link_lists`."""
    write_arrays(
        links.withColumnRenamed("format_name", "format"), path, folder_by=["site"]
    )


def write_arrays(
    df: DataFrame,
    path: str,
    folder_by: Sequence[str] = (),
    items_per_file: int = ITEMS_PER_FILE,
) -> None:
    """Write rows as one JSON array of objects per file, partitioned by `folder_by`. Null fields are omitted."""
    row_json = F.to_json(
        F.struct(*(name for name in df.columns if name not in folder_by))
    )
    _write(df.select(row_json.alias("item"), *folder_by), path, "[]", items_per_file)


def write_objects(
    df: DataFrame, path: str, items_per_file: int = ITEMS_PER_FILE
) -> None:
    """Write (key, JSON text or null) rows as one JSON object per file."""
    quoted_key = "substring(to_json(array(key)), 2, length(to_json(array(key))) - 2)"
    items = df.toDF("key", "json").selectExpr(
        f"concat({quoted_key}, ': ', coalesce(json, 'null')) AS item"
    )
    _write(items, path, "{}", items_per_file)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    content = F.from_json("value", schema, {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(
        content.alias("content"), F.expr("_metadata AS file")
    )


def _read_list_files(
    spark: SparkSession, path: str, list_names: Collection[str]
) -> DataFrame:
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter=f"{{{','.join(list_names)}}}.json"
    )
    return files.selectExpr(
        "substring_index(_metadata.file_name, '.json', 1) AS list_name", "value"
    )


def _read_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one row per array element, adding an `origin` column that sorts by file, then by position in the file."""
    origin = "struct(_metadata.file_modification_time AS modified, _metadata.file_path, monotonically_increasing_id())"
    return (
        spark.read.schema(schema)
        .json(path, multiLine=True, mode="FAILFAST")
        .selectExpr("*", f"{origin} AS origin")
    )


def _write(items: DataFrame, path: str, brackets: str, items_per_file: int) -> None:
    """Write JSON files of at most `items_per_file` items, assembling them within each task to avoid a shuffle."""
    partition_columns = items.columns[1:]

    def build_json_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group in (
                batch.groupby(partition_columns, dropna=False)
                if partition_columns
                else [(None, batch)]
            ):
                for start in range(0, len(group), items_per_file):
                    chunk = group.iloc[start : start + items_per_file]
                    body = ",\n".join(chunk["item"])
                    yield chunk.head(1).assign(
                        item=f"{brackets[0]}\n{body}\n{brackets[1]}"
                    )

    items.mapInPandas(build_json_documents, items.schema).write.option(
        "maxRecordsPerFile", 1
    ).partitionBy(*partition_columns).text(path)
