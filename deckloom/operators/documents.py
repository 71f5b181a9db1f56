"""Parse crawled JSON deck documents, whose field types vary by site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckloom.functions.text import trim
from deckloom.operators.keyed import last_per_key
from deckloom.operators.reuse import as_lookup, materialize, evaluate_once

# Sort columns that determine the latest fetch of a url.
FETCH_ORDER = ("fetched_at", "fetch_id")
DECK_FIELDS = (
    "name",
    "source",
    "event",
    "placement",
    "formats",
    "phrase",
    "decklist",
    "sideboard",
)

_TEXT_KEYS = ("name", "source", "url", "event", "placement")
_LIST_KEYS = ("format", "weak_archetype")
_BOARD_KEYS = ("decklist", "sideboard")
# A field declared as a string would accept any JSON value, so text fields are read as variants and then validated.
_DOCUMENT_SCHEMA = ", ".join(
    [f"{key} variant" for key in (*_TEXT_KEYS, *_LIST_KEYS)]
    + [f"{key} array<struct<name variant, count int>>" for key in _BOARD_KEYS]
)
# The parser stops after the first JSON value, so each document is wrapped in an array between two sentinels. These
# hold the document's own hash, which it cannot forge, so input that closes or reopens the array is detected.
_ENVELOPE_SCHEMA = f"decks array<struct<{_DOCUMENT_SCHEMA}, seal string>>, error string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "error",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each url, even if it failed and an earlier one succeeded."""
    return last_per_key(fetches, ["url"], FETCH_ORDER)


def parse(df: DataFrame) -> DataFrame:
    """Parse the JSON in `doc` into typed columns and add `state` ('ok', 'failed' or 'malformed').

    The typed columns are null unless the state is 'ok'. `formats` is always an array. `phrase` is the site's
    archetype label as a single trimmed string, and `raw_phrase` is the original value if it was a string.
    """
    envelope = F.expr(
        """concat('{"decks":[{"seal":"', _seal, '"},', doc, ',{"seal":"', _seal, '"}]}')"""
    )
    parsed = (
        df.withColumn("_seal", F.md5("doc"))
        .select(
            "*",
            evaluate_once(
                F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
            ).alias("_json"),
        )
        .selectExpr("*", "get(_json.decks, 1) AS _deck")
    )
    is_well_formed = (
        "_json.error IS NULL AND _json.decks.seal = array(_seal, _deck.seal, _seal)"
    )
    has_valid_types = " AND ".join(
        [_is_text(f"_deck.{key}") for key in _TEXT_KEYS]
        + [
            f"({_is_text(f'_deck.{key}')} OR {_is_text_list(f'_deck.{key}')})"
            for key in _LIST_KEYS
        ]
        + [_is_line_list(f"_deck.{key}") for key in _BOARD_KEYS]
    )
    state = F.expr(f"""CASE WHEN doc IS NULL THEN 'failed'
                 WHEN ({is_well_formed}) IS NOT TRUE THEN 'malformed'
                 WHEN _deck IS NULL THEN 'failed'
                 WHEN {has_valid_types} THEN 'ok'
                 ELSE 'malformed' END""")
    phrase = trim(F.expr(f"array_join({_as_list('_deck.weak_archetype')}, ' ')"))
    fields = {
        **{key: F.expr(_as_text(f"_deck.{key}")) for key in _TEXT_KEYS if key != "url"},
        "formats": F.expr(_as_list("_deck.format")),
        "phrase": F.when(phrase != "", phrase),
        "raw_phrase": F.expr(_as_text("_deck.weak_archetype")),
        **{key: F.expr(_as_lines(f"_deck.{key}")) for key in _BOARD_KEYS},
    }
    is_ok = F.expr("state = 'ok'")
    validated = parsed.select(*df.columns, "_deck", evaluate_once(state).alias("state"))
    return validated.select(
        *df.columns,
        "state",
        *(F.when(is_ok, value).alias(name) for name, value in fields.items()),
    )


def keep_malformed_text(parsed: DataFrame) -> DataFrame:
    """Set `doc` to null unless it is malformed, as the typed columns otherwise make the raw text redundant."""
    return parsed.withColumn("doc", F.expr("IF(state = 'malformed', doc, NULL)"))


def filter_malformed(parsed_fetches: DataFrame) -> DataFrame:
    """Return the malformed fetches with their raw text, for quarantine."""
    return parsed_fetches.where("state = 'malformed'").select("url", "fetch_id", "doc")


def parse_latest_decks(fetches: DataFrame) -> DataFrame:
    """Parse the latest fetch for each url and keep the valid documents."""
    return (
        parse(get_latest_fetches(fetches))
        .where("state = 'ok'")
        .drop("doc", "state", "fetched_at")
    )


def to_documents(decks: DataFrame) -> DataFrame:
    """Map parsed decks back to the document schema so they can be written as JSON and parsed again."""
    return decks.selectExpr(
        "name",
        "formats AS format",
        "phrase AS weak_archetype",
        *_BOARD_KEYS,
        "source",
        "url",
        "event",
        "placement",
    )


def phrase_counts(decks: DataFrame) -> DataFrame:
    """Return (phrase, decks, given_as_string, phrase_rank), ranked by frequency. Ties share a rank.

    Ranks come from a running total over the distinct frequencies (at most sqrt(2N) for N decks), which avoids
    sorting all phrases in a single task.
    """
    counts = materialize(
        decks.where("phrase IS NOT NULL")
        .groupBy("phrase")
        .agg(
            F.count("*").alias("decks"), F.count("raw_phrase").alias("given_as_string")
        )
    )
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("decks")))
    rank = (cumulative_count - F.col("count") + 1).alias("phrase_rank")
    ranks = as_lookup(counts.groupBy("decks").count().select("decks", rank))
    return counts.join(ranks, "decks").select(
        "phrase", "decks", "given_as_string", "phrase_rank"
    )


def _is_text(expr: str) -> str:
    return f"coalesce(schema_of_variant({expr}), 'VOID') IN ('VOID', 'STRING')"


def _is_text_list(expr: str) -> str:
    return f"forall(try_cast({expr} AS array<variant>), item -> schema_of_variant(item) <=> 'STRING')"


def _is_line_list(expr: str) -> str:
    is_valid_line = (
        "schema_of_variant(line.name) <=> 'STRING' AND line.count IS NOT NULL"
    )
    return f"({expr} IS NULL OR forall({expr}, line -> {is_valid_line}))"


def _as_text(expr: str) -> str:
    return f"IF(schema_of_variant({expr}) = 'STRING', {expr}::string, NULL)"


def _as_list(expr: str) -> str:
    array_expr = f"coalesce(try_cast({expr} AS array<string>), array())"
    return f"IF(schema_of_variant({expr}) <=> 'STRING', array({expr}::string), {array_expr})"


def _as_lines(expr: str) -> str:
    return f"coalesce(CAST({expr} AS array<struct<name string, count int>>), array())"
