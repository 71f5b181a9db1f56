"""Name resolution jobs: matching card names in scraped decks to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckloom.operators import names
from deckloom.operators.reuse import materialize
from deckloom.plans.datasets import name_resolver, read_parsed_decks
from deckloom.session import run_in_parallel
from deckloom.sources.inputs import read_input
from deckloom.sources.store import Store

_MATCH_COLUMNS = ("typed_name", "kind", "name_key", "card_id", "similarity")


def card_names_resolve(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each raw card name to a card ID using rewrite rules and aliases, falling back to fuzzy matching.

    Remapped names, face matches and fuzzy matches are logged for manual review.
    """
    resolver, raw_names = _build_resolver_and_names(spark, input_dir)
    resolved = materialize(
        resolver.resolve(raw_names, read_input(spark, input_dir, "name_lists"))
    )
    Store(spark, output_dir).log_all(names.build_audit_logs(resolved))
    return resolved.select("name", "method", "kind", "name_key", "card_id")


def card_names_fuzzy_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each misspelled card name to the most similar catalog name, preferring card names to face names."""
    resolver, raw_names = _build_resolver_and_names(spark, input_dir)
    return resolver.closest_entries(resolver.unknown_keys(raw_names)).select(
        *_MATCH_COLUMNS
    )


def card_name_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all similar catalog names for each misspelled name, with no limit on the number of misspellings.

    An approximate similarity join would be acceptable here, but the exact join is cheap enough and has full recall.
    """
    resolver, raw_names = _build_resolver_and_names(spark, input_dir)
    return resolver.similar_entries(resolver.unknown_keys(raw_names)).select(
        *_MATCH_COLUMNS
    )


def _build_resolver_and_names(
    spark: SparkSession, input_dir: str
) -> tuple[names.NameResolver, DataFrame]:
    return run_in_parallel(
        [
            lambda: name_resolver(spark, input_dir),
            lambda: materialize(
                names.extract_line_names(read_parsed_decks(spark, input_dir)).distinct()
            ),
        ]
    )
