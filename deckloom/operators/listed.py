"""Match decks against the curated name lists: basic lands, excluded formats, companions and commanders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckloom.functions.decks import first_card_name
from deckloom.operators.reuse import as_lookup
from deckloom.operators.substrings import NameSearch

NAME_LISTS = ("basic_lands", "companions", "commanders", "excluded_formats", "aliases")
# Lists up to this size are inlined as literals in the query plan; longer ones are joined.
MAX_INLINE_NAMES = 1_000


def get_name_list(name_lists: DataFrame, list_name: str) -> DataFrame:
    return name_lists.where(F.col("list_name") == list_name)


def with_listed_counts(
    df: DataFrame, name_list_df: DataFrame, **arrays: Column
) -> DataFrame:
    """For each array of names, add a column counting the elements that exactly match a name in the list."""
    name_list_df = name_list_df.select("name")
    names = [row.name for row in name_list_df.take(MAX_INLINE_NAMES + 1)]
    if len(names) <= MAX_INLINE_NAMES:
        return df.withColumns(
            {
                column: F.size(F.filter(array, lambda name: name.isin(names)))
                for column, array in arrays.items()
            }
        )
    name_list_df = as_lookup(name_list_df)
    for column, array in arrays.items():
        df = df.withColumn("_names", array)
        exploded_df = (
            df.select("_names").distinct().withColumn("name", F.explode("_names"))
        )
        counts_df = (
            exploded_df.join(name_list_df, "name", "left_semi")
            .groupBy("_names")
            .agg(F.count("*").alias(column))
        )
        df = (
            df.join(as_lookup(counts_df), "_names", "left")
            .drop("_names")
            .fillna({column: 0})
        )
    return df


def companion_index(name_lists: DataFrame) -> NameSearch:
    """Build the companion index for `with_leader`, preferring the lexicographically smallest match."""
    return NameSearch.of(get_name_list(name_lists, "companions"), "name")


def commander_index(name_lists: DataFrame) -> NameSearch:
    """Build the commander index for `with_leader`, preferring the match listed first."""
    return NameSearch.of(get_name_list(name_lists, "commanders"), "pos", "name")


def with_leader(decks_df: DataFrame, index: NameSearch, output_col: str) -> DataFrame:
    """Add the indexed name that contains the first card name of the main deck or sideboard, ignoring case.

    Sites list a deck's commander or companion first, and often shorten its name.
    """
    return index.with_first_name(
        decks_df,
        [first_card_name("decklist"), first_card_name("sideboard")],
        output_col,
    )
