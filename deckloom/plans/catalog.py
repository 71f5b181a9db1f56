"""Catalogue jobs that load the vocabularies and the card tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.operators import catalog, vocabulary
from deckloom.operators.reuse import materialize
from deckloom.plans.datasets import read_card_entries
from deckloom.session import run_in_parallel
from deckloom.sources.inputs import read_input
from deckloom.sources.store import Store

# Maps each reject reason to its log name.
REJECT_LOGS = {
    "skipped_card": "skipped_cards",
    "missing_type": "missing_types",
    "missing_keyword": "missing_keywords",
}


def vocabulary_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the keywords and types tables from the term lists and return their union."""
    store = Store(spark, output_dir)
    term_lists = read_input(spark, input_dir, "term_lists")
    store.replace_all(
        {
            "keywords": vocabulary.build_keywords(term_lists),
            "types": vocabulary.build_types(term_lists),
        }
    )
    keywords = store.read("keywords").selectExpr(
        "'keywords' AS vocabulary", "*", "string(NULL) AS parent_type"
    )
    return keywords.union(store.read("types").selectExpr("'types'", "*"))


def cards_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the card dump into the five card tables, log rejected records and return the cards table.

    Existing cards, faces and printings are neither updated nor inserted again, so the load is idempotent.
    """
    store = Store(spark, output_dir)
    detail_jobs = (
        card_load_rejects,
        card_faces_load,
        card_printings_load,
        card_types_load,
        card_keywords_load,
    )
    run_in_parallel(
        [
            *(partial(job, spark, input_dir, store.root) for job in detail_jobs),
            partial(
                store.insert_missing,
                "cards",
                catalog.cards(read_card_entries(spark, input_dir)),
                ["card_id"],
            ),
        ]
    )
    return store.read("cards")


def card_faces_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten cards into one row per face and attach image files where available."""
    store = Store(spark, output_dir)
    images = read_input(spark, input_dir, "image_files")
    faces = catalog.attach_images(
        catalog.build_faces(read_card_entries(spark, input_dir)), images
    )
    store.insert_missing("card_faces", faces, ["face_id"])
    return store.read("card_faces")


def card_printings_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the printing details of every card, with defaults for missing values."""
    store = Store(spark, output_dir)
    store.insert_missing(
        "card_printings",
        catalog.build_printings(read_card_entries(spark, input_dir)),
        ["printing_id"],
    )
    return store.read("card_printings")


def card_types_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each face's type line into supertypes, types and subtypes, keeping those in the vocabulary."""
    types = vocabulary.build_types(read_input(spark, input_dir, "term_lists"))
    return Store(spark, output_dir).replace(
        "card_types", catalog.card_types(read_card_entries(spark, input_dir), types)
    )


def card_keywords_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the keywords on each card face, keeping those in the vocabulary."""
    keywords = vocabulary.build_keywords(read_input(spark, input_dir, "term_lists"))
    face_keywords = catalog.card_keywords(read_card_entries(spark, input_dir), keywords)
    return Store(spark, output_dir).replace("card_keywords", face_keywords)


def card_load_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the card load's rejects: entries without an oracle id, unknown subtypes and unknown keywords."""
    dump = read_input(spark, input_dir, "card_dump")
    term_lists = read_input(spark, input_dir, "term_lists")
    return log_rejects(Store(spark, output_dir), dump, term_lists)


def log_rejects(store: Store, dump: DataFrame, term_lists: DataFrame) -> DataFrame:
    rejects = materialize(
        catalog.summarize_rejects(
            dump,
            vocabulary.build_types(term_lists),
            vocabulary.build_keywords(term_lists),
        )
    )
    logs = {}
    for reason, log_name in REJECT_LOGS.items():
        log_columns = (
            "value",
            "card_name" if reason == "skipped_card" else "occurrences",
        )
        logs[log_name] = (
            rejects.where(F.col("reason") == reason)
            .select(*log_columns)
            .orderBy("value")
        )
    store.log_all(logs)
    return rejects


def cards_merge_new_dump(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the newest card dump into the cards table, adding unknown cards and never overwriting known ones.

    A store without cards is first loaded from the older dumps. Returns every card with what the merge did to it.
    """
    store = Store(spark, output_dir)
    latest_date = (
        read_input(spark, input_dir, "card_dump").agg(F.max("dump_date")).first()[0]
    )
    entries = read_card_entries(spark, input_dir)
    latest_entries = entries.where(F.col("dump_date") == latest_date)
    if not store.has("cards"):
        store.replace(
            "cards", catalog.cards(entries.where(F.col("dump_date") < latest_date))
        )
    existing_cards = store.read("cards").selectExpr("card_id", "true AS was_known")
    store.insert_missing("cards", catalog.cards(latest_entries), ["card_id"])
    action = "CASE WHEN was_known IS NULL THEN 'inserted' WHEN was_sent THEN 'ignored' ELSE 'untouched' END AS action"
    return (
        store.read("cards")
        .join(existing_cards, "card_id", "left")
        .join(
            latest_entries.selectExpr("id AS card_id", "true AS was_sent").distinct(),
            "card_id",
            "left",
        )
        .selectExpr("card_id", "oracle_id", "name", "cmc", action)
    )
