"""Tag jobs: extracting scraped archetype phrases, mapping them to tags and evaluating stored tags."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.ml import metrics
from deckloom.operators import documents, labels
from deckloom.operators.reuse import materialize, materialize_with_metrics
from deckloom.operators.skew import Lookup
from deckloom.plans import datasets
from deckloom.session import run_in_parallel
from deckloom.sources.inputs import read_input
from deckloom.sources.store import Store


def archetype_phrase_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archetype phrases of scraped decks with their frequencies, so that a curator can map them to tags."""
    store = Store(spark, output_dir)
    counts = documents.phrase_counts(datasets.read_parsed_decks(spark, input_dir))
    run_in_parallel(
        [
            partial(
                store.publish,
                "phrase_frequencies",
                counts.orderBy(F.desc("decks"), "phrase").write.json,
            ),
            partial(
                store.publish,
                "phrases",
                counts.select("phrase").orderBy("phrase").write.json,
            ),
        ]
    )
    return counts


def deck_phrases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each deck's archetype phrase alongside the raw source string, for debugging unexpected phrases."""
    phrases = datasets.read_parsed_decks(spark, input_dir).select(
        "url", "phrase", "raw_phrase"
    )
    return phrases.where("phrase IS NOT NULL OR raw_phrase IS NOT NULL")


def deck_archetypes_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `deck_archetypes` with the tags mapped from the phrases in the stored decks' documents."""
    store = Store(spark, output_dir)
    phrases, counts = materialize_with_metrics(
        _read_stored_phrases(spark, input_dir),
        unmatched=F.count_if(~F.col("is_mapped")),
    )
    mapped = labels.map_deck_tags(phrases, read_input(spark, input_dir, "tag_mappings"))
    tags, _ = run_in_parallel(
        [
            partial(store.replace, "deck_archetypes", mapped),
            partial(log_unmatched, store, phrases),
        ]
    )
    store.report("deck_archetypes", {"inserted": tags.count(), **counts})
    return tags


def archetypes_unmatched(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log and return the stored decks whose phrase has no tag mapping, for manual review."""
    unmatched = materialize(
        _read_stored_phrases(spark, input_dir).where("NOT is_mapped")
    )
    log_unmatched(Store(spark, output_dir), unmatched)
    frequencies = Lookup.of(
        unmatched.groupBy("phrase").agg(F.count("*").alias("phrase_decks"))
    )
    return frequencies.join(unmatched, "phrase", F.col("deck_id")).select(
        "deck_id", "phrase", "phrase_decks"
    )


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the training decks per archetype class."""
    return labels.count_by_class(datasets.read_labelled_deck_ids(spark, input_dir))


def model_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix of a previous classifier's stored predictions against the ground-truth labels."""
    return metrics.build_confusion_table(
        spark, metrics.compute_confusion_matrix(_infer_labels(spark, input_dir))
    )


def model_classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate stored classifier predictions: per-class and average precision, recall and F1, plus accuracy."""
    return metrics.build_classification_report(
        spark, metrics.compute_confusion_matrix(_infer_labels(spark, input_dir))
    )


def log_unmatched(store: Store, phrased: DataFrame) -> None:
    store.log(
        "unmatched_phrases", phrased.where("NOT is_mapped").select("deck_id", "phrase")
    )


def _read_stored_phrases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return (deck_id, phrase, is_mapped) for stored decks whose latest document has a phrase."""
    phrases = (
        datasets.read_parsed_decks(spark, input_dir)
        .where("phrase IS NOT NULL")
        .select("url", "phrase")
    )
    stored = read_input(spark, input_dir, "stored_decks").selectExpr(
        "deck_id", "source_url AS url"
    )
    return labels.with_is_mapped(
        stored.join(phrases, "url").drop("url"),
        read_input(spark, input_dir, "tag_mappings"),
    )


def _infer_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    predictions = labels.get_model_predictions(
        read_input(spark, input_dir, "stored_deck_tags")
    )
    return datasets.deck_label_choice(spark, input_dir).join(predictions, "deck_id")
