"""Build a training mix from raw documents: toxicity filtering, line and near dedup, decontamination, source mixing.

Each stage takes a session, the previous stage's output, and the input directory, from which it reads labels or the
benchmark. Every stage but the last preserves its input columns. Empty input produces empty output, no stage
truncates long texts, and extra columns pass through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.llm.contamination import drop_contaminated
from deckloom.llm.corpus import read_table
from deckloom.llm.jobs import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, toxicity_chain
from deckloom.llm.lines import drop_repeated_lines
from deckloom.llm.mixing import mix_corpus
from deckloom.llm.simhash import drop_near_duplicates
from deckloom.sources.folders import new_run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in `sf_dir`.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    return toxicity_chain(spark, sf_dir).drop_flagged(
        docs, ["toxic"], TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines that occur in five or more documents. Rows are kept even if their text ends up null or empty."""
    return _update_char_count(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%, and their duplicates. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the weighted source mix, with one row per document and epoch.

    A null source is treated as its own source. Texts with no words are excluded.
    """
    return _update_char_count(mix_corpus(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet for the next stage.

    Each stage writes to a new subdirectory of `output_dir`, which by default is under the shared checkpoint directory.
    """
    output_dir = output_dir or new_run_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from the updated text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
