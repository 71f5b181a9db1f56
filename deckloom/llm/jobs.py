"""Jobs that run the corpus operators on an input directory. Most return one compact row per input row.

The directory holds Parquet tables: `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label). Each job reads only
the tables it needs. Texts and lists are mostly reported as SHA-256 digests, so that two runs are cheap to compare; the
operators themselves return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.llm.collocations import mine_collocations
from deckloom.llm.contamination import build_index, find_passages, measure_contamination
from deckloom.llm.copies import label_duplicate_groups, update_dedup_ledger
from deckloom.llm.corpus import read_table
from deckloom.llm.embeddings import group_similar_embeddings
from deckloom.llm.extraction import fit_extractor
from deckloom.llm.language import fit_language_identifier
from deckloom.llm.lines import dedup_lines
from deckloom.llm.mixing import plan_mix
from deckloom.llm.negatives import mine_hard_negatives
from deckloom.llm.ngrams import score_documents
from deckloom.llm.page_examples import generate_synthetic_blocks
from deckloom.llm.pii import PII_KINDS, fit_pii_detector
from deckloom.llm.pii_examples import generate_synthetic_examples
from deckloom.llm.simhash import group_by_simhash
from deckloom.llm.toxicity import ClassifierChain, fit_chain

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5
ANCHOR_SPACING = 50

# DuckDB reference query for `repeated_line_report`.
REPEATED_LINE_REPORT_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(keeper != doc_id, false) AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

# DuckDB reference query for `exact_copy_report`.
EXACT_COPY_REPORT_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def language_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's predicted language, its confidence, and whether it was rejected as a poor fit.

    A fifth of the documents is held out of training, so that accuracy can be measured on them.
    """
    docs_df = read_table(spark, input_dir, "documents")
    predictions_df = fit_language_identifier(docs_df.where(~_in_fold(0))).identify(
        docs_df.select("doc_id", "text")
    )
    return predictions_df.select(
        "doc_id",
        _in_fold(0).alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "cross_entropy",
        F.expr("language != best_language AS rejected"),
    )


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report PII per document: counts by kind and a digest of `certain` spans, all spans, and how many the model added."""
    docs_df = read_table(spark, input_dir, "documents").select("doc_id", "text")
    spans_df = fit_pii_detector(generate_synthetic_examples(spark)).find(docs_df)

    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans('filter(spans, s -> s.certain)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "bigint(size(filter(spans, s -> NOT s.certain))) AS n_added",
    )


def repeated_line_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's line count, cross-document duplicate lines dropped, and a digest of the remaining text."""
    deduped_df = dedup_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def likelihood_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's log10 probability under add-half unigram and interpolated trigram models.

    A fifth of the documents is held out of training, so that the two models can be compared on them.
    """
    result = score_documents(
        read_table(spark, input_dir, "documents"), train=~_in_fold(1)
    )
    return result.scores.select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(result.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main content, removing menus, adverts, comments and other boilerplate."""
    extracted_df = fit_extractor(generate_synthetic_blocks(spark)).extract(
        read_table(spark, input_dir, "pages")
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mix_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    docs_df = read_table(spark, input_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return plan_mix(docs_df, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's word count, benchmark overlap, matched benchmark items and contamination flag."""
    index = build_index(read_table(spark, input_dir, "documents"))
    return measure_contamination(
        index, find_passages(index, read_table(spark, input_dir, "benchmark"))
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def toxicity_chain(spark: SparkSession, input_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the input labels: junk first, then toxicity conditioned on the junk probability."""
    labels_df = read_table(spark, input_dir, "labels").selectExpr(
        "doc_id", "1 - int(quality) AS junk", "toxic"
    )
    return fit_chain(
        read_table(spark, input_dir, "documents"), labels_df, ("junk", "toxic")
    )


def toxicity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document is flagged as toxic, with its toxicity and junk probabilities."""
    docs_df = read_table(spark, input_dir, "documents").select("doc_id", "text")
    predictions_df = toxicity_chain(spark, input_dir).predict(docs_df)
    return predictions_df.select(
        "doc_id",
        (F.col("p_toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        "p_toxic",
        "p_junk",
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest doc_id in its group."""
    groups_df = group_by_simhash(read_table(spark, input_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, the smallest vec_id in its group, and whether that is its own id."""
    return group_similar_embeddings(read_table(spark, input_dir, "embeddings"))


def collocation_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each language's top collocations, with counts of the phrase (a), its two parts (l, r) and all words (n)."""
    return mine_collocations(read_table(spark, input_dir, "documents")).selectExpr(
        "lang",
        "rank",
        "phrase",
        "occurrences AS a",
        "left_occurrences AS l",
        "right_occurrences AS r",
        "language_words AS n",
        "score",
    )


def contrastive_triples(embeddings_df: DataFrame) -> DataFrame:
    """Mine (anchor, positive, hard negative) triples to train an embedding model, with every fiftieth id as an anchor."""
    return mine_hard_negatives(embeddings_df, F.col("vec_id") % ANCHOR_SPACING == 0)


def hard_negative_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run `contrastive_triples` on the `embeddings` table."""
    return contrastive_triples(read_table(spark, input_dir, "embeddings"))


def exact_copy_report(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report exact duplicates per document: the group's largest doc_id and size, the kept flag, and the text digest.

    Given the `state_dir` of an earlier run, only files added since that run are streamed.
    """
    groups_df = label_duplicate_groups(
        update_dedup_ledger(spark, f"{input_dir}/documents.parquet", state_dir)
    )
    return groups_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def _in_fold(fold: int) -> Column:
    """Test membership in one of five folds, using CRC32 so other tools can reproduce it. A null doc_id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)
