"""Collocation mining that derives all n-gram counts from the counts of maximum-length windows.

Every word starts exactly one window: the word and its lead columns, padded after a phrase delimiter or the end of the
text. A shorter phrase's count is the sum over all windows that have it as a prefix, so one ROLLUP over the lead columns
counts every length, down to unigrams and the total word count. N-grams of other lengths are never generated.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED
from deckloom.llm.batches import tokenize_words
from deckloom.operators.partitions import get_shuffle_partitions
from deckloom.operators.reuse import materialize, eager_shuffle_cleanup
from deckloom.operators.skew import salted_join

# Characters that end a phrase. All are mapped to the padding token, which therefore cannot be part of a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_PAD = "."
_DELIMITER_TRANSLATION = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", _PAD.encode() * len(PHRASE_DELIMITERS) + b" "
)
_BLOCK_BYTES = 2**21
# Fraction of texts sampled to estimate the range partition boundaries. It does not affect any count.
_RANGE_SAMPLE_FRACTION = 0.02


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumed_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the `top` phrases per language as scored by `score_phrases`, with a 1-based `rank`.

    Ties are broken by higher frequency, then by byte order. Duplicate rows are all counted, null or empty text has no
    words, and a null `lang` becomes 'und'. Long texts are processed in blocks, which does not affect the counts.
    Columns other than `text` and `lang` are ignored regardless of name. Empty input returns no rows.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        counts = materialize(count_phrases(docs, max_words, min_count))

    def select_top_phrases(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("occurrences"), "phrase"
        )
        return df.withColumn(
            "rank", F.row_number().over(rank_window).cast("long")
        ).where(f"rank <= {top}")

    salt = F.pmod(F.xxhash64("phrase"), get_shuffle_partitions(docs.sparkSession))
    return select_top_phrases(
        select_top_phrases(score_phrases(counts, subsumed_percent), "lang", salt),
        "lang",
    )


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return (lang, words, occurrences) for phrases of up to `max_words` words that occur at least `min_count` times.

    A-Z is lowercased, words are split on spaces and tabs, and phrases never cross `PHRASE_DELIMITERS`. Overlapping
    occurrences are counted. The empty phrase holds the total word count for its language.
    """
    texts = docs.selectExpr(
        "coalesce(string(lang), 'und') AS lang", "binary(text) AS text"
    ).dropna()
    windows, sampled_windows = (
        df.mapInArrow(
            partial(_count_windows, max_words, block_bytes),
            "lang string, window string, n long",
        )
        for df in (texts, texts.sample(_RANGE_SAMPLE_FRACTION, DEFAULT_SEED))
    )
    lead_cols = [f"word_{offset}" for offset in range(max_words)]
    padded = _prune_rare_suffixes(
        windows, sampled_windows, max_words, min_count
    ).selectExpr(
        "lang",
        "n",
        *(
            f"coalesce(get(split(window, ' '), {i}), '{_PAD}') AS {col}"
            for i, col in enumerate(lead_cols)
        ),
    )
    return (
        padded.rollup("lang", *lead_cols)
        .agg(F.sum("n").alias("occurrences"))
        .select(
            "lang", F.array_compact(F.array(*lead_cols)).alias("words"), "occurrences"
        )
        .where(
            f"lang IS NOT NULL AND occurrences >= {min_count} AND NOT array_contains(words, '{_PAD}')"
        )
    )


def score_phrases(counts: DataFrame, subsumed_percent: int = 80) -> DataFrame:
    """Score each multi-word phrase in the materialized output of `count_phrases` by its lowest-scoring split.

    A split's score is the Dice coefficient of its two parts in millionths, rounded down; ties go to the first split. A
    phrase is dropped if a longer phrase containing it has at least `subsumed_percent` of its occurrences. The output
    columns are lang, phrase, occurrences, left_occurrences, right_occurrences, language_words and score.
    """
    candidates = counts.where("size(words) >= 2")
    # The third part of every split is the empty phrase, which holds the language's total word count.
    count_cols = ("left_occurrences", "right_occurrences", "language_words")
    parts = candidates.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    ).selectExpr(
        "*",
        "posexplode(array(slice(words, 1, cut), slice(words, cut + 1, size(words)), array())) AS (side, part)",
    )
    part_counts = salted_join(
        parts.withColumn("part", F.array_prepend("part", F.col("lang"))),
        counts.selectExpr("array_prepend(words, lang) AS part", "occurrences AS found"),
        "part",
        F.col("words"),
    )
    dice_sql = (
        "2000000BD * occurrences DIV (1BD * left_occurrences + right_occurrences)"
    )
    min_scores = (
        part_counts.repartition("lang", "words")
        .groupBy("lang", "words", "occurrences", "cut")
        .agg(
            *(
                F.expr(f"max(found) FILTER (WHERE side = {i}) AS {col}")
                for i, col in enumerate(count_cols)
            )
        )
        .groupBy("lang", "words", "occurrences")
        .agg(
            F.expr(
                f"min(struct({dice_sql} AS score, cut, {', '.join(count_cols)})) AS weakest"
            )
        )
    )
    # Checking one-word extensions is enough: any longer containing phrase includes one that is at least as frequent.
    extension_counts = (
        candidates.where("size(words) > 2")
        .selectExpr(
            "*",
            "explode(transform(array(1, 2), at -> slice(words, at, size(words) - 1))) AS inside",
        )
        .groupBy("lang", F.col("inside").alias("words"))
        .agg(F.max("occurrences").alias("longer"))
    )
    return (
        min_scores.join(extension_counts, ["lang", "words"], "left")
        .where(f"longer IS NULL OR 100BD * longer < {subsumed_percent}BD * occurrences")
        .selectExpr(
            "lang", "array_join(words, ' ') AS phrase", "occurrences", "weakest.*"
        )
        .select("lang", "phrase", "occurrences", *count_cols, "score")
    )


def _count_windows(
    size: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate window counts per text block, so a frequent window emits only one row per block."""
    pad = _PAD.encode()
    lookahead_pattern = re.compile(rb"(?: +[^ ]+){0,%d}" % (size - 1))
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            data = (
                pad.join([*texts, b""])
                .translate(_DELIMITER_TRANSLATION)
                .replace(pad, b" %s " % pad)
            )
            start = 0
            while start < len(data) - 1:
                end = data.find(b" ", min(start + block_bytes, len(data) - 1))
                lookahead = lookahead_pattern.match(data, end)[0] + b" %s" % pad * size
                windows, counts = _count_block_windows(data[start:end], lookahead, size)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(windows)),
                        "window": windows,
                        "n": counts,
                    }
                )
                start = end


def _count_block_windows(
    block: bytes, lookahead: bytes, size: int
) -> tuple[pa.Array, pa.Array]:
    """Return the distinct windows that start in a block, and their counts. `lookahead` must end in padding.

    The words are already in order, so a lead column is a shifted array. SQL's `lead` would need a shuffle and a sort.
    """
    vocabulary, token_ids, (num_block_tokens, _) = tokenize_words(
        pa.array([block, lookahead]), b" "
    )
    pad_id = token_ids[-1]
    starts = np.flatnonzero(token_ids[:num_block_tokens] != pad_id)
    leads = [token_ids[starts]]
    for offset in range(1, size):
        leads.append(np.where(leads[-1] == pad_id, pad_id, token_ids[starts + offset]))
    lead_cols = [f"word_{offset}" for offset in range(size)]
    window_counts = (
        pa.table(leads, lead_cols)
        .group_by(lead_cols, use_threads=False)
        .aggregate([([], "count_all")])
    )
    # Sort by the first word so the shuffle files compress well.
    *columns, counts = (
        column.combine_chunks()
        for column in window_counts.sort_by(lead_cols[0]).columns
    )
    return pc.binary_join_element_wise(*map(vocabulary.take, columns), " "), counts


def _prune_rare_suffixes(
    windows: DataFrame, sample: DataFrame, size: int, min_count: int
) -> DataFrame:
    """Truncate windows where their prefix is provably rare, and sum the counts. Frequent phrases keep their counts.

    Most windows in real text occur once, and the ROLLUP would shuffle each of their prefixes only to discard it. To
    avoid this, windows are sorted by a key with a few hash bits per prefix, so the total of a run with equal leading
    bits is an upper bound on a prefix's count. Range partitioning on this key splits even the windows of a hot bigram.
    """
    bits = 64 // size
    hash_sql = "shiftleft(shiftrightunsigned(xxhash64(lang, substring_index(window, ' ', {})), {}), {})".format
    key = F.expr(
        " | ".join(
            hash_sql(length, 64 - bits, bits * (size - length))
            for length in range(1, size + 1)
        )
    )
    sorted_windows = (
        _partition_by_range(windows, sample, key)
        .withColumn("key", key)
        .sortWithinPartitions("key")
    )
    prefixes = sorted_windows.mapInArrow(
        partial(_compute_frequent_prefix_lengths, size, bits, min_count),
        "lang string, window string, n long, length int",
    )
    return prefixes.groupBy(
        "lang", F.expr("substring_index(window, ' ', length) AS window")
    ).agg(F.expr("sum(n) AS n"))


def _partition_by_range(df: DataFrame, sample: DataFrame, key: Column) -> DataFrame:
    """Range-partition using bounds from `sample`. `repartitionByRange` would recompute all windows to sample them."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    position = key.cast("double").alias("position")
    quantiles = [i / num_partitions for i in range(1, num_partitions)]
    bounds = sorted(
        set(
            sample.select(position).approxQuantile(
                "position", quantiles, 0.1 / num_partitions
            )
            or [0.0]
        )
    )
    bucketizer = Bucketizer(
        splits=[-np.inf, *bounds, np.inf], inputCol="position", outputCol="range"
    )
    bucketed = bucketizer.transform(df.select("*", position)).select(
        *df.columns, F.expr("int(range) AS range")
    )
    return bucketed.repartitionById(len(bounds) + 1, "range").drop("range")


def _compute_frequent_prefix_lengths(
    size: int, bits: int, min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the length in words of each sorted window's longest potentially frequent prefix.

    Runs at a batch boundary may continue in another batch, so they are always treated as potentially frequent.
    """
    for batch in batches:
        keys = batch["key"].to_numpy()
        counts = batch["n"].to_numpy()
        lengths = np.ones(len(batch), np.int32)
        for suffix_length in range(size - 1):
            prefixes = keys >> bits * suffix_length
            run_starts = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
            may_be_frequent = np.add.reduceat(counts, run_starts) >= min_count
            may_be_frequent[[0, -1]] = True
            lengths += may_be_frequent.repeat(np.diff(run_starts, append=len(batch)))
        yield batch.drop_columns("key").append_column("length", pa.array(lengths))
