"""Exact similarity join on Ratcliff-Obershelp similarity that avoids a cross join.

Two strings with similarity at least c have at most (1 - c) of their characters unmatched, and each unmatched
character affects at most one segment of the key. Splitting the key into one more segment than that guarantees
an intact segment near its original offset (the partition filter of Li, Deng, Wang and Feng, "Pass-Join",
VLDB 2011). Candidates are generated by an equi-join on those segments and pruned by edit distance; neither step
drops a true match. Only the remaining candidates are scored exactly in a Python UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from difflib import SequenceMatcher
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.operators.partitions import repartition_fixed
from deckloom.operators.reuse import as_lookup, evaluate_once
from deckloom.session import run_in_parallel

SIMILARITY_THRESHOLD = 0.9


@dataclass(frozen=True)
class FuzzyIndex:
    """A reusable lookup table of key segments, with the maximum length of a text that could match."""

    pieces: DataFrame
    cutoff: Fraction
    longest_text: int

    @classmethod
    def of(cls, keys: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> FuzzyIndex:
        """Index a single string column for searches at or above the given similarity threshold."""
        cutoff = Fraction(str(threshold))
        if not Fraction(2, 3) < cutoff < 1:
            raise ValueError("the cutoff must lie strictly between 2/3 and 1")
        num_segments = (
            f"{_floor_multiply_sql('length(key)', _max_mismatch_ratio(cutoff))} + 1"
        )
        keys = keys.toDF("key").where("key != ''")
        exploded_df = keys.distinct().selectExpr(
            "key", f"explode(sequence(1L, {num_segments})) AS i"
        )
        segments_df = exploded_df.selectExpr(
            "key",
            "length(key) AS key_size",
            f"int((i - 1) * key_size DIV ({num_segments})) AS key_start",
            f"substring(key, key_start + 1, int(i * key_size DIV ({num_segments})) - key_start) AS piece",
        )
        segments_df, (max_key_len,) = run_in_parallel(
            [partial(as_lookup, segments_df), keys.selectExpr("max(length(key))").first]
        )
        return cls(
            segments_df, cutoff, math.floor((max_key_len or 0) * (2 - cutoff) / cutoff)
        )

    def search(self, texts: DataFrame) -> DataFrame:
        """Return the distinct (text, key, similarity) matches at or above the cutoff.

        `texts` is a single string column and is expected to contain few duplicates.
        """
        max_segment_len = math.ceil(1 / _max_mismatch_ratio(self.cutoff))
        ngrams_df = (
            repartition_fixed(
                texts.toDF("text").where(
                    f"length(text) BETWEEN 1 AND {self.longest_text}"
                ),
                "text",
            )
            .distinct()
            .selectExpr(
                "text",
                "length(text) AS text_size",
                "explode(sequence(0, length(text) - 1)) AS text_start",
            )
            .selectExpr(
                "*",
                f"explode(sequence(1, least({max_segment_len}, text_size - text_start))) AS size",
            )
            .selectExpr(
                "text",
                "text_size",
                "text_start",
                "substring(text, text_start + 1, size) AS piece",
            )
        )
        max_edits = _floor_multiply_sql("(text_size + key_size)", 1 - self.cutoff)
        len_diff = "(text_size - key_size)"
        within_bounds = f"abs({len_diff}) <= {max_edits} AND abs(2 * (text_start - key_start) - {len_diff}) <= {max_edits}"
        candidates_df = (
            ngrams_df.join(self.pieces, "piece")
            .where(f"{within_bounds} AND levenshtein(text, key, {max_edits}) >= 0")
            .select("text", "key")
            .distinct()
        )
        score = evaluate_once(
            F.arrow_udf(_compute_similarities, "double")("key", "text")
        )
        return candidates_df.select("text", "key", score.alias("similarity")).where(
            f"similarity >= {float(self.cutoff)}D"
        )


def _max_mismatch_ratio(cutoff: Fraction) -> Fraction:
    """Return the maximum number of unmatched characters per key character for a pair that meets the cutoff."""
    return 2 * (1 - cutoff) / cutoff


def _floor_multiply_sql(length_sql: str, factor: Fraction) -> str:
    """Build SQL that multiplies a length by a fraction and rounds down without floating-point error."""
    return f"int({length_sql} * {factor.numerator}L DIV {factor.denominator})"


def _compute_similarities(keys: pa.Array, texts: pa.Array) -> pa.Array:
    pairs = zip(keys.to_pylist(), texts.to_pylist())
    return pa.array(
        [
            SequenceMatcher(None, key, text, autojunk=False).ratio()
            for key, text in pairs
        ],
        pa.float64(),
    )
