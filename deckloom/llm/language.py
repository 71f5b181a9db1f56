"""Language identification using interpolated Kneser-Ney character models, with calibrated rejection.

Each language's model is stored in arrays sorted by n-gram hash. A text is assigned the language with the lowest
cross-entropy in bits per character. Text is lowercased, and each run of non-letters is collapsed to one space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED, uniform
from deckloom.llm.batches import (
    extend_hash,
    flatten_to_numpy,
    matrix_to_list_array,
    chunk_texts,
)
from deckloom.llm.corpus import bounded_sample, unpack_row, pack_row
from deckloom.operators.reuse import materialize

UNDETERMINED = "und"
CALIBRATION_FRACTION = 0.2
# Calibration uses held-out texts both in full and truncated to these lengths, since short texts are hardest to classify.
_EXCERPT_LENGTHS = (8, 32, 128)
# Text length at which sampling noise affects cross-entropy about as much as topic does.
_NOISE_LENGTH = 200
_CODE_POINTS = 0x110000
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class SortedHashMap:
    """A map from sorted hashes to numeric values, with binary search lookups."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float = np.nan) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated probabilities of seen n-grams and context backoff weights, as -log2 values, for each order from 1."""

    costs: tuple[SortedHashMap, ...]
    backoffs: tuple[SortedHashMap, ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a smoothed model from the counts of distinct n-grams, given as rows of code points.

        The next lower order uses continuation counts: the number of distinct n-grams that end in each suffix. Each
        order's discount is Ney's estimate from the number of n-grams seen once and twice.
        """
        if ngrams.shape[1] == 0:
            return cls((), ())
        _, first_idx, continuation_counts = np.unique(
            _hash_rows(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        lower_model = cls.estimate(ngrams[first_idx, 1:], continuation_counts)
        n1 = np.sum(counts == 1) + 1
        n2 = np.sum(counts == 2) + 1
        discount = n1 / (n1 + 2 * n2)
        context_hashes, context_idx = np.unique(
            _hash_rows(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_idx, counts)
        backoff = discount * np.bincount(context_idx) / totals
        probs = (counts - discount) / totals[context_idx] + backoff[
            context_idx
        ] * np.exp2(-lower_model.bits(ngrams[:, 1:]))
        hashes, sort_idx = np.unique(_hash_rows(ngrams), return_index=True)
        return cls(
            (
                *lower_model.costs,
                SortedHashMap(hashes, -np.log2(probs[sort_idx]).astype(np.float32)),
            ),
            (
                *lower_model.backoffs,
                SortedHashMap(context_hashes, -np.log2(backoff).astype(np.float32)),
            ),
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        order = ngrams.shape[1]
        if order == 0:
            return np.full(len(ngrams), math.log2(_CODE_POINTS))
        bits = self.costs[order - 1].get(_hash_rows(ngrams)).astype(float)
        unseen = np.isnan(bits)
        bits[unseen] = self.backoffs[order - 1].get(
            _hash_rows(ngrams[unseen, :-1]), 0
        ) + self.bits(ngrams[unseen, 1:])
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """One character model per language, with calibration parameters for confidence and rejection."""

    order: int
    models: dict[str, CharacterModel]
    typical_bits: dict[str, float]
    max_excess: float = math.inf
    sharpness: float = 1.0

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add best_language, language, confidence (0 to 1) and cross_entropy to every row, without a shuffle.

        `language` is `best_language`, or 'und' if the full text scores much worse than that language's held-out texts.
        If the text is null or has no letters, or the identifier has no models, both columns are 'und', confidence is 0
        and cross-entropy is null. Ties are broken by language name. Rows are scored independently, so duplicates and
        nulls in other columns have no effect, and empty input returns no rows. Each text is scored in full by one task,
        regardless of length. Other columns are preserved unless they share a name with an output column.
        """

        @F.arrow_udf(
            "best_language string, language string, confidence double, cross_entropy double"
        )
        def predict_language(texts: pa.Array) -> pa.Array:
            return self._choose(texts)

        scored_df = docs_df.select(pack_row(), predict_language("text").alias("choice"))
        return unpack_row(
            scored_df,
            **{
                name: f"choice.{name}"
                for name in scored_df.schema["choice"].dataType.names
            },
        )

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per character of each text (rows) in each language (columns), and the text lengths."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts))
        for chunk in chunk_texts(texts, _CHUNK_BYTES):
            ngrams, ngram_idx, text_idx = _extract_ngrams(texts[chunk], self.order)
            num_texts = chunk.stop - chunk.start
            lengths[chunk] = np.bincount(text_idx, minlength=num_texts)
            for language_idx, model in enumerate(self.models.values()):
                bits[chunk, language_idx] = np.bincount(
                    text_idx, model.bits(ngrams)[ngram_idx], num_texts
                )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def _choose(self, texts: pa.Array) -> pa.Array:
        entropies, lengths = self.cross_entropies(texts)
        best_language, language = np.full((2, len(texts)), UNDETERMINED, object)
        confidence, min_entropy = np.zeros((2, len(texts)))
        is_scorable = (lengths > 0) & bool(self.models)
        if is_scorable.any():
            entropies = entropies[is_scorable]
            lengths = lengths[is_scorable]
            best_language[is_scorable] = np.array(list(self.models), object)[
                entropies.argmin(axis=1)
            ]
            min_entropy[is_scorable] = entropies.min(axis=1)
            confidence[is_scorable] = _compute_posteriors(
                entropies, lengths, self.sharpness
            ).max(axis=1)
            is_accepted = (
                self._excess(
                    best_language[is_scorable], min_entropy[is_scorable], lengths
                )
                <= self.max_excess
            )
            language[is_scorable] = np.where(
                is_accepted, best_language[is_scorable], UNDETERMINED
            )
        labels = {
            "best_language": pa.array(best_language, pa.string()),
            "language": pa.array(language, pa.string()),
        }
        scores = {
            "confidence": confidence,
            "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
        }
        return pa.record_batch(labels | scores).to_struct_array()

    def _excess(
        self, languages: np.ndarray, entropies: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        baselines = np.array(
            [self.typical_bits.get(language, math.inf) for language in languages]
        )
        return (entropies - baselines) / np.sqrt(1 + _NOISE_LENGTH / lengths)


def fit_language_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    max_training_chars: int = 16_000_000,
    false_rejection_rate: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> LanguageIdentifier:
    """Fit an identifier on `text` and `lang`, ignoring rows where either is null or the text has no letters.

    Training uses a sample of whole texts totalling at most `max_training_chars`, split equally across languages, which
    also bounds the n-grams collected and sent to tasks. Models fitted on four fifths of the sample are evaluated on
    the rest, to calibrate confidence and to reject about `false_rejection_rate` of texts in a known language.
    With too few held-out texts to estimate that rate, nothing is rejected. The final models use the whole sample.
    """
    texts_df = labelled_df.select("lang", "text").dropna()
    sample_df = bounded_sample(
        texts_df,
        max_training_chars,
        F.length("text") + order,
        F.col("text"),
        F.col("lang"),
        seed,
    )
    sample_df = materialize(
        sample_df.distinct().withColumn(
            "held", uniform(seed, "calibration", "text") < CALIBRATION_FRACTION
        )
    )
    counts = (
        sample_df.mapInArrow(
            partial(_count_ngrams, order),
            "lang string, held boolean, gram array<int>, count long",
        )
        .groupBy("lang", "gram")
        .agg(
            F.expr("sum(count) AS total"), F.expr("sum(if(held, 0, count)) AS retained")
        )
        .toArrow()
    )
    identifier = LanguageIdentifier(
        order, _fit_character_models(counts, "retained", order), {}
    )
    holdout_df = sample_df.where(
        F.col("held") & F.col("lang").isin(list(identifier.models))
    )
    return replace(
        _calibrate(identifier, holdout_df, false_rejection_rate),
        models=_fit_character_models(counts, "total", order),
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch).group_by(["lang", "held"]).aggregate([]).to_pylist()
        ):
            texts = batch.filter(
                (pc.field("lang") == group["lang"])
                & (pc.field("held") == group["held"])
            )["text"]
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                ngrams, ngram_idx, _ = _extract_ngrams(texts[chunk], order)
                key_columns = {
                    name: pa.repeat(value, len(ngrams)) for name, value in group.items()
                }
                yield pa.record_batch(
                    key_columns
                    | {
                        "gram": matrix_to_list_array(ngrams),
                        "count": np.bincount(ngram_idx),
                    }
                )


def _fit_character_models(
    counts: pa.Table, count_col: str, order: int
) -> dict[str, CharacterModel]:
    counts = counts.filter(pc.field(count_col) > 0)
    models = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        group = counts.filter(pc.field("lang") == language)
        models[language] = CharacterModel.estimate(
            flatten_to_numpy(group["gram"]).reshape(-1, order),
            group[count_col].to_numpy(),
        )
    return models


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Tune the softmax sharpness (inverse temperature) by log loss and set the rejection threshold to a conformal quantile."""

    @F.arrow_udf("entropies array<double>, length double")
    def score_texts(texts: pa.Array) -> pa.Array:
        entropies, lengths = identifier.cross_entropies(texts)
        return pa.StructArray.from_arrays(
            [matrix_to_list_array(entropies), lengths], ["entropies", "length"]
        )

    excerpts = F.array_distinct(
        F.array("text", *(F.substring("text", 1, size) for size in _EXCERPT_LENGTHS))
    )
    scores = holdout_df.select("lang", F.explode(excerpts).alias("text")).select(
        "lang", score_texts("text").alias("measured")
    )
    scores = (
        scores.select("lang", "measured.*").toArrow().filter(pc.field("length") > 0)
    )
    if not scores.num_rows:
        return identifier
    labels = scores["lang"].to_numpy()
    lengths = scores["length"].to_numpy()
    entropies = flatten_to_numpy(scores["entropies"]).reshape(scores.num_rows, -1)
    label_mask = labels[:, None] == np.array(list(identifier.models), object)
    label_bits = entropies[label_mask]

    def log_loss(sharpness: float) -> float:
        return -np.log(
            _compute_posteriors(entropies, lengths, sharpness)[label_mask]
            + 1 / len(label_bits)
        ).sum()

    identifier = replace(
        identifier,
        typical_bits={
            lang: float(np.median(label_bits[labels == lang])) for lang in set(labels)
        },
    )
    excess_bits = np.append(
        np.sort(identifier._excess(labels, label_bits, lengths)), math.inf
    )
    return replace(
        identifier,
        max_excess=float(
            excess_bits[math.ceil(len(excess_bits) * (1 - false_rejection_rate)) - 1]
        ),
        sharpness=float(min(np.geomspace(0.05, 5, 21), key=log_loss)),
    )


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Compute a softmax over languages. Logits scale only with sqrt(length), because characters are not independent."""
    odds = np.exp(
        -sharpness
        * np.sqrt(lengths)[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams and, for each scored character, the indices of the n-gram it ends and of its text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    normalized = pc.if_else(
        pc.match_substring_regex(normalized, r"\pL"),
        pc.utf8_trim(normalized, " "),
        None,
    ).to_pylist()
    padded = ["\0" * order + (f" {text} " if text else "") for text in normalized]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(code_points, order)[1:]
    scored_idx = np.flatnonzero(
        (code_points[order:] != 0) & (code_points[order - 1 : -1] != 0)
    )
    ngram_idx, unique_hashes = pd.factorize(_hash_rows(windows)[scored_idx])
    window_idx = np.empty(len(unique_hashes), np.int64)
    window_idx[ngram_idx] = scored_idx
    lengths = [len(text) + 1 if text else 0 for text in normalized]
    return windows[window_idx], ngram_idx, np.repeat(np.arange(len(texts)), lengths)


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = extend_hash(hashes, column.astype(np.uint64))
    return hashes
