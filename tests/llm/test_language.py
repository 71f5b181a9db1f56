import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deckloom.llm import jobs
from deckloom.llm.corpus import read_table
from deckloom.llm.language import (
    CharacterModel,
    LanguageIdentifier,
    fit_language_identifier,
)
from tests.llm.corpora import documents, assign_fold


def reference_kneser_ney(counts, ngram):
    if not ngram:
        return 1 / 0x110000
    backoff_prob = reference_kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not successor_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def code_points(ngrams):
    return np.array([[ord(char) for char in ngram] for ngram in ngrams])


def test_model_is_interpolated_kneser_ney_and_sums_to_one():
    text = "the cat sat on the mat and the rat ate the hat"
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    model = CharacterModel.estimate(
        code_points(counts), np.array(list(counts.values()))
    )
    queries = ["the", "tha", "xat", "qqt", "thé", "at "]
    assert np.exp2(-model.bits(code_points(queries))) == pytest.approx(
        [reference_kneser_ney(counts, ngram) for ngram in queries], rel=1e-5
    )
    continuations = np.column_stack(
        [np.full(0x110000, ord("a")), np.full(0x110000, ord("t")), np.arange(0x110000)]
    )
    assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1, rel=1e-5)


def test_selects_lowest_cross_entropy_and_first_language_on_ties(spark):
    def extract_trigrams(text):
        padded = "\0 " + " ".join(re.findall("[a-zäöü]+", text.lower())) + " "
        return [padded[i : i + 3] for i in range(len(padded) - 2)]

    english = "the cat sat on the mat and the rat ate the hat"
    german = "die katze sitzt auf der matte und er übt"
    counts = {
        lang: Counter(extract_trigrams(text))
        for lang, text in (("de", german), ("en", english), ("en2", english))
    }
    models = {
        lang: CharacterModel.estimate(code_points(freqs), np.array([*freqs.values()]))
        for lang, freqs in counts.items()
    }
    texts = ["The rat, the CAT!", "Übt die Katze?", "matte 42 mat", "x"]
    for row in (
        LanguageIdentifier(3, models, {}).identify(documents(spark, texts)).collect()
    ):
        entropies = {
            lang: np.mean(
                [
                    -math.log2(reference_kneser_ney(freqs, ngram))
                    for ngram in extract_trigrams(row.text)
                ]
            )
            for lang, freqs in counts.items()
        }
        assert (row.best_language, row.cross_entropy) == (
            min(entropies, key=entropies.get),
            pytest.approx(min(entropies.values())),
        )


def test_report_covers_edge_case_rows(spark, corpus, corpus_dir):
    result = jobs.language_report(spark, corpus_dir).collect()
    assert Counter(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in result
    ) == Counter(
        (
            doc["doc_id"],
            assign_fold(doc["doc_id"]) == 0,
            not any(map(str.isalpha, doc["text"] or "")),
        )
        for doc in corpus["documents"]
    )
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in result
    )


def test_held_out_accuracy_and_rejection_of_unknown_languages(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    identifier = fit_language_identifier(
        docs.where("doc_id % 5 != 0 AND lang != 'es'"), max_training_chars=900_000
    )
    result = identifier.identify(docs.where("doc_id % 5 = 0")).collect()
    known, unknown = (
        [row for row in result if (row.lang == "es") == is_unknown]
        for is_unknown in (False, True)
    )
    assert np.mean([row.best_language == row.lang for row in known]) >= 0.98
    assert np.mean([row.language == "und" for row in known]) <= 0.05
    assert np.mean([row.language == "und" for row in unknown]) >= 0.9
    cyrillic_docs = documents(spark, ["Это совсем другой, незнакомый язык."])
    assert identifier.identify(cyrillic_docs).first().language == "und"


def test_empty_corpus_and_no_usable_training_data(spark, empty_corpus_dir):
    assert jobs.language_report(spark, empty_corpus_dir).collect() == []
    untrained = fit_language_identifier(
        documents(spark, ["123"]).selectExpr("text", "'en' AS lang")
    )
    assert untrained.identify(documents(spark, ["words"])).first()[2:] == (
        "und",
        "und",
        0,
        None,
    )


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs = documents(spark, [None]).withColumns(
        dict.fromkeys(("row", "choice", "LANGUAGE"), F.lit("own"))
    )
    assert LanguageIdentifier(4, {}, {}).identify(docs).first().asDict() == {
        **{"doc_id": 0, "text": None, "row": "own", "choice": "own"},
        **{
            "best_language": "und",
            "language": "und",
            "confidence": 0,
            "cross_entropy": None,
        },
    }
