"""Tests for PII detection and redaction. All addresses, card numbers and phone numbers are synthetic."""

import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from deckloom.llm import jobs
from deckloom.llm.corpus import read_table
from deckloom.llm.pii import PII_KINDS, fit_pii_detector
from deckloom.llm.pii_examples import generate_synthetic_examples
from deckloom.llm.trees import boosted_probability_sql
from tests.helpers import assert_same_rows, final_plan, select_columns, rows_of
from tests.llm.corpora import documents, sha256


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(generate_synthetic_examples(spark))


def standard_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        checksum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_report_includes_all_standard_spans_and_uses_no_python_udfs(
    spark, corpus, corpus_dir
):
    expected = []
    for doc in corpus["documents"]:
        spans = standard_spans(doc["text"])
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in PII_KINDS
        }
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            {"doc_id": doc["doc_id"], **counts, "base_sha256": sha256(serialized_spans)}
        )
    report = jobs.personal_data_report(spark, corpus_dir)
    result = rows_of(report)
    assert_same_rows(select_columns(result, *expected[0]), expected)
    assert all(
        sha256(row["spans"]) == row["base_sha256"]
        for row in result
        if not row["n_added"]
    )
    assert sum(row["n_added"] for row in result) <= 2
    assert not re.search("Python|Arrow|Exchange", final_plan(report.limit(1)))


def test_rule_based_spans_match_reference_regexes_on_random_text(spark, detector):
    rng = random.Random(9)
    fragments = [
        *"0123456789",
        "255",
        "256",
        "00",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "@",
        "a",
        "_",
        "😀",
        "é",
        "4111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".1.1.1.1",
    ]
    for row in detector.find(documents(spark, texts)).collect():
        assert [span[:3] for span in row.spans if span.certain] == standard_spans(
            row.text
        )


def test_redacts_nonstandard_formats_without_false_positives(spark, detector):
    redactions = {
        "😀 Write to jo.doe@example.com, or from 10.0.0.1.": "😀 Write to [EMAIL], or from [IP].",
        "I am jo [at] example [dot] org today": "I am [EMAIL] today",
        "écrire à renée.x@example.fr": "écrire à [EMAIL]",
        "Seen at 192.0.2[.]7 and 2001:db8::8a2e:370": "Seen at [IP] and [IP]",
        "Ring (212) 555-0142 or +1 (212) 555-0143!": "Ring [PHONE] or [PHONE]!",
        "phone 2125550142": "phone [PHONE]",
        "my Visa 4111111111111112 fails": "my Visa [CARD] fails",
        "paid with 4111111111111111 5500005555555559": "paid with [CARD] [CARD]",
    }
    non_pii_texts = [
        "order 2125550142 and invoice 4111111111111112",
        "On 2024-05-17 at 12:30:45 we sold 1 250 000 units of version 300.1.2.900.",
        "The manual is available at example.org for 19.99 EUR, from 1999-2024.",
        "",
        None,
    ]
    texts = [*redactions, *non_pii_texts]
    result = sorted(detector.redact(documents(spark, texts)).collect())
    assert [row.text for row in result] == [*redactions.values(), *non_pii_texts]


def test_precision_and_recall_on_held_out_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detector.find(examples).collect()
    predicted, expected = (
        {(row.text, *span[:3]) for row in rows for span in row[name]}
        for name in ("spans", "truth")
    )
    assert len(predicted & expected) >= 0.95 * len(expected) and len(
        predicted & expected
    ) >= 0.95 * len(predicted)


def test_handles_long_character_runs_and_many_spans(spark, detector):
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000 + ".2",
        "+1" + " 2" * 200_000,
        "é a@b.cc " * 10_000,
    ]
    result = sorted(detector.redact(documents(spark, texts)).collect())
    assert [row.text for row in result] == [*texts[:3], "é [EMAIL] " * 10_000]


def test_untrained_detector_finds_only_rule_based_spans(spark, empty_corpus_dir):
    untrained = fit_pii_detector(generate_synthetic_examples(spark, 0))
    docs = documents(spark, ["a@b.cc (212) 555-0142"]).withColumns(
        dict.fromkeys(("found", "SPANS"), F.lit("own"))
    )
    assert untrained.redact(docs).select("text", "found", F.size("spans")).first() == (
        "[EMAIL] (212) 555-0142",
        "own",
        1,
    )
    assert (
        untrained.redact(read_table(spark, empty_corpus_dir, "documents")).collect()
        == []
    )


def test_gbt_sql_expression_matches_model_probabilities(spark):
    df = spark.range(300).selectExpr("sin(id) * 1e-5 AS x", "cos(7 * id) * 1e9 AS y")
    df = df.select(
        "*",
        F.expr("int(x * y > 900) AS label"),
        array_to_vector(F.array("x", "y")).alias("features"),
    )
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(df.coalesce(1))
    abs_error = F.abs(
        F.expr(boosted_probability_sql(model, ["x", "y"]))
        - vector_to_array("probability")[1]
    )
    assert model.transform(df).agg(F.max(abs_error)).first()[0] < 1e-12
