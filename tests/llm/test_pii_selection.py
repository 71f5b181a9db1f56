"""Check the detector's selection of ambiguous spans against a sequential reference. All PII is synthetic."""

import random
from collections import Counter

import duckdb
import pandas as pd
import pytest
import regex

from deckloom.llm import pii
from deckloom.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import documents
from tests.llm.test_pii import standard_spans

VALUES = [
    *(
        "jo@example.com",
        "renée@example.fr",
        "jo [at] example [dot] org",
        "jo at example dot net",
        "id at example.org",
    ),
    *("10.0.0.1", "192.0.2[.]7", "300.1.2.900", "2001:db8::8a2e:370", "12:30:45"),
    *(
        "4111111111111111",
        "4111111111111112",
        "4111.1111.1111.1111",
        "3782 822463 10005",
    ),
    *(
        "+1 (212) 555-0143",
        "(212) 555-0142",
        "2125550142",
        "030 1234 5678",
        "2024-05-17",
        "1 250 000",
    ),
]
CONTEXTS = [
    "",
    "call",
    "Visa",
    "host",
    "write",
    "order",
    "EUR",
    "units",
    "😀",
    "then",
    "7",
]


def reference_features(kind, text, start, end):
    value = text[start:end]
    before = text[:start][-24:]
    after = text[end:][:12]
    digits = regex.sub("[^0-9]", "", value)
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    matches = {
        "has_at_sign": regex.search("[@＠]", value),
        "has_brackets": set(value) & set("[({<"),
        "spells_dot": " dot " in value.lower(),
        "ends_in_letters": value[-2:].isalpha(),
        "in_phone_groups": regex.fullmatch(
            r"(\+\d+.|1-)?\(?\d{3}\W\W?\d{3}\W\d{4}", value
        ),
        "in_card_groups": regex.fullmatch(r"\d{4}(\W\d{4,6}){2,3}", value),
        "in_thousands": regex.fullmatch(r"\d{1,3}(\W\d{3}){1,5}", value),
        "like_a_date": regex.match(
            r"(19|20)\d\d\W\d\d\W|\d\d\W\d\d\W(19|20)\d\d", value
        ),
        "continues_left": before[-1:].isalnum()
        or regex.search(r"\d\)?[ .:/-]\Z", before),
        "continues_right": after[:1].isalnum() or regex.match(r"[.:/-]\d", after),
        "cue_before": regex.search(rf"(?i)\b({pii._CUES[kind]})\b", before),
        "other_cue_before": regex.search(rf"(?i)\b({pii._NON_PII_CUES})\b", before),
        "other_cue_inside": regex.match(rf"(?i)({pii._NON_PII_CUES})\b", value),
        "unit_after": regex.match(rf"(?i) ?({pii._UNITS})\b", after),
    }
    return {
        "kind": pii.PII_KINDS.index(kind),
        "length": len(value),
        "digits": len(digits),
        "groups": len(regex.findall(r"[\pL\pN]+", value)),
        "first_digit": ord(digits[0]) if digits else 0,
        "passes_luhn": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "fits_octets": all(int(part) <= 255 for part in regex.findall("[0-9]+", value)),
        "colons": value.count(":"),
        "has_double_colon": "::" in value,
    } | {name: bool(match) for name, match in matches.items()}


def reference_candidates(text):
    """Yield (span, features) for each candidate, with context bounded by adjacent matches of the same pattern."""
    for generator in pii._CANDIDATE_GENERATORS:
        spans = (
            []
            if generator.test
            else [match.span() for match in regex.finditer(generator.pattern, text)]
        )
        for (_, left), (start, end), (right, _) in zip(
            [(0, 0), *spans], spans, [*spans[1:], (len(text), 0)]
        ):
            features = reference_features(
                generator.kind, text[left:right], start - left, end - left
            )
            yield (generator.kind, start, end), [
                float(features[name]) for name in pii._FEATURES
            ]


def probabilities(detector, features):
    """Score feature vectors by evaluating the detector's tree ensemble SQL in DuckDB."""
    model_sql = regex.sub(
        r"(-?[\d.]+(?:E-?\d+)?)D", r"'\1'::DOUBLE", detector.probability
    )
    model_sql = regex.sub(r"features\[(\d+)\]", r"f\1", model_sql)
    return [
        score
        for (score,) in duckdb.from_df(pd.DataFrame(features).add_prefix("f"))
        .select(model_sql)
        .fetchall()
    ]


def test_selects_candidates_that_meet_threshold_and_are_not_contained_in_another_span(
    spark,
):
    rng = random.Random(4)
    detector = pii.fit_pii_detector(generate_synthetic_examples(spark))
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", " ", ", ", "-"])
            for fragments in (CONTEXTS, VALUES) * 3
        )
        for _ in range(400)
    ]
    candidates = [
        (doc_id, *candidate)
        for doc_id, text in enumerate(texts)
        for candidate in reference_candidates(text)
    ]
    scores = probabilities(detector, [features for *_, features in candidates])
    outcomes = Counter()
    for row in detector.find(documents(spark, texts)).collect():
        scored_spans = [
            (span, score)
            for (doc_id, span, _), score in zip(candidates, scores)
            if doc_id == row.doc_id
        ]
        scored_spans.sort(
            key=lambda item: (
                item[0][1] - item[0][2],
                pii.PII_KINDS.index(item[0][0]),
                item[1],
            )
        )
        expected = {}
        for (kind, start, end), score in scored_spans:
            if score < detector.thresholds[kind]:
                outcomes["unlikely"] += 1
            elif any(
                left <= start and end <= right
                for _, left, right in [*standard_spans(row.text), *expected]
            ):
                outcomes["contained"] += 1
            else:
                outcomes[kind] += 1
                expected[kind, start, end] = score
        assert {
            span[:3]: span.probability for span in row.spans if not span.certain
        } == pytest.approx(expected), row.text
    assert all(
        outcomes[outcome] >= 10 for outcome in ("unlikely", "contained", *pii.PII_KINDS)
    )
