"""PII detection and redaction using only built-in Spark functions.

High-recall regexes generate candidate spans, which may overlap. Gradient-boosted trees score each span on its format
and context, and a per-kind threshold, calibrated on a holdout set, selects the spans to redact. Spans that match a
standard format and pass its validation are always selected. Detection uses per-row array operations, so it needs no
shuffle. Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED, uniform
from deckloom.llm.corpus import sql_let, unpack_row, pack_row
from deckloom.llm.trees import boosted_probability_sql
from deckloom.operators.reuse import materialize, evaluate_once

PII_KINDS = ("email", "ip", "card", "phone")
CALIBRATION_FRACTION = 0.3

_KIND_NAMES_SQL = f"array{PII_KINDS}"
_BLOCK_CHARS = 1024
_LUHN_CHECK_SQL = """length(digits) BETWEEN 13 AND 19 AND aggregate(
    transform(split(reverse(digits), ''), (digit, at) -> (ascii(digit) - 48) * (1 + at % 2)),
    0, (total, part) -> total + if(part > 9, part - 9, part)) % 10 = 0"""
_OCTET_CHECK_SQL = "forall(regexp_extract_all(value, '[0-9]+', 0), part -> coalesce(try_cast(part AS int) <= 255, false))"
_AT = r"(?: ?[\[({<](?i:at)[\])}>] ?| (?i:at) | ?[@＠] ?)"
_DOT = r"(?: ?[\[({<](?:(?i:dot)|\.)[\])}>] ?| (?i:dot) |\.)"


@dataclass(frozen=True)
class _CandidateGenerator:
    """A candidate regex and a cheap prefilter regex (`needs`) that must match for the candidate regex to match.

    Standard formats also have a SQL validation `test`. Matches that pass are marked certain, and the rest are dropped.
    """

    kind: str
    pattern: str
    needs: str
    test: str | None = None


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long runs of one character.
_CANDIDATE_GENERATORS = (
    _CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "true",
    ),
    _CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _OCTET_CHECK_SQL
    ),
    _CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _LUHN_CHECK_SQL),
    _CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", "length(digits) BETWEEN 9 AND 15"
    ),
    # Email addresses that contain accented characters or are obfuscated to evade scrapers.
    _CandidateGenerator(
        "email",
        rf"(?<![\pL\pN._%+-])[\pL\pN._%+-]{{1,64}}+{_AT}[\pL\pN-]{{1,63}}+(?:{_DOT}[\pL\pN-]{{1,63}}+){{1,6}}+"
        r"(?<=\pL\pL)",
        r"[@＠\])}>]|\.\pL| (?i:dot) ",
    ),
    # Defanged IPv4 addresses, and IPv6.
    _CandidateGenerator(
        "ip", rf"(?<![0-9])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}(?![0-9])", "[0-9]"
    ),
    _CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])", ":"
    ),
    # Card numbers that are mistyped, use unusual separators, or are adjacent to other numbers.
    _CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[\h./-][0-9]{4}){3}|[0-9]{4}[\h.-][0-9]{6}[\h.-][0-9]{5})(?![0-9])",
        "[0-9]{4}",
    ),
    # Phone numbers in North American format, followed by other digit groupings.
    _CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]|1-)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "[0-9]{4}",
    ),
    _CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?!\w)",
        "[0-9]{2}",
    ),
)

# Context keywords that indicate each kind of PII, and keywords that indicate a number or address is not PII.
_CUES = {
    "email": "e-?mail|mail|write|contact|reach|send|correo|courriel",
    "ip": "ip|ipv4|ipv6|host|server|client|address|login|gateway",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|telefon|teléfono|call|mobile|cell|fax|whatsapp",
}
_NON_PII_CUES = "order|invoice|isbn|serial|tracking|version|build|id|ref|sku|total|part|date|available|online|hosted"
_UNITS = "eur|usd|km|kg|bytes|units|people|views"

_CUE_CASES_SQL = " ".join(
    rf"WHEN {i} THEN m.before RLIKE r'(?iu)\b({_CUES[kind]})\b'"
    for i, kind in enumerate(PII_KINDS)
)
_FEATURES = {
    "kind": "m.kind",
    "length": "length(value)",
    "digits": "length(digits)",
    "groups": r"regexp_count(value, r'[\pL\pN]+')",
    "first_digit": "ascii(digits)",
    "passes_luhn": _LUHN_CHECK_SQL,
    "fits_octets": _OCTET_CHECK_SQL,
    "colons": "regexp_count(value, ':')",
    "has_double_colon": "contains(value, '::')",
    "has_at_sign": r"value RLIKE r'[@＠]'",
    "has_brackets": r"value RLIKE r'[\[({<]'",
    "spells_dot": "value RLIKE '(?i) dot '",
    "ends_in_letters": r"value RLIKE r'[\pL]{2}$'",
    "in_phone_groups": r"value RLIKE r'^(\+[0-9]+.|1-)?\(?[0-9]{3}\W{1,2}[0-9]{3}\W[0-9]{4}$'",
    "in_card_groups": r"value RLIKE r'^[0-9]{4}(\W[0-9]{4,6}){2,3}$'",
    "in_thousands": r"value RLIKE r'^[0-9]{1,3}(\W[0-9]{3}){1,5}$'",
    "like_a_date": r"value RLIKE r'^((19|20)[0-9]{2}\W[0-9]{2}\W|[0-9]{2}\W[0-9]{2}\W(19|20)[0-9]{2})'",
    "continues_left": r"m.before RLIKE r'([\pL\pN]|[0-9]\)?[ .:/-])\z'",
    "continues_right": r"m.after RLIKE r'^([\pL\pN]|[.:/-][0-9])'",
    "cue_before": f"CASE m.kind {_CUE_CASES_SQL} END",
    "other_cue_before": rf"m.before RLIKE r'(?i)\b({_NON_PII_CUES})\b'",
    "other_cue_inside": rf"value RLIKE r'(?i)^({_NON_PII_CUES})\b'",
    "unit_after": rf"m.after RLIKE r'(?i)^ ?({_UNITS})\b'",
}


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree model compiled to SQL over a candidate's `features`, with a probability threshold per PII kind."""

    probability: str
    thresholds: dict[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add `spans`, an array of (kind, start, end, certain, probability) sorted in `PII_KINDS` order, then by start.

        A span is `certain` if it is a leftmost, non-overlapping match of a standard format and passes validation: any
        plain email address, IPv4 with octets up to 255, 13 to 19 digits that pass the Luhn check, or a plus sign with
        9 to 15 digits. These spans are always kept. Other selected spans are dropped if a selected span contains them.

        Null or empty text yields no spans. Rows are processed independently, so duplicates and nulls in other columns
        have no effect, and empty input yields empty output. Text is never truncated. An existing `spans` column is
        overwritten, and all other columns are preserved.
        """
        return unpack_row(self._with_spans(docs), spans="spans")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Add `spans` as `find` does, and replace them in `text` with placeholders such as [EMAIL].

        Overlapping spans merge into one placeholder, using the kind of the span that starts first. Offsets refer to
        the original text. Null text stays null.
        """

        def substring_sql(start: str, end: str) -> str:
            """Build SQL for a substring using only the blocks it overlaps, since `substr` scans from the start."""
            first_block = f"int({start} DIV {_BLOCK_CHARS})"
            block_count = f"int(({end} - {start}) DIV {_BLOCK_CHARS})"
            block_slice = f"slice(blocks, {first_block} + 1, {block_count} + 2)"
            return f"substr(array_join({block_slice}, ''), {start} % {_BLOCK_CHARS} + 1, {end} - {start})"

        segment = sql_let(
            f"if(span.start < done, '', concat({substring_sql('done', 'span.start')}, '[', upper(span.kind), ']'))",
            done="coalesce(get(reach, at - 1), 0)",
        )
        redacted = sql_let(
            f"array_join(transform(ordered, (span, at) -> {segment}), '') || substr(row.text, array_max(reach) + 1)",
            ordered="sort_array(transform(spans, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind)))",
            reach=_prefix_scan_sql("ordered.end", "greatest({}, {})"),
            blocks=f"regexp_extract_all(row.text, '(?s).{{1,{_BLOCK_CHARS}}}', 0)",
        )
        return unpack_row(
            self._with_spans(docs),
            text=f"if(size(spans) = 0, row.text, {redacted})",
            spans="spans",
        )

    def _with_spans(self, docs: DataFrame) -> DataFrame:
        thresholds = ", ".join(
            f"double('{self.thresholds[kind]}')" for kind in PII_KINDS
        )
        is_selected = f"NOT s.doubtful OR s.probability >= array({thresholds})[s.kind]"
        # This field order sorts each span after any span that contains it, and certain spans first on equal offsets.
        scored_spans = f"""transform({_candidates_sql()}, c -> named_struct(
            'start', c.start, 'shortness', -c.end, 'doubtful', NOT c.certain, 'kind', c.kind, 'end', c.end,
            'probability', if(c.certain, 1D, {sql_let(self.probability, features="c.features")})))"""
        filtered_spans = sql_let(
            "filter(selected, (s, at) -> NOT s.doubtful OR s.end > coalesce(get(reach, at - 1), 0))",
            selected=f"sort_array(filter({scored_spans}, s -> {is_selected}))",
            reach=_prefix_scan_sql("selected.end", "greatest({}, {})"),
        )
        spans = f"""sort_array(transform({filtered_spans}, s -> named_struct('order', s.kind, 'span', named_struct(
            'kind', {_KIND_NAMES_SQL}[s.kind], 'start', s.start, 'end', s.end, 'certain', NOT s.doubtful,
            'probability', s.probability)))).span"""
        packed_df = docs.select(pack_row(), "text").fillna("", "text")
        return packed_df.select("row", evaluate_once(F.expr(spans)).alias("spans"))


def fit_pii_detector(
    examples: DataFrame,
    false_negative_cost: float = 2.0,
    num_trees: int = 16,
    max_depth: int = 5,
    seed: int = DEFAULT_SEED,
) -> PiiDetector:
    """Train a detector on `text` and its ground-truth `spans`, an array of (kind, start, end).

    A candidate is positive if it exactly matches a ground-truth span. Each kind's threshold minimizes the cost on
    holdout candidates, where a false negative costs `false_negative_cost` times as much as a false positive. Ties go
    to the threshold closest to 0.5. For a kind with no positive holdout candidates, only `certain` spans are selected.
    """
    match_condition = (
        f"s.kind = {_KIND_NAMES_SQL}[c.kind] AND s.start = c.start AND s.end = c.end"
    )
    candidates = materialize(
        examples.select(
            "text",
            "spans",
            (uniform(seed, "calibration", "text") < CALIBRATION_FRACTION).alias("held"),
        )
        .selectExpr("spans", "held", f"explode({_candidates_sql()}) AS c")
        .where("NOT c.certain")
        .selectExpr(
            "held",
            "c.*",
            f"int(coalesce(exists(spans, s -> {match_condition}), false)) AS label",
        )
    )
    train_df = candidates.where("NOT held").select(
        array_to_vector("features").alias("features"), "label"
    )
    thresholds = dict.fromkeys(PII_KINDS, math.inf)
    if train_df.isEmpty():
        return PiiDetector("0D", thresholds)
    model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=3,
        seed=seed,
    ).fit(train_df)
    probability = boosted_probability_sql(
        model, [f"features[{i}]" for i in range(len(_FEATURES))]
    )
    score_histogram = (
        candidates.where("held")
        .groupBy("kind", F.expr(f"floor(100 * {probability}) AS percent"))
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    for kind_index, kind in enumerate(PII_KINDS):
        bins = [
            (score, positives, count - positives)
            for bin_kind, score, positives, count in score_histogram
            if bin_kind == kind_index
        ]
        if any(positives for _, positives, _ in bins):
            costs = [
                sum(
                    negatives if score >= cutoff else false_negative_cost * positives
                    for score, positives, negatives in bins
                )
                for cutoff in range(101)
            ]
            thresholds[kind] = (
                min(range(101), key=lambda cutoff: (costs[cutoff], abs(cutoff - 50)))
                / 100
            )
    return PiiDetector(probability, thresholds)


def _candidates_sql() -> str:
    """Build SQL for all candidate spans in `text`, as (kind index, start, end, certain, features if not certain)."""

    def to_candidates_sql(match_exprs: list[str], certain: str, features: str) -> str:
        candidate = sql_let(
            f"""named_struct('kind', m.kind, 'start', m.end - length(value), 'end', m.end,
                'certain', {certain}, 'features', CAST(array({features}) AS array<double>))""",
            value="m.value",
            digits="regexp_replace(value, '[^0-9]+', '')",
        )
        return f"transform(concat({', '.join(match_exprs)}), m -> {candidate})"

    strict_generators = {
        i: generator
        for i, generator in enumerate(_CANDIDATE_GENERATORS)
        if generator.test
    }
    validation_cases = " ".join(
        f"WHEN {i} THEN {generator.test}" for i, generator in strict_generators.items()
    )
    strict_candidates = to_candidates_sql(
        [_matches_sql(*item) for item in strict_generators.items()],
        f"CASE m.generator {validation_cases} END",
        "",
    )
    loose_matches = [
        _matches_sql(i, generator)
        for i, generator in enumerate(_CANDIDATE_GENERATORS)
        if i not in strict_generators
    ]
    features = ", ".join(f"double({expr})" for expr in _FEATURES.values())
    return f"concat(filter({strict_candidates}, c -> c.certain), {to_candidates_sql(loose_matches, 'false', features)})"


def _matches_sql(generator_index: int, generator: _CandidateGenerator) -> str:
    """Build SQL for a generator's matches. Spark omits match offsets, so they are summed from match and gap lengths."""
    matches_with_offsets = sql_let(
        f"""transform(found, (hit, at) -> named_struct('generator', {generator_index}, 'kind', {PII_KINDS.index(generator.kind)},
            'end', ends[at], 'value', hit, 'before', right(gaps[at], 24), 'after', left(gaps[at + 1], 12)))""",
        gaps=f"split(text, r'{generator.pattern}')",
        steps="transform(found, (hit, at) -> length(gaps[at]) + length(hit))",
        ends=_prefix_scan_sql("steps", "{} + {}"),
    )
    matches = f"if(text RLIKE r'{generator.needs}', regexp_extract_all(text, r'{generator.pattern}', 0), array())"
    return sql_let(
        f"if(size(found) = 0, array(), {matches_with_offsets})", found=matches
    )


def _prefix_scan_sql(values: str, combine: str) -> str:
    """Build SQL for an array's running sums or maxima. Doubling the stride each pass avoids a copy per element."""
    previous_value = "coalesce(get(so_far, place - shiftleft(1, pass)), 0)"
    return f"""aggregate(sequence(0, int(log2(size({values}) + 1))), {values},
        (so_far, pass) -> transform(so_far, (own, place) -> {combine.format("own", previous_value)}))"""
