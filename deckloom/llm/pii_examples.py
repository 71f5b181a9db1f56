"""Synthetic examples for training the PII detector when no labelled spans are available.

All names, addresses and numbers are produced by a seeded random generator.
"""

from __future__ import annotations

import json
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED

# Placeholders: # is a digit, % a nonzero digit, ~ a hex digit, * a name, & an octet (0-255), and ! a Luhn check digit.
# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "*.*@*.com",
        "*é*@*.fr",
        "*@mü*.de",
        "* [at] * [dot] com",
        "*.*(at)*.org",
        "*{at}*{dot}net",
        "* at * dot com",
        "*_## AT * DOT co DOT uk",
        "* @ *.com",
    ),
    "ip": (
        "&.&.&.&",
        "&[.]&[.]&[.]&",
        "&.&.&[.]&",
        "& dot & dot & dot &",
        "2001:db8::~~~~:~~",
        "fe80::~~~~",
        "2001:db8:~~~~:~:~~~~:~~~:~~~~:~~",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###.####.####.###!",
        "5###/####/####/###!",
        "37## ###### ####!",
    ),
    "phone": (
        "+1 (%##) 555-####",
        "+44 20 #### ####",
        "(%##) 555-####",
        "%##-555-####",
        "%##.555.####",
        "1-800-555-####",
        "(0%#) #### ####",
        "0% ## ## ## ##",
    ),
}
# Formats that are PII only when preceded by a context cue.
_AMBIGUOUS_TEMPLATES = {
    "email": ("* at *.com",),
    "card": (
        "%###############",
        "################",
        "%### #### #### ####",
        "%###-####-####-####",
    ),
    "phone": ("%#########", "0%## #######", "0%#/#######", "%##-####", "0%### ### ###"),
}
# Formats that resemble PII but are always labelled negative.
_HARD_NEGATIVE_TEMPLATES = (
    "20##-0%-1#",
    "1#.0%.19##",
    "20##-0%-2# 1#:3#:0#",
    "0#:4#:1#",
    "19##-20##",
    "%# ### ###",
    "%##.###.###",
    "%##.##",
    "%###",
    "%#",
    "978-%-####-####-#",
    "3##.%##.#.9##",
    "#.#.%###.##",
    "*::add",
    "~" * 40,
    "~~~a#############b~~~",
    "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
    "%# @ %.##",
    "* at %.3#",
    "available at *.org",
    "hosted at *.com",
    "%# %# %# %# %#",
)
_CUES = {
    "email": ("Email: ", "write to ", "contact ", "you can reach me, "),
    "ip": ("IP ", "login from ", "the server is ", "client="),
    "card": ("card number ", "Visa: ", "paid by credit card ", "Karte "),
    "phone": ("Tel. ", "call me on ", "Phone: ", "mobile ", "Fax "),
}
_NON_PII_CUES = (
    "order no. ",
    "Invoice ",
    "ISBN ",
    "serial: ",
    "tracking code ",
    "version ",
    "id=",
    "a total of ",
)
_NEUTRAL_PREFIXES = ("", "* * ", "*. ", "*, * ", "*\n", "* (", '* "')
_SUFFIXES = ("", " * *", ". *", ", *", "\n*", ") *", '" *', "!")
_UNITS = (" EUR", " bytes", " views", " km")
_SYLLABLES = (
    "an",
    "bel",
    "cor",
    "da",
    "el",
    "fin",
    "go",
    "ha",
    "is",
    "ju",
    "ka",
    "lo",
    "mi",
    "nor",
    "ru",
    "sa",
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 4_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate short texts with ground-truth spans, in the schema that `fit_pii_detector` expects."""
    rng = random.Random(seed)
    examples_json = json.dumps([_generate_example(rng) for _ in range(num_examples)])
    schema = "array<struct<text string, spans array<struct<kind string, start int, end int>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(examples_json), schema))
    )


def _generate_example(rng: random.Random) -> dict:
    kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
    ambiguous_kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
    cases = (
        (
            kind,
            _UNAMBIGUOUS_TEMPLATES[kind],
            _CUES[kind] + _NEUTRAL_PREFIXES * 2,
            _SUFFIXES,
        ),
        (
            ambiguous_kind,
            _AMBIGUOUS_TEMPLATES[ambiguous_kind],
            _CUES[ambiguous_kind],
            _SUFFIXES,
        ),
        (
            None,
            _AMBIGUOUS_TEMPLATES[ambiguous_kind],
            _NON_PII_CUES + _NEUTRAL_PREFIXES * 2,
            _SUFFIXES + _UNITS,
        ),
        (
            None,
            _HARD_NEGATIVE_TEMPLATES,
            _NON_PII_CUES + _NEUTRAL_PREFIXES * 2 + _CUES[kind][:2],
            _SUFFIXES + _UNITS,
        ),
    )
    label, *template_groups = rng.choices(cases, weights=(4, 1, 2, 3))[0]
    value, prefix, suffix = (
        _fill_template(rng.choice(templates), rng) for templates in template_groups
    )
    spans = (
        [{"kind": label, "start": len(prefix), "end": len(prefix + value)}]
        if label
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice("0123456789"),
        "%": lambda: rng.choice("123456789"),
        "~": lambda: rng.choice("0123456789abcdef"),
        "*": lambda: "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))),
        "&": lambda: str(rng.randrange(256)),
    }
    filled = re.sub("[#%~*&]", lambda match: generators[match[0]](), template)
    luhn_terms = (
        int(digit) * (2 - i % 2)
        for i, digit in enumerate(reversed(re.findall("[0-9]", filled)))
    )
    return re.sub(
        "(?<=[0-9])!",
        str(-sum(term // 10 + term % 10 for term in luhn_terms) % 10),
        filled,
    )
