"""Check substring search against Python's `in` operator, using synthetic names."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deckloom.operators.substrings import SHARD_BYTES, NameSearch, SuffixArray

RANDOM = random.Random(1)
LONG_NAME = "".join(RANDOM.choices("abcdÉ ", k=50_000)) + "z" * 50_000
NAMES = [
    "",
    *(
        "Lord of " + "".join(RANDOM.choices("abcx🔥", k=5)) + f" {i}"
        for i in range(200)
    ),
    LONG_NAME,
]
PROBES = [
    None,
    "",
    "LORD OF ",
    "of x",
    "🔥",
    "é",
    " 19",
    "9lord",
    "z" * 50_000,
    "z" * 50_001,
    LONG_NAME[7:60_000],
    "ca",
]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00é🔥", max_size=12), max_size=6),
    st.lists(st.text("ab\x00é🔥", min_size=1, max_size=3)),
)
def test_suffix_array_finds_exactly_the_texts_that_contain_a_probe(texts, probes):
    suffix_array = SuffixArray(texts)
    for probe in probes:
        assert list(suffix_array.containing(probe)) == [
            i for i, text in enumerate(texts) if probe in text
        ]


@pytest.mark.parametrize("shelf_bytes", [SHARD_BYTES, 40_000])
def test_single_and_multi_shard_search_match_brute_force_with_very_long_name(
    spark, shelf_bytes
):
    names_df = spark.createDataFrame(list(enumerate(NAMES)), "pos int, name string")
    search = NameSearch.of(names_df, "pos", "name", shelf_bytes=shelf_bytes)
    lowercase_probes = [probe.lower() for probe in PROBES if probe]
    expected_matches = {
        (probe, pos)
        for probe in lowercase_probes
        for pos, name in enumerate(NAMES)
        if probe in name.lower()
    }
    probe_rows = [(i, probe, PROBES[i // 2]) for i, probe in enumerate(PROBES)] + [
        (99, None, None)
    ] * 50
    probes_df = spark.createDataFrame(probe_rows, "id int, one string, other string")

    matches_df = search.matches(
        probes_df.select(F.lower("one").alias("probe")).distinct()
    ).select("probe", "entry.pos")
    assert sorted(matches_df.collect()) == sorted(expected_matches)
    result_rows = search.with_first_name(
        probes_df, [F.col("one"), F.col("other")], "leader"
    ).collect()
    assert len(result_rows) == len(probe_rows)
    for _, *probes, first_match in result_rows:
        positions = [
            pos
            for probe, pos in expected_matches
            if probe in [value.lower() for value in probes if value]
        ]
        assert first_match == (NAMES[min(positions)] if positions else None)
