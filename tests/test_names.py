import random
from difflib import SequenceMatcher

import pytest

from deckloom.operators.fuzzy import FuzzyIndex
from deckloom.plans import names
from tests import brute_force
from tests.helpers import assert_same_rows, final_plan, published_lines

MATCH_COLUMNS = ("typed_name", "kind", "name_key", "card_id", "similarity")


def typed_names(input_dir):
    decks = brute_force.parsed_decks(input_dir)
    return {
        line["name"].strip()
        for deck in decks
        for line in deck["decklist"] + deck["sideboard"]
    }


def misspellings(input_dir):
    return {name.lower() for name in typed_names(input_dir)} - {
        key for _, key in brute_force.name_index(input_dir)
    }


def test_every_typed_name_is_resolved(spark, input_dir):
    columns = ("name", "method", "kind", "name_key", "card_id")
    expected = [
        dict(zip(columns, (name, *brute_force.resolve(input_dir, name))))
        for name in typed_names(input_dir)
    ]
    assert {row["method"] for row in expected} == {
        "split",
        "alias",
        "slash",
        "fuzzy",
        "none",
    }
    assert_same_rows(names.card_names_resolve(spark, input_dir), expected)


def test_inexact_matches_are_logged_separately(spark, odd_dir, store):
    names.card_names_resolve(spark, odd_dir, store.root)
    remapped = {
        line.split("\t")[0] for line in published_lines(store, "logs/remapped_names")
    }
    assert remapped == {"DuskDawn", "Old Scout", "Tin/Golem"}
    assert sorted(published_lines(store, "logs/face_matches")) == [
        "Dawn\tsplit\t1",
        "Dusk\tsplit\t0",
    ]
    assert "Goblin Scoot\tgoblin scout\tgoblin\tcard\t0.917" in published_lines(
        store, "logs/fuzzy_matches"
    )


def test_best_fuzzy_match_agrees_with_brute_force(spark, input_dir):
    best_matches = {
        name: brute_force.closest_entry(input_dir, name)
        for name in misspellings(input_dir)
    }
    expected = [
        dict(zip(MATCH_COLUMNS, (name, *match)))
        for name, match in best_matches.items()
        if match
    ]
    assert_same_rows(names.card_names_fuzzy_match(spark, input_dir), expected)


def test_candidates_include_all_similar_names(spark, input_dir):
    matches = [
        (name, *match)
        for name in misspellings(input_dir)
        for match in brute_force.similar_entries(input_dir, name)
    ]
    assert_same_rows(
        names.card_name_candidates(spark, input_dir),
        [dict(zip(MATCH_COLUMNS, match)) for match in matches],
    )


@pytest.mark.parametrize("cutoff", [0.7, 0.9, 0.95])
def test_similarity_join_is_lossless_on_repetitive_texts(spark, cutoff):
    rng, alphabet = random.Random(1), "ab é🔥"
    keys = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(45), *range(45), 220]
    }
    texts = set()
    for key in sorted(keys) * 4:
        chars = list(key)
        for _ in range(rng.randrange(len(key) // 4 + 2)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        texts.add("".join(chars))
    comparisons = (
        (t, k, SequenceMatcher(None, k, t, autojunk=False))
        for t in texts - {""}
        for k in keys
    )
    expected = [
        {"text": text, "key": key, "similarity": matcher.ratio()}
        for text, key, matcher in comparisons
        if matcher.quick_ratio() >= cutoff and matcher.ratio() >= cutoff
    ]
    texts, keys = (
        spark.createDataFrame([(value,) for value in values], "value string")
        for values in (texts, keys)
    )
    pairs = FuzzyIndex.of(keys, cutoff).search(texts)
    assert len(expected) > 100
    assert_same_rows(pairs, expected)
    assert "NestedLoop" not in final_plan(pairs) and "Cartesian" not in final_plan(
        pairs
    )


def test_rejects_cutoff_too_low_for_blocking(spark):
    with pytest.raises(ValueError, match="cutoff"):
        FuzzyIndex.of(spark.createDataFrame([("a",)], "value string"), 0.5)
