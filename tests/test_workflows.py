import json
from collections import Counter

import numpy as np
import pytest

from deckloom.plans import decks, workflows
from tests import brute_force, dense, odd_rows
from tests.helpers import (
    assert_same_rows,
    day,
    input_rows,
    rows_of,
    run_statement,
    write_inputs,
)


def test_commanders_are_the_first_matching_legendary_creatures(spark, store, tmp_path):
    # The cards and decks are synthetic test data.
    cards = [
        odd_rows.make_card("a", "Zed's Axe", "Legendary Artifact — Creature"),
        odd_rows.make_card("b", "Zed, Élder of Dawn", "Legendary Creature—Elf"),
        odd_rows.make_card("c", "Old Zed", "Creature Legendary"),
        odd_rows.make_card("d", "Old Zed", "legendary Creature"),
    ]
    first_cards_by_url = {
        "short": ("ZED", "Old Zed"),
        "long": ("ed, élder o", ""),
        "axe": ("Axe", "Zed's"),
        "no": ("Old Zeb", ""),
    }
    input_dir = write_inputs(
        tmp_path,
        card_dump=[
            {"entry_no": entry_no, **card} for entry_no, card in enumerate(cards)
        ],
        scraped_decks=[
            (
                1,
                url,
                day(0),
                odd_rows.make_deck_document([(1, main_card)], [(1, side_card)]),
            )
            for url, (main_card, side_card) in first_cards_by_url.items()
        ]
        + [(2, "bare", day(0), json.dumps({}))],
    )
    assert sorted(decks.commanders_derive(spark, input_dir, store.root).collect()) == [
        ("Old Zed", True, 1, 0),
        ("Zed's Axe", False, 2, 0),
        ("Zed, Élder of Dawn", True, 2, 2),
    ]
    assert sorted(store.read("derived/commanders").select("pos", "name").collect())[
        1
    ] == (1, "Old Zed")
    commander_by_url = dict(store.read("derived/deck_commanders").collect())
    assert commander_by_url == dict.fromkeys(
        ["short", "long"], "Zed, Élder of Dawn"
    ) | dict.fromkeys(["axe", "no", "bare"])


def test_matched_deck_counts_match_brute_force(spark, tiny_dir):
    names = {card["name"] for card in run_statement(tiny_dir, "cards")}
    expected = Counter()
    for deck in brute_force.parsed_decks(tiny_dir):
        probes = [
            line["name"].lower()
            for board in ("decklist", "sideboard")
            for line in deck[board][:1]
        ]
        expected.update(
            name
            for name in names
            if any(probe and probe in name.lower() for probe in probes)
        )
    result_df = decks.commanders_derive(spark, tiny_dir).select("name", "matched_decks")
    assert_same_rows(
        result_df, [{"name": name, "matched_decks": expected[name]} for name in names]
    )


def test_stored_stats_analysis_matches_dense_models(spark, tiny_dir, store, tmp_path):
    result, features_pdf = workflows.stored_stats_analysis(
        spark, tiny_dir, store.root
    ), dense.feature_frame(tiny_dir)
    stats_dir = store.folder("stored/deck_stats")
    tag_tables = {
        name: input_rows(tiny_dir, name) for name in ("stored_deck_tags", "archetypes")
    }
    tags_only_dir = write_inputs(tmp_path, **tag_tables)
    rerun_result, result = dense.collect_by_deck(
        workflows.analyze_stored_stats(spark, tags_only_dir, store.root)
    ), dense.collect_by_deck(result)
    assert (
        rerun_result.predicted.equals(result.predicted)
        and store.folder("stored/deck_stats") == stats_dir
    )

    assert result.label.equals(features_pdf.label) and result.split.isna().equals(
        features_pdf.label.isna()
    )
    train_pdf = features_pdf[result.split == "train"]
    weights, intercepts = dense.fit_logistic(dense.encode(train_pdf), train_pdf.label)
    expected = dense.softmax(
        dense.encode(features_pdf, train_pdf) @ weights + intercepts
    )
    np.testing.assert_allclose(result[dense.PROBABILITIES], expected, atol=1e-3)
    vectors = dense.encode(features_pdf)
    centers = np.array(
        [vectors[result.cluster == cluster].mean(axis=0) for cluster in range(8)]
    )
    np.testing.assert_allclose(
        result.sq_distance,
        np.square(vectors - centers[result.cluster]).sum(axis=1),
        atol=1e-9,
    )
    assert result.pc1.var() == pytest.approx(np.linalg.eigvalsh(np.cov(vectors.T))[-1])
    assert store.read("analysis/cluster_summary").count() == 8
