"""Check that jobs complete with valid results on empty tables and on identical decks."""

import pytest

from deckloom.plans import classify, crawl, features, warehouse
from tests import odd_rows
from tests.helpers import day, write_inputs


@pytest.fixture(scope="module")
def alike_dir(spark, tmp_path_factory):
    deck_ids = range(12)
    return write_inputs(
        tmp_path_factory.mktemp("alike"),
        card_dump=odd_rows.TABLES["card_dump"],
        archetypes=odd_rows.TABLES["archetypes"],
        stored_deck_cards=[
            (d, "main", card, n, day(0))
            for d in deck_ids
            for card, n in (("goblin", 7), ("mac", 2))
        ],
        stored_deck_tags=[
            (deck_id, ("Aggro", "Control")[deck_id % 2], "raw") for deck_id in deck_ids
        ],
        stored_decks=[(deck_id, None, None, None, 1, 1) for deck_id in deck_ids],
        deck_links=[
            (0, "only site", "a", None, None, None),
            (1, "only site", "b", None, None, "processed"),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        crawl.crawl_round,
        crawl.crawl_fetch_queue,
        features.features_encode_new_decks,
        classify.archetype_tag_unlabeled,
        classify.archetype_extended_model,
        classify.archetype_cross_validation,
        classify.logistic_top_features,
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_empty_warehouse_has_sixteen_empty_tables(spark, empty_dir):
    assert [
        row.row_count for row in warehouse.warehouse_rebuild(spark, empty_dir).collect()
    ] == [0] * 16


def test_single_site_quota_is_capped(spark, alike_dir):
    assert crawl.crawl_site_quotas(spark, alike_dir).collect() == [("only site", 1, 10)]
