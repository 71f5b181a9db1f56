"""Tests that an incremental warehouse refresh matches a full rebuild. All cards and decks are synthetic."""

import pytest

from deckloom.functions.decks import deck_id
from deckloom.plans import schema
from deckloom.plans.refresh import warehouse_refresh
from deckloom.plans.warehouse import warehouse_rebuild
from deckloom.sources.store import Store
from tests import odd_rows
from tests.helpers import (
    assert_same_rows,
    day,
    published_lines,
    stored_rows,
    write_inputs,
)
from tests.odd_rows import NEW_DUMP, make_card, make_deck_document

EARLIER_DECKS = {
    "untouched": make_deck_document([(20, "Peak")], format="Legacy"),
    "reprinted": make_deck_document(
        [(4, "Tin Golem")], [(2, "Peak")], weak_archetype="Red Rush"
    ),
    "companion reprinted": make_deck_document(
        [(1, "Peak")], [(1, "Lumo, the Faithfu")]
    ),
    "retyped": make_deck_document([(4, "Faceless One")]),
    "skipped": make_deck_document(
        [(2, "Brand New Card"), (1, "Peak")], format="Pauper"
    ),
    "still skipped": make_deck_document([(1, "Nope")]),
    "fetched again": make_deck_document(
        [(3, "Peak")], [(1, "Spark")], format="Vintage", weak_archetype="Red Rush"
    ),
    "now broken": make_deck_document([(20, "peak")], weak_archetype="Unheard of"),
    "failed": None,
}
NEW_FETCHES = [
    (
        100,
        "fetched again",
        day(300),
        make_deck_document([(1, "MacReady")], weak_archetype="Another idea"),
    ),
    (101, "now broken", day(300), "{"),
    (
        102,
        "new",
        day(300),
        make_deck_document(
            [(2, "Goblin Scoot")], format="Modern", weak_archetype="Red Rush"
        ),
    ),
    (
        102,
        "new",
        day(300),
        make_deck_document(
            [(2, "Goblin Scoot")], format="Modern", weak_archetype="Red Rush"
        ),
    ),
    (103, "failed", day(1), make_deck_document([(1, "Peak")])),
]
NEW_CARDS = [
    make_card(
        "golem2",
        "Tin Golem",
        "Artifact",
        5.0,
        released_at="2024-09-01",
        dump_date=NEW_DUMP,
    ),
    make_card(
        "pet2",
        "Lumo, the Faithful",
        "Creature — Cat",
        3.0,
        released_at="2024-09-01",
        dump_date=NEW_DUMP,
    ),
    make_card("faceless", "Renamed", "Creature — Elf", 1.0, dump_date=NEW_DUMP),
    make_card(
        "brand", "Brand New Card", "Creature — Unlisted", 2.0, dump_date=NEW_DUMP
    ),
]
LOGS = (
    "skipped_decks",
    "unmatched_phrases",
    "fuzzy_matches",
    "face_matches",
    "missing_types",
    "skipped_cards",
)


def write_refresh_inputs(directory, cards, fetches):
    entries = [entry | {"entry_no": i} for i, entry in enumerate(cards)]
    return write_inputs(
        directory, **odd_rows.TABLES | {"card_dump": entries, "scraped_decks": fetches}
    )


def test_refresh_matches_full_rebuild_and_is_resumable_and_idempotent(
    spark, store, tmp_path, monkeypatch
):
    fetches = [
        (i, url, day(10), text) for i, (url, text) in enumerate(EARLIER_DECKS.items())
    ]
    updates_dir = write_refresh_inputs(tmp_path / "new", NEW_CARDS, NEW_FETCHES)
    rebuilt_store = Store(spark, str(tmp_path / "rebuilt"))
    warehouse_rebuild(
        spark,
        write_refresh_inputs(tmp_path / "earlier", odd_rows.CARDS, fetches),
        store.root,
    )
    warehouse_rebuild(
        spark,
        write_refresh_inputs(
            tmp_path / "all", odd_rows.CARDS + NEW_CARDS, fetches + NEW_FETCHES
        ),
        rebuilt_store.root,
    )
    stats_before = store.read("deck_stats")
    keyword_dirs_before = store.folders("keywords")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "_divide", interrupt)
        warehouse_refresh(spark, updates_dir, store.root)
    result = {
        row.url: row
        for row in warehouse_refresh(spark, updates_dir, store.root).collect()
    }
    assert {url: row.action for url, row in result.items()} == {
        **dict.fromkeys(["untouched", "retyped"], "kept"),
        **dict.fromkeys(
            ["reprinted", "companion reprinted", "fetched again"], "updated"
        ),
        **dict.fromkeys(["skipped", "new"], "inserted"),
        "now broken": "removed",
    }
    assert set(result["now broken"][2:]) == {None}
    assert result["skipped"][4:] == (
        3,
        0,
        ["brand", "peak"],
        2.0,
        "Creature",
        "Unlisted",
        0,
    )
    assert result["retyped"][7:10] == (16.0, "Creature", "Elf")

    for table in schema.TABLES:
        assert_same_rows(
            *(
                [row | {"generated_at": 0} for row in stored_rows(warehouse, table)]
                for warehouse in (store, rebuilt_store)
            )
        )
    for log in LOGS:
        assert sorted(published_lines(store, f"logs/{log}")) == sorted(
            published_lines(rebuilt_store, f"logs/{log}")
        )
    unchanged_ids = spark.sql("SELECT 'untouched' AS url").select(
        deck_id("url").alias("deck_id")
    )
    assert (
        store.read("deck_stats")
        .intersect(stats_before)
        .join(unchanged_ids, "deck_id")
        .count()
        == 1
    )
    assert store.folders("keywords") == keyword_dirs_before

    table_dirs = list(map(store.folders, schema.TABLES))
    warehouse_refresh(spark, updates_dir, store.root)
    assert list(map(store.folders, schema.TABLES)) == table_dirs
