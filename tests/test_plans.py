"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from deckloom.operators import pages
from deckloom.plans import crawl, datasets, decks, features, names, stats
from deckloom.sources.inputs import read_input
from tests import odd_rows
from tests.helpers import assert_same_rows, final_plan, run_statement, write_inputs


def test_deck_stats_use_column_pruning_filter_pushdown_and_broadcast_join(
    spark, tiny_dir
):
    plan = final_plan(datasets.compute_stored_deck_stats(spark, tiny_dir))
    assert "EqualTo(board,main)" in plan and "loaded_at" not in plan
    assert (
        "BroadcastHashJoin [card_id" in plan and "hashpartitioning(card_id" not in plan
    )
    assert "Python" not in plan


def test_bucketed_tables_avoid_shuffle_and_are_ignored_when_stale(spark, tmp_path):
    data_dir = write_inputs(tmp_path, **odd_rows.TABLES)
    assert_same_rows(
        stats.deck_stats_bucketed(spark, data_dir, data_dir, buckets=3),
        run_statement(data_dir, "deck_stats"),
    )
    # Simulate a new session, which starts with an empty catalog.
    for table in spark.sql("SHOW TABLES LIKE 'deckloom_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    stats_df = datasets.compute_stored_deck_stats(spark, data_dir)
    assert_same_rows(stats_df, run_statement(data_dir, "deck_stats"))
    plan = final_plan(stats_df)
    assert plan.count("Bucketed: true") == 2 and "Exchange hashpartitioning" not in plan

    write_inputs(
        tmp_path, **odd_rows.TABLES | {"stored_deck_cards": [(77, "main", "goblin", 1)]}
    )
    assert datasets.read_stored_deck_ids(spark, data_dir).collect() == [(77,)]


def test_each_document_is_parsed_once_after_a_partial_aggregation(spark, tiny_dir):
    plan = final_plan(datasets.read_valid_decks(spark, tiny_dir))
    assert plan.count("from_json(") == 1 and "partial_max_by" in plan


def test_page_parsing_udf_runs_once_despite_downstream_filters(spark, tiny_dir):
    records = pages.read_tournament_decks(read_input(spark, tiny_dir, "site_pages"))
    assert (
        final_plan(records.where("state = 'ok' AND size(decklist) > 0")).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        crawl.crawl_progress,
        decks.deck_commanders,
        names.card_names_fuzzy_match,
        features.split_plain,
    ],
)
def test_plan_has_no_cartesian_join_or_single_partition_window(spark, tiny_dir, job):
    plan = final_plan(job(spark, tiny_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    assert not ("Window" in plan and "SinglePartition" in plan)
