"""Tests for complete results on skewed inputs: a huge document, a huge page and a hot key with a third of all rows.

All decks and pages are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from deckloom.operators.frontier import reconcile
from deckloom.operators.keyed import last_per_key
from deckloom.operators.skew import salted_join
from deckloom.operators.stats import deck_stats
from deckloom.plans import crawl, datasets, decks
from tests import odd_rows
from tests.helpers import day, write_inputs

LINE_COUNT = 60_000


def max_shuffle_rows(df):
    """Return the maximum number of rows written by any single shuffle in the executed plan."""

    def max_records_written(plan):
        if plan.nodeName().endswith("QueryStage"):
            return max_records_written(plan.plan())
        node_records = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return max(
            [
                node_records,
                *(
                    max_records_written(plan.children().apply(i))
                    for i in range(plan.children().size())
                ),
            ]
        )

    return max_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


def test_huge_document_is_fully_loaded_and_oversized_name_is_rejected(spark, tmp_path):
    documents = {
        "huge": odd_rows.make_deck_document(
            [(1, name) for name in ("Spark", "spark", "Peak")] * (LINE_COUNT // 3)
        ),
        "babble": odd_rows.make_deck_document([(1, "Goblin Scout " * LINE_COUNT)]),
    }
    fetches = [
        (i, url, day(0), text) for i, (url, text) in enumerate(documents.items())
    ]
    input_dir = write_inputs(
        tmp_path, scraped_decks=fetches, card_dump=odd_rows.TABLES["card_dump"]
    )
    assert decks.decks_load(spark, input_dir).select(
        "url", "main_cards", "main_copies"
    ).collect() == [("huge", 2, LINE_COUNT)]


def test_huge_page_is_fully_parsed(spark, tmp_path):
    html = odd_rows.make_tournament_page(
        headings=(f"{LINE_COUNT - 5} SPELLS",), cards=["1 Spark"] * LINE_COUNT
    )
    input_dir = write_inputs(
        tmp_path, site_pages=[(1, "source a", "deck", "huge", day(0), 200, html)]
    )
    (record,) = crawl.deck_pages_parse_source_a(spark, input_dir).collect()
    assert (len(record.decklist), len(record.sideboard)) == (LINE_COUNT - 5, 5)


def test_hot_deck_is_partially_aggregated_before_the_shuffle(spark, odd_dir):
    lines = spark.range(LINE_COUNT, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 600) AS deck_id",
        "'goblin' AS card_id",
        "2147483647 AS copies",
    )
    result = deck_stats(lines, datasets.card_weights(spark, odd_dir))
    hot_deck = min(result.collect())
    assert (hot_deck.cmc_1, hot_deck.avg_cmc, hot_deck.main_tribe) == (
        2147483647 * LINE_COUNT // 3,
        1.0,
        "Goblin",
    )
    assert 0 < max_shuffle_rows(result) < 300


def test_hot_url_is_reduced_before_the_shuffle(spark):
    fetches = spark.range(LINE_COUNT, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 600) AS url", "id"
    )
    latest_df = last_per_key(fetches, ["url"], ["id"])
    assert min(latest_df.collect()) == (-1, LINE_COUNT - 3)
    assert 0 < max_shuffle_rows(latest_df) < 150


@pytest.fixture
def plain_shuffles(spark, no_broadcasts):
    """Disable adaptive query execution so that the code under test has to handle skewed keys itself."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def assert_balanced(df):
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.xxhash64(*df.columns)))
        .collect()
    ]
    assert (
        sum(sizes) == LINE_COUNT
        and len(sizes) == 8
        and max(sizes) < 1.5 * LINE_COUNT / 8
    )


@pytest.mark.parametrize("hot", ["'Peak'", "NULL"])
def test_salted_join_balances_hot_or_null_keys_across_partitions(
    spark, plain_shuffles, hot
):
    lines = spark.range(LINE_COUNT).selectExpr(
        "id", f"IF(id % 3 = 0, {hot}, concat('card ', id % 5000)) AS name"
    )
    lookup = lines.select("name").distinct().where("name IS NULL OR name != 'card 7'")
    joined = salted_join(
        lines,
        lookup.withColumn("card_id", F.expr("coalesce(upper(name), '')")),
        "name",
        F.col("id"),
    )
    assert joined.where("NOT card_id <=> nullif(upper(name), 'CARD 7')").isEmpty()
    assert_balanced(joined)


def test_hot_card_is_balanced_across_partitions_without_broadcast(
    spark, odd_dir, plain_shuffles
):
    lines = spark.range(LINE_COUNT).selectExpr(
        "id DIV 3 AS deck_id",
        "IF(id % 3 = 0, 'goblin', concat('card ', id % 5000)) AS card_id",
        "2 AS copies",
    )
    weights = datasets.card_weights(spark, odd_dir)
    assert_balanced(weights.join(lines, "card_id", F.col("deck_id")))
    deck_counts = deck_stats(lines, weights).groupBy("cmc_1", "main_tribe").count()
    assert not weights.is_small and deck_counts.collect() == [
        (2, "Goblin", LINE_COUNT // 3)
    ]


@pytest.mark.parametrize(
    ("hot", "saved"), [("'No Link'", LINE_COUNT // 3 + 1), ("NULL", 1)]
)
def test_rows_with_missing_links_are_balanced_across_partitions(
    spark, plain_shuffles, hot, saved
):
    links = spark.range(LINE_COUNT).selectExpr(
        "id AS link_no", f"IF(id % 3 = 0, {hot}, string(id)) AS link", "'' AS status"
    )
    reconciled = reconcile(
        links,
        spark.createDataFrame([("No Link",), ("1",), ("1",), (None,)], "url string"),
    )
    assert reconciled.where("action = 'mark_processed'").count() == saved
    assert_balanced(reconciled)
