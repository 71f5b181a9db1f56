import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deckloom.functions.html import Selector, extract_page_anchors, extract_page_texts
from deckloom.operators import documents, pages
from deckloom.plans import crawl
from deckloom.sources import json_files
from deckloom.sources.store import Store
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    input_rows,
    select_columns,
    published_json,
    published_lines,
    rows_of,
)

TOURNAMENT_COLUMNS = ("event", "name", "placement", "format_name", "weak_archetype")
# Synthetic HTML fragments that are concatenated into mostly malformed pages.
FRAGMENTS = [
    '<div class="x y">',
    "<DIV CLASS=x>",
    "<div class='xy'>",
    '<div title="class=x >" data-class="x">',
    "</div>",
    "</DIV >",
    "<td class=x>",
    "</td>",
    "<table>",
    "</table>",
    '<a href="?a=1&amp;b=2&c=3">',
    "<a>",
    "</a>",
    "<b>",
    "</b>",
    "<br>",
    '<!-- <div class="x"> -->',
    "<script>'<div class=x>'</script>",
    "caf&eacute; &#x27;",
    " 1 < 2 ",
    "text",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=500, deadline=None, database=None)
def test_selectors_match_stdlib_html_parser(html):
    page = brute_force.Page(html)
    assert extract_page_texts(html, {"x": Selector("div", ("x",))})["x"] == [
        e["text"] for e in page.select("div", "x")
    ]
    hrefs = [
        [href for _, href in cell]
        for cell in extract_page_anchors(html, Selector("td", ("x",)))
    ]
    assert hrefs == [
        [anchor.get("href") for anchor in cell["anchors"]]
        for cell in page.select("td", "x")
    ]


def test_preserves_query_parameters_named_like_html_entities():
    html = '<td><a href="?a=1&copy=2&amp;reg=&eacute;">'
    assert extract_page_anchors(html, Selector("td")) == [[(2, "?a=1&copy=2&reg=é")]]


def test_links_are_extracted_and_written_per_site(spark, input_dir, store):
    placeholders = {
        "archetype": "Unknown Archetype",
        "format_name": "Unknown Format",
        "status": "not processed",
    }
    expected = [
        {**link, **placeholders} for link in brute_force.harvested_links(input_dir)
    ]
    assert_same_rows(crawl.deck_links_harvest(spark, input_dir, store.root), expected)
    written = json_files.read_link_lists(spark, store.folder("harvested_links"))
    assert_same_rows(
        written.drop("link_no", "origin"),
        select_columns(expected, "site", "link", *placeholders),
    )


@pytest.mark.parametrize(
    ("job", "site", "source", "columns"),
    [
        (crawl.deck_pages_parse_source_a, "a", "Source A", TOURNAMENT_COLUMNS),
        (crawl.deck_pages_parse_source_b, "b", "source b", ("name", "formats")),
    ],
)
def test_deck_pages_are_parsed_into_records_and_documents(
    spark, input_dir, store, job, site, source, columns
):
    records = [
        record
        for record in brute_force.page_records(input_dir)
        if record["site"] == f"source {site}"
    ]
    for record in records:
        record["format_name"] = (record["formats"] or [None])[0]
    expected = select_columns(
        records, "page_id", "url", "state", *columns, "decklist", "sideboard"
    )
    assert_same_rows(job(spark, input_dir, store.root), expected)

    valid_records = [
        {**record, "source": source} for record in records if record["state"] == "ok"
    ]
    written = [
        (json.dumps(document),)
        for document in published_json(store, f"deck_documents_source_{site}")
    ]
    fields = ("state", "name", "source", "formats", "decklist", "sideboard")
    assert_same_rows(
        documents.parse(spark.createDataFrame(written, "doc string")).select(*fields),
        select_columns(valid_records, *fields),
    )
    logged_ids = {
        int(line.split("\t")[0])
        for line in published_lines(store, f"logs/error_pages_source_{site}")
    }
    assert logged_ids == {
        record["page_id"] for record in records if record["state"] == "error"
    }


def expected_outcomes(input_dir):
    scraped_urls = {fetch["url"] for fetch in input_rows(input_dir, "scraped_decks")}
    latest_pages = brute_force.get_latest_pages(brute_force.page_records(input_dir))
    rows = []
    for link in {row["link"] for row in input_rows(input_dir, "deck_links")} - {None}:
        page = {} if link in scraped_urls else latest_pages.get(link, {})
        outcome = "earlier" if link in scraped_urls else page.get("state", "no_page")
        status = "not processed" if outcome in ("error", "no_page") else "processed"
        main, side = (
            brute_force.copies(page.get(board)) for board in ("decklist", "sideboard")
        )
        rows.append(
            {
                "link": link,
                "outcome": outcome,
                "status": status,
                "main_copies": main,
                "side_copies": side,
            }
        )
    return rows


def test_crawl_saves_results_and_updates_link_status(spark, input_dir, store):
    expected = expected_outcomes(input_dir)
    assert_same_rows(crawl.crawl_round(spark, input_dir, store.root), expected)
    statuses = {row["link"]: row["status"] for row in expected}
    links = input_rows(input_dir, "deck_links")
    expected_links = [
        {**row, "status": statuses.get(row["link"], "not processed")} for row in links
    ]
    assert_same_rows(store.read("deck_links"), expected_links)


def test_interrupted_crawl_resumes_without_reprocessing_saved_links(
    spark, odd_dir, store, monkeypatch
):
    original_append, calls = Store.append, []

    def interrupt_third_append(self, *args):
        calls.append(args)
        if len(calls) == 3:
            raise KeyboardInterrupt
        original_append(self, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "append", interrupt_third_append)
        crawl.crawl_round(spark, odd_dir, store.root)
    expected = expected_outcomes(odd_dir)
    processed_links = [row["link"] for row in expected if row["status"] == "processed"]
    saved_count = store.read("crawl_results").where("outcome != 'earlier'").count()
    assert 0 < saved_count < sum(row["outcome"] in ("ok", "failed") for row in expected)

    assert_same_rows(crawl.crawl_round(spark, odd_dir, store.root), expected)
    url_counts = Counter(row["url"] for row in rows_of(store.read("crawl_results")))
    assert set(url_counts.values()) == {1} and set(processed_links) <= set(url_counts)


def test_crawl_keeps_committed_batches_when_parsing_fails(
    spark, odd_dir, store, monkeypatch
):
    original_read_decks = pages.read_decks
    saved_counts = []

    def fail_on_second_batch(df):
        saved_counts.append(
            store.read("crawl_results").where("outcome != 'earlier'").count()
        )
        error_expr = F.raise_error(F.concat(F.lit("stopped at "), "url")).cast("string")
        return original_read_decks(
            df.withColumn("html", error_expr) if len(saved_counts) == 2 else df
        )

    monkeypatch.setattr(pages, "read_decks", fail_on_second_batch)
    with pytest.raises(Exception, match="stopped at"):
        crawl.crawl_round(spark, odd_dir, store.root)
    assert (
        saved_counts
        == [0, store.read("crawl_results").where("outcome != 'earlier'").count()]
        != [0, 0]
    )


def test_frontier_merge_inserts_only_new_links(spark, input_dir, store):
    harvest_counts = Counter(
        (row["site"], row["link"]) for row in brute_force.harvested_links(input_dir)
    )
    links = input_rows(input_dir, "deck_links")
    existing_keys = {(row["site"], row["link"]) for row in links}
    processed_keys = {
        (row["site"], row["link"]) for row in links if row["status"] == "processed"
    }
    expected = [
        {
            "site": key[0],
            "link": key[1],
            "is_new": key not in existing_keys,
            "status": "processed" if key in processed_keys else "not processed",
            "times_harvested": harvest_counts[key],
        }
        for key in existing_keys | set(harvest_counts)
        if key[1] not in (None, "No Link")
    ]
    for _ in range(2):
        assert_same_rows(
            crawl.crawl_frontier_merge(spark, input_dir, store.root), expected
        )
        assert_same_rows(
            store.read("frontier"), select_columns(expected, "site", "link", "status")
        )
