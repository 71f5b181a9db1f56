"""Streaming jobs match their batch equivalents, even after a failure between a micro-batch's writes and its commit."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deckloom.plans.datasets import STORED_STATS_PATH
from deckloom.sources.store import Change
from deckloom.streaming import crawl
from deckloom.streaming.arrivals import FileStreamSource
from tests import brute_force, dense
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    input_rows,
    select_columns,
    rows_of,
    run_statement,
    stored_files,
)


class FailingStreamSource(FileStreamSource):
    """Stream source that fails after the second micro-batch finishes writing, so a restart replays that batch."""

    def drain(self, stream, store, name, apply):
        def apply_then_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

        super().drain(stream, store, name, apply_then_fail)


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def run_with_restart(spark, source_dir, store, tmp_path):
    def run(job, table):
        rows = input_rows(source_dir, table)
        landing_dir = tmp_path / "arrivals"
        random.Random(3).shuffle(rows)
        landing_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                arrow_table(table, rows[batch_id::3]),
                landing_dir / f"{batch_id}.parquet",
            )
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(
                spark,
                source_dir,
                store.root,
                arrivals=FailingStreamSource(str(landing_dir), files_per_batch=1),
            )
        return job(
            spark,
            source_dir,
            store.root,
            arrivals=FileStreamSource(str(landing_dir), files_per_batch=1),
        )

    return run


def test_stream_upsert_replaces_unseen_keys_written_by_another_job(spark, store):
    def make_range(start, end):
        return spark.range(start, end, numPartitions=1)

    FileStreamSource().upsert(
        store, 0, {"t": Change(make_range(0, 2), ["id"])}, seen_before=make_range(0, 0)
    )
    store.append("t", make_range(2, 4))
    for batch_id in (1, 2):
        FileStreamSource().upsert(
            store,
            batch_id,
            {"t": Change(make_range(batch_id + 1, batch_id + 2), ["id"])},
            make_range(0, 0),
        )
    assert sorted(store.read("t").collect()) == make_range(0, 4).collect()


def test_crawl_results(run_with_restart, source_dir, store):
    records = brute_force.page_records(source_dir)
    attempts = Counter(record["url"] for record in records)
    expected = [
        {
            **{name: page[name] for name in ("url", "page_id", "state", "name")},
            "main_copies": brute_force.copies(page["decklist"]),
            "side_copies": brute_force.copies(page["sideboard"]),
            "attempts": attempts[url],
        }
        for url, page in brute_force.get_latest_pages(
            record for record in records if record["state"] != "error"
        ).items()
    ]
    assert_same_rows(
        run_with_restart(crawl.stream_crawl_results, "site_pages"), expected
    )
    errors = [record for record in records if record["state"] == "error"]
    assert_same_rows(
        store.read("error_pages"), select_columns(errors, "page_id", "url")
    )


def test_phrase_counts(run_with_restart, source_dir):
    mappings = input_rows(source_dir, "tag_mappings")
    mapped_phrases = {
        row["phrase"]
        for row in mappings
        if (row["mapping_tag"], row["manual_tag"]) != (None, None)
    }
    counts = select_columns(
        run_statement(source_dir, "phrase_counts"), "phrase", "decks"
    )
    expected = [{**row, "is_mapped": row["phrase"] in mapped_phrases} for row in counts]
    assert_same_rows(
        run_with_restart(crawl.stream_phrase_counts, "scraped_decks"), expected
    )


@pytest.mark.parametrize(
    ("job", "table", "history"),
    [
        (crawl.stream_crawl_results, "site_pages", ["page_results", "error_pages"]),
        (crawl.stream_phrase_counts, "scraped_decks", ["url_phrases"]),
    ],
)
def test_batch_of_new_urls_reads_no_history(
    spark, tiny_dir, store, tmp_path, job, table, history
):
    def ingest_batch(parity):
        batch_rows = [row for row in rows if urls.index(row["url"]) % 2 == parity]
        pq.write_table(
            arrow_table(table, batch_rows), landing_dir / f"{parity}.parquet"
        )
        job(spark, tiny_dir, store.root, arrivals=FileStreamSource(str(landing_dir)))

    rows = [row for row in input_rows(tiny_dir, table) if row.get("kind") != "listing"]
    urls = sorted({row["url"] for row in rows})
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    ingest_batch(0)
    # Temporarily corrupt the history files so the next batch fails if it reads any of them.
    original_contents = {
        file: file.read_bytes()
        for name in history
        for file in stored_files(store, name)
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    ingest_batch(1)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert (
        sorted(url for (url,) in store.read(history[0]).select("url").collect()) == urls
    )


def test_stream_without_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "site_pages.parquet").mkdir()
    assert crawl.stream_crawl_results(spark, str(tmp_path)).collect() == []
