from collections import defaultdict

import duckdb
import pytest

from deckloom.llm import jobs
from deckloom.llm.corpus import read_table
from deckloom.llm.lines import dedup_lines, drop_repeated_lines, build_keep_bitmaps
from deckloom.operators.reuse import BROADCAST_LIMIT_SETTING
from deckloom.session import overridden
from tests.helpers import assert_same_rows, final_plan, select_columns
from tests.llm.corpora import FOOTER, ascii_lower, documents, sha256


def reference_line_deduplication(docs):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc["text"] or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc["doc_id"])
    owner_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc in docs:
        lines = (doc["text"] or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_ids.get(normalize(line), doc["doc_id"]) == doc["doc_id"]
        ]
        text = None if doc["text"] is None else "\n".join(kept_lines)
        yield {
            "doc_id": doc["doc_id"],
            "text": text,
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(kept_lines),
        }


def test_texts_match_brute_force_and_other_columns_are_preserved(
    spark, corpus, corpus_dir
):
    result = dedup_lines(read_table(spark, corpus_dir, "documents"))
    expected = [
        row | {"key": "own", "a.b": "own"}
        for row in reference_line_deduplication(corpus["documents"])
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped", "key", "`a.b`"),
        expected,
    )
    digests = [
        row | {"kept_sha256": sha256(row.pop("text") or "")}
        for row in reference_line_deduplication(corpus["documents"])
    ]
    assert_same_rows(jobs.repeated_line_report(spark, corpus_dir), digests)


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_shuffling_only_affected_documents_matches_brute_force(
    spark, corpus, corpus_dir, broadcast_limit
):
    docs = read_table(spark, corpus_dir, "documents")
    with overridden(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        result = drop_repeated_lines(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text"),
        select_columns(
            reference_line_deduplication(corpus["documents"]), "doc_id", "text"
        ),
    )


def test_report_matches_reference_sql_and_uses_no_python_udfs(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    report = jobs.repeated_line_report(spark, sample_dir)
    assert_same_rows(
        report,
        connection.sql(jobs.REPEATED_LINE_REPORT_SQL).to_arrow_table().to_pylist(),
    )
    plan = final_plan(report)
    assert "rangepartitioning(hash" in plan and "hashpartitioning(hash" not in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_bitmaps_store_only_words_with_dropped_lines_under_skew(spark):
    rare_line = "This line is in four documents, which is one too few."
    short_line = "x" * 39
    long_text = "\n".join([FOOTER, *["own"] * 190, FOOTER, rare_line, short_line])
    docs = documents(
        spark,
        [long_text]
        + [f"{rare_line}\n{short_line}\n{FOOTER}"] * 3
        + [f"{short_line}\n{FOOTER}"] * 300,
    )
    bitmaps = {row.key.doc_id: row.keep for row in build_keep_bitmaps(docs).collect()}
    assert bitmaps[0] == {0: ~1, 2: 2**63 - 1}
    assert bitmaps[1] == {0: ~0b100} and bitmaps[302] == {0: ~0b10}
    assert set(bitmaps) == set(range(303))


def test_empty_table(spark, empty_corpus_dir):
    assert jobs.repeated_line_report(spark, empty_corpus_dir).collect() == []
