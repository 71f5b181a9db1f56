import random
import re
from collections import defaultdict

from deckloom.llm import jobs
from deckloom.llm.contamination import build_index, find_passages, measure_contamination
from tests.helpers import assert_same_rows, select_columns
from tests.llm.corpora import ascii_lower, documents, sha256


def reference_contamination(docs, items, window_size=13):
    def split_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            ngram_index[words[start : start + window_size]].add(item_id)
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_items = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_items |= ngram_index[words[start : start + length]] - {None}
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "n_items": len(matched_items),
            "items_sha256": sha256(",".join(sorted(map(str, matched_items)))),
            "contaminated": bool(hit_positions)
            and 20 * len(hit_positions) >= len(words),
        }


def make_benchmark_df(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_report_matches_brute_force(spark, corpus, corpus_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in corpus["documents"]]
    expected = list(
        reference_contamination(
            docs, [(item["item_id"], item["text"]) for item in corpus["benchmark"]]
        )
    )
    assert sum(row["contaminated"] for row in expected) >= 5
    assert_same_rows(
        jobs.contamination_report(spark, corpus_dir).drop("n_near"), expected
    )


def test_frequent_words_in_many_segments_match_brute_force_without_broadcasts(
    spark, no_broadcasts
):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(300)]
    items = [" ".join(rng.choices("abc", k=length)) for length in (4, 6, 6, 9, 15)]
    index = build_index(documents(spark, texts), segment_bytes=500)
    result_df = measure_contamination(
        index, find_passages(index, make_benchmark_df(spark, items), window=6)
    )
    columns = ("doc_id", "n_words", "n_hit", "n_items", "contaminated")
    expected = select_columns(
        reference_contamination(enumerate(texts), enumerate(items), 6), *columns
    )
    assert_same_rows(
        result_df.selectExpr("*", "size(item_ids) AS n_items").select(*columns),
        expected,
    )


def test_persisted_index_returns_exact_and_proximity_spans(spark, tmp_path):
    texts = [
        "x x a b c d x",
        "a b X c d",
        "a c b d",
        "a b",
        "c d",
        "a b x x x x c d",
        "d c b a x b c d",
    ]
    build_index(documents(spark, texts).coalesce(1), str(tmp_path / "index"))
    passages = find_passages(
        spark.read.parquet(str(tmp_path / "index")),
        make_benchmark_df(spark, ["a b c d"]),
        slop=1,
    )
    assert sorted(
        (row.key.doc_id, *row[1:]) for row in passages.by_item().collect()
    ) == [
        (0, 2, 6, True, 0),
        (1, 0, 4, False, 0),
        (2, 0, 4, False, 0),
        (6, 3, 7, False, 0),
    ]


def test_prefix_shared_by_all_items_yields_one_span_with_all_item_ids(spark):
    items = [f"choose the best answer q{number}" for number in range(3000)]
    texts = [
        "choose the best answer",
        "so choose the best answer q7",
        "the best answer q8",
        "the best",
    ]
    index = build_index(documents(spark, texts), segment_bytes=20)
    passages = find_passages(index, make_benchmark_df(spark, items), window=4, slop=0)
    assert sorted(row.key.doc_id for row in passages.spans.collect()) == [0, 1, 1, 2]
    item_ids_by_doc = {
        row.doc_id: row.item_ids
        for row in measure_contamination(index, passages).collect()
    }
    assert item_ids_by_doc == {
        0: list(range(3000)),
        1: list(range(3000)),
        2: [8],
        3: [],
    }


def test_empty_corpus_and_empty_benchmark(spark, empty_corpus_dir):
    assert jobs.contamination_report(spark, empty_corpus_dir).collect() == []
    index = build_index(documents(spark, ["a b", None]))
    result_df = measure_contamination(
        index, find_passages(index, make_benchmark_df(spark, ["a"]).limit(0))
    )
    assert sorted(row[1:] for row in result_df.collect()) == [
        (0, 2, 0, 0, [], False),
        (1, 0, 0, 0, [], False),
    ]
