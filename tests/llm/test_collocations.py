import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deckloom.llm import jobs
from deckloom.llm.collocations import count_phrases, mine_collocations, score_phrases
from deckloom.llm.corpus import read_table
from deckloom.session import overridden
from tests.llm import corpora


def phrase_counts(docs, max_words=4):
    counts = defaultdict(Counter)
    for doc in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", corpora.ascii_lower(doc["text"])):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts["und" if doc["lang"] is None else doc["lang"]].update(
                    words[start:end] for end in ends
                )
    return counts


def reference_collocations(docs, max_words=4, min_count=30, top=2000):
    rows = []
    for lang, counts in phrase_counts(docs, max_words).items():
        candidates = [
            words for words in counts if len(words) > 1 and counts[words] >= min_count
        ]
        subsumed = {
            ngram[start:end]
            for ngram in candidates
            for start in range(len(ngram))
            for end in range(start, len(ngram) + 1)
            if end - start < len(ngram)
            and 100 * counts[ngram] >= 80 * counts[ngram[start:end]]
        }
        scored = []
        for words in set(candidates) - subsumed:
            split_counts = [
                (counts[words[:split]], counts[words[split:]])
                for split in range(1, len(words))
            ]
            score, _, weakest_split = min(
                (2000000 * counts[words] // sum(pair), i, pair)
                for i, pair in enumerate(split_counts)
            )
            scored.append(
                (
                    lang,
                    " ".join(words),
                    counts[words],
                    *weakest_split,
                    counts[()],
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
        rows += [(*row, rank) for rank, row in enumerate(scored[:top], 1)]
    return sorted(rows)


def test_report_matches_reference_on_edge_cases(spark, corpus, corpus_dir):
    result_df = jobs.collocation_report(spark, corpus_dir)
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = reference_collocations(corpus["documents"])
    assert (
        len(expected) > 20
        and sorted(result_df.select(*result_df.drop("rank").columns, "rank").collect())
        == expected
    )


@pytest.mark.parametrize(
    ("max_words", "min_count", "top"), [(4, 2, 150), (2, 3, 10), (5, 2, 10**6)]
)
def test_custom_parameters_match_reference_with_ties_at_top_k_cutoff(
    spark, corpus, corpus_dir, max_words, min_count, top
):
    result_df = mine_collocations(
        read_table(spark, corpus_dir, "documents"), max_words, min_count, top=top
    )
    assert sorted(result_df.collect()) == reference_collocations(
        corpus["documents"], max_words, min_count, top
    )


def test_counts_are_unaffected_by_block_size_batch_size_or_bigram_skew(spark):
    choices = random.Random(3).choices
    vocabulary = ["hot pair"] * 20 + [
        "É",
        "A",
        "\x01",
        "a\x01",
        ",",
        "\t",
        "  ",
        *(f"w{i}" for i in range(25)),
    ]
    texts = [" ".join(choices(vocabulary, k=400)) for _ in range(20)]
    docs_df = corpora.documents(spark, texts).withColumn("lang", F.lit("en"))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = count_phrases(docs_df, min_count=9, block_bytes=50)
        actual = {tuple(row.words): row.occurrences for row in counts_df.collect()}
    expected = phrase_counts({"text": text, "lang": "en"} for text in texts)["en"]
    assert actual == {words: count for words, count in expected.items() if count >= 9}
    plan = counts_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand") == 1 and "Generate" not in plan


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 3 * 10**18
    counts = {
        (): 3 * large_count,
        ("a",): 2 * large_count + 1,
        ("b",): 3 * large_count,
        ("c",): large_count + 5,
        ("a", "b", "c"): large_count,
    }
    counts |= {("a", "b"): 2 * large_count, ("b", "c"): large_count + 1}
    rows = [("en", list(words), count) for words, count in counts.items()]
    scored_df = score_phrases(
        spark.createDataFrame(
            rows, "lang string, words array<string>, occurrences long"
        )
    )
    assert sorted(scored_df.collect()) == [
        (
            "en",
            "a b",
            2 * large_count,
            2 * large_count + 1,
            3 * large_count,
            3 * large_count,
            799999,
        ),
        (
            "en",
            "a b c",
            large_count,
            2 * large_count + 1,
            large_count + 1,
            3 * large_count,
            666666,
        ),
    ]


def test_empty_table_and_texts_without_words_return_no_phrases(spark, empty_corpus_dir):
    assert jobs.collocation_report(spark, empty_corpus_dir).collect() == []
    docs_df = corpora.documents(spark, [None, "", " .\n"]).withColumn(
        "lang", F.lit(None)
    )
    assert mine_collocations(docs_df, min_count=1).collect() == []
