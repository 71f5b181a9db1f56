import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    FOOTER,
    EDGE_CASE_ROWS,
    PASSAGE,
    SCHEMAS,
    rows,
    tokenize,
    write_corpus,
)


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    # The texts are synthetic; 'grumph' is a placeholder for a toxic term.
    rng = random.Random(10)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(150)]
    texts[:30] = [f"{text} grumph" for text in texts[:30]]
    texts[30:40] = [f"{text}\n{FOOTER}" for text in texts[30:40]]
    texts[41], texts[42], texts[43] = (
        texts[40],
        texts[40].upper(),
        f"{texts[43]} {PASSAGE}",
    )
    docs = rows(
        "documents",
        *((i, text, "en", f"src{i % 4}", len(text)) for i, text in enumerate(texts)),
    )
    input_dir = write_corpus(
        tmp_path / "in",
        documents=docs + docs[50:51] + EDGE_CASE_ROWS["documents"],
        labels=rows("labels", *((i, 1, int(i < 30)) for i in range(0, 150, 2))),
        benchmark=rows("benchmark", (1, PASSAGE)),
    )
    mix = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out")).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == [*SCHEMAS["documents"], *CONFLICTING_COLUMNS] for df in stage_dfs
    )
    non_toxic, line_deduped, doc_deduped, decontaminated = (
        df.collect() for df in stage_dfs
    )

    def count_ids(records):
        return Counter(row["doc_id"] for row in records)

    assert count_ids(docs + docs[50:51] + EDGE_CASE_ROWS["documents"]) - count_ids(
        non_toxic
    ) == Counter(range(30))
    assert count_ids(line_deduped) == count_ids(non_toxic) and {
        row.doc_id for row in line_deduped if FOOTER in (row.text or "")
    } == {1011}
    assert count_ids(line_deduped) - count_ids(doc_deduped) == Counter(
        [41, 42, 50, 1001, 1002, 1009, 1010, None]
    )
    assert count_ids(doc_deduped) - count_ids(decontaminated) == Counter([43, 1010])
    assert all(
        row.n_chars == len(row.text) and row.taken == len(tokenize(row.text))
        for row in mix
    )
    assert (
        abs(
            sum(row.taken for row in mix)
            - sum(len(tokenize(row.text)) for row in decontaminated)
        )
        <= 5
    )
    assert max(row.epoch for row in mix) == 2
    assert {row[name] for row in mix for name in CONFLICTING_COLUMNS} == {"own"}


def test_empty_tables(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
