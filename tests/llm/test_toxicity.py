import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED, shuffle_key
from deckloom.llm import jobs
from deckloom.llm.corpus import bounded_sample, read_table
from deckloom.llm.toxicity import ChainSettings, fit_chain
from tests.llm.corpora import documents


def make_labelled_df(spark, **labels):
    columns = {name: np.array(values, np.int32) for name, values in labels.items()}
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(next(iter(labels.values()))))} | columns)
    )


def make_filler_words(rng, count):
    return [f"w{rng.randrange(3000)}" for _ in range(count)]


def test_held_out_accuracy_of_every_category(spark):
    # The marker words are synthetic. Threats occur only among insults.
    rng = random.Random(7)
    insults = [rng.random() < 0.3 for _ in range(1200)]
    threats = [insult and rng.random() < 0.5 for insult in insults]
    markers = ["“Grumph”", "ÖRK!"]
    texts = [
        " ".join(
            make_filler_words(rng, 30)
            + [rng.choice(markers)] * insult
            + ["zap"] * (threat or not insult)
        )
        for insult, threat in zip(insults, threats)
    ]
    docs = documents(spark, texts)
    labels = make_labelled_df(spark, insult=insults, threat=threats)
    chain = fit_chain(
        docs, labels.where("doc_id >= 300"), ["insult", "threat"], ChainSettings(800)
    )
    held_out_df = docs.where("doc_id < 300")
    for row in chain.predict(held_out_df).collect():
        assert (row.p_insult > 0.5, row.p_threat > 0.5) == (
            insults[row.doc_id],
            threats[row.doc_id],
        )
    filtered_df = chain.drop_flagged(held_out_df, ["threat"])
    assert sorted(filtered_df.collect()) == [
        (i, texts[i]) for i in range(300) if not threats[i]
    ]


def test_held_out_precision_and_recall_on_the_generated_corpus(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    chain = fit_chain(docs, labels.where("doc_id % 4 != 0"), ["junk", "toxic"])
    held_out_df = chain.predict(docs.join(labels.where("doc_id % 4 = 0"), "doc_id"))
    y_true, y_pred = np.array(
        held_out_df.selectExpr("toxic = 1", "p_toxic >= 0.5").collect()
    ).T
    assert y_true[y_pred].mean() >= 0.95 and y_pred[y_true].mean() >= 0.9


def test_flags_unseen_inflections_but_not_single_mention_in_long_text(spark):
    # The rude stem is synthetic. Each text uses different inflections of it.
    rng = random.Random(9)
    rude = [i % 5 == 0 for i in range(500)]
    texts = [
        " ".join(
            make_filler_words(rng, 80) + [f"grümph{i}x{n}" for n in range(3 * rude[i])]
        )
        for i in range(500)
    ]
    chain = fit_chain(
        documents(spark, texts), make_labelled_df(spark, rude=rude), ["rude"]
    )
    short_doc = make_filler_words(rng, 80) + ["Grümphish", "grümphs", "grümphed"]
    long_doc = make_filler_words(rng, 50_000) + ["grümphs"]
    filtered_df = chain.drop_flagged(
        documents(spark, [" ".join(short_doc), " ".join(long_doc), "a b", None]),
        ["rude"],
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 3]


def test_vocabulary_excludes_weakly_correlated_common_word(spark):
    # The rude word is synthetic. 'the' is in 66% of the rude texts and in 60% of the others.
    rude = [i % 2 for i in range(8_000)]
    texts = [
        f"{i} {'the' if i % 100 < 60 + 6 * label else 'a'} {('hm', 'örk')[label]}"
        for i, label in enumerate(rude)
    ]
    chain = fit_chain(
        documents(spark, texts), make_labelled_df(spark, rude=rude), ["rude"]
    )
    assert chain.vocabulary == ["örk", "örk-"]


def test_downstream_classifier_gives_low_weight_to_overfitted_upstream_predictions(
    spark,
):
    rng = random.Random(8)
    texts = [" ".join(make_filler_words(rng, 40)) for _ in range(600)]
    random_labels = [rng.randrange(2) for _ in range(600)]
    docs = documents(spark, texts)
    chain = fit_chain(
        docs,
        make_labelled_df(spark, a=random_labels, b=random_labels),
        ["a", "b"],
        ChainSettings(min_evidence=1),
    )
    in_sample = chain.predict(docs).collect()
    assert (
        np.mean([(row.p_a > 0.5) == random_labels[row.doc_id] for row in in_sample])
        > 0.85
    )
    assert chain.links["b"].figure_weights[-1] < 1


def fit_elastic_net_logistic(features, labels):
    """Fit logistic regression (L1=0.1, L2=0.01) by accelerated proximal gradient and return a probability predictor."""
    step_size = 1 / (np.linalg.norm(features, 2) ** 2 / 4 + 0.01)
    momentum = (1 - (0.01 * step_size) ** 0.5) / (1 + (0.01 * step_size) ** 0.5)
    weights = lookahead = np.zeros(features.shape[1])
    for _ in range(6000):
        updated = lookahead - step_size * (
            features.T @ (1 / (1 + np.exp(-features @ lookahead)) - labels)
            + 0.01 * lookahead
        )
        updated -= updated.clip(-0.1 * step_size, 0.1 * step_size)
        weights, lookahead = updated, updated + momentum * (updated - weights)
    return lambda x: 1 / (1 + np.exp(-x @ weights))


def test_chain_with_large_vocabulary_matches_converged_dense_reference(spark, caplog):
    # The words are synthetic and too short to have stems. Each occurs mostly in one class.
    rng = np.random.default_rng(2)
    labels_a = rng.random(200) < 0.5
    words = np.array([chr(0x4E00 + offset) for offset in range(1800)])
    labels_b = labels_a ^ (rng.random(200) < 0.2)
    counts = rng.poisson(
        np.where((np.arange(1800) < 1400) == labels_a[:, None], 0.025, 0.002)
    )
    docs = documents(
        spark, [" ".join(words.repeat(doc_counts)) for doc_counts in counts]
    )
    labels = make_labelled_df(spark, a=labels_a, b=labels_b)
    settings = {"min_evidence": 1e-9, "min_evidence_per_text": 0}
    chain = fit_chain(
        docs, labels, ["a", "b"], ChainSettings(tolerance=1e-6, **settings)
    )

    folds = np.array(
        sorted(
            docs.select(
                "doc_id", F.pmod(shuffle_key(DEFAULT_SEED, "fold", "text"), 3)
            ).collect()
        )
    )[:, 1]
    lengths = counts.sum(axis=1)
    densities = np.round(64 * np.log2(1 + 200 * counts / (lengths[:, None] + 100))) / 64

    def select_terms(y_true, train_mask):
        positive_rate = (y_true[train_mask].sum() + 0.5) / (train_mask.sum() + 1)
        return densities[train_mask & y_true].sum(axis=0) > positive_rate * densities[
            train_mask
        ].sum(axis=0)

    def fit_reference(y_true, train_mask, *upstream_probs):
        def build_features(*probs):
            numeric_features = np.column_stack([np.log1p(lengths), *probs])
            train_columns = [np.log1p(lengths), *upstream_probs]
            return np.column_stack(
                [
                    np.ones(200),
                    numeric_features - np.mean(train_columns, axis=1, where=train_mask),
                    term_features,
                ]
            )

        term_features = densities[:, select_terms(y_true, train_mask)]
        predict_proba = fit_elastic_net_logistic(
            build_features(*upstream_probs)[train_mask], y_true[train_mask]
        )
        return lambda *probs: predict_proba(build_features(*probs))

    out_of_fold = np.choose(
        folds, [fit_reference(labels_a, folds != fold)() for fold in range(3)]
    )
    probs_a = fit_reference(labels_a, folds >= 0)()
    expected = np.column_stack(
        [probs_a, fit_reference(labels_b, folds >= 0, out_of_fold)(probs_a)]
    )
    assert select_terms(labels_a, folds >= 0).sum() > 1000 and set(
        words[select_terms(labels_a, folds >= 0)]
    ) <= set(chain.vocabulary)
    np.testing.assert_allclose(
        [row[2:] for row in sorted(chain.predict(docs).collect())], expected, atol=1e-3
    )
    assert "did not converge" not in caplog.text
    fit_chain(docs, labels, ["a"], ChainSettings(max_steps=1, **settings))
    assert "did not converge in 1 steps" in caplog.text


def test_report_covers_edge_case_rows(spark, corpus, corpus_dir):
    result = jobs.toxicity_report(spark, corpus_dir).collect()
    assert sorted(map(str, (row.doc_id for row in result))) == sorted(
        str(doc["doc_id"]) for doc in corpus["documents"]
    )
    assert all(
        0 <= row.p_toxic <= 1 and row.toxic == (row.p_toxic >= 0.5) for row in result
    )
    assert len({row.p_toxic for row in result if row.doc_id in (1000, 1001)}) == 1


def test_chain_without_labels_flags_nothing_and_preserves_other_columns(
    spark, empty_corpus_dir
):
    chain = jobs.toxicity_chain(spark, empty_corpus_dir)
    docs = documents(spark, ["words"]).withColumns(
        dict.fromkeys(("row", "chances", "p_toxic"), F.lit("own"))
    )
    assert chain.predict(docs).first() == (0, "words", "own", "own", 0, 0)
    assert chain.predict(documents(spark, ["words"]).limit(0)).collect() == []


def test_bounded_sample_respects_stratum_budget_and_skips_oversized_rows(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 50, 'few', 'many') AS kind")
    size = F.expr("if(id % 1000 = 999, 5000, 2)")
    sample = bounded_sample(df, 4_000, size, F.col("id"), F.col("kind"), seed=1)
    counts = dict(sample.groupBy("kind").count().collect())
    assert counts["few"] == 50 and 950 <= counts["many"] <= 1000
