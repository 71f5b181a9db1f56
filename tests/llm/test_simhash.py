from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deckloom.llm import jobs, simhash
from deckloom.llm.components import connected_components
from deckloom.llm.simhash import (
    find_similar_fingerprints,
    fingerprint,
    group_by_simhash,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, find_component_ids, tokenize


def reference_fingerprint(text):
    words = tokenize(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(ids, fingerprints):
    pairs = [
        (a, b)
        for a, b in combinations(range(len(ids)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return find_component_ids(ids, pairs)


def test_report_matches_brute_force(spark, corpus, corpus_dir):
    ids = [doc["doc_id"] for doc in corpus["documents"]]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in corpus["documents"]]
    expected = [
        {"doc_id": doc_id, "fingerprint": f"{bits:016x}", "component_id": component}
        for doc_id, bits, component in zip(
            ids, fingerprints, reference_components(ids, fingerprints)
        )
    ]
    assert_same_rows(jobs.near_duplicate_documents(spark, corpus_dir), expected)


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    actual, expected = (
        documents(spark, ["A\tb  É"])
        .select(fingerprint("text"), F.xxhash64(F.lit("a b É")))
        .first()
    )
    assert actual == expected


def test_groups_chained_near_duplicates_and_exact_duplicates_across_shards(spark):
    words = [f"w{number}" for number in range(1500)]
    texts = [" ".join(words[start : start + 600]) for start in range(900)] + [
        "one text copied"
    ] * 450
    groups = group_by_simhash(documents(spark, texts), shard_size=64).collect()
    expected = reference_components(
        range(len(texts)), [reference_fingerprint(text) for text in texts]
    )
    assert {row.doc_id: row.component_id for row in groups} == dict(enumerate(expected))
    assert sorted(row.doc_id for row in groups if row.is_leader) == sorted(
        set(expected)
    )


@pytest.mark.parametrize("max_distance", [2, 3])
def test_overlapping_shards_find_exactly_the_pairs_within_max_distance(
    spark, max_distance
):
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**64, 1500, np.uint64)
    neighbours = np.concatenate([points[:1000], np.repeat(points[0], 1500)])
    for _ in range(3):
        neighbours ^= np.uint64(1) << rng.integers(40, 64, len(neighbours), np.uint64)
    points = np.unique(
        np.concatenate([points, neighbours, neighbours[:500] ^ np.uint64(3)])
    )
    signed = points.view(np.int64)
    distances = np.bitwise_count(points[:, None] ^ points)
    left, right = np.nonzero((distances <= max_distance) & (signed[:, None] < signed))
    pairs_df = find_similar_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})),
        max_distance,
        shard_size=800,
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        zip(signed[left], signed[right], distances[left, right])
    )


def test_shards_stay_bounded_and_cover_all_pairs_when_corpus_exceeds_sample_size(
    spark, monkeypatch
):
    # With this sample size, one tree can partition 900 fingerprints, so 9,000 require three levels of trees.
    monkeypatch.setattr(simhash, "MAX_SAMPLE", 192)
    rng = np.random.default_rng(2)
    points = rng.integers(0, 2**64, 6000, np.uint64)
    flip_masks = np.uint64(1) << rng.integers(0, 64, (2, 3000), np.uint64)
    points = np.unique(
        np.concatenate([points, points[:3000] ^ flip_masks[0] ^ flip_masks[1]])
    )
    signed = points.view(np.int64)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))

    shards_df = simhash._build_overlapping_shards(fingerprints_df, 2, 300).agg(
        F.flatten(F.collect_list("points"))
    )
    shards_by_point = defaultdict(set)
    for shard, members in shards_df.collect():
        assert len(members) == len(set(members)) <= 600
        for member in members:
            shards_by_point[member].add(shard)
    assert set(shards_by_point) == set(signed)
    for point, signed_point in zip(points, signed):
        assert all(
            shards_by_point[signed_point] & shards_by_point[other]
            for other in signed[np.bitwise_count(points ^ point) <= 2]
        )


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    edges_df = spark.range(3000).selectExpr(
        "id AS left", "if(id < 1999, id + 1, if(id = 1999, id, 5000)) AS right"
    )
    roots = dict(connected_components(edges_df.repartition(7)).collect())
    assert roots == {node: 0 if node < 2000 else 2000 for node in [*range(3000), 5000]}


def test_empty_table(spark, empty_corpus_dir):
    assert jobs.near_duplicate_documents(spark, empty_corpus_dir).collect() == []
