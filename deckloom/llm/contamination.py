"""Benchmark contamination detection for a training corpus, using a positional inverted index.

The index is a Parquet table that is built once and reused for any benchmark. It is split into segments of documents,
so even the most common word's posting list fits in a task. A search reads only the posting lists of benchmark terms.
Each window of an item is routed to the segments that contain its rarest term. There, that term's positions are shifted
by its offset in the window and intersected with the other terms' posting lists, in order of increasing frequency.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.llm.batches import (
    ASCII_SYMBOLS,
    to_list_array,
    chunk_by_size,
    flatten_to_numpy,
    sizes_to_offsets,
    tokenize_words,
    chunk_texts,
)
from deckloom.llm.corpus import ascii_lower, document_key, unpack_row, pack_row
from deckloom.operators.reuse import as_lookup, materialize
from deckloom.operators.skew import Lookup
from deckloom.sources.folders import new_run_folder

SEGMENT_BYTES = 8 * 2**20
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CANDIDATE_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class PassageMatches:
    """Matched document `spans` (key, start, end, exact, item_set) and their benchmark `items` (item_set, item_id).

    A window, such as a shared instruction, may appear in every item of a benchmark. A span therefore references its
    set of items by hash instead of listing them.
    """

    spans: DataFrame
    items: DataFrame

    def by_item(self) -> DataFrame:
        """Return (key, start, end, exact, item_id), with one row per span and matched item."""
        return (
            Lookup.of(self.items)
            .join(self.spans, "item_set", F.col("key"), "inner")
            .drop("item_set")
        )


def build_index(
    docs: DataFrame, output_dir: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write the inverted index to a new directory, by default a shared one, and return the stored table.

    A row (segment, term, count, gaps) holds a term's delta-encoded positions within a segment. A row with a null term
    describes the document `key`: `count` is its word count and its only gap is its start position.
    """
    keyed_docs = docs.select(document_key(), "text")
    schema = f"segment long, term string, count long, gaps array<int>, key {_get_column_type(keyed_docs, 'key')}"
    output_dir = output_dir or new_run_folder(docs.sparkSession)
    keyed_docs.mapInArrow(
        partial(_index_segments, segment_bytes), schema
    ).write.parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(schema).parquet(output_dir)


def find_passages(
    index: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 2
) -> PassageMatches:
    """Find the word spans in indexed documents that match windows of benchmark items.

    A window is `window` consecutive words of an item's `text`; a shorter item is a single window, and an item with no
    words has none. An exact match has the words in sequence. A proximity match has each word within `slop` positions
    of its expected position relative to the rarest word, which finds passages with an inserted word or two swapped
    words. Overlapping matches for the same items are merged, and `end` is exclusive.

    Items that share an item_id count as one. Items with a null ID are matched but not listed.
    """
    words = (
        benchmark.selectExpr("item_id", "xxhash64(text) AS text_hash", "text")
        .distinct()
        .selectExpr(
            "item_id",
            "text_hash",
            f"posexplode(regexp_extract_all({ascii_lower('text')}, r'{_WORD}', 0)) AS (at, term)",
        )
    )
    posting_lists = index.join(
        as_lookup(words.select("term").distinct()), "term", "left_semi"
    )
    term_counts = materialize(posting_lists.select("segment", "term", "count"))
    item_windows = materialize(_build_query_windows(words, term_counts, window))
    windows = item_windows.groupBy("window").agg(
        F.expr("bit_xor(xxhash64(item_id)) AS item_set")
    )
    windows = Lookup.of(windows.withColumn("term", F.expr("window.terms[0]")))
    queries = windows.join(term_counts, "term", F.col("segment"), "inner").select(
        "segment", "window.*", "item_set"
    )
    postings = posting_lists.unionByName(index.where("term IS NULL AND count > 0"))
    spans = (
        postings.groupBy("segment")
        .cogroup(queries.groupBy("segment"))
        .applyInArrow(
            lambda segment_postings, segment_queries: _search_segment(
                segment_postings, segment_queries, slop
            ),
            f"key {_get_column_type(index, 'key')}, start long, end long, exact boolean, item_set long",
        )
    )
    items = windows.join(
        item_windows.where("item_id IS NOT NULL"), "window", F.col("item_id"), "inner"
    )
    return PassageMatches(
        materialize(spans), items.select("item_set", "item_id").distinct()
    )


def measure_contamination(
    index: DataFrame, passages: PassageMatches, words_per_hit: int = 20
) -> DataFrame:
    """Return (key, doc_id, n_words, n_hit, n_near, item_ids, contaminated) for each indexed row, including duplicates.

    n_hit counts the words covered by exact matches, n_near counts those covered by any match, and item_ids is the
    sorted list of exactly matched items. A document is contaminated if it has hits, at a rate of at least one per
    `words_per_hit` words. Null or empty text has no words, and a text larger than the segment size is still indexed in
    a single segment. Other document columns are ignored regardless of name. Empty input returns no rows.
    """
    exact_matches = passages.spans.where("exact").select("key", "item_set").distinct()
    matched_items = Lookup.of(passages.items).join(
        exact_matches, "item_set", F.col("key"), "inner"
    )
    items_by_doc = matched_items.groupBy("key").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids")
    )
    return (
        _compute_coverage(index, passages.spans, words_per_hit)
        .join(items_by_doc, "key", "left")
        .selectExpr(
            "key",
            "key.doc_id",
            "n_words",
            "n_hit",
            "n_near",
            "nvl(item_ids, array()) AS item_ids",
            "contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags as contaminated and return the rest unchanged."""
    index = build_index(docs)
    coverage = _compute_coverage(
        index, find_passages(index, benchmark, window, slop=0).spans, words_per_hit
    )
    contaminated_keys = as_lookup(
        coverage.where("contaminated").select("key").distinct()
    )
    return unpack_row(
        docs.select(document_key(), pack_row()).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def _compute_coverage(
    index: DataFrame, matches: DataFrame, words_per_hit: int
) -> DataFrame:
    def build_coverage_sql(span_sql: str) -> str:
        return f"""aggregate(sort_array(collect_set({span_sql})), named_struct('words', 0L, 'end', 0L),
            (seen, span) -> named_struct(
                'words', seen.words + greatest(span.end - greatest(span.start, seen.end), 0),
                'end', greatest(span.end, seen.end))).words"""

    coverage = matches.groupBy("key").agg(
        F.expr(
            f"{build_coverage_sql('if(exact, struct(start, `end`), NULL)')} AS n_hit"
        ),
        F.expr(f"{build_coverage_sql('struct(start, `end`)')} AS n_near"),
    )
    return (
        index.where("term IS NULL")
        .selectExpr("key", "count AS n_words")
        .join(coverage, "key", "left")
        .fillna(0, ["n_hit", "n_near"])
        .withColumn(
            "contaminated", F.expr(f"n_hit > 0 AND {words_per_hit} * n_hit >= n_words")
        )
    )


def _index_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_chunks = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], segment_bytes)
    )
    for segment_id, docs in zip(
        count(TaskContext.get().partitionId() << 32), doc_chunks
    ):
        terms, term_ids, doc_lengths = tokenize_words(docs["text"], ASCII_SYMBOLS)
        term_counts = np.bincount(term_ids)
        positions = np.sort(
            (term_ids.astype(np.int64) << 32) + np.arange(len(term_ids))
        ).astype(np.int32)
        gaps = np.diff(positions, prepend=np.int32(0))
        list_starts = sizes_to_offsets(term_counts)[:-1]
        gaps[list_starts] = positions[list_starts]
        doc_starts = to_list_array(
            sizes_to_offsets(doc_lengths)[:-1].astype(np.int32),
            np.ones_like(doc_lengths),
        )
        for columns in (
            (
                terms,
                term_counts,
                to_list_array(gaps, term_counts),
                pa.nulls(len(terms), docs["key"].type),
            ),
            (pa.nulls(len(docs), pa.string()), doc_lengths, doc_starts, docs["key"]),
        ):
            segment_ids = np.full(len(columns[0]), segment_id)
            yield pa.record_batch(
                [segment_ids, *columns], ["segment", "term", "count", "gaps", "key"]
            )


def _build_query_windows(
    words: DataFrame, term_counts: DataFrame, window: int
) -> DataFrame:
    """Return distinct (item_id, window) pairs whose terms are all indexed, with terms and offsets rarest first."""
    frequencies = term_counts.groupBy("term").agg(F.sum("count").alias("frequency"))
    items = (
        words.join(frequencies, "term", "left")
        .groupBy("item_id", "text_hash")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(at, term, coalesce(frequency, 0) AS frequency))) AS words"
            )
        )
    )
    terms_sql = f"""sort_array(transform(sequence(0, least(size(words), {window}) - 1), shift -> named_struct(
        'frequency', words[first + shift].frequency, 'shift', shift, 'term', words[first + shift].term)))"""
    windows_sql = f"explode(transform(sequence(0, greatest(size(words) - {window}, 0)), first -> {terms_sql})) AS slots"
    return (
        items.selectExpr("item_id", windows_sql)
        .where("slots[0].frequency > 0")
        .selectExpr(
            "item_id",
            "named_struct('terms', slots.term, 'offsets', slots.shift) AS window",
        )
        .distinct()
    )


class _IndexSegment:
    """A segment's posting lists as one sorted array of (term ID, position), and its documents in position order."""

    def __init__(self, postings: pa.Table):
        term_rows = postings.filter(pc.field("term").is_valid())
        docs = postings.filter(pc.field("term").is_null())
        self.terms = term_rows["term"].combine_chunks()
        self.counts = term_rows["count"].to_numpy()
        self.firsts = sizes_to_offsets(self.counts)[:-1]
        gap_sums = sizes_to_offsets(flatten_to_numpy(term_rows["gaps"]))
        self.entries = gap_sums[1:] + np.repeat(
            (np.arange(len(term_rows)) << 32) - gap_sums[self.firsts], self.counts
        )
        docs = docs.take(np.argsort(flatten_to_numpy(docs["gaps"])))
        self.keys = docs["key"]
        self.bounds = sizes_to_offsets(docs["count"].to_numpy())

    def occurs(
        self, terms: np.ndarray, docs: np.ndarray, positions: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return whether each term occurs in its document within `slop` words of the given position."""
        low = np.maximum(positions - slop, self.bounds[docs])
        high = np.minimum(positions + slop + 1, self.bounds[docs + 1])
        return np.searchsorted(self.entries, (terms << 32) + low) < np.searchsorted(
            self.entries, (terms << 32) + high
        )

    def match(
        self, windows: np.ndarray, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return the matches for the given windows as a five-row array: window, exact flag, document, start and end."""
        sizes = self.counts[terms[windows, 0]]
        entry_idx = np.arange(sizes.sum()) + np.repeat(
            self.firsts[terms[windows, 0]] - sizes_to_offsets(sizes)[:-1], sizes
        )
        window = np.repeat(windows, sizes)
        anchor = self.entries[entry_idx] & 0xFFFFFFFF
        doc = np.searchsorted(self.bounds, anchor, "right") - 1
        start = anchor - offsets[window, 0]
        is_exact = np.ones(len(window), bool)
        for term_idx in range(1, terms.shape[1]):
            within_slop = self.occurs(
                terms[window, term_idx], doc, start + offsets[window, term_idx], slop
            )
            window = window[within_slop]
            doc = doc[within_slop]
            start = start[within_slop]
            is_exact = is_exact[within_slop]
            is_exact &= self.occurs(
                terms[window, term_idx], doc, start + offsets[window, term_idx], 0
            )
        end = np.minimum(start + offsets.max(axis=1)[window] + 1, self.bounds[doc + 1])
        return np.array(
            [
                window,
                is_exact,
                doc,
                np.maximum(start - self.bounds[doc], 0),
                end - self.bounds[doc],
            ]
        )


def _search_segment(postings: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    segment = _IndexSegment(postings)
    matches = np.empty((5, 0), np.int64)
    # Pad short windows by repeating their last term, so all windows fit in one matrix.
    lengths = pc.list_value_length(queries["terms"]).to_numpy()
    indices = sizes_to_offsets(lengths)[:-1, None] + np.minimum(
        np.arange(lengths.max(initial=1)), lengths[:, None] - 1
    )
    terms = (
        pc.index_in(pc.list_flatten(queries["terms"]), segment.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(int)[indices]
    )
    offsets = flatten_to_numpy(queries["offsets"])[indices]
    item_sets = queries["item_set"].to_numpy()
    candidates = np.flatnonzero((terms >= 0).all(axis=1))
    for chunk in chunk_by_size(
        segment.counts[terms[candidates, 0]], _CANDIDATE_BATCH_SIZE
    ):
        matches = _merge_spans(
            np.hstack(
                [matches, segment.match(candidates[chunk], terms, offsets, slop)]
            ),
            item_sets,
        )
    window, is_exact, doc, start, end = matches
    spans = {"start": start, "end": end, "exact": is_exact.astype(bool)}
    return pa.table(
        {"key": segment.keys.take(doc)} | spans | {"item_set": item_sets[window]}
    )


def _merge_spans(matches: np.ndarray, item_sets: np.ndarray) -> np.ndarray:
    """Merge overlapping matches that have the same document, item set and exact flag."""
    if not matches.size:
        return matches
    group_keys = np.array([item_sets[matches[0]], matches[1], matches[2]])
    order = np.lexsort([matches[3], *group_keys])
    matches = matches[:, order]
    group_keys = group_keys[:, order]
    group_offsets = (
        sizes_to_offsets((group_keys[:, 1:] != group_keys[:, :-1]).any(axis=0)) << 32
    )
    running_max_end = np.maximum.accumulate(group_offsets + matches[4])
    run_starts = np.flatnonzero(
        np.append(True, (group_offsets + matches[3])[1:] > running_max_end[:-1])
    )
    return np.vstack(
        [matches[:4, run_starts], np.maximum.reduceat(matches[4], run_starts)]
    )


def _get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
