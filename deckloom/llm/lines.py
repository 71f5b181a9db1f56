"""Removing lines that repeat across documents, in built-in functions only.

Lines travel as 128-bit hashes. They are partitioned by range and sorted by document and position, so that the first
row of each hash names the document that keeps it. The decision comes back as one small bitmap per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckloom.llm.corpus import ascii_lower, document_key, sql_let, unpack_row, pack_row
from deckloom.operators.reuse import (
    materialize,
    materialize_and_check_size,
    evaluate_once,
)
from deckloom.operators.skew import find_skewed_keys

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def dedup_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5, counts: bool = True
) -> DataFrame:
    """Every row with its repeated lines taken out of `text`: `keep_bitmaps`, then `apply_bitmaps`.

    Every line of a text of any length counts, and an empty table stays empty. Other columns stay, unless they are
    named like a result.
    """
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars, min_documents), counts
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """`dedup_lines` without the counts, for a corpus that is written back.

    If the hashed keys of the documents that lose a line are few enough to broadcast, only those documents are shuffled.
    """
    bitmaps = materialize(build_keep_bitmaps(docs, min_chars, min_documents))
    marks, is_small = materialize_and_check_size(
        bitmaps.select(F.xxhash64("key").alias("mark"))
    )
    if not is_small:
        return apply_bitmaps(docs, bitmaps, counts=False)
    rows = docs.select(document_key(), pack_row()).withColumn("mark", F.xxhash64("key"))
    changing, others = (
        unpack_row(rows.join(F.broadcast(marks), "mark", how))
        for how in ("left_semi", "left_anti")
    )
    return apply_bitmaps(changing, bitmaps, counts=False).union(others)


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """(key, keep) for each document that loses a line.

    Lines end at line feeds and are compared without ASCII white space at their ends and with A-Z lower-cased. One
    of at least `min_chars` code points that is in at least `min_documents` documents stays only in that with the
    largest doc_id, as often as it is there. Rows with one doc_id are one document, and null is the smallest id.

    `keep` maps n to the 64 bits of lines 64n to 64n + 63, lowest first, and leaves out words that are all ones.
    """
    lines = _add_first_occurrences(_hash_lines(docs, min_chars))
    return (
        lines.where(f"documents >= {min_documents} AND NOT key.doc_id <=> keeper")
        .groupBy("key", F.expr("shiftright(position, 6) AS word"))
        .agg(F.expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
        .groupBy("key")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(word, bits)))) AS keep"
            )
        )
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, counts: bool = True
) -> DataFrame:
    """Rewrite every row's `text` by the bitmaps. With `counts`, add n_lines (before dropping) and n_dropped.

    A null or empty text is one empty line and stays as it is. A text that loses every line becomes empty.
    """
    kept_in_word = sql_let(
        "filter(sequence(64 * word, least(64 * word + 63, size(lines) - 1)), at -> getbit(bits, at % 64) = 1)",
        bits="coalesce(keep[word], -1L)",
    )
    outcome = sql_let(
        """named_struct('text', array_join(transform(kept, at -> lines[at]), '\\n'),
            'n_lines', size(lines), 'n_dropped', size(lines) - size(kept))""",
        kept=f"flatten(transform(sequence(0, shiftright(size(lines) - 1, 6)), word -> {kept_in_word}))",
    )
    outcome = sql_let(
        f"if(keep IS NULL, named_struct('text', row.text, 'n_lines', size(lines), 'n_dropped', 0), {outcome})",
        lines="split(coalesce(row.text, ''), '\\n')",
    )
    # Hashing the bitmaps spares sorting the texts.
    joined = docs.select(document_key(), pack_row()).join(
        bitmaps.hint("shuffle_hash"), "key", "left"
    )
    added = {
        name: f"bigint(outcome.{name})" for name in ("n_lines", "n_dropped") if counts
    }
    return unpack_row(
        joined.select("row", evaluate_once(F.expr(outcome)).alias("outcome")),
        text="outcome.text",
        **added,
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(_WHITE_SPACE)),
    )
    return materialize(
        docs.select(document_key(), "text")
        .select("key", F.posexplode(lines).alias("position", "line"))
        .where(F.length("line") >= min_chars)
        .withColumn("line", F.expr(ascii_lower("line")))
        .selectExpr(
            "named_struct('high', xxhash64(line), 'low', xxhash64(1, line)) AS hash",
            "key",
            "position",
        )
    )


def _add_first_occurrences(lines: DataFrame) -> DataFrame:
    """Add to each line its number of documents and the doc_id that keeps it.

    A hash too frequent for one range is cut into slices. A slice does not see the others, so its two figures are
    corrected by totals, of which there are as few as there are heavy keys.
    """
    heavy = find_skewed_keys(lines, "hash").withColumnRenamed("heavy_key", "hash")
    totals = (
        lines.join(heavy, "hash")
        .groupBy("hash", "slices")
        .agg(
            F.expr("count(DISTINCT struct(key.doc_id)) AS all_documents"),
            F.expr("max(key.doc_id) AS largest_id"),
        )
    )
    order = (F.desc("doc_id"), "position")
    stream = (
        lines.join(F.broadcast(materialize(totals)), "hash", "left")
        .withColumn(
            "slice", F.expr("int(pmod(xxhash64(key, position), coalesce(slices, 1)))")
        )
        .repartitionByRange("hash", "slice")
        .withColumn("doc_id", F.col("key.doc_id"))
        .sortWithinPartitions("hash", "slice", *order)
    )
    run = Window.partitionBy("hash", "slice")
    whole_run = run.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return stream.withColumn(
        "nth_document", F.dense_rank().over(run.orderBy(order[0]))
    ).select(
        "key",
        "position",
        F.greatest("all_documents", F.max("nth_document").over(whole_run)).alias(
            "documents"
        ),
        F.greatest("largest_id", F.first("doc_id").over(whole_run)).alias("keeper"),
    )
