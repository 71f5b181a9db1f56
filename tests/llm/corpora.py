"""Small test corpora. All texts, addresses and numbers are synthetic."""

import hashlib
import math
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}
# Added to every table to test for name collisions with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "hash",
    "node",
    "words",
    "size",
    "score",
    "spans",
    "N_LINES",
    "keep",
    "a.b",
)
CONFLICTING_COLUMNS += ("source_size", "target")

FOOTER = "All rights are reserved by the people of Exampleton."
PASSAGE = " ".join(f"leak{i}" for i in range(20))
LONG_TEXT = "\n".join(
    f"line {i} of a very long text, with w{i % 977} in it" for i in range(30_000)
)


def rows(table, *values):
    return [
        dict.fromkeys(SCHEMAS[table]) | dict(zip(SCHEMAS[table], row)) for row in values
    ]


EDGE_CASE_ROWS = {
    "documents": rows(
        "documents",
        (1000, None, "en", "src0"),
        (1001, "", None, None),
        (1002, " \t\r\n\x0b\x0c", "de", "src1"),
        (1003, "12 34 !?", "fr", "Ünicode"),
        (1004, "One", "en", None),
        (1005, "Two Words", "en", "😀"),
        (1006, "ÉCOLE école İi ẞ 😀 x\x00y z", "fr", "～"),
        (1007, LONG_TEXT + "\n" + FOOTER, None, "src2"),
        (1008, f"{FOOTER}\nown line\n  {FOOTER.upper()}\r\n", "en", "src3"),
        (1009, FOOTER, "en", "src3"),
        (1010, f"{PASSAGE.upper().replace(' ', ', ')}\n{FOOTER}", None, "src4"),
        (1010, f"{PASSAGE.upper().replace(' ', ', ')}\n{FOOTER}", None, "src4"),
        (1011, f"{FOOTER}\n{FOOTER}", None, "src4"),
        (1011, "the same id with a short item", None, "src4"),
        (None, f"a text without an id\n{FOOTER}", None, "src5"),
        (None, None, None, None),
        (-5, "a a a a a a a a a a a a a a a a a a a a", None, "empty"),
    ),
    "labels": rows(
        "labels",
        (None, 1, 1),
        (1000, None, None),
        (1004, 1, 0),
        (1004, 0, 0),
        (99999, 0, 1),
    ),
    "benchmark": rows(
        "benchmark",
        (900, PASSAGE),
        (900, PASSAGE),
        (1100, PASSAGE + " more"),
        (901, "Short item"),
        (902, None),
        (903, "?!"),
        (904, "a " * 14),
        (None, "without an id"),
    ),
    "pages": rows(
        "pages",
        (1000, None, None),
        (1001, "u", ""),
        (None, "u", "<article><p>Twice.</p></article>"),
        (None, "u", "<article><p>Twice.</p></article>"),
        (1002, "u", "<article>" + "<p>Many words here." * 20_000 + "</article>"),
    ),
    "embeddings": rows(
        "embeddings",
        (1000, None),
        (1001, []),
        (1002, [0.0] * 64),
        (1003, [0.0] * 64),
        (1004, [None] + [1.0] * 63),
        (1005, [math.nan] + [1.0] * 63),
        (1006, [math.inf] + [1.0] * 63),
        (1007, [1.0] * 64),
        (1007, [1.0] * 64),
        (1008, [3e30] * 64),
        (None, [1.1] + [1.0] * 63),
        (None, None),
        (1009, [1.0, 2.0, 3.0]),
        (1010, [1.0, 2.0, 3.01]),
    ),
}


def write_corpus(folder, **tables):
    """Write each input table to `folder` as three Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["own"] * len(table), pa.string())
            )
        path = Path(folder, f"{name}.parquet")
        path.mkdir(parents=True)
        rows_per_file = len(table) // 3 + 1
        for part in range(3):
            pq.write_table(
                table.slice(min(part * rows_per_file, len(table)), rows_per_file),
                path / f"{part}.parquet",
            )
    return str(folder)


def documents(spark, texts):
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def find_component_ids(ids, edges):
    """Return the smallest non-null ID in each node's connected component. Edges are pairs of indices into `ids`."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            for node in smaller:
                components[node] = larger
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
