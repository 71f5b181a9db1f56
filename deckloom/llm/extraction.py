"""Main-content extraction from web pages by classifying flat text blocks with a decision tree.

The features are the word count and link density of each block and of the blocks before, after and beside it, plus a few
simple tag properties. The tree alone classifies blocks, with no hand-written rules. Pages are split in Python, and the
tree is evaluated as SQL over each page's array of blocks, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from deckloom.functions.draws import DEFAULT_SEED
from deckloom.llm.batches import chunk_texts
from deckloom.llm.blocks import BLOCK_SCHEMA, Block, extract_text_blocks
from deckloom.llm.corpus import sql_let, unpack_row, pack_row
from deckloom.llm.trees import tree_sql
from deckloom.operators.reuse import materialize

_NEIGHBOUR_FEATURES = ("words", "link_density", "heading", "prose", "levels_down")
# Quantize these features, since finer resolution would only let the tree overfit the training data.
_QUANTIZATION_SQL = {"words": "least({}, 30)", "link_density": "round({}, 1)"}
# SQL expressions for the features of `blocks[at]`. A missing neighbour at either end of a page defaults to zeros.
FEATURES = {
    prefix
    + name: _QUANTIZATION_SQL.get(name, "{}").format(
        f"coalesce(double(get(blocks, {index_sql}).{name}), 0)"
    )
    for prefix, index_sql in (("", "at"), ("previous_", "at - 1"), ("next_", "at + 1"))
    for name in (_NEIGHBOUR_FEATURES if prefix else Block._fields[1:])
}
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class TextExtractor:
    """A fitted decision tree, stored as a SQL expression that returns 1 if `blocks[at]` is main content."""

    tree: str

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add a `text` column with the main-content blocks of `html`, in page order, joined by two newlines.

        Null, empty and boilerplate-only pages get an empty string. Malformed HTML is parsed on a best-effort basis.
        Rows are processed independently, so duplicates and nulls in other columns have no effect, and empty input returns
        no rows. Each page is parsed in full by one task, regardless of length. Only a column named `text` is overwritten.
        """
        text_sql = sql_let(
            f"array_join(filter(blocks, (block, at) -> {self.tree} = 1).text, '\\n\\n')",
            blocks="found",
        )
        return unpack_row(
            pages_df.select(pack_row(), page_blocks("html").alias("found")),
            text=text_sql,
        )


def page_blocks(html: Column | str) -> Column:
    """Parse HTML into an array of text block structs. Null is treated as an empty page."""
    return_type = ArrayType(StructType.fromDDL(BLOCK_SCHEMA))

    @F.arrow_udf(return_type)
    def parse_pages(pages: pa.Array) -> pa.Array:
        def parse_chunk(chunk: slice) -> pa.Array:
            return pa.array(
                [extract_text_blocks(page or "") for page in pages[chunk].to_pylist()],
                to_arrow_type(return_type),
            )

        return pa.concat_arrays(
            [parse_chunk(chunk) for chunk in chunk_texts(pages, _CHUNK_BYTES)]
        )

    return parse_pages(html)


def extract_page_blocks(pages_df: DataFrame) -> DataFrame:
    """Return one row per page block with its text and features. Add an `is_main` label to train an extractor."""
    fields_sql = ", ".join(f"'{name}', {expr}" for name, expr in FEATURES.items())
    blocks_df = pages_df.select(page_blocks("html").alias("blocks"))
    return blocks_df.selectExpr(
        f"inline(transform(blocks, (block, at) -> named_struct('text', block.text, {fields_sql})))"
    )


def fit_extractor(
    labelled_df: DataFrame,
    max_depth: int = 14,
    min_leaf_size: int = 8,
    features: Sequence[str] = tuple(FEATURES),
) -> TextExtractor:
    """Fit on `extract_page_blocks` rows with a boolean `is_main`, ignoring null labels. With no labels, all text is kept."""
    train_df = labelled_df.where("is_main IS NOT NULL").select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("is_main").cast("int").alias("label"),
    )
    train_df = materialize(train_df)
    if train_df.isEmpty():
        return TextExtractor("1")
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_size,
        impurity="entropy",
        seed=DEFAULT_SEED,
    )
    return TextExtractor(
        tree_sql(estimator.fit(train_df), [FEATURES[name] for name in features])
    )
