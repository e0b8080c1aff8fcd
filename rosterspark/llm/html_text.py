"""Extract the main text of web pages using shallow features (Kohlschütter et al., 2010).

Each page is segmented into flat text blocks. A decision tree classifies each block using the word
count and link density of the block, its neighbours and its siblings, plus hints from the enclosing
markup. The tree is trained on labelled pages, many with uninformative or misleading markup. Only
segmentation and block metrics run in Python. Neighbour lookups, tree evaluation and concatenation
are Spark expressions within the page's row, so no shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from rosterspark.llm.decision_tree import Split, tree_to_sql, fit_tree
from rosterspark.llm.expressions import optimizer_barrier
from rosterspark.llm.html_blocks import Block, text_blocks
from rosterspark.llm.page_examples import CONTENT_MARK, example_page
from rosterspark.llm.words import chunk_slices
from rosterspark.session import distribute_library

_BLOCK_METRICS = Block._fields[1:]
_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), **dict.fromkeys(_BLOCK_METRICS, pa.float32())})
)

# SQL expression for each feature of the ``block`` at index ``i`` in the ``text`` array.
_FEATURES = {name: f"block.{name}" for name in _BLOCK_METRICS} | {
    f"{side}_{name}": f"coalesce(get(text, i + {offset}).{name}, 0F)"
    for side, offset in (("previous", -1), ("next", 1))
    for name in ("n_words", "link_density")
}

# Monotonic constraints: higher values can only favour content (positive) or boilerplate (negative).
_POSITIVE_FEATURES = """n_words sibling_words sibling_share enclosing_share likeness container_headline
    column_share column_headline"""
_NEGATIVE_FEATURES = (
    "link_density sibling_link_density furniture_claim suspicion controls_per_word"
)
_MONOTONIC_CONSTRAINTS = dict.fromkeys(_POSITIVE_FEATURES.split(), 1) | dict.fromkeys(
    _NEGATIVE_FEATURES.split(), -1
)


def _segment_chunk(pages: pa.Array) -> pa.Array:
    segmented = map(text_blocks, pages.fill_null("").to_pylist())
    return pa.array(
        [
            [(text, *map(float, metrics)) for text, *metrics in page]
            for page in segmented
        ],
        _BLOCKS_TYPE,
    )


def _segment_pages(pages: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_segment_chunk(pages[rows]) for rows in chunk_slices(pages)]
    )


def page_blocks(pages: DataFrame) -> Column:
    """Return an array column of the text blocks in each page's ``html``, in document order."""
    distribute_library(pages.sparkSession)
    return optimizer_barrier(
        arrow_udf(_segment_pages, from_arrow_type(_BLOCKS_TYPE))(pages["html"])
    )


def _example_pages(seeds: pa.Array) -> pa.Array:
    return pa.array(map(example_page, seeds.to_pylist()), pa.string())


def labelled_pages(spark: SparkSession, n_pages: int = 7_000) -> DataFrame:
    """Generate synthetic pages with their main text labelled."""
    distribute_library(spark)
    return spark.range(n_pages).select(
        arrow_udf(_example_pages, "string")("id").alias("html")
    )


def labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return the features and ``is_content`` label of each block in the labelled pages."""
    fields = [f"{feature} AS {name}" for name, feature in _FEATURES.items()]
    row_sql = f"struct({', '.join(fields)}, startswith(block.text, '{CONTENT_MARK}') AS is_content)"
    segmented = pages.select(page_blocks(pages).alias("text"))
    return segmented.selectExpr(f"inline(transform(text, (block, i) -> {row_sql}))")


def fit_block_tree(pages: DataFrame, max_blocks: int = 100_000) -> Split | bool:
    """Train the main text classifier on at most ``max_blocks`` blocks from labelled pages."""
    return fit_tree(
        labelled_blocks(pages),
        "is_content",
        _MONOTONIC_CONSTRAINTS,
        max_rows=max_blocks,
    )


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Add a ``text`` column with the content blocks of each page's full ``html``, one per line.

    If ``tree`` is omitted, one is trained on ``labelled_pages``. A null or empty page, or one with
    no main text, yields an empty string. Malformed markup is parsed on a best-effort basis, and
    runtime is linear in page length. Rows are independent, so duplicate rows get the same text and
    empty input gives empty output. An existing ``text`` column is replaced; others pass through.
    """
    if tree is None:
        tree = fit_block_tree(labelled_pages(pages.sparkSession))
    content_blocks = expr(f"filter(text, (block, i) -> {tree_to_sql(tree, _FEATURES)})")
    segmented = pages.withColumn("text", page_blocks(pages))
    return segmented.withColumn(
        "text", optimizer_barrier(array_join(content_blocks["text"], "\n"))
    )
