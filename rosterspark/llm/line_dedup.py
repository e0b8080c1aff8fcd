"""Deduplicate boilerplate lines across documents, such as menus, notices and signatures.

1. Hash each document's distinct line keys, and use Bloom filters to find candidate duplicates.
2. Shuffle the line text for those candidates only. Each task first keeps just the top few documents
   per key, so even a line that appears in a third of the corpus causes no skew.
3. Use those top-ranked documents to determine exactly whether a key is frequent and which document
   retains it. Drop every candidate line that is not retained.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asc,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    flatten,
    isnull,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from rosterspark.llm.expressions import let, text_or_empty
from rosterspark.llm.repeat_filter import RepeatFilter
from rosterspark.llm.scaling import materialize
from rosterspark.llm.words import iter_chunks
from rosterspark.session import distribute_library

_WHITE_SPACE = " \t\n\v\f\r"
_CANDIDATES_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, hash BIGINT, key BINARY, lines ARRAY<INT>"
)

# Takes a chunk of documents and its line hashes, and returns a mask of candidate duplicates.
_CandidateFilter = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LineSettings:
    """Settings for line deduplication.

    A key of at least ``min_chars`` characters found in at least ``min_docs`` documents is retained
    in only one of them. ``keep`` selects the document with the ``first`` or the ``last`` ID.

    The Bloom filter is broadcast if it fits in ``max_broadcast_bytes`` and queried with a join
    otherwise. Each task builds a filter shard for ``shard_lines`` lines. Neither of these two
    settings affects the result.
    """

    min_chars: int = 20
    min_docs: int = 3
    keep: Literal["first", "last"] = "first"
    max_broadcast_bytes: int = 64 << 20
    shard_lines: int = 32_000_000

    def __post_init__(self):
        if self.min_docs < 2 or self.keep not in ("first", "last"):
            raise ValueError("min_docs must be at least 2, and keep 'first' or 'last'")


def _keyed_lines(texts: pa.Array, min_chars: int) -> pa.Table:
    """Return ``(row, line, key, hash)`` for lines with a key length of at least ``min_chars``."""
    lines = pc.split_pattern(texts, "\n")
    rows = pc.list_parent_indices(lines).to_numpy()
    line_numbers = (np.arange(len(rows)) - lines.offsets.to_numpy()[rows]).astype(
        np.int32
    )
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _WHITE_SPACE))
    keyed = pa.table({"row": rows, "line": line_numbers, "key": keys.cast(pa.binary())})
    keyed = keyed.filter(pc.greater_equal(pc.utf8_length(keys), min_chars))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, keyed["key"].to_numpy()), np.uint64, len(keyed)
    )
    return keyed.append_column("hash", pa.array(hashes.view(np.int64)))


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lines = _keyed_lines(chunk["text"], min_chars)
        distinct_hashes = lines.group_by(["row", "hash"], use_threads=False).aggregate(
            []
        )
        doc_id = pc.take(chunk["doc_id"], distinct_hashes["row"])
        yield from pa.table(
            {"doc_id": doc_id, "hash": distinct_hashes["hash"]}
        ).to_batches()


def _emit_candidates(
    batches: Iterator[pa.RecordBatch], min_chars: int, may_repeat: _CandidateFilter
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lines = _keyed_lines(chunk["text"], min_chars)
        lines = lines.filter(pa.array(may_repeat(chunk, lines["hash"].to_numpy())))
        by_key = lines.group_by(["row", "hash", "key"], use_threads=False)
        groups = by_key.aggregate([("line", "list")])
        doc_cols = {
            name: pc.take(chunk[name], groups["row"])
            for name in ("doc_id", "text_hash")
        }
        candidates = {
            **doc_cols,
            "hash": groups["hash"],
            "key": groups["key"],
            "lines": groups["line_list"],
        }
        yield from pa.table(candidates).to_batches()


def find_candidate_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Return one row per text and possibly duplicated ``key``, with line numbers in ``lines``."""
    spark = docs.sparkSession
    distribute_library(spark)
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    hash_lines = partial(_hash_lines, min_chars=settings.min_chars)
    hashes = materialize(texts.mapInArrow(hash_lines, "doc_id BIGINT, hash BIGINT"))
    repeat_filter = RepeatFilter(hashes, settings.shard_lines)

    if repeat_filter.shape.n_bytes <= settings.max_broadcast_bytes:
        shape = repeat_filter.shape
        bits = spark.sparkContext.broadcast(repeat_filter.bits())

        def may_repeat(_: pa.RecordBatch, line_hashes: np.ndarray) -> np.ndarray:
            return shape.holds(bits.value, line_hashes)

    else:
        by_doc = repeat_filter.suspects("doc_id").groupBy("doc_id")
        texts = texts.join(by_doc.agg(collect_set("hash").alias("suspected")), "doc_id")

        def may_repeat(chunk: pa.RecordBatch, line_hashes: np.ndarray) -> np.ndarray:
            return np.isin(line_hashes, chunk["suspected"].flatten().to_numpy())

    emit_candidates = partial(
        _emit_candidates, min_chars=settings.min_chars, may_repeat=may_repeat
    )
    return texts.withColumn("text_hash", xxhash64("text")).mapInArrow(
        emit_candidates, _CANDIDATES_SCHEMA
    )


def _dropped_lines(candidates: DataFrame, settings: LineSettings) -> DataFrame:
    """Return ``(doc_id, text_hash, dropped_lines)`` for texts with at least one line to drop."""
    key_window = Window.partitionBy("hash", "key")
    doc_order = asc("doc_id") if settings.keep == "first" else desc("doc_id")
    # Spark pushes the rank limit down into each task, before the shuffle.
    ranked = candidates.withColumn(
        "rank", dense_rank().over(key_window.orderBy(doc_order))
    )
    ranked = ranked.filter(col("rank") <= settings.min_docs)
    is_rare = F.max("rank").over(key_window) < settings.min_docs
    retained = ranked.withColumn("is_spared", (col("rank") == 1) | is_rare).filter(
        "is_spared"
    )

    def collect_lines(condition: Column) -> Column:
        return flatten(collect_set(when(condition, col("lines"))))

    columns = ("doc_id", "text_hash", "lines", "is_spared")
    all_candidates = candidates.withColumn("is_spared", lit(False)).select(*columns)
    dropped = array_except(
        collect_lines(~col("is_spared")), collect_lines(col("is_spared"))
    )
    return (
        all_candidates.union(retained.select(*columns))
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(dropped).alias("dropped_lines"))
        .filter("size(dropped_lines) > 0")
    )


def remove_common_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Remove frequent lines, adding ``n_lines`` (the original count) and ``dropped_lines``.

    Lines are split on ``\\n`` and numbered from 0. A line's key is the line with ASCII whitespace
    trimmed and ASCII letters lower-cased. The document that retains a key keeps every occurrence.

    A null or empty text counts as one empty line and is left unchanged. Texts are never truncated.
    Rows sharing a ``doc_id`` count as one document, and all of them are returned. Rows with a null
    ``doc_id`` are neither counted nor modified. Other columns pass through unless their names
    collide with an output column. Empty input gives empty output.
    """
    dropped = materialize(
        _dropped_lines(materialize(find_candidate_lines(docs, settings)), settings)
    )
    keyed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )

    def rebuild_text(lines: Column) -> Column:
        retained = array_except(sequence(lit(0), size(lines) - 1), "dropped_lines")
        return array_join(
            transform(retained, lambda line_number: lines[line_number]), "\n"
        )

    text = col("row.text")
    no_newlines = replace(text, lit("\n"), lit(""))
    updated_columns = {
        "text": when(isnull("dropped_lines"), text).otherwise(
            let(split(text_or_empty(text), "\n"), rebuild_text)
        ),
        "n_lines": zeroifnull(octet_length(text) - octet_length(no_newlines)).cast(
            "long"
        )
        + 1,
        "dropped_lines": coalesce("dropped_lines", array()),
    }
    columns = {name: col("row")[name] for name in docs.columns} | updated_columns
    joined = keyed_docs.join(dropped, ["doc_id", "text_hash"], "left")
    return joined.select([value.alias(name) for name, value in columns.items()])
