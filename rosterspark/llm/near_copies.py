"""Count similarity links in large near-duplicate families without pairwise text comparison.

A family's pivot is the set of n-grams found in the majority of a small sample of its members. Each
member is delta-encoded against the pivot as its missing n-grams plus any extra n-grams shared with
another member. The overlap of two members is then the pivot size, minus the n-grams missing from
each, plus the overlap of their deltas.

1. Members with the same size and delta, such as pages generated from one template, are grouped
   into a single ``shape``.
2. Two shapes meet the similarity threshold if and only if the sum of their costs is at most the
   overlap of their deltas. Shapes are partitioned into blocks by cost, and min/max cost bounds
   classify most block pairs as fully linked or fully unlinked.
3. The remaining block pairs are verified using their deltas, a few integers per shape.

No text is replicated, and the result matches all-pairs verification regardless of the pivot.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from rosterspark.functions.lists import elements
from rosterspark.llm.minhash import ngram_sets, intersection_sizes
from rosterspark.llm.scaling import salted_join_groups, materialize, shuffle_partitions
from rosterspark.llm.words import iter_chunks
from rosterspark.operators.ordered import (
    BLOCK_COLUMNS,
    split_large_groups,
    sum_preceding,
    with_window_columns,
)

FOREST_SCHEMA = "doc_id BIGINT, root BIGINT, n_links BIGINT"

_PIVOT_SAMPLE_SIZE = 15
# Costs are floating-point, so block pairs within this tolerance of a bound are verified explicitly.
_EPSILON = 1e-6


def _compute_pivot(sample: pa.Table, n: int) -> pa.Table:
    all_ngrams = np.concatenate(ngram_sets(sample["text"].combine_chunks(), n)).view(
        np.int64
    )
    ngrams, doc_freq = np.unique(all_ngrams, return_counts=True)
    pivot = pa.array([ngrams[2 * doc_freq > len(sample)]])
    return sample.select(["family", "family_size"])[:1].append_column("pivot", pivot)


def _subtract_pivot(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = [ngrams.view(np.int64) for ngrams in ngram_sets(chunk["text"], n)]
        pivots = [pivot.values.to_numpy() for pivot in chunk["pivot"]]
        set_difference = partial(np.setdiff1d, assume_unique=True)
        yield (
            chunk.select(["family", "doc_id", "copies", "n_ngrams"])
            .append_column("lacking", pa.array(map(set_difference, pivots, sets)))
            .append_column("extra", pa.array(map(set_difference, sets, pivots)))
        )


def _delta_encode(members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Replace each member's text with its ``difference`` from the pivot.

    Members with too many unshared n-grams to reach the threshold are dropped.
    """
    sample_rank = row_number().over(
        Window.partitionBy("family").orderBy(xxhash64("doc_id"))
    )
    sample = members.withColumn("lot", sample_rank).filter(
        col("lot") <= _PIVOT_SAMPLE_SIZE
    )
    pivots = sample.groupBy("family").applyInArrow(
        lambda group: _compute_pivot(group, n),
        "family BIGINT, family_size BIGINT, pivot ARRAY<BIGINT>",
    )
    members = members.drop("family_size")
    deltas = materialize(
        salted_join_groups(
            members, materialize(pivots), ["family"], "family_size", "doc_id"
        ).mapInArrow(
            partial(_subtract_pivot, n=n),
            """family BIGINT, doc_id BIGINT, copies BIGINT, n_ngrams BIGINT,
               lacking ARRAY<BIGINT>, extra ARRAY<BIGINT>""",
        )
    )
    unshared_ngrams = (
        deltas.select("family", "doc_id", explode("extra").alias("ngram"))
        .groupBy("family", "ngram")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy("doc_id")
        .agg(collect_list("ngram").alias("private"))
    )
    return (
        deltas.join(unshared_ngrams, "doc_id", "left")
        .withColumn("private", elements("private"))
        .filter(expr("(n_ngrams - size(private)) / n_ngrams") >= threshold)
        .selectExpr(
            *("family", "doc_id", "copies", "n_ngrams"),
            "n_ngrams + size(lacking) - size(extra) AS n_pivot",
            "size(lacking) AS n_lacking",
            "sort_array(lacking || array_except(extra, private)) AS difference",
        )
    )


def _group_by_shape(
    encoded: DataFrame, threshold: float, block_shapes: int, block_ngrams: int
) -> DataFrame:
    """Return one row per ``shape`` with its lowest ``doc_id``, its ``cost`` and its ``block``."""
    group_columns = encoded.drop("doc_id", "copies").columns
    delta_size = F.size("difference")
    overlap = expr("n_pivot - 2 * n_lacking") + delta_size
    shapes = encoded.groupBy(*group_columns).agg(
        F.min("doc_id").alias("doc_id"),
        F.sum("copies").alias("weight"),
        count("*").alias("n_members"),
        delta_size.alias("n_different"),
        (overlap / (2 * col("n_ngrams") - overlap) >= threshold).alias("links_itself"),
        expr(
            f"n_lacking + {threshold / (1 + threshold)}D * n_ngrams - n_pivot / 2 AS cost"
        ),
    )
    padded_size = greatest("n_different", lit(max(block_ngrams // block_shapes, 1)))
    order_by = ["cost", "doc_id"]
    partitioned = split_large_groups(materialize(shapes), ["family"], order_by)
    with_offsets = with_window_columns(
        partitioned, ["family"], order_by, block=sum_preceding(padded_size)
    ).drop(*BLOCK_COLUMNS)
    return with_offsets.withColumn("block", expr(f"block DIV {block_ngrams}"))


def _block_pairs(shapes: DataFrame) -> DataFrame:
    """Return candidate block pairs per family. ``is_sure`` marks those known to be fully linked."""
    blocks = shapes.groupBy("family", "block").agg(
        F.min("cost").alias("cheapest"),
        F.max("cost").alias("dearest"),
        F.max("n_different").alias("n_different"),
        F.sum("weight").alias("weight"),
        F.min("doc_id").alias("doc_id"),
    )
    last_block = F.max("block").over(Window.partitionBy("family")).alias("last")
    other_blocks = blocks.select("family", "block", struct("*").alias("other"))
    max_overlap = "least(own.n_different, other.n_different)"
    return (
        blocks.select("family", struct("*").alias("own"), last_block)
        .repartition(shuffle_partitions(shapes.sparkSession))
        .withColumn("block", expr("explode(sequence(0, last))"))
        .join(other_blocks, ["family", "block"])
        .filter(f"own.cheapest + other.cheapest <= {max_overlap} + {_EPSILON}")
        .selectExpr(
            "family",
            "own.block",
            "other",
            f"own.dearest + other.dearest < -{_EPSILON} AS is_sure",
        )
    )


def _component_roots(
    adjacency: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the ID of the first row in its connected component."""
    row_root = ids.copy()
    column_root = np.zeros(adjacency.shape[1], np.int64)
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        rows = np.flatnonzero(unvisited_rows)[:1]
        root = ids[rows[0]]
        while len(rows):
            columns = adjacency[rows].any(axis=0) & unvisited_columns
            row_root[rows], column_root[columns] = root, root
            unvisited_rows[rows], unvisited_columns[columns] = False, False
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
    return row_root, column_root


def _verify_blocks(shapes: pa.Table, threshold: float) -> pa.Table:
    """Verify shape pairs across two blocks, or within one, and return the forest of their links."""
    shapes = shapes.sort_by("doc_id")
    names = ("block", "doc_id", "weight", "n_ngrams", "n_lacking", "n_pivot")
    block, ids, weight, size, n_missing, n_pivot = (
        shapes[name].to_numpy() for name in names
    )
    left = np.flatnonzero(block == block.min())
    right = np.flatnonzero(block == block.max())
    deltas = [delta.values.to_numpy() for delta in shapes["difference"]]
    overlap = intersection_sizes(deltas, left, right)
    overlap += (n_pivot - n_missing)[left, None]
    overlap -= n_missing[right]
    adjacency = overlap / (size[left, None] + size[right] - overlap) >= threshold

    left_degree = np.einsum("ij,j->i", adjacency, weight[right])
    right_degree = np.einsum("ij,i->j", adjacency, weight[left]) * (
        block.min() < block.max()
    )
    forest = {
        "doc_id": ids[np.append(left, right)],
        "root": np.append(*_component_roots(adjacency, ids[left])),
        "n_links": np.append(left_degree, right_degree),
    }
    return pa.table(forest).filter(
        np.append(adjacency.any(axis=1), adjacency.any(axis=0))
    )


def _shape_forest(shapes: DataFrame, threshold: float) -> DataFrame:
    """Compute each shape's links. A self-linked shape's count includes its own full weight."""
    pairs = materialize(_block_pairs(shapes))
    # Any block with a guaranteed link also links to the lowest-cost block, which connects them all.
    min_cost_root = min_by("other.doc_id", "other.block")
    guaranteed_links = (
        pairs.filter("is_sure")
        .groupBy("family", "block")
        .agg(min_cost_root.alias("root"), F.sum("other.weight").alias("n_links"))
    )
    pair_key = (
        "least(block, other.block) AS low",
        "greatest(block, other.block) AS high",
    )
    candidates = pairs.filter("NOT is_sure").selectExpr("family", "block", *pair_key)
    verified = (
        shapes.drop("shape", "n_members", "n_different", "links_itself", "cost")
        .join(candidates, ["family", "block"])
        .repartition(shuffle_partitions(shapes.sparkSession), "family", "low", "high")
        .groupBy("family", "low", "high")
        .applyInArrow(lambda group: _verify_blocks(group, threshold), FOREST_SCHEMA)
    )
    return verified.union(
        shapes.join(guaranteed_links, ["family", "block"]).select(verified.columns)
    )


def family_forest(
    members: DataFrame, n: int, threshold: float, block_shapes: int, block_ngrams: int
) -> DataFrame:
    """Return ``(doc_id, root, n_links)`` edges that preserve each family's connected components.

    ``members`` must be materialized and contain ``family``, ``family_size``, ``doc_id``,
    ``copies``, ``n_ngrams`` and ``text``. A member's ``n_links`` values sum to the total ``copies``
    of the other members it is linked to.
    """
    shape_key = struct("family", "n_ngrams", "difference").cast("string")
    encoded = materialize(
        _delta_encode(members, n, threshold).withColumn("shape", sha2(shape_key, 256))
    )
    shapes = materialize(
        _group_by_shape(encoded, threshold, block_shapes, block_ngrams)
    )
    forest = materialize(_shape_forest(shapes, threshold))
    totals = forest.groupBy("doc_id").agg(
        F.min("root").alias("root"), F.sum("n_links").alias("total")
    )
    linked_shapes = shapes.join(totals, "doc_id").selectExpr(
        "shape", "root", "n_members", "links_itself", "total"
    )
    member_links = salted_join_groups(
        encoded, materialize(linked_shapes), ["shape"], "n_members", "doc_id"
    ).selectExpr("doc_id", "root", "total - if(links_itself, copies, 0) AS n_links")
    return member_links.union(forest.withColumn("n_links", lit(0)))
