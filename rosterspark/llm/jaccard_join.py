"""Join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Documents are deduplicated to one representative per n-gram set, so copies add no comparisons.
2. Representatives are shuffled on their band hashes, without their texts, to find shared buckets.
3. Buckets with the same minimum ``doc_id`` are merged into a candidate group (``circle``), so near
   duplicates, which collide in most bands, are shuffled only a few times. Each pair is assigned to
   the group of its first shared bucket. A document's group memberships are stored in ``seats``.
4. Candidate pairs are verified on their full n-gram sets. Large groups are split into blocks, and
   each pair of blocks forms a tile, so no task has to hold a whole group. For clustering, a tile
   emits link counts and a spanning forest rather than its pairs.
5. To count links, members of hot buckets are grouped into families. ``near_copies`` handles pairs
   within a family without replicating text, so tiles only verify a group's remaining pairs.

A text with fewer than ``n`` words is a single n-gram. A very long text is not truncated and fills a
block on its own. Null and blank texts, and rows with a null ``doc_id``, match nothing. Rows that
share a ``doc_id`` are treated as one document, using the text with the lowest hash. Other columns
are ignored, and empty input gives an empty result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import blake2b
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from rosterspark.llm.minhash import Banding, jaccard_matrix, ngram_sets
from rosterspark.llm.near_copies import FOREST_SCHEMA, family_forest
from rosterspark.llm.scaling import salted_join_groups, materialize, shuffle_partitions
from rosterspark.llm.words import iter_chunks
from rosterspark.operators.graphs import connected_components
from rosterspark.session import distribute_library

_SIGNATURES_SCHEMA = "doc_id BIGINT, text_hash BIGINT, digest BINARY, n_ngrams BIGINT, bands ARRAY<BIGINT>"
_TILE_KEY = ("circle", "low_block", "high_block")
_OUTPUT_BATCH_SIZE = 10_000
# A bucket is hot (``is_crowded``) if fewer than this many buckets of its size fit in a block.
_CROWDS_PER_BLOCK = 8


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking documents with an ``n``-gram similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. A block holds up to ``block_ngrams`` n-grams, from at most
    ``block_docs`` documents or ``block_shapes`` diffs against a pivot. These three limits only
    affect how the work is partitioned.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_docs: int = 512
    block_shapes: int = 2048
    block_ngrams: int = 500_000

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


class _Member(NamedTuple):
    tile: tuple
    doc_id: int
    block: int
    copies: int
    class_id: int
    due_bands: list[int]
    bands: np.ndarray
    ngrams: np.ndarray


class _Links(NamedTuple):
    """The verified links of a tile: ``left`` and ``right`` index its ``doc_id`` and ``copies``."""

    doc_id: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], n: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = ngram_sets(chunk["text"], n)
        chunk = chunk.drop_columns("text").filter([len(ngrams) > 0 for ngrams in sets])
        if sets := [ngrams for ngrams in sets if len(ngrams)]:
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "digest": [
                        blake2b(ngrams, digest_size=16).digest() for ngrams in sets
                    ],
                    "n_ngrams": [len(ngrams) for ngrams in sets],
                    "bands": list(banding.hashes(sets)),
                }
            )


def _iter_members(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[_Member]:
    for chunk in iter_chunks(batches):
        tile_keys = zip(*(chunk[name].to_pylist() for name in _TILE_KEY))
        values = (chunk[name].to_pylist() for name in _Member._fields[1:-2])
        bands = chunk["bands"].flatten().to_numpy().reshape(len(chunk), -1).copy()
        yield from map(_Member, tile_keys, *values, bands, ngram_sets(chunk["text"], n))


def _verify_tile(members: list[_Member], threshold: float) -> _Links | None:
    _, low_block, high_block = members[0].tile
    _, *columns, assigned_bands, bands, ngrams = zip(*members)
    doc_id, block, copies, class_id, bands = map(np.array, (*columns, bands))
    is_assigned_band = np.zeros(bands.shape, bool)
    for flags, band_indices in zip(is_assigned_band, assigned_bands):
        flags[band_indices] = True
    left = np.flatnonzero(block == low_block)
    right = np.flatnonzero(block == high_block)
    collisions = bands[left, None, :] == bands[None, right, :]
    is_candidate = (
        collisions.any(axis=2)
        & is_assigned_band[left[:, None], collisions.argmax(axis=2)]
    )
    is_candidate &= class_id[left, None] != class_id[right]
    if low_block == high_block:
        is_candidate &= left[:, None] < right
    if not is_candidate.any():
        return None
    jaccard = jaccard_matrix(list(ngrams), left, right)
    row, column = np.nonzero(is_candidate & (jaccard >= threshold))
    return _Links(doc_id, copies, left[row], right[column], jaccard[row, column])


def _as_pairs(links: _Links) -> dict[str, np.ndarray]:
    a = links.doc_id[links.left]
    b = links.doc_id[links.right]
    return {
        "left_id": np.minimum(a, b),
        "right_id": np.maximum(a, b),
        "jaccard": links.jaccard,
    }


def _as_forest(links: _Links) -> dict[str, np.ndarray]:
    """Return each linked member with its root (lowest connected id in the tile) and link count."""
    src = np.append(links.left, links.right)
    dst = np.append(links.right, links.left)
    root = links.doc_id.copy()
    while (root[dst] < root[src]).any():
        np.minimum.at(root, src, root[dst])
    n_links = np.bincount(src, links.copies[dst], len(root)).astype(np.int64)
    is_linked = n_links > 0
    return {
        "doc_id": links.doc_id[is_linked],
        "root": root[is_linked],
        "n_links": n_links[is_linked],
    }


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], settings: JaccardSettings, report: Callable
) -> Iterator[pa.RecordBatch]:
    pending, n_pending = [], 0
    for _, members in groupby(
        _iter_members(batches, settings.n), key=lambda member: member.tile
    ):
        links = _verify_tile(list(members), settings.threshold)
        if links and len(links.left):
            pending.append(pa.record_batch(report(links)))
            n_pending += len(pending[-1])
        if n_pending >= _OUTPUT_BATCH_SIZE:
            yield pa.concat_batches(pending)
            pending, n_pending = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _label_components(edges: DataFrame) -> DataFrame:
    """Map ``(doc_id, root)`` edges to ``(doc_id, class_id)``: each node's lowest connected id."""
    distinct_edges = (
        edges.filter("doc_id != root").selectExpr("root AS a", "doc_id AS b").distinct()
    )
    nodes = materialize(connected_components(distinct_edges))
    components = nodes.groupBy("component").agg(
        F.min("node").alias("class_id"), count("*").alias("n_nodes")
    )
    labelled = salted_join_groups(nodes, components, ["component"], "n_nodes", "node")
    return labelled.selectExpr("node AS doc_id", "class_id")


def _with_classes(memberships: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign memberships to ``(doc_id, class_id)`` clusters, within which pairs are skipped."""
    joined = memberships.drop("class_id").join(clusters, "doc_id", "left")
    return materialize(joined.withColumn("class_id", coalesce("class_id", "doc_id")))


def _in_families(seated: DataFrame) -> DataFrame:
    """Return the documents in hot buckets, with their ``family`` and ``family_size``.

    A document's ``home`` is the lowest candidate group id among its hot buckets, and its family is
    the lowest ``home`` among that group's members. This lets near duplicates that miss the lowest
    group by chance still join the same family.
    """
    hot_group_ids = F.filter("seats", lambda membership: membership["is_crowded"])[
        "circle"
    ]
    members = seated.withColumn("home", array_min(hot_group_ids)).dropna(subset="home")
    family_lookup = (
        members.select(col("home").alias("own"), explode(hot_group_ids).alias("home"))
        .groupBy("home")
        .agg(F.min("own").alias("family"), expr("count_if(own = home) AS size"))
        .filter("size > 0")
        .withColumn("family_size", F.sum("size").over(Window.partitionBy("family")))
    )
    return salted_join_groups(
        members, materialize(family_lookup), ["home"], "size", "doc_id"
    )


class JaccardJoin:
    """Similarity self-join of a table with ``doc_id`` and ``text``. Computes signatures eagerly."""

    def __init__(self, docs: DataFrame, settings: JaccardSettings = JaccardSettings()):
        distribute_library(docs.sparkSession)
        self._docs, self._settings = docs, settings
        self._texts = docs.select(
            col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
        ).dropna()
        signature_fn = partial(
            _compute_signatures, n=settings.n, banding=settings.banding
        )
        version = row_number().over(Window.partitionBy("doc_id").orderBy("text_hash"))
        signatures = self._texts.mapInArrow(
            signature_fn, _SIGNATURES_SCHEMA
        ).withColumn("version", version)
        self._signed = materialize(signatures.filter("version = 1").drop("version"))
        representative = F.min(
            struct("doc_id", "text_hash", "n_ngrams", "bands")
        ).alias("lowest")
        sets = self._signed.groupBy("digest").agg(
            representative, count("*").alias("copies")
        )
        self._representatives = materialize(sets.select("digest", "copies", "lowest.*"))
        self._sets = self._representatives.selectExpr(
            "digest", "doc_id AS representative", "copies"
        )

    def membership(self) -> DataFrame:
        """Return ``(doc_id, representative, copies)``: each n-gram set's lowest id and count."""
        return self._for_every_copy(self._sets)

    def pairs(self) -> DataFrame:
        """Return ``(left_id, right_id, jaccard)`` for linked representatives, lower id first."""
        schema = "left_id BIGINT, right_id BIGINT, jaccard DOUBLE"
        return self._verified(self._dealt(self._seats()), _as_pairs, schema)

    def links(self) -> DataFrame:
        """Return ``(doc_id, class_id, n_links)`` for every input row.

        ``class_id`` is the lowest id in the document's cluster (connected component). ``n_links``
        is the number of other documents that are directly similar, including exact duplicates.
        """
        forest = materialize(self._forest())
        link_counts = forest.groupBy("doc_id").agg(F.sum("n_links").alias("n_near"))
        labelled = self._for_every_row(
            _label_components(forest).join(link_counts, "doc_id")
        )
        n_links = expr("coalesce(n_near, 0) + coalesce(copies - 1, 0)")
        return labelled.select("doc_id", "class_id", n_links.alias("n_links"))

    def classes(self) -> DataFrame:
        """Return ``(doc_id, class_id)`` as in ``links``, skipping pairs that cannot merge clusters.

        The first pass compares all blocks of a large candidate group with just one of them, which
        connects near duplicates in linear time. The second pass compares only the members outside
        the group's largest cluster with all the others.
        """
        memberships = materialize(self._dealt(self._seats()))
        first_pass = memberships.withColumn("n_open_blocks", lit(1))
        clusters = materialize(
            _label_components(self._verified(first_pass, _as_forest, FOREST_SCHEMA))
        )
        remaining = memberships.filter("n_blocks > 1").select(self._seats().columns)
        if not remaining.isEmpty():
            second_pass = self._dealt(_with_classes(remaining, clusters))
            new_edges = self._verified(second_pass, _as_forest, FOREST_SCHEMA).select(
                "doc_id", "root"
            )
            clusters = _label_components(new_edges.union(clusters))
        return self._for_every_row(clusters).select("doc_id", "class_id")

    def _for_every_copy(self, sets: DataFrame) -> DataFrame:
        members = self._signed.select("doc_id", "digest")
        return salted_join_groups(members, sets, ["digest"], "copies", "doc_id").drop(
            "digest"
        )

    def _for_every_row(self, clusters: DataFrame) -> DataFrame:
        set_labels = clusters.withColumnRenamed("doc_id", "representative")
        doc_labels = self._for_every_copy(
            materialize(self._sets.join(set_labels, "representative", "left"))
        )
        rows = self._docs.select("doc_id").join(doc_labels, "doc_id", "left")
        return rows.withColumn(
            "class_id", coalesce("class_id", "representative", "doc_id")
        )

    @cached_property
    def _seated(self) -> DataFrame:
        """The representatives that share a bucket, with their text and group memberships.

        Each entry in ``seats`` holds a candidate group id and the bands that map to that group.
        """
        bands = posexplode("bands").alias("band", "bucket")
        entries = self._representatives.select("doc_id", bands)
        buckets = entries.groupBy("bucket").agg(
            F.min("doc_id").alias("circle"), count("*").alias("size")
        )
        is_hot = F.max("size") > self._settings.block_docs / _CROWDS_PER_BLOCK
        memberships = (
            salted_join_groups(
                entries,
                materialize(buckets.filter("size > 1")),
                ["bucket"],
                "size",
                "doc_id",
            )
            .repartition("doc_id")
            .groupBy("doc_id", "circle")
            .agg(collect_list("band").alias("due_bands"), is_hot.alias("is_crowded"))
            .groupBy("doc_id")
            .agg(
                collect_list(struct("circle", "due_bands", "is_crowded")).alias("seats")
            )
        )
        candidates = materialize(
            self._representatives.drop("digest").join(memberships, "doc_id")
        )
        join_keys = ["doc_id", "text_hash"]
        return materialize(
            candidates.join(self._texts, join_keys).dropDuplicates(join_keys)
        )

    def _seats(self) -> DataFrame:
        """Return one row per group membership, with each document in a singleton cluster."""
        return self._seated.selectExpr(
            "doc_id", "doc_id AS class_id", "n_ngrams", "inline(seats)"
        )

    def _forest(self) -> DataFrame:
        """Return ``(doc_id, root, n_links)`` edges spanning each cluster, with partial counts."""
        settings = self._settings
        memberships = self._seats()
        if memberships.filter("is_crowded").isEmpty():
            return self._verified(self._dealt(memberships), _as_forest, FOREST_SCHEMA)
        columns = ("family", "family_size", "doc_id", "copies", "n_ngrams", "text")
        members = materialize(_in_families(self._seated).select(*columns))
        family_edges = family_forest(
            members,
            settings.n,
            settings.threshold,
            settings.block_shapes,
            settings.block_ngrams,
        )
        memberships = _with_classes(
            memberships, members.selectExpr("doc_id", "family AS class_id")
        )
        return family_edges.union(
            self._verified(self._dealt(memberships), _as_forest, FOREST_SCHEMA)
        )

    def _dealt(self, memberships: DataFrame) -> DataFrame:
        """Partition each candidate group with multiple clusters into blocks, open blocks first.

        If a group needs several blocks, its largest cluster goes into closed blocks, which are only
        compared with open ones. Blocks stay at a quarter of their full size until the group has a
        tile for every task.
        """
        settings = self._settings
        target_blocks = math.isqrt(2 * shuffle_partitions(memberships.sparkSession))

        def count_blocks(n_docs: Column, n_ngrams: Column) -> Column:
            load = greatest(
                n_docs / settings.block_docs, n_ngrams / settings.block_ngrams
            )
            return least(
                ceil(greatest(load, least(4 * load, lit(target_blocks)))), n_docs
            )

        totals = (col("size"), col("weight"))
        top_totals = (col("top.size"), col("top.weight"))
        has_closed_blocks = (count_blocks(*totals) > 1) & (col("top.size") > 1)
        closed_totals = [
            when(has_closed_blocks, total).otherwise(0) for total in top_totals
        ]
        n_open_blocks = count_blocks(
            totals[0] - closed_totals[0], totals[1] - closed_totals[1]
        )
        groups = (
            memberships.groupBy("circle", "class_id")
            .agg(count("*").alias("size"), F.sum("n_ngrams").alias("weight"))
            .groupBy("circle")
            .agg(
                F.max(struct("size", "weight", "class_id")).alias("top"),
                *(F.sum(name).alias(name) for name in ("size", "weight")),
            )
            .filter("size > top.size")
            .select(
                "circle",
                "size",
                when(has_closed_blocks, col("top.class_id")).alias("closed_class"),
                n_open_blocks.alias("n_open_blocks"),
                (n_open_blocks + count_blocks(*closed_totals)).alias("n_blocks"),
            )
        )
        block = expr("""if(class_id = closed_class,
                  n_open_blocks + pmod(xxhash64(doc_id), n_blocks - n_open_blocks),
                  pmod(xxhash64(doc_id), n_open_blocks))""")
        joined = salted_join_groups(
            memberships, materialize(groups), ["circle"], "size", "doc_id"
        )
        return joined.withColumn("block", block)

    def _verified(
        self, memberships: DataFrame, report: Callable, schema: str
    ) -> DataFrame:
        """Replicate each text to its block's tiles that include an open block, then verify them."""
        n_tiles = expr("if(block < n_open_blocks, n_blocks, n_open_blocks) AS n_tiles")
        membership = struct(
            "circle", "class_id", "due_bands", "block", "n_blocks", n_tiles
        )
        per_doc = memberships.groupBy("doc_id").agg(
            collect_list(membership).alias("seats")
        )
        tiles = (
            self._seated.drop("seats")
            .join(per_doc, "doc_id")
            .selectExpr("doc_id", "copies", "bands", "text", "inline(seats)")
            .withColumn("other", expr("explode(sequence(0, n_tiles - 1))"))
            .withColumn("low_block", least("block", "other"))
            .withColumn("high_block", greatest("block", "other"))
            .drop("other", "n_tiles")
        )
        verify_fn = partial(_verify_tiles, settings=self._settings, report=report)
        # Assign a group's tiles to tasks round-robin, since hash partitioning would cause skew.
        n_tasks = shuffle_partitions(memberships.sparkSession)
        tile_number = expr(
            "low_block * (2 * n_blocks - low_block - 1) DIV 2 + high_block"
        )
        partition_key = F.hash("circle") + tile_number
        partitioned = tiles.repartitionById(
            n_tasks, pmod(partition_key, lit(n_tasks)).cast("int")
        )
        return partitioned.sortWithinPartitions(*_TILE_KEY).mapInArrow(
            verify_fn, schema
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one row for each cluster's lowest ``doc_id``, plus all rows with a null ``doc_id``."""
    id_counts = (
        JaccardJoin(docs, settings)
        .classes()
        .dropna()
        .groupBy("doc_id", "class_id")
        .count()
    )
    duplicates = materialize(id_counts.filter("doc_id != class_id OR count > 1"))
    unique_docs = docs.join(duplicates.select("doc_id"), "doc_id", "left_anti").select(
        docs["*"]
    )
    repeated_ids = duplicates.filter("doc_id = class_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    version_window = Window.partitionBy("doc_id").orderBy(
        isnull("row.text"), xxhash64("row.text")
    )
    first_versions = (
        docs.select("doc_id", struct("*").alias("row"))
        .join(repeated_ids, "doc_id", "left_semi")
        .withColumn("version", row_number().over(version_window))
        .filter("version = 1")
    )
    return unique_docs.union(first_versions.select("row.*"))
