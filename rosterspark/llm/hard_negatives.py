"""Mine hard negatives for contrastive training: rows with another label that score near a positive.

Embeddings are quantised by flooring to integers, so scores are exact and reproducible across
machines, and are stored with per-segment means and deviations. Anchors are processed one block at a
time and compared with each candidate block in a separate task, where the segment summaries prune
most pairs before exact scoring (see ``segment_bounds``). Each task emits only its top rows per
anchor. Blocks are hash-partitioned by id, so frequent labels or vectors cause no skew, and nothing
is broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from rosterspark.llm.scaling import materialize, materialize_sequentially
from rosterspark.llm.segment_bounds import (
    MAX_SCORE,
    BandSearch,
    Vectors,
    segment_lengths,
    summarise_segments,
)
from rosterspark.llm.words import expand_runs
from rosterspark.session import distribute_library

# Number of anchors and rows a task compares at once, sized to fit the CPU cache.
_STEP_ANCHORS, _STEP_ROWS = 128, 512
_COMPONENTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class MiningSettings:
    """Settings for mining ``n_positives`` per anchor and ``n_negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score: lower
    scores give little training signal, and higher scores suggest a mislabelled row. Each component
    ``x`` is quantised to ``floor(scale * x)``. Each level splits a segment into ``fan_out`` shorter
    segments, and a block holds about ``block_components`` components; neither of these two settings
    affects the result.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    fan_out: int = 4
    block_components: int = 4_000_000

    def __post_init__(self):
        if (
            min(
                self.n_positives,
                self.n_negatives,
                self.fan_out - 1,
                self.block_components,
            )
            < 1
        ):
            raise ValueError("Counts must be positive, and fan_out at least 2")


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, fill: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, right-padding each row with ``fill``."""
    values = pc.list_flatten(lists).to_numpy()
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.full((len(lists), width), fill, values.dtype)
    matrix[expand_runs(pc.list_value_length(lists).to_numpy())] = values
    return matrix


def _with_summaries(
    batches: Iterator[pa.RecordBatch], width: int, lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    batch_size = _COMPONENTS_PER_BATCH // width + 1
    for rows in (
        batch.slice(i, batch_size)
        for batch in batches
        for i in range(0, len(batch), batch_size)
    ):
        summaries = summarise_segments(
            _to_padded_matrix(rows["vector"], width), lengths
        )
        for name, summary in zip(("means", "deviations"), summaries):
            offsets = np.arange(len(summary) + 1, dtype=np.int32) * summary.shape[1]
            rows = rows.append_column(
                name, pa.ListArray.from_arrays(offsets, summary.ravel())
            )
        yield rows


def _search_block(
    block: pa.Table, width: int, lengths: list[int], k: int, same_label: bool
) -> pa.Table:
    """Find a block's top ``k`` candidates per anchor and band. Rows with score bands are anchors."""
    labels = pc.unique(block["label"])

    def to_vectors(rows: pa.Table) -> Vectors:
        n_segments = sum(math.ceil(width / length) for length in lengths)
        return Vectors.of(
            rows["vec_id"].to_numpy(),
            pc.index_in(rows["label"], labels).to_numpy(),
            _to_padded_matrix(rows["vector"], width),
            [
                _to_padded_matrix(rows[name], n_segments)
                for name in ("means", "deviations")
            ],
            lengths,
        )

    block_vectors = to_vectors(block.filter(block["low"].is_null()).sort_by("vec_id"))
    anchors = block.filter(block["low"].is_valid()).sort_by("label")
    empty = np.zeros(0, np.int64)
    results = [pa.table(dict.fromkeys(("anchor_id", "band", "vec_id", "score"), empty))]
    for offset in range(0, len(anchors), _STEP_ANCHORS):
        batch = anchors.slice(offset, _STEP_ANCHORS)
        n_bands = pc.max(pc.list_value_length(batch["low"])).as_py()
        low = _to_padded_matrix(batch["low"], n_bands, fill=1)
        high = _to_padded_matrix(batch["high"], n_bands)
        queries = to_vectors(batch)
        search = BandSearch(queries, low, high, k, same_label)
        candidates = (
            block_vectors.part(np.isin(block_vectors.labels, queries.labels))
            if same_label
            else block_vectors
        )
        for start in range(0, len(candidates.ids), _STEP_ROWS):
            search.offer(candidates.part(slice(start, start + _STEP_ROWS)))
        results.append(pa.table(search.found()))
    return pa.concat_tables(results)


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Quantise valid rows to ``(vec_id, label, vector, is_anchor)``, deduplicated by id."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # Null, infinite and NaN components propagate to this sum, so the filter below drops them.
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_df = embeddings.dropna(subset=["vec_id", "label"]).filter(
        squared_norm_bound < float(MAX_SCORE)
    )
    row = struct(
        "label",
        transform(scaled, lambda x: floor(x)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    deduped_df = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(row).alias("row")
    )
    return deduped_df.select("vec_id", "row.*")


class _SegmentIndex:
    """An index of quantised vectors and their segment summaries."""

    def __init__(self, vectors_df: DataFrame, settings: MiningSettings):
        spark = vectors_df.sparkSession
        distribute_library(spark)
        n_rows, n_anchors, width = vectors_df.selectExpr(
            "count(*)",
            "count_if(is_anchor)",
            "greatest(max(if(is_anchor, size(vector), 0)), 1)",
        ).first()
        self._shape = {
            "width": width,
            "lengths": segment_lengths(width, settings.fan_out),
        }
        # Truncate to the longest anchor, since later components cannot affect any score.
        vectors_df = vectors_df.withColumn("vector", F.slice("vector", 1, width))
        null_summary = lit(None).cast("array<float>")
        schema = vectors_df.withColumns(
            {"means": null_summary, "deviations": null_summary}
        ).schema
        self.rows = materialize(
            vectors_df.mapInArrow(partial(_with_summaries, **self._shape), schema)
        )
        rows_per_block = max(settings.block_components // width, 1)
        self.n_anchor_blocks = max(math.ceil(n_anchors / rows_per_block), 1)
        self._n_blocks = max(
            math.ceil(n_rows / rows_per_block), spark.sparkContext.defaultParallelism
        )

    def anchors(self, block: int) -> DataFrame:
        block_id = pmod(F.hash("vec_id"), lit(self.n_anchor_blocks))
        return self.rows.filter(col("is_anchor") & (block_id == block))

    def search(self, anchors_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` ``(anchor_id, band, vec_id, score, rank)`` per ``low``/``high`` band."""
        n_blocks, shape = self._n_blocks, self._shape
        candidates_df = self.rows.withColumn(
            "block", pmod(F.hash("vec_id"), lit(n_blocks))
        )
        replicated_df = anchors_df.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        blocks_df = candidates_df.unionByName(replicated_df, allowMissingColumns=True)
        matches_df = (
            blocks_df.repartitionById(n_blocks, "block")
            .groupBy("block")
            .applyInArrow(
                lambda block: _search_block(block, **shape, k=k, same_label=same_label),
                "anchor_id BIGINT, band BIGINT, vec_id BIGINT, score BIGINT",
            )
        )
        rank_window = Window.partitionBy("anchor_id", "band").orderBy(
            desc("score"), "vec_id"
        )
        return matches_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def _mine_triples(
    index: _SegmentIndex, anchors_df: DataFrame, settings: MiningSettings
) -> DataFrame:
    def percent_of(score: Column, percent: int) -> Column:
        return score.cast("decimal(19, 0)") * percent / 100

    full_band = {"low": lit([-MAX_SCORE]), "high": lit([MAX_SCORE])}
    nearest_df = index.search(
        anchors_df.withColumns(full_band), settings.n_positives, same_label=True
    )
    positives_df = materialize(
        nearest_df.groupBy("anchor_id").agg(
            sort_array(collect_list(struct("rank", "vec_id", "score"))).alias(
                "positives"
            )
        )
    )
    low = transform(
        "positives.score", lambda p: ceil(percent_of(p, settings.min_percent))
    )
    high = transform(
        "positives.score", lambda p: floor(percent_of(p, settings.max_percent))
    )
    anchor_bands_df = anchors_df.join(
        positives_df.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
    ).select(
        *anchors_df.columns,
        low.cast("array<bigint>").alias("low"),
        high.cast("array<bigint>").alias("high"),
    )
    negatives_df = index.search(anchor_bands_df, settings.n_negatives, same_label=False)
    return negatives_df.join(positives_df, "anchor_id").selectExpr(
        "anchor_id",
        "positives[band].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[band].score AS positive_score",
        "score AS negative_score",
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine triples as ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and a ``label`` of any primitive type. Rows
    are ranked by descending inner product with the anchor, with ties broken by the smaller id. An
    anchor's positives are the top other rows with the same label. A positive's negatives are the
    top rows with a different label within its score band. If fewer rows qualify than requested, all
    are returned; a positive with a negative score has an empty band. The result is identical to a
    brute-force search.

    A row is excluded if its id, label or vector is null, if any component is null or non-finite, or
    if its vector is large enough that scores could overflow. Vectors may have any length; shorter
    ones are zero-padded. Rows are deduplicated by id, keeping the smallest by label and vector.
    Other columns are ignored, and an empty input produces an empty result.
    """
    vectors_df = materialize(
        _quantise_embeddings(embeddings, is_anchor, settings.scale)
    )
    index = _SegmentIndex(vectors_df, settings)
    blocks = map(index.anchors, range(index.n_anchor_blocks))
    return materialize_sequentially(
        _mine_triples(index, anchors_df, settings) for anchors_df in blocks
    )
