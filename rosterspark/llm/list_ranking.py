"""Distributed list ranking for linked lists too large for a single task.

Nodes are partitioned into blocks. Each task ranks the runs of consecutive nodes in its block, and
each run is contracted into one node of a shorter list. The first iteration uses the caller's
blocks. Later iterations assign each node to a block by the lower of its own hash and its
successor's, which merges a third of all adjacent pairs. The list therefore shrinks geometrically
to a single run, and total work is linear in its length. Positions are then propagated back down
through the contraction levels.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, pmod, xxhash64

from rosterspark.llm.scaling import materialize
from rosterspark.session import distribute_library

# Sentinel successor ID for the last node.
END = -1

_RUNS_SCHEMA = "id BIGINT, head BIGINT, offset BIGINT, next BIGINT, length BIGINT"


def _rank_runs(block: pa.Table) -> pa.Table:
    """Compute each node's run head and offset. Heads also get the run's length and successor."""
    block = block.sort_by("id")
    ids, successors, lengths = (
        block[name].to_numpy() for name in ("id", "next", "length")
    )
    next_index = np.minimum(np.searchsorted(ids, successors), len(ids) - 1)
    has_local_next = ids[next_index] == successors

    head = np.arange(len(ids))
    offset = np.zeros(len(ids), np.int64)
    head[next_index[has_local_next]] = np.flatnonzero(has_local_next)
    offset[next_index[has_local_next]] = lengths[has_local_next]
    for _ in range(len(ids).bit_length()):
        head, offset = head[head], offset + offset[head]

    is_tail = ~has_local_next
    run_next = np.zeros_like(offset)
    run_length = np.zeros_like(offset)
    run_next[head[is_tail]], run_length[head[is_tail]] = (
        successors[is_tail],
        (offset + lengths)[is_tail],
    )
    return pa.table(
        {
            "id": ids,
            "head": ids[head],
            "offset": offset,
            "next": run_next,
            "length": run_length,
        }
    )


def rank_list(nodes: DataFrame, n_blocks: int, block_size: int) -> DataFrame:
    """Return ``(id, position)`` for the ``(id, next, block)`` rows of an acyclic linked list.

    Positions are 0-based. IDs must be non-negative, and the last node's ``next`` must be ``END``.
    Each of the ``n_blocks`` blocks should hold at most about ``block_size`` nodes. The more
    adjacent nodes share a block, the fewer iterations are needed. Multiple lists are ranked
    independently.
    """
    distribute_library(nodes.sparkSession)
    levels = []
    runs = nodes.selectExpr("id", "next", "1L AS length", "block")
    for level in count():
        blocks = runs.repartition(n_blocks, "block").groupBy("block")
        levels.append(materialize(blocks.applyInArrow(_rank_runs, _RUNS_SCHEMA)))
        runs = levels[-1].filter("length > 0").select("id", "next", "length")
        n_runs, n_unfinished = runs.agg(
            F.count("*"), count_if(col("next") != END)
        ).first()
        if not n_unfinished:
            break
        n_blocks = math.ceil(n_runs / block_size)
        min_hash = least(*(xxhash64(column, lit(level)) for column in ("id", "next")))
        runs = runs.withColumn("block", pmod(min_hash, lit(n_blocks)))

    positions = levels.pop().selectExpr("id", "offset AS position")
    while levels:
        ranked = levels.pop().join(positions.withColumnRenamed("id", "head"), "head")
        ranked = ranked.selectExpr("id", "position + offset AS position")
        positions = materialize(ranked) if levels else ranked
    return positions
