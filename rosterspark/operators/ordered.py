"""Row numbers, running sums and lead/lag values for groups that may be too large for one task.

A standard window sorts an entire group in one task. Here a large group is first split into blocks
of consecutive rows. Each block gets its own window, and a second window, over one aggregate row per
block, propagates the results across block boundaries. The result matches the standard window
regardless of the boundaries, and when no group is large the plan reduces to a standard window.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rosterspark.operators.keyed import key_hash
from rosterspark.session import staged

# Whether a row's group was split, and the ID of the row's block.
BLOCK_COLUMNS = ("_is_cut", "_block")

# Target rows per block. Blocks grow beyond this once the table is large enough to hit MAX_BLOCKS.
BLOCK_ROWS = 50_000
MAX_BLOCKS = 20_000


def _estimate_block_counts(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> dict[int, int]:
    """Return the estimated block count, keyed by group hash, for groups that need multiple blocks.

    Samples one row in ``BLOCK_ROWS`` and collects at most ``MAX_BLOCKS`` hashes.
    """
    sample_hash = xxhash64(*group, *order)
    sampled = (
        df.filter(sample_hash % BLOCK_ROWS == 0).orderBy(sample_hash).limit(MAX_BLOCKS)
    )
    sample_counts = Counter(
        group_hash for (group_hash,) in sampled.select(key_hash(group)).collect()
    )
    return {group_hash: n for group_hash, n in sample_counts.items() if n > 1}


def split_large_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``BLOCK_COLUMNS``, splitting large groups into blocks by ``order``. All rows are kept.

    This scans ``df`` several times, so stage it first if it is expensive to compute. Large groups
    are range partitioned and materialized, which keeps block assignments stable across retries.
    """
    unsplit = df.selectExpr("*", "false AS _is_cut", "0 AS _block")
    block_counts = _estimate_block_counts(df, group, order)
    if not block_counts:
        return unsplit
    is_large = key_hash(group).isin(list(block_counts))
    partitioned = df.filter(is_large).repartitionByRange(
        sum(block_counts.values()), *group, *order
    )
    split = staged(
        partitioned.selectExpr("*", "true AS _is_cut", "spark_partition_id() AS _block")
    )
    return unsplit.filter(~is_large).union(split)


class BlockWindowFunction(NamedTuple):
    """A window function that can be evaluated per block and then merged."""

    value: Column
    # The window function, applied to a block's rows and again to a group's block aggregates.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a block to a single value, given the value column and the sort key.
    summary: Callable[[Column, Column], Column]
    # Combines the within-block result with the result across the other blocks.
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(within: Column, across: Column) -> Column:
    return zeroifnull(within) + zeroifnull(across)


def sum_preceding(value: Column) -> BlockWindowFunction:
    """Compute the sum over the group's preceding rows, or 0 for the first row."""
    return BlockWindowFunction(
        value,
        lambda v, window: F.sum(v).over(_preceding_rows(window)),
        lambda v, _: F.sum(v),
        _null_safe_add,
    )


def position() -> BlockWindowFunction:
    """Compute the zero-based row number within the group."""
    return sum_preceding(lit(1))._replace(
        merge=lambda *partials: _null_safe_add(*partials).cast("int")
    )


def last_preceding(value: Column) -> BlockWindowFunction:
    """Get the last non-null value among the group's preceding rows."""
    return BlockWindowFunction(
        value,
        lambda v, window: last(v, ignorenulls=True).over(_preceding_rows(window)),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def following(value: Column) -> BlockWindowFunction:
    """Get the value from the group's next row, like ``lead``. ``value`` must never be null."""
    return BlockWindowFunction(
        value, lambda v, window: lead(v).over(window), min_by, coalesce
    )


def max_preceding(value: Column) -> BlockWindowFunction:
    """Compute the maximum over the group's preceding rows."""
    return BlockWindowFunction(
        value,
        lambda v, window: F.max(v).over(_preceding_rows(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def group_max(value: Column) -> BlockWindowFunction:
    """Compute the maximum over the whole group."""
    return BlockWindowFunction(
        value,
        lambda v, window: F.max(v).over(_whole(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def lowest(value: Column) -> BlockWindowFunction:
    """Compute the minimum over the whole group."""
    return BlockWindowFunction(
        value,
        lambda v, window: F.min(v).over(_whole(window)),
        lambda v, _: F.min(v),
        least,
    )


def with_window_columns(
    blocks: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    /,
    **window_funcs: BlockWindowFunction,
) -> DataFrame:
    """Add one column per named window function to the output of ``split_large_groups``.

    ``order`` is ascending. ``group`` may be more granular than the key used for the split. Results
    are not propagated between blocks for groups whose key contains a null.
    """
    sort_key = struct(*order)
    cross_block_window = Window.partitionBy(*group).orderBy("_block")
    block_key = ["_block_hash", *group, "_block"]
    blocks = blocks.withColumn("_block_hash", key_hash([*group, "_block"]))
    cross_block_df = (
        blocks.filter("_is_cut")
        .groupBy(block_key)
        .agg(
            *(
                fn.summary(fn.value, sort_key).alias(name)
                for name, fn in window_funcs.items()
            )
        )
        .select(
            *block_key,
            struct(
                *(
                    fn.over(col(name), cross_block_window).alias(name)
                    for name, fn in window_funcs.items()
                )
            ).alias("_carried"),
        )
    )
    block_window = Window.partitionBy(*block_key).orderBy(*order)
    partial_df = blocks.withColumns(
        {name: fn.over(fn.value, block_window) for name, fn in window_funcs.items()}
    )
    cross_block_values = col("_carried")
    merged_cols = {
        name: fn.merge(col(name), cross_block_values[name])
        for name, fn in window_funcs.items()
    }
    joined = partial_df.join(cross_block_df, block_key, "left")
    return joined.withColumns(merged_cols).drop("_block_hash", "_carried")
