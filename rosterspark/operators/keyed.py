"""Aggregations and joins optimized for string keys and data skew.

Both prepend a hash to the key columns. Spark sorts by comparing a short prefix of the first column,
which for a team id is the same across a whole team; a hash resolves nearly every comparison from
the prefix alone. The key itself is still compared, so hash collisions do not affect results.

A join recomputes the hash, which forces a shuffle of both sides. That matters under skew: adaptive
query execution splits a skewed join partition only when both sides come directly from a shuffle,
and not when one side reuses the partitioning of an aggregation.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, expr, lit, max_by, struct, xxhash64

_HASH_COLUMN = "_key_hash"

# Maximum number of key hashes to broadcast, at eight bytes each.
MAX_BROADCAST_KEYS = 2_000_000

# Target rows per task when the partition count is derived from the row count.
TASK_ROWS = 500_000


def key_hash(keys: Sequence[str]) -> Column:
    return expr(f"hash({', '.join(f'`{key}`' for key in keys)})")


def _num_partitions(df: DataFrame) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(df.count() / TASK_ROWS), parallelism)


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` so that grouping by them needs no further shuffle.

    Adjacent keys are co-located, so they compress well, and a large team is still split across
    several partitions. ``df`` is counted and sampled first, so it should be cheap to read.
    """
    return df.repartitionByRange(_num_partitions(df), *keys)


def _aggregate_hashed(
    hashed: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return hashed.groupBy(_HASH_COLUMN, *keys).agg(*agg_exprs)


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Aggregate mostly unique keys to one row each, keeping the hash column for ``join_lookup``.

    Map-side aggregation saves little for such keys and makes each task hold an entire input split,
    however many rows it has. Instead, the rows are counted and repartitioned according to
    ``TASK_ROWS`` before aggregating.
    """
    hashed = df.withColumn(_HASH_COLUMN, key_hash(keys))
    return _aggregate_hashed(
        hashed.repartition(_num_partitions(df), _HASH_COLUMN, *keys), keys, aggregates
    )


def join_lookup(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a table from ``build_lookup_table``, reusing its partitioning.

    Not suitable when ``df`` is skewed on the join keys.
    """
    joined = df.withColumn(_HASH_COLUMN, key_hash(keys)).join(
        table, [_HASH_COLUMN, *keys], "left"
    )
    return joined.select(*df.columns, *table.drop(_HASH_COLUMN, *keys).columns)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return one row per key with the named aggregates, using map-side partial aggregation."""
    if not aggregates:
        return (
            df.select(key_hash(keys).alias(_HASH_COLUMN), *keys)
            .distinct()
            .drop(_HASH_COLUMN)
        )
    return _aggregate_hashed(
        df.withColumn(_HASH_COLUMN, key_hash(keys)), keys, aggregates
    ).drop(_HASH_COLUMN)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to the ``order`` columns."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = aggregate_by_key(
        df, keys, _last=max_by(struct(*value_columns), struct(*order))
    )
    return latest.select(
        [name if name in keys else f"_last.{name}" for name in df.columns]
    )


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on columns of the same name and type, keeping the left side's columns first."""
    hash_expr = key_hash(keys)
    joined = left.withColumn(_HASH_COLUMN, hash_expr).join(
        right.withColumn(_HASH_COLUMN, hash_expr), [_HASH_COLUMN, *keys], how
    )
    right_columns = [
        name
        for name in joined.columns
        if name != _HASH_COLUMN and name not in left.columns
    ]
    return joined.selectExpr(*(f"`{name}`" for name in [*left.columns, *right_columns]))


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``."""
    return join_on(left, aggregate_by_key(right, keys), keys, "left_semi")


def lacking(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right`` (left anti join)."""
    return join_on(left, aggregate_by_key(right, keys), keys, "left_anti")


def with_match_flag(
    left: DataFrame, right: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key occurs in ``right``."""
    right_keys = aggregate_by_key(right, keys).withColumn(name, lit(True))
    return join_on(left, right_keys, keys, "left").fillna({name: False})


def prefilter_by_batch(
    large_df: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Prefilter ``large_df`` by a small batch's keys to avoid shuffling all of it in a later join.

    The batch is counted first, unless ``n_rows`` gives an upper bound. If it has at most
    ``MAX_BROADCAST_KEYS`` rows, its key hashes are broadcast to filter the scan of ``large_df``;
    otherwise ``large_df`` is returned unchanged.
    """
    if (batch.count() if n_rows is None else n_rows) > MAX_BROADCAST_KEYS:
        return large_df
    batch_hashes = broadcast(batch.select(xxhash64(*keys).alias(_HASH_COLUMN)))
    return large_df.join(
        batch_hashes, xxhash64(*keys) == col(_HASH_COLUMN), "left_semi"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def window_by(keys: Sequence[str]) -> WindowSpec:
    """Return a window over groups of bounded size. For unbounded groups, see ``ordered``."""
    return Window.partitionBy(key_hash(keys), *keys)
