"""Persistent counters updated incrementally by each micro-batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from rosterspark.operators.keyed import join_on, aggregate_by_key
from rosterspark.sources.store import Change, BatchStats, Store, Table


def add_counts(
    store: Store,
    table: Table,
    batch_df: DataFrame,
    extent: BatchStats,
    **counts: Column,
) -> Change:
    """Return an upsert that adds a batch's ``counts`` to the stored totals for its keys."""
    key_cols = table.address
    deltas = aggregate_by_key(batch_df, key_cols, **counts)
    stored = store.read_near(table, deltas, extent=extent)
    stored = stored.select(*key_cols, struct(*counts).alias("stored"))
    total_exprs = (f"{name} + coalesce(stored.{name}, 0) AS {name}" for name in counts)
    return table.upsert(
        join_on(deltas, stored, key_cols, "left").selectExpr(*key_cols, *total_exprs)
    )
