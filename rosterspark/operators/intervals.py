"""Merge overlapping or nearby intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    make_dt_interval,
    pmod,
    size,
    struct,
    timestamp_diff,
)

from rosterspark.model import PERSON, SAVE_ORDER

SESSION_GAP = timedelta(minutes=30)
EDITED_FILE_KEY = ("team_id", "source_file")


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    max_gap: Column,
    **aggregates: Column,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    All rows for a key are processed in one task, so callers pre-aggregate to one per time bucket.
    """
    start, end = bounds
    window = Window.partitionBy(*keys).orderBy(start, end)
    merge_cutoff = (
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("_after_gap", col(start) > merge_cutoff)
        .withColumn("_stretch", count_if("_after_gap").over(cumulative_window))
        .groupBy(*keys, "_stretch")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .drop("_stretch")
    )


def absence_spells(absences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent absences per person, ignoring open-ended or reversed ranges."""
    bounds = ("from_date", "to_date")
    by_start = (
        absences.filter("person != '' AND from_date <= to_date")
        .groupBy(*PERSON, "from_date")
        .agg(
            F.max("to_date").alias("to_date"),
            size(collect_set("to_date")).alias("ranges"),
        )
    )
    merged = merge_intervals(
        by_start, PERSON, bounds, lit(1), n_absences=F.sum("ranges")
    )
    return merged.selectExpr(
        *PERSON, *bounds, "datediff(to_date, from_date) + 1 AS n_days", "n_absences"
    )


def bucket_saves(
    saves: DataFrame,
    keys: Sequence[str] = EDITED_FILE_KEY,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Aggregate already deduplicated saves to one row per key and time bucket of width ``gap``.

    Saves in the same bucket are less than ``gap`` apart, so they always belong to one session.
    """
    epoch_micros = timestamp_diff(
        "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), "saved_at"
    )
    bucket_start = epoch_micros - pmod(
        epoch_micros, lit(gap // timedelta(microseconds=1))
    )
    return (
        saves.groupBy(*keys, bucket_start.alias("_slice"))
        .agg(
            F.min("saved_at").alias("started_at"),
            F.max("saved_at").alias("ended_at"),
            count("*").alias("n_saves"),
            F.max(struct(*SAVE_ORDER))["save_id"].alias("last_save_id"),
        )
        .drop("_slice")
    )


def editing_sessions(
    buckets: DataFrame,
    keys: Sequence[str] = EDITED_FILE_KEY,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Merge buckets from ``bucket_saves``, or existing sessions, that are at most ``gap`` apart."""
    return merge_intervals(
        buckets,
        keys,
        ("started_at", "ended_at"),
        make_dt_interval(secs=lit(gap.total_seconds())),
        n_saves=F.sum("n_saves"),
        last_save_id=F.max(struct("ended_at", "last_save_id"))["last_save_id"],
    )
