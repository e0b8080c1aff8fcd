"""Shared steps for jobs that ingest saves or other incoming rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from rosterspark.functions.dates import month_start
from rosterspark.model import SAVE_ORDER, TEAM_MONTH
from rosterspark.operators.keyed import join_on
from rosterspark.operators.parsing import (
    current_saves,
    parse_saves,
    rejected_saves,
    valid_saves,
    with_sections,
)
from rosterspark.sources.store import Change, BatchStats, Store, Table

REJECTED_SAVES = Table("rejected_saves", ["save_id"], month="saved_in")

# Default cutoff date for jobs that load a table in two batches.
SECOND_RUN_CUTOFF = date(2025, 12, 29)


def split_by_arrival(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into those received before the ``cutoff`` date and those on or after it."""
    before_cutoff = col("received_at") < lit(cutoff).cast("timestamp_ntz")
    return df.filter(before_cutoff), df.filter(~before_cutoff)


def parse_for_loading(saves: DataFrame) -> DataFrame:
    """Parse saves, keeping the raw ``body`` only for invalid ones so they can be quarantined."""
    return parse_saves(saves).withColumn(
        "body", expr("if(error_code IS NULL, NULL, body)")
    )


def quarantine_invalid_saves(parsed: DataFrame, store: Store) -> Change:
    """Return a change that appends invalid saves not already in the quarantine table."""
    rejected = rejected_saves(parsed).withColumn("saved_in", month_start("saved_at"))
    batch_stats = BatchStats(
        parsed.select(month_start("saved_at").alias("saved_in")), "saved_in"
    )
    return REJECTED_SAVES.append(store.unseen(REJECTED_SAVES, rejected, batch_stats))


def newer_documents(
    parsed: DataFrame,
    store: Store,
    table: Table,
    kept: Sequence[str] = (),
    or_same: bool = False,
    extent: BatchStats | None = None,
) -> DataFrame:
    """Return each team and month's current document if ``table`` has an older save or none.

    With ``or_same``, the stored save itself also qualifies. The superseded row's ``saved_at``,
    ``save_id`` and ``kept`` columns are added as ``old_*``.
    """
    incoming = valid_saves(parsed).select(*TEAM_MONTH, *SAVE_ORDER)
    stored = store.read_near(table, incoming, extent=extent)
    previous = stored.selectExpr(
        *TEAM_MONTH, *(f"{c} AS old_{c}" for c in (*SAVE_ORDER, *kept))
    )
    comparison_op = ">=" if or_same else ">"
    newer_saves = join_on(current_saves(parsed), previous, TEAM_MONTH, "left").filter(
        f"old_save_id IS NULL OR (saved_at, save_id) {comparison_op} (old_saved_at, old_save_id)"
    )
    return with_sections(newer_saves)
