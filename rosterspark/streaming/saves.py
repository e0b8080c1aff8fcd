"""Streaming jobs over document saves: live reports and editing sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from rosterspark.functions.dates import month_start
from rosterspark.jobs.intake import parse_for_loading
from rosterspark.jobs.publishing import REPORTS, report_changes
from rosterspark.model import SAVE_ORDER, TEAM_MONTH
from rosterspark.operators.intervals import (
    EDITED_FILE_KEY,
    SESSION_GAP,
    editing_sessions,
    bucket_saves,
)
from rosterspark.operators.keyed import semi_join, join_on
from rosterspark.operators.parsing import valid_saves
from rosterspark.session import checkpoint
from rosterspark.sources.store import Change, BatchStats, Store, Table
from rosterspark.streaming.counters import add_counts
from rosterspark.streaming.feed import Feed, replay

SAVE_COUNTS = Table("save_counts", TEAM_MONTH, month="period")
# A session that crosses a month boundary is stored as one partial session per month.
SESSIONS = Table("editing_sessions", (*EDITED_FILE_KEY, "month"), month="month")


def follow_reports(feed: Feed, store: Store) -> StreamingQuery:
    """Publish saves as they arrive and count distinct valid saves per team and month."""

    def build_changes(parsed: DataFrame) -> list[Change]:
        batch_stats = BatchStats(parsed, "period")
        counts_upsert = add_counts(
            store, SAVE_COUNTS, valid_saves(parsed), batch_stats, n_saves=count("*")
        )
        return [*report_changes(parsed, store, extent=batch_stats), counts_upsert]

    saves = feed.stream("schedule_files").dropDuplicates(["save_id"])
    return feed.start(
        "reports", parse_for_loading(saves), store, build_changes, stateful=True
    )


def report_summaries(store: Store) -> DataFrame:
    """Return each report's save ID, title, shift count and number of valid saves for its month."""
    reports = store.read(REPORTS).select(*TEAM_MONTH, "save_id", "title", "n_shifts")
    return join_on(reports, store.read(SAVE_COUNTS), TEAM_MONTH)


def stream_publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update reports as saves arrive. Invalid or stale files never overwrite a published page."""
    return report_summaries(replay(spark, data_dir, follow_reports))


def follow_editing_sessions(feed: Feed, store: Store) -> StreamingQuery:
    """Merge each batch's saves into the stored sessions of the affected files.

    Spark's built-in session window requires a watermark and would drop late saves. Here a save
    can arrive arbitrarily late and may merge two stored sessions. Each batch reads only the month
    partitions of its own saves, regardless of how much history is stored.
    """

    def build_changes(saves: DataFrame) -> list[Change]:
        saves = saves.withColumn("month", month_start("saved_at"))
        buckets = checkpoint(bucket_saves(saves, SESSIONS.key))
        stored = semi_join(store.read_near(SESSIONS, buckets), buckets, SESSIONS.key)
        return [
            SESSIONS.upsert(editing_sessions(buckets.unionByName(stored), SESSIONS.key))
        ]

    saves = feed.stream("schedule_files").select(*EDITED_FILE_KEY, *SAVE_ORDER)
    distinct_saves = saves.dropDuplicates(["save_id"])
    return feed.start(
        "editing_sessions", distinct_saves, store, build_changes, stateful=True
    )


def stored_sessions(store: Store) -> DataFrame:
    """Return all stored editing sessions. Only those near a month boundary need merging."""
    sessions = store.read(SESSIONS)
    padded_bounds = (col("started_at") - SESSION_GAP, col("ended_at") + SESSION_GAP)
    within_month = month_start(padded_bounds[0]) == month_start(padded_bounds[1])
    return (
        sessions.filter(within_month)
        .drop("month")
        .unionByName(editing_sessions(sessions.filter(~within_month)))
    )


def stream_editing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each file's saves, ending a session after more than 30 minutes of inactivity."""
    return stored_sessions(replay(spark, data_dir, follow_editing_sessions))
