"""Streaming aggregations of availability answers: live headcounts and daily progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from rosterspark.functions.dates import month_start
from rosterspark.model import PERSON_DAY, ROLES, TEAM_DAY
from rosterspark.operators.facts import (
    aggregate_by_person_day,
    with_sortable_answer,
    with_month,
)
from rosterspark.operators.keyed import union_by_name
from rosterspark.session import checkpoint, rematerialize
from rosterspark.sources.store import Change, BatchStats, Store, Table
from rosterspark.streaming.counters import add_counts
from rosterspark.streaming.feed import Feed, replay

STANDING_ANSWERS = Table("standing_answers", PERSON_DAY, month="month")
HEADCOUNTS = Table("headcounts", TEAM_DAY, month="month")

PROGRESS = Table("answer_progress", ("team_id", "answer_day"), month="month")
SEEN_ANSWERS = Table("seen_answers", ["answer_id"], month="month")
LATE_ANSWERS = Table("late_answers", month="month")

LATE_AFTER = "INTERVAL 48 HOURS"

# Maps each headcount column to the ``available`` value it counts.
_HEADCOUNTS = {"n_yes": "TRUE", "n_no": "FALSE", "n_blank": "NULL"}


def follow_headcounts(feed: Feed, store: Store) -> StreamingQuery:
    """Count people by their latest answer for each team and date.

    Counts are updated incrementally: an answer that supersedes a stored one increments the new
    value's count and decrements the old value's, so people outside the batch are never recounted.
    New and stored answers are compared in a single shuffle.
    """
    updated = None

    def build_changes(answers: DataFrame) -> list[Change]:
        nonlocal updated
        batch_stats = BatchStats(answers, "month")
        stored = store.versions_near(STANDING_ANSWERS, answers, batch_stats)
        merged = aggregate_by_person_day(
            union_by_name(answers, stored.withColumnRenamed("answer", "old")),
            answer=F.max("answer"),
            old=F.max("old"),
        )
        updated = rematerialize(
            updated or answers, merged.filter("old IS NULL OR answer > old")
        )
        deltas = {
            name: count_if(expr(f"answer.available IS {value}"))
            - count_if(expr(f"old IS NOT NULL AND old.available IS {value}"))
            for name, value in _HEADCOUNTS.items()
        }
        return [
            STANDING_ANSWERS.upsert(updated.drop("old")),
            add_counts(store, HEADCOUNTS, updated, batch_stats, **deltas),
        ]

    answers = with_month(with_sortable_answer(feed.stream("survey_answers")))
    return feed.start(
        "headcounts",
        answers.select(*PERSON_DAY, "month", "answer"),
        store,
        build_changes,
    )


def headcounts(store: Store, needed: int = len(ROLES)) -> DataFrame:
    """Return the stored headcounts, flagging dates with ``n_yes < needed`` as ``short_handed``."""
    return (
        store.read(HEADCOUNTS)
        .drop("month")
        .withColumn("short_handed", col("n_yes") < needed)
    )


def stream_available_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of available people per date and flag understaffed dates."""
    return headcounts(replay(spark, data_dir, follow_headcounts))


def follow_answer_progress(feed: Feed, store: Store) -> StreamingQuery:
    """Count distinct answers per team and answer date, routing late ones to a separate table.

    There are too many answer IDs to keep in streaming state. They are written to the store
    instead, partitioned by month, and each batch is deduplicated against only its own months.
    """

    def build_changes(answers: DataFrame) -> list[Change]:
        batch_stats = BatchStats(answers, "month")
        new_answers = checkpoint(
            store.unseen(SEEN_ANSWERS, answers.distinct(), batch_stats)
        )
        is_late = expr(f"received_at > answered_at + {LATE_AFTER}")
        counts_upsert = add_counts(
            store,
            PROGRESS,
            new_answers.withColumn("answer_day", col("answered_at").cast("date")),
            batch_stats,
            n_answers=count_if(~is_late),
            n_yes=count_if(~is_late & col("available")),
            n_late=count_if(is_late),
        )
        seen_append = SEEN_ANSWERS.append(new_answers.select(SEEN_ANSWERS.address))
        return [
            counts_upsert,
            seen_append,
            LATE_ANSWERS.append(new_answers.filter(is_late)),
        ]

    answers = feed.stream("survey_answers").withColumn(
        "month", month_start("answered_at")
    )
    return feed.start("answer_progress", answers, store, build_changes)


def stream_survey_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated answers per team and day, with late arrivals counted separately."""
    return replay(spark, data_dir, follow_answer_progress).read(PROGRESS).drop("month")
