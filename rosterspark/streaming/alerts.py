"""Streaming alerts for team leaders: dropouts and cross-department scheduling conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from rosterspark.model import PERSON_DAY
from rosterspark.operators.facts import (
    filter_blocking_commitments,
    filter_named_and_dated,
    with_month,
)
from rosterspark.operators.keyed import (
    semi_join,
    join_on,
    prefilter_by_batch,
    aggregate_by_key,
    union_by_name,
)
from rosterspark.operators.replacements import dropout_alerts, has_replacement
from rosterspark.session import checkpoint
from rosterspark.sources.store import Change, BatchStats, Store, Table
from rosterspark.sources.tables import Tables
from rosterspark.streaming.feed import Feed, replay

ALERTS = Table("dropout_alerts", month="month")
CASES = Table("dropout_cases", PERSON_DAY, month="month")

SHIFTS = Table("seen_shifts", PERSON_DAY, month="month")
POSTINGS = Table("earliest_postings", PERSON_DAY, month="month")
CONFLICTS = Table("live_conflicts", ["entry_id"], month="month")

ESCALATE_AFTER = "INTERVAL 24 HOURS"


def _read_notice_stream(feed: Feed) -> DataFrame:
    return (
        filter_named_and_dated(feed.stream("dropouts"))
        .drop("reason")
        .dropDuplicates(["notice_id"])
    )


def get_affected_shifts(entries: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the shift entries matching a batch of notices, pushing down a filter on its dates."""
    # Collects only one row per distinct date, regardless of batch size.
    counts_by_date = dict(notices.groupBy("service_date").count().collect())
    entries_on_dates = entries.filter(col("service_date").isin(list(counts_by_date)))
    candidates = prefilter_by_batch(
        entries_on_dates, notices, PERSON_DAY, sum(counts_by_date.values())
    )
    return semi_join(candidates, notices, PERSON_DAY).select(
        "entry_id", "service_id", *PERSON_DAY, "role"
    )


def _build_alerts(notices: DataFrame, tables: Tables) -> DataFrame:
    shifts = checkpoint(get_affected_shifts(tables["shift_entries"], notices))
    n_shifts, min_id, max_id = shifts.selectExpr(
        "count(*)", "min(service_id)", "max(service_id)"
    ).first()
    services = tables["draft_services"].filter(
        col("service_id").between(min_id, max_id)
    )
    return dropout_alerts(
        notices,
        shifts,
        prefilter_by_batch(services, shifts, ["service_id"], n_shifts),
        prefilter_by_batch(
            tables["restrictions"], shifts, ["team_id", "role"], n_shifts
        ),
    )


def follow_dropout_alerts(feed: Feed, store: Store) -> StreamingQuery:
    """Append alerts for each new dropout notice, using the roster as of processing time."""

    def build_changes(notices: DataFrame) -> list[Change]:
        return [ALERTS.append(with_month(_build_alerts(notices, feed.tables)))]

    return feed.start(
        "dropout_alerts", _read_notice_stream(feed), store, build_changes, stateful=True
    )


def stream_dropout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each dropout, with the affected shift and the first eligible standby."""
    return replay(spark, data_dir, follow_dropout_alerts).read(ALERTS).drop("month")


def follow_escalations(feed: Feed, store: Store) -> StreamingQuery:
    """Track when each dropout was first reported and when a replacement was first named."""

    def build_changes(cases: DataFrame) -> list[Change]:
        return [CASES.upsert(with_month(cases))]

    cases = (
        _read_notice_stream(feed)
        .groupBy(*PERSON_DAY)
        .agg(
            F.min("reported_at").alias("opened_at"),
            F.min(when(has_replacement(), col("reported_at"))).alias("resolved_at"),
            count("*").alias("n_notices"),
        )
    )
    return feed.start(
        "escalations", cases, store, build_changes, stateful=True, output_mode="update"
    )


def escalations(store: Store) -> DataFrame:
    """Return dropouts with no replacement named within 24 hours of the first notice.

    A case is included from its first notice until any notice, even a late-arriving one, shows
    that it was resolved in time. Use ``opened_at`` to determine its deadline.
    """
    resolved_in_time = f"resolved_at <= opened_at + {ESCALATE_AFTER}"
    return store.read(CASES).filter(f"({resolved_in_time}) IS NOT TRUE").drop("month")


def stream_unresolved_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropouts to escalate: those with no replacement within 24 hours of the first notice."""
    return escalations(replay(spark, data_dir, follow_escalations))


def follow_commitment_conflicts(feed: Feed, store: Store) -> StreamingQuery:
    """Upsert one row per shift that conflicts with a blocking commitment, in any arrival order.

    A stream-stream join would match each shift to every duplicate of a commitment. Instead, this
    stores the shifts and only the earliest posting per person and date, and each micro-batch
    looks up its keys in both tables.
    """
    shift_cols = ("entry_id", *PERSON_DAY, "role")
    key_cols = POSTINGS.address

    def build_changes(batch_df: DataFrame) -> list[Change]:
        batch_stats = BatchStats(batch_df, "month")

        def union_with_stored(
            table: Table, new_df: DataFrame, keys_df: DataFrame
        ) -> DataFrame:
            stored = semi_join(
                store.read_near(table, keys_df, extent=batch_stats), keys_df, key_cols
            )
            return new_df.union(stored.select(new_df.columns))

        new_shifts = batch_df.filter("entry_id IS NOT NULL").drop("posted_at")
        new_postings = batch_df.filter("entry_id IS NULL")
        postings = union_with_stored(
            POSTINGS, new_postings.select(*key_cols, "posted_at"), keys_df=batch_df
        )
        earliest = checkpoint(
            aggregate_by_key(postings, key_cols, posted_at=F.min("posted_at"))
        )
        conflicts = join_on(
            union_with_stored(SHIFTS, new_shifts, keys_df=new_postings),
            earliest,
            key_cols,
        ).selectExpr(
            *shift_cols,
            "month",
            "posted_at",
            "greatest(posted_at, entered_at) AS arose_at",
            "if(posted_at > entered_at, 'commitment', 'assignment') AS caused_by",
        )
        return [
            SHIFTS.append(new_shifts),
            POSTINGS.upsert(earliest),
            CONFLICTS.upsert(conflicts),
        ]

    events = union_by_name(
        filter_named_and_dated(feed.stream("shift_entries")).select(
            *shift_cols, "entered_at"
        ),
        filter_blocking_commitments(feed.stream("commitments")).select(
            *PERSON_DAY, "posted_at"
        ),
    )
    return feed.start("commitment_conflicts", with_month(events), store, build_changes)


def stream_commitment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicts with the children's department, indicating which roster changed last."""
    return (
        replay(spark, data_dir, follow_commitment_conflicts)
        .read(CONFLICTS)
        .drop("month")
    )
