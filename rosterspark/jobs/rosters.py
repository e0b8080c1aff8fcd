"""Maintain staffing tables: audit findings, current availability and the roster after dropouts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from rosterspark.functions.lists import first_matching_name
from rosterspark.functions.text import is_named
from rosterspark.jobs.intake import (
    SECOND_RUN_CUTOFF,
    parse_for_loading,
    quarantine_invalid_saves,
    split_by_arrival,
)
from rosterspark.model import NOTICE_ORDER, PERSON_DAY, TEAM_DAY, TEAM_MONTH
from rosterspark.operators import facts, flatten, rules
from rosterspark.operators.keyed import (
    semi_join,
    repartition_by_key_range,
    join_on,
    lacking,
    union_by_name,
)
from rosterspark.operators.parsing import current_saves, with_sections
from rosterspark.operators.replacements import latest_notices, has_replacement
from rosterspark.session import checkpoint, rematerialize, staged
from rosterspark.sources.store import Store, Table
from rosterspark.sources.tables import Tables

FINDINGS = Table("staffing_findings", month="period")

AVAILABILITY = Table("availability", PERSON_DAY, month="month")
COUNTED_ANSWERS = Table("counted_answers", ["answer_id"], month="month")
REJECTED_ANSWERS = Table("rejected_answers", ["answer_id"])

ROSTER = Table("roster", ["entry_id"], month="month")
# Notices that matched no shift on arrival. ``is_waiting`` marks those that are still unmatched.
UNMATCHED_NOTICES = Table("unmatched_notices", ["notice_id"])


def audit_saves(
    saves: DataFrame,
    restrictions: DataFrame,
    commitments: DataFrame,
    answers: DataFrame,
    absences: DataFrame,
    conditional: DataFrame,
    store: Store,
) -> None:
    """Audit the current save of each team and month and overwrite the stored findings."""
    parsed = checkpoint(parse_for_loading(saves))
    shifts = flatten.shifts(with_sections(current_saves(parsed)))
    findings = rules.staffing_findings(
        shifts, restrictions, commitments, answers, absences, conditional
    ).select(*TEAM_MONTH, "service_pos", "role", "rule", "service_date", "person")
    store.commit(FINDINGS.replace(findings), quarantine_invalid_saves(parsed, store))


def staffing_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the saved JSON rosters against every staffing rule and store the findings."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output)
    audit_saves(
        tables.saves(),
        tables["restrictions"],
        tables["commitments"],
        tables["survey_answers"],
        tables["absences"],
        tables["conditional_members"],
        store,
    )
    return store.read(FINDINGS)


def _filter_new_answers(answers: DataFrame, store: Store) -> DataFrame:
    """Deduplicate answers and drop those already counted, shuffling only IDs for the lookup."""
    if COUNTED_ANSWERS in store:
        counted_answers = store.read_near(COUNTED_ANSWERS, answers)
        duplicate_ids = staged(
            answers.select("answer_id").join(counted_answers, "answer_id", "left_semi")
        )
        if not duplicate_ids.isEmpty():
            answers = rematerialize(
                duplicate_ids, answers.join(duplicate_ids, "answer_id", "left_anti")
            )
    return rematerialize(
        answers, repartition_by_key_range(answers, PERSON_DAY).distinct()
    )


def _merged_availability(new_answers: DataFrame, store: Store) -> DataFrame:
    """Return the updated availability for each person and date that has new answers."""
    new_answers = new_answers.withColumn("n_answers", lit(None).cast("long"))
    inputs = (
        facts.with_sortable_answer(source)
        for source in (new_answers, store.versions_near(AVAILABILITY, new_answers))
    )
    person_days = facts.aggregate_by_person_day(
        union_by_name(
            *(df.select(*PERSON_DAY, "answer", "n_answers") for df in inputs)
        ),
        answer=F.max("answer"),
        n_stored=F.max("n_answers"),
        n_new=count_if(isnull("n_answers")),
    )
    return person_days.filter("n_new > 0").selectExpr(
        *AVAILABILITY.address,
        "answer.answered_at",
        "answer.answer_id",
        "answer.available IS TRUE AS available",
        "coalesce(n_stored, 0) + n_new AS n_answers",
    )


def load_answers(answers: DataFrame, store: Store) -> None:
    """Upsert a batch of answers into ``availability``, keeping the latest per person and date.

    Counted answer IDs are also stored, so duplicates in this or any later batch have no effect.
    Answers missing a person or date are quarantined with a rejection reason.
    """
    reason = first_matching_name(
        no_person=~is_named("person"), no_date=isnull("service_date")
    )
    rejected = (
        answers.withColumn("reason", reason).filter("reason IS NOT NULL").distinct()
    )
    new_answers = _filter_new_answers(
        facts.with_month(facts.filter_named_and_dated(answers)).drop("received_at"),
        store,
    )
    store.commit(
        AVAILABILITY.upsert(_merged_availability(new_answers, store)),
        COUNTED_ANSWERS.append(new_answers.select(COUNTED_ANSWERS.address)),
        REJECTED_ANSWERS.append(store.unseen(REJECTED_ANSWERS, rejected)),
    )


def import_survey_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = SECOND_RUN_CUTOFF,
) -> DataFrame:
    """Merge raw answers into the availability table in two batches split by arrival time."""
    store = Store(spark, output)
    for batch in split_by_arrival(Tables(spark, data_dir)["survey_answers"], cutoff):
        load_answers(batch, store)
    return store.read(AVAILABILITY).drop("month", "answered_at")


def load_roster(entries: DataFrame, store: Store) -> None:
    """Append shifts that are not yet in the roster, with their planned assignments."""
    shifts = facts.filter_named(entries).selectExpr(
        "entry_id",
        *TEAM_DAY,
        "role",
        "person AS planned_person",
        "CAST(NULL AS BIGINT) AS notice_id",
        "'kept' AS status",
        "person",
        "CAST(NULL AS TIMESTAMP_NTZ) AS reported_at",
    )
    store.commit(ROSTER.append(store.unseen(ROSTER, facts.with_month(shifts))))


def pending_notices(store: Store) -> DataFrame:
    """Return the notices that have not yet matched a shift."""
    return store.read(UNMATCHED_NOTICES).filter("is_waiting").drop("is_waiting")


def merge_notices(dropouts: DataFrame, store: Store) -> None:
    """Apply each person's latest notice to their shifts if it is newer than the one last applied.

    A shift becomes ``replaced`` if the notice names a replacement, and ``vacated`` otherwise.
    Unmatched notices are stored and retried on every later merge, in case the shift arrives late.
    """
    pending = (
        pending_notices(store) if UNMATCHED_NOTICES in store else dropouts.limit(0)
    )
    notices = dropouts.unionByName(pending)
    roster = store.read_near(ROSTER, facts.with_month(notices), by=TEAM_DAY)
    planned_shifts = roster.select(
        "entry_id",
        *TEAM_DAY,
        "month",
        "role",
        col("planned_person").alias("person"),
        struct(*NOTICE_ORDER).alias("applied"),
    )
    updated_shifts = (
        join_on(planned_shifts, latest_notices(notices), PERSON_DAY)
        .filter(struct(*NOTICE_ORDER) > col("applied"))
        .withColumns(
            {
                "planned_person": col("person"),
                "status": when(has_replacement(), "replaced").otherwise("vacated"),
                "person": when(has_replacement(), col("replacement")),
            }
        )
    )
    unmatched = store.unseen(
        UNMATCHED_NOTICES, lacking(dropouts.distinct(), planned_shifts, PERSON_DAY)
    )
    matched = semi_join(pending, planned_shifts, PERSON_DAY).withColumn(
        "is_waiting", lit(False)
    )
    notice_updates = unmatched.withColumn("is_waiting", lit(True)).unionByName(matched)
    store.commit(
        ROSTER.upsert(updated_shifts.select(roster.columns)),
        UNMATCHED_NOTICES.upsert(notice_updates),
    )


def apply_replacements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge dropout notices into the stored roster and return it with replacements applied."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output)
    load_roster(tables["shift_entries"], store)
    merge_notices(tables["dropouts"], store)
    return store.read(ROSTER).drop("reported_at", "month")
