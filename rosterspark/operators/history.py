"""Analyze the save and draft history of each team's monthly rosters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    expr,
    floor,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from rosterspark.functions.dates import month_start, month_diff
from rosterspark.functions.documents import role_keys, slot_names
from rosterspark.functions.lists import (
    elements,
    first_matching_name,
    named_struct,
    consecutive_runs,
)
from rosterspark.functions.text import is_named, name_or_null
from rosterspark.model import ROLES, SAVE_ORDER, TEAM_MONTH, Role
from rosterspark.operators import flatten, ordered
from rosterspark.operators.facts import filter_named_and_dated
from rosterspark.operators.keyed import semi_join, join_on, aggregate_by_key
from rosterspark.operators.parsing import current_saves, valid_saves, with_sections
from rosterspark.session import checkpoint, staged

# Columns used by the release checks. An invalid save has a null period.
RELEASE_CHECK_COLUMNS = (*SAVE_ORDER, *TEAM_MONTH, "message", "digest")


def with_digest(saves: DataFrame) -> DataFrame:
    """Add ``digest``, a SHA-256 hash of the body used in place of it for comparisons."""
    return saves.withColumn("digest", sha2("body", 256))


def release_outcomes(saves: DataFrame) -> DataFrame:
    """Determine the release outcome of each distinct save.

    Returns ``RELEASE_CHECK_COLUMNS``, ``outcome``, ``release_no`` and ``live_save_id``. The outcome
    is ``failed`` if the save is invalid, ``no_message`` if it has no message, ``unchanged`` if its
    body matches the month's last release, and otherwise ``published``.

    A save with a message either becomes the last release or equals it. Comparing each with the
    previous such save is therefore sufficient, and no outcome depends on another being computed.
    """
    distinct_saves = staged(saves.select(*RELEASE_CHECK_COLUMNS).distinct())
    with_live_digest = ordered.with_window_columns(
        ordered.split_large_groups(distinct_saves, TEAM_MONTH, SAVE_ORDER),
        TEAM_MONTH,
        SAVE_ORDER,
        live_digest=ordered.last_preceding(when(is_named("message"), col("digest"))),
    )
    outcome = first_matching_name(
        failed=isnull("period"),
        no_message=~is_named("message"),
        unchanged=expr("digest = live_digest"),
        otherwise="published",
    )
    is_published = col("outcome") == "published"
    release_id = when(is_published, col("save_id"))
    numbered = ordered.with_window_columns(
        with_live_digest.withColumn("outcome", outcome),
        TEAM_MONTH,
        SAVE_ORDER,
        n_releases=ordered.sum_preceding(is_published.cast("int")),
        last_release=ordered.last_preceding(release_id),
    )
    return numbered.select(
        *RELEASE_CHECK_COLUMNS,
        "outcome",
        when(is_published, col("n_releases") + 1).cast("int").alias("release_no"),
        coalesce(release_id, "last_release").alias("live_save_id"),
    )


def slot_history(parsed: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Return one row per run of consecutive valid saves with the same slot assignee (SCD Type 2).

    Each save is compared with the previous one before exploding, so only assignee changes are kept
    as rows. A change opens a validity interval and closes the slot's previous one; an open interval
    has a null ``valid_to``.
    """
    assignees = transform(slot_names(roles), name_or_null).alias("holders")
    saves = with_sections(valid_saves(parsed)).select(
        *SAVE_ORDER, *TEAM_MONTH, assignees
    )
    saves = ordered.with_window_columns(
        ordered.split_large_groups(staged(saves.distinct()), TEAM_MONTH, SAVE_ORDER),
        TEAM_MONTH,
        SAVE_ORDER,
        earlier=ordered.last_preceding(col("holders")),
    )

    def detect_change(current: Column, previous: Column) -> Column:
        return when(~current.eqNullSafe(previous), named_struct(person=current))

    slot_diffs = posexplode(zip_with("holders", elements("earlier"), detect_change))
    changes = saves.select(
        *TEAM_MONTH,
        *SAVE_ORDER,
        *ordered.BLOCK_COLUMNS,
        slot_diffs.alias("slot", "change"),
    ).filter("change IS NOT NULL")
    intervals = ordered.with_window_columns(
        changes,
        [*TEAM_MONTH, "slot"],
        SAVE_ORDER,
        end=ordered.following(struct(*SAVE_ORDER)),
    )
    return intervals.filter("change.person IS NOT NULL").select(
        *TEAM_MONTH,
        floor(col("slot") / len(roles)).cast("int").alias("service_pos"),
        get(lit(role_keys(roles)), col("slot") % len(roles)).alias("role"),
        col("save_id").alias("from_save_id"),
        "change.person",
        col("saved_at").alias("valid_from"),
        col("end.save_id").alias("to_save_id"),
        col("end.saved_at").alias("valid_to"),
    )


def draft_publication_drift(
    parsed: DataFrame, entries: DataFrame, roles: Sequence[Role] = ROLES
) -> DataFrame:
    """Return dated shifts found in a month's current save or its planning sheet, but not both."""
    shift_key = (*TEAM_MONTH, "service_date", "role", "person")
    current = checkpoint(current_saves(parsed))
    saved_shifts = filter_named_and_dated(flatten.shifts(with_sections(current), roles))
    draft_shifts = filter_named_and_dated(entries).filter(
        col("role").isin(role_keys(roles))
    )
    combined = saved_shifts.selectExpr(*shift_key, "true AS saved").union(
        draft_shifts.selectExpr(*shift_key, "false")
    )
    source_flags = aggregate_by_key(
        combined, shift_key, saved=bool_or("saved"), drafted=expr("bool_or(NOT saved)")
    )
    return semi_join(
        source_flags.filter("saved != drafted"), current, TEAM_MONTH
    ).selectExpr(*shift_key, "if(saved, 'document_only', 'draft_only') AS side")


def publication_timeliness(parsed: DataFrame, services: DataFrame) -> DataFrame:
    """Report whether each planned month had a valid save by the day before its first service."""
    planned_months = aggregate_by_key(
        services.filter("service_date IS NOT NULL"),
        TEAM_MONTH,
        first_service=F.min("service_date"),
    )
    saves = valid_saves(parsed).select(*SAVE_ORDER, *TEAM_MONTH).distinct()
    save_stats = aggregate_by_key(
        saves,
        TEAM_MONTH,
        n_saves=count("*"),
        first_saved_on=F.min("saved_at").cast("date"),
    )
    lead_days = datediff("first_service", "first_saved_on")
    status = first_matching_name(
        never=lead_days.isNull(), on_time=lead_days >= 1, otherwise="late"
    )
    return (
        join_on(planned_months, save_stats, TEAM_MONTH, "left")
        .fillna({"n_saves": 0})
        .withColumns({"lead_days": lead_days, "status": status})
    )


def carried_notes(drafts: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive months with an identical note in a team's drafts."""
    note_key = ("team_id", "label", "text")
    notes = drafts.select(
        "team_id", month_start("period").alias("month"), inline("notes")
    )
    note_months = aggregate_by_key(
        notes.filter("label IS NOT NULL AND text != ''"),
        note_key,
        months=sort_array(collect_set("month")),
    )
    runs = consecutive_runs(
        "months", lambda month, next_month: add_months(month, 1) == next_month
    )
    return (
        note_months.filter("size(months) > 1")
        .select(*note_key, inline(runs).alias("first_period", "last_period"))
        .filter("first_period < last_period")
        .withColumn("n_months", month_diff("first_period", "last_period") + 1)
    )
