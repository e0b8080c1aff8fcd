"""Staffing rule checks: training, department commitments, availability, absence and confirmation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    expr,
    size,
    sort_array,
)

from rosterspark.functions.lists import all_matching_names, first_matching_name
from rosterspark.model import (
    BLOCKING_DEPARTMENTS,
    PERSON,
    PERSON_DAY,
    PERSON_ROLE,
    ROLES,
    Role,
)
from rosterspark.operators.facts import (
    filter_blocking_commitments,
    filter_named_and_dated,
    is_absent,
    filter_named,
    with_day_facts,
    with_latest_answer,
    with_person_facts,
)
from rosterspark.operators.intervals import absence_spells
from rosterspark.operators.keyed import (
    with_match_flag,
    semi_join,
    join_on,
    aggregate_by_key,
)

SHIFT_COLUMNS = ("entry_id", "team_id", "period", "service_date", "role", "person")


def ineligible_assignments(entries: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Return shifts, including undated ones, in a role that the person is not yet trained for."""
    return semi_join(
        filter_named(entries).select(*SHIFT_COLUMNS), restrictions, PERSON_ROLE
    )


def commitment_conflicts(
    entries: DataFrame,
    commitments: DataFrame,
    departments: Sequence[str] = BLOCKING_DEPARTMENTS,
) -> DataFrame:
    """Return shifts on days when the person has a commitment to one of ``departments``."""
    return semi_join(
        filter_named_and_dated(entries).select(*SHIFT_COLUMNS),
        filter_blocking_commitments(commitments, departments),
        PERSON_DAY,
    )


def unavailable_assignments(entries: DataFrame, answers: DataFrame) -> DataFrame:
    """Return shifts whose latest answer is not a yes: ``no_answer``, ``blank`` or ``declined``."""
    reason = first_matching_name(
        no_answer=col("answer").isNull(),
        blank=col("answer.available").isNull(),
        otherwise="declined",
    )
    return (
        with_latest_answer(filter_named_and_dated(entries), answers)
        .filter("answer.available IS NOT TRUE")
        .select(*SHIFT_COLUMNS, reason.alias("reason"))
    )


def absence_conflicts(entries: DataFrame, absences: DataFrame) -> DataFrame:
    """Return shifts that fall within one of the person's absence intervals."""
    intervals = absence_spells(absences).select(*PERSON, "from_date", "to_date")
    return (
        join_on(filter_named_and_dated(entries), intervals, PERSON)
        .filter("service_date BETWEEN from_date AND to_date")
        .select(*SHIFT_COLUMNS)
    )


def pending_confirmations(
    entries: DataFrame, conditional: DataFrame, commitments: DataFrame
) -> DataFrame:
    """Return one row per shift and confirming department, marked ``conflict`` or ``to_confirm``."""
    person_departments = aggregate_by_key(
        conditional.filter("department IS NOT NULL"), [*PERSON, "department"]
    )
    pending = join_on(filter_named_and_dated(entries), person_departments, PERSON)
    return with_match_flag(
        pending, commitments, [*PERSON_DAY, "department"], "clash"
    ).selectExpr(
        *SHIFT_COLUMNS, "department", "if(clash, 'conflict', 'to_confirm') AS status"
    )


def double_bookings(entries: DataFrame) -> DataFrame:
    """Return people assigned to two or more distinct slots on the same day."""
    duplicate_keys = aggregate_by_key(
        filter_named_and_dated(entries), PERSON_DAY, n=count("*")
    ).filter("n > 1")
    candidates = join_on(entries, duplicate_keys, PERSON_DAY, "left_semi")
    by_service = aggregate_by_key(
        candidates, [*PERSON_DAY, "service_id"], roles=collect_set("role")
    )
    by_day = aggregate_by_key(
        by_service,
        ("team_id", "service_date", "person"),
        n_slots=F.sum(size("roles")),
        n_services=count("*"),
        role_list=collect_set(sort_array("roles")),
    )
    role_list = expr("array_join(sort_array(array_distinct(flatten(role_list))), ',')")
    return by_day.filter("n_slots > 1").withColumn("role_list", role_list)


def staffing_findings(
    shifts: DataFrame,
    restrictions: DataFrame,
    commitments: DataFrame,
    answers: DataFrame,
    absences: DataFrame,
    conditional: DataFrame,
    roles: Sequence[Role] = ROLES,
    departments: Sequence[str] = BLOCKING_DEPARTMENTS,
) -> DataFrame:
    """Return one row per shift and triggered ``rule``. Undated shifts can only be ``ineligible``."""
    enriched = with_day_facts(
        shifts, answers, committed=filter_blocking_commitments(commitments, departments)
    )
    enriched = with_person_facts(enriched, absences, restrictions, conditional, roles)
    is_dated = col("service_date").isNotNull()
    triggered_rules = all_matching_names(
        ineligible=array_contains("barred", col("role")),
        commitment=col("committed"),
        unavailable=is_dated & ~col("available"),
        absent=is_absent(col("service_date")),
        conditional=is_dated & col("conditional"),
    )
    return enriched.select(*shifts.columns, explode(triggered_rules).alias("rule"))


def rule_violations(
    shifts: DataFrame,
    restrictions: DataFrame,
    commitments: DataFrame,
    answers: DataFrame,
    departments: Sequence[str] = BLOCKING_DEPARTMENTS,
) -> DataFrame:
    """Return shifts with training, department or availability violations, listed in ``rules``."""
    enriched = with_day_facts(
        shifts, answers, committed=filter_blocking_commitments(commitments, departments)
    )
    violated_rules = all_matching_names(
        ineligible=col("restricted"),
        commitment=col("committed"),
        unavailable=expr("service_date IS NOT NULL AND NOT available"),
    )
    return (
        with_match_flag(enriched, restrictions, PERSON_ROLE, "restricted")
        .select(*shifts.columns, violated_rules.alias("rules"))
        .filter("size(rules) > 0")
    )
