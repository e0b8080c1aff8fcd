"""Derive per-person and per-person-day attributes from the input tables.

Names match exactly and only within a team. Every table is aggregated to one row per key before it
is joined, so duplicate rows never cause join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, exists, expr

from rosterspark.functions.dates import month_start
from rosterspark.functions.documents import role_keys
from rosterspark.functions.lists import elements
from rosterspark.model import (
    BLOCKING_DEPARTMENTS,
    PERSON,
    PERSON_DAY,
    PERSON_ROLE,
    ROLES,
    Role,
)
from rosterspark.operators.intervals import absence_spells
from rosterspark.operators.keyed import (
    repartition_by_key_range,
    join_on,
    key_hash,
    join_lookup,
    build_lookup_table,
    aggregate_by_key,
    union_by_name,
)


def filter_named(df: DataFrame) -> DataFrame:
    """Keep rows with a non-empty ``person``. An entry without one is a vacancy, not a shift."""
    return df.filter("person != ''")


def filter_named_and_dated(df: DataFrame) -> DataFrame:
    """Keep rows with a non-empty ``person`` and a non-null ``service_date``."""
    return df.filter("person != '' AND service_date IS NOT NULL")


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the service date's month."""
    return df.withColumn("month", month_start("service_date"))


def filter_blocking_commitments(
    commitments: DataFrame, departments: Sequence[str] = BLOCKING_DEPARTMENTS
) -> DataFrame:
    """Keep commitments that prevent a person from taking a shift on the same day."""
    return filter_named_and_dated(commitments).filter(
        col("department").isin(list(departments))
    )


def with_sortable_answer(answers: DataFrame) -> DataFrame:
    """Add ``answer``, a sortable struct whose maximum is the latest answer."""
    return filter_named_and_dated(answers).selectExpr(
        "*", "struct(answered_at, answer_id, available) AS answer"
    )


def aggregate_by_person_day(df: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per person and date, with its ``month``, clustered for storage.

    Rows are clustered by team and each person's rows are contiguous, which keeps files and
    downstream shuffles small.
    """
    person_days = repartition_by_key_range(df, PERSON_DAY).groupBy(
        key_hash(PERSON), *PERSON_DAY
    )
    person_days = person_days.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return with_month(person_days).select(*PERSON_DAY, "month", *aggregates)


def latest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest answer per person-day: ``answered_at``, ``answer_id`` and ``available``."""
    latest = aggregate_by_key(
        with_sortable_answer(answers), PERSON_DAY, answer=F.max("answer")
    )
    return latest.select(*PERSON_DAY, "answer.*")


def with_latest_answer(df: DataFrame, answers: DataFrame) -> DataFrame:
    """Add the latest ``answer`` for each row's person and date, or null if there is none."""
    latest = build_lookup_table(
        with_sortable_answer(answers), PERSON_DAY, answer=F.max("answer")
    )
    return _join_day_lookup(df, latest)


def _build_day_lookup(
    answers: DataFrame, flag_sources: dict[str, DataFrame]
) -> DataFrame:
    combined = union_by_name(
        with_sortable_answer(answers).select(*PERSON_DAY, "answer"),
        *(
            filter_named_and_dated(df).selectExpr(*PERSON_DAY, f"true AS {name}")
            for name, df in flag_sources.items()
        ),
    )
    return build_lookup_table(
        combined,
        PERSON_DAY,
        answered=expr("max(answer) IS NOT NULL"),
        available=expr("max(answer).available IS TRUE"),
        **{f"n_{name}": count(name) for name in flag_sources},
        **{name: count(name) > 0 for name in flag_sources},
    )


def build_day_facts(answers: DataFrame, **flag_sources: DataFrame) -> DataFrame:
    """Aggregate several tables to one row per person and date in a single shuffle.

    ``answered`` is true if there is an answer and ``available`` if the latest is a yes. A flag
    source such as ``served=entries`` adds ``n_served``, that table's row count for the person and
    date, and ``served``, whether the count is nonzero.
    """
    count_columns = (f"n_{name}" for name in flag_sources)
    return _build_day_lookup(answers, flag_sources).select(
        *PERSON_DAY, "answered", "available", *count_columns, *flag_sources
    )


def _join_day_lookup(df: DataFrame, day_lookup: DataFrame) -> DataFrame:
    """Left join a lookup table built from the answers, without broadcasting or reshuffling it.

    Answers compress so well that their file size would make them look small enough to broadcast.
    """
    return join_lookup(df, day_lookup.hint("merge"), PERSON_DAY)


def with_day_facts(
    df: DataFrame, answers: DataFrame, **flag_sources: DataFrame
) -> DataFrame:
    """Add ``available`` and one flag per source (see ``build_day_facts``), defaulting to false."""
    flags = ["available", *flag_sources]
    joined = _join_day_lookup(df, _build_day_lookup(answers, flag_sources))
    return joined.select(*df.columns, *flags).fillna(False, flags)


def _absence_interval_structs(absences: DataFrame) -> DataFrame:
    return absence_spells(absences).selectExpr(
        *PERSON, "struct(from_date, to_date) AS spell"
    )


def with_absence_intervals(df: DataFrame, absences: DataFrame) -> DataFrame:
    """Add ``spells``, each person's merged absence intervals.

    The intervals are disjoint, so the array size is bounded by the number of calendar days.
    """
    intervals = aggregate_by_key(
        _absence_interval_structs(absences), PERSON, spells=collect_list("spell")
    )
    return join_on(df, intervals, PERSON, "left")


def with_person_facts(
    df: DataFrame,
    absences: DataFrame,
    restrictions: DataFrame,
    conditional: DataFrame,
    roles: Sequence[Role] = ROLES,
) -> DataFrame:
    """Add ``spells`` (see ``with_absence_intervals``), ``barred`` and ``conditional`` in one join.

    ``barred`` lists the ``roles`` that the person may not take, and ``conditional`` indicates
    whether another department must confirm their shifts.
    """
    facts = union_by_name(
        _absence_interval_structs(absences),
        restrictions.filter(col("role").isin(role_keys(roles))).select(*PERSON_ROLE),
        conditional.select(*PERSON, "department"),
    )
    person_facts = aggregate_by_key(
        facts,
        PERSON,
        spells=collect_list("spell"),
        barred=collect_set("role"),
        conditional=count("department") > 0,
    )
    return join_on(df, person_facts, PERSON, "left").withColumns(
        {"barred": elements("barred"), "conditional": expr("conditional IS TRUE")}
    )


def is_absent(day: Column) -> Column:
    """Return whether ``day`` falls within any absence interval in the row's ``spells``."""
    return exists(
        elements("spells"),
        lambda interval: day.between(interval["from_date"], interval["to_date"]),
    )
