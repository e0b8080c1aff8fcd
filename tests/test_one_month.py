"""Tests on one full month of pseudonymized data, with hand-calculated expected values."""

from datetime import date, datetime

import pytest

from rosterspark.operators import calendar, cover, replacements, rules, totals, workload
from tests.messy import ROLE_KEYS
from tests.support import to_multiset, document, table

# Maps each service day in May 2026 to (crew in role order, standby list).
ROSTER = {
    3: ("P10 P04 P11 P14 P09", "P01 P05 P12 P07"),
    7: ("P08 P13 P06 P03 P01", "P04 P10 P09 P11 P14"),
    10: ("P06 P04 P07 P09 P11", "P03 P01 P10 P14"),
    14: ("P12 P08 P02 P04 P06", "P01 P10 P09 P13 P11 P14"),
    17: ("P13 P14 P05 P10 P07", "P04 P01 P09 P11"),
    21: ("P09 P02 P11 P12 P08", "P06 P04 P01 P10 P13 P14"),
    24: ("P02 P13 P10 P09 P05", "P04 P01 P07 P11"),
    28: ("P10 P03 P04 P12 P14", "P08 P01 P09 P13 P11"),
    31: ("P01 P06 P07 P11 P04", "P03 P08 P05 P12 P10 P09 P13 P14"),
}
LOADS = [
    (person, shifts, tier)
    for people, shifts, tier in (
        ("P04", 5, "high"),
        ("P06 P09 P10 P11", 4, ""),
        ("P02 P07 P08 P12 P13 P14", 3, ""),
        ("P01 P03 P05", 2, "low"),
    )
    for person in people.split()
]
MONTH = {"team_id": "team", "period": date(2026, 5, 1)}


def make_service_row(day: int, **columns) -> dict:
    return {**MONTH, "service_id": day, "service_date": date(2026, 5, day), **columns}


@pytest.fixture(scope="module")
def entries(spark):
    rows = [
        make_service_row(
            day, entry_id=10 * day + position, role=ROLE_KEYS[position], person=person
        )
        for day, (crew, _) in ROSTER.items()
        for position, person in enumerate(crew.split())
    ]
    return table(spark, "shift_entries", rows)


@pytest.fixture(scope="module")
def services(spark):
    rows = [
        make_service_row(day, standby=standby.split())
        for day, (_, standby) in ROSTER.items()
    ]
    return table(spark, "draft_services", rows)


def test_recomputes_document_totals_and_workloads(spark):
    days = [
        {"asignados": dict(zip(ROLE_KEYS, crew.split()))} for crew, _ in ROSTER.values()
    ]
    result = totals.recompute_totals(
        table(spark, "schedule_archive", [document(dias=days)])
    ).first()
    assert tuple(result.meta.stats) == (9, 14, 5, 45)
    assert [tuple(load) for load in result.turnos_por_persona] == LOADS


def test_ranks_people_by_workload(entries):
    ranked = workload.ranked_loads(workload.person_loads(entries))
    assert sorted(to_multiset(ranked, "load_pos", "person", "shifts", "tier")) == [
        (position, *load) for position, load in enumerate(LOADS)
    ]


def test_service_calendar_matches_roster_dates(spark):
    dates = calendar.service_calendar(table(spark, "roster_drafts", [MONTH])).collect()
    assert [row.service_date.day for row in dates] == list(ROSTER)
    assert [row.is_sunday for row in dates] == [True, False] * 4 + [True]


def test_replacements_respect_role_restrictions_and_other_dropouts(
    spark, entries, services
):
    trainees = [
        make_service_row(1, person=person, role="obs")
        for person in ("P04", "P07", "P11")
    ]
    restrictions = table(spark, "restrictions", trainees)
    assert rules.ineligible_assignments(entries, restrictions).isEmpty()
    assert (
        replacements.replacement_candidates(entries, services, restrictions).count()
        == 219
    )
    dropouts = table(
        spark,
        "dropouts",
        [make_service_row(3, person="P10"), make_service_row(3, person="P05")],
    )
    candidates = replacements.replacement_candidates(
        entries, services, restrictions, dropouts
    )
    assert to_multiset(candidates, "candidate", "standby_pos") == {
        ("P01", 0): 1,
        ("P12", 2): 1,
    }


def test_standby_pool_is_derived_from_availability(spark, entries, services):
    answers = [
        make_service_row(
            day,
            person=person,
            available=True,
            answer_id=0,
            answered_at=datetime(2026, 4, 1),
        )
        for day, crew_and_standby in ROSTER.items()
        for person in " ".join(crew_and_standby).split()
    ]
    empty_tables = (table(spark, name, []) for name in ("commitments", "absences"))
    pool = cover.standby_pool(
        services, table(spark, "survey_answers", answers), entries, *empty_tables
    )
    assert to_multiset(pool, "service_date", "standby_pos", "person") == {
        (date(2026, 5, day), position, person): 1
        for day, (_, standby) in ROSTER.items()
        for position, person in enumerate(sorted(standby.split()))
    }
