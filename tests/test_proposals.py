"""Property tests for roster proposals and vacancy assignments, which have no unique solution."""

import json
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg

from rosterspark.operators import workload
from rosterspark.operators.seating import Slot, Volunteer, assign_volunteers
from rosterspark.plans import staffing, substitutes
from rosterspark.session import with_settings
from rosterspark.sources.tables import Tables
from rosterspark.statements import build_statement
from tests.messy import ROLE_KEYS
from tests.support import to_multiset, read_rows, run_sql, run_statement

ALLOWED_ASSIGNMENTS_SQL = f"""
    SELECT team_id, service_date, person, role,
        EXISTS (FROM conditional_members c WHERE c.team_id = l.team_id AND c.person = l.person
                AND c.department IS NOT NULL) AS conditional
    FROM ({build_statement("latest_answers")}) l CROSS JOIN ({build_statement("roles")})
    ANTI JOIN restrictions USING (team_id, person, role)
    ANTI JOIN (
        FROM commitments WHERE department = 'children'
        UNION FROM commitments SEMI JOIN conditional_members USING (team_id, person, department)
    ) USING (team_id, person, service_date)
    ANTI JOIN absences a ON a.team_id = l.team_id AND a.person = l.person
        AND l.service_date BETWEEN from_date AND to_date
    WHERE available
"""


def max_matching_size(allowed_roles: list[list[str]], slots_per_role: int) -> int:
    """Return the maximum matching size, computed as the minimum cut over all role subsets."""
    return min(
        slots_per_role * len(cut)
        + sum(not set(roles) <= set(cut) for roles in allowed_roles)
        for size in range(len(ROLE_KEYS) + 1)
        for cut in combinations(ROLE_KEYS, size)
    )


def validate_proposal(spark, data_dir) -> tuple[int, int]:
    """Assert all roster constraints and return the filled and fillable slot counts."""
    rows = staffing.balanced_roster_proposal(spark, data_dir).collect()
    services = read_rows(data_dir, "draft_services")
    expected_slots = {
        (row["service_id"], role): 1 for row in services for role in ROLE_KEYS
    }
    assert Counter((row.service_id, row.role) for row in rows) == expected_slots

    allowed = {
        tuple(key): conditional
        for *key, conditional in to_multiset(run_sql(data_dir, ALLOWED_ASSIGNMENTS_SQL))
    }
    site_by_draft = {
        row["draft_id"]: row["site_id"] for row in read_rows(data_dir, "draft_sites")
    }
    site_by_service = {
        row["service_id"]: site_by_draft.get(row["draft_id"]) for row in services
    }
    listings = sorted(
        read_rows(data_dir, "member_sites"), key=lambda row: row["listing_id"]
    )
    site_by_person = {
        (row["team_id"], row["person"]): row["site_id"] for row in listings
    }
    for row in rows:
        assert row.site_id == site_by_service[row.service_id]
        if row.person is None:
            assert row.to_confirm is False
        else:
            assert row.person != ""
            assert (
                row.to_confirm
                is allowed[row.team_id, row.service_date, row.person, row.role]
            )
            assert site_by_person.get((row.team_id, row.person)) == row.site_id
    daily_counts = Counter(
        (row.team_id, row.service_date, row.person) for row in rows if row.person
    )
    assert max(daily_counts.values()) == 1

    eligible_roles = defaultdict(lambda: defaultdict(list))
    for team, day, person, role in allowed:
        eligible_roles[team, site_by_person.get((team, person)), day][person].append(
            role
        )
    service_counts = Counter(
        (s["team_id"], site_by_service[s["service_id"]], s["service_date"])
        for s in services
    )
    fillable = {
        day: max_matching_size(list(eligible_roles[day].values()), n)
        for day, n in service_counts.items()
    }
    shift_counts = Counter(
        (row.team_id, row.period, row.person) for row in rows if row.person
    )
    for row in rows:
        day = (row.team_id, row.site_id, row.service_date)
        assert row.n_filled == fillable[day]
        for candidate, roles in eligible_roles[day].items():
            if (
                row.role in roles
                and (row.team_id, row.service_date, candidate) not in daily_counts
            ):
                assignee_load, candidate_load = (
                    shift_counts[row.team_id, row.period, name]
                    for name in (row.person, candidate)
                )
                assert row.person and assignee_load - candidate_load < 2
    return len(daily_counts), sum(fillable.values())


def service(day: int, period: str = "May") -> list[Slot]:
    return [Slot(day, period, role) for role in ROLE_KEYS]


def test_proposal_satisfies_constraints_and_maximizes_filled_slots(
    spark, messy_dir, medium_dir
):
    for data_dir in (messy_dir, medium_dir):
        filled, fillable = validate_proposal(spark, data_dir)
        assert filled == fillable


def test_back_to_back_shift_rate_is_no_higher_at_month_boundaries(spark, medium_dir):
    assignees_by_team = defaultdict(lambda: defaultdict(set))
    proposal_df = staffing.balanced_roster_proposal(spark, medium_dir)
    for row in proposal_df.dropna(subset="person").collect():
        assignees_by_team[row.team_id][row.service_date].add(row.person)
    shift_counts, back_to_back = Counter(), Counter()
    for assignees_by_day in assignees_by_team.values():
        for prev_day, day in pairwise(sorted(assignees_by_day)):
            if (day - prev_day).days <= 4:
                shift_counts[day.month != prev_day.month] += len(assignees_by_day[day])
                back_to_back[day.month != prev_day.month] += len(
                    assignees_by_day[day] & assignees_by_day[prev_day]
                )
    assert (
        back_to_back[True] / shift_counts[True]
        <= back_to_back[False] / shift_counts[False]
    )


def test_proposal_is_deterministic_and_fairer_than_manual_roster(spark, small_dir):
    def mean_gini(shifts_df):
        return workload.workload_fairness(shifts_df).agg(avg("gini")).first()[0]

    proposal_df = staffing.balanced_roster_proposal(spark, small_dir)
    assert mean_gini(proposal_df) < 0.75 * mean_gini(
        Tables(spark, small_dir)["shift_entries"]
    )
    rows = to_multiset(proposal_df)
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert to_multiset(staffing.balanced_roster_proposal(spark, small_dir)) == rows


def test_identical_volunteers_get_equal_shifts_with_rest_and_role_rotation():
    days = [3, 7, 10, 14, 17, 21, 24, 28, 31]
    volunteers = [Volunteer(days, ROLE_KEYS, False) for _ in range(15)]
    services = list(map(service, days))
    assign_volunteers(services, volunteers)
    for volunteer in volunteers:
        assigned_slots = [
            slot for slots in services for slot in slots if slot.holder is volunteer
        ]
        assigned_days = [slot.day for slot in assigned_slots]
        assert len(assigned_days) == len({slot.role for slot in assigned_slots}) == 3
        assert all(
            next_day - day >= 7
            for day, next_day in zip(assigned_days, assigned_days[1:])
        )


PEOPLE = st.lists(st.lists(st.sampled_from(ROLE_KEYS), unique=True), max_size=32)


@settings(database=None, deadline=None, max_examples=500)
@given(people=PEOPLE, n_services=st.integers(1, 4))
def test_daily_assignment_is_maximum_matching(people, n_services):
    volunteers = [Volunteer([1], roles, False) for roles in people]
    services = [service(1) for _ in range(n_services)]
    assign_volunteers(services, volunteers)
    filled = [slot for slots in services for slot in slots if slot.holder]
    assert (
        len({slot.holder for slot in filled})
        == len(filled)
        == max_matching_size(people, n_services)
    )
    assert all(slot.role in slot.holder.roles for slot in filled)


DAYS = st.integers(1, 8)
OFFERS = st.tuples(st.sets(DAYS), st.sets(st.sampled_from(ROLE_KEYS)), st.booleans())


@settings(database=None, deadline=None, max_examples=300)
@given(
    offers=st.lists(OFFERS, max_size=20),
    dates=st.lists(st.tuples(DAYS, st.sampled_from(["May", "June"])), max_size=12),
)
def test_workload_is_balanced_per_period_even_when_periods_overlap(offers, dates):
    volunteers = [
        Volunteer(sorted(days), sorted(roles), flag) for days, roles, flag in offers
    ]
    services = [service(*day_and_period) for day_and_period in dates]
    assign_volunteers(services, volunteers)
    filled = [slot for slots in services for slot in slots if slot.holder]
    assignments = {(slot.holder, slot.day) for slot in filled}
    shift_counts = Counter((slot.holder, slot.period) for slot in filled)
    for day, n_services in Counter(day for day, _ in dates).items():
        eligible_roles = [
            volunteer.roles for volunteer in volunteers if day in volunteer.days
        ]
        assert sum(
            assigned_day == day for _, assigned_day in assignments
        ) == max_matching_size(eligible_roles, n_services)
    assert len(assignments) == len(filled)
    for slot in filled:
        candidates = [
            v for v in volunteers if slot.day in v.days and slot.role in v.roles
        ]
        assert slot.holder in candidates
        for unassigned in (v for v in candidates if (v, slot.day) not in assignments):
            assert (
                shift_counts[slot.holder, slot.period]
                - shift_counts[unassigned, slot.period]
                < 2
            )


def test_single_volunteer_rotates_through_all_roles():
    days = [3, 7, 10, 14, 17]
    services = list(map(service, days))
    assign_volunteers(services, [Volunteer(days, ROLE_KEYS, False)])
    assert {slot.role for slots in services for slot in slots if slot.holder} == set(
        ROLE_KEYS
    )


def test_vacancies_are_filled_by_distinct_eligible_unassigned_volunteers(
    spark, messy_dir
):
    candidates = to_multiset(run_statement(messy_dir, "slot_takers"))
    for row in substitutes.fill_vacancies(spark, messy_dir).collect():
        assignments = json.loads(row.proposal)
        assert len(assignments) == len(set(assignments.values())) == row.n_fillable
        assert all(
            (row.service_id, role, True, person) in candidates
            for role, person in assignments.items()
        )
