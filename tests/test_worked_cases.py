"""Test queries against hand-computed results, including negative cases and boundary values.

All people and files here are fictional. May 2026 has services on Sundays 3 to 31 and Thursdays 7 to
28.
"""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from rosterspark.catalog import QUERIES
from rosterspark.sources.tables import SCHEMAS
from tests.support import to_multiset, document, save, write_table

APRIL, MAY, JUNE, JULY = (date(2026, month, 1) for month in (4, 5, 6, 7))
NOON = datetime(2026, 4, 20, 12)
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
OTHER_TEAM = {"team_id": "other"}


def may_date(day: int | None) -> date | None:
    return day and date(2026, 5, day)


def make_person_row(person: str | None, day: int | None = None, **overrides) -> dict:
    return {
        "team_id": "team",
        "period": MAY,
        "person": person,
        "service_date": may_date(day),
        **overrides,
    }


def make_entry(
    entry_id: int, person: str | None, day: int | None, role: str = "obs", **overrides
) -> dict:
    defaults = {
        "entry_id": entry_id,
        "service_id": day or 0,
        "role": role,
        "entered_at": NOON,
    }
    return make_person_row(person, day, **defaults | overrides)


def service(day: int, *standby: str | None, **overrides) -> dict:
    defaults = {
        "service_id": day,
        "draft_id": 1,
        "service_pos": day,
        "standby": list(standby),
    }
    return make_person_row(None, day, **defaults | overrides)


def make_draft(draft_id: int = 1, **overrides) -> dict:
    return make_person_row(None, draft_id=draft_id, **overrides)


def make_answer(
    answer_id: int, person: str, day: int, available: bool | None = True, **overrides
) -> dict:
    defaults = {"answer_id": answer_id, "answered_at": NOON, "received_at": NOON}
    return make_person_row(person, day, available=available, **defaults | overrides)


def make_notice(
    notice_id: int, person: str, day: int, replacement: str | None = None, **overrides
) -> dict:
    defaults = {"notice_id": notice_id, "reported_at": NOON, "received_at": NOON}
    return make_person_row(person, day, replacement=replacement, **defaults | overrides)


def make_duty(person: str, day: int, department: str = "children", **overrides) -> dict:
    return make_person_row(
        person, day, department=department, **{"posted_at": NOON} | overrides
    )


def make_absence(person: str, first: int | None, last: int | None, **overrides) -> dict:
    return make_person_row(
        person, from_date=may_date(first), to_date=may_date(last), **overrides
    )


def make_crew_document(**crew: str) -> dict:
    return document(dias=[{"tipo": "domingo", "fecha": "03", "asignados": crew}])


@pytest.fixture
def expect(spark, tmp_path):
    def assert_result(
        query: str, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for name in SCHEMAS:
            write_table(tmp_path / f"{name}.parquet", name, tables.get(name, []))
        assert to_multiset(
            QUERIES[query](spark, str(tmp_path)), *columns.split()
        ) == Counter(expected)

    return assert_result


def test_restrictions_apply_only_to_matching_role_and_team(expect):
    expect(
        "ineligible_assignments",
        "entry_id",
        [(1,), (4,)],
        shift_entries=[
            make_entry(1, "Ana", 3),
            make_entry(2, "Ana", 7, "cam1"),
            make_entry(3, "Beto", 7),
            make_entry(4, "Ana", None),
            make_entry(5, "ana", 10),
        ],
        restrictions=[make_person_row("Ana", role="obs")] * 2
        + [make_person_row("Beto", role="obs", **OTHER_TEAM)],
    )


def test_commitment_conflict_requires_blocking_department_on_same_date(expect):
    expect(
        "commitment_conflicts",
        "entry_id",
        [(7,)],
        shift_entries=[make_entry(day, "Ana", day) for day in (7, 10, 14, 21, 24)],
        commitments=[
            *[make_duty("Ana", 7)] * 2,
            make_duty("Ana", 10, "music"),
            make_duty("Ana", 14, "Children"),
            make_duty("Ana", 17),
            make_duty("Ana", 24, **OTHER_TEAM),
        ],
    )


def test_latest_answer_determines_availability(expect):
    expect(
        "unavailable_assignments",
        "entry_id reason",
        [(3, "no_answer"), (10, "blank"), (14, "declined")],
        shift_entries=[make_entry(day, "Ana", day) for day in (3, 7, 10, 14)],
        survey_answers=[
            make_answer(1, "Ana", 3, **OTHER_TEAM),
            make_answer(3, "Ana", 7, False),
            make_answer(2, "Ana", 7, answered_at=NOON + TICK),
            make_answer(4, "Ana", 10),
            make_answer(5, "Ana", 10, None),
            make_answer(6, "Ana", 14, False),
        ],
    )


def test_absence_conflicts_use_inclusive_bounds_and_deduplicate_overlaps(expect):
    expect(
        "absence_conflicts",
        "entry_id",
        [(7,), (17,), (20,)],
        shift_entries=[make_entry(day, "Ana", day) for day in (6, 7, 17, 20, 21, 28)],
        absences=[
            make_absence("Ana", 7, 17),
            make_absence("Ana", 10, 20),
            make_absence("Ana", 30, 25),
            make_absence("Ana", 25, None),
            make_absence("Ana", 1, 31, **OTHER_TEAM),
        ],
    )


def test_conditional_member_conflicts_only_with_own_department(expect):
    expect(
        "pending_confirmations",
        "entry_id department status",
        [
            (14, "music", "to_confirm"),
            (21, "music", "conflict"),
            (24, "music", "to_confirm"),
        ],
        shift_entries=[
            make_entry(1, "Beto", 21),
            *(make_entry(day, "Ana", day) for day in (14, 21, 24)),
        ],
        conditional_members=[make_person_row("Ana", department="music")] * 2
        + [make_person_row("Beto")],
        commitments=[
            make_duty("Ana", 21, "music"),
            make_duty("Ana", 24),
            make_duty("Beto", 21, "music"),
        ],
    )


def test_absence_intervals_merge_when_adjacent_but_not_across_gaps(expect):
    expect(
        "absence_spells",
        "from_date to_date n_days n_absences",
        [(may_date(1), may_date(9), 9, 3), (may_date(11), may_date(11), 1, 1)],
        absences=[
            make_absence("Ana", *bounds)
            for bounds in [(1, 4), (1, 4), (2, 3), (5, 9), (11, 11)]
        ],
    )


def test_duplicate_slot_entry_is_not_a_double_booking(expect):
    expect(
        "double_bookings",
        "person n_slots n_services role_list",
        [("Beto", 2, 1, "cam1,cam2")],
        shift_entries=[
            make_entry(1, "Ana", 3),
            make_entry(2, "Ana", 3),
            make_entry(3, "Beto", 3, "cam2"),
            make_entry(4, "Beto", 3, "cam1"),
        ],
    )


def test_calendar_gaps(expect):
    sundays = [service(day, day_type="domingo") for day in (3, 10, 17, 24, 28, 30)]
    thursdays = [service(day, day_type="jueves") for day in (7, 14, 21)]
    expect(
        "calendar_gaps",
        "service_date issue n_services",
        [
            (may_date(7), "repeated", 2),
            (may_date(28), "wrong_type", 1),
            (may_date(30), "off_calendar", 1),
            (may_date(31), "missing", 0),
        ],
        roster_drafts=[make_draft()],
        draft_services=[
            *sundays,
            *thursdays,
            service(7, service_id=99, day_type="jueves"),
        ],
    )


def test_slot_history_opens_new_version_on_reassignment_and_ignores_malformed_saves(
    expect,
):
    ana_doc = make_crew_document(obs="Ana")
    beto_doc = make_crew_document(obs="Beto")
    expect(
        "slot_history",
        "person from_save_id to_save_id",
        [("Ana", 1, 4), ("Beto", 4, 5), ("Ana", 5, None)],
        schedule_files=[
            save(n, body)
            for n, body in enumerate([ana_doc, "{", ana_doc, beto_doc, ana_doc], 1)
        ],
    )


def test_drift_compares_draft_with_latest_save(expect):
    expect(
        "draft_publication_drift",
        "role person side",
        [("cam1", "Cora", "document_only"), ("cam1", "Beto", "draft_only")],
        schedule_files=[
            save(1, document()),
            save(2, make_crew_document(obs="Ana", cam1="Cora")),
        ],
        shift_entries=[
            make_entry(1, "Ana", 3),
            make_entry(2, "Beto", 3, "cam1"),
            make_entry(3, "Dani", 3, "audio"),
        ],
    )


def test_save_on_first_service_date_is_late(expect):
    midnight = datetime(2026, 5, 3)
    expect(
        "publication_timeliness",
        "team_id lead_days status",
        [("a", 1, "on_time"), ("b", 0, "late"), ("c", None, "never")],
        draft_services=[
            service(3, service_id=n, team_id=team) for n, team in enumerate("abc")
        ],
        schedule_files=[
            save(1, document(), team_id="a", saved_at=midnight - TICK),
            save(2, document(), team_id="b", saved_at=midnight),
            save(3, "{", team_id="c"),
        ],
    )


def test_carried_over_notes_require_consecutive_months(expect):
    text_by_month = {APRIL: "Llaves", MAY: "Llaves", JUNE: "Llaves ", JULY: "Llaves"}
    expect(
        "carried_notes",
        "text first_period last_period n_months",
        [("Llaves", APRIL, MAY, 2)],
        roster_drafts=[
            make_draft(
                month.month, period=month, notes=[{"label": "Ojo", "text": text}]
            )
            for month, text in text_by_month.items()
        ],
    )


def test_standby_pool_excludes_assigned_committed_and_absent_people(expect):
    people = ["Ana", "Beto", "Cora", "Dani", "Édu"]
    expect(
        "standby_pool",
        "person standby_pos",
        [("Dani", 0), ("Édu", 1)],
        draft_services=[service(3)],
        survey_answers=[make_answer(n, person, 3) for n, person in enumerate(people)],
        shift_entries=[make_entry(1, "Ana", 3), make_entry(2, "Dani", 7)],
        commitments=[make_duty("Beto", 3), make_duty("Dani", 3, "music")],
        absences=[make_absence("Cora", 3, 3), make_absence("Édu", 4, 9)],
    )


def test_standby_audit_reports_first_problem_per_entry(expect):
    problems = ["blank", "repeated", "assigned", "absent", "committed", "unavailable"]
    expect(
        "standby_list_audit",
        "standby_pos problem",
        list(enumerate(problems, 1)),
        draft_services=[service(3, "Fer", "", "Fer", "Ana", "Beto", "Cora", "Dani")],
        survey_answers=[make_answer(1, "Fer", 3)],
        shift_entries=[make_entry(1, "Ana", 3)],
        absences=[make_absence("Ana", 1, 9), make_absence("Beto", 1, 9)],
        commitments=[make_duty("Beto", 3), make_duty("Cora", 3)],
    )


def test_slot_is_uncovered_when_only_standby_is_ineligible(expect):
    expect(
        "uncovered_slots",
        "role vacant n_spare",
        [("obs", False, 1)],
        draft_services=[service(3, "Ana", "Beto")],
        shift_entries=[make_entry(1, "Ana", 3)],
        restrictions=[
            make_person_row("Beto", role="obs"),
            make_person_row("Beto", role="cam1", **OTHER_TEAM),
        ],
    )


def test_coverage_counts_each_slot_once(expect):
    totals = [(level, 5, 1) for level in ("team_month", "team", "month", "total")]
    by_role = [
        (level, 1, n) for level in ("team_role", "month_role") for n in (1, 0, 0, 0, 0)
    ]
    expect(
        "coverage_rollup",
        "level n_slots n_filled",
        totals + by_role,
        draft_services=[service(3)],
        shift_entries=[
            make_entry(1, "Ana", 3),
            make_entry(2, "Beto", 3),
            make_entry(3, "", 3, "cam1"),
        ],
    )


def test_cover_options_exclude_assignee_crew_and_duplicates(expect):
    expect(
        "cover_options",
        "person candidate standby_pos",
        [("Ana", "Cora", 2), ("Beto", "Cora", 2), ("Beto", "Dani", 5)],
        draft_services=[
            service(3, "Ana", "Beto", "Cora", None, "Cora", "Dani", "Édu", "")
        ],
        shift_entries=[
            make_entry(1, "Ana", 3),
            make_entry(2, "Beto", 3, "cam1"),
            make_entry(3, "Édu", 3, service_id=99),
            make_entry(4, "Cora", 7),
        ],
        restrictions=[make_person_row("Dani", role="obs")],
    )


def test_replacement_audit_reports_first_failed_check(expect):
    replacements = {3: "Cora", 7: "Ana", 10: "Beto", 14: "Dani", 17: "Édu", 21: "Cora"}
    verdicts = [
        "ok",
        "no_replacement",
        "already_assigned",
        "ineligible",
        "not_on_standby",
        "no_shift",
    ]
    expect(
        "replacement_audit",
        "notice_days verdict",
        [(day + 10, verdict) for day, verdict in zip(replacements, verdicts)],
        dropouts=[
            make_notice(day, "Ana", day, replacement)
            for day, replacement in replacements.items()
        ],
        draft_services=[service(day, "Beto", "Cora", "Dani") for day in replacements],
        shift_entries=[
            make_entry(1, "Beto", 10, "cam1"),
            *(make_entry(d, "Ana", d) for d in list(replacements)[:5]),
        ],
        restrictions=[make_person_row("Dani", role="obs")],
    )


UNEVEN_LOAD_ENTRIES = [
    *(make_entry(day, "Ana", day) for day in (3, 7, 10)),
    make_entry(14, "Beto", 14),
    make_entry(1, "", 3),
]


def test_fairness_metrics_for_uneven_workload(expect):
    columns = "n_people n_shifts min_load max_load median_load gini"
    expect(
        "workload_fairness",
        columns,
        [(2, 4, 1, 3, 2.0, 0.25)],
        shift_entries=UNEVEN_LOAD_ENTRIES,
    )


def test_key_person_risk_half_share_threshold_is_inclusive(expect):
    shifts = [
        make_entry(n, person, 3)
        for n, person in enumerate(["Cora", "Cora", "Beto", "Ana"])
    ]
    columns = "n_people top_person top_share people_for_half"
    expect("key_person_risk", columns, [(3, "Cora", 0.5, 1)], shift_entries=shifts)


def test_streak_requires_three_dates_and_resets_on_vacant_date(expect):
    expect(
        "service_streaks",
        "person first_date last_date n_dates",
        [("Ana", may_date(3), may_date(10), 3)],
        shift_entries=[
            *UNEVEN_LOAD_ENTRIES,
            make_entry(17, "Beto", 17),
            make_entry(21, "", 21),
            make_entry(24, "Beto", 24),
        ],
    )


def test_rolling_window_includes_preceding_27_days(expect):
    expect(
        "rolling_workload",
        "service_date shifts_28d rest_days shifts_to_date",
        [(may_date(1), 1, None, 1), (may_date(28), 2, 27, 2), (may_date(29), 2, 1, 3)],
        shift_entries=[make_entry(day, "Ana", day) for day in (1, 28, 29)],
    )


def test_main_role_ties_are_broken_by_role_order(expect):
    shifts = [
        make_entry(n, "Ana", 3, role)
        for n, role in enumerate(["cam1", "obs", "audio", "audio"])
    ]
    expect(
        "role_rotation",
        "n_roles main_role main_share",
        [(2, "obs", 0.5)],
        shift_entries=shifts,
    )


def test_retention_includes_inactive_months_and_returning_volunteers(expect):
    expect(
        "volunteer_retention",
        "cohort months_since n_active retention",
        [(MAY, 0, 2, 1.0), (MAY, 1, 0, 0.0), (MAY, 2, 1, 0.5)],
        shift_entries=[
            make_entry(1, "Ana", 3),
            make_entry(2, "Beto", 3),
            make_entry(3, "Ana", None, period=JULY),
        ],
    )


def test_crew_pair_with_multiple_roles_counts_once_per_service(expect):
    expect(
        "crew_pairs",
        "person_a person_b n_together n_a n_b overlap",
        [("Ana", "Beto", 1, 3, 2, 0.25)],
        shift_entries=[
            *UNEVEN_LOAD_ENTRIES,
            make_entry(20, "Beto", 3, "cam1"),
            make_entry(21, "Beto", 3, "cam2"),
        ],
    )


def test_training_progress_counts_restricted_and_other_roles_separately(expect):
    expect(
        "training_progress",
        "person other_shifts other_roles last_date restricted_shifts",
        [("Ana", 1, 1, may_date(3), 3), ("Cora", 0, 0, None, 0)],
        restrictions=[
            make_person_row("Ana", role="obs"),
            make_person_row("Cora", role="obs"),
            make_person_row("Beto", role=""),
        ],
        shift_entries=[*UNEVEN_LOAD_ENTRIES, make_entry(20, "Ana", 3, "cam1")],
    )


def test_agenda_deduplicates_duties_and_standby(expect):
    expect(
        "personal_agendas",
        "n_duties n_standby agenda",
        [(1, 1, "2026-05-03 standby; 2026-05-07 obs")],
        shift_entries=[
            make_entry(1, "Ana", 7),
            make_entry(2, "Ana", 7),
            make_entry(3, "Ana", None),
        ],
        draft_services=[service(3, "Ana", "Ana", "")],
    )


def test_only_offered_dates_count_as_used(expect):
    expect(
        "availability_use",
        "person n_offered n_served n_used use_rate",
        [("Ana", 2, 3, 1, 0.5), ("Beto", 0, 1, 0, None)],
        shift_entries=UNEVEN_LOAD_ENTRIES,
        survey_answers=[
            make_answer(1, "Ana", 3),
            make_answer(2, "Ana", 7, False),
            make_answer(3, "Ana", 17),
        ],
    )


def test_declined_answer_counts_as_response_but_null_does_not(expect):
    expect(
        "survey_nonresponders",
        "person last_answered_month",
        [("Beto", APRIL), ("Cora", None)],
        roster_drafts=[make_draft()],
        team_members=[
            make_person_row("Ana", member_id=1),
            make_person_row("Beto", member_id=2, joined_on=may_date(31)),
            make_person_row("Cora", member_id=3, left_on=may_date(1)),
            make_person_row("Dani", member_id=4, left_on=date(2026, 4, 30)),
        ],
        survey_answers=[
            make_answer(1, "Ana", 3, False),
            make_answer(2, "Beto", 3, None),
            make_answer(3, "Beto", 3, service_date=date(2026, 4, 30)),
        ],
    )


def test_availability_at_assignment_includes_answer_received_at_entry_time(expect):
    expect(
        "availability_at_assignment",
        "entry_id status",
        [
            (3, "confirmed"),
            (7, "confirmed_later"),
            (10, "withdrawn"),
            (14, "unconfirmed"),
        ],
        shift_entries=UNEVEN_LOAD_ENTRIES,
        survey_answers=[
            make_answer(1, "Ana", 3),
            make_answer(2, "Ana", 7, received_at=NOON + TICK),
            make_answer(3, "Ana", 10),
            make_answer(4, "Ana", 10, False, received_at=NOON + TICK),
        ],
    )


def test_close_month_resolves_replacement_chains_and_leaves_cycles_vacant(expect):
    expect(
        "close_month",
        "person planned given_up left_vacant taken_over served",
        [("Ana", 3, 2, 1, 0, 1), ("Beto", 1, 1, 1, 0, 0), ("Dani", 0, 0, 0, 1, 1)],
        roster_drafts=[make_draft()],
        draft_services=[service(day) for day in (3, 7, 10, 14)],
        shift_entries=UNEVEN_LOAD_ENTRIES,
        dropouts=[
            make_notice(1, "Ana", 3, "Cora"),
            make_notice(2, "Cora", 3, "Dani"),
            make_notice(3, "Ana", 7, "Cora"),
            make_notice(4, "Cora", 7, "Ana"),
            make_notice(5, "Ana", 10, "Cora", **OTHER_TEAM),
            make_notice(6, "Beto", 14, "Cora"),
            make_notice(7, "Beto", 14, ""),
        ],
    )


def test_shift_violating_two_rules_counts_as_one_breach(expect):
    loads = [{"nombre": "Ana", "turnos": 1}, {"nombre": "Beto", "turnos": 1}]
    day_with_warnings = {
        "tipo": "sabado",
        "fecha": "03",
        "asignados": {"obs": "Cora", "audio": "Dani"},
    }
    expect(
        "prerelease_check",
        "save_id verdict n_warnings n_wrong_totals n_wrong_loads n_breaches n_to_confirm",
        [
            (1, "ready", 0, 0, 0, 0, 0),
            (2, "review", 2, 2, 2, 1, 1),
            (3, "blocked", *[None] * 5),
        ],
        schedule_files=[
            save(1, document(turnos_por_persona=loads)),
            *[save(2, document(dias=[day_with_warnings]))] * 2,
            save(3, document(mes="Smarch")),
        ],
        survey_answers=[make_answer(1, "Ana", 3), make_answer(2, "Beto", 3)],
        restrictions=[make_person_row("Cora", role="obs")],
        conditional_members=[make_person_row("Cora", department="music")],
    )


def test_gap_of_exactly_30_minutes_does_not_end_session(expect):
    times = [NOON, NOON + 60 * MINUTE, NOON + 90 * MINUTE + TICK, NOON + 30 * MINUTE]
    expect(
        "stream_editing_sessions",
        "started_at n_saves last_save_id",
        [(times[0], 3, 1), (times[2], 1, 2)],
        schedule_files=[
            save(n, "{", saved_at=saved_at) for n, saved_at in enumerate(times)
        ],
    )


def test_replacement_after_exactly_24_hours_is_on_time(expect):
    expect(
        "stream_unresolved_dropouts",
        "person resolved_at n_notices",
        [("Beto", NOON + 24 * HOUR + TICK, 2), ("Cora", None, 1)],
        dropouts=[
            make_notice(1, "Ana", 3),
            make_notice(2, "Beto", 3),
            make_notice(3, "Cora", 3, "Cora"),
            make_notice(4, "Ana", 3, "Dani", reported_at=NOON + 24 * HOUR),
            make_notice(5, "Beto", 3, "Dani", reported_at=NOON + 24 * HOUR + TICK),
        ],
    )


def test_answer_received_after_exactly_48_hours_is_not_late(expect):
    on_time = make_answer(1, "Ana", 3, received_at=NOON + 48 * HOUR)
    expect(
        "stream_survey_progress",
        "answer_day n_answers n_yes n_late",
        [(NOON.date(), 1, 1, 1)],
        survey_answers=[
            on_time,
            make_answer(2, "Ana", 7, received_at=NOON + 48 * HOUR + TICK),
            on_time,
        ],
    )


def test_short_handed_when_revised_answer_drops_headcount_below_five(expect):
    yes_answers = [
        make_answer(day * 10 + n, f"P{n}", day) for day in (3, 7) for n in range(5)
    ]
    expect(
        "stream_available_headcount",
        "service_date n_yes n_no short_handed",
        [(may_date(3), 5, 0, False), (may_date(7), 4, 1, True)],
        survey_answers=[
            *yes_answers,
            make_answer(1, "P0", 3, False),
            make_answer(99, "P0", 7, False),
        ],
    )


def test_notice_is_urgent_from_day_before_service(expect):
    urgent_from = datetime(2026, 5, 2)
    expect(
        "stream_dropout_alerts",
        "notice_id suggestion urgent",
        [(1, "Cora", False), (2, "Cora", True), (3, "Cora", False)],
        dropouts=[
            make_notice(1, "Ana", 3, reported_at=urgent_from - TICK),
            make_notice(2, "Ana", 3, reported_at=urgent_from),
            make_notice(3, "Ana", 3, "Dani", reported_at=urgent_from),
            make_notice(4, "Ana", 14, reported_at=urgent_from),
            make_notice(5, "Ana", 21, reported_at=urgent_from),
        ],
        shift_entries=UNEVEN_LOAD_ENTRIES,
        draft_services=[service(3, "Ana", "", "Beto", "Cora")],
        restrictions=[make_person_row("Beto", role="obs")],
    )


def test_conflict_is_attributed_to_assignment_on_timestamp_tie(expect):
    expect(
        "stream_commitment_conflicts",
        "entry_id arose_at caused_by",
        [(3, NOON, "assignment"), (7, NOON + TICK, "commitment")],
        shift_entries=UNEVEN_LOAD_ENTRIES,
        commitments=[
            make_duty("Ana", 3, posted_at=NOON + HOUR),
            make_duty("Ana", 7, posted_at=NOON + TICK),
            make_duty("Ana", 10, "music"),
            make_duty("Ana", 3),
        ],
    )


def test_late_or_malformed_save_does_not_overwrite_current_report(expect):
    latest_valid_save = save(5, make_crew_document(obs="Ana"))
    expect(
        "stream_publish_reports",
        "save_id title n_shifts n_saves",
        [(5, "Mayo 2026", 1, 2)],
        schedule_files=[
            latest_valid_save,
            save(6, "{"),
            save(4, document()),
            latest_valid_save,
        ],
    )
