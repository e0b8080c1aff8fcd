"""Tests for the tables that batch jobs write across runs. The malformed saves are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rosterspark.jobs import ingest, intake, monthly, publishing, releases, rosters
from rosterspark.operators import totals
from rosterspark.operators.parsing import parse_saves, with_sections
from rosterspark.session import with_settings
from rosterspark.sources.store import Store
from tests.support import (
    assert_same_rows,
    to_multiset,
    document,
    count_shuffled_rows,
    save,
    run_statement,
    snapshot_store,
    make_survey_round,
    table,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def saves(spark):
    return lambda *rows: table(spark, "schedule_files", list(rows))


@pytest.mark.parametrize(
    "job",
    [
        ingest.read_schedules,
        ingest.merge_schedule_archive,
        publishing.write_reports,
        rosters.import_survey_answers,
        rosters.apply_replacements,
    ],
)
def test_job_rerun_creates_no_new_commit(spark, messy_dir, store, job):
    job(spark, messy_dir, store.root)
    version = Store(spark, store.root).version
    assert_same_rows(
        job(spark, messy_dir, store.root), run_statement(messy_dir, job.__name__)
    )
    assert Store(spark, store.root).version == version


def test_only_newer_valid_save_replaces_report(store, saves):
    publishing.publish(
        saves(save(5, document()), save(6, document(), team_id="other")), store
    )
    publishing.publish(
        saves(save(4, document(verso="older")), save(9, "{"), save(9, "{")), store
    )
    assert to_multiset(publishing.build_manifest(store), "save_id") == {
        (5,): 1,
        (6,): 1,
    }
    rejected = store.read(intake.REJECTED_SAVES)
    assert to_multiset(rejected, "save_id", "error_code", "body") == {
        (9, "malformed_json", "{"): 1
    }

    publishing.publish(saves(save(7, document(verso="newer 😀"))), store)
    unchanged, updated = publishing.build_manifest(store).orderBy("save_id").collect()
    assert (unchanged.save_id, updated.save_id) == (6, 7)
    assert "newer 😀" in updated.html
    assert (updated.n_chars, updated.n_chars_text) == (
        len(updated.html),
        f"{len(updated.html):,}",
    )


def test_reloading_month_deletes_stale_section_rows(store, saves):
    ingest.flatten_saves(
        saves(save(1, document()), save(2, document(), team_id="other")), store
    )
    ingest.flatten_saves(saves(save(3, document(dias=[], notas=[]))), store)
    for stored_table in (ingest.SERVICES, ingest.SLOTS, ingest.STANDBY, ingest.NOTES):
        assert set(to_multiset(store.read(stored_table), "save_id")) == {(2,)}
    for stored_table in (ingest.PERIODS, ingest.LOADS):
        assert to_multiset(store.read(stored_table), "save_id") == {(2,): 1, (3,): 1}
    nested = (
        ingest.reassemble_documents(store)
        .filter("team_id = 'other'")
        .drop("team_id", "period")
    )
    assert nested.first().asDict(recursive=True) == document()


def test_release_history_orders_late_arriving_saves(store, saves):
    first = document(verso="first")
    second = document(verso="second")
    invalid_saves = [save(4, second, message=""), save(5, "broken")]

    def read_history():
        rows = releases.release_history(store).orderBy("release_no").collect()
        assert all(
            json.loads(row.document)["meta"]["verso"] in row.html for row in rows
        )
        return [(row.release_no, row.message, json.loads(row.document)) for row in rows]

    releases.release(saves(save(1, first), save(3, first), *invalid_saves), store)
    assert read_history() == [(1, "save 1", first)]

    releases.release(saves(save(2, second), save(1, first)), store)
    assert read_history() == [
        (1, "save 1", first),
        (2, "save 2", second),
        (3, "save 3", first),
    ]
    assert to_multiset(releases.latest_releases(store), "save_id") == {(3,): 1}

    releases.release(saves(save(2, second), save(3, first), *invalid_saves), store)
    assert store.version == 2


def test_archived_documents_are_rejected_only_for_error_severity(spark, messy, store):
    ingest.validate_and_store_documents(messy["schedule_archive"], store)
    findings = store.read(ingest.DOCUMENT_FINDINGS)
    invalid_ids = set(to_multiset(findings.filter("severity = 'error'"), "doc_id"))
    valid_ids = set(to_multiset(store.read(ingest.VALID_DOCUMENTS), "doc_id"))
    assert (
        set(to_multiset(store.read(ingest.REJECTED_DOCUMENTS), "doc_id")) == invalid_ids
    )
    assert (
        valid_ids == set(to_multiset(messy["schedule_archive"], "doc_id")) - invalid_ids
    )
    assert valid_ids & set(to_multiset(findings, "doc_id"))


def test_audit_rerun_deletes_stale_findings(spark, store, saves):
    empty_table_names = (
        "commitments",
        "survey_answers",
        "absences",
        "conditional_members",
    )

    def audit_eligibility(*people):
        rules = [
            {"team_id": "team", "person": person, "role": "obs"} for person in people
        ]
        empty_tables = (table(spark, name, []) for name in empty_table_names)
        restrictions = table(spark, "restrictions", rules)
        rosters.audit_saves(
            saves(save(1, document())), restrictions, *empty_tables, store
        )
        return to_multiset(
            store.read(rosters.FINDINGS).filter("rule = 'ineligible'"), "person"
        )

    assert audit_eligibility("Ana", "Beto") == {("Ana",): 1}
    assert audit_eligibility("Beto") == {}


def test_rejected_answers_are_deduplicated_and_stored_with_reason(messy, store):
    answers = messy["survey_answers"]
    rosters.load_answers(answers, store)
    rejected = store.read(rosters.REJECTED_ANSWERS).collect()
    assert all(
        row.reason == ("no_date" if row.person else "no_person") for row in rejected
    )
    n_accepted = store.read(rosters.AVAILABILITY).agg(F.sum("n_answers")).first()[0]
    assert n_accepted + len(rejected) == answers.distinct().count()


def test_load_answers_shuffles_each_stored_row_once(spark, store):
    def load_rounds(*rounds):
        rows = [
            answer for round_no in rounds for answer in make_survey_round(round_no, 500)
        ]
        rosters.load_answers(table(spark, "survey_answers", rows), store)

    load_rounds(1, 1)
    load_rounds(1, 2)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # Shuffles: both stored rounds once; the new round three times, plus twice as IDs only.
        assert count_shuffled_rows(spark, lambda: load_rounds(3)) < 3_600
    load_rounds(0, 2)
    assert to_multiset(store.read(rosters.AVAILABILITY), "available", "n_answers") == {
        (True, 4): 500
    }


def test_notice_is_pending_until_shift_loads_and_latest_takes_precedence(spark, store):
    service_key = {"team_id": "team", "service_date": date(2026, 5, 3)}

    def load_entry(entry_id, person):
        entry = {"entry_id": entry_id, "role": "obs", "person": person, **service_key}
        rosters.load_roster(table(spark, "shift_entries", [entry]), store)

    def merge_notice(notice_id, replacement):
        notice = {
            "notice_id": notice_id,
            "person": "Ana",
            "replacement": replacement,
            **service_key,
        }
        notice["reported_at"] = datetime(2026, 5, notice_id)
        rosters.merge_notices(table(spark, "dropouts", [notice]), store)
        return set(to_multiset(rosters.pending_notices(store), "notice_id"))

    load_entry(1, "Beto")
    assert merge_notice(2, "Cora") == {(2,)}
    load_entry(2, "Ana")
    assert merge_notice(1, "Dani") == merge_notice(1, "Dani") == set()
    roster = store.read(rosters.ROSTER)
    assert to_multiset(roster, "status", "person") == {
        ("kept", "Beto"): 1,
        ("replaced", "Cora"): 1,
    }


def read_stored_documents(store, stored_table):
    """Parse each line of a stored document table with the strict JSON parser."""
    return with_sections(
        parse_saves(store.spark.read.text(store.folders(stored_table)).toDF("body"))
    )


def test_monthly_update_writes_consistent_outputs(spark, messy_dir, store):
    summary = monthly.monthly_update(spark, messy_dir, store.root)
    store = Store(spark, store.root)
    published = summary.filter("published")
    documents = read_stored_documents(store, monthly.PUBLISHED_DOCUMENTS)
    assert to_multiset(documents, "error_code") == {(None,): published.count()}
    assert totals.reconcile_totals(documents).isEmpty()
    assert totals.load_tiers(documents).filter("NOT agrees").isEmpty()

    reports = store.read(monthly.DRAFT_REPORTS)
    assert to_multiset(reports, "draft_id") == to_multiset(published, "draft_id")
    report_rows = reports.join(summary, "draft_id").collect()
    assert all(
        f"<strong>{row.n_shifts}</strong> turnos" in row.html for row in report_rows
    )
    withheld_ids = set(to_multiset(store.read(monthly.WITHHELD), "draft_id"))
    assert withheld_ids == set(to_multiset(summary.filter("NOT published"), "draft_id"))

    before = snapshot_store(store)
    monthly.monthly_update(spark, messy_dir, store.root)
    assert snapshot_store(store) == before


@pytest.mark.parametrize(
    "job, stored",
    [
        (monthly.nest_schedules, monthly.DRAFT_DOCUMENTS),
        (monthly.open_next_month, monthly.NEXT_DOCUMENTS),
    ],
)
def test_every_stored_line_is_a_valid_document(spark, messy_dir, store, job, stored):
    n_documents = job(spark, messy_dir, store.root).count()
    documents = read_stored_documents(Store(spark, store.root), stored)
    assert to_multiset(documents, "error_code") == {(None,): n_documents}
    assert totals.reconcile_totals(documents).isEmpty()


def test_partial_draft_update_matches_full_run(spark, messy, messy_dir, store):
    monthly.monthly_update(spark, messy_dir, store.root)
    full = Store(spark, store.root)
    partial = Store(spark)
    predicate = "draft_id % 2 = 0"
    inputs = (
        "draft_services",
        "shift_entries",
        "restrictions",
        "commitments",
        "survey_answers",
    )
    monthly.update_drafts(
        messy["roster_drafts"].filter(predicate), *(messy[n] for n in inputs), partial
    )
    for stored_table in (monthly.BREACHES, monthly.DRAFT_LOADS, monthly.DRAFT_REPORTS):
        actual = partial.read(stored_table).collect()
        expected = full.read(stored_table).filter(predicate).collect()
        assert actual and sorted(actual, key=repr) == sorted(expected, key=repr)
