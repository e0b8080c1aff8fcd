"""Tests for site releases, pre-release validation and month-end closing. All saves are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from rosterspark.jobs import closing, review, site
from rosterspark.operators import totals
from rosterspark.sources.store import Store
from tests.support import (
    ScanTrackingStore,
    to_multiset,
    document,
    get_file_mtimes,
    save,
    table,
)

MAY_PAGE = "team_id=team/2026-05/index.html"
MAY_DOCUMENT = "team_id=team/2026-05/schedule.json"
HOME = "team_id=team/index.html"
HOME_NOTE = "team_id=team/home.json"


@pytest.fixture
def saves(spark):
    return lambda *rows: table(spark, "schedule_files", list(rows))


def test_release_rewrites_only_changed_files_and_updates_home_page(
    store, saves, tmp_path
):
    site_dir = tmp_path / "site"
    initial_saves = [save(1, document()), save(2, document(mes="junio"))]
    assert site.release_to_site(saves(*initial_saves), store, site_dir) == 6
    assert "junio 2026" in (site_dir / HOME).read_text(encoding="utf-8")

    mtimes_before = get_file_mtimes(site_dir)
    version = store.version
    edited_save = save(3, document(verso="Año 😀"))
    invalid_saves = [save(5, "{"), save(6, document(verso="silent"), message="")]
    second_batch_df = saves(
        *initial_saves, edited_save, save(4, document(mes="junio")), *invalid_saves
    )
    assert site.release_to_site(second_batch_df, store, site_dir) == 4
    mtimes_after = get_file_mtimes(site_dir)
    assert {
        name for name in mtimes_after if mtimes_after[name] != mtimes_before.get(name)
    } == {MAY_PAGE, MAY_DOCUMENT, HOME, HOME_NOTE}
    assert (site_dir / MAY_DOCUMENT).read_bytes() == edited_save["body"].encode()
    assert (site_dir / HOME).read_bytes() == (site_dir / MAY_PAGE).read_bytes()
    assert to_multiset(
        site.site_contents(store, site_dir, version), "save_id", "action", "is_home"
    ) == {
        (2, "untouched", False): 1,
        (3, "updated", True): 1,
    }
    reasons = to_multiset(store.read(site.REFUSED_SAVES), "save_id", "reason")
    assert reasons == {(5, "malformed_json"): 1, (6, "no_message"): 1}

    assert site.release_to_site(second_batch_df, store, site_dir) == 0
    assert get_file_mtimes(site_dir) == mtimes_after
    assert to_multiset(store.read(site.SITE_RELEASES), "message") == {
        (f"save {n}",): 1 for n in (1, 2, 3)
    }


def test_release_can_be_retried_after_commit_failure(spark, saves, tmp_path):
    class FailingStore(Store):
        def commit(self, *changes, batch=None):
            raise OSError("connection lost")

    saves_df = saves(save(1, document()))
    store_dir = tmp_path / "store"
    site_dir = tmp_path / "site"
    with pytest.raises(OSError, match="connection lost"):
        site.release_to_site(saves_df, FailingStore(spark, store_dir), site_dir)
    store = Store(spark, store_dir)
    assert site.release_to_site(saves_df, store, site_dir) == 0
    assert set(get_file_mtimes(site_dir)) == {MAY_PAGE, MAY_DOCUMENT, HOME, HOME_NOTE}
    assert to_multiset(site.site_contents(store, site_dir), "save_id", "action") == {
        (1, "created"): 1
    }


def test_home_page_shows_latest_currently_published_save(store, saves, tmp_path):
    def release_and_read_home(*rows: dict) -> str:
        site.release_to_site(saves(*rows), store, tmp_path / "site")
        return (tmp_path / "site" / HOME).read_text(encoding="utf-8")

    assert "Mayo 2026" in release_and_read_home(
        save(9, document()), save(5, document(mes="Junio"))
    )
    assert "Mayo 2026" in release_and_read_home(save(3, document(mes="Julio")))
    assert "Junio 2026" in release_and_read_home(
        save(1, document(verso="An older file, put back"))
    )


def test_release_does_not_scan_unrelated_months(spark, saves, tmp_path):
    def make_saves_for_year(year: int) -> list[dict]:
        overrides = {"saved_at": datetime(year, 1, 1)}
        return [
            save(year, document(anio=year), **overrides),
            save(-year, "{", **overrides),
        ]

    bytes_scanned = []
    for years in (range(2025, 2027), range(2007, 2027)):
        store = ScanTrackingStore(spark)
        site_dir = tmp_path / str(len(years))
        site.release_to_site(
            saves(*(row for y in years for row in make_saves_for_year(y))),
            store,
            site_dir,
        )
        site.release_to_site(
            saves(*make_saves_for_year(2026), save(1, document(verso="Otro"))),
            store,
            site_dir,
        )
        bytes_scanned.append(store.bytes_scanned())
    assert 0 < bytes_scanned[1] < 1.1 * bytes_scanned[0]


def test_review_findings_include_json_path(store, saves):
    invalid_day = {"tipo": "domingo", "fecha": "32", "asignados": {"obs": "Ana"}}
    review.review_saves(
        saves(
            save(1, "{"),
            save(2, document(notas=[{"label": "Ojo"}], anio="pronto")),
            save(3, document(mes="Smarch")),
            save(4, document(dias=[invalid_day])),
        ),
        None,
        store,
    )
    assert set(
        to_multiset(
            store.read(review.REVIEW_FINDINGS), "save_id", "code", "path", "detail"
        )
    ) == {
        (1, "malformed_json", "$", "expected a quoted key or '}'"),
        (2, "wrong_type", "meta.anio", "expected a whole number"),
        (2, "required_field", "notas[0].texto", "expected a text"),
        (3, "invalid_period", "meta.mes", "expected enero to diciembre"),
        (4, "invalid_date", "dias[0].fecha", None),
        (4, "n_people", "meta.stats.servidores", "typed 2, counted 1"),
        (4, "n_shifts", "meta.stats.turnos", "typed 2, counted 1"),
    }
    assert set(store.table_names) == {"review_findings", "review_verdicts"}


def test_closing_draft_again_overwrites_only_its_own_output(spark, store):
    period_fields = {"team_id": "team", "period": date(2026, 5, 1)}
    timestamp = datetime(2026, 4, 1)
    services_by_id = {
        n: period_fields | {"service_date": date(2026, 5, n), "service_id": n}
        for n in (3, 7)
    }
    services_df = table(
        spark,
        "draft_services",
        [services_by_id[n] | {"draft_id": n, "service_pos": 0} for n in services_by_id],
    )
    shift_fields = {"role": "obs", "person": "Ana", "entered_at": timestamp}
    entries_df = table(
        spark,
        "shift_entries",
        [services_by_id[n] | shift_fields | {"entry_id": n} for n in services_by_id],
    )
    dropout_fields = {"person": "Ana", "replacement": "Beto", "reported_at": timestamp}

    def run_closing(draft_ids: list[int], dropout_service_ids: list[int]) -> None:
        drafts_df = table(
            spark, "roster_drafts", [period_fields | {"draft_id": n} for n in draft_ids]
        )
        dropouts_df = table(
            spark,
            "dropouts",
            [
                services_by_id[n] | dropout_fields | {"notice_id": n}
                for n in dropout_service_ids
            ],
        )
        closing.close_drafts(drafts_df, services_df, entries_df, dropouts_df, store)

    run_closing(draft_ids=[3, 7], dropout_service_ids=[])
    run_closing(draft_ids=[7], dropout_service_ids=[3, 7])
    roster = to_multiset(
        store.read(closing.FINAL_ROSTER), "draft_id", "planned_person", "serving_person"
    )
    assert roster == {(3, "Ana", "Ana"): 1, (7, "Ana", "Beto"): 1}
    assert totals.reconcile_totals(store.read(closing.FINAL_DOCUMENTS)).isEmpty()
    store.compact()
    [output_dir] = store.folders(closing.FINAL_DOCUMENTS)
    lines = [
        line
        for file in Path(output_dir).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assignments_by_draft = {
        doc["draft_id"]: doc["dias"][0]["asignados"] for doc in map(json.loads, lines)
    }
    assert assignments_by_draft == {3: {"obs": "Ana"}, 7: {"obs": "Beto"}}
