"""Tests for the site audit. All saves and corrupt files are synthetic."""

import json

import pytest

from rosterspark.cli import main
from rosterspark.jobs import audit, redesign, site
from rosterspark.sources.store import Store
from tests.support import to_multiset, document, get_file_mtimes, save, table

MAY, JUNE, JULY = (f"team_id=team/2026-0{month}" for month in (5, 6, 7))
HOME, OTHER = "team_id=team", "team_id=a%2Fb%20c"


@pytest.fixture
def saves(spark):
    """Return June, July and May saves (in that order) for one team, and a May save for another."""
    rows = [
        save(1, document(mes="junio")),
        save(2, document(mes="julio")),
        save(3, document()),
    ]
    return table(spark, "schedule_files", [*rows, save(4, document(), team_id="a/b c")])


@pytest.fixture
def folder(saves, store, tmp_path):
    site.release_to_site(saves, store, tmp_path / "site")
    return tmp_path / "site"


def test_audit_reports_every_finding_type_without_modifying_site(store, folder):
    file_contents = {
        f"{MAY}/schedule.json": json.dumps(document(verso="changed on the site")),
        f"{JUNE}/schedule.json": "",
        f"{OTHER}/2026-05/index.html": "edited by hand",
        "team_id=new/2026-05/schedule.json": json.dumps(document()),
        "team_id=new/2026-06/schedule.json": json.dumps(document()),
        f"{HOME}/logo.svg": "<svg/>",
    }
    for path, text in file_contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)
    (folder / JULY / site.DOCUMENT).unlink()
    (folder / OTHER / site.PAGE).unlink()
    mtimes_before = get_file_mtimes(folder)

    findings = {
        (f"{MAY}/schedule.json", "edited"): 1,
        (f"{MAY}/index.html", "differs"): 1,
        (f"{HOME}/index.html", "differs"): 1,
        (f"{JUNE}/schedule.json", "invalid"): 1,
        (f"{JUNE}/index.html", "unchecked"): 1,
        (f"{JULY}/schedule.json", "missing"): 1,
        (f"{JULY}/index.html", "unchecked"): 1,
        (f"{OTHER}/2026-05/index.html", "differs"): 1,
        (f"{OTHER}/index.html", "missing"): 1,
        ("team_id=new/2026-05/schedule.json", "unreleased"): 1,
        ("team_id=new/2026-05/index.html", "missing"): 1,
        ("team_id=new/2026-06/schedule.json", "misfiled"): 1,
        ("team_id=new/2026-06/index.html", "missing"): 1,
    }
    valid_files = {(f"{OTHER}/2026-05/schedule.json", "ok"): 1}
    assert (
        to_multiset(audit.audit_site(store, folder), "path", "status")
        == findings | valid_files
    )
    assert to_multiset(store.read(audit.SITE_FINDINGS), "path", "status") == findings
    assert get_file_mtimes(folder) == mtimes_before


def test_verify_fails_until_site_is_repaired(spark, saves, store, folder, capsys):
    verify_args = ["verify", "--site", str(folder), "--output", store.root]
    (folder / HOME / site.PAGE).write_text("edited by hand")
    (folder / OTHER / "2026-05" / site.DOCUMENT).write_text(
        json.dumps(document(), indent=7)
    )
    assert main(verify_args) == 1
    assert capsys.readouterr().out.splitlines() == [
        f"{OTHER}/2026-05/schedule.json: edited",
        f"{HOME}/index.html: differs",
    ]

    store = Store(spark, store.root)
    site.release_to_site(saves, store, folder)
    redesign.release_design("{title}: {motto}", "New look", store, folder)
    assert main(verify_args) == 0
    assert capsys.readouterr().out == ""
    assert main([*verify_args[:-1], f"{store.root}-unused"]) == 1
