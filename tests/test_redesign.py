"""Tests for the site redesign job. All saves and corrupt files are synthetic."""

import random

import pytest

from rosterspark.jobs import redesign, site
from rosterspark.sources.store import Store
from tests.support import (
    to_multiset,
    document,
    get_file_mtimes,
    save,
    collect_stage_metrics,
    table,
)

TEMPLATE = "<title>{month} {year}</title>{{new}} {motto}"
MAY = "team_id=team/2026-05"
JUNE = "team_id=team/2026-06"
HOME = "team_id=team"
OTHER_TEAM_FOLDER = "team_id=a%2Fb%20c"


@pytest.fixture
def folder(spark, store, tmp_path):
    """Publish a site and return its directory. The first team's May save is newer than June's."""
    saves = [save(2, document(verso="<b>")), save(1, document(mes="junio"))]
    saves += [save(3, document(), team_id="a/b c")]
    site.release_to_site(
        table(spark, "schedule_files", saves), store, tmp_path / "site"
    )
    return tmp_path / "site"


def read_pages(folder) -> dict[str, str]:
    page_paths = folder.rglob(site.PAGE)
    return {
        str(p.parent.relative_to(folder)): p.read_text(encoding="utf-8")
        for p in page_paths
    }


def test_rebuilds_all_pages_using_only_site_directory(spark, folder, tmp_path):
    (folder / JUNE / site.PAGE).write_text("edited by hand")
    (folder / HOME / site.PAGE).unlink()
    (folder / "logo.svg").write_text("<svg/>")
    mtimes_before = get_file_mtimes(folder)
    empty_store = Store(spark, tmp_path / "another")
    assert redesign.release_design(TEMPLATE, "New look", empty_store, folder) == 5
    assert read_pages(folder) == {
        HOME: "<title>Mayo 2026</title>{new} &lt;b&gt;",
        MAY: "<title>Mayo 2026</title>{new} &lt;b&gt;",
        JUNE: "<title>junio 2026</title>{new} Ánimo",
        OTHER_TEAM_FOLDER: "<title>Mayo 2026</title>{new} Ánimo",
        f"{OTHER_TEAM_FOLDER}/2026-05": "<title>Mayo 2026</title>{new} Ánimo",
    }
    changed = {
        name
        for name, mtime in get_file_mtimes(folder).items()
        if mtime != mtimes_before.get(name)
    }
    assert all(name.endswith(site.PAGE) for name in changed)

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert redesign.release_design(TEMPLATE, "New look", empty_store, folder) == 0
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun
    assert to_multiset(
        empty_store.read(site.DESIGN_RELEASES), "message", "n_files"
    ) == {("New look", 5): 1}


def test_reports_invalid_document_and_leaves_its_pages_unchanged(store, folder):
    (folder / MAY / site.DOCUMENT).write_text("{")
    (folder / OTHER_TEAM_FOLDER / site.HOME_NOTE).unlink()
    pages_before = read_pages(folder)
    assert redesign.release_design(TEMPLATE, "New look", store, folder) == 3
    assert {
        name for name, page in read_pages(folder).items() if page == pages_before[name]
    } == {MAY, HOME}
    invalid_documents = to_multiset(
        store.read(redesign.INVALID_DOCUMENTS), "path", "error_code"
    )
    assert invalid_documents == {(f"{MAY}/{site.DOCUMENT}", "malformed_json"): 1}


def test_subsequent_releases_use_new_template(spark, store, folder):
    redesign.release_design(TEMPLATE, "New look", store, folder)
    july_df = table(spark, "schedule_files", [save(9, document(mes="Julio"))])
    site.release_to_site(july_df, store, folder)
    assert read_pages(folder)[HOME] == "<title>Julio 2026</title>{new} Ánimo"


def test_invalid_arguments_raise_without_writing(store, folder, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    for template, message in [
        (TEMPLATE, ""),
        ("{colour}", "m"),
        ("{title} }", "m"),
        ("", "m"),
    ]:
        with pytest.raises(ValueError):
            redesign.release_design(template, message, store, folder)
    with pytest.raises(FileNotFoundError):
        redesign.release_design(TEMPLATE, "m", store, tmp_path / "nowhere")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_release_shuffles_documents_once(spark, store, tmp_path):
    mottos = [random.Random(n).randbytes(20_000).hex() for n in range(10)]
    saves = [
        save(n, document(verso=motto), team_id=str(n)) for n, motto in enumerate(mottos)
    ]
    saves, folder = table(spark, "schedule_files", saves), tmp_path / "site"
    stages = collect_stage_metrics(
        spark, lambda: site.release_to_site(saves, store, folder)
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.5 * sum(
        map(len, mottos)
    )
    assert all(
        motto in read_pages(folder)[f"team_id={n}"] for n, motto in enumerate(mottos)
    )
