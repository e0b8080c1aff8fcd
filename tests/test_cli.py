"""Tests for the command-line interface. The malformed document is synthetic."""

import json
import subprocess
import sys
from pathlib import Path

import rosterspark
from rosterspark.catalog import QUERIES, STREAMS
from rosterspark.cli import main
from rosterspark.sources.store import Store, Table
from rosterspark.streaming.alerts import escalations
from tests.support import (
    assert_same_rows,
    document,
    get_file_mtimes,
    read_rows,
    run_statement,
    write_table,
)


def run_cli(*args) -> int:
    return main([str(arg) for arg in args])


def read_stored_table(spark, root, name):
    store = Store(spark, root)
    return store.read(store.table(name))


def test_list_prints_all_queries_and_streams():
    command = [sys.executable, "-m", "rosterspark", "list"]
    output = subprocess.check_output(
        command, cwd=Path(rosterspark.__file__).parents[1], text=True
    )
    assert len(output.splitlines()) == len(QUERIES) + len(STREAMS)


def test_run_stores_result_and_fails_on_missing_input(spark, messy_dir, tmp_path):
    assert (
        run_cli("run", "person_loads", "--input", messy_dir, "--output", tmp_path) == 0
    )
    assert_same_rows(
        read_stored_table(spark, tmp_path, "person_loads"),
        run_statement(messy_dir, "person_loads"),
    )
    assert (
        run_cli("run", "publish_monthly_reports", "--input", tmp_path / "nowhere") == 1
    )


def test_publish_writes_pages_and_preserves_them_on_malformed_input(
    spark, tmp_path, capsys
):
    file = tmp_path / "month.json"
    root = tmp_path / "store"
    site = tmp_path / "site"
    publish_args = ["publish", "--input", file, "--team", "media", "--output", root]
    file.write_text(json.dumps(document()))
    assert run_cli(*publish_args, "--site", site) == 0
    page = (site / "team_id=media/2026-05/index.html").read_text(encoding="utf-8")
    assert "Ánimo" in page and "Mayo 2026" in capsys.readouterr().out

    file.write_text("{")
    assert run_cli(*publish_args) == 1
    assert "malformed_json" in capsys.readouterr().out
    assert read_stored_table(spark, root, "reports").first().html == page


def write_team_files(folder, **contents):
    """Write the documents as JSON files in one team's partition and return the root folder."""
    (folder / "team_id=media").mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / f"team_id=media/{name}.json").write_text(json.dumps(content))
    return folder


def test_run_does_not_overwrite_streaming_table(messy, messy_dir, store):
    store.commit(Table("person_loads", ["person"]).append(messy["restrictions"]))
    assert (
        run_cli("run", "person_loads", "--input", messy_dir, "--output", store.root)
        == 1
    )
    assert Store(store.spark, store.root).version == 1


def test_republish_updates_only_changed_pages(spark, tmp_path):
    input_dir = write_team_files(
        tmp_path / "files", may=document(), june=document(mes="Junio")
    )
    site = tmp_path / "site"
    publish_args = [
        "publish",
        "--input",
        input_dir,
        "--output",
        tmp_path / "store",
        "--site",
        site,
    ]
    assert run_cli(*publish_args) == 0
    (site / "logo.svg").write_text("<svg/>")
    mtimes_before = get_file_mtimes(site)
    write_team_files(input_dir, may=document(verso="Otro"))
    assert run_cli(*publish_args) == 0
    changed = {
        name
        for name, mtime in get_file_mtimes(site).items()
        if mtime != mtimes_before[name]
    }
    assert changed == {"team_id=media/2026-05/index.html", ".exported.json"}
    assert "Otro" in (site / "team_id=media/2026-05/index.html").read_text(
        encoding="utf-8"
    )


def test_release_requires_message_and_continues_after_file_without_team(
    spark, tmp_path, capsys
):
    input_dir = write_team_files(tmp_path / "in", may=document())
    root = tmp_path / "db"
    site = tmp_path / "www"
    (input_dir / "stray.json").write_text(json.dumps(document()))
    release_args = [
        "release",
        "--input",
        input_dir,
        "--output",
        root,
        "--site",
        site,
        "--message",
    ]
    assert run_cli(*release_args, "") == 1
    assert not site.exists() and not root.exists()
    assert run_cli(*release_args, "Mayo listo") == 1
    assert "no_team" in capsys.readouterr().out
    assert "Mayo 2026" in (site / "team_id=media/index.html").read_text(
        encoding="utf-8"
    )
    assert [
        row.message for row in read_stored_table(spark, root, "site_releases").collect()
    ] == ["Mayo listo"]


def test_check_shows_findings_and_fails_only_on_blocked_files(
    spark, messy_dir, tmp_path, capsys
):
    saturday = {"tipo": "sabado", "fecha": "02", "asignados": {"obs": "Ana"}}
    input_dir = write_team_files(tmp_path, may=document(dias=[saturday]))
    assert run_cli("check", "--input", input_dir, "--rules", messy_dir) == 0
    output = capsys.readouterr().out
    assert all(
        text in output for text in ("dias[0].tipo", "typed 2, counted 1", "unavailable")
    )
    (input_dir / "team_id=media/_empty").touch()
    assert run_cli("check", "--input", input_dir) == 1
    assert "_empty" in capsys.readouterr().out


def test_locate_prints_every_error_with_file_and_location(spark, tmp_path, capsys):
    input_dir = write_team_files(tmp_path, may=document())
    assert run_cli("locate", "--input", input_dir) == 0
    write_team_files(
        input_dir, june=document(mes="Juno", notas=[{"label": 1.5, "texto": ""}])
    )
    (input_dir / "team_id=media/empty").touch()
    (input_dir / "team_id=media/latin.json").write_bytes(
        '{\n "verso": "año"}'.encode("latin-1")
    )
    (input_dir / "stray.json").write_text(json.dumps(document()))
    assert run_cli("locate", "--input", input_dir) == 1
    assert [line.split("/")[-1] for line in capsys.readouterr().out.splitlines()] == [
        "stray.json:$: no_team: in no team's folder",
        "empty:1:1: malformed_json: expected '{'",
        "june.json:meta.mes: invalid_period: expected enero to diciembre",
        "june.json:notas[0].label: wrong_type: expected a text",
        "latin.json:2:11: malformed_json: expected a value",
    ]


def test_status_shows_pending_changes_without_writing(spark, tmp_path, capsys):
    months = {name: document(mes=name) for name in ("abril", "mayo", "junio")}
    input_dir = write_team_files(tmp_path / "in", **months)
    site = tmp_path / "www"
    path_args = ["--input", input_dir, "--site", site]
    assert (
        run_cli("release", *path_args, "--output", tmp_path / "db", "--message", "m")
        == 0
    )
    assignments = {"obs": "Cora", "cam1": "Beto", "cam2": "Ana"}
    day = {"tipo": "domingo", "fecha": "03", "asignados": assignments}
    write_team_files(
        input_dir, mayo=document(mes="mayo", dias=[day]), julio=document(mes="julio")
    )
    write_team_files(input_dir, junio=document(mes="junio", anio="2026", unknown=1))
    mtimes_before = get_file_mtimes(tmp_path)
    _ = capsys.readouterr()
    assert run_cli("status", *path_args) == 0
    assert capsys.readouterr().out.splitlines() == [
        "media 2026-05: updated",
        "  dias[0].asignados.obs: 'Ana' -> 'Cora'",
        "  dias[0].asignados.cam2: None -> 'Ana'",
        "  dias[0].disponibles[0]: 'Cora' -> None",
        "media 2026-06: updated",
        "media 2026-07: created",
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_redesign_requires_message_and_valid_template(spark, tmp_path):
    input_dir = write_team_files(tmp_path / "in", may=document())
    site = tmp_path / "www"
    template = tmp_path / "page.html"
    path_args = ["--output", tmp_path / "db", "--site", site]
    assert (
        run_cli("release", "--input", input_dir, *path_args, "--message", "Mayo") == 0
    )
    home_page = site / "team_id=media/index.html"
    for page, message, exit_code in [
        ("{colour}", "m", 1),
        ("{title}!", "", 1),
        ("{title}!", "m", 0),
    ]:
        assert home_page.read_text(encoding="utf-8").startswith("<!doctype html>")
        template.write_text(page)
        assert (
            run_cli(
                "redesign", *path_args, "--template", template, "--message", message
            )
            == exit_code
        )
    assert home_page.read_text() == "Mayo 2026!"


def test_rebuild_applies_new_template_to_published_pages(spark, tmp_path):
    file = tmp_path / "month.json"
    template = tmp_path / "page.html"
    root = tmp_path / "store"
    file.write_text(json.dumps(document()))
    publish_args = ["publish", "--input", file, "--team", "media", "--output", root]
    for page, flags in (("old {title}", []), ("new {title}", ["--rebuild"])):
        template.write_text(page)
        assert run_cli(*publish_args, "--template", template, *flags) == 0
    assert read_stored_table(spark, root, "reports").first().html == "new Mayo 2026"


def test_opened_months_can_be_exported_and_published(spark, messy_dir, tmp_path):
    root = tmp_path / "store"
    export_dir = tmp_path / "files"
    assert (
        run_cli("run", "open_next_month", "--input", messy_dir, "--output", root) == 0
    )
    assert (
        run_cli("export", "next_documents", "--input", root, "--output", export_dir)
        == 0
    )
    n_teams = read_stored_table(spark, root, "next_documents").count()
    for command, table in (("load", "schedules"), ("publish", "reports")):
        assert run_cli(command, "--input", export_dir, "--output", root) == 0
        assert read_stored_table(spark, root, table).count() == n_teams


def test_follow_and_compact(spark, messy_dir, tmp_path):
    root = tmp_path / "store"
    notices = read_rows(messy_dir, "dropouts")
    for part in range(2):
        write_table(
            tmp_path / f"dropouts.parquet/{part}.parquet", "dropouts", notices[part::2]
        )
    options = [
        "--input",
        tmp_path,
        "--output",
        root,
        "--files-per-batch",
        1,
        "--partitions",
        2,
    ]
    assert run_cli("follow", "escalations", *options) == 0
    assert run_cli("compact", root) == 0
    expected = run_statement(messy_dir, "stream_unresolved_dropouts")
    assert_same_rows(escalations(Store(spark, root)), expected)
