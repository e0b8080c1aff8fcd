"""Tests for reading and exporting document folders. The malformed files are synthetic."""

import json
import os
from datetime import datetime
from itertools import count
from threading import Barrier, get_ident
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from rosterspark.jobs import ingest, intake
from rosterspark.jobs.monthly import export_documents
from rosterspark.model import SECTIONS
from rosterspark.operators import nesting
from rosterspark.operators.parsing import parse_saves, with_sections
from rosterspark.sources import files as file_access
from rosterspark.sources.folders import ScheduleFolder, read_schedule_folder
from tests.support import to_multiset, document

VALID_JSON = json.dumps(document(), ensure_ascii=False, indent=2)


def test_reads_each_file_as_save_with_team_id_from_path(spark, tmp_path):
    files = {
        "team_id=007/good.json": VALID_JSON.encode(),
        "team_id=007/old/empty año+%.json": b"",
        "team_id=a%2Fb c+/latin.json": VALID_JSON.encode("latin-1"),
        "team_id=a%2Fb c+/marked.json": VALID_JSON.encode("utf-8-sig"),
        "team_id=007/notes.txt": b"not a schedule",
        "team_id=007/MAYO.JSON": VALID_JSON.encode(),
        "team_id=007/_drafts/_mayo.json": VALID_JSON.encode(),
        "team_id=007/.mayo": VALID_JSON.encode(),
        "team_id=007/.git/config": b"left out on request",
        "stray.json": VALID_JSON.encode(),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    saves = parse_saves(
        read_schedule_folder(spark, tmp_path, ignore=[".g*t"])
    ).collect()
    assert sorted(
        (s.source_file.split("/")[-1], s.team_id, s.error_code) for s in saves
    ) == [
        (".mayo", "007", None),
        ("MAYO.JSON", "007", None),
        ("_mayo.json", "007", None),
        ("empty año+%.json", "007", "malformed_json"),
        ("good.json", "007", None),
        ("latin.json", "a/b c+", "malformed_json"),
        ("marked.json", "a/b c+", "malformed_json"),
        ("notes.txt", "007", "malformed_json"),
        ("stray.json", None, "no_team"),
    ]
    assert len({s.save_id for s in saves}) == 9


def test_accepts_explicit_team_id(spark, tmp_path):
    file = tmp_path / "month.json"
    file.write_text(VALID_JSON, encoding="utf-8")
    os.utime(file, (0, 86_400))
    [save] = read_schedule_folder(spark, file, team_id="media").collect()
    assert (save.team_id, save.body, save.saved_at) == (
        "media",
        VALID_JSON,
        datetime(1970, 1, 2),
    )
    with pytest.raises(FileNotFoundError):
        read_schedule_folder(spark, tmp_path / "nowhere")


def test_large_files_are_not_truncated(spark, store, tmp_path):
    folder = tmp_path / "team_id=media"
    padding = " " * (17 << 20)
    long_note = json.dumps(
        document(notas=[{"label": "Larga", "texto": "x" * (17 << 20)}])
    )
    bodies = {"padded": padding + VALID_JSON, "note": long_note, "small": VALID_JSON}
    bodies["broken"] = VALID_JSON + padding + "x"
    folder.mkdir()
    for name, body in bodies.items():
        (folder / name).write_text(body, encoding="utf-8")
    ingest.load_saves(read_schedule_folder(spark, folder), store)
    note_lengths = store.read(ingest.SCHEDULES).selectExpr("length(notas[0].texto)")
    assert to_multiset(note_lengths) == {(13,): 2, (17 << 20,): 1}
    [rejected] = store.read(intake.REJECTED_SAVES).collect()
    assert (rejected.error_code, rejected.body == bodies["broken"]) == (
        "malformed_json",
        True,
    )


def test_incremental_load_opens_only_new_changed_and_unreadable_files(
    spark, store, tmp_path
):
    folder = tmp_path / "team_id=media"

    def load() -> dict[str, tuple]:
        files = ingest.load_folder(ScheduleFolder(spark, folder), store).collect()
        return {file.path: (file.loaded_by, file.error_code) for file in files}

    folder.mkdir()
    for name, body in {"same": VALID_JSON, "mended": "{", "broken": ""}.items():
        (folder / name).write_text(body, encoding="utf-8")
    (folder / "link").symlink_to(tmp_path / "nowhere")
    unchanged = {"same": (1, None), "broken": (1, "malformed_json")}
    assert load() == unchanged | {
        "mended": (1, "malformed_json"),
        "link": (1, "unreadable"),
    }
    for name in ("mended", "new"):
        (folder / name).write_text(VALID_JSON, encoding="utf-8")
    assert load() == unchanged | {
        "mended": (2, None),
        "new": (2, None),
        "link": (2, "unreadable"),
    }
    assert (
        store.read(ingest.SCHEDULES).count()
        == store.read(intake.REJECTED_SAVES).count()
        == 3
    )


def test_unreadable_files_are_reported_without_failing_the_read(spark, tmp_path):
    (tmp_path / "gone.json").symlink_to(tmp_path / "nowhere")
    for name in ("good.json", os.fsdecode("año.json".encode("latin-1"))):
        (tmp_path / name).write_text(VALID_JSON, encoding="utf-8")
    saves = parse_saves(read_schedule_folder(spark, tmp_path, team_id="media"))
    assert to_multiset(saves, "error_code", "body") == {
        ("unreadable", None): 2,
        (None, VALID_JSON): 1,
    }


def test_folder_without_read_permission_is_listed_as_file(tmp_path, monkeypatch):
    def raise_permission_error(path):
        raise PermissionError(path)

    (tmp_path / "locked").mkdir()
    monkeypatch.setattr(os, "scandir", raise_permission_error)
    [entry] = file_access.FileSystemClient(tmp_path.as_uri()).entries("locked")
    assert (entry["path"], entry["is_folder"]) == ("locked", False)


def test_partitions_and_batches_are_split_by_size_and_file_count(spark):
    size_expr = "if(id % 500 = 0, 60000000L, id % 3000) AS n_bytes"
    files = spark.range(30_000).selectExpr("string(id) AS path", size_expr)
    read_cost = F.sum(col("n_bytes") + file_access.OPEN_COST_BYTES)
    partitions = file_access.repartition_by_file_size(files).groupBy(
        spark_partition_id()
    )
    _, read_costs, file_counts = zip(*partitions.agg(read_cost, F.count("*")).collect())
    assert (
        sum(file_counts) == 30_000
        and max(read_costs) < file_access.TASK_BYTES + 61_000_000
    )

    sizes = np.array([0, 0, 0, 0, 10**9, 0, 40_000, 0])
    batches = file_access.batch_by_size(sizes, 3 * file_access.OPEN_COST_BYTES)
    assert [batch.stop for batch in batches] == [3, 4, 5, 6, 7, 8]


def test_contents_match_paths_across_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_access, "BATCH_BYTES", 100_000)
    for n in range(200):
        (tmp_path / str(n)).write_text(str(n))
    saves = read_schedule_folder(spark, tmp_path).collect()
    assert len(saves) == 200 and all(
        s.source_file.endswith(f"/{s.body}") for s in saves
    )


def test_map_concurrently_reaches_max_concurrency():
    barrier = Barrier(file_access.MAX_CONCURRENT_FILES, timeout=30)
    arrivals = file_access.map_concurrently(
        lambda _: barrier.wait(), [None] * barrier.parties
    )
    assert sorted(arrivals) == list(range(barrier.parties))


@pytest.mark.parametrize(("seconds", "n_in_turn"), [(0.0001, 100), (0.02, 8)])
def test_uses_threads_only_for_slow_file_calls(
    tmp_path, monkeypatch, seconds, n_in_turn
):
    clock = count(step=seconds)
    monkeypatch.setattr(
        file_access, "time", SimpleNamespace(perf_counter=lambda: next(clock))
    )
    results = file_access.FileSystemClient(tmp_path.as_uri()).each(
        lambda n: (n, get_ident()), list(range(100))
    )
    numbers, thread_ids = zip(*results)
    assert numbers == tuple(range(100)) and thread_ids.count(get_ident()) == n_in_turn


def drafted(tables):
    services_with_crew = nesting.with_crew(
        tables["draft_services"], tables["shift_entries"]
    )
    return nesting.nest_drafts(tables["roster_drafts"], services_with_crew)


def opened(tables):
    return nesting.next_month_documents(tables["roster_drafts"])


@pytest.mark.parametrize("build", [drafted, opened])
def test_exported_documents_round_trip(spark, messy, tmp_path, build):
    documents = build(messy)
    folder = tmp_path / "for editing"
    assert export_documents(documents, folder) == documents.count()
    reloaded = with_sections(parse_saves(read_schedule_folder(spark, folder)))

    def to_sorted_json(df):
        records = (
            row.asDict(recursive=True)
            for row in df.select("team_id", *SECTIONS).collect()
        )
        return sorted(json.dumps(record, sort_keys=True) for record in records)

    assert to_sorted_json(reloaded) == to_sorted_json(documents)
    with pytest.raises(FileExistsError):
        export_documents(documents, folder)
