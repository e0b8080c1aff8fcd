"""Tests for streaming queries that stop, fail and restart while new files arrive."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rosterspark.catalog import STREAMS
from rosterspark.operators.facts import with_month
from rosterspark.session import with_settings
from rosterspark.sources.store import Store
from rosterspark.sources.tables import SCHEMAS, Tables
from rosterspark.streaming import alerts, answers, saves
from rosterspark.streaming.feed import Feed, Replay
from tests.support import (
    ScanTrackingStore,
    assert_same_rows,
    to_multiset,
    get_physical_plan,
    read_rows,
    count_shuffled_rows,
    save,
    run_statement,
    make_survey_round,
    write_table,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_reader(table):
    return lambda store: store.read(table)


# Stream name -> (streaming source tables, reference SQL statement, reader for the stored result).
CASES = {
    "reports": (["schedule_files"], "stream_publish_reports", saves.report_summaries),
    "editing_sessions": (
        ["schedule_files"],
        "stream_editing_sessions",
        saves.stored_sessions,
    ),
    "headcounts": (
        ["survey_answers"],
        "stream_available_headcount",
        answers.headcounts,
    ),
    "answer_progress": (
        ["survey_answers"],
        "stream_survey_progress",
        make_reader(answers.PROGRESS),
    ),
    "dropout_alerts": (
        ["dropouts"],
        "stream_dropout_alerts",
        make_reader(alerts.ALERTS),
    ),
    "escalations": (["dropouts"], "stream_unresolved_dropouts", alerts.escalations),
    "commitment_conflicts": (
        ["shift_entries", "commitments"],
        "stream_commitment_conflicts",
        make_reader(alerts.CONFLICTS),
    ),
}


class FailsAfterCommit(Store):
    """A store that fails after committing a batch, before Spark can checkpoint the commit."""

    def commit(self, *changes, batch=None):
        super().commit(*changes, batch=batch)
        raise OSError("connection lost")


@pytest.mark.parametrize("name", STREAMS)
def test_restart_processes_rows_exactly_once(spark, messy_dir, tmp_path, name):
    streaming_tables, statement, read_result = CASES[name]
    feed = Feed(Tables(spark, tmp_path))
    store_path = tmp_path / "store"

    def write_input_slice(table, row_slice):
        rows = read_rows(messy_dir, table)[row_slice]
        write_table(
            tmp_path / f"{table}.parquet" / f"{row_slice.start}.parquet", table, rows
        )

    for table in SCHEMAS:
        write_input_slice(table, slice(0, None, 2 if table in streaming_tables else 1))
    with pytest.raises(StreamingQueryException, match="connection lost"):
        STREAMS[name](feed, FailsAfterCommit(spark, store_path)).awaitTermination()

    for table in streaming_tables:
        write_input_slice(table, slice(1, None, 2))
    STREAMS[name](feed, Store(spark, store_path)).awaitTermination()
    assert_same_rows(
        read_result(Store(spark, store_path)), run_statement(messy_dir, statement)
    )


def test_replay_runs_multiple_batches_and_quarantines_late_answers(spark, messy, store):
    original_conf = spark.conf.getAll
    query = answers.follow_answer_progress(Replay(messy, n_batches=4), store)
    query.awaitTermination()
    assert len(query.recentProgress) == 4
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == messy["survey_answers"].count()
    )
    assert spark.conf.getAll == original_conf
    late_df = (
        messy["survey_answers"]
        .filter("received_at > answered_at + INTERVAL 2 DAYS")
        .distinct()
    )
    assert_same_rows(store.read(answers.LATE_ANSWERS), late_df.toArrow())


def test_headcount_update_shuffles_revised_answers_once(spark, store, tmp_path):
    def process_round(round_number):
        path = tmp_path / f"survey_answers.parquet/{round_number}.parquet"
        write_table(path, "survey_answers", make_survey_round(round_number, 500))
        answers.follow_headcounts(
            Feed(Tables(spark, tmp_path)), store
        ).awaitTermination()

    process_round(1)
    process_round(2)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # All three rounds are shuffled once, and the new one again for the month-partitioned write.
        assert 2_000 <= count_shuffled_rows(spark, lambda: process_round(3)) < 2_100
    process_round(0)
    assert to_multiset(answers.headcounts(store), "n_yes", "n_no", "n_blank") == {
        (500, 0, 0): 1
    }
    assert to_multiset(store.read(answers.STANDING_ANSWERS), "answer.available") == {
        (True,): 500
    }


def test_batch_with_multiple_lookups_is_read_once(messy, store):
    query = alerts.follow_commitment_conflicts(Replay(messy, n_batches=2), store)
    query.awaitTermination()
    n_rows = messy["shift_entries"].count() + messy["commitments"].count()
    assert sum(progress.numInputRows for progress in query.recentProgress) == n_rows


def test_notice_dates_are_pushed_down_to_shift_scan(spark, messy):
    notices_df = messy["dropouts"].filter(
        "service_date IN ('2026-03-01', '2026-04-05')"
    )
    shifts_df = alerts.get_affected_shifts(
        messy["shift_entries"], spark.createDataFrame(notices_df.toArrow())
    )
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "In(service_date, [2026-0" in get_physical_plan(shifts_df)


def test_resume_fails_when_checkpoint_is_missing(messy, store):
    store.commit(
        alerts.ALERTS.append(with_month(messy["dropouts"])), batch=("dropout_alerts", 0)
    )
    with pytest.raises(FileNotFoundError, match="cannot resume"):
        alerts.follow_dropout_alerts(Replay(messy), store)


def process_save_batch(
    store: Store, input_dir, save_times: dict[int, datetime]
) -> None:
    """Write an input file with one save per ID and timestamp, then run the sessions stream."""
    rows = [
        save(save_id, "", saved_at=saved_at) for save_id, saved_at in save_times.items()
    ]
    write_table(
        input_dir / f"schedule_files.parquet/{min(save_times)}.parquet",
        "schedule_files",
        rows,
    )
    saves.follow_editing_sessions(
        Feed(Tables(store.spark, input_dir)), store
    ).awaitTermination()


def test_late_save_merges_sessions_across_month_boundary(store, tmp_path):
    times = {
        n: datetime(2026, 5, 31, 23) + timedelta(minutes=n)
        for n in (0, 20, 50, 80, 110, 141)
    }
    process_save_batch(store, tmp_path, {n: times[n] for n in times if n != 50})
    assert set(to_multiset(saves.stored_sessions(store), "last_save_id")) == {
        (20,),
        (110,),
        (141,),
    }
    process_save_batch(store, tmp_path, {50: times[50]})
    sessions = to_multiset(saves.stored_sessions(store), "n_saves", "last_save_id")
    assert sessions == {(5, 110): 1, (1, 141): 1}


def test_save_batch_scan_size_is_independent_of_history_length(spark, tmp_path):
    bytes_scanned = []
    for n_years in (2, 20):
        store = ScanTrackingStore(spark)
        input_dir = tmp_path / str(n_years)
        process_save_batch(
            store, input_dir, {n: datetime(2026 - n, 5, 9) for n in range(n_years)}
        )
        process_save_batch(store, input_dir, {99: datetime(2026, 5, 20)})
        bytes_scanned.append(store.bytes_scanned())
    assert 0 < bytes_scanned[1] < 1.1 * bytes_scanned[0]
