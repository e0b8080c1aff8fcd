"""Ingest saved JSON documents into typed, flat and archive tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64, zeroifnull

from rosterspark.functions.dates import month_start
from rosterspark.functions.lists import size_or_zero, first_matching_name
from rosterspark.jobs.intake import (
    REJECTED_SAVES,
    newer_documents,
    parse_for_loading,
    quarantine_invalid_saves,
)
from rosterspark.model import ROLES, SAVE_ORDER, SECTIONS, TEAM_MONTH, Role
from rosterspark.operators import flatten, nesting, validation
from rosterspark.operators.keyed import (
    semi_join,
    join_on,
    latest_by_key,
    aggregate_by_key,
    union_by_name,
)
from rosterspark.operators.parsing import valid_saves, with_sections
from rosterspark.session import checkpoint
from rosterspark.sources.folders import ScheduleFolder
from rosterspark.sources.store import Change, Store, Table
from rosterspark.sources.tables import Tables

SCHEDULES = Table("schedules", ["save_id"], month="period")
# One row per loaded version of a file, with the resulting save ID.
LOADED_FILES = Table("loaded_files", ["source_file", "state"], month="saved_in")
ARCHIVE = Table("archive", TEAM_MONTH, month="period")

VALID_DOCUMENTS = Table("sound_documents", month="period")
REJECTED_DOCUMENTS = Table("rejected_documents")
DOCUMENT_FINDINGS = Table("document_findings")

PERIODS = Table("periods", TEAM_MONTH, month="period")
SERVICES, SLOTS, STANDBY, NOTES, LOADS = (
    Table(name, TEAM_MONTH, month="period", header=PERIODS.name)
    for name in ("services", "slots", "standby", "notes", "loads")
)


def _build_load_changes(parsed: DataFrame, store: Store) -> list[Change]:
    new_saves = store.unseen(SCHEDULES, valid_saves(parsed).drop("body", "error_code"))
    schedules = with_sections(new_saves.dropDuplicates(["save_id"]))
    return [SCHEDULES.append(schedules), quarantine_invalid_saves(parsed, store)]


def load_saves(saves: DataFrame, store: Store) -> None:
    """Append new valid saves to ``schedules`` and new invalid saves to ``rejected_saves``.

    As in every job, ``saves`` comes from the ``schedule_files`` table or ``read_schedule_folder``.
    """
    store.commit(*_build_load_changes(checkpoint(parse_for_loading(saves)), store))


def load_folder(folder: ScheduleFolder, store: Store) -> DataFrame:
    """Load a folder incrementally, writing to the same tables as ``load_saves``.

    Only new files and files whose size, timestamp or team changed are read. Unreadable files are
    retried on every run. Returns every file currently in the folder with its ``save_id``, its
    ``error_code`` or ``period``, and the commit version that loaded it (``loaded_by``).
    """
    key = LOADED_FILES.key
    fingerprint = xxhash64("n_bytes", "saved_at", "team_id")
    pending_files = files = folder.files().withColumns(
        {"state": fingerprint, "saved_in": month_start("saved_at")}
    )
    if LOADED_FILES in store:
        processed_files = store.read_near(LOADED_FILES, files).filter(
            "NOT error_code <=> 'unreadable'"
        )
        pending_files = checkpoint(join_on(files, processed_files, key, "left_anti"))
    parsed = checkpoint(parse_for_loading(folder.read(pending_files)))
    loaded_by = lit(store.version + 1).alias("loaded_by")
    parse_results = parsed.select(
        "source_file", "save_id", "error_code", "period", loaded_by
    )
    loaded_files = join_on(pending_files, parse_results, ["source_file"])
    store.commit(*_build_load_changes(parsed, store), LOADED_FILES.upsert(loaded_files))
    return semi_join(store.read_near(LOADED_FILES, files), files, key).drop(
        "state", "saved_in"
    )


def read_schedules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the saved JSON files into a typed table and report error codes for rejected files."""
    store = Store(spark, output)
    load_saves(Tables(spark, data_dir).saves(), store)
    return union_by_name(store.read(SCHEDULES), store.read(REJECTED_SAVES)).selectExpr(
        "save_id",
        "team_id",
        "source_file",
        "error_code",
        "period",
        "meta.verso AS motto",
        "array_size(dias) AS n_services",
        "meta.stats.turnos AS declared_shifts",
    )


def flatten_saves(
    saves: DataFrame, store: Store, roles: Sequence[Role] = ROLES
) -> None:
    """Upsert the six flat tables for each team and month that has a newer current save.

    The month's old rows are removed from all six tables atomically, including tables that receive
    no replacement rows.
    """
    parsed = checkpoint(parse_for_loading(saves))
    changed = newer_documents(parsed, store, PERIODS).drop(
        "old_saved_at", "old_save_id"
    )
    documents = checkpoint(changed)
    tables = {
        PERIODS: flatten.period_headers(documents),
        SERVICES: flatten.service_days(documents),
        SLOTS: flatten.role_slots(documents, roles),
        STANDBY: flatten.standby_lists(documents),
        NOTES: flatten.period_notes(documents),
        LOADS: flatten.declared_loads(documents),
    }
    store.commit(
        *(table.upsert(df) for table, df in tables.items()),
        quarantine_invalid_saves(parsed, store),
    )


def reassemble_documents(store: Store) -> DataFrame:
    """Rebuild one nested document per team and month from the stored flat tables."""
    flat_tables = (PERIODS, SERVICES, SLOTS, STANDBY, NOTES, LOADS)
    return nesting.nest_flat_tables(*map(store.read, flat_tables))


def load_flat_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the current document of each team and month into tables and return row counts."""
    store = Store(spark, output)
    flatten_saves(Tables(spark, data_dir).saves(), store)

    def count_by_team_month(table: Table, **counts: Column) -> DataFrame:
        return aggregate_by_key(store.read(table), TEAM_MONTH, **counts)

    row_count = count("*")
    metrics = union_by_name(
        store.read(PERIODS).select(*TEAM_MONTH, "save_id"),
        count_by_team_month(
            SERVICES, n_services=row_count, n_undated=row_count - count("service_date")
        ),
        count_by_team_month(SLOTS, n_slots=row_count, n_assignments=count("person")),
        count_by_team_month(STANDBY, n_standby=row_count),
        count_by_team_month(NOTES, n_notes=row_count),
        count_by_team_month(LOADS, n_loads=row_count),
    )
    value_columns = metrics.drop(*TEAM_MONTH).columns
    return aggregate_by_key(
        metrics, TEAM_MONTH, **{name: zeroifnull(F.max(name)) for name in value_columns}
    )


def seed_archive(archive: DataFrame, store: Store) -> None:
    """Insert the latest archived document for each team and month not yet in the store."""
    documents = latest_by_key(archive, TEAM_MONTH, ["doc_id"]).selectExpr(
        *TEAM_MONTH,
        "CAST(NULL AS TIMESTAMP_NTZ) AS saved_at",
        "CAST(NULL AS BIGINT) AS save_id",
        *SECTIONS,
        "doc_id",
    )
    store.commit(ARCHIVE.append(store.unseen(ARCHIVE, documents)))


def archive_saves(saves: DataFrame, store: Store) -> None:
    """Upsert each team and month's current save into an archive initialized by ``seed_archive``."""
    parsed = checkpoint(parse_for_loading(saves))
    documents = newer_documents(parsed, store, ARCHIVE, kept=["doc_id"]).selectExpr(
        *TEAM_MONTH, *SAVE_ORDER, *SECTIONS, "old_doc_id AS doc_id"
    )
    store.commit(ARCHIVE.upsert(documents), quarantine_invalid_saves(parsed, store))


def merge_schedule_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the saves into the archive, leaving one document per team and month."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output)
    seed_archive(tables["schedule_archive"], store)
    archive_saves(tables.saves(), store)
    action = first_matching_name(
        kept=col("save_id").isNull(),
        inserted=col("doc_id").isNull(),
        otherwise="updated",
    )
    return store.read(ARCHIVE).select(
        *TEAM_MONTH,
        action.alias("action"),
        "doc_id",
        "save_id",
        col("meta.verso").alias("motto"),
        size_or_zero("dias").alias("n_services"),
    )


def validate_and_store_documents(
    documents: DataFrame, store: Store, roles: Sequence[Role] = ROLES
) -> None:
    """Validate documents and overwrite the findings, rejected and valid document tables."""
    validated = checkpoint(validation.with_errors(documents))
    store.commit(
        DOCUMENT_FINDINGS.replace(validation.validation_findings(validated, roles)),
        REJECTED_DOCUMENTS.replace(validated.filter("size(errors) > 0")),
        VALID_DOCUMENTS.replace(validated.filter("size(errors) = 0").drop("errors")),
    )


def validate_schedules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all errors and warnings in the archive and quarantine documents with errors."""
    store = Store(spark, output)
    validate_and_store_documents(Tables(spark, data_dir)["schedule_archive"], store)
    return store.read(DOCUMENT_FINDINGS)
