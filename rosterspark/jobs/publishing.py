"""Maintain one report per team and month, rendered from the latest valid save."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from rosterspark.functions.documents import assigned_names, title
from rosterspark.jobs.intake import (
    SECOND_RUN_CUTOFF,
    newer_documents,
    parse_for_loading,
    quarantine_invalid_saves,
    split_by_arrival,
)
from rosterspark.model import ROLES, SAVE_ORDER, TEAM_MONTH, Role
from rosterspark.operators.rendering import HTML, Layout, page, with_page_lengths
from rosterspark.session import checkpoint
from rosterspark.sources.files import Folder
from rosterspark.sources.folders import build_month_file_path
from rosterspark.sources.store import Change, BatchStats, Store, Table
from rosterspark.sources.tables import Tables

REPORTS = Table("reports", TEAM_MONTH, month="period")

# Marker file in the site folder that records the store and version of the last export.
_EXPORT_MARKER_FILE = ".exported.json"


def report_changes(
    parsed: DataFrame,
    store: Store,
    roles: Sequence[Role] = ROLES,
    layout: Layout = HTML,
    rebuild: bool = False,
    extent: BatchStats | None = None,
) -> list[Change]:
    """Return the changes that upsert newer reports and quarantine invalid saves.

    Only changed reports are rendered. Each row records its commit version in ``written_by`` and
    the superseded save in ``replaced_save_id``.
    """
    reports = newer_documents(
        parsed, store, REPORTS, or_same=rebuild, extent=extent
    ).select(
        *TEAM_MONTH,
        *SAVE_ORDER,
        title().alias("title"),
        size("dias").alias("n_services"),
        size(assigned_names(roles)).cast("bigint").alias("n_shifts"),
        size("notas").alias("n_notes"),
        size("turnos_por_persona").alias("n_loads"),
        page(roles, layout).alias("html"),
        lit(store.version + 1).alias("written_by"),
        col("old_save_id").alias("replaced_save_id"),
    )
    return [REPORTS.upsert(reports), quarantine_invalid_saves(parsed, store)]


def publish(
    saves: DataFrame,
    store: Store,
    roles: Sequence[Role] = ROLES,
    layout: Layout = HTML,
    rebuild: bool = False,
) -> None:
    """Update the stored reports. An invalid or stale save never replaces a report.

    Set ``rebuild`` to re-render saves that are already published, e.g. after a design change.
    """
    parsed = checkpoint(parse_for_loading(saves))
    store.commit(*report_changes(parsed, store, roles, layout, rebuild))


def build_manifest(store: Store) -> DataFrame:
    """Return every stored report with its month, section sizes and page length."""
    columns = (
        *TEAM_MONTH,
        "save_id",
        "title",
        "n_services",
        "n_notes",
        "n_loads",
        "html",
    )
    return with_page_lengths(store.read(REPORTS).select(*columns))


def export_site(store: Store, folder: str, everything: bool = False) -> int:
    """Export reports to ``team_id=<team>/<year>-<month>/index.html`` under ``folder``.

    The export is incremental unless ``everything`` is set: only reports written since the folder's
    last export are considered. Up-to-date pages and all other files are left untouched. Returns
    the number of pages written.
    """
    site = Folder(store.spark, folder)
    marker_path = site.location / _EXPORT_MARKER_FILE
    reports = store.read(REPORTS)
    last_export = (
        json.loads(marker_path.read_text())
        if marker_path.exists() and not everything
        else {}
    )
    if last_export.get("store") == store.identity:
        reports = reports.filter(col("written_by") > last_export["version"])
    n_pages = site.write(
        reports.hint("rebalance"), (build_month_file_path("index.html"), col("html"))
    )
    marker_json = json.dumps({"store": store.identity, "version": store.version})
    site.write(
        store.spark.range(1, numPartitions=1),
        (lit(_EXPORT_MARKER_FILE), lit(marker_json)),
    )
    return n_pages


def publish_monthly_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Render and store one HTML report per team and month from the saved JSON files."""
    store = Store(spark, output)
    publish(Tables(spark, data_dir).saves(), store)
    return build_manifest(store)


def write_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = SECOND_RUN_CUTOFF,
) -> DataFrame:
    """Publish in two batches split by arrival time, and return each report's commit version."""
    store = Store(spark, output)
    for saves in split_by_arrival(Tables(spark, data_dir).saves(), cutoff):
        publish(saves, store)
    return store.read(REPORTS).select(
        *TEAM_MONTH, "save_id", "title", "written_by", "replaced_save_id"
    )
