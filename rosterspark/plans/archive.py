"""Queries over the archived monthly documents: flattened views, reconciliation and reports."""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.operators import flatten, rendering, totals, validation
from rosterspark.sources.tables import Tables


def period_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's title, start times, motto, location and declared totals."""
    return flatten.period_headers(Tables(spark, data_dir)["schedule_archive"])


def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's services with their date, day label and start time."""
    return flatten.service_days(Tables(spark, data_dir)["schedule_archive"])


def role_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five role slots of every service, filled or vacant."""
    return flatten.role_slots(Tables(spark, data_dir)["schedule_archive"])


def standby_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's standby volunteers in source order."""
    return flatten.standby_lists(Tables(spark, data_dir)["schedule_archive"])


def period_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's free-text notes in display order."""
    return flatten.period_notes(Tables(spark, data_dir)["schedule_archive"])


def declared_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually entered shift counts per person, unchanged and in source order."""
    return flatten.declared_loads(Tables(spark, data_dir)["schedule_archive"])


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's four summary totals from its services."""
    return totals.period_stats(Tables(spark, data_dir)["schedule_archive"])


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared totals and per-person counts that do not match the month's assignments."""
    return totals.reconcile_totals(Tables(spark, data_dir)["schedule_archive"])


def load_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected high or low tier of each declared count with its declared tier."""
    return totals.load_tiers(Tables(spark, data_dir)["schedule_archive"])


def service_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render one HTML card per service with its day, time, role assignments and standby names."""
    return rendering.service_cards(Tables(spark, data_dir)["schedule_archive"])


def note_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each month's notes as one HTML block."""
    return rendering.note_blocks(Tables(spark, data_dir)["schedule_archive"])


def load_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each month's declared shifts per person as one HTML block."""
    return rendering.load_blocks(Tables(spark, data_dir)["schedule_archive"])


def monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the full report for every valid archived month, e.g. after a design change."""
    archive = Tables(spark, data_dir)["schedule_archive"]
    return rendering.monthly_reports(validation.valid_documents(archive))


def recounted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the monthly reports with totals and loads recomputed from the services."""
    archive = Tables(spark, data_dir)["schedule_archive"]
    return rendering.monthly_reports(
        totals.recompute_totals(validation.valid_documents(archive))
    )


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month and length of every report rebuilt from the archive."""
    return rendering.with_page_lengths(monthly_reports(spark, data_dir)).drop(
        "shown", "html"
    )
