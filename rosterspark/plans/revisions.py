"""Queries about the change history of monthly rosters across drafts and saves."""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.operators import changes, history
from rosterspark.operators.parsing import parse_saves
from rosterspark.sources.tables import Tables


def slot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's assignees and the range of saves for which each assignment was valid."""
    return history.slot_history(parse_saves(Tables(spark, data_dir).saves()))


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each save's field-level changes to its monthly document, with old and new values."""
    return changes.document_changes(parse_saves(Tables(spark, data_dir).saves()))


def draft_publication_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts that differ between the planning sheet and the saved document."""
    tables = Tables(spark, data_dir)
    return history.draft_publication_drift(
        parse_saves(tables.saves()), tables["shift_entries"]
    )


def publication_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a usable document was saved before each planned month's first service."""
    tables = Tables(spark, data_dir)
    return history.publication_timeliness(
        parse_saves(tables.saves()), tables["draft_services"]
    )


def carried_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes carried over unchanged between months, which may be stale."""
    return history.carried_notes(Tables(spark, data_dir)["roster_drafts"])
