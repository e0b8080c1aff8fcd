"""Queries that validate the planning sheet against the staffing rules and the calendar."""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.operators import calendar, intervals, proposal, rules
from rosterspark.sources.tables import Tables


def ineligible_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people assigned to a role they are not yet trained for."""
    tables = Tables(spark, data_dir)
    return rules.ineligible_assignments(tables["shift_entries"], tables["restrictions"])


def commitment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignments that conflict with a same-day commitment to a blocking department."""
    tables = Tables(spark, data_dir)
    return rules.commitment_conflicts(tables["shift_entries"], tables["commitments"])


def unavailable_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people assigned on a date for which their latest survey answer is not a yes."""
    tables = Tables(spark, data_dir)
    return rules.unavailable_assignments(
        tables["shift_entries"], tables["survey_answers"]
    )


def absence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts that fall within one of the assignee's absence intervals."""
    tables = Tables(spark, data_dir)
    return rules.absence_conflicts(tables["shift_entries"], tables["absences"])


def pending_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts that need another department's confirmation or already conflict with it."""
    tables = Tables(spark, data_dir)
    return rules.pending_confirmations(
        tables["shift_entries"], tables["conditional_members"], tables["commitments"]
    )


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people assigned to more than one slot on the same day."""
    return rules.double_bookings(Tables(spark, data_dir)["shift_entries"])


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each person's overlapping and adjacent absences into continuous intervals."""
    return intervals.absence_spells(Tables(spark, data_dir)["absences"])


def service_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every Thursday and Sunday service of each drafted month, with its start time."""
    return calendar.service_calendar(Tables(spark, data_dir)["roster_drafts"])


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draft dates that are missing, duplicated, off-calendar or have the wrong day type."""
    tables = Tables(spark, data_dir)
    return calendar.calendar_gaps(tables["roster_drafts"], tables["draft_services"])


def balanced_roster_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a full roster that meets the staffing rules and balances shifts, roles and rest."""
    tables = Tables(spark, data_dir)
    return proposal.balanced_roster_proposal(
        tables["draft_services"],
        tables["survey_answers"],
        tables["restrictions"],
        tables["commitments"],
        tables["absences"],
        tables["conditional_members"],
        tables["draft_sites"],
        tables["member_sites"],
    )
