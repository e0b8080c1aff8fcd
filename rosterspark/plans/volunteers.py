"""Queries about volunteer identities and availability surveys."""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.operators import availability, people
from rosterspark.sources.tables import Tables


def availability_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each person's available and assigned dates to find underutilized volunteers."""
    tables = Tables(spark, data_dir)
    return availability.availability_use(
        tables["survey_answers"], tables["shift_entries"]
    )


def survey_nonresponders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members who submitted no availability for a drafted month, so leaders can follow up."""
    tables = Tables(spark, data_dir)
    return availability.survey_nonresponders(
        tables["team_members"], tables["roster_drafts"], tables["survey_answers"]
    )


def availability_at_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up availability as of shift entry to separate scheduling errors from later changes."""
    tables = Tables(spark, data_dir)
    return availability.availability_at_assignment(
        tables["shift_entries"], tables["survey_answers"]
    )


def approx_active_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, three-month and cumulative distinct counts of survey respondents."""
    return availability.approx_active_volunteers(
        Tables(spark, data_dir)["survey_answers"]
    )


def approx_answer_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lead time from survey answer to service, to help set deadlines."""
    return availability.approx_answer_lead_times(
        Tables(spark, data_dir)["survey_answers"]
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entered names that match no member, and so bypass rule checks, with likely matches."""
    tables = Tables(spark, data_dir)
    return people.find_name_variants(
        tables["shift_entries"], tables["survey_answers"], tables["team_members"]
    )


def member_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve member records to one identity per person across name variants and teams."""
    return people.resolve_member_identities(Tables(spark, data_dir)["team_members"])
