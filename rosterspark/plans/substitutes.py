"""Queries about standby volunteers, vacancies and dropouts."""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.operators import cover, replacements
from rosterspark.sources.tables import Tables


def standby_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """List volunteers per service date who are available, unassigned and not blocked or absent."""
    tables = Tables(spark, data_dir)
    return cover.standby_pool(
        tables["draft_services"],
        tables["survey_answers"],
        tables["shift_entries"],
        tables["commitments"],
        tables["absences"],
    )


def standby_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid entries in the manually entered standby lists."""
    tables = Tables(spark, data_dir)
    return cover.standby_list_audit(
        tables["draft_services"],
        tables["survey_answers"],
        tables["shift_entries"],
        tables["commitments"],
        tables["absences"],
    )


def uncovered_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots with no eligible replacement on the service's standby list."""
    tables = Tables(spark, data_dir)
    return cover.uncovered_slots(
        tables["draft_services"], tables["shift_entries"], tables["restrictions"]
    )


def fill_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match eligible standby volunteers to as many of each service's vacant roles as possible."""
    tables = Tables(spark, data_dir)
    return cover.fill_vacancies(
        tables["draft_services"], tables["shift_entries"], tables["restrictions"]
    )


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filled and vacant slots by team, month and role, with subtotals."""
    tables = Tables(spark, data_dir)
    return cover.coverage_rollup(tables["draft_services"], tables["shift_entries"])


def replacement_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the service's standby volunteers who are eligible for each dropped shift's role."""
    tables = Tables(spark, data_dir)
    return replacements.replacement_candidates(
        tables["shift_entries"],
        tables["draft_services"],
        tables["restrictions"],
        tables["dropouts"],
    )


def cover_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List possible replacements for every shift in case its assignee drops out."""
    tables = Tables(spark, data_dir)
    return replacements.cover_options(
        tables["shift_entries"], tables["draft_services"], tables["restrictions"]
    )


def replacement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each dropout named an eligible replacement from the standby list."""
    tables = Tables(spark, data_dir)
    return replacements.replacement_audit(
        tables["dropouts"],
        tables["shift_entries"],
        tables["draft_services"],
        tables["restrictions"],
    )


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dropped shift's final assignee by following its chain of replacements."""
    tables = Tables(spark, data_dir)
    return replacements.replacement_chains(tables["shift_entries"], tables["dropouts"])


def cover_reliance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank volunteers by their team's direct and transitive reliance on them as replacements."""
    return replacements.cover_reliance_rank(Tables(spark, data_dir)["dropouts"])
