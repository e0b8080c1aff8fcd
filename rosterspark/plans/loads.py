"""Queries about volunteer workload, role distribution and crew composition."""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.operators import workload
from rosterspark.sources.tables import Tables


def person_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's shifts per team and month."""
    return workload.person_loads(Tables(spark, data_dir)["shift_entries"])


def ranked_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank people by descending monthly shift count and flag the highest and lowest loads."""
    return workload.ranked_loads(person_loads(spark, data_dir))


def workload_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each team's monthly shifts are distributed among assigned volunteers."""
    return workload.workload_fairness(Tables(spark, data_dir)["shift_entries"])


def service_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people assigned to three or more consecutive team service dates."""
    return workload.service_streaks(Tables(spark, data_dir)["shift_entries"])


def rolling_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each volunteer's rolling workload and rest days, which monthly totals do not show."""
    return workload.rolling_workload(Tables(spark, data_dir)["shift_entries"])


def role_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volunteer's shift count per role and their most frequent role."""
    return workload.role_rotation(Tables(spark, data_dir)["shift_entries"])


def key_person_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how heavily each role in each team depends on a few people."""
    return workload.key_person_risk(Tables(spark, data_dir)["shift_entries"])


def volunteer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new volunteers."""
    return workload.volunteer_retention(Tables(spark, data_dir)["shift_entries"])


def crew_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often pairs of volunteers serve together, to inform crew planning."""
    return workload.crew_pairs(Tables(spark, data_dir)["shift_entries"])


def training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trainee's experience in other roles, to decide when to lift a restriction."""
    tables = Tables(spark, data_dir)
    return workload.training_progress(tables["restrictions"], tables["shift_entries"])


def personal_agendas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each volunteer's monthly agenda of shift dates, roles and standby dates."""
    tables = Tables(spark, data_dir)
    return workload.personal_agendas(tables["shift_entries"], tables["draft_services"])
