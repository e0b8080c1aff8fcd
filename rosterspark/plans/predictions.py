"""Queries that train on dates before a cutoff and predict for dates on or after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterspark.learning import dropout, forecast, role_fit, segments
from rosterspark.sources.tables import Tables

CUTOFF = date(2026, 4, 1)


def dropout_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each upcoming shift's dropout probability so leaders can arrange replacements."""
    tables = Tables(spark, data_dir)
    return dropout.dropout_risk(
        tables["shift_entries"], tables["dropouts"], tables["survey_answers"], cutoff
    )


def availability_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each volunteer's availability probability on upcoming dates from past answers."""
    return forecast.availability_forecast(
        Tables(spark, data_dir)["survey_answers"], cutoff
    )


def role_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Rank each volunteer's eligible roles by predicted fit."""
    tables = Tables(spark, data_dir)
    return role_fit.role_recommendations(
        tables["shift_entries"], tables["restrictions"], cutoff
    )


def volunteer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster volunteers by availability pattern to guide recruitment."""
    return segments.volunteer_segments(Tables(spark, data_dir)["survey_answers"])
