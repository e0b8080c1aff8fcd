"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterspark.model import DOCUMENT
from rosterspark.sources.location import Location

_DOCUMENT_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in DOCUMENT
)

SCHEMAS = {
    # One row per save of a monthly JSON document. Rows with the same save_id are duplicates.
    "schedule_files": """
        save_id BIGINT, team_id STRING, source_file STRING, saved_at TIMESTAMP_NTZ,
        received_at TIMESTAMP_NTZ, message STRING, body STRING""",
    # Archived documents with typed columns. These are never validated.
    "schedule_archive": f"doc_id BIGINT, team_id STRING, period DATE, {_DOCUMENT_DDL}",
    # Planning sheet tables: one header per monthly draft, its services, and every cell entry.
    "roster_drafts": """
        draft_id BIGINT, team_id STRING, period DATE, sunday_time STRING, thursday_time STRING,
        motto STRING, location STRING, notes ARRAY<STRUCT<label: STRING, text: STRING>>""",
    "draft_services": """
        service_id BIGINT, draft_id BIGINT, team_id STRING, period DATE, service_pos INT,
        service_date DATE, day_type STRING, standby ARRAY<STRING>""",
    "shift_entries": """
        entry_id BIGINT, service_id BIGINT, team_id STRING, period DATE, service_date DATE,
        role STRING, person STRING, entered_at TIMESTAMP_NTZ""",
    # One row per submitted availability form and service date.
    # Rows with the same answer_id are duplicates.
    "survey_answers": """
        answer_id BIGINT, team_id STRING, person STRING, service_date DATE, available BOOLEAN,
        answered_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ""",
    # Roles that a person is not yet trained for.
    "restrictions": "team_id STRING, person STRING, role STRING",
    # Days on which a person serves in another department.
    "commitments": """
        team_id STRING, person STRING, service_date DATE, department STRING,
        posted_at TIMESTAMP_NTZ""",
    # Absence date ranges, with both bounds inclusive.
    "absences": "team_id STRING, person STRING, from_date DATE, to_date DATE",
    # People whose shifts must be confirmed against another department's roster.
    "conditional_members": "team_id STRING, person STRING, department STRING",
    # Notices that a person cannot attend. Rows with the same notice_id are duplicates.
    "dropouts": """
        notice_id BIGINT, team_id STRING, person STRING, service_date DATE, replacement STRING,
        reason STRING, reported_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ""",
    # Sign-up forms.
    "team_members": """
        member_id BIGINT, team_id STRING, person STRING, full_name STRING, email STRING,
        phone STRING, joined_on DATE, left_on DATE""",
    # Site assignments for the drafts and members of multi-site teams. A person's row with the
    # highest listing_id takes precedence. Anything unlisted defaults to its team's unnamed site.
    "draft_sites": "draft_id BIGINT, team_id STRING, site_id BIGINT",
    "member_sites": "listing_id BIGINT, team_id STRING, person STRING, site_id BIGINT",
}

# Spark's minimum input split size for a file scan.
MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Tables:
    """Reader for input tables stored as ``<name>.parquet`` files or folders under ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def saves(self) -> DataFrame:
        """Read ``schedule_files``, partitioned for parallel parsing.

        JSON compresses so well that a table too small to give every core an input split can still
        take seconds to parse. Only such tables are repartitioned; larger ones are not shuffled.
        """
        saves_df = self["schedule_files"]
        n_cores = self.spark.sparkContext.defaultParallelism
        n_bytes = Location(self.spark, self.path("schedule_files")).size()
        return (
            saves_df.repartition(n_cores)
            if n_bytes < n_cores * MIN_SPLIT_BYTES
            else saves_df
        )
