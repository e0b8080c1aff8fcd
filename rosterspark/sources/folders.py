"""Read and write folders with one file per document or page, for users to edit and browse."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    replace,
    substring,
    timestamp_add,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)

from rosterspark.session import checkpoint
from rosterspark.sources.files import Folder, repartition_by_file_size

# Metadata files left by exports. Every other file in a folder is treated as a document.
METADATA_FILE_PATTERNS = ("_SUCCESS", ".*.crc", ".*.pending")

_TEAM_FOLDER_PATTERN = r"(?:.*/|^)team_id=([^/]*)/"


def build_team_folder_name(team_id: Column) -> Column:
    """Build a team's folder name, percent-encoding the ID to keep it a single path segment."""
    return concat(lit("team_id="), replace(url_encode(team_id), lit("+"), lit("%20")))


def build_team_file_path(file_name: str) -> Column:
    """Build the path ``team_id=<team>/<file_name>`` from a row's team."""
    return concat_ws("/", build_team_folder_name(col("team_id")), lit(file_name))


def build_month_file_path(file_name: str) -> Column:
    """Build the path ``team_id=<team>/<year>-<month>/<file_name>`` from a row's team and period."""
    month = substring(col("period").cast("string"), 1, 7)
    return concat_ws("/", build_team_folder_name(col("team_id")), month, lit(file_name))


def extract_team_id(path: Column) -> Column:
    """Extract the team ID from a path's innermost ``team_id=`` folder, or null if there is none."""
    raw_id = regexp_extract(path, _TEAM_FOLDER_PATTERN, 1)
    decoded_id = try_url_decode(replace(raw_id, lit("+"), lit("%2B")))
    return when(path.rlike(_TEAM_FOLDER_PATTERN), coalesce(decoded_id, raw_id))


def decode_content(content: Column) -> Column:
    """Decode content as UTF-8, replacing invalid bytes with a character that is illegal in JSON."""
    text = content.cast("string")
    replace_args = (lit("\N{REPLACEMENT CHARACTER}"), lit("\N{SUBSTITUTE}"))
    return when(is_valid_utf8(text), text).otherwise(
        replace(make_valid_utf8(text), *replace_args)
    )


def _matches_path_segment(path: Column, patterns: Sequence[str]) -> Column:
    regex = "|".join(
        "[^/]*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return path.rlike(f"(^|/)({regex})(/|$)")


class ScheduleFolder:
    """A source that treats every file in a folder as a document, regardless of name or size.

    Only files and directories matching ``ignore`` or ``METADATA_FILE_PATTERNS`` are skipped; ``*``
    is a wildcard. The team is ``team_id`` if given, falling back to the file's nearest ``team_id=``
    ancestor directory and then to null. ``saved_at`` is the file's modification time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        team_id: str | None = None,
        ignore: Sequence[str] = (),
    ):
        self._folder = Folder(spark, path)
        self._team_id = team_id
        self._ignored = [*METADATA_FILE_PATTERNS, *ignore]

    def files(self) -> DataFrame:
        """List ``(path, n_bytes, team_id, source_file, saved_at)`` without opening any files."""
        root = lit(unquote(self._folder.location.uri))
        uri = concat_ws("/", root, nullif("path", lit("")))
        epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
        files_df = self._folder.files().filter(
            ~_matches_path_segment(col("path"), self._ignored)
        )
        return files_df.select(
            "path",
            "n_bytes",
            coalesce(lit(self._team_id), extract_team_id(uri)).alias("team_id"),
            uri.alias("source_file"),
            timestamp_add("MICROSECOND", "modified_micros", epoch).alias("saved_at"),
        )

    def read(self, files_df: DataFrame, message: str | None = None) -> DataFrame:
        """Read a subset of ``files()`` into ``schedule_files`` rows, one whole file per row.

        ``save_id`` hashes the file's path, modification time, content and team. ``body`` is null
        only for unreadable files. The result is eagerly checkpointed, so the files are read once
        and later edits do not affect it.
        """
        content_df = repartition_by_file_size(files_df).withColumn(
            "content", self._folder.content("path", "n_bytes")
        )
        return checkpoint(
            content_df.select(
                xxhash64("source_file", "saved_at", "content", "team_id").alias(
                    "save_id"
                ),
                "team_id",
                "source_file",
                "saved_at",
                col("saved_at").alias("received_at"),
                lit(message).cast("string").alias("message"),
                decode_content(col("content")).alias("body"),
            )
        )


def read_schedule_folder(
    spark: SparkSession,
    folder: str,
    team_id: str | None = None,
    message: str | None = None,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Read every file in a ``ScheduleFolder`` as a ``schedule_files`` row."""
    source = ScheduleFolder(spark, folder, team_id, ignore)
    return source.read(source.files(), message)


def write_new_folder(df: DataFrame, folder: str, path: Column, text: Column) -> int:
    """Write one file per row to a new folder. Fail if it exists, to avoid overwriting edits.

    ``_SUCCESS`` marks the folder as complete. Return the number of files written.
    """
    target = Folder(df.sparkSession, folder)
    if target.location.exists():
        raise FileExistsError(
            f"{target.location.path} exists; exports go to a new folder"
        )
    n_files = target.write(df.hint("rebalance"), (path, text))
    (target.location / "_SUCCESS").create("")
    return n_files
