"""An append-only store of output tables in plain Parquet or JSON Lines.

Each run writes its changed rows to new folders, then one commit marker listing what to read::

    <store>/<table>/run=00000002-5f3a9c1e/[period=2026-05-01/]part-*.parquet
    <store>/_commits/00000002.json

Tables are merged on read, keeping the rows from the latest run for each key. A run is not visible
until its marker is written, so a failed run leaves the tables unchanged. The store supports one
writer at a time; a commit fails if it detects that another writer committed first.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from rosterspark.operators.keyed import join_on, prefilter_by_batch, aggregate_by_key
from rosterspark.session import create_scratch_dir, run_actions_concurrently
from rosterspark.sources.location import Location

# Scans up to this size are joined with a batch directly, without prefiltering.
SMALL_BYTES = 64 << 20

# The partition value Spark uses for rows with a null month.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _parse_partition_month(folder: str) -> str:
    """Return a folder's month partition value, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table. Rows that share ``key`` are replaced together.

    ``month`` names the partition column, which must be functionally dependent on the key. A detail
    table names its parent table in ``header``; the two share a key and are written in the same
    runs. Detail rows are superseded along with their header row, even if the later run has no
    detail rows for that key.
    """

    name: str
    key: Sequence[str] = ()
    month: str | None = None
    format: str = "parquet"
    header: str | None = None

    @property
    def address(self) -> list[str]:
        """The key columns plus the month partition column, if it is not already among them."""
        extra_cols = [self.month] if self.month and self.month not in self.key else []
        return [*self.key, *extra_cols]

    def append(self, df: DataFrame) -> "Change":
        """Return a change that appends ``df``, whose keys must not be in the table yet."""
        return Change(self, df, "append")

    def upsert(self, df: DataFrame) -> "Change":
        """Return a change that upserts ``df``, replacing stored rows with the same keys."""
        return Change(self, df, "upsert")

    def replace(self, df: DataFrame) -> "Change":
        """Return a change that overwrites the whole table with ``df``."""
        return Change(self, df, "replace")


class Change(NamedTuple):
    """A pending write to one table in one run."""

    table: Table
    rows: DataFrame
    mode: Literal["append", "upsert", "replace"]


@dataclass(frozen=True)
class BatchStats:
    """A batch's month partitions and row count, computed lazily in a single pass."""

    batch: DataFrame
    month: str | None

    @cached_property
    def _rows_per_month(self) -> dict[str, int]:
        month = col(self.month).cast("string") if self.month else lit("")
        return {
            name or _NULL_PARTITION: n
            for name, n in self.batch.groupBy(month).count().collect()
        }

    @property
    def n_rows(self) -> int:
        return sum(self._rows_per_month.values())

    def touches(self, folder: str) -> bool:
        return (
            not _parse_partition_month(folder)
            or _parse_partition_month(folder) in self._rows_per_month
        )


class Store:
    """The tables under ``root`` as of the latest commit. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or create_scratch_dir(spark)).rstrip("/")
        self._commits = Location(spark, f"{self.root}/_commits")
        self._marker = {
            "identity": uuid.uuid4().hex,
            "version": 0,
            "tables": {},
            "batches": {},
        }
        if commit_files := [
            name for name in self._commits.names() if name.endswith(".json")
        ]:
            self._marker |= json.loads((self._commits / max(commit_files)).read_text())

    @property
    def identity(self) -> str:
        """The store's unique ID. A store recreated at the same path gets a new one."""
        return self._marker["identity"]

    @property
    def version(self) -> int:
        """The number of committed runs."""
        return self._marker["version"]

    @property
    def table_names(self) -> list[str]:
        return list(self._marker["tables"])

    def table(self, name: str) -> Table:
        """Look up a stored table's definition by name, for readers that do not already have it."""
        return Table(name, **self._entry(name)["definition"])

    def __contains__(self, table: Table) -> bool:
        return table.name in self._marker["tables"]

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Return whether the stream's micro-batch has already been committed."""
        return batch_id <= self._marker["batches"].get(stream, -1)

    def folders(self, table: Table) -> list[str]:
        """Return the table's active data folders. Its other folders are no longer needed."""
        return [
            f"{self.root}/{table.name}/{name}"
            for name in self._entry(table.name)["folders"]
        ]

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot of a table."""
        return self._current(table, lambda folder: True, lambda scan_df: scan_df)

    def read_near(
        self,
        table: Table,
        df: DataFrame,
        by: Sequence[str] = (),
        extent: BatchStats | None = None,
    ) -> DataFrame:
        """Read a superset of the current rows that match ``df`` on month and key.

        Partitions are pruned to the relevant months and large scans are prefiltered by key. ``by``
        overrides the columns to match on; they must be functionally dependent on the key. Lookups
        whose ``df`` comes from the same batch can share its statistics through ``extent``. If the
        table does not exist yet, return an empty DataFrame with the schema of ``df``.
        """
        if table not in self:
            return df.limit(0)
        extent = extent or BatchStats(df, table.month)
        return self._current(table, extent.touches, self._near(table, df, by, extent))

    def versions_near(
        self, table: Table, df: DataFrame, extent: BatchStats | None = None
    ) -> DataFrame:
        """Read like ``read_near``, but include superseded rows, which avoids a shuffle.

        Use this for monotonically increasing values, where the current version is the maximum.
        Rows with a null key column never match and are dropped.
        """
        if table not in self:
            return df.limit(0)
        extent = extent or BatchStats(df, table.month)
        scan_df = self._scan(
            table, list(filter(extent.touches, self._entry(table.name)["folders"]))
        )
        return self._near(table, df, (), extent)(scan_df.dropna(subset=list(table.key)))

    def unseen(
        self, table: Table, df: DataFrame, extent: BatchStats | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table yet."""
        if table not in self:
            return df
        return join_on(
            df, self.read_near(table, df, extent=extent), table.key, "left_anti"
        )

    def commit(self, *changes: Change, batch: tuple[str, int] | None = None) -> None:
        """Write the changes, at most one per table, and commit them atomically.

        ``batch`` is the source stream and micro-batch ID, recorded in the same commit.
        """
        run_id = f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        entries = run_actions_concurrently(
            self.spark, lambda change: self._apply(change, run_id), changes
        )
        marker = self._marker | {
            "tables": self._marker["tables"] | dict(entries),
            "batches": self._marker["batches"] | dict([batch] if batch else []),
        }
        if marker != self._marker:
            marker["version"] += 1
            pending_file = self._commits / f"{run_id}.pending"
            pending_file.create(json.dumps(marker))
            pending_file.rename(self._commits / f"{marker['version']:08d}.json")
            self._marker = marker

    def compact(self) -> None:
        """Rewrite the current rows of all tables as one run, so reads can skip all earlier runs."""
        if tables := [self.table(name) for name in self.table_names]:
            self.commit(*(table.replace(self.read(table)) for table in tables))

    def _apply(self, change: Change, run_id: str) -> tuple[str, dict]:
        """Write one change and return the table's name and its entry for the next commit marker."""
        table = change.table
        existing_folders = {}
        revised_months = set()
        if table in self and change.mode != "replace":
            entry = self._entry(table.name)
            existing_folders = entry["folders"]
            revised_months = set(entry["revised_months"])
            if existing_folders and self.table(table.name).month != table.month:
                raise ValueError(
                    f"{self.root} holds {table.name} with other partitions"
                )
        new_folders = self._write(table, f"run={run_id}", change.rows)
        if change.mode == "upsert":
            revised_months |= set(map(_parse_partition_month, existing_folders)) & set(
                map(_parse_partition_month, new_folders)
            )
        definition = {
            name: getattr(table, name) for name in ("month", "format", "header")
        }
        return table.name, {
            "definition": {"key": list(table.key), **definition},
            "schema": change.rows.schema.toNullable().jsonValue(),
            "folders": existing_folders | new_folders,
            "revised_months": sorted(revised_months),
        }

    def _write(self, table: Table, run_folder: str, df: DataFrame) -> dict[str, int]:
        """Write a run's rows and return the size in bytes of each non-empty output folder."""
        target = Location(self.spark, f"{self.root}/{table.name}/{run_folder}")
        if table.month:
            # Rebalance to avoid both a small file per task and month, and one huge file per month.
            rebalanced_df = df.hint("rebalance", table.month)
            rebalanced_df.write.save(target.path, table.format, partitionBy=table.month)
            partitions = sorted(name for name in target.names() if "=" in name)
        else:
            df.write.save(target.path, table.format)
            written_df = self.spark.read.load(target.path, table.format, df.schema)
            partitions = [] if written_df.isEmpty() else [""]
        return {
            f"{run_folder}/{partition}": (target / partition).size()
            for partition in partitions
        }

    def _near(
        self, table: Table, df: DataFrame, by: Sequence[str], extent: BatchStats
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that prefilters a scan by the keys in ``df`` (no-op on small scans)."""
        sizes = self._entry(table.name)["folders"]
        if (
            sum(sizes[folder] for folder in filter(extent.touches, sizes))
            <= SMALL_BYTES
        ):
            return lambda scan_df: scan_df
        return lambda scan_df: prefilter_by_batch(
            scan_df, df, by or table.key, extent.n_rows
        )

    def _current(
        self,
        table: Table,
        folder_filter: Callable[[str], bool],
        prefilter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the rows from the latest run for each key. Only revised months require a join."""
        header = self.table(table.header or table.name)
        revised_months = set(self._entry(header.name)["revised_months"])

        def select_folders(source_table: Table, is_revised: bool) -> list[str]:
            candidates = filter(
                folder_filter, self._entry(source_table.name)["folders"]
            )
            if source_table.month and header.month:
                return [
                    folder
                    for folder in candidates
                    if (_parse_partition_month(folder) in revised_months) == is_revised
                ]
            return list(candidates) if bool(revised_months) == is_revised else []

        df = prefilter(self._scan(table, select_folders(table, is_revised=False)))
        if revised_folders := select_folders(table, is_revised=True):
            header_df = prefilter(
                self._scan(header, select_folders(header, is_revised=True))
            )
            latest_df = aggregate_by_key(header_df, table.key, _latest=F.max("run"))
            joined_df = join_on(
                prefilter(self._scan(table, revised_folders)),
                latest_df,
                table.key,
                "left",
            )
            df = df.union(
                joined_df.filter("(_latest > run) IS NOT TRUE").drop("_latest")
            )
        return df.drop("run")

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table.name)["schema"]).add(
            "run", StringType()
        )
        base = f"{self.root}/{table.name}"
        paths = [f"{base}/{f}" for f in folders]
        options = {"basePath": base} if folders else {}
        df = self.spark.read.load(paths, table.format, schema, **options)
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _entry(self, name: str) -> dict:
        if name not in self._marker["tables"]:
            raise LookupError(f"{self.root} holds no table {name}")
        return self._marker["tables"][name]
