"""List, read and write individual files on the executors.

Spark's built-in readers skip empty files and names that begin with ``_`` or ``.``, and its writers
generate their own file names, so these tasks access the file system through Arrow instead. File
listings are never collected to the driver.

A file's weight is its size in bytes plus a fixed open cost. Partitions, and the batches within
them, are sized by weight so that neither many small files nor a few large ones overload a task. On
high-latency file systems such as object stores, each task processes several files concurrently.
"""

import math
import os
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import islice
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, zeroifnull

from rosterspark.operators.ordered import sum_preceding, with_window_columns
from rosterspark.session import checkpoint, distribute_library
from rosterspark.sources.location import Location

OPEN_COST_BYTES = 32 << 10
TASK_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
MAX_CONCURRENT_FILES = 16

# A file system is considered slow once this many consecutive calls each take at least this long.
_SLOW_CALLS, _SLOW_SECONDS = 8, 0.002

# Spark's size limit for a single value.
_MAX_VALUE_BYTES = 2**31 - 16

_LISTING_SCHEMA = (
    "path STRING, is_folder BOOLEAN, n_bytes BIGINT, modified_micros BIGINT"
)
_LISTING_BATCH_SIZE = 10_000


def batch_by_size(n_bytes: np.ndarray, batch_bytes: int) -> Iterator[slice]:
    """Slice files into batches of weight at most ``batch_bytes``. Oversized files get their own."""
    offsets = np.cumsum(np.append(0, n_bytes + OPEN_COST_BYTES))
    start = 0
    while start < len(n_bytes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + batch_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


class FileSystemClient:
    """Per-task client for the files under a root URI."""

    def __init__(self, uri: str):
        self._system, self._root = FileSystem.from_uri(uri)
        self._n_slow_calls = 0

    def each(self, action: Callable, *arguments: list) -> list:
        """Map ``action`` sequentially, switching to ``map_concurrently`` on a slow file system.

        On a fast file system, thread switching costs several times as much as the calls themselves.
        """
        results = []
        for values in zip(*arguments):
            if self._n_slow_calls >= _SLOW_CALLS:
                return results + map_concurrently(
                    action, *(a[len(results) :] for a in arguments)
                )
            start = time.perf_counter()
            results.append(action(*values))
            is_slow = time.perf_counter() - start >= _SLOW_SECONDS
            self._n_slow_calls = self._n_slow_calls + 1 if is_slow else 0
        return results

    def entries(self, path: str) -> Iterator[dict]:
        """Yield metadata for each entry in a directory, or for ``path`` itself if it is a file."""
        info = self._system.get_file_info(self._address(path))
        for entry in [info] if info.is_file else self._children(info.path):
            yield {
                "path": entry.path.removeprefix(self._root).lstrip("/"),
                "is_folder": entry.type == FileType.Directory,
                "n_bytes": entry.size or 0,
                "modified_micros": (entry.mtime_ns or 0) // 1000,
            }

    def read(self, path: str) -> bytes | None:
        try:
            with self._system.open_input_file(self._address(path)) as stream:
                return stream.read() if stream.size() <= _MAX_VALUE_BYTES else None
        except (FileNotFoundError, PermissionError):
            return None

    def write(self, path: str, content: bytes) -> bool:
        """Write ``content`` unless the file already matches it. Return whether it was written."""
        target = PurePosixPath(self._address(path))
        info = self._system.get_file_info(str(target))
        if info.size == len(content) and self.read(path) == content:
            return False
        if not info.is_file:
            self._system.create_dir(str(target.parent))
        temp_path = str(target.with_name(f".{uuid.uuid4().hex}.pending"))
        with self._system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._system.move(temp_path, str(target))
        return True

    def _address(self, path: str) -> str:
        return f"{self._root}/{path}" if path else self._root

    def _children(self, folder: str) -> Iterator[FileInfo]:
        """List a directory. Inaccessible directories and non-UTF-8 names become unreadable files."""
        try:
            # Arrow loads a whole listing at once; on a local file system it can be streamed.
            if isinstance(self._system, LocalFileSystem):
                with os.scandir(folder.encode()) as children:
                    paths = (
                        child.path.decode(errors="backslashreplace")
                        for child in children
                    )
                    yield from map(self._system.get_file_info, paths)
            else:
                yield from self._system.get_file_info(FileSelector(folder))
        except PermissionError:
            yield FileInfo(folder, FileType.File)


def map_concurrently(action: Callable, *arguments: list) -> list:
    """Map ``action`` over the arguments using up to ``MAX_CONCURRENT_FILES`` threads."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(action, *arguments))


def _list_entries(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    client = FileSystemClient(uri)

    def iter_entries() -> Iterator[dict]:
        listings = (
            client.entries(path)
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        while chunk := list(islice(listings, MAX_CONCURRENT_FILES)):
            # Fetching a listing's first entry is what incurs the file system latency.
            yield from filter(
                None, client.each(lambda listing: next(listing, None), chunk)
            )
            yield from (entry for listing in chunk for entry in listing)

    entries = iter_entries()
    while chunk := list(islice(entries, _LISTING_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk)


def _write(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    client = FileSystemClient(uri)

    def write_row(*paths_and_contents: str | bytes) -> int:
        return sum(map(client.write, paths_and_contents[::2], paths_and_contents[1::2]))

    for batch in batches:
        write_counts = client.each(
            write_row, *(column.to_pylist() for column in batch.columns)
        )
        yield pa.record_batch({"files": [sum(write_counts)]})


def _estimate_num_partitions(spark: SparkSession, weight: int) -> int:
    return max(math.ceil(weight / TASK_BYTES), spark.sparkContext.defaultParallelism)


def repartition_by_file_count(df: DataFrame, n_files: int, *keys: str) -> DataFrame:
    """Repartition ``df`` evenly into enough partitions to process ``n_files`` small files.

    Partitioning by unique ``keys`` avoids another shuffle in a later join on those keys.
    """
    return df.repartition(
        _estimate_num_partitions(df.sparkSession, n_files * OPEN_COST_BYTES), *keys
    )


def repartition_by_file_size(files: DataFrame) -> DataFrame:
    """Repartition ``Folder.files`` rows into partitions of equal weight, to within one file."""
    weight = col("n_bytes") + OPEN_COST_BYTES
    total_weight = files.agg(F.sum(weight)).first()[0] or 0
    n_partitions = _estimate_num_partitions(files.sparkSession, total_weight)
    bucketed_df = files.selectExpr(
        "*", "true AS _is_cut", f"pmod(hash(path), {n_partitions}) AS _block"
    )
    cumulative_df = with_window_columns(
        bucketed_df, [], ["path"], before=sum_preceding(weight)
    )
    partition_id = expr(f"int(before DIV {total_weight // n_partitions + 1})")
    return cumulative_df.repartitionById(n_partitions, partition_id).select(
        files.columns
    )


class Folder:
    """Distributed access to a folder's files, addressed by a column of relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        distribute_library(spark)
        self.spark = spark
        self.location = Location(spark, path)
        self._uri = self.location.uri.replace("s3a://", "s3://", 1)

    def files(self) -> DataFrame:
        """List all files recursively, breadth-first, as ``(path, n_bytes, modified_micros)``.

        If the root is itself a file, return a single row with an empty path.
        """
        if not self.location.exists():
            raise FileNotFoundError(self.location.path)
        levels = []
        folders_df = self.spark.sql("SELECT '' AS path")
        n_folders = 1
        while n_folders:
            levels.append(
                checkpoint(
                    folders_df.mapInArrow(
                        partial(_list_entries, uri=self._uri), _LISTING_SCHEMA
                    )
                )
            )
            folders_df = levels[-1].filter("is_folder").select("path")
            n_folders = folders_df.count()
            folders_df = repartition_by_file_count(folders_df, n_folders)
        return reduce(DataFrame.union, levels).filter("NOT is_folder").drop("is_folder")

    def content(
        self, path: Column | str, n_bytes: Column | str | None = None
    ) -> Column:
        """Return a binary column with each file's content, or null if the file is unreadable.

        Pass the file sizes as ``n_bytes`` to limit each task to one size-bounded batch at a time.
        """
        uri, batch_bytes = self._uri, BATCH_BYTES

        def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            client = FileSystemClient(uri)
            for paths, sizes in batches:
                for chunk in batch_by_size(sizes.to_numpy(), batch_bytes):
                    yield pa.array(
                        client.each(client.read, paths[chunk].to_pylist()), pa.binary()
                    )

        size = lit(0) if n_bytes is None else zeroifnull(n_bytes)
        return arrow_udf(read, "binary").asNondeterministic()(path, size.cast("long"))

    def write(self, df: DataFrame, *files: tuple[Column, Column]) -> int:
        """Write each row's ``(path, text)`` files in order and return the number that changed.

        Paths must be unique. Each file is written as UTF-8 to a temporary path and then renamed,
        so readers never see a partial file and task retries are idempotent.
        """
        columns = [
            column for path, text in files for column in (path, text.cast("binary"))
        ]
        aliased_df = df.select(
            [column.alias(f"column_{i}") for i, column in enumerate(columns)]
        )
        counts_df = aliased_df.mapInArrow(
            partial(_write, uri=self._uri), "files BIGINT"
        )
        return counts_df.agg(F.sum("files")).first()[0] or 0
