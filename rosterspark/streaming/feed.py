"""Streaming file sources and exactly-once micro-batch commits to the store."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterspark.session import checkpoint, create_scratch_dir, with_settings
from rosterspark.sources.location import Location
from rosterspark.sources.store import Change, Store
from rosterspark.sources.tables import SCHEMAS, Tables

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Keep state in RocksDB on executor disks, and upload only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem, Hadoop already checksums files, and Spark's default checkpoint file
# manager spawns several processes per rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Maximum rows per file when a replay splits a table, so large batches are read by several tasks.
_REPLAY_FILE_ROWS = 40_000


def _build_stream_settings(store: Store, partitions: int | None) -> dict[str, str]:
    is_local = Location(store.spark, store.root).uri.startswith("file:")
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    )
    return {
        **_STATE_SETTINGS,
        **(_LOCAL_DISK_SETTINGS if is_local else {}),
        **shuffle_settings,
    }


@dataclass(frozen=True)
class Feed:
    """Streaming source that reads each input table from a directory of incoming Parquet files.

    If the trigger interval ``every`` is set, e.g. ``"1 minute"``, a job runs until it is stopped.
    Otherwise it processes the available files and terminates, and the next run resumes from there.

    ``partitions`` is the number of shuffle and state partitions and defaults to the session's
    setting. It is fixed when a stream first starts, so size it for the expected peak load.
    """

    tables: Tables
    every: str | None = None
    files_per_batch: int = 1_000
    partitions: int | None = None

    def stream(self, name: str) -> DataFrame:
        return self._watch(name, self.tables.path(name), self.files_per_batch)

    def _watch(self, name: str, source_dir: str, files_per_batch: int) -> DataFrame:
        reader = self.tables.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def start(
        self,
        name: str,
        stream: DataFrame,
        store: Store,
        build_changes: Callable[[DataFrame], Sequence[Change]],
        stateful: bool = False,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that commits the result of ``build_changes`` for each batch to the store.

        The batch ID is committed with the changes, so reprocessing a batch after a restart is
        idempotent. Each batch is read once: it is cached for the commit or, in a ``stateful``
        stream, checkpointed, because the stateful operators must not be re-executed.
        """
        checkpoint_dir = Location(store.spark, f"{store.root}/_checkpoints/{name}")
        if store.has_batch(name, 0) and not checkpoint_dir.exists():
            raise FileNotFoundError(
                f"{checkpoint_dir.path} is gone, so the stream cannot resume"
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            cached_df = checkpoint(batch_df) if stateful else batch_df.persist()
            try:
                if not store.has_batch(name, batch_id):
                    # Spark disables AQE for stateful streams, but those operators have already run.
                    with with_settings(
                        batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                    ):
                        store.commit(*build_changes(cached_df), batch=(name, batch_id))
            finally:
                cached_df.unpersist()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(commit_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        with with_settings(store.spark, _build_stream_settings(store, self.partitions)):
            return writer.start(checkpointLocation=checkpoint_dir.path)


@dataclass(frozen=True)
class Replay(Feed):
    """Feed that replays static tables in approximately ``n_batches`` micro-batches."""

    n_batches: int = 3

    def stream(self, name: str) -> DataFrame:
        df = self.tables[name]
        source_dir = self.tables.path(name)
        n_files = len(df.inputFiles())
        if n_files < max(self.n_batches, 2):
            # Micro-batches consist of whole files, so split a table that has too few.
            source_dir = f"{create_scratch_dir(df.sparkSession)}/{name}"
            rows_per_batch = max(df.count(), 1) / self.n_batches
            rows_per_file = math.ceil(
                rows_per_batch / math.ceil(rows_per_batch / _REPLAY_FILE_ROWS)
            )
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
            n_files = len(
                df.sparkSession.read.schema(df.schema).parquet(source_dir).inputFiles()
            )
        return self._watch(name, source_dir, math.ceil(n_files / self.n_batches))


def replay(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[Feed, Store], StreamingQuery],
) -> Store:
    """Run a streaming job over static tables and return the temporary store holding its output."""
    store = Store(spark)
    # A replay is never resumed, so its state partitions can match the current parallelism.
    partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    partitions = int(partitions or spark.sparkContext.defaultParallelism)
    start_query(
        Replay(Tables(spark, data_dir), partitions=partitions), store
    ).awaitTermination()
    return store
