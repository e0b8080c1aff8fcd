"""Spark session setup and the shared directory for checkpoints and scratch output."""

import io
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rosterspark.sources.location import Location

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # One team can account for a third of a table, so handling the skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_library = WeakSet()
# Maps each staged DataFrame to its scratch directory.
_staging_folders = WeakKeyDictionary()
# Scratch directories of the DataFrames staged so far in the innermost ``rematerialize_step`` call.
_scratch_dirs: ContextVar[list[str]] = ContextVar("working_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session works as well."""
    builder = SparkSession.builder.appName("rosterspark")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rosterspark-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique directory under the checkpoint directory that is deleted on process exit."""
    scratch_dir = (
        Location(spark, get_checkpoint_dir(spark)) / f"scratch-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary()
    return scratch_dir.path


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so Python tasks can import it without installing it.

    If the library is running from an archive, the job is assumed to distribute that archive.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    target = Location(spark, create_scratch_dir(spark)) / f"{package_dir.name}.zip"
    target.create(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _contexts_with_library.add(spark.sparkContext)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. The result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet: slower to write than ``checkpoint``, but faster to reread.

    This also gives Spark accurate size statistics, which iterative algorithms need. A checkpoint
    keeps its plan's size estimate, and estimates multiply at every self-join until computing them
    stalls the planner.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    _scratch_dirs.get([]).append(scratch_dir)
    df.write.parquet(f"{scratch_dir}/rows")
    staged_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _staging_folders[staged_df] = scratch_dir
    return staged_df


def rematerialize(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Stage an iteration's result, then delete the previous one's scratch directory, if any."""
    staged_df = staged(df)
    if scratch_dir := _staging_folders.pop(previous_df, None):
        Location(df.sparkSession, scratch_dir).remove_temporary()
    return staged_df


def rematerialize_step(
    previous_df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step``, ``rematerialize`` its result and delete any intermediate data it staged."""
    step_dirs = []
    token = _scratch_dirs.set(step_dirs)
    try:
        df = step(previous_df)
    finally:
        _scratch_dirs.reset(token)
    staged_df = rematerialize(previous_df, df)
    for scratch_dir in step_dirs:
        Location(df.sparkSession, scratch_dir).remove_temporary()
    return staged_df


def run_actions_concurrently(
    spark: SparkSession, action: Callable, arguments: Sequence
) -> list:
    """Run a Spark action concurrently for each argument and return the results in order."""
    with ThreadPoolExecutor(len(arguments)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), arg)
            for arg in arguments
        ]
    return [future.result() for future in futures]


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
