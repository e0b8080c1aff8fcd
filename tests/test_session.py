import random
import tracemalloc
from types import SimpleNamespace

import pytest

from rosterspark.session import (
    rematerialize,
    create_scratch_dir,
    get_checkpoint_dir,
    staged,
    with_settings,
)
from rosterspark.sources.location import Location


def make_unconfigured_session(master: str) -> SimpleNamespace:
    """Return a stub SparkSession with no checkpoint directory configured."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_unconfigured_session(master))


def test_local_session_reuses_default_checkpoint_dir():
    session = make_unconfigured_session("local[2]")
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)


def test_scratch_output_is_written_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark) != create_scratch_dir(spark)
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in file for file in staged(spark.range(3)).inputFiles())


def test_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    with pytest.raises(ZeroDivisionError), with_settings(spark, overrides):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_rematerialize_deletes_only_its_own_staged_files(spark, messy):
    source_df = messy["restrictions"]
    first_df = rematerialize(source_df, source_df.distinct())
    staged_files = first_df.inputFiles()
    second_df = rematerialize(first_df, first_df.limit(1))
    assert second_df.count() == 1 and not source_df.isEmpty()
    assert not any(Location(spark, file).exists() for file in staged_files)
    Location(spark, messy.path("restrictions")).remove_temporary()
    assert not messy["restrictions"].isEmpty()


def test_large_file_is_written_intact_without_in_memory_copies(spark, tmp_path):
    content = random.Random(1).randbytes(4_000_001)
    file = tmp_path / "large"
    tracemalloc.start()
    try:
        Location(spark, file).create(content)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert file.read_bytes() == content
    assert peak_bytes < len(content) / 4
