"""Utilities for limiting shuffle disk usage and handling skewed join keys."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rosterspark.session import create_scratch_dir, staged, with_settings

# Each salted key gets at most about 1 / _SALT_SHARES of all rows, or _MIN_SALT_ROWS if larger.
_SALT_SHARES = 4096
_MIN_SALT_ROWS = 64


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes."""
    return with_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(df: DataFrame) -> DataFrame:
    """Stage ``df`` in shared storage and clean up its upstream shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return staged(df)


def materialize_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, writing each and cleaning up its shuffles before the next."""
    scratch_dir = None
    for index, df in enumerate(dfs):
        scratch_dir = scratch_dir or create_scratch_dir(df.sparkSession)
        with shuffle_cleanup(df.sparkSession):
            df.write.parquet(f"{scratch_dir}/{index}")
    return df.sparkSession.read.schema(df.schema).parquet(
        scratch_dir, recursiveFileLookup=True
    )


def salted_join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_col: Column | str,
) -> DataFrame:
    """Join each row to its group, salting large groups in proportion to their size.

    ``groups`` has one row per value of the non-null join ``keys``, with the group's row count in
    ``count_col``. It is read three times, so it should be materialized. The salt is a hash of
    ``salt_col``, which should vary within a group. Only the skewed keys are broadcast, and there
    are fewer than ``_SALT_SHARES`` of those.
    """
    n_rows = groups.agg(F.sum(count_col)).first()[0] or 0
    n_salts = ceil(col(count_col) / max(n_rows / _SALT_SHARES, _MIN_SALT_ROWS))
    skewed_keys = groups.filter(n_salts > 1).select(*keys, n_salts.alias("_n_salts"))
    salt = pmod(xxhash64(salt_col), coalesce("_n_salts", lit(1)))
    salted = df.join(broadcast(skewed_keys), list(keys), "left").withColumn(
        "_salt", salt
    )
    replicated_groups = groups.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_groups, [*keys, "_salt"]).drop("_n_salts", "_salt")
