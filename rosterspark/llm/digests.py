"""Compute digests of id sets that may be too large to fit in a single row."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

from rosterspark.session import distribute_library

# Ids that differ only in this many low-order bits are serialised in the same bucket.
_BUCKET_BITS = 16
_OUTPUT_BATCH_SIZE = 10_000


def _hash_id_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    buckets = (bucket for batch in batches for bucket in batch.to_pylist())
    for key, group in groupby(buckets, itemgetter("key")):
        digest = sha256(next(group)["ids"].encode())
        for bucket in group:
            digest.update(f",{bucket['ids']}".encode())
        yield {"key": key, "ids": digest.hexdigest()}


def id_digests(
    df: DataFrame, key: str, id_column: str, output_column: str
) -> DataFrame:
    """Return the SHA-256 of each key's distinct decimal ids, sorted ascending and comma-separated.

    Ids are sorted and serialised in bounded buckets across the cluster. Partial digests cannot be
    merged, so each key's buckets are then streamed through a single hash in constant memory.
    """
    distribute_library(df.sparkSession)
    ids_csv = array_join(sort_array(collect_set(id_column)).cast("array<string>"), ",")
    buckets_df = (
        df.groupBy(
            col(key).alias("key"), shiftright(id_column, _BUCKET_BITS).alias("piece")
        )
        .agg(ids_csv.alias("ids"))
        .repartition("key")
        .sortWithinPartitions("key", "piece")
        .drop("piece")
    )
    schema = to_arrow_schema(buckets_df.schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = _hash_id_groups(batches)
        while rows := list(islice(digests, _OUTPUT_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return buckets_df.mapInArrow(hash_partition, buckets_df.schema).toDF(
        key, output_column
    )
