"""Corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from rosterspark.sources.location import Location
from rosterspark.sources.tables import MIN_SPLIT_BYTES, Tables

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    # Evaluation items that must be excluded from the training data. Answers are optional.
    "benchmark": "item_id BIGINT, text STRING, answer STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    # One row per turn.
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or a directory, from ``data_dir``.

    A single file of a few megabytes takes seconds to process but has too few input splits to use
    every core. Only such files are repartitioned; other tables keep their input partitioning.
    """
    source = Location(spark, Tables(spark, data_dir).path(name))
    df = spark.read.schema(SCHEMAS[name]).parquet(source.path)
    n_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        source.is_file() and 1 <= source.size() / MIN_SPLIT_BYTES < n_cores
    )
    return df.repartition(n_cores) if needs_repartition else df
