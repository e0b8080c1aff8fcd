"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except
the last return the same columns. The first stage drops null and short texts and the second drops
duplicate rows; other edge cases are handled as documented by each operator. No stage truncates long
texts, and an empty input produces an empty output at every stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rosterspark.llm.decontamination import drop_contaminated, find_leaks
from rosterspark.llm.jaccard_join import drop_near_duplicates
from rosterspark.llm.pii import redact_pii
from rosterspark.llm.quality_rules import QualityRules
from rosterspark.llm.queries import build_standard_mix
from rosterspark.llm.scaling import shuffle_cleanup
from rosterspark.llm.tables import read_table
from rosterspark.session import rematerialize_step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, low quality or toxic."""
    return QualityRules.fit(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per group of exact or near duplicates, for any text or group size."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into word blocks and fill the shards using the standard source weights."""
    return build_standard_mix(docs).blocks()


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. The shared folder keeps only the last completed result."""
    docs = read_table(spark, sf_dir, "documents")
    with shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = rematerialize_step(docs, partial(stage, spark, sf_dir=sf_dir))
    return docs
