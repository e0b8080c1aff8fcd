"""Queries that run each operator on its full table in a corpus directory, with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from rosterspark.llm.chat_format import (
    format_conversations,
    round_trip_digests,
    turns_to_records,
)
from rosterspark.llm.decontamination import flag_contamination, find_leaks
from rosterspark.llm.digests import id_digests
from rosterspark.llm.expressions import text_or_empty
from rosterspark.llm.html_text import extract_main_text
from rosterspark.llm.jaccard_join import JaccardJoin
from rosterspark.llm.licenses import scan_licenses
from rosterspark.llm.line_dedup import LineSettings, remove_common_lines
from rosterspark.llm.mixing import MixSettings, SourceMix, cyclic_weights
from rosterspark.llm.pii import RECOGNIZERS, detect_pii
from rosterspark.llm.prefix_trie import PrefixTrie
from rosterspark.llm.quality_rules import QualityRules
from rosterspark.llm.site_quality import classify_quality, fit_text_models, parse_site
from rosterspark.llm.substring_dedup import remove_repeats
from rosterspark.llm.tables import read_table

# Standard mix: source weights cycle through 3, 1 and 2, and the target size is 1.5x the corpus.
WEIGHT_CYCLE = (3.0, 1.0, 2.0)
MIX = MixSettings(volume=1.5, max_epochs=2)


def build_standard_mix(docs: DataFrame) -> SourceMix:
    return SourceMix(docs, cyclic_weights(docs, WEIGHT_CYCLE), MIX)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its count of directly similar documents."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).links()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping the first occurrence.

    Return each document's removed word count and a digest of its remaining text.
    """
    deduped_docs = remove_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduped_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
        size("repeats").cast("long").alias("n_repeats"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each in the last document that contains it.

    Return each document's dropped line count and a digest of its remaining text.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_common_lines(docs, LineSettings(keep="last")).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation and compute round-trip digests from its text and loss mask."""
    return round_trip_digests(format_conversations(turns_to_records(turns)))


def summarise_trie(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with a digest of the ids of the conversations that end at it."""
    terminal_digests = id_digests(trie.ends(), "prefix", "conv_id", "ends_sha256")
    nodes = trie.nodes().join(terminal_digests, "prefix", "left").drop("prefix")
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, using source as host and language as path."""
    docs = read_table(spark, data_dir, "documents")
    models = fit_text_models(docs, read_table(spark, data_dir, "labels"))
    return classify_quality(docs, models, host=col("source"), path=col("lang"))


def page_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each web page's quality probability from its main text and its URL host and path."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    texts = page_texts(spark, data_dir).withColumnRenamed("page_id", "doc_id")
    scores = classify_quality(texts, fit_text_models(docs, labels), *parse_site("url"))
    return scores.withColumnRenamed("doc_id", "page_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and probabilities, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    return QualityRules.fit(docs, read_table(spark, data_dir, "labels")).judge(docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched item ids as a comma-separated list."""
    docs = read_table(spark, data_dir, "documents")
    flagged_docs = flag_contamination(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )
    return flagged_docs.withColumn(
        "item_ids", array_join(col("item_ids").cast("array<string>"), ",")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for kinds marked ``certain``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("max_score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most restrictive license and a comma-separated list of all of them."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "category",
        array_join("licenses", ",").alias("licenses"),
        "sentences",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).taken()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
