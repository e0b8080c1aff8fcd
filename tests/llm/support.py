"""Synthetic text and small tables for the corpus tests."""

import random
import re
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterspark.llm.tables import SCHEMAS

SYLLABLES = "ba co di fe gu ha jo ki lu mé no pa ri sö tu ve wi xa yo zu".split()
COMMON_WORDS = "the of and to a in is it".split()

# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    band block bucket count cut doc_ids group host kept layout licenses n_words offset path place
    position rank row sentences size spans start target turns verdict version weight words
    _salt""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text in which about a third of the words are stop words."""
    return " ".join(
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Return the text with ``n_changes`` randomly chosen words replaced."""
    words = text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = "".join(rng.choices(SYLLABLES, k=4))
    return " ".join(words)


def _to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a corpus table from its leading columns, adding columns to expose name collisions."""
    df = spark.createDataFrame(
        _to_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )
    return df.withColumns({column: lit("extra") for column in COLLIDING_COLUMNS})


def write_corpus_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
