import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from rosterspark.llm.scaling import salted_join_groups
from rosterspark.llm.words import Words, chunk_slices
from tests.llm.support import split_words

PIECES = st.sampled_from(
    ["a", "b", "abcdefgh", "é", "😀", "\0", "\xa0", " ", " ", "\n", "\t", "\r"]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=30).map("".join), max_size=6)


@settings(database=None, deadline=None, max_examples=300)
@given(texts=TEXTS, n=st.integers(1, 4))
def test_hashes_match_iff_ngrams_match(texts, n):
    tokenised = [split_words(text) for text in texts]
    words = Words.of(pa.array(texts, pa.string()))
    assert words.counts.tolist() == list(map(len, tokenised))
    assert words.spaced()[0].decode() == "".join(
        word + " " for tokens in tokenised for word in tokens
    )
    ngrams = [
        tuple(tokens[i : i + n]) for tokens in tokenised for i in range(len(tokens))
    ]
    hashes = words.ngrams(n).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_normalised_words_ignore_case_and_punctuation():
    words = Words.normalised(pa.array(["¿Qué «TAL», don’t—x2?", "qué tal don t x2"]))
    assert words.counts.tolist() == [5, 5]
    assert np.array_equal(*np.split(words.hashes, 2))


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["x" * 50, None, "abc", "abcdefgh", ""])
    assert list(chunk_slices(texts, 10)) == [slice(0, 1), slice(1, 4), slice(4, 5)]


def test_salted_join_matches_each_hot_key_row_once(spark):
    df = spark.range(3000).withColumn("key", expr("if(id % 3 = 0, -1, id % 500)"))
    joined = salted_join_groups(
        df, df.groupBy("key").count(), ["key"], "count", "id"
    ).collect()
    assert sorted(row.id for row in joined) == list(range(3000))
    assert {row["count"] for row in joined if row.key == -1} == {1000}
