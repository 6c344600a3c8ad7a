"""Tests for executor-side word splitting and the shared DataFrame helpers."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm.batches import LOWERCASE_TABLE, Words, slices
from closebell.llm.frames import bounded_sample, salted_left_join
from tests.comparison import assert_same_rows
from tests.llm.corpus import lower_words
from tests.rows import values


@settings(deadline=None)
@given(
    st.lists(st.text("aBÄ😀 \t\n\x0b\x0c\r\x1c\x85\u00a0", max_size=12), min_size=1),
    st.integers(1, 30),
)
def test_sliced_word_splitting_matches_regex(texts, max_bytes):
    array, actual = pa.array(texts), []
    for row_slice in slices(array, max_bytes):
        words = Words.of(array[row_slice], LOWERCASE_TABLE)
        decoded_words = words.distinct.take(words.index).to_pylist()
        actual += [
            decoded_words[start:stop]
            for start, stop in zip(words.offsets, words.offsets[1:])
        ]
    assert actual == list(map(lower_words, texts))


def test_salted_left_join_matches_unsalted_join(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 100, 7)) as key"
    )
    lookup_df = spark.range(50).selectExpr("id as key", "id * 2 as value")
    assert_same_rows(
        salted_left_join(skewed_df, lookup_df, ["key"], ["id"]),
        skewed_df.join(lookup_df, "key", "left"),
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    expected, actual = (
        values(bounded_sample(spark.range(0, 5000, 1, partitions), ["id"], 40), "id")
        for partitions in (1, 7)
    )
    assert expected == actual and len(expected) == 40
    assert bounded_sample(spark.range(5), ["id"], 40).count() == 5
