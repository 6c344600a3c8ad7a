"""Tests that BPE encoding and decoding match the ``tokenizers`` library."""

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebell.llm import queries
from closebell.llm.bpe import (
    Vocabulary,
    decode,
    encode,
    with_decoded_text,
    with_token_ids,
)
from closebell.llm.pretokens import WordSplitter
from closebell.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    table,
)

CHARACTERS = "' \n\t\r\x1c\x85\xa0\u3000stredvmlS1½!.é日😀\u0301"
FRAGMENTS = [*CHARACTERS, "'s", "'ll", "  ", "the", "aa", "<|", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(tokenizer_file(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))


def encode_with_library(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_with_vocabulary(
    vocabulary: Vocabulary, *text_batches: list[str]
) -> list[list[int]]:
    pretokenized = [
        WordSplitter(vocabulary.added_ids).split(pa.array(texts, pa.string()))
        for texts in text_batches
    ]
    return pa.concat_arrays(list(encode(pretokenized, vocabulary))).to_pylist()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=20,
    )
)
def test_encode_matches_library_for_arbitrary_text(vocabulary, library, texts):
    assert encode_with_vocabulary(
        vocabulary, texts[:7], texts[7:]
    ) == encode_with_library(library, texts)


def test_adjacent_texts_are_encoded_independently(vocabulary, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(5))) for _ in range(20_000)
    ] + ["<|endof", "text|>"]
    assert encode_with_vocabulary(vocabulary, texts) == encode_with_library(
        library, texts
    )


def test_overlapping_pairs_merge_left_to_right(vocabulary, library):
    texts = [
        unit * count
        for unit in ("a", "-", "0", ".", "\n", "ha", " ")
        for count in range(1, 70)
    ]
    assert encode_with_vocabulary(vocabulary, texts) == encode_with_library(
        library, texts
    )


def test_pretokenization_matches_library_for_newer_unicode_letters(vocabulary, library):
    texts = [f"{chr(code_point)}'s" for code_point in range(0x80, 0x2400)]
    assert encode_with_vocabulary(vocabulary, texts) == encode_with_library(
        library, texts
    )


def test_decode_matches_library_for_arbitrary_ids(vocabulary, library):
    rng = random.Random(2)
    sequences = [
        [rng.randrange(limit) for _ in range(rng.randrange(9))]
        for limit in (256, 50_400)
        for _ in range(3_000)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert (
        decode(pa.array(sequences, pa.list_(pa.int32())), vocabulary).to_pylist()
        == expected
    )


@pytest.mark.parametrize("index_bytes", [1, 1 << 30])
def test_edge_case_rows_round_trip_at_any_index_size(
    spark, vocabulary, library, index_bytes
):
    long_docs = documents(
        spark, [generate_text(seed, 200_000) for seed in range(4)], [100, 101, 102, 103]
    )
    docs = (
        make_edge_case_documents(spark, "ids", "DECODED")
        .unionByName(long_docs, allowMissingColumns=True)
        .coalesce(1)
    )
    rows = collect_sorted_rows(
        with_decoded_text(with_token_ids(docs, vocabulary, index_bytes), vocabulary)
    )
    texts = [row["text"] for row in collect_sorted_rows(docs)]
    assert list(rows[0]) == ["doc_id", "text", "a.b", "ids", "decoded"]
    assert [row["ids"] for row in rows] == encode_with_library(library, texts)
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = table(
        spark,
        doc_id=[0, 1, 2],
        ids=pa.array([None, [], [64, None, -5, 1 << 40, 65]], pa.list_(pa.int64())),
    )
    assert [
        row["decoded"]
        for row in collect_sorted_rows(with_decoded_text(ids_df, vocabulary))
    ] == ["", "", "ab"]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_produces_no_token_ids(spark, vocabulary, texts):
    rows = collect_sorted_rows(
        with_decoded_text(
            with_token_ids(documents(spark, texts), vocabulary), vocabulary
        )
    )
    assert [(row["ids"], row["decoded"]) for row in rows] == [([], "")] * len(texts)


def test_rejects_incompatible_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="a normalizer, end_of_word_suffix"):
        Vocabulary.read(tokenizer_file(queries.TOKENIZER))
    tokenizer_config = json.loads(
        Path(tokenizer_file(queries.BYTE_TOKENIZER)).read_text("utf-8")
    )
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="before the last merge"):
        Vocabulary.read(str(tmp_path / "reversed.json"))


def test_round_trip_query_digests_match_library(spark, sample_dir, library):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
        for doc, ids in zip(
            docs, encode_with_library(library, [doc["text"] for doc in docs])
        )
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == expected
