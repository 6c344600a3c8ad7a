"""Test token pieces against the reference tokenizer, and sequence packing against exhaustive search."""

import random
import zlib
from collections import Counter
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebell.llm import queries, tokens
from closebell.llm.packing import assemble_sequences, best_fit, lower_bound, pack_pieces
from closebell.llm.tokens import CachingEncoder, tokenize_into_pieces, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    table,
)


def reference_token_ids(tokenizer_name: str, texts: list) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_file(tokenizer_name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def count_sequences(rows: list[dict], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    for _, pieces in groupby(
        sorted(rows, key=itemgetter("sequence_id", "offset")), itemgetter("sequence_id")
    ):
        sequence_length = 0
        for piece in pieces:
            assert piece["offset"] == sequence_length
            sequence_length += piece["length"]
        assert sequence_length <= capacity
    return len({row["sequence_id"] for row in rows})


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    length, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def test_sample_pieces_match_tokenizer_and_packing_is_near_optimal(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    expected = [
        (doc["doc_id"], start // 2048, start, len(piece), zlib.crc32(piece.tobytes()))
        for doc, ids in zip(
            docs, reference_token_ids(queries.TOKENIZER, [doc["text"] for doc in docs])
        )
        for start in range(0, len(ids), 2048)
        for piece in [np.array(ids[start : start + 2048], "<u4")]
    ]
    rows = collect_sorted_rows(
        queries.packed_sequences(spark, sample_dir), "doc_id", "piece"
    )
    assert list(
        map(itemgetter("doc_id", "piece", "start", "length", "ids_crc32"), rows)
    ) == sorted(expected)
    assert (
        count_sequences(rows, 2048) <= 1.01 * sum(row["length"] for row in rows) / 2048
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_sequences(spark, name):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_edge_case_documents(spark, "ids", "length"), tokenizer_file(name), 500
        ),
        500,
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_sorted_rows(assemble_sequences(packed_df), "sequence_id")
    }
    restored_ids = []
    for row in collect_sorted_rows(packed_df, "doc_id", "piece"):
        restored_ids += np.frombuffer(
            sequences[row["sequence_id"]], "<u4", row["length"], 4 * row["offset"]
        ).tolist()
    assert restored_ids == [
        token
        for ids in reference_token_ids(
            name, [*EDGE_CASE_TEXTS[:4], *EDGE_CASE_TEXTS[3:], "one"]
        )
        for token in ids
    ]


def test_encoder_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2_000)
    encoder = CachingEncoder(Path(tokenizer_file(queries.TOKENIZER)).read_text("utf-8"))
    texts = [
        generate_text(seed, 100) + " \u00a0 it's <|endoftext|>" for seed in range(6)
    ]
    assert encoder.by_word
    assert [
        [*encoder.encode(pa.array([text]))[0], 0] for text in texts
    ] == reference_token_ids(queries.TOKENIZER, texts)


@settings(deadline=None)
@given(
    st.integers(1, 30).flatmap(
        lambda c: st.tuples(
            st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=7)
        )
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    sorted_lengths = np.array(sorted(lengths, reverse=True))
    bins, offsets = best_fit(sorted_lengths, capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound(sorted_lengths, capacity)
        <= min_bin_count(lengths, capacity)
        <= bins.max() + 1
    )
    loads = [0] * len(lengths)
    for length, bin_id, offset in zip(sorted_lengths, bins, offsets):
        assert (
            offset
            == loads[bin_id]
            == max(load for load in loads if load + length <= capacity)
        )
        loads[bin_id] += length


@pytest.mark.parametrize(
    ("lengths", "bins"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 6 + [35] * 6, 9)]
)
def test_dual_feasible_bound_is_tighter_than_total_size_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins


def test_exchanging_pieces_between_suboptimal_partitions_reduces_sequence_count(spark):
    rng = random.Random(0)
    pieces = table(
        spark,
        row=list(range(1500)),
        length=[rng.randint(20, 50) for _ in range(1500)],
        offset=[0] * 1500,
    )
    without_exchange, with_exchange = (
        collect_sorted_rows(pack_pieces(pieces, 100, 60, exchange), "row")
        for exchange in (False, True)
    )
    assert [row["row"] for row in with_exchange] == list(range(1500))
    assert count_sequences(with_exchange, 100) < count_sequences(without_exchange, 100)
    for before, after in zip(without_exchange, with_exchange):
        assert after["lower_bound"] <= after["partition_sequences"]
        assert before == after or before["lower_bound"] < before["partition_sequences"]


def test_handles_empty_tables_and_rejects_oversized_pieces(spark):
    assert queries.packing_plan(documents(spark, [])).count() == 0
    with pytest.raises(Exception, match="between 1 and 10"):
        pack_pieces(table(spark, length=[3, 11]), 10)


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    pieces = spark.range(3000).selectExpr(
        "if(id % 3 = 0, null, id) as doc_id", "if(id % 3 = 0, 7, id % 50 + 1) length"
    )
    rows = collect_sorted_rows(
        pack_pieces(pieces, 100, pieces_per_partition=100, exchange=False)
    )
    assert Counter((row["doc_id"], row["length"]) for row in rows) == Counter(
        map(tuple, pieces.collect())
    )
    assert max(Counter(row["partition_id"] for row in rows).values()) < 150
    assert count_sequences(rows, 100) <= 1.05 * sum(row["length"] for row in rows) / 100
