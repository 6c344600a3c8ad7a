"""Test benchmark decontamination against a dynamic-programming edit distance, using synthetic items and edits."""

import random
import re
import string
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm import queries
from closebell.llm.cgk import KeyScheme
from closebell.llm.decontamination import (
    MatchSettings,
    closest_passage,
    with_contamination,
)
from closebell.llm.sieve import Sieve
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    table,
)
from tests.rows import values


def reference_edit_distance(item: list, text: list, anywhere: bool = True) -> int:
    row = [0 if anywhere else i for i in range(len(text) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def benchmark(spark, texts: list, ids: list | None = None):
    return table(
        spark,
        item_id=pa.array(ids or range(len(texts)), pa.int64()),
        text=pa.array(texts, pa.string()),
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for i in range(num_edits):
        pos, (removed, added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + removed] = [f"edit{i}"] * added
    return words


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=70), st.text("abcd", max_size=90))
def test_bit_parallel_search_matches_reference_edit_distance(item, text):
    edits, start, end = closest_passage(item, text)
    assert (
        edits
        == reference_edit_distance(item, text)
        == reference_edit_distance(item, text[start:end], anywhere=False)
    )


def test_cgk_embedding_follows_random_walk_and_realigns_after_deletion():
    rng = np.random.default_rng(0)
    scheme = KeyScheme.draw(60, 200, 4, rng)
    symbols = rng.integers(1, 1 << 32, 61, np.uint32)
    embedded = scheme.embed(np.array([symbols[:60], symbols[1:]]))
    cursor, padded = 0, [*symbols[:60].tolist(), 0]
    for output_symbol, multiplier in zip(
        embedded[:, 0, 0], scheme.multipliers[:, 0].tolist()
    ):
        assert output_symbol == padded[cursor]
        cursor += padded[cursor] * multiplier >> 31 & 1
    assert np.median((embedded[:, :, 0] != embedded[:, :, 1]).sum(axis=0)) <= 10


def test_injected_items_meet_target_recall_without_false_positives(spark):
    rng = random.Random(0)
    items = [
        generate_text(seed, length).split()
        for seed, length in enumerate([8, 10, 14, 20, 29, 37, 59, 74, 160])
    ]
    doc_words = []
    for doc_id in range(900):
        item = items[doc_id % 9]
        edits = [0, len(item) // 5, len(item) // 5, len(item) // 2][doc_id % 4]
        padding = [
            generate_text(seed, rng.choice([0, 15])).split()
            for seed in (1000 + doc_id, 2000 + doc_id)
        ]
        doc_words.append(padding[0] + apply_random_edits(item, edits, rng) + padding[1])
    docs = documents(spark, [" ".join(words) for words in doc_words])
    detected = []
    for row in collect_sorted_rows(
        with_contamination(docs, benchmark(spark, [" ".join(item) for item in items]))
    ):
        item, words = items[row["doc_id"] % 9], doc_words[row["doc_id"]]
        edits = reference_edit_distance(item, words)
        for match in row["matches"]:
            assert (match["item_id"], match["edits"]) == (
                row["doc_id"] % 9,
                edits,
            ) and 5 * edits <= len(item)
            assert (
                reference_edit_distance(
                    item, words[match["start_word"] : match["end_word"]], anywhere=False
                )
                == edits
            )
        assert row["contaminated"] or edits
        if 0 < 5 * edits <= len(item):
            detected.append(row["contaminated"])
    assert len(detected) > 400 and np.mean(detected) >= 0.95


def test_meets_target_recall_at_max_edits_for_each_edit_type_and_placement(spark):
    rng = random.Random(1)
    cases = []
    items = []
    texts = []
    edit_types = {"deleted": (1, 0), "inserted": (0, 1), "replaced": (1, 1)}
    for length, edit_type, placement, _ in product(
        (5, 14, 29, 59, 74), edit_types, ("even", "bunched", "scattered"), range(40)
    ):
        words = [f"w{rng.getrandbits(40)}" for _ in range(length)]
        edits = length // 5
        items.append(" ".join(words))
        start = rng.randrange(length - edits + 1)
        positions = {
            "even": range(start % 5, 5 * edits, 5),
            "bunched": range(start, start + edits),
        }
        removed, added = edit_types[edit_type]
        for pos in sorted(
            positions.get(placement, rng.sample(range(length), edits)), reverse=True
        ):
            words[pos : pos + removed] = [f"edit{pos}"] * added
        texts.append(
            f"{generate_text(start, rng.choice([0, 9]))} {' '.join(words)} {generate_text(edits, rng.choice([0, 9]))}"
        )
        cases.append((length, edit_type, placement))
    hits_by_case = Counter()
    for row in collect_sorted_rows(
        with_contamination(documents(spark, texts), benchmark(spark, items))
    ):
        doc_id = row["doc_id"]
        expected = [
            (
                doc_id,
                reference_edit_distance(items[doc_id].split(), texts[doc_id].split()),
            )
        ]
        hits_by_case[cases[doc_id]] += [
            (match["item_id"], match["edits"]) for match in row["matches"]
        ] == expected
    assert (
        len(hits_by_case) == 45 and min(hits_by_case.values()) >= 0.95 * 40
    ), hits_by_case.most_common()[-5:]


def test_detects_short_items_and_scripts_without_spaces(spark):
    items = [
        "What is the tallest tree in Elbonia?",
        "哪一座城市是这个国家的首都？",
        "quixotic",
        "red herring",
    ]
    texts = [
        "She asked “what is the tallest old tree in Elbonia”",
        "请问哪一个城市是这个国家的首都。",
        "A quixotic red herring",
    ]
    rows = collect_sorted_rows(
        with_contamination(
            documents(spark, [*texts, "red quixotically"]), benchmark(spark, items)
        )
    )
    assert [[tuple(match.values()) for match in row["matches"]] for row in rows] == [
        [(0, 1, 2, 10, 7)],
        [(1, 1, 2, 15, 13)],
        [(2, 0, 1, 2, 1), (3, 0, 2, 4, 2)],
        [],
    ]


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    def normalize(text: str) -> str:
        return f" {' '.join(re.sub(f'[{re.escape(string.punctuation)}]', ' ', text.lower()).split())} "

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    rows = collect_sorted_rows(queries.benchmark_contamination(spark, sample_dir))
    assert any(row["contaminated"] for row in rows)
    assert {
        row["doc_id"]: {match["item_id"] for match in row["matches"]} for row in rows
    } == {
        doc_id: {item_id for item_id, item in items.items() if item in text}
        for doc_id, text in texts.items()
    }


def test_handles_saturated_sieve_case_punctuation_and_document_boundaries(spark):
    first = f"ärger {generate_text(1, 19)}"
    second = generate_text(2, 30)
    halves = [" ".join(second.split()[:15]), " ".join(second.split()[15:])]
    texts = [
        f"{generate_text(3, 30_000)} {first.upper().replace(' ', ',\n')}",
        f"{second} {first} {second}",
        *halves,
    ]
    docs = (
        documents(spark, [*texts, texts[1]], [0, 1, 2, 3, 1])
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    items = benchmark(
        spark,
        [first, first, second, None, "", "too short", halves[0]],
        [7, 4, 9, 1, 2, 3, None],
    )
    for sieve_bytes in (4_096, MatchSettings.sieve_bytes):
        rows = collect_sorted_rows(
            with_contamination(docs, items, MatchSettings(sieve_bytes=sieve_bytes))
        )
        assert [
            [tuple(match.values()) for match in row["matches"]] for row in rows
        ] == [
            [(4, 0, 30_000, 30_020, 20), (7, 0, 30_000, 30_020, 20)],
            *[[(4, 0, 30, 50, 20), (7, 0, 30, 50, 20), (9, 0, 0, 30, 30)]] * 2,
            [],
            [],
        ]


def test_two_megabyte_benchmark_detects_all_copies_in_single_scan(spark):
    items = [
        " ".join(f"{item_id}n{pos}".ljust(200, "x") for pos in range(10))
        for item_id in range(1_000)
    ]
    texts = [
        " ".join(items),
        generate_text(0, 50),
        *(f"{generate_text(seed, 9)} {items[-1]}" for seed in range(300)),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, texts).mapInArrow(count_rows, "doc_id long, text string")
    rows = collect_sorted_rows(
        with_contamination(docs, benchmark(spark, items), keep_text=False)
    )
    assert [
        [(match["item_id"], match["start_word"]) for match in row["matches"]]
        for row in rows
    ] == [
        [(item_id, 10 * item_id) for item_id in range(1_000)],
        [],
        *[[(999, 9)]] * 300,
    ]
    assert rows_read.value == len(texts) and "text" not in rows[0]


def test_sieve_respects_size_limit_and_has_no_false_negatives(spark):
    members, non_members = np.random.default_rng(0).integers(
        0, 1 << 64, (2, 200_000), np.uint64
    )
    large_sieve, small_sieve = (
        Sieve.of(table(spark, key=members.view(np.int64)), "key", max_bytes)
        for max_bytes in (1 << 30, 100_000)
    )
    assert (
        len(large_sieve.passing(members))
        == len(small_sieve.passing(members))
        == len(members)
    )
    assert (
        len(large_sieve.passing(non_members)) == 0 and len(small_sieve.bits) <= 100_000
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark, "matches", "Contaminated")
    benchmark_df = benchmark(spark, ["echo " * 10])
    result_df = with_contamination(docs, benchmark_df)
    assert result_df.columns == ["doc_id", "text", "a.b", "matches", "contaminated"]
    assert (result_df.count(), values(result_df.filter("contaminated"), "doc_id")) == (
        12,
        [9],
    )
    for unusable_items in ([], ["?!", None]):
        assert (
            values(
                with_contamination(docs, benchmark(spark, unusable_items)),
                "contaminated",
            )
            == [False] * 12
        )
    assert with_contamination(documents(spark, []), benchmark_df).count() == 0
