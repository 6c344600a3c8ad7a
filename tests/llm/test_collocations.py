"""Tests that phrase counts and collocations match brute-force results and that groups fit their memory budget."""

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebell.llm import phrases, queries, queries_sql
from closebell.llm.collocations import cohesion, score_collocations, top_collocations
from closebell.llm.phrases import phrase_counts, plan_groups
from closebell.llm.suffixes import Suffixes
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_words,
    generate_text,
    collect_sorted_rows,
    table,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        generate_text(seed, 400).replace("e ", "e, ").replace("a ", "A\t")
        for seed in range(30)
    ),
    *["New York City. new york city! NEW YORK\x0bcity; ad hoc  ad\x1choc, É é"] * 7,
]
LANGS = [("en", "de", None, "und")[i % 4] for i in range(len(TEXTS))]


def reference_counts(max_words: int, min_count: int) -> dict[tuple[str, tuple], int]:
    counts = Counter()
    for text, lang in zip(TEXTS, LANGS):
        for words in map(lower_words, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    (lang or "und", tuple(words[start:stop])) for stop in stops
                )
    return {
        key: count for key, count in counts.items() if count >= min_count or not key[1]
    }


def reference_collocations(counts: dict, top: int) -> list[dict]:
    candidates = {key: count for key, count in counts.items() if len(key[1]) >= 2}
    rows = []
    for (lang, words), freq in candidates.items():
        phrase = " ".join(words)
        containing_phrase_counts = (
            count
            for (other_lang, other_words), count in candidates.items()
            if other_lang == lang
            and len(other_words) > len(words)
            and f" {phrase} " in f" {' '.join(other_words)} "
        )
        if all(100 * count < 50 * freq for count in containing_phrase_counts):
            splits = (
                (pos, counts[lang, words[:pos]], counts[lang, words[pos:]])
                for pos in range(1, len(words))
            )
            min_split = min(
                (10**6 * freq * freq // (left * right), pos, left, right)
                for pos, left, right in splits
            )
            base_row = {
                "lang": lang,
                "phrase": phrase,
                "a": freq,
                "n": counts[lang, ()],
            }
            rows.append(base_row | dict(zip(("score", "cut", "l", "r"), min_split)))
    rows.sort(
        key=lambda row: (row["lang"], -row["score"], -row["a"], row["phrase"].encode())
    )
    ranks = Counter()
    for row in rows:
        ranks[row["lang"]] += 1
        row["rank"] = ranks[row["lang"]]
    return [row for row in rows if row["rank"] <= top]


@pytest.fixture
def docs(spark):
    conflicting_cols = {
        name: F.lit("mine") for name in ("phrase", "count", "group", "a.b")
    }
    return documents(spark, TEXTS, [None] * len(TEXTS), lang=LANGS).withColumns(
        conflicting_cols
    )


@pytest.mark.parametrize(
    "max_words, min_count, group_bytes",
    [(3, 1, 1 << 30), (3, 2, 20_000), (1, 3, 9_000), (8, 2, 10**6)],
)
def test_phrase_counts_match_brute_force_at_any_memory_budget(
    docs, max_words, min_count, group_bytes
):
    rows = collect_sorted_rows(
        phrase_counts(docs, max_words, min_count, group_bytes), "lang", "phrase"
    )
    expected = reference_counts(max_words, min_count)
    assert sorted(tuple(row.values()) for row in rows) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in expected.items()
    )


@pytest.mark.parametrize("max_words", [3, 4])
def test_collocations_match_brute_force(docs, max_words):
    top_df = top_collocations(
        score_collocations(phrase_counts(docs, max_words, min_count=2)), top=60
    )
    assert collect_sorted_rows(top_df, "lang", "rank") == reference_collocations(
        reference_counts(max_words, 2), top=60
    )


def test_skewed_word_is_split_across_groups_within_memory_budget(spark):
    words = generate_text(0, 20_000).split()
    batch = pa.record_batch(
        {"lang": ["en"], "text": [" ".join(f"of the {word}" for word in words)]}
    )
    cells, groups = plan_groups(spark.createDataFrame(pa.table(batch)), 3, 200_000)
    suffixes = Suffixes.of(batch, 3)
    cell_ids, prefix_lengths = cells.locate(suffixes)
    assert set(prefix_lengths[::3]) == {3} and len(set(groups[cell_ids[::3]])) > 10
    packed = suffixes.in_groups(groups[cell_ids], prefix_lengths).as_leaves().pack()
    for group in np.unique(packed["group"]):
        assert (
            Suffixes.unpack(packed.filter(packed["group"].to_numpy() == group), 3)
            .memory()
            .sum()
            <= 200_000
        )


def test_incremental_suffix_batch_merge_preserves_counts():
    suffixes = Suffixes.of(
        pa.record_batch({"lang": ["en", "de"], "text": ["a b a b", "a b"]}), 2
    )
    packed = suffixes.in_groups(np.zeros(6), np.ones(6, int)).as_leaves().pack()
    nodes = pa.concat_batches(
        phrases._merge_suffix_batches(iter([packed] * 50), 2, 1_000).nodes(100)
    )
    assert nodes.select(["lang", "phrase", "count"]).to_pydict() == {
        "lang": ["en", "de", "en", "en", "en"],
        "phrase": ["", "", "a", "b", "a b"],
        "count": [200, 100, 100, 100, 100],
    }


def test_raises_when_plan_exceeds_max_cells(docs, monkeypatch):
    monkeypatch.setattr(phrases, "MAX_CELLS", 10)
    with pytest.raises(ValueError, match="more memory"):
        phrase_counts(docs)


def test_cohesion_is_exact_when_products_exceed_64_bits(spark):
    cases = [
        (10**15, 10**15, 10**15),
        (10**15, 10**15 + 1, 10**15),
        (3 * 10**14 + 7, 9 * 10**15 - 1, 10**15 + 3),
    ]
    counts_df = table(spark, **dict(zip("alr", map(list, zip(*cases)))))
    for freq, left, right, score in counts_df.withColumn(
        "score", cohesion(*map(F.col, "alr"))
    ).collect():
        assert score == 10**6 * freq * freq // (left * right)


@pytest.mark.parametrize("texts", [[], [None, ""], ["...", " ", "too rare"]])
def test_corpus_without_frequent_phrases_has_no_collocations(spark, texts):
    docs = documents(spark, texts, lang=pa.nulls(len(texts), pa.string()))
    assert top_collocations(score_collocations(phrase_counts(docs))).isEmpty()


def test_collocations_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries_sql.PHRASE_COLLOCATIONS_SQL))
    assert expected.num_rows > 1_000
    assert_same_rows(queries.phrase_collocations(spark, sample_dir), expected)
