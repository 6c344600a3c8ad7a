"""Test the Bloom filter language model and its unigram baseline against exact counts."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from closebell.llm import queries
from closebell.llm.bloom import LEVEL_COUNTS, build_filter, probe_levels
from closebell.llm.ngram_model import LookupStrategy, fit_ngram_model, with_ngram_score
from closebell.llm.unigrams import unigram_baseline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    lower_words,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
)
from tests.rows import values

TRAINING_TEXTS = [generate_text(seed, 200) for seed in range(30)] + EDGE_CASE_TEXTS[:6]


def tokens(text: str | None) -> list:
    return [*lower_words(text), None]


def assert_exact_baseline(rows: list[dict], texts: list, training_texts: list) -> None:
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total()
    for row, doc_tokens in zip(rows, map(tokens, texts), strict=True):
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            total,
        )
        assert row["base_score"] == pytest.approx(
            sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1))
                for t in doc_tokens
            )
        )


def test_sample_baseline_is_exact_and_model_outperforms_it_on_held_out_texts(
    spark, sample_dir
):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    )
    training_texts = [
        text for doc_id, text in docs if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
    rows = collect_sorted_rows(queries.language_model_scores(spark, sample_dir))
    assert_exact_baseline(rows, [text for _, text in docs], training_texts)
    unseen_rows = [
        row for row, (_, text) in zip(rows, docs) if text not in training_texts
    ]
    assert all(row["held_out"] for row in unseen_rows)
    assert (
        sum(row["base_score"] for row in unseen_rows)
        < sum(row["score"] for row in unseen_rows)
        < 0
    )


def test_fitted_prior_outperforms_weaker_and_stronger_priors_on_held_out_texts(
    spark, sample_dir
):
    docs = queries.read_table(spark, sample_dir, "documents")
    model = fit_ngram_model(docs.filter(~queries.held_out(7)), block_bytes=500_000)

    def score_held_out(factor: float) -> float:
        scaled_model = replace(
            model,
            smoothing=replace(model.smoothing, prior=factor * model.smoothing.prior),
        )
        return sum(
            values(
                with_ngram_score(docs.filter(queries.held_out(7)), scaled_model),
                "score",
            )
        )

    assert model.blocks > 1 and max((1 / 4, 1, 4), key=score_held_out) == 1


def test_rare_word_counts_are_looked_up_by_join(spark):
    docs = make_edge_case_documents(spark, "n_tokens", "rare", "file")
    rows = collect_sorted_rows(
        unigram_baseline(docs, documents(spark, TRAINING_TEXTS), max_common_words=200)
    )
    assert_exact_baseline(
        rows, [*EDGE_CASE_TEXTS[:4], *EDGE_CASE_TEXTS[3:], "one"], TRAINING_TEXTS
    )
    assert rows[0]["rare"] == rows[0]["file"] == "mine"


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(0).permutation(200_000).astype(np.uint32)
    counts = np.append(np.random.default_rng(1).zipf(2, 99_999), 2**40)
    bits = np.frombuffer(build_filter(keys[:100_000], counts, 10), np.uint8)
    levels = probe_levels(
        bits, np.array([0, 0, len(bits)]), np.ones(len(keys), int), keys
    )
    expected = np.array([int(count).bit_length() for count in counts] + [0] * 100_000)
    assert (levels >= expected).all() and (levels > expected).mean() < 0.015


def test_scores_match_reference_with_quantised_counts(spark):
    def extract_trigrams(text: str | None) -> list[tuple]:
        padded = [None, *tokens(text)]
        return [tuple(padded[max(i - 2, 0) : i + 1]) for i in range(1, len(padded))]

    counts = Counter(
        ngram[start:]
        for text in TRAINING_TEXTS
        for ngram in extract_trigrams(text)
        for start in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def estimate_probability(ngram: tuple) -> float:
        count, context_count = (
            LEVEL_COUNTS[counts[key].bit_length()] for key in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return (count + 1) / (sum(unigram_counts) + len(unigram_counts) + 1)
        return (count + 5 * estimate_probability(ngram[1:])) / (context_count + 5)

    model = fit_ngram_model(
        documents(spark, TRAINING_TEXTS),
        order=3,
        prior=5.0,
        bits_per_entry=400,
        block_bytes=5_000,
    )
    assert model.blocks > 5
    for row in collect_sorted_rows(
        with_ngram_score(
            documents(
                spark, [TRAINING_TEXTS[0], generate_text(99, 300), *EDGE_CASE_TEXTS]
            ),
            model,
        )
    ):
        assert row["score"] == pytest.approx(
            sum(
                math.log10(estimate_probability(ngram))
                for ngram in extract_trigrams(row["text"])
            )
        )


def test_shuffle_lookup_matches_broadcast_lookup(spark):
    model = fit_ngram_model(
        documents(spark, TRAINING_TEXTS), order=3, block_bytes=5_000
    )
    docs = make_edge_case_documents(spark, "score", "digest").unionByName(
        documents(spark, TRAINING_TEXTS[:9]), True
    )
    broadcast_rows, shuffle_rows = (
        collect_sorted_rows(with_ngram_score(docs, model, strategy), "doc_id", "text")
        for strategy in LookupStrategy
    )
    assert broadcast_rows == shuffle_rows and len(broadcast_rows) == 21
    assert (
        collect_sorted_rows(
            with_ngram_score(docs, model, max_broadcast_bytes=model.size - 1),
            "doc_id",
            "text",
        )
        == broadcast_rows
    )
    with pytest.raises(ValueError, match="route='shuffle'"):
        with_ngram_score(
            docs, model, LookupStrategy.BROADCAST, max_broadcast_bytes=model.size - 1
        )


def test_query_scores_are_unchanged_when_filter_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    documents(spark, TRAINING_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    expected = collect_sorted_rows(queries.language_model_scores(spark, str(tmp_path)))
    monkeypatch.setattr(
        queries,
        "fit_ngram_model",
        lambda docs: replace(fit_ngram_model(docs), size=1 << 30),
    )
    assert (
        collect_sorted_rows(queries.language_model_scores(spark, str(tmp_path)))
        == expected
    )


def test_texts_lookup_requests_filters_and_results_are_shuffled_once_each(spark):
    model = fit_ngram_model(documents(spark, TRAINING_TEXTS), block_bytes=1_000)
    docs = documents(spark, ["few", None])
    scored_df = with_ngram_score(docs, model, LookupStrategy.SHUFFLE)
    assert sorted(scored_df.collect()) == sorted(
        with_ngram_score(docs, model).collect()
    )
    plan = (
        scored_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("- Exchange ") == 4


def test_shuffle_lookup_handles_hot_block_queried_by_every_batch(spark, monkeypatch):
    monkeypatch.setattr("closebell.llm.ngram_model.LOT_BYTES", 2_000)
    model = fit_ngram_model(documents(spark, TRAINING_TEXTS))
    docs = documents(spark, TRAINING_TEXTS + TRAINING_TEXTS[:1] * 20)
    broadcast_rows, shuffle_rows = (
        collect_sorted_rows(with_ngram_score(docs, model, strategy))
        for strategy in LookupStrategy
    )
    assert model.blocks == 1 and broadcast_rows == shuffle_rows
    assert (
        with_ngram_score(documents(spark, []), model, LookupStrategy.SHUFFLE).count()
        == 0
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [None, "a b"])
    model = fit_ngram_model(empty_df)
    scored_df = unigram_baseline(with_ngram_score(docs, model), empty_df)
    assert values(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (1, 0, 0, 0),
        (3, 0, 0, 0),
    ]
    assert unigram_baseline(with_ngram_score(empty_df, model), docs).count() == 0
