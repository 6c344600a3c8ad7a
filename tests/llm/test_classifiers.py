"""Tests for quality classification and language identification: held-out accuracy, reference results and edge cases."""

import math
import re
import string
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebell.llm import language_id, quality_classifier, queries
from closebell.llm.language_id import fit_language_model, with_language
from closebell.llm.quality_classifier import (
    QualitySettings,
    fit_quality_model,
    with_quality,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    table,
)
from tests.rows import values


def test_quality_is_predicted_for_held_out_documents(spark, sample_dir):
    scored = collect_sorted_rows(queries.quality_scores(spark, sample_dir))
    assert [row["doc_id"] for row in scored] == sorted(
        row["doc_id"] for row in read_sample_rows(sample_dir, "documents")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scored
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    for label, min_recall in [(0, 0.85), (1, 0.97)]:
        held_out_rows = [
            row
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in held_out_rows]) >= min_recall
        )


def reference_features(text: str) -> dict:
    punctuation = re.escape(string.punctuation)
    words = re.findall(rf"[^\s{punctuation}]+", text)
    ngrams = Counter()
    for tokens in (words, re.findall(f"[{punctuation}]+", text)):
        ngrams.update([*tokens, *pairwise(tokens)])
    recurrence = (ngrams.total() + 1) / (len(ngrams) + 1)
    categorical_features = [
        ("intercept", 0),
        ("length", int(math.log2(len(words) + 1))),
        ("recurrence", int(math.log2(recurrence))),
    ]
    return {
        ngram: math.sqrt(count / ngrams.total()) for ngram, count in ngrams.items()
    } | dict.fromkeys(categorical_features, 0.25)


def test_quality_scores_match_unhashed_reference_model(spark):
    settings = QualitySettings(epochs=2, examples_per_shard=4)
    texts = [
        generate_text(seed, 6 + seed).replace(" ", " " if seed % 2 else "## ")
        for seed in range(10)
    ] + ["", "a a a a a"]
    docs = documents(spark, texts)
    labels = table(spark, doc_id=list(range(8)), quality=[0, 1] * 4)
    shards = [
        values(labels.filter(f"pmod(xxhash64(doc_id), 2) = {shard}"), "doc_id")
        for shard in range(2)
    ]

    def compute_weight(state: Counter, feature) -> float:
        z, n = state["z", feature], state["n", feature]
        rate = 1 / ((settings.beta + math.sqrt(n)) / settings.alpha + settings.l2)
        return -math.copysign(max(abs(z) - settings.l1, 0), z) * rate

    def score(state: Counter, text: str) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(state, name) * x
                    for name, x in reference_features(text).items()
                )
            )
        )

    def train_epoch(state: Counter, ids: list[int]) -> Counter:
        state = state.copy()
        for doc_id in ids:
            error = score(state, texts[doc_id]) - doc_id % 2
            for name, x in reference_features(texts[doc_id]).items():
                sigma = (
                    math.sqrt(state["n", name] + (error * x) ** 2)
                    - math.sqrt(state["n", name])
                ) / settings.alpha
                state.update(
                    {
                        ("z", name): error * x - sigma * compute_weight(state, name),
                        ("n", name): (error * x) ** 2,
                    }
                )
        return state

    state = Counter()
    for epoch in range(settings.epochs):
        state_a, state_b = (
            train_epoch(state, np.random.default_rng(epoch).permutation(ids))
            for ids in shards
        )
        state = Counter(
            {
                key: (state_a[key] + state_b[key]) / 2
                for key in state_a.keys() | state_b.keys()
            }
        )
    scored = collect_sorted_rows(
        with_quality(docs, fit_quality_model(docs, labels, settings=settings))
    )
    assert [row["score"] for row in scored] == pytest.approx(
        [score(state, text) for text in texts], abs=1e-5
    )


def test_ftrl_update_matches_published_per_coordinate_rule():
    settings = QualitySettings(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50, 4))
    labels = rng.integers(0, 2, 50)
    z, n = [0.0] * 4, [0.0] * 4
    for x, label in zip(features, labels):
        soft_thresholded = [
            math.copysign(max(abs(value) - 0.3, 0), -value) for value in z
        ]
        weights = [
            soft_thresholded[i] / ((1.0 + math.sqrt(n[i])) / 0.5 + 0.1)
            for i in range(4)
        ]
        for i, gradient in enumerate(
            (1 / (1 + math.exp(-np.dot(weights, x))) - label) * x
        ):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    state = np.zeros((2, 4))
    csr_features = np.arange(0, 201, 4), np.tile(np.arange(4), 50), features.ravel()
    quality_classifier._ftrl_update(state, *csr_features, labels, settings)
    np.testing.assert_allclose(state, [z, n])


def test_shard_averaged_model_learns_from_bounded_sample_and_scores_full_texts(spark):
    texts = [
        generate_text(n, 60).replace(" ", " " if n % 2 else "$$ ") for n in range(200)
    ]
    labels = table(
        spark,
        doc_id=[*range(200), 5, None, 999],
        quality=[*(n % 2 for n in range(200)), None, 1, 7],
    )
    settings = QualitySettings(hash_bits=14, examples_per_shard=30, max_examples=120)
    model = fit_quality_model(documents(spark, texts), labels, settings=settings)
    clean_text = generate_text(1000, 60)
    noisy_text = generate_text(1001, 3000).replace(" ", "$$ ")
    scored = with_quality(
        documents(spark, [clean_text, noisy_text, f"{clean_text} {noisy_text}"]), model
    )
    assert values(scored, "doc_id", "predicted") == [(0, 1), (1, 0), (2, 0)]

    edge_cases = collect_sorted_rows(
        with_quality(make_edge_case_documents(spark, "Score", "predicted"), model)
    )
    assert list(edge_cases[0]) == ["doc_id", "text", "a.b", "score", "predicted"]
    assert (
        all(0 <= row["score"] <= 1 for row in edge_cases)
        and edge_cases[0]["score"] == edge_cases[1]["score"]
    )
    assert list(
        Counter(row["score"] for row in edge_cases if row["text"] == "one").values()
    ) == [3]


def test_sharding_scales_with_text_size_and_deduplicates_rows(spark):
    docs = documents(spark, [f"{n:04d} " * 2_000 for n in range(200)])
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    shards = quality_classifier._example_shards(
        docs.union(docs), labels, QualitySettings(bytes_per_shard=200_000)
    )
    ids_by_shard = [
        row["ids"]
        for row in collect_sorted_rows(
            shards.select("shard", F.col("examples.doc_id").alias("ids")), "shard"
        )
    ]
    assert len(ids_by_shard) == 10 and max(map(len, ids_by_shard)) <= 40
    assert sorted(doc_id for ids in ids_by_shard for doc_id in ids) == list(range(200))


def test_conflicting_labels_resolve_to_minimum(spark):
    docs = documents(spark, [generate_text(0, 60), generate_text(1, 60)])
    settings = QualitySettings(hash_bits=10, epochs=1)
    conflict_weights, low_label_weights, high_label_weights = (
        fit_quality_model(
            docs,
            table(spark, doc_id=[0, 1, 1], quality=[1, *labels]),
            settings=settings,
        ).weights
        for labels in ((1, 0), (0, 0), (1, 1))
    )
    assert np.array_equal(conflict_weights, low_label_weights) and not np.array_equal(
        conflict_weights, high_label_weights
    )


def test_empty_training_set_scores_every_text_one_half(spark):
    empty_docs = documents(spark, [])
    model = fit_quality_model(empty_docs, empty_docs.withColumn("quality", F.lit(1)))
    assert (
        values(with_quality(documents(spark, [None, "a"]), model), "score", "predicted")
        == [(0.5, 0)] * 2
    )
    assert with_quality(empty_docs, model).count() == 0


def test_languages_are_predicted_for_held_out_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    predictions = collect_sorted_rows(queries.language_predictions(spark, sample_dir))
    assert len(predictions) == len(languages) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_language_posteriors_match_unhashed_naive_bayes(spark):
    def extract_ngrams(text: str) -> list[str]:
        padded = f" {text.lower()} "
        return [
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        ]

    examples = [
        ("aa", "abba cab"),
        ("aa", "bad"),
        ("oo", "ÖBBO cob"),
        (None, "cob cob"),
        ("oo", None),
    ]
    counts = {
        "aa": Counter(extract_ngrams("abba cab") + extract_ngrams("bad")),
        "oo": Counter(extract_ngrams("ÖBBO cob")),
    }
    vocabulary = counts["aa"] + counts["oo"]
    model = fit_language_model(
        documents(
            spark, [text for _, text in examples], lang=[lang for lang, _ in examples]
        )
    )
    for row in collect_sorted_rows(
        with_language(documents(spark, ["b", "cb", "öb", "ab", "zzz"]), model)
    ):
        known_ngrams = [
            ngram for ngram in extract_ngrams(row["text"]) if ngram in vocabulary
        ]
        joint_probs = {
            lang: prior
            * math.prod(
                (counts[lang][ngram] + 0.1)
                / (counts[lang].total() + 0.1 * len(vocabulary))
                for ngram in known_ngrams
            )
            for lang, prior in [("aa", 2 / 3), ("oo", 1 / 3)]
        }
        assert row["lang_pred"] == max(joint_probs, key=joint_probs.get)
        assert row["score"] == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-5
        )


@pytest.mark.parametrize("width", [1, 2, 3, 7])
def test_chunking_preserves_ngrams(width):
    def collect_ngrams(texts: list[str], chunk_size: int) -> list[list]:
        ngrams_by_doc = [[] for _ in texts]
        for buckets, doc_slice, starts in language_id._ngram_chunks(
            pa.array(texts), 4, 18, chunk_size
        ):
            for doc_ngrams, segment in zip(
                ngrams_by_doc[doc_slice], np.split(buckets.T, starts[1:]), strict=True
            ):
                doc_ngrams += segment.tolist()
        return ngrams_by_doc

    texts = ["", "a", "", "Two WORDS", "İß 日本語 😀", generate_text(0, 12), ""]
    assert collect_ngrams(texts, width) == [
        collect_ngrams([text], 1_000)[0] for text in texts
    ]


def test_ngram_peak_memory_stays_below_four_times_text_size():
    texts = pa.array(["word " * 4_000_000])
    tracemalloc.start()
    num_chars = sum(
        buckets.shape[1] for buckets, _, _ in language_id._ngram_chunks(texts, 3, 18)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_chars == 20_000_002 and peak_bytes < 4 * texts.nbytes


def test_language_prediction_uses_all_chunks_of_long_text(spark):
    aa_text = generate_text(0, 40_000, "abcdefghijklm")
    zz_text = generate_text(1, 40_000, "nopqrstuvwxyz")
    model = fit_language_model(documents(spark, [aa_text, zz_text], lang=["aa", "zz"]))
    mixed_docs = documents(
        spark, [f"{aa_text} {zz_text} {zz_text}", f"{aa_text} {aa_text} {zz_text}"]
    ).coalesce(1)
    assert values(with_language(mixed_docs, model), "doc_id", "lang_pred") == [
        (0, "zz"),
        (1, "aa"),
    ]


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    model = fit_language_model(documents(spark, ["same", "same"], lang=["zz", "aa"]))
    predictions = with_language(
        make_edge_case_documents(spark, "score", "LANG_PRED"), model
    )
    assert predictions.columns == [
        "doc_id",
        "text",
        "a.b",
        "lang_pred",
        "score",
        "surprise",
    ]
    assert values(predictions.filter("lang_pred = 'und' and score = 0"), "doc_id") == [
        0,
        1,
        2,
        7,
    ]
    assert (
        values(predictions.filter("lang_pred != 'und'"), "lang_pred", "score")
        == [("aa", 0.5)] * 8
    )


def test_language_model_handles_empty_input_and_enforces_size_limit(spark):
    empty_docs = documents(spark, [], lang=pa.array([], pa.string()))
    assert values(
        with_language(documents(spark, ["word"]), fit_language_model(empty_docs)),
        "lang_pred",
    ) == ["und"]
    multilingual_docs = documents(spark, ["a", "b", "c"], lang=["a", "b", "c"])
    assert with_language(empty_docs, fit_language_model(multilingual_docs)).count() == 0
    with pytest.raises(ValueError, match="More than 2 values of lang"):
        fit_language_model(multilingual_docs, hash_bits=25)
