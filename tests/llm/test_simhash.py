"""Tests for SimHash fingerprints and clusters against a brute-force, all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from closebell.llm import queries, simhash
from closebell.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    lower_words,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    table,
)
from tests.rows import values


def reference_fingerprint(text: str | None) -> int:
    words = lower_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints: list[int], max_distance: int) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(bits)).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def test_sample_clusters_match_brute_force(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    assert collect_sorted_rows(queries.simhash_classes(spark, sample_dir)) == [
        {
            "doc_id": doc["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": docs[root_index]["doc_id"],
        }
        for doc, fingerprint, root_index in zip(
            docs, fingerprints, reference_clusters(fingerprints, 2)
        )
    ]


def test_fingerprints_edge_cases_and_clusters_texts_without_words_together(spark):
    rows = collect_sorted_rows(
        simhash.cluster_near_duplicates(
            make_edge_case_documents(spark, "fingerprint", "component_id", "salt")
        )
    )
    assert [row["component_id"] for row in rows] == [0, 0, 0, 3, 3, 4, 5, 6, 7, 8, 9]
    assert all(
        row["fingerprint"] % 2**64
        == reference_fingerprint(EDGE_CASE_TEXTS[row["doc_id"]])
        for row in rows
    )
    assert simhash.cluster_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("max_distance", "cell_capacity"), [(0, 8), (2, 16), (3, 1024)]
)
def test_splits_oversized_cells_without_losing_edges(
    spark, monkeypatch, max_distance, cell_capacity
):
    rng = random.Random(max_distance)
    center = rng.getrandbits(64)
    fingerprints = [
        center ^ sum(1 << bit for bit in rng.sample(range(36, 64), 4))
        for _ in range(600)
    ]
    fingerprints += [
        0,
        1,
        2**64 - 1,
        2**63 - 1,
        *(rng.getrandbits(64) for _ in range(200)),
    ]
    for _ in range(30):
        fingerprints.append(
            fingerprints[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        )
    fingerprints += [center] * 400
    rng.shuffle(fingerprints)
    original_links = simhash._links

    def links_with_capacity_check(cells_df, distance):
        assert (
            cells_df.groupBy("cell").count().agg(F.max("count")).first()[0]
            <= cell_capacity
        )
        return original_links(cells_df, distance)

    monkeypatch.setattr(simhash, "_links", links_with_capacity_check)
    df = table(
        spark,
        doc_id=np.arange(len(fingerprints)),
        fingerprint=np.array(fingerprints, np.uint64).view(np.int64),
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        rows = collect_sorted_rows(
            simhash.cluster_fingerprints(df, max_distance, cell_capacity)
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [row["component_id"] for row in rows] == reference_clusters(
        fingerprints, max_distance
    )


def test_long_shuffled_chain_forms_one_component(spark):
    chain = np.random.default_rng(0).permutation(200) - 50
    edges_df = table(
        spark,
        node=np.maximum(chain[1:], chain[:-1]),
        parent=np.minimum(chain[1:], chain[:-1]),
    )
    assert values(connected_components(edges_df), "node", "root") == [
        (node, -50) for node in range(-49, 150)
    ]


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 20_000)
    texts = [text, text, text.upper(), f"{text} more", generate_text(1, 50), "nameless"]
    ids = [2, 2, 5, 7, 9, None]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, texts, ids, copy=list("aabcde"), document=[0] * 6)
    )
    assert deduped_df.columns == ["doc_id", "text", "copy", "document"]
    assert values(deduped_df, "doc_id", "copy") == [(2, "a"), (9, "d")]


def test_dedup_keeps_cluster_representative_when_id_has_multiple_texts(spark):
    shared_texts = [generate_text(seed, 80) for seed in range(8)]
    unique_texts = [generate_text(seed, 80) for seed in range(8, 16)]
    docs_df = documents(
        spark, shared_texts + shared_texts + unique_texts, [*range(16), *range(8, 16)]
    )
    assert [
        row["text"]
        for row in collect_sorted_rows(simhash.drop_near_duplicates(docs_df))
    ] == shared_texts + unique_texts


def test_dedup_keeps_same_row_for_skewed_id_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        [generate_text(0, 30)] * 3_000 + [generate_text(1, 30)],
        [7] * 3_000 + [8],
        copy=range(3_001),
    )
    rows, rerun_rows = (
        collect_sorted_rows(simhash.drop_near_duplicates(docs_df.repartition(n)))
        for n in (1, 4)
    )
    assert rows == rerun_rows and [row["doc_id"] for row in rows] == [7, 8]
