"""Document quality classifier using logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., 2013) with iterative parameter mixing (McDonald et al., 2010): in each
epoch, every shard trains independently from the shared state, and the resulting states are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.batches import (
    PUNCTUATION_ONLY_TABLE,
    STRIP_PUNCTUATION_TABLE,
    Words,
    ngram_hashes,
    map_texts,
    slices,
    struct_array,
)
from closebell.llm.frames import bounded_sample, text_or_empty, with_struct_fields
from closebell.session import materialize, get_partition_count

FEATURE_CLASSES = 32
FIXED_POINT_SCALE = 1 << 24
STATE_CHUNKS = 32


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters and size limits for training the quality classifier.

    ``max_examples`` caps the number of labelled training documents; larger inputs are sampled by a hash of the id.
    The shard count is chosen to keep the mean shard size within both ``examples_per_shard`` and ``bytes_per_shard``.
    """

    order: int = 2
    hash_bits: int = 20
    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.001
    epochs: int = 4
    examples_per_shard: int = 4_000
    bytes_per_shard: int = 32 << 20
    max_examples: int = 100_000

    @property
    def width(self) -> int:
        """The number of weights: the hashed n-grams, the intercept, and the length and repetition buckets."""
        return (1 << self.hash_bits) + 1 + 2 * FEATURE_CLASSES


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per feature. Its size depends only on the settings."""

    weights: np.ndarray
    settings: QualitySettings


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a classifier to predict the binary ``label_col`` of ``labels`` from ``text``, joining on ``doc_id``.

    Null ids and labels other than 0 or 1 are ignored. Rows are deduplicated, and conflicting labels resolve to 0.
    With no training examples all weights are zero, so every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("int").alias("label"))
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        ["doc_id"],
        settings.max_examples,
    )
    shards = materialize(_example_shards(docs, materialize(sampled_labels), settings))
    state = np.zeros((2, settings.width))
    num_shards = shards.count()
    for epoch in range(settings.epochs if num_shards else 0):
        state = state + _sum_shard_updates(shards, epoch, state, settings) / num_shards
    return QualityModel(_ftrl_weights(*state, settings), settings)


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability of label 1 for the full ``text``, and ``predicted``, 1 if ``score >= threshold``.

    All rows are preserved, and empty input gives empty output. Null text is scored as an empty string, and existing
    columns with the output names are replaced. Each task holds the words of at least one full text in memory.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    settings = model.settings

    def score_batch(texts: pa.Array) -> pa.Array:
        offsets, indices, values = _extract_csr_features(texts, settings)
        scores = _sigmoid(
            np.add.reduceat(broadcast_weights.value[indices] * values, offsets[:-1])
        )
        return struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return with_struct_fields(
        docs, map_texts(text_or_empty(), "score double, predicted int", score_batch)
    )


def _example_shards(
    docs: DataFrame, sampled_labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Join the sampled labels (at most ``max_examples``) to their texts and return one ``examples`` row per shard."""
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sizes = examples.select(
        "doc_id", F.xxhash64("text"), F.octet_length("text").alias("size")
    ).distinct()
    num_examples, total_bytes = sizes.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    num_shards = math.ceil(
        max(
            num_examples / settings.examples_per_shard,
            total_bytes / settings.bytes_per_shard,
            1,
        )
    )
    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards))
    )
    grouped = sharded.repartition(
        get_partition_count(docs.sparkSession), "shard"
    ).groupBy("shard")
    return grouped.agg(
        F.sort_array(F.collect_set(F.struct("doc_id", "text", "label"))).alias(
            "examples"
        )
    )


def _sum_shard_updates(
    shards: DataFrame, epoch: int, state: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Train each shard (one ``examples`` row) for one epoch from ``state`` and return the sum of the state deltas.

    Each task pre-aggregates its own shards. Sums use fixed point, so the result does not depend on partitioning.
    """
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def compute_shard_delta(examples: pa.StructArray) -> np.ndarray:
        examples = examples.take(
            np.random.default_rng(epoch).permutation(len(examples))
        )
        texts = examples.field("text")
        labels = examples.field("label").to_numpy()
        local_state = broadcast_state.value.copy()
        for batch_slice in slices(texts):
            _ftrl_update(
                local_state,
                *_extract_csr_features(texts[batch_slice], settings),
                labels[batch_slice],
                settings,
            )
        return (
            np.rint((local_state - broadcast_state.value) * FIXED_POINT_SCALE)
            .astype(np.int64)
            .ravel()
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deltas = (
            compute_shard_delta(shard.values)
            for batch in batches
            for shard in batch["examples"]
        )
        chunks = np.array_split(
            sum(deltas, np.zeros(broadcast_state.value.size, np.int64)), STATE_CHUNKS
        )
        yield pa.record_batch(
            {
                "stretch": range(STATE_CHUNKS),
                "change": [chunk.tobytes() for chunk in chunks],
            }
        )

    def sum_chunk_deltas(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(delta, np.int64) for delta in group["change"].to_pylist()
        )
        return pa.table({"stretch": group["stretch"][:1], "change": [total.tobytes()]})

    schema = "stretch long, change binary"
    summed = (
        shards.mapInArrow(train_partition, schema)
        .groupBy("stretch")
        .applyInArrow(sum_chunk_deltas, schema)
        .toArrow()
        .sort_by("stretch")
    )
    broadcast_state.destroy()
    return (
        np.frombuffer(b"".join(summed["change"].to_pylist()), np.int64).reshape(
            state.shape
        )
        / FIXED_POINT_SCALE
    )


def _ftrl_update(
    state: np.ndarray,
    offsets: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    settings: QualitySettings,
) -> None:
    """Update the adjusted gradient sums ``z`` and the squared gradient sums ``n`` in place, one example at a time."""
    z, n = state
    for start, stop, label in zip(offsets, offsets[1:], labels):
        active = indices[start:stop]
        x = values[start:stop]
        prev_n = n[active]
        weights = _ftrl_weights(z[active], prev_n, settings)
        gradient = (_sigmoid(np.sum(weights * x)) - label) * x
        n[active] = prev_n + gradient**2
        z[active] += (
            gradient - weights * (np.sqrt(n[active]) - np.sqrt(prev_n)) / settings.alpha
        )


def _ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Compute the closed-form FTRL weights. L1 regularisation keeps weakly supported weights at exactly zero."""
    soft_thresholded = np.clip(z, -settings.l1, settings.l1) - z
    return soft_thresholded / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _extract_csr_features(
    texts: pa.Array, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' features in compressed sparse row (CSR) format: row offsets, feature indices and values.

    Words and punctuation runs form separate n-grams, so noisy punctuation is recognised even next to unseen words.
    Each n-gram's value is the square root of its relative frequency, which gives texts of any length the same norm.
    Two log2-bucketed features restore what this normalisation removes: word count and mean n-gram repetition.
    """
    words = Words.of(texts, STRIP_PUNCTUATION_TABLE)
    punctuation = Words.of(texts, PUNCTUATION_ONLY_TABLE)
    flat_indices = []
    for tokens in (words, punctuation):
        row_starts = tokens.owners() * settings.width
        positions = tokens.positions()
        for context_len, hashes in enumerate(
            ngram_hashes(tokens.hashes(), settings.order)
        ):
            flat_indices.append(
                (row_starts + (hashes >> (64 - settings.hash_bits)).astype(np.int64))[
                    positions >= context_len
                ]
            )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices // settings.width
    totals = np.bincount(rows, counts, len(texts))
    repetition = (totals + 1) / (np.bincount(rows, minlength=len(texts)) + 1)

    row_starts = np.arange(len(texts) + 1) * settings.width
    buckets = [
        np.zeros(len(texts)),
        1 + np.log2(words.lengths + 1),
        1 + FEATURE_CLASSES + np.log2(repetition),
    ]
    bucket_indices = (
        row_starts[:-1, None]
        + (1 << settings.hash_bits)
        + np.column_stack(buckets).astype(np.int64)
    ).ravel()
    insert_at = np.searchsorted(flat_indices, bucket_indices)
    flat_indices = np.insert(flat_indices, insert_at, bucket_indices)
    values = np.insert(np.sqrt(counts / totals[rows]), insert_at, 0.25)
    return (
        np.searchsorted(flat_indices, row_starts),
        flat_indices % settings.width,
        values,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))
