"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

All n-grams in the training texts are counted, with no pruning. The high 32 bits of an n-gram's hash select a block, and
the low 32 bits are its key within that block. Each block's filter is built independently, and the number of blocks
scales with the corpus, so the false positive rate and task size stay constant.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import StrEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.llm.batches import (
    binary_array,
    ngram_hashes,
    lengths_to_offsets,
    map_slices,
    map_texts,
    raw_bytes,
    struct_array,
)
from closebell.llm.bloom import LEVEL_COUNTS, build_filter, probe_levels
from closebell.llm.dirichlet import FrequencySpectrum
from closebell.llm.frames import columns_except, text_or_empty
from closebell.llm.unigrams import tokens_of
from closebell.session import (
    materialize,
    materialize_with_shuffle_cleanup,
    get_partition_count,
)
from closebell.sources.schemas import arrow_schema

LOT_BYTES, LOT_ROWS = 4 << 20, 10_000
BATCHES_PER_TASK = 16
MAX_BROADCAST_BYTES = 512 << 20
# Every Python worker holds a copy of a broadcast filter, so larger filters are only broadcast on request.
SMALL_FILTER_BYTES = 128 << 20
# Each lookup call handles the probes of roughly this many row batches (lots), with a cap on its input rows.
LOTS_PER_LANE, MAX_LANE_ROWS = 4, 1 << 16

_BLOCK_SCHEMA = "block long, bits binary, size long, pairs long, spectrum array<struct<level:long,words:long,tokens:long>>"


class LookupStrategy(StrEnum):
    """How to look up counts: broadcast the filter to every worker, or shuffle the lookup keys to its blocks."""

    BROADCAST = "broadcast"
    SHUFFLE = "shuffle"


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting n-gram counts to probabilities.

    The unigram probability is (c + 1) / (``tokens`` + ``distinct_tokens`` + 1). Each longer context h updates the
    lower-order probability p to (c(h, token) + ``prior`` * p) / (c(h) + ``prior``), as in MacKay and Peto (1995).
    """

    order: int
    prior: float
    tokens: int
    distinct_tokens: int

    def log_probabilities(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return each text's log10 probability. ``lookup_levels`` probes the filter for sorted, distinct hashes."""
        tokens = tokens_of(texts)
        positions = tokens.positions()
        counts = []
        for hashes in _tagged_ngram_hashes(tokens.hashes(), self.order):
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            counts.append(LEVEL_COUNTS[lookup_levels(unique_hashes)][inverse])
        ngram_counts = counts[0]
        probabilities = (ngram_counts + 1) / (self.tokens + self.distinct_tokens + 1)
        for first_position, raw_counts in enumerate(counts[1:]):
            context_counts = np.where(
                positions >= first_position, np.roll(ngram_counts, 1), 0
            )
            # An n-gram cannot be more frequent than its prefix or suffix, so clamping removes many false positives.
            ngram_counts = np.minimum(
                raw_counts, np.minimum(ngram_counts, context_counts)
            )
            probabilities = (ngram_counts + self.prior * probabilities) / (
                context_counts + self.prior
            )
        return tokens.total(np.log10(np.minimum(probabilities, 1)))


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. ``filters`` is a materialized table of the ``bits`` and ``size`` of each non-empty ``block``."""

    filters: DataFrame
    blocks: int
    size: int
    smoothing: Smoothing


def fit_ngram_model(
    training: DataFrame,
    order: int = 2,
    prior: float | None = None,
    bits_per_entry: int = 10,
    block_bytes: int = 4 << 20,
) -> NgramModel:
    """Fit a model on the n-grams of up to ``order`` tokens in ``text``, using one block per ``block_bytes`` of text.

    The end token also serves as the context for a text's first word. Null texts are treated as empty, and duplicate
    rows are all counted. Ten bits per entry give a false positive rate of about 1 in 80.

    If ``prior`` is omitted, it is estimated from the unigram and bigram counts. Duplicate texts lower the estimate, as
    does any other source of repeated bigrams. Empty input produces a model with no counts.
    """
    texts = training.select(text_or_empty().alias("text"))
    num_blocks = _count_splits(texts, block_bytes)
    block_schema = arrow_schema(_BLOCK_SCHEMA)

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = np.unique(
            _valid_ngram_hashes(batch["text"], order), return_counts=True
        )
        return _pack_by_block(
            hashes, num_blocks, keys=hashes.astype("<u4"), counts=counts.astype("<u4")
        )

    def build_block(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint32), np.empty(0)
        for batch in batches:
            keys, inverse = np.unique(
                np.append(keys, _unpack_array(batch["keys"], "<u4")),
                return_inverse=True,
            )
            counts = np.bincount(
                inverse, np.append(counts, _unpack_array(batch["counts"], "<u4"))
            )
        bits = build_filter(keys, counts, bits_per_entry)
        unigrams = counts[keys & 1 == 1]
        stats = {
            "size": len(bits),
            "pairs": np.count_nonzero(keys & 3 == 2),
            "spectrum": _summarize_by_level(unigrams),
        }
        yield pa.RecordBatch.from_pylist(
            [{"block": group_key[0].as_py(), "bits": bits, **stats}], block_schema
        )

    partial_counts = map_slices(
        texts, "block long, keys binary, counts binary", count_ngrams
    )
    grouped = partial_counts.repartition(
        get_partition_count(training.sparkSession), "block"
    ).groupBy("block")
    filters = materialize_with_shuffle_cleanup(
        grouped.applyInArrow(build_block, _BLOCK_SCHEMA)
    )
    size, num_bigrams = (
        total or 0 for total in filters.agg(F.sum("size"), F.sum("pairs")).first()
    )
    levels = (
        filters.select(F.inline("spectrum"))
        .groupBy("level")
        .sum("words", "tokens")
        .collect()
    )
    _, words, tokens = np.array(sorted(map(tuple, levels)), np.int64).reshape(-1, 3).T
    prior = (
        FrequencySpectrum(words, tokens).fit_prior(num_bigrams)
        if prior is None
        else prior
    )
    smoothing = Smoothing(order, prior, int(tokens.sum()), int(words.sum()))
    return NgramModel(
        filters.select("block", "bits", "size"), num_blocks, size, smoothing
    )


def with_ngram_score(
    docs: DataFrame,
    model: NgramModel,
    route: LookupStrategy | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``score``, the model's log10 probability of the full ``text``, including its end token.

    Both lookup strategies give the same scores. Broadcasting avoids a shuffle, but raises if the filter exceeds
    ``max_broadcast_bytes``. The shuffle strategy supports filters of any size, and materializes and shuffles the rows
    once. If ``route`` is omitted, small filters are broadcast and larger ones stay distributed across the executors.

    Null texts are treated as empty, and a model fitted on no text scores 0. All rows are preserved, empty input gives
    empty output, and an existing ``score`` column is replaced. Each text's words must fit in one task's memory.
    """
    if route is None:
        route = (
            LookupStrategy.BROADCAST
            if model.size <= min(SMALL_FILTER_BYTES, max_broadcast_bytes)
            else LookupStrategy.SHUFFLE
        )
    if LookupStrategy(route) is LookupStrategy.SHUFFLE:
        return _score_via_shuffle(docs, model)
    if model.size > max_broadcast_bytes:
        raise ValueError(
            f"A filter of {model.size} bytes exceeds max_broadcast_bytes={max_broadcast_bytes}; "
            f"raise that if every worker has the memory, or pass route='{LookupStrategy.SHUFFLE}'"
        )
    sizes = dict(model.filters.select("block", "size").collect())
    offsets = lengths_to_offsets([sizes.get(block, 0) for block in range(model.blocks)])
    filters = bytearray(model.size)
    for block, bits, size in model.filters.toLocalIterator():
        filters[offsets[block] : offsets[block] + size] = bits
    filters_bc = docs.sparkSession.sparkContext.broadcast(filters)
    num_blocks = model.blocks
    smoothing = model.smoothing

    def get_levels(hashes: np.ndarray) -> np.ndarray:
        filters = np.frombuffer(filters_bc.value, np.uint8)
        return probe_levels(
            filters, offsets, _block_index(hashes, num_blocks), hashes.astype(np.uint32)
        )

    score = map_texts(
        text_or_empty(),
        "double",
        lambda texts: pa.array(smoothing.log_probabilities(texts, get_levels)),
    )
    return docs.select(*columns_except(docs, "score"), score.alias("score"))


def _score_via_shuffle(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each batch of rows (``lot``) by shuffling its n-gram keys to the filter blocks to look up their levels.

    Keys are deduplicated within a batch, and requests are salted with ``lane`` to spread the load on each block. The
    request and scoring steps reuse the same shuffle of the rows.
    """
    num_blocks = model.blocks
    smoothing = model.smoothing

    def get_unique_hashes(texts: pa.Array) -> np.ndarray:
        # return_counts forces NumPy to sort, which is several times faster than its hash table implementation.
        return np.unique(
            _valid_ngram_hashes(texts, smoothing.order), return_counts=True
        )[0]

    def build_requests(batch: pa.Table) -> pa.Table:
        hashes = get_unique_hashes(batch["text"].combine_chunks())
        requests = pa.table(
            _pack_by_block(hashes, num_blocks, keys=hashes.astype("<u4"))
        )
        return requests.append_column("lot", pa.repeat(batch["lot"][0], len(requests)))

    def probe_block(requests: pa.Table, block: pa.Table) -> pa.Table:
        bits, (key_bytes, offsets) = _unpack_array(block["bits"], "u1"), raw_bytes(
            requests["keys"].combine_chunks()
        )
        keys = np.frombuffer(key_bytes, "<u4")
        levels = probe_levels(
            bits, np.array([0, len(bits)]), np.zeros(len(keys), np.intp), keys
        )
        packed = binary_array(levels.tobytes(), offsets // 4).cast(pa.binary())
        return requests.select(["lot", "block"]).append_column("levels", packed)

    def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        # Responses are in sorted hash order. Recomputing the hashes is cheaper than shuffling them back.
        texts = batch["text"].combine_chunks()
        levels = _unpack_array(responses.sort_by("block")["levels"], "u1")
        keys = get_unique_hashes(texts)
        scores = smoothing.log_probabilities(
            texts, lambda hashes: levels.take(keys.searchsorted(hashes), mode="clip")
        )
        return pa.table({"row": batch["row"], "score": scores})

    batched, num_batches = _assign_batches(docs)
    num_salts = math.ceil(num_batches / min(LOTS_PER_LANE * num_blocks, MAX_LANE_ROWS))
    num_partitions = max(
        get_partition_count(docs.sparkSession),
        math.ceil(num_batches / BATCHES_PER_TASK),
    )

    def group_by_keys(df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(num_partitions, *keys).groupBy(*keys)

    rows = (
        batched.repartition(num_partitions, "lot")
        .withColumn("text", text_or_empty("row.text"))
        .groupBy("lot")
    )
    requests = rows.applyInArrow(
        build_requests, "block long, keys binary, lot long"
    ).withColumn("lane", F.col("lot") % num_salts)
    filters = model.filters.withColumn(
        "lane", F.expr(f"explode(sequence(0L, {num_salts - 1}L))")
    )
    cogrouped = group_by_keys(requests, "block", "lane").cogroup(
        group_by_keys(filters, "block", "lane")
    )
    responses = cogrouped.applyInArrow(
        probe_block, "lot long, block long, levels binary"
    )
    schema = StructType([batched.schema["row"]]).add("score", "double")
    return (
        rows.cogroup(group_by_keys(responses, "lot"))
        .applyInArrow(score_batch, schema)
        .select("row.*", "score")
    )


def _assign_batches(docs: DataFrame) -> tuple[DataFrame, int]:
    """Assign each ``row`` a batch ID (``lot``) and return the result along with the number of batches."""
    row = F.struct(*columns_except(docs, "score"))
    size = F.octet_length(text_or_empty()) + 1
    staged = materialize(docs.select(row.alias("row"), size.alias("size")))
    num_batches = (
        staged.agg(
            F.ceil(F.greatest(F.sum("size") / LOT_BYTES, F.count("*") / LOT_ROWS))
        ).first()[0]
        or 1
    )
    # File name and row index are stable across task retries, and unique even for duplicate rows.
    batch_id = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(num_batches)
    )
    return staged.select("row", batch_id.alias("lot")), num_batches


def _count_splits(texts: DataFrame, split_bytes: int) -> int:
    """Return the number of splits of ``split_bytes`` needed to hold the texts, with a minimum of one."""
    return math.ceil(
        (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / split_bytes
    )


def _tagged_ngram_hashes(token_hashes: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes for each n. Low bits tag unigrams (1) and bigrams (10) so a block can count both."""
    for context_length, hashes in enumerate(ngram_hashes(token_hashes, order)):
        yield (
            hashes & ~np.uint64(3) | 2 * (context_length == 1)
            if context_length
            else hashes | 1
        )


def _summarize_by_level(counts: np.ndarray) -> list[dict]:
    """Quantize the counts to at most 63 levels and return the number of entries and total count for each level."""
    _, levels = np.frexp(counts)
    words = np.bincount(levels)
    tokens = np.bincount(levels, counts)
    return [
        {"level": level, "words": words[level], "tokens": int(tokens[level])}
        for level in np.flatnonzero(words)
    ]


def _valid_ngram_hashes(texts: pa.Array, order: int) -> np.ndarray:
    """Return the hashes of all n-grams that start no earlier than the end token preceding their text."""
    tokens = tokens_of(texts)
    positions = tokens.positions()
    by_length = enumerate(_tagged_ngram_hashes(tokens.hashes(), order))
    return np.concatenate(
        [
            hashes[positions >= context_length - 1]
            for context_length, hashes in by_length
        ]
    )


def _block_index(hashes: np.ndarray, num_blocks: int) -> np.ndarray:
    return ((hashes >> 32) * num_blocks >> 32).view(np.int64)


def _pack_by_block(
    sorted_hashes: np.ndarray, num_blocks: int, /, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack the values into binary columns with one row per block, avoiding the overhead of a row per n-gram."""
    block_ids, sizes = np.unique(
        _block_index(sorted_hashes, num_blocks), return_counts=True
    )
    packed = {
        name: binary_array(arr.tobytes(), lengths_to_offsets(sizes) * arr.itemsize)
        for name, arr in values.items()
    }
    return pa.record_batch(
        {"block": block_ids}
        | {name: arr.cast(pa.binary()) for name, arr in packed.items()}
    )


def _unpack_array(packed: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
