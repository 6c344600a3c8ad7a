"""Executor-side text processing: split Arrow batches into size-bounded slices, and slices into words and n-grams."""

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 2 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte translation tables that control tokenization. Non-ASCII bytes are always treated as letters.
_PUNCTUATION = string.punctuation.encode()
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
STRIP_PUNCTUATION_TABLE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
PUNCTUATION_ONLY_TABLE = bytes(
    byte if byte in _PUNCTUATION else ord(" ") for byte in range(256)
)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield even slices of whole texts, about ``max_bytes`` each, to decouple memory use from Spark's batch size."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    slice_ids = (
        offsets[:-1] * max(round(offsets[-1] / max_bytes), 1) // max(offsets[-1], 1)
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    ):
        yield slice(start, stop)


def map_texts(
    text: Column,
    result_type: str,
    func: Callable[[pa.Array], pa.Array],
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` slice by slice in an Arrow UDF, producing one value per text. Texts must not be null."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slices(texts, max_bytes)]
        )

    return process_batch(text)


def map_slices(
    df: DataFrame,
    schema: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of rows, producing any number of output rows. ``text`` must not be null."""
    limit_arrow_batch_size(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[chunk]) for chunk in slices(batch["text"], max_bytes)
            )

    return df.mapInArrow(process_batches, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already configures it.

    An executor holds several off-heap copies of each batch, and by default a batch of texts reaches 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


@contextmanager
def returnable_memory() -> Iterator[None]:
    """Temporarily switch Arrow to the system memory pool, and release unused memory to the OS on exit.

    Arrow's default allocator retains memory that a worker has freed, which adds to the next operator's footprint.
    """
    previous_pool = pa.default_memory_pool()
    previous_pool.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(previous_pool)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length appended."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def raw_bytes(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the contiguous data buffer of a string or binary array and the value offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: pa.Buffer | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and offsets without copying the data. The inverse of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. Text ``t`` consists of ``distinct[index[offsets[t]:offsets[t + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = IDENTITY_TABLE) -> "Words":
        """Apply a byte translation table to each text, then split on ASCII whitespace."""
        data, offsets = raw_bytes(texts)
        translated = binary_array(
            data.to_pybytes().translate(translation), offsets
        ).view(pa.large_string())
        tokens = pc.ascii_split_whitespace(translated)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    def with_end_token(self) -> "Words":
        """Append an end token to each text. The token is the empty string, so it cannot collide with a word."""
        distinct = pa.concat_arrays([self.distinct, pa.array([""], self.distinct.type)])
        index = np.insert(self.index, self.offsets[1:], len(self.distinct))
        return Words(distinct, index, self.offsets + np.arange(len(self.offsets)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.index)) - np.repeat(self.offsets[:-1], self.lengths)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        distinct = self.distinct.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.index]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.bincount(self.owners(), values, len(self.lengths)).astype(np.float64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each position, for n from 1 to ``order``.

    The first n - 1 positions of a text include items from the previous text. The first text wraps around to the last.
    """
    ngrams = hashes
    yield ngrams
    for _ in range(order - 1):
        ngrams = mix64(np.roll(ngrams, 1) * ODD_MULTIPLIER + hashes)
        yield ngrams
