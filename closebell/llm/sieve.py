"""A size-bounded Bloom filter of 64-bit hashes, built in parallel on the executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebell.llm.batches import mix64

PROBES = 8
BYTES_PER_HASH = 8
MIN_BYTES = 1 << 20
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter: no false negatives, and a false positive rate of about 1 in 30 million (higher over capacity)."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, max_bytes: int) -> "Sieve":
        """Build a Bloom filter from a column of hashes by merging per-partition filters chunk by chunk."""
        target_bytes = max(2 * BYTES_PER_HASH * df.count(), MIN_BYTES)
        num_bytes = 1 << (min(target_bytes, max_bytes).bit_length() - 1)

        def build_partial(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bloom = cls(np.zeros(num_bytes, np.uint8))
            for batch in batches:
                bloom.add(batch[column].to_numpy().view(np.uint64))
            for start in range(0, num_bytes, CHUNK_BYTES):
                yield pa.record_batch(
                    {
                        "start": [start],
                        "bits": [bloom.bits[start : start + CHUNK_BYTES].tobytes()],
                    }
                )

        def merge_chunks(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                np.frombuffer(chunk.as_buffer(), np.uint8)
                for batch in batches
                for chunk in batch["bits"]
            )
            yield pa.record_batch(
                {
                    "start": [key[0].as_py()],
                    "bits": [reduce(np.bitwise_or, chunks).tobytes()],
                }
            )

        schema = "start long, bits binary"
        bits = np.zeros(num_bytes, np.uint8)
        merged = (
            df.select(column)
            .mapInArrow(build_partial, schema)
            .groupBy("start")
            .applyInArrow(merge_chunks, schema)
        )
        for start, chunk in merged.collect():
            bits[start : start + len(chunk)] = np.frombuffer(chunk, np.uint8)
        return cls(bits)

    def add(self, hashes: np.ndarray) -> None:
        """Insert the hashes into the filter."""
        for _ in range(PROBES):
            np.bitwise_or.at(self.bits, *self._places(hashes))
            hashes = mix64(hashes)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sorted indices of hashes that may be in the filter. Each probe tests only remaining candidates."""
        indices = np.flatnonzero(self._is_set(hashes))
        hashes = hashes[indices]
        for _ in range(PROBES - 1):
            hashes = mix64(hashes)
            is_hit = self._is_set(hashes)
            indices, hashes = indices[is_hit], hashes[is_hit]
        return indices

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, masks = self._places(hashes)
        return self.bits.take(byte_indices) & masks != 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask selected by the high bits of each hash."""
        bit_indices = (hashes >> (62 - len(self.bits).bit_length())).view(np.int64)
        return bit_indices >> 3, np.uint8(1) << (bit_indices.astype(np.uint8) & 7)
