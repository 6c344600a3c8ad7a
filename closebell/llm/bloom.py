"""The log-frequency Bloom filter of Talbot and Osborne (2007).

A count c is quantized to 1 + floor(log2 c) levels, and its key is inserted once per level. A lookup recovers the
quantized count by probing successive levels until one is absent. False positives can only overestimate the count, and
each extra level requires another false positive.
"""

import numpy as np

from closebell.llm.batches import mix64

PROBES = 4
MAX_LEVEL = 63
# Midpoint of the count range that each level represents.
LEVEL_COUNTS = np.array(
    [0.0, *((3 * 2.0 ** (level - 1) - 1) / 2 for level in range(1, MAX_LEVEL + 1))]
)


def build_filter(keys: np.ndarray, counts: np.ndarray, bits_per_entry: int) -> bytes:
    """Build a filter from distinct 32-bit keys and their positive counts, sized by the total number of levels."""
    _, levels = np.frexp(counts)
    bits = np.zeros(64 * (int(levels.sum()) * bits_per_entry // 64 + 1), bool)
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for bit_positions in _places(keys, level, np.uint64(len(bits))):
            bits[bit_positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


def probe_levels(
    filters: np.ndarray, offsets: np.ndarray, block_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its block's filter. ``offsets`` delimits the concatenated bytes in ``filters``."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    starts = offsets[block_ids]
    n_bits = (8 * np.diff(offsets)).astype(np.uint64)[block_ids]
    present = n_bits > 0
    for level in range(1, MAX_LEVEL + 1):
        hits = np.flatnonzero(present)
        if not len(hits):
            break
        active_indices = active_indices[hits]
        keys = keys[hits]
        starts = starts[hits]
        n_bits = n_bits[hits]
        present = np.ones(len(hits), np.uint8)
        for bit_positions in _places(keys, level, n_bits):
            present &= filters.take(starts + (bit_positions >> 3)) >> (
                bit_positions.astype(np.uint8) & 7
            )
        levels[active_indices] += present
    return levels


def _places(keys: np.ndarray, level: int, n_bits: np.ndarray) -> list[np.ndarray]:
    """Compute each key's bit positions at ``level`` in a filter of ``n_bits`` bits, using double hashing."""
    hashed = mix64(keys + np.uint64(level << 32))
    start = hashed.astype(np.uint32)
    stride = (hashed >> 32).astype(np.uint32)
    return [
        ((start + probe * stride) * n_bits >> 32).view(np.int64)
        for probe in range(PROBES)
    ]
