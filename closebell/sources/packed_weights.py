"""Losslessly compress a trained network's hidden weights by delta-encoding them against their seeded initial values.

Training changes a weight by a small fraction of its magnitude, so the seed already predicts its sign, exponent and
leading digits. Weights are quantized into equal-width bins and stored in two parts: the bin delta minus a low-rank
approximation, Huffman-coded, and the float's offset within its bin, bit-packed. Weights that were not initialized from
the seed still round-trip exactly, but compress less well.
"""

import math
import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED_WEIGHTS = "packed_weights"
APPROXIMATION_RANK = 3

# Header formats. Network: seed and checksum. Matrix: shape, bin width exponent and the lengths of its two payloads.
_NETWORK, _MATRIX = "<QQI", "<IIhII"


def pack_weights(matrices: Sequence[np.ndarray], seed: tuple[int, int]) -> bytes:
    """Pack matrices of finite single-precision numbers, whose starts were drawn in this order from the seed."""
    float32_matrices = [matrix.astype("<f4", order="C") for matrix in matrices]
    if not all(
        np.isfinite(cast).all() and (cast == original).all()
        for cast, original in zip(float32_matrices, matrices)
    ):
        raise ValueError("Only finite single-precision weights can be packed")
    rng = np.random.PCG64(seed)
    packed_matrices = (
        _pack_matrix(weights, _glorot_uniform_init(rng, weights.shape))
        for weights in float32_matrices
    )
    return struct.pack(_NETWORK, *seed, _checksum(float32_matrices)) + b"".join(
        packed_matrices
    )


def unpack_weights(packed: bytes) -> list[np.ndarray]:
    """Decode the matrices packed by ``pack_weights`` and verify their checksum."""
    *seed, checksum = struct.unpack_from(_NETWORK, packed)
    rng = np.random.PCG64(seed)
    matrices = []
    remaining = packed[struct.calcsize(_NETWORK) :]
    while remaining:
        *shape, exponent, delta_len, offset_len = struct.unpack_from(_MATRIX, remaining)
        body = remaining[struct.calcsize(_MATRIX) :]
        matrices.append(
            _unpack_matrix(
                _glorot_uniform_init(rng, shape),
                exponent,
                body[:delta_len],
                body[delta_len : delta_len + offset_len],
            )
        )
        remaining = body[delta_len + offset_len :]
    if _checksum(matrices) != checksum:
        raise ValueError("The stored weights of a network are damaged")
    return matrices


def with_unpacked_weights(models_df: DataFrame) -> DataFrame:
    """Unpack weights into the leading entries of ``layers``. Spark prunes the UDF if ``layers`` is not read."""
    if PACKED_WEIGHTS not in models_df.columns:
        return models_df

    @F.arrow_udf("array<array<array<float>>>")
    def unpack_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network_type = pa.list_(pa.list_(pa.list_(pa.float32())))
        for packed in (value.as_py() for batch in batches for value in batch):
            yield pa.array(
                [packed and list(map(list, unpack_weights(packed)))], network_type
            )

    def restore_layer(layer: Column, weights: Column) -> Column:
        return F.struct(
            F.coalesce(layer["weights"], weights).alias("weights"),
            layer["biases"].alias("biases"),
        )

    layers = F.coalesce(
        F.zip_with("layers", unpack_udf(PACKED_WEIGHTS), restore_layer), "layers"
    )
    return models_df.withColumn("layers", layers).drop(PACKED_WEIGHTS)


def _pack_matrix(weights: np.ndarray, init_weights: np.ndarray) -> bytes:
    # Make bins wide enough that every delta fits in a byte and bin edges are exactly representable as float32.
    max_delta = np.abs(weights - init_weights).max()
    max_magnitude = float(np.abs(weights).max())
    _, exponent = math.frexp(max(max_delta / 126, max_magnitude / 2**23, 2**-126))
    bins = _quantize(weights, exponent)
    deltas = bins - _quantize(init_weights, exponent)
    left, right = _low_rank_factors(deltas)
    delta_payload = np.concatenate(
        [left, right, deltas - _low_rank_approximation(left, right)], axis=None
    ).astype(np.int8)
    compressor = zlib.compressobj(strategy=zlib.Z_HUFFMAN_ONLY)
    delta_bytes = compressor.compress(delta_payload) + compressor.flush()

    bin_starts, bit_mask = _bin_bit_layout(bins, exponent)
    offsets = (np.abs(weights).view(np.uint32) - bin_starts).astype("<u4")
    offset_bytes = np.packbits(
        np.unpackbits(offsets.view(np.uint8), bitorder="little")[bit_mask]
    ).tobytes()
    return (
        struct.pack(
            _MATRIX, *weights.shape, exponent, len(delta_bytes), len(offset_bytes)
        )
        + delta_bytes
        + offset_bytes
    )


def _unpack_matrix(
    init_weights: np.ndarray, exponent: int, delta_bytes: bytes, offset_bytes: bytes
) -> np.ndarray:
    (n_rows, n_cols), rank = init_weights.shape, min(
        APPROXIMATION_RANK, *init_weights.shape
    )
    left, right, residuals = np.split(
        np.frombuffer(zlib.decompress(delta_bytes), np.int8),
        [rank * n_rows, rank * (n_rows + n_cols)],
    )
    # Residuals that overflowed int8 during packing wrap back to the correct delta here.
    deltas = (
        _low_rank_approximation(left.reshape(n_rows, rank), right.reshape(rank, n_cols))
        + residuals.reshape(init_weights.shape)
    ).astype(np.int8)
    bins = _quantize(init_weights, exponent) + deltas

    bin_starts, bit_mask = _bin_bit_layout(bins, exponent)
    bits = np.zeros(len(bit_mask), np.uint8)
    bits[bit_mask] = np.unpackbits(
        np.frombuffer(offset_bytes, np.uint8), count=np.count_nonzero(bit_mask)
    )
    magnitudes = (
        bin_starts
        + np.packbits(bits, bitorder="little").view("<u4").reshape(init_weights.shape)
    ).view(np.float32)
    return np.where(bins < 0, -magnitudes, magnitudes)


def _glorot_uniform_init(rng: np.random.PCG64, shape: Sequence[int]) -> np.ndarray:
    """Generate Glorot-uniform initial weights from the raw bit stream, which is stable across NumPy versions."""
    return ((rng.random_raw(tuple(shape)) >> np.uint64(11)) / 2**52 - 1) * math.sqrt(
        6 / sum(shape)
    )


def _quantize(values: np.ndarray, exponent: int) -> np.ndarray:
    """Return each value's bin index, counting up from 0, or down from -1 if its sign bit is set."""
    magnitude_bins = np.ldexp(np.abs(values, dtype=float), -exponent).astype(np.int64)
    return np.where(np.signbit(values), ~magnitude_bins, magnitude_bins)


def _bin_bit_layout(bins: np.ndarray, exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit pattern of each bin's smallest magnitude, and a mask of which of 32 bits its offsets need."""
    magnitude_bins = np.where(bins < 0, ~bins, bins).astype(float)
    with np.errstate(over="ignore"):
        bin_starts, bin_ends = (
            np.ldexp(edge, exponent).astype(np.float32).view(np.uint32)
            for edge in (magnitude_bins, magnitude_bins + 1)
        )
    _, bit_widths = np.frexp(bin_ends - bin_starts - 1)
    return (
        bin_starts,
        (
            np.arange(32, dtype=np.int8) < bit_widths.astype(np.int8).reshape(-1, 1)
        ).ravel(),
    )


def _low_rank_factors(deltas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Use subspace iteration to find two int8 factors whose ``_low_rank_approximation`` is close to the deltas."""
    deltas = deltas.astype(float)
    right = deltas[: min(APPROXIMATION_RANK, *deltas.shape)]
    for _ in range(6):
        left, _ = np.linalg.qr(deltas @ right.T)
        right = left.T @ deltas
    scale = np.sqrt(np.maximum(np.linalg.norm(right, axis=1), 1))
    factors = (2 * left * scale, 2 * right / scale[:, None])
    return tuple(np.rint(factor).clip(-127, 127).astype(np.int8) for factor in factors)


def _low_rank_approximation(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply and rescale the factors in integer arithmetic, so that the result is identical on every machine."""
    return (left.astype(np.int64) @ right + 2) // 4


def _checksum(matrices: Sequence[np.ndarray]) -> int:
    return zlib.crc32(b"".join(matrix.astype("<f4").tobytes() for matrix in matrices))
