"""Best-fit packing of token pieces into sequences, with a lower bound to check each partition for optimality."""

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.frames import columns_except, with_duplicate_index
from closebell.session import materialize, get_partition_count

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition_id",
    "partition_sequences",
    "lower_bound",
)
STAIRCASES = 32
# Low bits of a sequence ID hold its index within the partition; the rest hold the partition ID (unique across passes).
SEQUENCE_BITS = 30


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2_048,
    pieces_per_partition: int = 16_384,
    exchange: bool = True,
) -> DataFrame:
    """Pack rows by ``length`` into sequences of at most ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Rows are hash-partitioned, and each partition is packed with best-fit decreasing. A partition whose sequence count
    equals its lower bound is optimal and final. With ``exchange`` enabled, the other partitions keep their full
    sequences, and the rest are repartitioned and repacked unless that would need more sequences. This repeats until all
    partitions are optimal or a pass makes no improvement. ``partition_id``, ``partition_sequences`` and ``lower_bound``
    describe the partition in which a row was last packed.

    Every row, including duplicates, is placed exactly once, and ties on length are broken by row hash. Duplicates that
    would fill over an eighth of a partition are salted to distribute them individually. Existing placement columns are
    replaced and other columns are preserved. Raises if a length is null or outside 1 to ``capacity``. Empty input gives
    empty output.
    """
    row = F.struct(*columns_except(pieces, *PLACEMENT_COLUMNS))
    length_error = F.raise_error(
        F.lit(f"The length of a piece must be between 1 and {capacity}.")
    )
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).otherwise(length_error)
    pending = materialize(
        pieces.select(
            row.alias("row"), length.alias("length"), F.xxhash64(row).alias("draw")
        )
    )
    pending = with_duplicate_index(pending, "draw", max(pieces_per_partition // 8, 1))
    finalized = []
    first_partition_id = 0
    num_pending = pending.count()
    prev_num_sequences = math.inf
    while True:
        num_partitions = max(math.ceil(num_pending / pieces_per_partition), 1)
        packed = materialize(
            _packing_pass(pending, first_partition_id, num_partitions, capacity)
        )
        # Exchanging sequences requires at least two partitions.
        if num_partitions == 1 or not exchange:
            break
        count_exprs = (
            "count_if(exchanged)",
            "count_if(offset = 0)",
            "count_if(offset = 0 AND exchanged)",
        )
        num_pending, num_sequences, num_exchanged_sequences = packed.selectExpr(
            *count_exprs
        ).first()
        if not num_pending or num_sequences == prev_num_sequences:
            break
        finalized.append(packed.filter("NOT exchanged"))
        pending = packed.filter("exchanged").select(
            "row", "length", "draw", "sequence_id", "offset"
        )
        first_partition_id = first_partition_id + num_partitions
        prev_num_sequences = num_exchanged_sequences
    return reduce(DataFrame.unionByName, finalized, packed).select(
        "row.*", *PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in, and return the bin IDs and offsets."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    # Bit r of ``space_mask`` is set while some bin has a remaining capacity of exactly r.
    bins_by_space = defaultdict(list)
    space_mask = 0
    num_bins = 0
    for item, length in enumerate(lengths.tolist()):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the tightest lower bound on the bin count from the functions of Fekete and Schepers (2001).

    A dual-feasible function rescales items so that any set that fits in one bin still fits, making the rescaled total a
    valid bound. The first family discards items below a threshold and rounds up items that leave less free space than
    that threshold. The second rounds down with a staircase function and is applied after the first.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    steps = np.arange(1, STAIRCASES + 1)[:, None]
    quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
    scaled_sizes = np.vstack(
        [sizes, np.where(remainder == 0, sizes * steps, quotient * capacity)]
    )
    scaled_capacity = scaled_sizes[:, -1:]
    prefix_sums = np.pad(np.cumsum(scaled_sizes * counts, axis=1), ((0, 0), (1, 0)))
    thresholds = np.arange(capacity // 2 + 1)
    num_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    medium_totals = (
        prefix_sums[:, capacity - thresholds + 1] - prefix_sums[:, thresholds]
    )
    return int((num_large_items - (-medium_totals // scaled_capacity)).max())


def _packing_pass(
    pending: DataFrame, first_partition_id: int, num_partitions: int, capacity: int
) -> DataFrame:
    """Hash-partition the pieces (whole sequences after the first pass) and pack each partition."""

    def pack_partition(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("draw", "ascending")])
        lengths = rows["length"].to_numpy()
        partition_id = rows["partition_id"][0].as_py()
        bins, offsets = best_fit(lengths, capacity)
        if first_partition_id:
            prev_sequence_ids, prev_bins = np.unique(
                rows["sequence_id"].to_numpy(), return_inverse=True
            )
            if len(prev_sequence_ids) <= bins.max():
                bins = prev_bins
                offsets = rows["offset"].to_numpy()
        bin_loads = np.bincount(bins, lengths)
        bound = lower_bound(lengths, capacity)
        return pa.table(
            {
                **{
                    name: rows[name]
                    for name in ("row", "length", "draw", "partition_id")
                },
                "sequence_id": (partition_id << SEQUENCE_BITS) + bins,
                "offset": offsets,
                "partition_sequences": np.full(len(rows), len(bin_loads)),
                "lower_bound": np.full(len(rows), bound),
                "exchanged": (bin_loads[bins] < capacity) & (len(bin_loads) > bound),
            }
        )

    bucket = F.pmod(
        F.xxhash64("sequence_id") if first_partition_id else F.xxhash64("draw", "copy"),
        F.lit(num_partitions),
    )
    partitioned = pending.withColumn("partition_id", first_partition_id + bucket).drop(
        "copy"
    )
    new_cols = {name: F.lit(None).cast("long") for name in PLACEMENT_COLUMNS} | {
        "exchanged": F.lit(None).cast("boolean")
    }
    partitioned = partitioned.repartition(
        get_partition_count(pending.sparkSession), "partition_id"
    )
    return partitioned.groupBy("partition_id").applyInArrow(
        pack_partition, partitioned.withColumns(new_cols).schema
    )
