"""Exact phrase counts from a vertically partitioned word-level suffix tree, as in ERA (Mansour et al., 2011).

Corpus scans estimate the memory needed by the suffixes under each word prefix, and any prefix over the memory budget is
extended by one word. The prefixes are then bin-packed into groups that fit the budget. Each group builds its
depth-truncated subtrees independently and derives the counts from their leaf totals.

Unlike an alphabet, the vocabulary is too large to enumerate, so prefixes are sized and extended in hash buckets
(cells), with a few cells per memory budget.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.batches import SLICE_BYTES, lengths_to_offsets, map_slices
from closebell.llm.frames import text_or_empty
from closebell.llm.suffixes import (
    BYTES_PER_WORD,
    NODE_SCHEMA,
    PACKED_SCHEMA,
    TEXT_COPIES,
    Suffixes,
)
from closebell.session import materialize, get_partition_count

NO_LANGUAGE = "und"
GROUP_BYTES = 128 << 20
GROUPS_PER_TASK = 4
CELLS_PER_BUDGET = 4
# Only the partitioning plan is collected and broadcast. At 12 bytes per cell, this caps it at 192 MB.
MAX_CELLS = 1 << 24
TYPICAL_WORD_BYTES = 6


@dataclass(frozen=True)
class PrefixCells:
    """The top levels of the suffix tree. Cell 0 is the root; a split cell buckets its suffixes by one more word."""

    first_child: np.ndarray
    children: np.ndarray

    def extended(self, cell_ids: np.ndarray, fanouts: np.ndarray) -> "PrefixCells":
        """Return a copy with each cell in ``cell_ids`` split into the number of children given by ``fanouts``."""
        if len(self.children) + fanouts.sum() > MAX_CELLS:
            raise ValueError(
                f"The corpus needs over {MAX_CELLS} prefix cells; give each group more memory"
            )
        tree = PrefixCells(
            *(
                np.pad(values, (0, fanouts.sum()))
                for values in (self.first_child, self.children)
            )
        )
        tree.first_child[cell_ids], tree.children[cell_ids] = (
            len(self.children) + lengths_to_offsets(fanouts)[:-1],
            fanouts,
        )
        return tree

    def locate(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's leaf cell and the number of prefix words used to reach it."""
        cell_ids, prefix_lengths = np.zeros((2, len(suffixes.counts)), np.int64)
        for hashes in suffixes.prefix_hashes():
            active = np.flatnonzero(self.children[cell_ids])
            if not len(active):
                break
            hash32 = (hashes[active] >> 32).view(np.int64)
            cell_ids[active] = self.first_child[cell_ids[active]] + (
                hash32 * self.children[cell_ids[active]] >> 32
            )
            prefix_lengths[active] += 1
        return cell_ids, prefix_lengths


def phrase_counts(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Count each ``phrase`` of up to ``max_words`` words per ``lang``, keeping those with ``count`` >= ``min_count``.

    ASCII letters are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, then into words on spaces
    and tabs. All occurrences within a segment are counted, including overlapping ones. The empty phrase (``n_words`` 0)
    holds the language's total word count. ``group_bytes`` is the memory budget per group and does not affect results.

    Null texts are treated as empty, null languages default to ``und``, and duplicate rows are all counted. Other
    columns are ignored. Input with no words gives empty output. Each text's words must fit in one task's memory.
    """
    if min(max_words, min_count, group_bytes) < 1:
        raise ValueError(
            "The phrase length, the least count and the memory of a group must be positive"
        )
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
        text_or_empty().alias("text"),
    )
    cells, groups = plan_groups(texts, max_words, group_bytes)

    def assign_groups(batch: pa.RecordBatch) -> pa.RecordBatch:
        suffixes = Suffixes.of(batch, max_words)
        cell_ids, prefix_lengths = cells.locate(suffixes)
        return suffixes.in_groups(groups[cell_ids], prefix_lengths).as_leaves().pack()

    def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_suffix_batches(batches, max_words, group_bytes).nodes(
            min_count
        )

    num_partitions = max(
        get_partition_count(spark), int(groups.max()) // GROUPS_PER_TASK + 1
    )
    partitioned = map_slices(
        texts, PACKED_SCHEMA, assign_groups, SLICE_BYTES
    ).repartitionById(num_partitions, "group")
    partial_counts = partitioned.groupBy("group").applyInArrow(
        build_subtrees, NODE_SCHEMA
    )
    counts = partial_counts.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    return materialize(
        counts.filter((F.col("count") >= min_count) | (F.col("n_words") == 0))
    )


def plan_groups(
    texts: DataFrame, depth: int, group_bytes: int
) -> tuple[PrefixCells, np.ndarray]:
    """Return the prefix cells and each cell's group ID, using smaller groups if tasks would otherwise be idle."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_bytes = (
        text_bytes * depth * (TEXT_COPIES + BYTES_PER_WORD // TYPICAL_WORD_BYTES)
    )
    budget = max(
        min(
            group_bytes,
            estimated_bytes // (2 * get_partition_count(texts.sparkSession)),
        ),
        1,
    )
    cells = PrefixCells(*np.zeros((2, 1), np.int32))
    weights = np.array([estimated_bytes])
    for prefix_length in range(1, depth + 1):
        oversized = np.flatnonzero(weights > budget)
        if not len(oversized):
            break
        fanouts = CELLS_PER_BUDGET * -(-weights[oversized] // budget)
        cells = cells.extended(oversized, fanouts)
        if prefix_length < depth:
            weights = estimate_cell_memory(texts, cells, depth)
        else:
            # At full depth each prefix is a single leaf regardless of frequency, and hashing distributes leaves evenly.
            weights = np.append(
                weights, np.repeat(weights[oversized] // fanouts, fanouts)
            )
            weights[oversized] = 0
    return cells, pack_cells(weights, budget)


def estimate_cell_memory(
    texts: DataFrame, cells: PrefixCells, depth: int
) -> np.ndarray:
    """Estimate the memory needed by each cell's suffixes in a single scan of the texts."""

    def estimate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        suffixes = Suffixes.of(batch, depth)
        encoded_cells = pa.array(cells.locate(suffixes)[0]).dictionary_encode()
        weights = np.bincount(
            encoded_cells.indices.to_numpy(), suffixes.memory()
        ).astype(np.int64)
        return pa.record_batch({"cell": encoded_cells.dictionary, "weight": weights})

    partial_weights = map_slices(
        texts, "cell long, weight long", estimate_batch, SLICE_BYTES
    )
    totals = (
        partial_weights.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(len(cells.children), np.int64)
    weights[totals["cell"].to_numpy()] = totals["weight"].to_numpy()
    return weights


def pack_cells(weights: np.ndarray, budget: int) -> np.ndarray:
    """Pack cells into groups of capacity ``budget`` using next-fit decreasing, and return each cell's group ID."""
    order = np.argsort(-weights, kind="stable")
    prefix_sums = lengths_to_offsets(weights[order])
    groups = np.empty(len(weights), np.int32)
    start = group = 0
    while start < len(order):
        stop = max(
            np.searchsorted(prefix_sums, prefix_sums[start] + budget, "right") - 1,
            start + 1,
        )
        groups[order[start:stop]] = group
        start, group = stop, group + 1
    return groups


def _merge_suffix_batches(
    batches: Iterator[pa.RecordBatch], depth: int, group_bytes: int
) -> Suffixes:
    """Merge one group's leaves. Frequent leaves recur across batches, so the buffer is compacted as it fills."""
    buffer, pending_bytes = [], 0
    for batch in batches:
        if pending_bytes > group_bytes:
            buffer = [
                Suffixes.unpack(pa.concat_batches(buffer), depth)
                .as_leaves()
                .pack()
                .cast(batch.schema)
            ]
            pending_bytes = 0
        buffer.append(batch)
        pending_bytes += TEXT_COPIES * batch[
            "leaves"
        ].nbytes + BYTES_PER_WORD * depth * (batch["counts"].nbytes // 8)
    return Suffixes.unpack(pa.concat_batches(buffer), depth).as_leaves()
