"""Near-duplicate detection with SimHash (Charikar, 2002), using a pivot distance table to find candidate pairs.

The table holds the Hamming distance from every distinct fingerprint to each pivot. By the triangle inequality, the
difference between two rows in any coordinate is a lower bound on the distance between their fingerprints. This prunes
nearly all pairs, and the remaining candidates are verified exactly.

The pivots go from all zeros to all ones, one bit at a time, which also allows partitioning the table without missing a
pair. A differing bit changes only one delta between adjacent coordinates. If the deltas are divided into k + 1 bands,
two rows within k bits therefore match on at least one band and share that band's cell. Oversized cells are split again
on the unused deltas until every cell fits ``cell_capacity``.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.batches import map_texts
from closebell.llm.components import connected_components, spanning_stars
from closebell.llm.frames import array_literal, salted_left_join, with_struct_fields
from closebell.operators.skew import join_skewed
from closebell.session import materialize, get_partition_count

BITS = 64
SEED = 42
# Pivot j has its lowest j bits set. The last pivot is all ones, which is -1 as a signed long.
PIVOTS = (*((1 << n_bits) - 1 for n_bits in range(BITS)), -1)
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a signed long. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A to Z are lowercased, and every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null texts and texts without words hash to 0.
    """

    def hash_text(encoded: bytes) -> bytes:
        words = encoded.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
        bit_counts = np.zeros(BITS, np.int64)
        n_shingles = 0
        while digests := b"".join(islice(hashes, SHINGLES_AT_ONCE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
            n_shingles = n_shingles + len(bits)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_texts(F.coalesce(text, F.lit("")), "long", hash_batch)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_capacity: int = 1_024,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null texts and texts without words have
    fingerprint 0 and are clustered like any other. Rows with a null id are dropped, duplicate rows are preserved, and
    columns other than ``doc_id`` and ``text`` are ignored. Empty input returns no rows. Each task holds all words of
    one text in memory.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    fingerprints = valid_docs.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints), max_distance, cell_capacity)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, cell_capacity: int = 1_024
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    Each fingerprint is deduplicated to its smallest id before the search, so any number of copies costs a single row.
    If one id is the smallest for several fingerprints, their clusters are merged.
    """
    if not 0 <= max_distance < cell_capacity.bit_length():
        raise ValueError(
            "max_distance must not be negative, and cell_capacity must be at least 2 ** max_distance."
        )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("long").alias("node")
        )
    )
    distances = F.transform(
        array_literal(PIVOTS),
        lambda pivot: F.bit_count(pivot.bitwiseXOR(F.col("fingerprint"))),
    )
    table = distinct.withColumn("distances", distances.cast("array<tinyint>"))
    roots = connected_components(
        _links(_partition_into_cells(table, max_distance, cell_capacity), max_distance)
    )
    clusters = distinct.join(roots, "node", "left")
    clusters = clusters.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    members = salted_left_join(
        fingerprints.select("doc_id", "fingerprint"),
        clusters,
        ["fingerprint"],
        ["doc_id"],
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per cluster: the document with the smallest id, with all its columns.

    If several rows share that id, one whose text belongs to the cluster is kept. Partial aggregation reduces them
    within each task first, so an id may have any number of rows. Rows with a null id are dropped, and empty input
    returns no rows.
    """
    root_fingerprint = F.min(
        F.when(F.col("doc_id") == F.col("component_id"), F.col("fingerprint"))
    ).alias("leading")
    ids = (
        cluster_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(root_fingerprint, F.count("*").alias("n"))
    )
    # Most ids are unique and the root of their cluster. Excluding them keeps the join small and leaves few texts to rank.
    duplicate_ids = materialize(
        ids.filter((F.col("n") > 1) | F.isnull("leading")).drop("n")
    )
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("document")
    )
    unique_docs = join_skewed(rows, duplicate_ids, "doc_id", "left_anti").select(
        "document.*"
    )
    repeated_roots = duplicate_ids.dropna()
    if repeated_roots.isEmpty():
        return unique_docs
    simhash = fingerprint(F.col("document.text"), shingle_words).alias("own")
    candidates = with_struct_fields(
        join_skewed(rows, repeated_roots, "doc_id"), F.struct(simhash)
    ).filter(F.col("own") == F.col("leading"))
    deduped = candidates.groupBy("doc_id").agg(
        F.min_by("document", F.xxhash64(F.to_json("document"))).alias("document")
    )
    return unique_docs.union(deduped.select("document.*"))


def _partition_into_cells(
    table: DataFrame, max_distance: int, capacity: int
) -> DataFrame:
    """Replicate rows into cells of at most ``capacity`` rows, so that every pair within ``max_distance`` shares a cell.

    The loop terminates because a cell with f unused deltas holds at most 2 ** f distinct fingerprints.
    """
    pending = table.withColumns(
        {"cell": F.lit(0).cast("long"), "unused": array_literal(range(BITS), "int")}
    )
    completed = []
    while True:
        split = materialize(
            pending.select(*table.columns, F.inline(_subcells(max_distance + 1)))
        )
        oversized = materialize(
            split.groupBy("cell")
            .count()
            .filter(F.col("count") > capacity)
            .select("cell")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, split).drop("unused")
        completed.append(join_skewed(split, oversized, "cell", "left_anti"))
        pending = join_skewed(split, oversized, "cell", "left_semi")


def _subcells(n_bands: int) -> Column:
    """Divide the unused deltas into bands, and return each band's cell hash and the delta positions still unused."""
    distances = F.col("distances")

    def build_subcell(band: int) -> Column:
        band_bits = F.filter("unused", lambda _, i: i % n_bands == band)
        cell = F.xxhash64(
            "cell",
            F.lit(band),
            F.transform(band_bits, lambda bit: distances[bit + 1] - distances[bit]),
        )
        return F.struct(
            cell.alias("cell"),
            F.filter("unused", lambda _, i: i % n_bands != band).alias("unused"),
        )

    return F.array(*map(build_subcell, range(n_bands)))


def _links(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting all near duplicates in each cell. A dense cell yields one edge per row, not per pair."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            cell = rows["cell"].to_numpy()
            nodes = rows["node"].to_numpy()
            carryover = [rows[np.searchsorted(cell, cell[-1]) :]]
            coordinates = (
                rows["distances"].flatten().to_numpy().reshape(-1, len(PIVOTS)).T.copy()
            )
            fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
            node = parent = nodes[:0]
            for left, right in _candidate_pairs(cell, coordinates, max_distance):
                is_match = (
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= max_distance
                )
                node = np.append(node, nodes[left[is_match]])
                parent = np.append(parent, nodes[right[is_match]])
                if len(node) > 8 * len(rows):
                    node, parent = spanning_stars(node, parent)
            yield pa.record_batch(
                list(spanning_stars(node, parent)), names=["node", "parent"]
            )

    partitioned = cells.repartition(get_partition_count(cells.sparkSession), "cell")
    return partitioned.sortWithinPartitions("cell", F.col("distances")[0]).mapInArrow(
        find_edges, "node long, parent long"
    )


def _candidate_pairs(
    cell: np.ndarray, coordinates: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a cell and differ by at most ``max_distance`` in every coordinate.

    Rows must be sorted by cell and first coordinate, so that a row's candidates immediately follow it.
    """
    active = np.arange(len(cell))
    for offset in range(1, len(cell)):
        active = active[active + offset < len(cell)]
        in_range = (
            coordinates[0, active + offset] - coordinates[0, active] <= max_distance
        )
        active = left = active[in_range & (cell[active + offset] == cell[active])]
        if not len(active):
            return
        # Prune most pairs with a few widely spaced pivots before comparing all pivots.
        for pivots in (coordinates[8::16], coordinates):
            left = left[
                np.abs(pivots[:, left] - pivots[:, left + offset]).max(axis=0)
                <= max_distance
            ]
        yield left, left + offset
