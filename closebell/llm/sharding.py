"""Size-balanced sharding with a k-d tree over document metadata, using only built-in SQL functions.

The tree is built level by level from a narrow table of sizes and sort keys. Only its nodes, two per shard, are held on
the driver. The documents are then routed through the tree and shuffled once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from closebell.llm.frames import (
    array_literal,
    let,
    columns_except,
    with_duplicate_index,
    with_struct_fields,
)
from closebell.session import materialize, get_partition_count
from closebell.sources.commits import write_commit

ROW_OVERHEAD_BYTES = 8
MAX_SHARDS = 1 << 20
PART_BYTES = 128 << 20
# Sort key layout, from the most significant bits: coordinate, text hash, id hash. The hashes break ties, so a split can
# fall between equal coordinates, and identical texts are separated only as a last resort.
COORDINATE_BITS, TEXT_BITS, ID_BITS = 16, 26, 20
HISTOGRAM_BITS = 14
HOT_ID_ROW_THRESHOLD = 64


@dataclass
class ShardTreeNode:
    """A k-d tree node covering ``shards`` consecutive shards, starting at ``first``.

    Keys below ``cut`` go to the child at index ``left``, and all others go to ``left + 1``.
    """

    first: int
    shards: int
    dimension: int = 0
    cut: int = 0
    left: int = -1


def document_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text length (0 if null) plus a fixed overhead for the id."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def with_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    num_shards: int | None = None,
    target_bytes: int = 1 << 30,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, a contiguous index in the shard's deterministic pseudo-random order.

    If ``num_shards`` is omitted, it is chosen to keep the mean shard size within ``target_bytes``. Each node splits on
    the dimension where it spans the largest fraction of the global range, dividing its bytes in proportion to the
    shards on each side: at the weighted median, or offset from it for an odd shard count. Numeric dimensions are
    ordered by value and other types by hash, with null or non-finite values first.

    Documents with identical text and dimensions share a shard, unless their total size exceeds both ``tolerance`` of a
    shard and twice the largest document, in which case they can be split by id. When more than ``HOT_ID_ROW_THRESHOLD``
    rows share an id or have a null id, input order breaks the tie. All rows are preserved, and duplicates get distinct
    slots. With too few documents some shards are empty, and empty input gives empty output. Existing columns with the
    output names are replaced.
    """
    df = docs.select(
        F.struct(*columns_except(docs, "shard", "slot")).alias("document"),
        _coordinates(docs, dimensions).alias("coordinates"),
        document_size().alias("size"),
        F.xxhash64("doc_id").alias("identity"),
    )
    df = with_duplicate_index(df, "identity", HOT_ID_ROW_THRESHOLD)
    keys = _sort_keys()
    slot_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit("slot"), "document.doc_id", "document.text", "copy"), 1
    )
    points = materialize(df.select(keys.alias("keys"), "size", slot_hash.alias("draw")))
    total_bytes, max_doc_bytes = (
        value or 0 for value in points.agg(F.sum("size"), F.max("size")).first()
    )
    num_shards = (
        max(1, math.ceil(total_bytes / target_bytes))
        if num_shards is None
        else num_shards
    )
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(
            f"The number of shards must be between 1 and {MAX_SHARDS}, not {num_shards}."
        )
    tree = _build_shard_tree(
        points,
        len(dimensions),
        num_shards,
        max(2 * max_doc_bytes, tolerance * total_bytes / num_shards),
    )

    # Assign slots per sub-partition, so that each task only has to sort part of a shard.
    parts_per_shard = max(
        math.ceil(get_partition_count(docs.sparkSession) / num_shards),
        math.ceil(total_bytes / num_shards / PART_BYTES),
    )

    def assign_partition(keys: Column, slot_hash: Column) -> Column:
        shard = array_literal((node.first for node in tree), "int")[
            let(keys, lambda row_keys: _find_leaf(tree, row_keys))
        ]
        part = F.shiftright(F.shiftright(slot_hash, 31) * parts_per_shard, 32)
        return F.struct(
            shard.alias("shard"), part.alias("part"), slot_hash.alias("draw")
        )

    part_counts = (
        with_struct_fields(points, assign_partition(F.col("keys"), F.col("draw")))
        .groupBy("shard", "part")
        .count()
    )
    part_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("part")
    ) - F.col("count")
    partitioned = df.select(
        "document", F.inline(F.array(assign_partition(keys, slot_hash)))
    ).repartition(num_shards * parts_per_shard, "shard", "part")
    ranked = partitioned.withColumn(
        "rank", F.row_number().over(Window.partitionBy("shard", "part").orderBy("draw"))
    )
    with_offsets = ranked.join(
        part_counts.select("shard", "part", part_offset.alias("ahead")),
        ["shard", "part"],
        "left",
    )
    return with_offsets.select(
        "document.*", "shard", (F.col("ahead") + F.col("rank") - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new commit under ``path``, and return the written data.

    ``get_current_export_path`` resolves to the last complete commit, so reruns are safe even after a partial write.
    """
    writer = (
        sharded.sortWithinPartitions("shard", "slot")
        .write.format("parquet")
        .partitionBy("shard")
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(
        write_commit(sharded.sparkSession, writer, path)
    )


def _coordinates(docs: DataFrame, dimensions: Sequence[Column | str]) -> Column:
    """Return one integer coordinate per dimension, min-max scaled over the whole table."""
    columns = [
        F.col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    # Halve the values so that the difference between two finite doubles cannot overflow.
    numeric_cols = [
        (
            F.when(F.abs(col.cast("double")) < math.inf, col.cast("double") / 2)
            if isinstance(field.dataType, NumericType)
            else F.when(col.isNotNull(), F.hash(col).cast("double"))
        )
        for col, field in zip(columns, docs.select(*columns).schema)
    ]
    ranges = docs.agg(
        *(F.array(F.min(col), F.max(col)) for col in numeric_cols)
    ).first()

    def quantize(col: Column, low: float | None, high: float | None) -> Column:
        fraction = (
            F.lit(0.0)
            if low == high
            else F.coalesce((col - low) / (high - low), F.lit(0.0))
        )
        return F.floor(fraction * ((1 << COORDINATE_BITS) - 1))

    return F.array(
        *(quantize(col, *bounds) for col, bounds in zip(numeric_cols, ranges))
    )


def _sort_keys() -> Column:
    """Build one sort key for each of the ``coordinates`` of a ``document``."""
    tiebreaker = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64("document.text"), 64 - TEXT_BITS), ID_BITS
    )
    tiebreaker += F.shiftrightunsigned(
        F.xxhash64("document.doc_id", "copy"), 64 - ID_BITS
    )
    return let(
        tiebreaker,
        lambda low_bits: F.transform(
            "coordinates",
            lambda coord: F.shiftleft(coord, TEXT_BITS + ID_BITS) + low_bits,
        ),
    )


def _find_leaf(tree: Sequence[ShardTreeNode], keys: Column) -> Column:
    """Return the index of the leaf node for a row with the given sort keys."""
    left = array_literal((node.left for node in tree), "int")
    split_dims = array_literal((node.dimension for node in tree), "int")
    split_keys = array_literal(node.cut for node in tree)

    def descend(node: Column, _: Column) -> Column:
        child = left[node] + (keys[split_dims[node]] >= split_keys[node]).cast("int")
        return F.when(left[node] < 0, node).otherwise(child)

    return F.aggregate(
        F.array_repeat(F.lit(0), tree[0].shards.bit_length()), F.lit(0), descend
    )


def _build_shard_tree(
    points: DataFrame, num_dims: int, num_shards: int, max_unsplit_bytes: float
) -> list[ShardTreeNode]:
    """Build the k-d tree, splitting one whole level at a time until every non-empty leaf is a single shard."""
    tree, keys = [ShardTreeNode(0, num_shards)], F.col("keys")
    extents = F.array(
        *(
            F.array(F.min(keys[dimension]), F.max(keys[dimension]))
            for dimension in range(num_dims)
        )
    )
    for _ in range((num_shards - 1).bit_length()):
        routed = with_struct_fields(
            points, F.struct(_find_leaf(tree, keys).alias("node"))
        )
        searches = {}
        for node_id, weight, ranges in (
            routed.groupBy("node").agg(F.sum("size"), extents).collect()
        ):
            if (node := tree[node_id]).shards > 1:
                widths = [
                    (high >> (TEXT_BITS + ID_BITS)) - (low >> (TEXT_BITS + ID_BITS))
                    for low, high in ranges
                ]
                node.dimension = widths.index(max(widths))
                searches[node_id] = (
                    *ranges[node.dimension],
                    weight * (node.shards // 2) // node.shards,
                )
        key = keys[
            array_literal((node.dimension for node in tree), "int")[F.col("node")]
        ]
        split_keys = _find_weighted_splits(
            routed.select("node", key.alias("key"), "size"), searches, max_unsplit_bytes
        )
        for node_id, split_key in sorted(split_keys.items()):
            node, half = tree[node_id], tree[node_id].shards // 2
            node.cut, node.left = split_key, len(tree)
            tree += [
                ShardTreeNode(node.first, half),
                ShardTreeNode(node.first + half, node.shards - half),
            ]
    return tree


def _find_weighted_splits(
    df: DataFrame, searches: dict[int, tuple[int, int, int]], max_unsplit_bytes: float
) -> dict[int, int]:
    """Find each node's split key, such that the total weight of the rows below it is closest to a target.

    ``searches`` maps each node to its minimum and maximum candidate keys and the target weight within that range. Each
    pass builds a weighted histogram of the range and narrows it to the bucket where the running sum crosses the target.
    """
    split_keys = {}
    while searches:
        lookup = [
            searches.get(node_id, (1, 0, 0)) for node_id in range(max(searches) + 1)
        ]
        lookup = [
            (low, high, target, _bucket_bits(low, high)) for low, high, target in lookup
        ]
        low, high, target, shift = (
            F.get(array_literal(values), F.col("node")) for values in zip(*lookup)
        )
        bucket = F.call_function("shiftright", F.col("key"), shift.cast("int"))
        histogram = df.filter(F.col("key").between(low, high)).groupBy(
            "node", bucket.alias("bucket")
        )
        histogram = histogram.agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("weight"),
        )
        preceding_weight = F.sum("weight").over(
            Window.partitionBy("node").orderBy("bucket")
        ) - F.col("weight")
        candidates = histogram.select(
            "node", "low", "high", "weight", (target - preceding_weight).alias("rest")
        )
        searches = {}
        for node_id, min_key, max_key, weight, remaining in candidates.filter(
            "rest >= 0 AND rest < weight"
        ).collect():
            if min_key == max_key or (
                min_key >> ID_BITS == max_key >> ID_BITS and weight <= max_unsplit_bytes
            ):
                split_keys[node_id] = (
                    min_key if 2 * remaining <= weight else max_key + 1
                )
            else:
                searches[node_id] = (min_key, max_key, remaining)
    return split_keys


def _bucket_bits(low: int, high: int) -> int:
    """Return how many low key bits to drop when bucketing this range. Id bits are used only once one text remains."""
    varying_bits = (low ^ high).bit_length()
    return max(varying_bits - HISTOGRAM_BITS, ID_BITS if varying_bits > ID_BITS else 0)
