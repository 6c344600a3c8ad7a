"""Tests for k-d tree sharding: balance, locality, slot assignment and the write/read round trip."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from closebell.llm import queries
from closebell.llm.sharding import with_shards, write_shards
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    collect_sorted_rows,
    read_sample_rows,
)
from tests.rows import values

pytestmark = pytest.mark.usefixtures("no_python_workers")


def assert_contiguous_slots(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_round_trips_through_balanced_shards_with_duplicates_colocated(
    spark, sample_dir, out
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    rows = collect_sorted_rows(queries.balanced_shards(spark, sample_dir, out))
    assert [(row["doc_id"], row["size"], row["text_crc32"]) for row in rows] == [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert_contiguous_slots(rows)
    shard_sizes = [
        sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(24)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= max(row["size"] for row in rows)
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )


def test_shards_match_reference_kd_tree_leaves(spark):
    rng, num_docs = random.Random(0), 300
    # Each axis spans the full coordinate range without ties, so scaling and hashing do not affect the result.
    axes = [
        rng.sample(
            [0, 65_535, *rng.sample(range(9, 65_530, 9), num_docs - 2)], num_docs
        )
        for _ in "xy"
    ]
    texts = ["t" * rng.randrange(500) for _ in range(num_docs)]

    def build_leaves(ids: list[int], num_shards: int) -> list[set[int]]:
        if num_shards == 1:
            return [set(ids)]
        widest_axis = max(
            axes, key=lambda axis: max(axis[n] for n in ids) - min(axis[n] for n in ids)
        )
        ids = sorted(ids, key=lambda n: widest_axis[n])
        offsets = [0, *accumulate(len(texts[n]) + 8 for n in ids)]
        split = min(
            range(len(offsets)),
            key=lambda i: abs(
                offsets[i] - offsets[-1] * (num_shards // 2) // num_shards
            ),
        )
        return build_leaves(ids[:split], num_shards // 2) + build_leaves(
            ids[split:], num_shards - num_shards // 2
        )

    sharded_df = with_shards(
        documents(spark, texts, x=axes[0], y=axes[1]), ["x", "y"], 7
    )
    assert not re.search(
        "Python|Arrow", sharded_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = collect_sorted_rows(sharded_df)
    actual = [
        {row["doc_id"] for row in rows if row["shard"] == shard} for shard in range(7)
    ]
    assert actual == build_leaves(list(range(num_docs)), 7)


def test_splits_grid_into_quadrants_along_widest_dimension(spark):
    grid_df = spark.range(256).selectExpr(
        "id as doc_id",
        "lpad(id, 12) as text",
        "id % 16 as x",
        "id div 16 as y",
        "1 as z",
    )
    by_shard = with_shards(grid_df, ["z", "x", "y"], target_bytes=64 * 20).groupBy(
        "shard"
    )
    bounds_df = by_shard.agg(
        F.array(F.min("x"), F.max("x"), F.min("y"), F.max("y")).alias("box")
    )
    assert values(bounds_df, "box") == [
        [0, 7, 0, 7],
        [0, 7, 8, 15],
        [8, 15, 0, 7],
        [8, 15, 8, 15],
    ]


def test_median_is_weighted_by_bytes(spark):
    docs_df = documents(spark, ["a" * 292, "b" * 92, "c" * 92, "d" * 92])
    assert values(with_shards(docs_df, ["doc_id"], 2), "doc_id", "shard") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_splits_skewed_duplicates_regardless_of_partitioning(spark):
    docs_df = spark.range(3000).selectExpr(
        "id as doc_id", "lpad(if(id % 2 = 0, 0, id), 12) as text", "'en' as lang"
    )
    rows, rerun_rows = (
        collect_sorted_rows(with_shards(docs_df.repartition(n), ["lang"], 3))
        for n in (2, 5)
    )
    assert rows == rerun_rows
    assert sorted(Counter(row["shard"] for row in rows).values()) == pytest.approx(
        [1000] * 3, abs=2
    )
    assert_contiguous_slots(rows)


def test_handles_edge_case_rows_and_empty_tables(spark, out):
    docs_df = make_edge_case_documents(spark, "shard", "slot", "part", "size", "keys")
    extreme_value = F.get(
        F.lit([math.nan, math.inf, -1e308, 1e308]), F.expr("int(doc_id % 4)")
    )
    rows = collect_sorted_rows(
        with_shards(docs_df, [extreme_value, F.lit(None).cast("string"), "size"], 5)
    )
    assert list(rows[0]) == [
        "doc_id",
        "text",
        "a.b",
        "part",
        "size",
        "keys",
        "shard",
        "slot",
    ]
    assert len(rows) == 12 and all(0 <= row["shard"] < 5 for row in rows)
    assert_contiguous_slots(rows)
    empty_df = with_shards(documents(spark, []), ["doc_id"], 24)
    assert [write_shards(empty_df, out).count() for _ in range(2)] == [0, 0]
    with pytest.raises(ValueError, match="number of shards"):
        with_shards(docs_df, ["doc_id"], 0)


@pytest.mark.parametrize("shared_id", ["null", "7"])
def test_splits_duplicates_with_same_id_across_shards(spark, shared_id):
    docs_df = spark.range(3000).selectExpr(
        f"if(id % 2 = 0, {shared_id}, id) as doc_id",
        "lpad(if(id % 2 = 0, 0, id), 12) as text",
        "'mine' as copy",
    )
    rows = collect_sorted_rows(with_shards(docs_df, ["copy"], 6))
    assert Counter(
        (row["doc_id"], row["text"], row["copy"]) for row in rows
    ) == Counter(map(tuple, docs_df.collect()))
    assert sorted(Counter(row["shard"] for row in rows).values()) == pytest.approx(
        [500] * 6, abs=2
    )
    assert_contiguous_slots(rows)
