"""Joins and rankings for skewed data, where one stock or team has a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.series import with_pushdown_barrier
from closebell.session import FORCE_SKEW_SPLITS, get_partition_count


def join_skewed(
    df: DataFrame, agg_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame with an aggregate that has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its keys and is not reshuffled, which would leave the hot key in a single task.
    Passing a join key through a generator hides that partitioning from Spark. A small aggregate is still broadcast.

    Also forces skew join optimization even if it adds a downstream shuffle, unless the session already sets that option.
    """
    if df.sparkSession.conf.get(FORCE_SKEW_SPLITS, None) is None:
        df.sparkSession.conf.set(FORCE_SKEW_SPLITS, "true")
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(with_pushdown_barrier(agg_df, keys[0], F.col(keys[0])), keys, how)


def salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_col: str,
    lane_size: int,
    census: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``lane``, so each (key, salt) has about ``lane_size`` left rows and all matching right rows.

    Intended for joins with high fan-out. AQE detects skew by input size, so it misses a team with many accounts or a
    stock with many models: the input is small, but each row has many matches. The number of salt buckets scales with
    each key's left row count, so right rows are replicated only for hot keys. If ``left`` is expensive to compute,
    pass a cheap superset as ``census`` to count instead.
    """
    sizing_df = left if census is None else census
    bucket_counts = sizing_df.groupBy(key).agg(
        F.ceil(F.count("*") / lane_size).alias("lanes")
    )
    salted = join_skewed(left, bucket_counts, key).withColumn(
        "lane", F.pmod(F.xxhash64(id_col), "lanes")
    )
    replicated = join_skewed(right, bucket_counts, key).withColumn(
        "lane", F.expr("explode(sequence(0L, lanes - 1))")
    )
    partitions = get_partition_count(left.sparkSession)
    return salted.drop("lanes").repartition(partitions, key, "lane"), replicated.drop(
        "lanes"
    ).repartition(partitions, key, "lane")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, id_col: str, lane_size: int
) -> DataFrame:
    """Inner join on ``key``, using salting to spread the output of hot keys evenly across tasks."""
    salted, replicated = salt_join_inputs(left, right, key, id_col, lane_size)
    return salted.join(replicated, [key, "lane"]).drop("lane")


def with_distributed_row_number(
    df: DataFrame, keys: Sequence[str], bucket: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number (``place``) and row count (``places``) per key, without sorting a whole key in one task.

    ``bucket`` must be a coarse, non-null value that is non-decreasing along ``order_by``. Rows are ranked within their
    bucket, then offset by the total size of the preceding buckets.
    """
    # Breaking ties by the whole row makes both uses of the ranking need the same columns, so Spark reuses the shuffle.
    rank_window = Window.partitionBy(*keys, "band").orderBy(
        *order_by, F.struct(*df.columns)
    )
    ranked = df.withColumn("band", bucket).withColumn(
        "place", F.row_number().over(rank_window)
    )
    key_window = Window.partitionBy(*keys).orderBy("band")
    bucket_sizes = ranked.groupBy(*keys, "band").agg(F.max("place").alias("size"))
    offsets = bucket_sizes.withColumns(
        {
            "ahead": F.sum("size").over(key_window) - F.col("size"),
            "places": F.sum("size").over(
                key_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    numbered = ranked.join(offsets, [*keys, "band"]).withColumn(
        "place", F.expr("int(ahead + place)")
    )
    return numbered.drop("band", "size", "ahead")
