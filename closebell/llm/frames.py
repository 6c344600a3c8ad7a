"""DataFrame and Column helpers shared by the corpus operators. None of them runs Python on the executors."""

import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.skew import join_skewed
from closebell.session import materialize, get_partition_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Make text safe to decode by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_literal(values: Iterable[int], element_type: str = "bigint") -> Column:
    """Build a non-empty integer array from a single literal, keeping query planning cheap for long arrays."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def column(name: str) -> Column:
    """Reference a top-level column by name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, given in lowercase. As in Spark, column name case is ignored."""
    return [column(name) for name in df.columns if name.lower() not in names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is expanded with a generator so that a downstream filter on a field cannot make Spark recompute it.
    """
    expanded = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, *df.select(expanded).columns), expanded)


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``df``, which may be arbitrarily skewed, to a lookup table with one row per join key.

    Each row is salted with a hash of ``salt_cols``. Lookup rows are replicated only for the salts that occur with their
    key: once for a rare key, and enough times to spread a hot key across all tasks.
    """
    salted = df.withColumn(
        "salt",
        F.pmod(F.xxhash64(*salt_cols), F.lit(2 * get_partition_count(df.sparkSession))),
    )
    replicated = (
        salted.select(*join_keys, "salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "salt"], "left").drop("salt")


def with_duplicate_index(
    df: DataFrame, key_col: str, hot_key_threshold: int
) -> DataFrame:
    """Add ``copy``: a unique id for rows whose key occurs more than ``hot_key_threshold`` times, and null otherwise.

    A content hash sends all duplicates of a row to the same task. Spark's hashes skip nulls, so including ``copy``
    spreads out hot keys without moving other rows. The ids depend on input order and are materialized to keep them
    stable across task retries. ``key_col`` must not contain nulls.
    """
    hot_keys = materialize(
        df.groupBy(key_col)
        .count()
        .filter(F.col("count") > hot_key_threshold)
        .select(key_col)
    )
    null_index = F.lit(None).cast("long")
    if hot_keys.isEmpty():
        return df.withColumn("copy", null_index)
    hot_rows = join_skewed(df, hot_keys, key_col, "left_semi").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    return (
        join_skewed(df, hot_keys, key_col, "left_anti")
        .withColumn("copy", null_index)
        .unionByName(materialize(hot_rows))
    )


def with_positions(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the group size as ``width``.

    To avoid sorting a whole group in one task, rows are range-partitioned, numbered within each partition, and offset
    by the group's row count in earlier partitions. A unique tiebreaker id lets even duplicate rows span partitions.
    Ids are materialized immediately to keep them stable across task retries. Group keys must not be null.
    """
    sort_cols = [*group_keys, *order_by, "number"]
    row_id = F.monotonically_increasing_id()
    partitioned = (
        materialize(df.withColumn("number", row_id))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    numbered = materialize(
        partitioned.withColumns({"range": F.spark_partition_id(), "number": row_id})
    )
    partition_sizes = numbered.groupBy(*group_keys, "range").agg(
        F.count("*").alias("size"), F.max("number").alias("last_number")
    )
    window = Window.partitionBy(*group_keys)
    end_offsets = partition_sizes.withColumns(
        {
            "end": F.sum("size").over(window.orderBy("range")),
            "width": F.sum("size").over(window),
        }
    )
    joined = numbered.join(end_offsets, [*group_keys, "range"])
    return joined.selectExpr(
        *df.columns, "end - 1 - (last_number - number) as position", "width"
    )


def bounded_sample(df: DataFrame, key_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, choosing those with the lowest hash of ``key_cols``.

    Rows are prefiltered on the hash, so the final top-k task sees about twice ``max_rows`` regardless of input size.
    """
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit("sample"), *key_cols), 11
    ) / float(1 << 53)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(uniform_hash < fraction)
        .orderBy(uniform_hash, *key_cols)
        .limit(max_rows)
    )
