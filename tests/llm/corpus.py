"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "ÄÖ İß ǅ Σ 日本語 😀 e\u0301 \u0301x",
    "no\u00a0break\u2003em\x1cfile\x85next\x00nul",
    "12 + 34 = 46",
    "x" * 50_000,
    "echo " * 40_000,
]


def generate_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate random text with Zipf-like word frequencies. The vocabulary depends only on ``alphabet``."""
    vocabulary_rng = random.Random(alphabet)
    vocabulary = [
        "".join(vocabulary_rng.choices(alphabet, k=vocabulary_rng.randint(3, 8)))
        for _ in range(500)
    ]
    return " ".join(
        random.Random(seed).choices(
            vocabulary, [1 / (rank + 5) for rank in range(500)], k=num_words
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def table(spark: SparkSession, **columns: pa.Array | list) -> DataFrame:
    """Create a DataFrame with three partitions from the given columns."""
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    **columns: pa.Array | list,
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return table(spark, doc_id=ids, text=pa.array(texts, pa.string()), **columns)


def make_edge_case_documents(spark: SparkSession, *conflicting_cols: str) -> DataFrame:
    """Build edge-case documents with a duplicate row, a null ID and column names that collide with an operator's."""
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "one", "one"], [*range(len(EDGE_CASE_TEXTS)), 3, None]
    )
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in ("a.b", *conflicting_cols))
    )


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[dict]:
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["doc_id"]])
        .to_pylist()
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()
