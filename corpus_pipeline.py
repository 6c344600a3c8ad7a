"""Convert raw documents to token sequences: filter by language and quality, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output. All but the last preserve their input columns, even when an operator
adds columns with the same names. Empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.decontamination import with_contamination
from closebell.llm.language_id import UNDETERMINED, fit_language_model, with_language
from closebell.llm.packing import assemble_sequences
from closebell.llm.quality_rules import with_rule_verdicts
from closebell.llm.queries import (
    document_pieces,
    held_out,
    packing_plan,
    read_documents,
    read_table,
)
from closebell.llm.simhash import drop_near_duplicates
from closebell.session import resolve_output_dir
from closebell.sources.commits import (
    get_current_export_path,
    list_live_commits,
    write_commit,
)

MIN_LANGUAGE_SCORE = 0.65
# Excess surprisal in nats per n-gram, relative to the language's own texts.
MAX_LANGUAGE_SURPRISE = 3.0


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Null texts, texts without letters, gibberish and other languages are dropped. A null ``lang`` only excludes a
    document from classifier training.
    """
    model = fit_language_model(docs.filter(~held_out(4)))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    is_in_distribution = F.col("surprise") <= MAX_LANGUAGE_SURPRISE
    return _apply_filter(
        docs, lambda df: with_language(df, model), is_confident & is_in_distribution
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts are rejected as too short."""
    return _apply_filter(docs, with_rule_verdicts, F.col("kept"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest document id. Rows with a null id are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_filter(
        docs, lambda df: with_contamination(df, benchmark), ~F.col("contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk of each input row, with its sequence and offset. Null text yields only EOS."""
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    Each stage's output is materialized under the stage name and read back. A rerun with the same ``output_dir`` skips
    completed stages, so use a new directory for different input.
    """
    out = resolve_output_dir(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = _read_or_compute(
            spark, f"{out}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def write_training_data(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline and apply its packing plan, writing each sequence's token ids to ``sequences``."""
    out, (last_filter, _) = resolve_output_dir(spark, output_dir), STAGES[-2]
    plan = run(spark, sf_dir, out).select("doc_id", "piece", "sequence_id", "offset")
    chunks = document_pieces(
        spark.read.parquet(get_current_export_path(spark, f"{out}/{last_filter}"))
    )
    return _read_or_compute(
        spark,
        f"{out}/sequences",
        lambda: assemble_sequences(chunks.join(plan, ["doc_id", "piece"])),
    )


def _read_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the committed output at ``path``, computing and writing it first if no commit exists."""
    if not list_live_commits(spark, path):
        write_commit(
            spark, compute().write.format("parquet").option("compression", "zstd"), path
        )
    return spark.read.parquet(get_current_export_path(spark, path))


def _apply_filter(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter by ``condition``, nesting the input in a struct so columns added by ``annotate`` cannot overwrite it."""
    return (
        annotate(docs.select("doc_id", "text", F.struct("*").alias("document")))
        .filter(condition)
        .select("document.*")
    )
