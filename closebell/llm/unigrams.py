"""Exact corpus word counts, and a unigram model with add-one smoothing used as a baseline for other scores."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.batches import (
    LOWERCASE_TABLE,
    Words,
    lengths_to_offsets,
    map_slices,
    map_texts,
    struct_array,
)
from closebell.llm.frames import columns_except, text_or_empty
from closebell.session import materialize_with_shuffle_cleanup

BASELINE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")
COMMON_WORD_BYTES = 32


def tokens_of(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, lowercase A to Z, and append an end token to each text."""
    return Words.of(texts, LOWERCASE_TABLE).with_end_token()


def count_words(
    docs: DataFrame, tokenize: Callable[[pa.Array], Words] = tokens_of
) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count``. Counts are pre-aggregated before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize(batch["text"])
        return pa.record_batch(
            {
                "word": words.distinct.cast(pa.string()),
                "count": np.bincount(words.index),
            }
        )

    partial_counts = map_slices(
        docs.select(text_or_empty().alias("text")),
        "word string, count long",
        count_batch,
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def unigram_baseline(
    docs: DataFrame, train_docs: DataFrame, max_common_words: int = 1 << 21
) -> DataFrame:
    """Replace ``text`` with its exact score under an add-one smoothed unigram model fitted on ``train_docs``.

    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the text's ``n_tokens`` tokens, of which ``n_known`` have a
    training count c above 0. N is ``train_tokens`` and V is the vocabulary size. A null text is treated as empty and
    has only its end token. All rows are preserved, including duplicates, and existing output columns are overwritten.

    Short words with a relative frequency of at least 1 / ``max_common_words`` are broadcast, which caps the broadcast
    at ``max_common_words`` entries. This removes the hot keys from the join that looks up counts for all other words.
    """
    counts = materialize_with_shuffle_cleanup(count_words(train_docs))
    total, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    is_common = (F.col("count") >= total / max_common_words) & (
        F.octet_length("word") <= COMMON_WORD_BYTES
    )
    common_words = docs.sparkSession.sparkContext.broadcast(
        counts.filter(is_common).toArrow().combine_chunks()
    )

    def compute_token_stats(texts: pa.Array) -> pa.Array:
        tokens = tokens_of(texts)
        words = tokens.distinct.cast(pa.string())
        word_counts = common_words.value["count"].take(
            pc.index_in(words, common_words.value["word"].combine_chunks())
        )
        word_counts = word_counts.fill_null(0).to_numpy()
        is_rare = (word_counts == 0)[tokens.index]
        return struct_array(
            n_tokens=tokens.lengths,
            log_counts=tokens.total(np.log10(word_counts + 1)[tokens.index]),
            rare=pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[tokens.offsets],
                words.take(tokens.index[is_rare]),
            ),
        )

    token_stats = map_texts(
        text_or_empty(),
        "n_tokens long, log_counts double, rare array<string>",
        compute_token_stats,
    )
    passthrough = F.struct(
        *columns_except(docs, "text", *BASELINE_COLUMNS),
        F.lit(total).cast("long").alias("train_tokens")
    )
    rows = docs.select(passthrough.alias("carried"), token_stats.alias("tally"))
    # After materialization, the file name and row index form a unique key, even for duplicate rows.
    row_id = F.struct(
        F.xxhash64("_metadata.file_name").alias("file"), "_metadata.row_index"
    )
    rows = materialize_with_shuffle_cleanup(rows).select(
        "carried", "tally.*", F.inline(F.array(row_id))
    )
    rare_counts = rows.select(
        "file", "row_index", F.explode("rare").alias("word")
    ).join(counts, "word", "left")
    rare_counts = rare_counts.groupBy("file", "row_index").agg(
        F.count_if(F.col("count").isNull()).alias("unknown"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    return rows.join(rare_counts, ["file", "row_index"], "left").select(
        "carried.*",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        (
            log_counts - F.col("n_tokens") * float(np.log10(total + vocab_size + 1))
        ).alias("base_score"),
    )
