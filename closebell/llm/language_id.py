"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.batches import (
    lengths_to_offsets,
    map_slices,
    map_texts,
    struct_array,
)
from closebell.llm.frames import text_or_empty, with_struct_fields

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 26
CHARACTERS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: sorted languages, their log priors, and per-language n-gram bucket log probabilities.

    Buckets unseen in every language are stored as 0; their actual log probability is in ``log_floors``. ``entropies``
    holds each language's mean negative log-likelihood per n-gram on its own training text, in nats.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    log_floors: np.ndarray
    entropies: np.ndarray
    order: int
    hash_bits: int


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    order: int = 3,
    hash_bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model by counting n-grams of 1 to ``order`` characters in ``text``, grouped by ``label_col``.

    Rows with a null label or text are ignored, and rows are not deduplicated. The model is broadcast for scoring, so
    this raises ValueError if languages times buckets exceeds ``MAX_MODEL_CELLS``. Lower ``hash_bits`` to fit more.
    """
    labelled = docs.filter(F.col(label_col).isNotNull() & F.col("text").isNotNull())
    labelled = labelled.select(
        F.col(label_col).cast("string").alias("label"), text_or_empty().alias("text")
    )
    max_languages = MAX_MODEL_CELLS >> hash_bits
    doc_counts = dict(labelled.groupBy("label").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} values of {label_col} do not fit a model with hash_bits={hash_bits}."
        )
    languages = sorted(doc_counts)

    def count_language_ngrams(batch: pa.RecordBatch, language: str) -> pa.RecordBatch:
        texts = batch["text"].filter(pc.equal(batch["label"], language))
        counts = np.zeros((1 << hash_bits) + 1, np.int64)
        for buckets, _, _ in _ngram_chunks(texts, order, hash_bits):
            counts += np.bincount(buckets.ravel(), minlength=len(counts))
        seen_buckets = np.flatnonzero(counts[:-1])
        return pa.record_batch(
            {
                "cell": (languages.index(language) << hash_bits) + seen_buckets,
                "n": counts[seen_buckets],
            }
        )

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.concat_batches(
            [
                count_language_ngrams(batch, language)
                for language in pc.unique(batch["label"]).to_pylist()
            ]
        )

    cells = (
        map_slices(labelled, "cell long, n long", count_ngrams)
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << hash_bits), np.float32)
    counts.ravel()[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    # Buckets unseen in every language carry no signal. Smoothing them would favour the language with the least text.
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    totals = smoothed.sum(axis=1, dtype=np.float64)
    counts[:, is_seen] = np.log(smoothed / totals[:, None])
    entropies = -(smoothed * counts[:, is_seen]).sum(axis=1, dtype=np.float64) / totals
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages,
        log_priors,
        counts,
        np.log(smoothing / totals),
        entropies,
        order,
        hash_bits,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    The posterior only compares the trained languages, so it is also high for unknown languages and gibberish. Detect
    those with ``surprise``: the text's cross-entropy minus the language's entropy, in nats per n-gram. It is near 0 for
    in-distribution text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken by language sort order. All rows are preserved, empty input gives empty output, and existing columns
    with the output names are replaced.
    """
    if not model.languages:
        return with_struct_fields(
            docs,
            F.expr(
                f"struct('{UNDETERMINED}' as lang_pred, 0D as score, 0D as surprise)"
            ),
        )
    # Append a row that counts unseen n-grams and a zero column for the sentinel bucket.
    weights = np.vstack([model.log_probabilities, ~model.log_probabilities.any(axis=0)])
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        np.pad(weights, ((0, 0), (0, 1)))
    )
    model = replace(model, log_probabilities=None)

    def predict(texts: pa.Array) -> pa.Array:
        sums = np.zeros((len(texts), len(model.languages) + 1))
        for buckets, text_slice, starts in _ngram_chunks(
            texts, model.order, model.hash_bits
        ):
            for i, weight_row in enumerate(broadcast_weights.value):
                sums[text_slice, i] += np.add.reduceat(
                    weight_row.take(buckets).sum(axis=0), starts, dtype=np.float64
                )
        log_joint = sums[:, :-1] + model.log_priors
        predicted = log_joint.argmax(axis=1)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        ngram_counts = sum(
            np.maximum(pc.utf8_length(texts).to_numpy() + 2 - lookback, 0)
            for lookback in range(model.order)
        )
        cross_entropy = (
            -(
                sums[np.arange(len(texts)), predicted]
                + sums[:, -1] * model.log_floors[predicted]
            )
            / ngram_counts
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return struct_array(
            lang_pred=pc.if_else(
                has_letter, pa.array(model.languages).take(predicted), UNDETERMINED
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
            surprise=cross_entropy - model.entropies[predicted],
        )

    return with_struct_fields(
        docs,
        map_texts(
            text_or_empty(), "lang_pred string, score double, surprise double", predict
        ),
    )


def _ngram_chunks(
    texts: pa.Array, order: int, hash_bits: int, chunk_size: int = CHARACTERS_PER_CHUNK
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield hashed n-grams in chunks of ``chunk_size`` characters, to bound array sizes for long texts.

    Each chunk is a tuple of the bucket matrix, the slice of texts that overlap the chunk, and their start offsets in
    it. The matrix has one row per n, holding the bucket of the n-gram that ends at each character. Texts are lowercased
    and padded with a space on both sides. N-grams that cross a text boundary go to a zero-weight sentinel bucket after
    the last regular one.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(list(map(len, padded)))
    joined = "".join(padded)
    for begin in range(0, len(joined), chunk_size):
        end = min(begin + chunk_size, len(joined))
        overlap = min(begin, order - 1)
        code_points = np.frombuffer(
            joined[begin - overlap : end].encode("utf-32-le"), "<u4"
        )
        text_slice = slice(
            np.searchsorted(offsets, begin, "right") - 1, np.searchsorted(offsets, end)
        )
        starts = offsets[text_slice] - begin
        buckets = np.empty((order, end - begin), np.intp)
        hashes = np.zeros_like(code_points)
        for lookback in range(order):
            hashes = (np.roll(hashes ^ (hashes >> 15), 1) + code_points) * np.uint32(
                0x9E3779B1
            )
            buckets[lookback] = hashes[overlap:] >> (32 - hash_bits)
            boundary_indices = (starts[:, None] + np.arange(lookback)).ravel()
            buckets[
                lookback,
                boundary_indices[
                    (boundary_indices >= 0) & (boundary_indices < end - begin)
                ],
            ] = (
                1 << hash_bits
            )
        yield buckets, text_slice, np.maximum(starts, 0)
