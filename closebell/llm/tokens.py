"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebell.llm.batches import (
    Words,
    binary_array,
    lengths_to_offsets,
    map_slices,
    raw_bytes,
    returnable_memory,
)
from closebell.llm.frames import text_or_empty

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 96 << 20
REMEMBERED_CHUNKS = 1_024
# Sample texts used to check whether a tokenizer encodes each word independently of its context.
SPACING_PROBES = ("one two", " One,  two.\n\nthree\t4 \r\n")

_NO_IDS = pa.array([], pa.large_binary())


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2_048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split the result every ``max_tokens`` tokens.

    Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text produces only the end id. Duplicate rows and rows with a null id are
    tokenized like any other, and extra columns are ignored. Empty input returns no rows. Each task holds all words of
    at least one text in memory.

    ``tokenizer_path`` is a JSON file in the ``tokenizers`` library format. It is read only on the driver.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder in one also preserves its word cache.
    state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        with returnable_memory():
            if "encoder" not in state.value:
                state.value["encoder"] = CachingEncoder(state.value["definition"])
            ids, offsets = state.value["encoder"].encode(batch["text"])
        return _split_into_pieces(
            batch["doc_id"],
            np.insert(ids, offsets[1:], end_id),
            np.diff(offsets) + 1,
            max_tokens,
        )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return map_slices(
        texts, "doc_id long, piece int, start long, length long, ids binary", tokenize
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, provided they do not depend on surrounding whitespace."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = all(
            self._ids(probe) == list(chain.from_iterable(map(self._ids, probe.split())))
            for probe in SPACING_PROBES
        )
        self.known = pa.table({"word": pa.array([], pa.large_string()), "ids": _NO_IDS})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if not self.by_word:
            encoded = [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))
        words = Words.of(texts)
        data, offsets = raw_bytes(self._recall(words.distinct).take(words.index))
        return np.frombuffer(data, ID_TYPE), offsets[words.offsets] // ID_TYPE.itemsize

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up the packed token ids of each word, encoding and caching any misses.

        A full cache evicts its newer half, since common words are seen early. Cached words stay in their original
        chunks, because combining the chunks for every slice would double their memory use.
        """
        if (
            self.known.nbytes > REMEMBERED_BYTES
            or self.known["word"].num_chunks > REMEMBERED_CHUNKS
        ):
            self.known = self.known[: len(self.known) // 2]
        input_indices = pc.index_in(self.known["word"], distinct_words)
        cached_ids = self.known["ids"].filter(input_indices.is_valid())
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = pa.concat_arrays(
            [
                _NO_IDS,
                *map(
                    self._packed_ids,
                    batched(new_words.to_numpy(zero_copy_only=False), 256),
                ),
            ]
        )
        if len(new_words):
            self.known = pa.concat_tables(
                [self.known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _packed_ids(self, words: tuple[str, ...]) -> pa.Array:
        encoded = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return binary_array(
            np.array(encoded.ids, ID_TYPE).tobytes(), offsets * ID_TYPE.itemsize
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids": binary_array(
                pa.py_buffer(ids), lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
    )
