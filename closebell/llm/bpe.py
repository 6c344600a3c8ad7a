"""Byte-level BPE encoding and decoding, with merges driven by an index of pair occurrences.

A conventional encoder searches for the best pair one word at a time. Here, each task concatenates the distinct words
of its partition and indexes the positions of every adjacent token pair that has a merge rule. Merges are applied in
ascending rank order, each to all of its positions at once, and newly formed pairs are indexed under their own ranks.
No shuffle is needed, and only the vocabulary is sent to the executors.
"""

import heapq
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.batches import (
    Words,
    binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    raw_bytes,
    slices,
)
from closebell.llm.frames import text_or_empty, with_struct_fields
from closebell.llm.pretokens import WordSplitter

MAX_INDEX_BYTES = 128 << 20
BYTES_PER_POSITION = 16
POSITIONS_PER_BATCH = 1 << 18
# Sentinel token values: a word boundary, and a position that has been merged into the token on its left.
GAP, ABSORBED = -1, -2
NO_RANK = -1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Row ``r`` of ``merges`` holds the left, right and merged ids for rank ``r``."""

    spellings: pa.Array
    byte_ids: np.ndarray
    added_ids: dict[bytes, int]
    merges: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` for unsupported settings that would change the ids."""
        config = json.loads(Path(path).read_text("utf-8"))
        if unsupported := list(_find_unsupported_features(config)):
            raise ValueError(
                f"{path} is not a plain byte-level BPE: it has {', '.join(unsupported)}"
            )
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

        # Reserve an extra empty entry at the end for all unknown ids.
        spellings = [b""] * (max((ids | added_ids).values()) + 2)
        for token, token_id in (ids | added_ids).items():
            spellings[token_id] = (
                bytes(map(alphabet.get, token))
                if alphabet.keys() >= set(token)
                else token.encode()
            )
        ranks = np.arange(len(merges))
        last_merge_rank = np.full(len(spellings), NO_RANK)
        np.maximum.at(last_merge_rank, merges[:, 2], ranks)
        if (last_merge_rank[merges[:, :2]] > ranks[:, None]).any():
            raise ValueError(
                f"{path} uses a token in a merge before the last merge that makes it"
            )

        keys = _pair_keys(merges[:, 0], merges[:, 1])
        order = np.argsort(keys)
        return cls(
            spellings=pa.array(spellings, pa.large_binary()),
            byte_ids=np.array([ids[character] for character in alphabet], np.int32),
            added_ids={
                token.encode(): token_id for token, token_id in added_ids.items()
            },
            merges=merges,
            sorted_pairs=np.append(keys[order], np.iinfo(np.int64).max),
            sorted_ranks=np.append(order, NO_RANK),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_RANK`` if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = self.sorted_pairs.searchsorted(keys)
        return np.where(
            self.sorted_pairs[indices] == keys, self.sorted_ranks[indices], NO_RANK
        )


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, max_index_bytes: int = MAX_INDEX_BYTES
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, matching the ``tokenizers`` library without special tokens.

    An added token that appears literally in a text maps to its id. No truncation or padding is applied. When identical
    pairs overlap, as in ``aaa``, the leftmost is merged. Each pair index covers as much of a partition as fits in
    ``max_index_bytes``, and at least one whole text; this limit does not affect the ids.

    Null and empty texts produce no ids, and invalid UTF-8 is treated as U+FFFD. All rows are preserved, including
    duplicates. Empty input gives empty output, and an existing ``ids`` column is overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter(vocabulary.added_ids)
        word_slices = (
            splitter.split(texts[chunk]) for texts in batches for chunk in slices(texts)
        )
        for slice_batch in _batch_slices(word_slices, max_index_bytes):
            yield from encode(slice_batch, vocabulary)

    return with_struct_fields(docs, F.struct(encode_udf(text_or_empty()).alias("ids")))


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` array, including added tokens, into a ``decoded`` text column.

    Invalid UTF-8, such as at the boundary of a truncated sequence, becomes U+FFFD. Null and unknown ids are skipped,
    and a null array decodes to an empty string. All rows are preserved, empty input gives empty output, and an
    existing ``decoded`` column is overwritten.
    """
    limit_arrow_batch_size(df.sparkSession)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decode(ids, vocabulary)

    return with_struct_fields(df, F.struct(decode_udf("ids").alias("decoded")))


def encode(word_slices: list[Words], vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """Yield the token ids for each slice of pre-tokenized texts. Each distinct word is encoded only once."""
    distinct = pa.concat_arrays(
        [words.distinct for words in word_slices]
    ).dictionary_encode()
    encoded_words = _merge_words(distinct.dictionary, vocabulary)
    word_indices = distinct.indices.to_numpy()
    for words, offset in zip(
        word_slices, lengths_to_offsets([len(words.distinct) for words in word_slices])
    ):
        ids_per_word = encoded_words.take(word_indices[offset:][words.index])
        yield pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )


def decode(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to a string."""
    tokens = ids.flatten().fill_null(-1).to_numpy()
    unk_id = len(vocabulary.spellings) - 1
    data, offsets = raw_bytes(
        vocabulary.spellings.take(
            np.where((tokens < 0) | (tokens > unk_id), unk_id, tokens)
        )
    )
    texts = binary_array(
        data,
        offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


class PairIndex:
    """Priority queue of pending merge ranks, each mapped to the positions where its token pair was seen."""

    def __init__(self) -> None:
        self.lists: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Index each position under its merge rank, skipping ``NO_RANK`` entries."""
        entries = np.sort((ranks << 32 | positions)[ranks != NO_RANK])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.lists:
                heapq.heappush(self.active_ranks, rank)
            self.lists.setdefault(rank, []).append(positions[start:stop])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest rank and its positions until the index is empty. Ranks may be added during iteration."""
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            yield rank, np.concatenate(self.lists.pop(rank), dtype=np.intp)


def _merge_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """BPE-encode each word. All tokens share one doubly linked list, and a merged token keeps the left position."""
    tokens = _initial_tokens(words, vocabulary)
    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    prev_pos, index = next_pos - 2, PairIndex()

    def index_pairs(positions: np.ndarray) -> None:
        index.add(
            vocabulary.ranks(tokens[positions], tokens[next_pos[positions]]), positions
        )

    for start in range(0, len(tokens) - 1, POSITIONS_PER_BATCH):
        index_pairs(np.arange(start, min(start + POSITIONS_PER_BATCH, len(tokens) - 1)))
    for rank, positions in index.drain():
        left_id, right_id, merged_id = vocabulary.merges[rank].tolist()
        # Drop stale positions whose pair was invalidated by a lower-rank merge.
        positions = positions[
            (tokens[positions] == left_id) & (tokens[next_pos[positions]] == right_id)
        ]
        if not len(positions):
            continue
        if left_id == right_id:
            positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
        right_positions = next_pos[positions]
        tokens[positions], tokens[right_positions] = merged_id, ABSORBED
        successors = next_pos[right_positions]
        next_pos[positions], prev_pos[successors] = successors, positions
        index_pairs(np.concatenate([prev_pos[positions], positions]))

    remaining = tokens[tokens != ABSORBED]
    boundaries = np.flatnonzero(remaining == GAP)
    return pa.ListArray.from_arrays(
        boundaries - np.arange(len(boundaries)), remaining[remaining != GAP]
    )


def _initial_tokens(words: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return one id per byte, or a single id for an added token, with a ``GAP`` before and after every word."""
    data, offsets = raw_bytes(words)
    tokens = vocabulary.byte_ids[np.frombuffer(data, np.uint8)]
    for word_idx in pc.indices_nonzero(
        pc.is_in(words, pa.array(vocabulary.added_ids, words.type))
    ).to_pylist():
        tokens[offsets[word_idx] : offsets[word_idx + 1]] = ABSORBED
        tokens[offsets[word_idx]] = vocabulary.added_ids[words[word_idx].as_py()]
    return np.insert(tokens, offsets, GAP)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, starting with the first. ``positions`` must be sorted."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(positions == np.roll(next_pos[positions], 1), 0, indices)
    )
    return positions[(indices - run_starts) % 2 == 0]


def _batch_slices(
    word_slices: Iterable[Words], max_bytes: int
) -> Iterator[list[Words]]:
    """Batch consecutive slices, flushing when the estimated size of their words and index reaches ``max_bytes``."""
    batch, n_bytes = [], 0
    for words in word_slices:
        batch.append(words)
        n_bytes += (
            words.index.nbytes
            + words.offsets.nbytes
            + BYTES_PER_POSITION * len(raw_bytes(words.distinct)[0])
        )
        if n_bytes >= max_bytes:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes represent themselves; the rest use code points from U+0100."""
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + invisible.index(byte) if byte in invisible else byte): byte
        for byte in range(256)
    }


def _find_unsupported_features(config: dict) -> Iterator[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model["type"] != "BPE" or not _byte_alphabet().keys() <= model["vocab"].keys():
        yield "no token for every byte"
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        yield "another way of splitting words"
    if config["normalizer"]:
        yield "a normalizer"
    yield from filter(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ):
        yield "added tokens that depend on their surroundings"
