"""Task-local suffix subtrees, built from word-level suffixes truncated to a fixed depth.

A subtree is stored as its sorted leaves. Adjacent leaves that share their first ``d`` words descend from the same node
at depth ``d``, so summing the counts over such a run gives the frequency of that node's phrase.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from closebell.llm.batches import (
    LOWERCASE_TABLE,
    ODD_MULTIPLIER,
    Words,
    binary_array,
    mix64,
    raw_bytes,
)

# Bytes that split a text into segments. Phrases never cross a segment boundary.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
PACKED_SCHEMA = "group int, lang string, prefix_words int, leaves binary, counts binary"
NODE_SCHEMA = "lang string, phrase string, n_words int, count long"

# Task memory needed to build a subtree: the number of copies of each suffix's text, and the overhead per word.
TEXT_COPIES, BYTES_PER_WORD = 3, 48

_IS_DELIMITER = bytes(byte in PHRASE_DELIMITERS for byte in range(256))
_WORD_BYTES = LOWERCASE_TABLE.translate(
    bytes.maketrans(PHRASE_DELIMITERS, b" " * len(PHRASE_DELIMITERS))
)


@dataclass(frozen=True)
class Suffixes:
    """Suffixes and their ``counts``. Row ``i`` of ``symbols`` encodes suffix ``i`` as indices into ``words``.

    Every word has a trailing space, and suffixes are padded with single spaces past the end of their segment.
    ``trees`` encodes each suffix's group, language and prefix length as one integer tree id.
    """

    langs: pa.Array
    words: pa.Array
    trees: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, depth: int) -> "Suffixes":
        """Extract the suffix starting at each word of the ``text`` column, without assigning groups."""
        data, offsets = raw_bytes(batch["text"])
        bounds = np.sort(
            np.append(
                offsets,
                np.flatnonzero(
                    np.frombuffer(data.to_pybytes().translate(_IS_DELIMITER), bool)
                ),
            )
        )
        segments = Words.of(binary_array(data, bounds), _WORD_BYTES)
        remaining = np.repeat(segments.offsets[1:], segments.lengths) - np.arange(
            len(segments.index)
        )
        shifted = [
            np.where(remaining > i, np.roll(segments.index, -i), len(segments.distinct))
            for i in range(depth)
        ]
        word_bytes, word_offsets = raw_bytes(
            pa.concat_arrays(
                [segments.distinct, pa.array([""], segments.distinct.type)]
            )
        )
        delimited = np.insert(
            np.frombuffer(word_bytes, np.uint8), word_offsets[1:], ord(" ")
        )
        langs = batch["lang"].dictionary_encode()
        row_indices = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
        return cls(
            langs=langs.dictionary,
            words=binary_array(delimited, word_offsets + np.arange(len(word_offsets))),
            trees=np.repeat(langs.indices.to_numpy()[row_indices], segments.lengths),
            symbols=np.column_stack(shifted),
            counts=np.ones(len(remaining), np.int64),
        )

    @classmethod
    def unpack(cls, batch: pa.RecordBatch, depth: int) -> "Suffixes":
        """Deserialize rows produced by ``pack``, which may come from any number of tasks."""
        data, _ = raw_bytes(batch["leaves"])
        word_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1
        words = binary_array(data, np.append(0, word_ends)).dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        counts, offsets = raw_bytes(batch["counts"])
        lang, group, prefix_words = (
            np.repeat(values.to_numpy(), np.diff(offsets) // 8)
            for values in (langs.indices, batch["group"], batch["prefix_words"])
        )
        symbols = words.indices.to_numpy().reshape(-1, depth)
        suffixes = cls(
            langs.dictionary,
            words.dictionary,
            lang,
            symbols,
            np.frombuffer(counts, np.int64),
        )
        return suffixes.in_groups(group, prefix_words)

    @property
    def depth(self) -> int:
        """The maximum suffix length, in words."""
        return self.symbols.shape[1]

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield the hash of every suffix's language and first n words, for n from 1 to ``depth``."""
        hashes = _hash_values(self.langs)[self.trees % len(self.langs)]
        word_hashes = _hash_values(self.words)
        for symbols in self.symbols.T:
            hashes = mix64(hashes * ODD_MULTIPLIER + word_hashes[symbols])
            yield hashes

    def memory(self) -> np.ndarray:
        """Estimate the memory, in bytes, that each suffix needs while its subtree is built."""
        word_sizes = (
            TEXT_COPIES * pc.binary_length(self.words).to_numpy() + BYTES_PER_WORD
        )
        return sum(word_sizes[symbols] for symbols in self.symbols.T)

    def in_groups(self, group: np.ndarray, prefix_words: np.ndarray) -> "Suffixes":
        """Tag each suffix with its group and the length of the prefix used to assign that group."""
        tree_offsets = (group.astype(np.int64) * (self.depth + 1) + prefix_words) * len(
            self.langs
        )
        return replace(self, trees=tree_offsets + self.trees)

    def as_leaves(self) -> "Suffixes":
        """Sort the suffixes by tree and words, merging duplicates into one leaf and summing their counts."""
        keys = self.trees
        for symbols in self.symbols.T:
            if (int(keys.max(initial=0)) + 1) * len(self.words) >= 1 << 63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * len(self.words) + symbols
        order = np.argsort(keys)
        run_starts = np.flatnonzero(_run_boundaries(keys[order]))
        leaf_indices = order[run_starts]
        counts = np.add.reduceat(self.counts[order], run_starts)
        return replace(
            self,
            trees=self.trees[leaf_indices],
            symbols=self.symbols.take(leaf_indices, axis=0),
            counts=counts,
        )

    def pack(self) -> pa.RecordBatch:
        """Serialize the leaves into one ``PACKED_SCHEMA`` row per tree to avoid the overhead of a Spark row per leaf."""
        bounds = np.append(np.flatnonzero(_run_boundaries(self.trees)), len(self.trees))
        group, prefix_words, lang = self._parts(self.trees[bounds[:-1]])
        data, offsets = raw_bytes(self.words.take(self.symbols.ravel()))
        return pa.record_batch(
            {
                "group": group.astype(np.int32),
                "lang": self.langs.take(lang),
                "prefix_words": prefix_words.astype(np.int32),
                "leaves": binary_array(data, offsets[bounds * self.depth]).cast(
                    pa.binary()
                ),
                "counts": binary_array(self.counts, bounds * 8).cast(pa.binary()),
            }
        )

    def nodes(self, min_count: int) -> Iterator[pa.RecordBatch]:
        """Yield one ``NODE_SCHEMA`` batch per depth, with each node's count summed over its leaves.

        A node shallower than its subtree's prefix also has leaves in other groups, so its partial count is always
        emitted. All other nodes have complete counts and are emitted only if they reach ``min_count``.
        """
        is_boundary = _run_boundaries(self.trees)
        is_word = pc.binary_length(self.words).to_numpy() > 1
        for n_words in range(self.depth + 1):
            if n_words:
                is_boundary |= _run_boundaries(self.symbols[:, n_words - 1])
            run_starts = np.flatnonzero(is_boundary)
            totals = np.add.reduceat(self.counts, run_starts)
            _, prefix_words, lang = self._parts(self.trees[run_starts])
            selected = np.flatnonzero((totals >= min_count) | (n_words < prefix_words))
            selected = selected[
                is_word[self.symbols[run_starts[selected], :n_words]].all(axis=1)
            ]
            data, offsets = raw_bytes(
                self.words.take(self.symbols[run_starts[selected], :n_words].ravel())
            )
            phrases = binary_array(
                data, offsets[np.arange(len(selected) + 1) * n_words]
            ).cast(pa.string())
            yield pa.record_batch(
                {
                    "lang": self.langs.take(lang[selected]),
                    "phrase": pc.ascii_rtrim(phrases, " "),
                    "n_words": np.full(len(selected), n_words, np.int32),
                    "count": totals[selected],
                }
            )

    def _parts(self, tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode tree ids into group, prefix length and language index."""
        group_and_prefix, lang = np.divmod(tree_ids, len(self.langs))
        return *np.divmod(group_and_prefix, self.depth + 1), lang


def _hash_values(values: pa.Array) -> np.ndarray:
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values. Values must be non-negative."""
    return np.diff(values, prepend=-1) != 0
