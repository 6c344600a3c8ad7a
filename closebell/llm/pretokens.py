"""Vectorized pre-tokenization for byte-level BPE: split a batch of texts into the words within which merges apply.

A word is an English contraction suffix; a run of letters, of digits or of other symbols, with an optional leading
space; or a run of whitespace. A whitespace run followed by text excludes its last character.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from closebell.llm.batches import Words, binary_array, raw_bytes

# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Each character class is identified by a representative character.
LETTER, DIGIT, MARK, BLANK = KINDS = b"a1!\n"


class WordSplitter:
    """Splits texts into words. Each of the ``added_tokens`` is kept as a single word wherever it occurs."""

    def __init__(self, added_tokens: Iterable[bytes]) -> None:
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self.added = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self.known_kinds = np.zeros(0x110000, np.uint8)
        self._kinds(np.arange(128))

    def split(self, texts: pa.Array) -> Words:
        """Split non-null texts into words, as bytes. Concatenating the words reproduces the original texts."""
        buffer, offsets = raw_bytes(texts)
        data = np.frombuffer(buffer, np.uint8)
        added_spans = list(self._added_spans(buffer, offsets))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = is_start[np.array(added_spans, int).ravel()] = True

        is_char_start = data & 0xC0 != 0x80
        lead_bytes = data[is_char_start]
        char_classes = self.known_kinds[:256].take(lead_bytes)
        non_ascii = data[data >= 0x80].tobytes().decode().encode("utf-32-le")
        char_classes[lead_bytes >= 0x80] = self._kinds(
            np.frombuffer(non_ascii, np.uint32)
        )
        is_start[:-1][is_char_start] = _word_starts(
            lead_bytes, char_classes, is_start[:-1][is_char_start]
        )
        for start, stop in added_spans:
            is_start[start + 1 : stop] = False

        starts = np.flatnonzero(is_start)
        words = binary_array(buffer, starts).dictionary_encode()
        return Words(
            words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
        )

    def _added_spans(
        self, buffer: pa.Buffer, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self.added and self.added.search(buffer):
            for start, stop in pairwise(offsets.tolist()):
                yield from (
                    match.span() for match in self.added.finditer(buffer, start, stop)
                )

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point according to the ``tokenizers`` library.

        Unicode tables differ between libraries by thousands of letters, so each new character is classified by checking
        which class ``tokenizers`` groups it with in a single word. The result is cached.
        """
        for code_point in np.unique(
            code_points[self.known_kinds[code_points] == 0]
        ).tolist():
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            self.known_kinds[code_point] = next(
                kind for kind in KINDS if len(split(chr(kind) + chr(code_point))) == 1
            )
        return self.known_kinds[code_points]


def _word_starts(
    lead_bytes: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of characters that start a word. ``is_boundary`` marks text starts and added-token boundaries."""
    is_whitespace = char_classes == BLANK
    ends_whitespace = is_whitespace & ~np.roll(is_whitespace | is_boundary, -1)
    follows_space = np.roll(ends_whitespace & (lead_bytes == ord(" ")), 1)
    is_start = np.append(
        is_boundary
        | ends_whitespace
        | ((char_classes != np.roll(char_classes, 1)) & ~follows_space),
        True,
    )

    apostrophes = np.flatnonzero(is_start[:-1] & (lead_bytes == ord("'")))
    masked_bytes = np.append(lead_bytes * ~is_boundary, np.uint8(0))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[masked_bytes[matches + offset] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[:-1]
