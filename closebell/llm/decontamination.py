"""Benchmark contamination detection by fuzzy matching on word-level edit distance.

Benchmark items and document windows of the same width are hashed to CGK keys. Pairs that share a key are verified with
the exact edit distance.

Item keys are stored in a table, so the benchmark can be any size. Only two size-bounded membership filters (sieves) are
broadcast. A single corpus scan uses them to extract candidates: passages whose windows may share a key with an item.
Candidates are deduplicated by key set before joining to the key table. Documents without candidates are never shuffled.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.batches import (
    STRIP_PUNCTUATION_TABLE,
    Words,
    ngram_hashes,
    lengths_to_offsets,
    map_slices,
    map_texts,
    raw_bytes,
    returnable_memory,
    struct_array,
)
from closebell.llm.cgk import KeyScheme, hashes_to_symbols
from closebell.llm.frames import (
    columns_except,
    salted_left_join,
    text_or_empty,
    with_struct_fields,
)
from closebell.llm.sieve import Sieve
from closebell.session import materialize

CANDIDATES_TYPE = "array<struct<signature:binary,keys:array<bigint>,first:int,last:int,start:int,passage:string>>"
CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"signature": pa.binary(), "keys": pa.list_(pa.int64())}
        | dict.fromkeys(("first", "last", "start"), pa.int32())
        | {"passage": pa.string()}
    )
)
# Scripts written without spaces, and the Unicode blocks for typographic, CJK and full-width punctuation.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
)
# Window widths in words, growing by about 25% per step. Each item uses the largest width that fits within it.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 40, 50, 60)
MAX_SEGMENT_WORDS = 74
WINDOWS_PER_BATCH = 256
# Keep batches and tasks small: an item's keys are a few hundred times larger than the item itself.
ITEM_BYTES_AT_ONCE = 16 << 10
ITEM_WORDS_PER_TASK = 100_000
# All windows of a candidate start within one section of this many words.
CANDIDATE_SECTION_WORDS = 256


@dataclass(frozen=True)
class MatchSettings:
    """Edit distance threshold and recall target for fuzzy matching.

    A passage matches if its word-level edit distance to the item is at most ``edit_percent`` percent of the item length.
    ``recall`` is the detection rate at the maximum allowed distance, whether the edits are insertions, substitutions or
    deletions, and whether they are random, evenly spaced or clustered. Exact matches are always found.

    ``sieve_bytes`` limits the size of each broadcast sieve. An undersized sieve does not reduce recall, but its false
    positives cause more windows to be embedded and more keys to be joined.
    """

    edit_percent: int = 20
    recall: float = 0.95
    key_coordinates: int = 4
    sieve_bytes: int = 64 << 20

    def max_edits(self, word_count: int) -> int:
        """Return the maximum number of edits allowed for ``word_count`` words."""
        return word_count * self.edit_percent // 100


@dataclass(frozen=True)
class BenchmarkIndex:
    """Materialized tables of numbered ``items`` and their ``keys``, plus the sieves and metadata for a corpus scan."""

    items: DataFrame
    keys: DataFrame
    pair_sieve: Sieve
    key_sieve: Sieve
    schemes: dict[int, KeyScheme]
    longest_item: int


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    keep_text: bool = True,
) -> DataFrame:
    """Search each full ``text`` for ``benchmark`` items (``item_id``, ``text``); add ``matches`` and ``contaminated``.

    Matching ignores case and punctuation. In scripts without spaces, each character counts as a word. Each match holds
    the ``item_id``, the minimum ``edits`` found, and the first passage at that distance as the zero-based range from
    ``start_word`` to ``end_word`` (exclusive). Items of any length are searched; use ``item_words`` to filter out those
    short enough to match by chance.

    Null and empty texts never match. Items with a null id or no words are ignored, and items with identical texts are
    all reported. All rows of ``docs`` are preserved, empty input gives empty output, and existing columns with the
    output names are replaced. Each task holds the words of at least one full text in memory.

    Scanned rows are materialized to the shared folder. If ``keep_text`` is false, ``text`` is dropped before the write.
    """
    index = index_benchmark(benchmark, settings)
    document = F.struct(
        *columns_except(
            docs, "matches", "contaminated", *([] if keep_text else ["text"])
        )
    )
    row_id = F.monotonically_increasing_id().alias("row")
    scanned = materialize(
        docs.select(
            document.alias("document"),
            _find_candidates(index, settings).alias("suspects"),
            row_id,
        )
    )
    matches = _match_candidates(
        scanned.select("row", F.inline("suspects")), index, settings
    )

    clean_docs = scanned.filter("suspects is null").select("document")
    candidate_docs = (
        scanned.filter("suspects is not null")
        .join(matches, "row", "left")
        .select("document", "matches")
    )
    all_docs = clean_docs.unionByName(candidate_docs, allowMissingColumns=True)
    return all_docs.select(
        "document.*",
        F.coalesce("matches", F.array()).alias("matches"),
        F.isnotnull("matches").alias("contaminated"),
    )


def index_benchmark(
    benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> BenchmarkIndex:
    """Index the distinct items that have an id and at least one word, without collecting them to the driver."""

    def extract_item_features(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        normalized_texts = [
            _join_words(words, start, stop) for start, stop in pairwise(words.offsets)
        ]
        widths = [
            list({width for width, _ in _item_segments(length)})
            for length in words.lengths.tolist()
        ]
        _, bigrams = ngram_hashes(words.hashes(), 2)
        item_bigrams = bigrams[words.positions() > 0].view(np.int64)
        return struct_array(
            text=pa.array(normalized_texts, pa.string()),
            item_words=words.lengths.astype(np.int32),
            widths=pa.array(widths, pa.list_(pa.int32())),
            pairs=pa.ListArray.from_arrays(
                lengths_to_offsets(np.maximum(words.lengths - 1, 0)), item_bigrams
            ),
        )

    distinct_items = (
        benchmark.filter("item_id is not null")
        .select("item_id", text_or_empty().alias("text"))
        .distinct()
    )
    features = map_texts(
        F.col("text"),
        "text string, item_words int, widths array<int>, pairs array<bigint>",
        extract_item_features,
    )
    items = with_struct_fields(distinct_items, features).filter("item_words > 0")
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    all_widths = F.array_distinct(F.flatten(F.collect_set("widths")))
    widths, max_words, total_words = items.agg(
        all_widths, F.max("item_words"), F.sum("item_words")
    ).first()
    max_edits = _max_edits_by_width(settings)
    schemes = {
        width: _cached_key_scheme(
            width, max_edits[width], settings.key_coordinates, settings.recall
        )
        for width in widths
    }

    repartitioned = items.select("item", "text").repartition(
        (total_words or 0) // ITEM_WORDS_PER_TASK + 1
    )
    keys = materialize(
        map_slices(
            repartitioned,
            "key long, item long",
            lambda batch: _build_item_keys(batch, schemes),
            ITEM_BYTES_AT_ONCE,
        )
    )
    pair_sieve = Sieve.of(
        items.select(F.explode("pairs").alias("pair")), "pair", settings.sieve_bytes
    )
    return BenchmarkIndex(
        items,
        keys,
        pair_sieve,
        Sieve.of(keys, "key", settings.sieve_bytes),
        schemes,
        max_words or 0,
    )


def closest_passage(item: Sequence, text: Sequence) -> tuple[int, int, int]:
    """Return ``(edits, start, end)`` for the first passage of ``text`` with the minimum edit distance to ``item``."""
    edits, end = _best_match_end(item, text)
    return edits, end - _best_match_end(item[::-1], text[:end][::-1])[1], end


def _best_match_end(item: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match, using Myers' (1999) bit-parallel search.

    ``vertical_pos`` and ``vertical_neg`` are bit vectors of the +1 and -1 deltas down a column of the distance matrix.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    edits = len(item)
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        edits += (horizontal_pos >> last_bit & 1) - (horizontal_neg >> last_bit & 1)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        if edits < best[0]:
            best = (edits, end)
    return best


def _find_candidates(index: BenchmarkIndex, settings: MatchSettings) -> Column:
    """Return a column with each text's candidate passages, or null if it has none.

    A candidate holds the ``keys`` that pass the sieve, their ``signature``, and the word offsets of the ``first`` and
    ``last`` windows with such a key. Its ``passage`` begins at word ``start`` and is long enough to cover any match.
    """
    broadcast_index = index.keys.sparkSession.sparkContext.broadcast(
        (index.pair_sieve, index.key_sieve, index.schemes)
    )
    max_edits = _max_edits_by_width(settings)
    context_words = 2 * index.longest_item

    def extract_candidates(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        candidates = defaultdict(list)
        for (text_index, _), (first, last, keys) in _prefilter_keys(
            words, max_edits, *broadcast_index.value
        ).items():
            offset, end = words.offsets[text_index : text_index + 2]
            start = max(first - context_words, 0)
            passage = _join_words(
                words, offset + start, min(offset + last + context_words, end)
            )
            candidates[text_index].append(
                (
                    hashlib.sha256(keys).digest(),
                    keys.view(np.int64),
                    first,
                    last,
                    start,
                    passage,
                )
            )
        return pa.array(map(candidates.get, range(len(texts))), CANDIDATES_ARROW_TYPE)

    def scan(texts: pa.Array) -> pa.Array:
        with returnable_memory():
            return extract_candidates(texts)

    return map_texts(text_or_empty(), CANDIDATES_TYPE, scan)


def _prefilter_keys(
    words: Words,
    max_edits: dict[int, int],
    pair_sieve: Sieve,
    key_sieve: Sieve,
    schemes: dict[int, KeyScheme],
) -> dict[tuple[int, int], tuple[int, int, np.ndarray]]:
    """Group the window keys that pass the sieves by text and by section of ``CANDIDATE_SECTION_WORDS`` words.

    Each value holds the word offsets of the first and last windows with a passing key, and the distinct passing keys.
    """
    hashes, bigrams = ngram_hashes(words.hashes(), 2)
    symbols = hashes_to_symbols(hashes)
    is_bigram_hit = np.zeros(len(bigrams), bool)
    candidates = {}
    is_bigram_hit[pair_sieve.passing(bigrams)] = True
    cumulative_hits = lengths_to_offsets(is_bigram_hit)
    for width, scheme in schemes.items():
        for text_indices, starts, windows in _candidate_windows(
            symbols, words.offsets, cumulative_hits, width, max_edits[width]
        ):
            keys = scheme.keys(windows).ravel()
            starts = starts - words.offsets[text_indices]
            key_indices = key_sieve.passing(keys)
            keys = keys[key_indices]
            window_indices = key_indices % len(windows)
            sections = (text_indices << 32 | starts // CANDIDATE_SECTION_WORDS)[
                window_indices
            ]
            for section in np.unique(sections).tolist():
                in_section = sections == section
                section_key = divmod(section, 1 << 32)
                min_start = int(starts[window_indices[in_section].min()])
                max_start = int(starts[window_indices[in_section].max()])
                first, last, existing_keys = candidates.get(
                    section_key, (min_start, max_start, keys[:0])
                )
                candidates[section_key] = (
                    min(first, min_start),
                    max(last, max_start),
                    np.union1d(existing_keys, keys[in_section]),
                )
    return candidates


def _match_candidates(
    candidates: DataFrame, index: BenchmarkIndex, settings: MatchSettings
) -> DataFrame:
    """Return ``matches`` per matched ``row``: items that share a key with a candidate and meet the edit threshold."""
    candidate_keys = (
        candidates.select("signature", "keys")
        .distinct()
        .select("signature", F.explode("keys").alias("key"))
    )
    key_matches = (
        candidate_keys.join(index.keys, "key").select("signature", "item").distinct()
    )
    candidate_items = key_matches.join(
        index.items.select("item", "item_id", "item_words", "text"), "item"
    )
    pairs = salted_left_join(
        candidates.drop("keys"), candidate_items, ["signature"], ["row"]
    ).filter("item is not null")

    @F.arrow_udf("edits int, start_word int, end_word int")
    def verify_pairs(
        items: pa.Array,
        passages: pa.Array,
        starts: pa.Array,
        first_offsets: pa.Array,
        last_offsets: pa.Array,
    ) -> pa.Array:
        results = map(
            _verify_candidate,
            *(
                values.to_pylist()
                for values in (items, passages, starts, first_offsets, last_offsets)
            ),
        )
        edits, start, end = np.array(list(results), np.int32).reshape(-1, 3).T
        return struct_array(edits=edits, start_word=start, end_word=end)

    scored_pairs = with_struct_fields(
        pairs, verify_pairs("text", "passage", "start", "first", "last")
    )
    matched_pairs = scored_pairs.filter(
        100 * F.col("edits").cast("long") <= settings.edit_percent * F.col("item_words")
    )
    match = F.struct(
        F.col("item_id").cast("long").alias("item_id"),
        "edits",
        "start_word",
        "end_word",
        "item_words",
    )
    best_matches = matched_pairs.groupBy("row", "item").agg(F.min(match).alias("match"))
    return best_matches.groupBy("row").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )


def _verify_candidate(
    item: str, passage: str, start: int, first: int, last: int
) -> tuple[int, int, int]:
    """Return ``(edits, start, end)`` for the best match within two item lengths of a candidate's windows."""
    item_tokens = item.split(" ")
    search_start = max(first - 2 * len(item_tokens), start)
    search_end = last + 2 * len(item_tokens)
    edits, match_start, match_end = closest_passage(
        item_tokens, passage.split(" ")[search_start - start : search_end - start]
    )
    return edits, search_start + match_start, search_start + match_end


_cached_key_scheme = cache(KeyScheme.calibrate)


def _max_edits_by_width(settings: MatchSettings) -> dict[int, int]:
    """Map each window width to the edits allowed in the longest segment that uses it."""
    return {
        width: settings.max_edits(next_width - 1)
        for width, next_width in pairwise([*WINDOW_WIDTHS, MAX_SEGMENT_WORDS + 1])
    }


def _words(texts: pa.Array) -> Words:
    # Both patterns only match UTF-8 characters of three or more bytes, so skip them if the batch has no such lead byte.
    if np.frombuffer(raw_bytes(texts)[0], np.uint8).max(initial=0) >= 0xE0:
        texts = pc.replace_substring_regex(
            pc.replace_substring_regex(texts, UNICODE_PUNCTUATION_PATTERN, " "),
            UNSPACED_SCRIPT_PATTERN,
            r" \0 ",
        )
    return Words.of(pc.utf8_lower(texts), STRIP_PUNCTUATION_TABLE)


def _join_words(words: Words, start: int, stop: int) -> str:
    return " ".join(
        words.distinct.take(words.index[start:stop]).to_numpy(zero_copy_only=False)
    )


def _item_segments(length: int) -> Iterator[tuple[int, int]]:
    """Yield the window width and offset of each segment to index for an item of ``length`` words.

    Items longer than ``MAX_SEGMENT_WORDS`` are split evenly. By the pigeonhole principle, at least one segment then has
    no more than its proportional share of the edits.
    """
    num_segments = -(-length // MAX_SEGMENT_WORDS)
    for i in range(num_segments):
        start, stop = length * i // num_segments, length * (i + 1) // num_segments
        yield max(width for width in WINDOW_WIDTHS if width <= stop - start), start


def _build_item_keys(
    items: pa.RecordBatch, schemes: dict[int, KeyScheme]
) -> pa.RecordBatch:
    """Return a (``key``, ``item``) row for each informative key of the items' segments."""
    words = Words.of(items["text"])
    segments_by_width = defaultdict(list)
    for item, offset, length in zip(
        items["item"].to_pylist(), words.offsets.tolist(), words.lengths.tolist()
    ):
        for width, start in _item_segments(length):
            segments_by_width[width].append((item, offset + start))
    symbols = hashes_to_symbols(words.hashes())
    batches = []
    for width, segments in segments_by_width.items():
        segment_items, starts = np.array(segments).T
        keys, is_informative = schemes[width].item_keys(
            symbols[starts[:, None] + np.arange(width)]
        )
        columns = {
            "key": keys[is_informative].view(np.int64),
            "item": segment_items[np.nonzero(is_informative)[1]],
        }
        batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)


def _candidate_windows(
    symbols: np.ndarray,
    offsets: np.ndarray,
    cumulative_hits: np.ndarray,
    width: int,
    max_edits: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of sliding windows as (text indices, start offsets, symbols), zero-padded past the end of a text.

    Each edit breaks at most two word bigrams, which gives a lower bound on the bigrams a matching window shares with
    the benchmark. Windows below that bound cannot start a match and are skipped before embedding. ``cumulative_hits``
    is the running count of bigrams that pass the benchmark's pair sieve.
    """
    min_hits = width - 1 - 2 * max_edits
    hits_at_end = np.pad(cumulative_hits, (0, width), mode="edge")[
        width : width + len(symbols)
    ]
    candidate_starts = np.flatnonzero(hits_at_end - cumulative_hits[1:] >= min_hits)
    for batch_start in range(0, len(candidate_starts), WINDOWS_PER_BATCH):
        starts = candidate_starts[batch_start : batch_start + WINDOWS_PER_BATCH]
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(starts + width, offsets[text_indices + 1])
        if (
            is_candidate := cumulative_hits[stops] - cumulative_hits[starts + 1]
            >= min_hits
        ).any():
            positions = starts[is_candidate, None] + np.arange(width)
            yield text_indices[is_candidate], starts[is_candidate], np.where(
                positions < stops[is_candidate, None],
                symbols.take(positions, mode="clip"),
                0,
            )
