"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

Matching is word-level, with sliding windows over the benchmark items as patterns. The lookup tables
are sent to the executors that scan the documents. A benchmark too large for one set of tables is
sharded: each additional shard rescans the documents and persists only its hits, which are joined
back at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from chargegap.llm.batches import extract_byte_ranges, concat_ranges, text_chunk_ranges
from chargegap.llm.frames import PositionalFrame, null_to_empty, select_typed_columns
from chargegap.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from chargegap.schemas import TEXT
from chargegap.sources import scratch

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20

_BLOCK_WORDS = 3
_LANE_WORDS = 64
_HIT_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (0-based word indices) and ``item_ids`` (sorted strings).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole
    item if it is shorter. Every document word covered by a matching window counts as a hit.

    Null and empty texts have no words in either input. Item ids are deduplicated; an item with a
    null id produces hits but is omitted from ``item_ids``. Duplicate documents are preserved, an
    empty benchmark produces no hits, and existing columns with the output names are overwritten.
    """
    positional = PositionalFrame(docs, "text")
    result_df = _search_benchmark(positional, benchmark, window_words, shard_bytes)
    return positional.restore(
        result_df, **{name: col(name) for name in ("n_words", *_HIT_COLUMNS)}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the input rows, unchanged, for which ``find_contamination`` reports no hits."""
    positional = PositionalFrame(docs, "text")
    result_df = _search_benchmark(positional, benchmark, window_words, shard_bytes)
    return positional.restore(result_df.filter(size("hit_words") == 0))


class WuManberMatcher:
    """Wu-Manber shift table and suffix buckets for all benchmark windows of one length."""

    def __init__(
        self, items: Words, item_ids: pa.Array, starts: np.ndarray, length: int
    ) -> None:
        self.length = length
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        patterns = extract_byte_ranges(
            items.data, items.bounds[starts], items.bounds[starts + length]
        )
        pattern_item_ids = item_ids.take(items.text_of(starts))
        windows = (
            pa.table({"window": patterns, "start": starts, "item": pattern_item_ids})
            .group_by("window", use_threads=False)
            .aggregate([("start", "min"), ("item", "distinct")])
        )
        hashes = items.hashes()
        starts = windows["start_min"].to_numpy()

        self._slot_bits = (64 * len(starts)).bit_length()
        self._shifts = np.full(
            1 << self._slot_bits, min(length - self._block + 1, 255), np.uint8
        )
        for shift in range(min(length - self._block, 255), -1, -1):
            self._shifts[self._slots(hashes, starts + length - shift)] = shift

        keys = self._bucket_keys(hashes, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._windows = windows["window"].combine_chunks().take(order)
        self.items_of = windows["item_distinct"].combine_chunks().take(order)

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and window index of every match within a single text."""
        starts = self._stops(hashes) - self.length
        starts = starts[starts + self.length <= words.firsts[words.text_of(starts) + 1]]
        keys = self._bucket_keys(hashes, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        windows = concat_ranges(bucket_starts, bucket_sizes)
        candidates = extract_byte_ranges(
            words.data, words.bounds[starts], words.bounds[starts + self.length]
        )
        is_match = pc.equal(candidates, self._windows.take(windows)).to_numpy(
            zero_copy_only=False
        )
        return starts[is_match], windows[is_match]

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the window end positions whose shift is zero.

        The scan is vectorised, with one cursor per segment of ``_LANE_WORDS`` words.
        """
        ends = np.arange(self.length, len(hashes) + 1, _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(hashes) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._slots(hashes, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < limits
            ends, limits = ends[is_active], limits[is_active]
        return np.concatenate(candidate_ends)

    def _block_hashes(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return sum(
            hashes[ends - offset] * (2 * offset + 1)
            for offset in range(1, self._block + 1)
        )

    def _slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._block_hashes(hashes, ends) >> (64 - self._slot_bits)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys from the suffix block hash (high bits) and prefix block hash (low bits)."""
        suffix = self._block_hashes(hashes, starts + self.length)
        return (suffix << 32) | (self._block_hashes(hashes, starts + self._block) >> 32)


def _search_benchmark(
    positional: PositionalFrame,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = (
        select_typed_columns(benchmark, item_id=TEXT, text=TEXT)
        .filter("text != ''")
        .distinct()
    )
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        hits = _search_text(
            positional["text"], _build_matchers(shard_items, window_words)
        )
        digest = unhex(sha2(null_to_empty(positional["text"]), 256))
        return positional.frame.withColumns({"found": hits, "digest": digest}).select(
            "*", "found.*"
        )

    if num_shards == 1:
        return search_shard(0)
    other_shard_hits = _merge_hits(map(search_shard, range(1, num_shards)))
    merged_columns = {
        name: sort_array(array_union(name, coalesce(f"further_{name}", array())))
        for name in _HIT_COLUMNS
    }
    return (
        search_shard(0)
        .join(other_shard_hits, "digest", "left")
        .withColumns(merged_columns)
    )


def _merge_hits(shard_results: Iterable[DataFrame]) -> DataFrame:
    """Merge per-shard results into one row for each distinct text with at least one hit."""

    def persist_hits(result_df: DataFrame) -> DataFrame:
        hits = result_df.filter(size("hit_words") > 0).select("digest", *_HIT_COLUMNS)
        return scratch.store(hits.distinct(), "shard-hits")

    hits = reduce(DataFrame.unionByName, map(persist_hits, shard_results))
    agg_exprs = [
        flatten(collect_list(name)).alias(f"further_{name}") for name in _HIT_COLUMNS
    ]
    return scratch.store(hits.groupBy("digest").agg(*agg_exprs), "further-hits")


def _build_matchers(items: pa.Table, window_words: int) -> list[WuManberMatcher]:
    """Build one matcher per window length, so short items don't limit the shifts of longer ones."""
    words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
    word_counts = np.diff(words.firsts)
    lengths = np.minimum(word_counts, window_words)
    matchers = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        mask = lengths == length
        starts = concat_ranges(words.firsts[:-1][mask], word_counts[mask] - length + 1)
        matchers.append(
            WuManberMatcher(words, items["item_id"].combine_chunks(), starts, length)
        )
    return matchers


def _search_text(text: Column, matchers: list[WuManberMatcher]) -> Column:
    @arrow_udf("n_words long, hit_words array<int>, item_ids array<string>")
    def search_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [_find_hits(texts[a:b], matchers) for a, b in text_chunk_ranges(texts)]
            )

    return search_windows(null_to_empty(text))


def _find_hits(texts: pa.Array, matchers: list[WuManberMatcher]) -> pa.StructArray:
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    hashes = words.hashes()
    is_hit = np.zeros(len(hashes), bool)
    matched_items: list[set[str]] = [set() for _ in range(len(texts))]
    for matcher in matchers:
        starts, windows = matcher.find(words, hashes)
        is_hit[starts[:, None] + np.arange(matcher.length)] = True
        for text_idx, window_idx in set(
            zip(words.text_of(starts).tolist(), windows.tolist())
        ):
            matched_items[text_idx].update(matcher.items_of[window_idx].as_py())
    hits = np.flatnonzero(is_hit)
    hit_words = pa.ListArray.from_arrays(
        np.searchsorted(hits, words.firsts).astype(np.int32),
        (hits - words.firsts[words.text_of(hits)]).astype(np.int32),
    )
    item_ids = pa.array(map(sorted, matched_items), pa.list_(pa.string()))
    return pa.StructArray.from_arrays(
        [np.diff(words.firsts), hit_words, item_ids],
        ["n_words", "hit_words", "item_ids"],
    )
