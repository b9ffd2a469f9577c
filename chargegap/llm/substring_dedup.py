"""Deduplicate substrings using a suffix array sharded by content.

Only the first ``window`` bytes of a suffix matter, and equal windows have the same anchor (see
``anchors``). Suffixes are therefore partitioned by anchor and each shard runs independently:

1. Count the anchors. A fragment whose anchor occurs once has no duplicates and is not shuffled.
2. Shuffle the other fragments by anchor. Hot anchors are partitioned by window to reduce skew.
3. Sort each shard's suffixes with the difference-cover algorithm and compare adjacent windows.
   Among equal windows, all but the earliest are duplicates.
4. Join the duplicate spans back to their documents and remove them.

Hashes only determine where a suffix is routed. Duplicates are identified by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, length, lit

from chargegap.llm.anchors import Fragments, split_fragments
from chargegap.llm.batches import (
    chunk_ranges,
    extract_byte_ranges,
    flatten_to_bytes,
    concat_ranges,
    find_run_starts,
    slice_batches,
    align_batches_to_groups,
)
from chargegap.llm.frames import (
    select_keyed_texts,
    filter_most_frequent,
    checkpoint_phase,
)
from chargegap.llm.suffix_array import build_suffix_array

WINDOW_BYTES = 100
HOT_ANCHOR_THRESHOLD = 4_096

_SHARD_TEXT_BYTES = 16 << 20
_BATCH_TEXT_BYTES = 4 << 20
_BLOCK_BYTES = 40 << 10
# Hot anchors beyond this limit are not split, which skews shards but does not affect results.
_MAX_HOT_ANCHORS = 1 << 20
_NULL_ID_SORT_KEY = (1 << 63) - 1
_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "i8"), ("key", "i8"), ("fragment", "i4"), ("weight", "i4")]
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


def deduplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also starts earlier.

    Texts are treated as UTF-8 bytes. Earlier means in a document with a smaller id, or at a lower
    offset in the same one. Substrings are matched on the original input and never cross documents.
    Each output row has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept``
    bytes, which may split a character. ``crowd`` is the hot-anchor threshold: the maximum number
    of fragments one anchor may send to a shard. It only affects load balancing.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and each get its result.
    Other columns are ignored; empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")
    texts = select_keyed_texts(docs).withColumns(
        {
            "text": col("text").cast("binary"),
            "place": coalesce("doc_id", lit(_NULL_ID_SORT_KEY)),
        }
    )
    shards = _shard_count(texts)
    shared_fragments = checkpoint_phase(
        texts.select("key", "text")
        .mapInArrow(
            partial(_emit_anchor_occurrences, window, shards),
            "shard int, sightings binary",
        )
        .repartitionById(shards, "shard")
        .mapInArrow(
            partial(_find_shared_anchors, crowd),
            "key long, fragment int, anchor long, crowd long",
        ),
        "shared-fragments",
    )
    hot_anchors_df = filter_most_frequent(
        shared_fragments.filter("crowd IS NOT NULL"), "crowd", _MAX_HOT_ANCHORS
    )
    hot_anchors = hot_anchors_df.select("anchor").toArrow()["anchor"].to_numpy()
    candidates = shared_fragments.groupBy("key").agg(
        collect_set("fragment").alias("fragments")
    )
    duplicate_spans = checkpoint_phase(
        texts.select("place", "key", "text")
        .join(
            checkpoint_phase(candidates, "wanted-fragments").hint("shuffle_hash"), "key"
        )
        .mapInArrow(
            partial(_route_fragments, window, hot_anchors),
            "route long, place long, key long, start int, content binary, known_repeat boolean",
        )
        .repartition(shards, "route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_find_duplicate_spans, window), "place long, key long, span long"
        )
        .groupBy("place", "key")
        .agg(collect_set("span").alias("spans")),
        "repeats",
    )
    return (
        texts.join(duplicate_spans.hint("shuffle_hash"), ["place", "key"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )


def _shard_count(texts: DataFrame) -> int:
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, math.ceil(total_bytes / _SHARD_TEXT_BYTES))


def _emit_anchor_occurrences(
    window: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each fragment's anchor occurrence, packed by the shard that counts it.

    An anchor that repeats within a batch is pre-aggregated into one occurrence with the total
    weight. All its occurrences also go to one salted shard with zero weight, where they are still
    detected as shared. A periodic fragment counts twice, since it can duplicate itself.
    """
    for batch in slice_batches(batches, "text", _BATCH_TEXT_BYTES):
        fragments = split_fragments(*flatten_to_bytes(batch["text"]), window)
        if not len(fragments.text):
            continue
        first_fragments = np.searchsorted(fragments.text, np.arange(len(batch)))
        occurrences = np.zeros(len(fragments.text), _OCCURRENCE_DTYPE)
        occurrences["anchor"], occurrences["key"] = (
            fragments.anchor,
            batch["key"].to_numpy()[fragments.text],
        )
        occurrences["fragment"] = (
            np.arange(len(occurrences)) - first_fragments[fragments.text]
        )
        anchor_order = np.argsort(fragments.anchor)
        occurrences = occurrences.take(anchor_order)

        starts = find_run_starts(occurrences["anchor"])
        counts = np.diff(starts, append=len(occurrences))
        totals = occurrences.take(starts)
        is_repeated = np.repeat(counts > 1, counts)
        totals["weight"] = counts + fragments.periodic[anchor_order[starts]]
        salted_keys = np.repeat(totals["anchor"] ^ totals["key"], counts)[is_repeated]
        shard_ids = np.append(totals["anchor"], salted_keys) % shards
        order = np.argsort(shard_ids)
        packed = (
            np.append(totals, occurrences.compress(is_repeated))
            .take(order)
            .view(np.uint8)
        )
        shard_starts = find_run_starts(shard_ids[order])
        bounds = np.append(shard_starts, len(order)) * _OCCURRENCE_DTYPE.itemsize
        yield pa.record_batch(
            {
                "shard": shard_ids[order[shard_starts]].astype(np.int32),
                "sightings": extract_byte_ranges(packed, bounds[:-1], bounds[1:]),
            }
        )


def _find_shared_anchors(
    crowd: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit fragments whose anchor occurs more than once; one row per hot anchor holds its count."""
    occurrences = np.frombuffer(
        b"".join(flatten_to_bytes(b["sightings"])[0] for b in batches),
        _OCCURRENCE_DTYPE,
    )
    occurrences = occurrences.take(np.argsort(occurrences["anchor"]))
    starts = find_run_starts(occurrences["anchor"])
    counts = np.diff(starts, append=len(occurrences))
    weights = np.zeros(len(occurrences), np.int64)
    weights[starts] = np.add.reduceat(occurrences["weight"], starts, dtype=np.int64)
    is_shared = np.repeat(np.maximum(counts, weights[starts]) > 1, counts)
    within_threshold = weights[is_shared] <= crowd
    yield pa.record_batch(
        {
            "key": occurrences["key"][is_shared],
            "fragment": occurrences["fragment"][is_shared],
            "anchor": pa.array(occurrences["anchor"][is_shared], mask=within_threshold),
            "crowd": pa.array(weights[is_shared], mask=within_threshold),
        }
    )


def _route_fragments(
    window: int, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the candidate fragments with their partition key (``route``).

    Fragments of hot anchors (``crowded``) are deduplicated map-side, first whole and then per
    window: later copies within the batch are flagged as known duplicates. Each remaining window is
    routed by its own hash.
    """
    for batch in slice_batches(batches, "text", _BATCH_TEXT_BYTES):
        docs = _DocumentBatch(batch)
        fragments = split_fragments(docs.data, docs.bounds, window)
        doc_indices = pc.list_parent_indices(batch["fragments"]).to_numpy()
        candidates = (
            np.searchsorted(fragments.text, doc_indices)
            + batch["fragments"].flatten().to_numpy()
        )
        fragments = fragments.take(candidates[candidates < len(fragments.text)])
        is_hot = np.isin(fragments.anchor, crowded)
        yield docs.rows(fragments.take(~is_hot))

        earliest, duplicates = docs.combined(fragments.take(is_hot))
        yield docs.rows(duplicates, known_repeat=True)
        window_counts = earliest.end - earliest.start - window + 1
        for first, last in chunk_ranges(window_counts * window, _BATCH_TEXT_BYTES):
            windows = earliest.take(
                np.repeat(np.arange(first, last), window_counts[first:last])
            )
            starts = concat_ranges(
                earliest.start[first:last], window_counts[first:last]
            )
            hashes = [
                xxhash.xxh3_64_intdigest(docs.data[pos : pos + window])
                for pos in starts
            ]
            hashes = np.array(hashes, np.uint64).view(np.int64)
            windows = windows._replace(start=starts, end=starts + window, anchor=hashes)
            unique_windows, duplicates = docs.combined(windows)
            yield docs.rows(unique_windows)
            yield docs.rows(duplicates, known_repeat=True)


class _DocumentBatch:
    """A batch of documents from which fragments are extracted for the shuffle."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.data, self.bounds = flatten_to_bytes(batch["text"])
        self._places = batch["place"].to_numpy()
        self._keys = batch["key"].to_numpy()
        self._ranks = _rank_documents(self._places, self._keys)[0]

    def rows(self, fragments: Fragments, known_repeat: bool = False) -> pa.RecordBatch:
        """Build shuffle rows. Known duplicates need no co-location and are spread across shards."""
        starts = fragments.start - self.bounds[fragments.text]
        keys = self._keys[fragments.text]
        return pa.record_batch(
            {
                "route": keys ^ fragments.start if known_repeat else fragments.anchor,
                "place": self._places[fragments.text],
                "key": keys,
                "start": starts.astype(np.int32),
                "content": extract_byte_ranges(
                    self.data, fragments.start, fragments.end
                ),
                "known_repeat": np.full(len(starts), known_repeat),
            }
        )

    def combined(self, fragments: Fragments) -> tuple[Fragments, Fragments]:
        """Deduplicate fragments by content, returning first occurrences and later duplicates."""
        contents = extract_byte_ranges(
            self.data, fragments.start, fragments.end
        ).dictionary_encode()
        contents = contents.indices.to_numpy()
        positions = (self._ranks[fragments.text] << 32) | (
            fragments.start - self.bounds[fragments.text]
        )
        order = np.lexsort((positions, contents))
        earliest = order[find_run_starts(contents[order])]
        return fragments.take(earliest), fragments.take(
            positions > positions[earliest][contents]
        )


def _rank_documents(
    sort_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each row's document, earliest first, and one row index per rank."""
    order = np.lexsort((keys, sort_ids))
    starts = find_run_starts(sort_ids[order], keys[order])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
    return ranks, order[starts]


def _find_duplicate_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans in fragments sorted by route, packing each as ``start << 32 | end``.

    A window's position is packed as ``document rank << 32 | start``, so lower values are earlier.
    """
    for batch in align_batches_to_groups(batches, "route"):
        sort_ids = batch["place"].to_numpy()
        keys = batch["key"].to_numpy()
        ranks, row_by_rank = _rank_documents(sort_ids, keys)
        first_positions = (ranks << 32) | batch["start"].to_numpy()
        is_known_dup = batch["known_repeat"].to_numpy(zero_copy_only=False)
        window_counts = pc.binary_length(batch["content"]).to_numpy() - window + 1
        duplicates = [
            concat_ranges(first_positions[is_known_dup], window_counts[is_known_dup])
        ]

        data, bounds = flatten_to_bytes(batch["content"].filter(~is_known_dup))
        first_positions = first_positions[~is_known_dup]
        window_counts = window_counts[~is_known_dup]
        route_bounds = np.append(
            find_run_starts(batch["route"].to_numpy()[~is_known_dup]),
            len(window_counts),
        )
        for first_route, last_route in chunk_ranges(
            np.diff(bounds[route_bounds]), _BLOCK_BYTES
        ):
            rows = slice(route_bounds[first_route], route_bounds[last_route])
            block = data[bounds[rows.start] : bounds[rows.stop]]
            positions = np.full(len(block), -1)
            starts = concat_ranges(
                bounds[rows] - bounds[rows.start], window_counts[rows]
            )
            positions[starts] = concat_ranges(
                first_positions[rows], window_counts[rows]
            )
            duplicates.append(_find_duplicate_windows(block, positions, window))

        positions = np.sort(np.concatenate(duplicates))
        starts, ends = _merge_spans(positions, positions + window)
        doc_rows = row_by_rank[starts >> 32]
        spans = (starts << 32) | (ends & 0xFFFFFFFF)
        yield pa.record_batch(
            {"place": sort_ids[doc_rows], "key": keys[doc_rows], "span": spans}
        )


def _find_duplicate_windows(
    block: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Return positions of windows equal to an earlier one; -1 marks an offset with no window."""
    suffixes = build_suffix_array(block)
    suffixes = suffixes.compress(positions[suffixes] >= 0)
    prefixes = sliding_window_view(block, window)[suffixes]
    differs = (prefixes[1:] != prefixes[:-1]).any(axis=1)
    starts = np.flatnonzero(np.append(True, differs))
    positions = positions[suffixes]
    earliest = np.repeat(
        np.minimum.reduceat(positions, starts), np.diff(starts, append=len(positions))
    )
    return positions.compress(positions > earliest)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, which must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(
        max_ends[gaps], max_ends[-1:]
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _BATCH_TEXT_BYTES):
        texts, removed_spans = batch["text"].to_pylist(), [[]] * len(batch)
        for row in np.flatnonzero(batch["spans"].is_valid()).tolist():
            spans = np.sort(batch["spans"][row].values.to_numpy())
            starts, ends = (
                offsets.tolist()
                for offsets in _merge_spans(spans >> 32, spans & 0xFFFFFFFF)
            )
            removed_spans[row] = list(zip(starts, ends))
            texts[row] = b"".join(
                texts[row][a:b] for a, b in zip([0, *ends], [*starts, None])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "removed": pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
                "kept": pa.array(texts, pa.binary()),
            }
        )
