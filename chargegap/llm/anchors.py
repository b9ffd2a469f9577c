"""Split texts into fragments so that identical byte windows always get the same anchor.

A window's anchor is its minimizer (Roberts et al., Bioinformatics 2004): the minimum hash of its
n-grams, where n is about a third of the window length. Adjacent windows usually share an anchor,
and a fragment is the span of text covered by such a run of windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from chargegap.llm.batches import concat_ranges, find_run_starts, splitmix64

_CHUNK_WINDOWS = 1 << 14
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Fragments(NamedTuple):
    """Fragments in text order. Every window of a text is fully contained in exactly one."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: (
        np.ndarray
    )  # True if the anchor repeats in the fragment, so its windows may repeat too

    def take(self, selector: np.ndarray) -> Fragments:
        """Select fragments by index array or boolean mask."""
        return Fragments(*(column[selector] for column in self))


def split_fragments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Fragments:
    """Split the texts delimited by ``offsets`` into fragments that index into ``data``."""
    changes, minima, repeats = _find_minimiser_changes(data, window_size)
    starts = np.sort(np.append(changes, offsets[offsets <= len(data) - window_size]))
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    run_ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_indices + 1] - window_size + 1
    )

    # The anchor never changes in periodic text, so long runs are split as well.
    fragment_counts = np.maximum(0, -((starts - run_ends) // window_size))
    run_indices = np.repeat(np.arange(len(starts)), fragment_counts)
    starts = starts[run_indices] + window_size * concat_ranges(
        np.zeros_like(fragment_counts), fragment_counts
    )
    ends = np.minimum(starts + window_size, run_ends[run_indices]) + window_size - 1
    anchors = splitmix64(minima[np.searchsorted(changes, starts, "right") - 1])
    is_periodic = np.searchsorted(repeats, starts) < np.searchsorted(
        repeats, ends - window_size
    )
    return Fragments(
        text_indices[run_indices], starts, ends, anchors.view(np.int64), is_periodic
    )


def _find_minimiser_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets where the minimum hash changes, the new minima, and the repeat offsets.

    A repeat is a window that starts with its minimum-hash n-gram, which recurs in the next window.
    """
    ngram_size = 1 << (max(1, window_size // 3).bit_length() - 1)
    chunks = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_WINDOWS):
        read_start = max(chunk_start - 1, 0)
        hashes = _hash_substrings(
            data[read_start : chunk_start + _CHUNK_WINDOWS + window_size - 1],
            ngram_size,
        )
        minima = _sliding_minima(hashes, window_size - ngram_size + 1)
        changes = find_run_starts(minima)[chunk_start - read_start :]
        repeats = np.flatnonzero(hashes[: len(minima) - 1] == minima[1:])
        chunks.append((changes + read_start, minima[changes], repeats + read_start))
    return tuple(map(np.concatenate, zip(*chunks)))


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of the given length, which must be a power of two."""
    width = min(length, 8)
    packed = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
    hashes = packed.astype(np.uint64) * _HASH_MULTIPLIER
    while width < length:
        hashes = (
            hashes[:-width] ^ (hashes[:-width] >> 29)
        ) * _HASH_MULTIPLIER + hashes[width:]
        width *= 2
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
