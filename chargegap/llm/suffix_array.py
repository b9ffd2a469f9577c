"""DC3 (difference cover modulo 3) suffix sorting (Kärkkäinen and Sanders, ICALP 2003)."""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order; symbols must be small non-negative integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1
    alphabet_size = int(text.max()) + 1
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * max(alphabet_size, len(text)) >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the sample suffixes (offsets 1 and 2 modulo 3) by their first three symbols. The empty
    # suffix pads the first half where needed, so comparisons never cross into the second half.
    padding = int(size % 3 == 1)
    mod1 = np.arange(1, size + padding, 3)
    sample = np.concatenate([mod1, np.arange(2, size, 3)])
    triples, order = _sort_with_indices(
        pairs[sample] * alphabet_size + text[sample + 2]
    )

    # Rank the triples. If any ranks tie, recurse on the reduced string of ranks to get the order.
    triple_ranks = np.cumsum(triples[1:] != triples[:-1])
    if len(triple_ranks) and triple_ranks[-1] < len(triple_ranks):
        reduced_text = np.zeros(len(sample), np.int64)
        reduced_text[order[1:]] = triple_ranks
        order = build_suffix_array(reduced_text)
    sample, is_mod1 = sample[order], order < len(mod1)
    mod1 = sample.compress(is_mod1)
    mod2 = sample.compress(~is_mod1)
    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Sort the non-sample suffixes, each of which is one symbol followed by a sample suffix.
    mod0 = mod1 - 1
    mod0 = mod0[_sort_with_indices(text[mod0])[1]]

    # Merge. Any two suffixes can be compared by one or two symbols plus a sample suffix rank.
    merge_indices = np.arange(len(mod0))
    for suffixes, prefixes, shift in ((mod1, text, 1), (mod2, pairs, 2)):
        keys = prefixes[: size + 1] * len(text) + rank[shift : size + 1 + shift]
        merge_indices += np.searchsorted(keys[suffixes], keys[mod0])
    merged = np.full(size + padding, -1)
    merged[merge_indices] = mod0
    merged[np.flatnonzero(merged < 0)] = sample
    return merged[padding:]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stably sorted keys and indices, packing both into one int64 for speed if they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
