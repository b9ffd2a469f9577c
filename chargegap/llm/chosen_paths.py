"""Word shingling and locality-sensitive hash paths for finding candidate pairs of similar sets.

Implements Chosen Path (Christiani and Pagh, STOC 2017), using MinHash to sample tokens as in the
corresponding similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chargegap.llm.batches import find_run_starts, splitmix64
from chargegap.llm.words import split_words

_STRIDE = 0x9E3779B97F4A7C15
_MAX_TOKENS_PER_STEP = 8
_CHUNK_TOKENS = 4_096


def build_shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``length``-word shingles.

    A non-blank text with fewer than ``length`` words is treated as a single shingle.
    """
    words = split_words(texts)
    word_hashes = words.hashes()
    factors = splitmix64(np.arange(1, length + 1, dtype=np.uint64)) | 1
    padded = np.append(word_hashes, np.zeros(length, np.uint64))
    shingles = splitmix64(
        sum(padded[i : i + len(word_hashes)] * factors[i] for i in range(length))
    )
    sets = []
    for start, end in pairwise(words.firsts.tolist()):
        if 0 < end - start < length:
            hashes = splitmix64(
                (word_hashes[start:end] * factors[: end - start]).sum(keepdims=True)
            )
        else:
            hashes = np.sort(shingles[start : max(start, end - length + 1)])
        sets.append(hashes[find_run_starts(hashes)])
    return sets


class BranchingConfig:
    """Chosen Path branching parameters for a given Jaccard similarity threshold.

    Each step splits a path into ``children`` child paths. Each child samples ``tokens`` tokens from
    the set using its own hash functions, and two sets share that child only if their samples match.
    For a pair at the threshold, the expected number of shared children is at least one.
    """

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")
        sample_sizes = [
            n for n in range(1, _MAX_TOKENS_PER_STEP + 1) if threshold**n >= 0.5
        ]
        self.tokens = max(sample_sizes, default=1)
        self._agreement = threshold**self.tokens
        self.children = math.ceil(1 / self._agreement)

    def runs_for(self, recall: float, steps: int) -> int:
        """Return the number of independent runs needed to reach ``recall``.

        Recall is the probability that a pair at the threshold shares a path of ``steps`` steps.
        """
        if not 0 < recall < 1:
            raise ValueError("the recall must lie between 0 and 1")
        survival_prob = 1.0
        for _ in range(steps):
            survival_prob = 1 - (1 - self._agreement * survival_prob) ** self.children
        num_runs = 1
        while 1 - (1 - survival_prob) ** num_runs < recall:
            num_runs += 1
        return num_runs

    def extend(self, sets: Sequence[np.ndarray], paths: pa.ListArray) -> pa.ListArray:
        """Return the child paths for each set. A path is a hash of the tokens sampled so far."""
        offsets = paths.offsets.to_numpy() - paths.offsets[0].as_py()
        salts = np.arange(1, self.children * self.tokens + 1, dtype=np.uint64) * _STRIDE
        seeds = splitmix64(paths.flatten().to_numpy().view(np.uint64)[:, None] + salts)
        multipliers = (seeds.astype(np.uint32) | 1)[:, :, None]
        sampled = np.zeros(seeds.shape, np.uint32)
        for tokens, (start, end) in zip(sets, pairwise(offsets.tolist())):
            if len(tokens):
                sampled[start:end] = _min_hashes(multipliers[start:end], tokens)
        children = splitmix64(seeds ^ sampled).reshape(-1, self.tokens).sum(axis=1)
        return pa.ListArray.from_arrays(
            offsets * self.children, children.view(np.int64)
        )


def _min_hashes(multipliers: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    tokens = tokens.astype(np.uint32)
    chunks = (
        tokens[i : i + _CHUNK_TOKENS] for i in range(0, len(tokens), _CHUNK_TOKENS)
    )
    return reduce(np.minimum, ((multipliers * chunk).min(axis=2) for chunk in chunks))
