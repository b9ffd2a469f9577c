"""Word likelihoods under a unigram subword model, marginalised over all segmentations.

Implements the lattice from Kudo (ACL 2018), vectorised across words and advancing one byte per step.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from chargegap.llm.batches import (
    extract_byte_ranges,
    flatten_to_bytes,
    concat_ranges,
    text_chunk_ranges,
)
from chargegap.llm.words import WHITE_SPACE

# Words have a leading space and no other whitespace, so this marker never occurs inside one.
END_MARKER = b"\n"

_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
_END_PROBABILITY = 1 / 500
_ZIPF_OFFSET = 10
_SLICE_BYTES = 1 << 17
_BLOCK_BYTES = 1_024
_WARMUP_BYTES = 256


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces (as bytes) and their probabilities. Includes a piece for every byte value."""

    pieces: tuple[bytes, ...]
    probabilities: np.ndarray


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model, by default the one in ``TOKENIZER_DIR``.

    Unigram scores are log probabilities. BPE scores are ranks, which are converted to probabilities
    using Zipf's law. Single bytes get the minimum probability as a fallback, so that any text can
    be segmented.
    """
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL_FILE
    )
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {}
    for piece_id in range(model.get_piece_size()):
        piece = (
            model.id_to_piece(piece_id)
            .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            .encode()
        )
        is_subword = set(WHITE_SPACE).isdisjoint(piece.removeprefix(b" "))
        if is_subword and not any(
            is_special(piece_id) for is_special in special_checks
        ):
            scores[piece] = model.get_score(piece_id)

    weights = np.array(list(scores.values()))
    if (weights == weights.round()).all():
        weights = 1 / (_ZIPF_OFFSET + np.searchsorted(np.sort(-weights), -weights))
    else:
        weights = np.exp(weights)
    piece_weights = defaultdict(float, zip(scores, weights))
    for byte in range(256):
        piece_weights[bytes([byte])] += weights.min()
    piece_weights[END_MARKER] = _END_PROBABILITY * weights.sum()
    probabilities = np.array(list(piece_weights.values()))
    return Vocabulary(tuple(piece_weights), probabilities / probabilities.sum())


class _Edges(NamedTuple):
    """Lattice edges for the pieces that end at the same byte offset within their words."""

    origin: np.ndarray
    target: np.ndarray
    node: np.ndarray
    share: (
        np.ndarray
    )  # Fraction of the target's forward probability contributed by this edge


class Lattice:
    """Forward-backward algorithm over the segmentation lattice, backed by a trie of the pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Node 0 is the dead state. Internal nodes come next, as only they need transition rows.
        internal = {
            piece[:end] for piece in vocabulary.pieces for end in range(len(piece))
        }
        prefixes = [
            *sorted(internal),
            *(piece for piece in vocabulary.pieces if piece not in internal),
        ]
        node_ids = {prefix: node for node, prefix in enumerate(prefixes, start=1)}
        self._root = node_ids[b""]
        self._inner_nodes = len(internal)
        self._steps = np.zeros(
            (len(internal) + 1) * 256, np.min_scalar_type(len(prefixes))
        )
        transition_indices = [
            node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]
        ]
        self._steps[transition_indices] = np.arange(2, len(prefixes) + 1)
        self._piece_nodes = np.array([node_ids[piece] for piece in vocabulary.pieces])
        self._log_weights = np.full(len(prefixes) + 1, -np.inf)
        self._log_weights[self._piece_nodes] = np.log(vocabulary.probabilities)

    def log10_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's log10 probability, marginalised over its segmentations."""
        likelihoods = np.zeros(len(words))
        for data, offsets, word_indices, signs in _split_into_signed_parts(words):
            log_alpha = np.zeros(len(data) + 1)
            for _ in self._forward(data, offsets, log_alpha):
                pass
            np.add.at(likelihoods, word_indices, signs * log_alpha[offsets[1:]])
        return likelihoods / np.log(10)

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        node_counts = np.zeros(len(self._log_weights))
        for data, offsets, word_indices, signs in _split_into_signed_parts(words):
            position_counts = np.zeros(len(data) + 1)
            position_counts[offsets[1:]] = signs * counts[word_indices]
            for edges in reversed(
                list(self._forward(data, offsets, np.zeros(len(data) + 1)))
            ):
                edge_counts = position_counts[edges.target] * edges.share
                np.add.at(position_counts, edges.origin, edge_counts)
                np.add.at(node_counts, edges.node, edge_counts)
        return node_counts[self._piece_nodes]

    def _forward(
        self, data: np.ndarray, offsets: np.ndarray, log_alpha: np.ndarray
    ) -> Iterator[_Edges]:
        """Run the forward pass, yielding the edges completed at each step.

        Sets ``log_alpha[p]`` in place to the log probability of the word's bytes before ``p``.
        Position 0 represents the start of every word. ``pos``, ``origin`` and ``node`` track the
        partial piece matches that are still active in the trie.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        log_alpha[1:] = -np.inf
        sums = np.zeros(len(log_alpha))
        cursors = offsets[:-1]
        pos = cursors
        origin = np.zeros_like(cursors)
        node = np.full(len(cursors), self._root)
        while len(cursors):
            node = self._steps[node * 256 + data[pos]].astype(np.int64)
            pos, cursors = pos + 1, cursors + 1

            log_probs = log_alpha[origin] + self._log_weights[node]
            matched = np.flatnonzero(log_probs > -np.inf)
            log_probs = log_probs[matched]
            target = pos[matched]
            np.maximum.at(log_alpha, target, log_probs)
            scaled = np.exp(log_probs - log_alpha[target])
            np.add.at(sums, target, scaled)
            log_alpha[cursors] += np.log(sums[cursors])
            yield _Edges(origin[matched], target, node[matched], scaled / sums[target])

            active = np.flatnonzero(
                (node > 0) & (node <= self._inner_nodes) & ~is_boundary[pos]
            )
            cursors = cursors.compress(~is_boundary[cursors])
            pos = np.append(pos[active], cursors)
            origin = np.append(origin[active], cursors)
            node = np.append(node[active], np.full(len(cursors), self._root))


def _split_into_signed_parts(words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Split words into short parts, yielding batches of (bytes, offsets, word indices, signs).

    The signed log-likelihoods of a word's parts sum to the word's log-likelihood. The forward pass
    takes one step per byte, so very long words are split into blocks that are processed together.
    Each later block contributes its log-likelihood with a warm-up prefix, minus that of the prefix
    alone. Dependence on the start position decays so quickly that the approximation error is only
    noticeable in long repetitions of a single piece.
    """
    data, offsets = flatten_to_bytes(words)
    num_extra_blocks = (np.diff(offsets) - 1) // _BLOCK_BYTES
    block_to_word = np.repeat(np.arange(len(words)), num_extra_blocks)
    starts = offsets[block_to_word] + _BLOCK_BYTES * concat_ranges(
        np.ones_like(num_extra_blocks), num_extra_blocks
    )
    ends = np.minimum(starts + _BLOCK_BYTES, offsets[block_to_word + 1])
    blocks, warmups = (
        extract_byte_ranges(data, starts - _WARMUP_BYTES, stop)
        for stop in (ends, starts)
    )
    parts = pa.concat_arrays([pc.binary_slice(words, 0, _BLOCK_BYTES), blocks, warmups])
    word_indices = np.concatenate([np.arange(len(words)), block_to_word, block_to_word])
    signs = np.repeat([1, -1], [len(words) + len(blocks), len(warmups)])
    for start, end in text_chunk_ranges(parts, _SLICE_BYTES):
        yield *flatten_to_bytes(parts[start:end]), word_indices[start:end], signs[
            start:end
        ]
