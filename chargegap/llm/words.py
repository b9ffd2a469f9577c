"""Vectorised tokenisation of text batches that avoids creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chargegap.llm.batches import flatten_to_bytes, splitmix64

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of a batch of texts, stored in order in a flat byte buffer."""

    data: np.ndarray  # concatenated word bytes, each word prefixed with one space
    bounds: (
        np.ndarray
    )  # offset of each word's leading space in ``data``, then ``len(data)``
    firsts: np.ndarray  # index of each text's first word, then the total word count

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array, each with its leading space."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word."""
        starts, size = self.bounds[:-1], len(self.data)
        sums = np.add.reduceat(self.data * _powers(_HASH_BASE, size), starts)
        return splitmix64(sums * _powers(pow(_HASH_BASE, -1, 1 << 64), size)[starts])

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on ASCII ``separators`` and lowercase A-Z. Null texts produce no words."""
    raw_bytes, offsets = flatten_to_bytes(texts.fill_null(""))
    byte_map = bytes(
        _SPACE if code in separators else code for code in range(256)
    ).lower()
    data = np.frombuffer(
        np.insert(raw_bytes, offsets[:-1], _SPACE).tobytes().translate(byte_map), "u1"
    )
    keep_mask = data != _SPACE
    leading_spaces = np.flatnonzero(keep_mask[1:] > keep_mask[:-1])
    keep_mask[leading_spaces] = True
    data = data[keep_mask]
    bounds = np.append(np.flatnonzero(data == _SPACE), len(data))
    return Words(
        data, bounds, np.searchsorted(leading_spaces, offsets + np.arange(len(offsets)))
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
