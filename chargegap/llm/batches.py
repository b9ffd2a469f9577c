"""Arrow and NumPy steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of items that begin within the same ``limit`` of total size; none is split."""
    if len(sizes):
        before = np.cumsum(sizes, dtype=np.int64) - sizes
        yield from pairwise([*find_run_starts(before // limit).tolist(), len(sizes)])


def text_chunk_ranges(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``limit`` bytes, which bound a task's working arrays."""
    return chunk_ranges(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in batches that hold about ``limit`` bytes of ``column``."""
    for batch in batches:
        for first, last in text_chunk_ranges(batch[column], limit):
            yield batch.slice(first, last - first)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``key``, in batches that never part rows with the same key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_group = int(find_run_starts(batch[key].to_numpy())[-1])
        if last_group or (held and held[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``key``, as one batch for each key."""
    for batch in align_batches_to_groups(batches, key):
        for first, last in pairwise(
            [*find_run_starts(batch[key].to_numpy()).tolist(), len(batch)]
        ):
            yield batch.slice(first, last - first)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal rows begins."""
    fresh = np.zeros(len(columns[0]), bool)
    fresh[:1] = True
    for column in columns:
        fresh[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(fresh)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` consecutive numbers from each ``starts[i]``, one range after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets of their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The byte strings between each start and end."""
    raw = data.tobytes()
    return pa.array(
        [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers: the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
