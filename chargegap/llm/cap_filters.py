"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a vector passes it if their cosine similarity exceeds the cap height.
The directions are all concatenations of one random codeword per block of coordinates. This gives
millions of filters, but those that a vector passes can be enumerated from its dot products with
each block's small codebook.
"""

from __future__ import annotations

import math

import numpy as np

from chargegap.llm.batches import concat_ranges

NUM_BLOCKS = 3

# Caps overlap heavily in low dimensions, so low-dimensional vectors are zero-padded.
_MIN_DIMENSIONS = 48
_FILTERS_PER_CODE = 4
_CALIBRATION_PAIRS = 4_000


class ProductCode:
    """A random product code with ``words ** NUM_BLOCKS`` directions."""

    def __init__(self, dimensions: int, words: int, rng: np.random.Generator) -> None:
        self._phases = np.exp(2j * np.pi * rng.random(dimensions // 2))
        codebooks = normalise_rows(
            rng.standard_normal((NUM_BLOCKS, words, dimensions // NUM_BLOCKS))
        )
        self._books = (codebooks.transpose(0, 2, 1) / math.sqrt(NUM_BLOCKS)).astype(
            np.float32
        )

    def block_products(self, vectors: np.ndarray) -> np.ndarray:
        """Return dot products by (block, vector, codeword), after rotating to balance the blocks."""
        rotated = np.fft.fft(vectors.view(np.complex128) * self._phases, norm="ortho")
        blocks = (
            rotated.view(np.float64)
            .astype(np.float32)
            .reshape(len(vectors), NUM_BLOCKS, -1)
        )
        return np.ascontiguousarray(blocks.transpose(1, 0, 2)) @ self._books

    def decode(
        self, vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, direction) index pairs with cosine similarity of at least ``height``.

        Expects unit vectors. Candidate directions are extended block by block and pruned once even
        the best codewords of the remaining blocks cannot reach the threshold.
        """
        products = self.block_products(vectors)
        max_products = products.max(axis=2)
        num_words = products.shape[2]
        initial_slack = max_products.sum(axis=0) - np.float32(height)
        rows, directions = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        slack = initial_slack
        for block, block_max in zip(products, max_products):
            candidate_rows, candidate_words = np.divmod(
                np.flatnonzero(block >= (block_max - initial_slack)[:, None]), num_words
            )
            starts = np.searchsorted(candidate_rows, rows)
            counts = np.searchsorted(candidate_rows, rows, "right") - starts
            parents = np.repeat(np.arange(len(rows)), counts)
            word_ids = candidate_words[concat_ranges(starts, counts)]
            rows, directions = rows[parents], directions[parents] * num_words + word_ids
            slack = slack[parents] - (block_max[rows] - block[rows, word_ids])
            rows, directions, slack = (
                column[slack >= 0] for column in (rows, directions, slack)
            )
        return rows, directions


class CapFilters:
    """Enough independent product codes to reach ``recall`` for pairs with similarity ``cosine``.

    The collision probability of one code (the chance that such a pair shares a filter) is estimated
    on simulated pairs. The estimate holds for any data, since the codes are random.
    """

    def __init__(
        self, dimensions: int, words: int, cosine: float, recall: float, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        self._dimensions = (
            math.ceil(max(dimensions, _MIN_DIMENSIONS) / (2 * NUM_BLOCKS))
            * 2
            * NUM_BLOCKS
        )
        self._height = _cap_height(
            self._dimensions, _FILTERS_PER_CODE / words**NUM_BLOCKS
        )
        self._codes = [ProductCode(self._dimensions, words, rng)]
        miss_probability = 1 - self._meeting_chance(cosine, rng)
        while 1 - miss_probability ** len(self._codes) < recall:
            self._codes.append(ProductCode(self._dimensions, words, rng))

    def passed_by(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter IDs for each filter a vector passes."""
        padded = np.zeros((len(vectors), self._dimensions))
        padded[:, : vectors.shape[1]] = normalise_rows(vectors)
        rows, directions = zip(
            *(code.decode(padded, self._height) for code in self._codes)
        )
        filter_ids = [
            ids * len(directions) + code_index
            for code_index, ids in enumerate(directions)
        ]
        return np.concatenate(rows), np.concatenate(filter_ids)

    def _meeting_chance(self, cosine: float, rng: np.random.Generator) -> float:
        left, orthogonal = normalise_rows(
            rng.standard_normal((2, _CALIBRATION_PAIRS, self._dimensions))
        )
        orthogonal = normalise_rows(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        decoded = (
            self._codes[0].decode(vectors, self._height) for vectors in (left, right)
        )
        collisions = np.intersect1d(
            *(ids * _CALIBRATION_PAIRS + rows for rows, ids in decoded)
        )
        num_colliding_pairs = len(np.unique(collisions % _CALIBRATION_PAIRS))
        return (
            max(1.0, num_colliding_pairs - 2 * math.sqrt(num_colliding_pairs))
            / _CALIBRATION_PAIRS
        )


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors, avoiding intermediate overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the cosine threshold of a cap that covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
