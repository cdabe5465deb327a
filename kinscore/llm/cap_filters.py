"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds the cap height. Nearby vectors
pass mostly the same filters. The directions are all concatenations of one random codeword from each of several small
codebooks. There can be trillions of them, but a vector's matching filters can be listed without an exhaustive search.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

MAX_CODEBOOK_SIZE = 512
MIN_CODEBOOK_DIMENSIONS = 16
VECTORS_PER_CHUNK = 256


class ProductCode:
    """A code of at least ``size`` directions, with the cap height set so a random vector passes ``filters`` on average."""

    def __init__(self, dimensions: int, size: int, filters: int, seed: int) -> None:
        rng = np.random.default_rng([seed, dimensions])
        num_codebooks = max(2, math.ceil(math.log(size, MAX_CODEBOOK_SIZE)))
        codebook_size = math.ceil(size ** (1 / num_codebooks))
        block_dim = max(-(-dimensions // num_codebooks), MIN_CODEBOOK_DIMENSIONS)
        self.rotation = np.linalg.qr(
            rng.normal(size=(num_codebooks * block_dim, dimensions))
        )[0]
        self.books = rng.normal(size=(num_codebooks, codebook_size, block_dim))
        self.books /= np.linalg.norm(self.books, axis=2, keepdims=True) * math.sqrt(
            num_codebooks
        )
        self.height = compute_cap_height(
            num_codebooks * block_dim, filters / codebook_size**num_codebooks
        )
        self.filters = filters

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, with an entry for each filter a unit vector passes.

        The directions are not independent, so some vectors fall in gaps between the caps. For those vectors, the
        cap height is lowered until they pass the average number of filters.
        """
        rows, filter_ids = [], []
        for start in range(0, len(vectors), VECTORS_PER_CHUNK):
            scores = self.scores(vectors[start : start + VECTORS_PER_CHUNK])
            chunk_rows, chunk_filter_ids = _list_decode(
                scores,
                np.minimum(
                    self.height, _nth_largest_score(scores, self.filters) - 1e-12
                ),
            )
            rows.append(start + chunk_rows)
            filter_ids.append(chunk_filter_ids)
        return np.concatenate(rows), np.concatenate(filter_ids)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return each codeword's contribution to the inner product, indexed by (codebook, vector, codeword)."""
        subvectors = (vectors @ self.rotation.T).reshape(
            len(vectors), len(self.books), -1
        )
        return subvectors.transpose(1, 0, 2) @ self.books.transpose(0, 2, 1)


product_code = lru_cache(maxsize=8)(ProductCode)


def compute_cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the height above which a cap covers ``area_fraction`` of the sphere."""
    angles = np.linspace(0, np.pi, 20_001)
    cumulative_area = np.cumsum(np.sin(angles) ** (dimensions - 2))
    return float(
        np.cos(
            angles[
                np.searchsorted(
                    cumulative_area, min(area_fraction, 1) * cumulative_area[-1]
                )
            ]
        )
    )


def _nth_largest_score(scores: np.ndarray, n: int) -> np.ndarray:
    """Return each vector's ``n``-th largest inner product. Only the top ``n`` partial sums are needed at each step."""
    top_scores = np.zeros((scores.shape[1], 1))
    for codebook_scores in scores:
        candidate_scores = (
            top_scores[:, :, None] + np.sort(codebook_scores, axis=1)[:, None, -n:]
        )
        top_scores = np.sort(candidate_scores.reshape(len(top_scores), -1), axis=1)[
            :, -n:
        ]
    return top_scores[:, 0]


def _list_decode(
    scores: np.ndarray, heights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run list decoding, pruning prefixes that cannot reach the cap height even with the best remaining codewords."""
    max_scores = scores.max(axis=2)
    remaining_bounds = max_scores[::-1].cumsum(axis=0)[::-1] - max_scores
    rows = np.arange(len(heights))
    filter_ids = np.zeros(len(heights), np.int64)
    partial_sums = np.zeros(len(heights))
    for codebook_scores, remaining_bound in zip(scores, remaining_bounds):
        parent, codeword = np.nonzero(
            codebook_scores[rows]
            >= ((heights - remaining_bound)[rows] - partial_sums)[:, None]
        )
        rows = rows[parent]
        filter_ids = filter_ids[parent] * codebook_scores.shape[1] + codeword
        partial_sums = partial_sums[parent] + codebook_scores[rows, codeword]
    return rows, filter_ids
