"""Shingling, MinHash signatures and pairwise comparison of a tile of shingle sets within a single task.

Pruning follows BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012): signatures are compared incrementally, and a pair is pruned once it is unlikely to be similar.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from lakeferry.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    segment_ids,
    mix64,
    window_hashes,
)

SIGNATURE_VALUES = 128
VALUE_BYTES = 4
VALUES_PER_STEP = 32
MULTIPLIERS = mix64(np.arange(1, SIGNATURE_VALUES + 1, dtype=np.uint64)) | np.uint64(1)

# Number of shingles per matrix multiplication when computing intersection sizes.
SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.
    A pair is pruned without verification only if its probability of matching is below ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def posterior(self, matches: int, num_hashes: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior, computing the beta tail as a binomial sum."""
        trials = num_hashes + 1
        p = self.threshold
        q = 1 - self.threshold
        return sum(
            math.comb(trials, k) * p**k * q ** (trials - k) for k in range(matches + 1)
        )

    def min_matches(self, num_hashes: int) -> int:
        """Return the minimum number of matches out of ``num_hashes`` for a pair to remain a candidate."""
        return next(
            matches
            for matches in range(num_hashes + 1)
            if self.posterior(matches, num_hashes) >= self.tolerance
        )

    def band_values(self) -> int:
        """Return the largest LSH band width whose false negative rate at the threshold is within the tolerance."""
        for width in range(SIGNATURE_VALUES, 1, -1):
            if (1 - self.threshold**width) ** (
                SIGNATURE_VALUES // width
            ) <= self.tolerance:
                return width
        return 1

    def is_reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold using integer arithmetic, so that pairs exactly at the threshold match."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased shingles, with offsets. No set is empty."""
    words = EncodedWords.of(texts)
    hashes, offsets = window_hashes(words.hashes(), words.offsets, shingle_words)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one MinHash signature per set. Keeps the low 32 bits, as the high bits of a minimum tend towards zero."""
    permuted = np.empty_like(shingles)
    minima = [
        np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), offsets[:-1])
        for factor in MULTIPLIERS
    ]
    return np.column_stack(minima).astype(np.uint32)


def prune_pairs(
    signatures: np.ndarray, pairs: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Return the row index ``pairs`` whose cumulative signature matches reach ``min_matches`` at every step."""
    matches = np.zeros(len(pairs), np.int32)
    for chunk, required_matches in zip(
        np.hsplit(signatures, len(min_matches)), min_matches
    ):
        matches += (chunk[pairs[:, 0]] == chunk[pairs[:, 1]]).sum(axis=1)
        pairs = pairs[matches >= required_matches]
        matches = matches[matches >= required_matches]
    return pairs


def count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    num_sets = len(offsets) - 1
    sort_indices = np.argsort(shingles)
    equals_next = shingles[sort_indices[:-1]] == shingles[sort_indices[1:]]
    equals_previous = np.insert(equals_next, 0, False)
    is_shared = equals_previous | np.append(equals_next, False)
    rows = segment_ids(offsets)[sort_indices[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    splits = np.flatnonzero(np.diff(columns // SHINGLES_PER_PRODUCT)) + 1
    counts = np.zeros((num_sets, num_sets), np.int64)
    for batch_rows, batch_columns in zip(
        np.split(rows, splits), np.split(columns % SHINGLES_PER_PRODUCT, splits)
    ):
        incidence = np.zeros((num_sets, batch_columns.max(initial=0) + 1), np.float32)
        incidence[batch_rows, batch_columns] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
