"""Shingling, min-max hash signatures and exact Jaccard comparison for batches of documents.

Min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013) keeps both the minimum and maximum of a set
under each permutation. Each matches between two sets with probability equal to their Jaccard
similarity, so a signature needs half the permutations of MinHash and has slightly lower variance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.words import splitmix64_mix, split_words

_MAX_BANDS = 48
_CACHED_VALUES = 1 << 15
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``threshold``. ``miss_rate`` is the false negative rate: the probability that a pair
    exactly at the threshold shares no LSH band. It drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Shingles need a word, and the threshold and miss rate are shares"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective (bands, permutations per band), within ``_MAX_BANDS`` if possible."""
        for permutations in range(8, 0, -1):
            band_miss_rate = max(
                1 - self.threshold ** (2 * permutations), self.miss_rate
            )
            bands = math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))
            if bands <= _MAX_BANDS:
                break
        return bands, permutations

    def holds(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic.
        Accepts integers, arrays or columns.
        """
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return ratio.denominator * intersection_size >= ratio.numerator * union_size


def compute_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.
    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.per_text()
    tokens = np.append(words.hashes(), np.zeros(width, np.uint64))
    remaining = np.cumsum(word_counts)[words.owners] - np.arange(len(words.owners))
    hashes = np.zeros(len(remaining), np.uint64)
    for offset in range(width):
        hashes = splitmix64_mix(
            hashes + tokens[offset : offset + len(hashes)] * (remaining > offset)
        )
    is_shingle_start = remaining >= np.minimum(word_counts, width)[words.owners]
    end_offsets = np.cumsum(words.per_text(is_shingle_start))
    hashes_by_text = np.split(hashes[is_shingle_start].view(np.int64), end_offsets[:-1])
    sets = [np.unique_counts(shingles).values for shingles in hashes_by_text]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, sets)]), np.concatenate(sets)
    )


def compute_signatures(sets: pa.ListArray, permutations: int, seed: int) -> np.ndarray:
    """Return the minimum and maximum hash for each set and permutation. Empty sets get zeros."""
    offsets = sets.offsets.to_numpy()
    values = sets.values.to_numpy().astype(np.uint32)
    keys = (
        np.random.default_rng(seed)
        .integers(1 << 32, size=(permutations, 2))
        .astype(np.uint32)
    )
    signatures = np.zeros((permutations, 2, len(sets)), np.uint32)
    nonempty = np.flatnonzero(np.diff(offsets))
    # Process sets in small chunks that stay in the CPU cache across all permutations.
    for chunk in np.split(
        nonempty, np.flatnonzero(np.diff(offsets[nonempty] // _CACHED_VALUES)) + 1
    ):
        if not len(chunk):
            continue
        start = offsets[chunk[0]]
        end = offsets[chunk[-1] + 1]
        chunk_values = values[start:end]
        chunk_offsets = offsets[chunk] - start
        for i, (multiplier, mask) in enumerate(keys):
            permuted = (chunk_values ^ mask) * (multiplier | 1)
            signatures[i, 0, chunk] = np.minimum.reduceat(permuted, chunk_offsets)
            signatures[i, 1, chunk] = np.maximum.reduceat(permuted, chunk_offsets)
    return signatures.transpose(2, 0, 1)


def compute_band_keys(sets: pa.ListArray, config: SimilarityConfig) -> pa.ListArray:
    """Hash each LSH band of each set's signature to a 64-bit key, salted with the band index."""
    bands, permutations = config.banding
    signatures = compute_signatures(sets, bands * permutations, config.seed).astype(
        np.uint64
    )
    packed = (signatures[..., 0] << 32 | signatures[..., 1]).reshape(
        len(sets), bands, permutations
    )
    keys = splitmix64_mix(np.arange(1, bands + 1, dtype=np.uint64))
    for i in range(permutations):
        keys = splitmix64_mix(keys + packed[..., i])
    return pa.ListArray.from_arrays(
        np.arange(len(sets) + 1) * bands, keys.ravel().view(np.int64)
    )


def find_spanning_edges(
    labels: np.ndarray, sets: pa.ListArray, config: SimilarityConfig
) -> list[tuple[int, int]]:
    """Compare all pairs of sets by exact Jaccard similarity, and return a minimal list of edges
    between ``labels`` that preserves the connected components.
    """
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(sets.flatten().to_numpy(), sizes)
    adjacency = config.holds(overlaps, sizes[:, None] + sizes - overlaps) | (
        labels[:, None] == labels
    )
    roots = np.arange(len(labels))
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = min_roots[min_roots]
    edges = zip(labels[roots].tolist(), labels.tolist())
    return sorted({(root, label) for root, label in edges if root != label})


def _intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles."""
    order = np.argsort(values)
    is_repeat = np.diff(values[order]) == 0
    is_shared = np.append(is_repeat, False) | np.append(False, is_repeat)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~np.append(False, is_repeat)[is_shared]) - 1
    n_columns = int(columns[-1]) + 1 if len(columns) else 0
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_size = _MATRIX_CELLS // len(sizes)
    for start in range(0, n_columns, chunk_size):
        low, high = np.searchsorted(columns, [start, start + chunk_size])
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[low:high], columns[low:high] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
