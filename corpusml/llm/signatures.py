"""Shingle sets and their b-bit MinHash signatures, based on Li and König."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from corpusml.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_last_axis,
    mix64,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
)
from corpusml.llm.words import NON_SPACE, Words, hash_ngrams


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text in a batch, stored as a ragged array."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> ShingleSets:
        """Build sets of ``n_words``-word shingles, lowercasing A-Z.

        A text with fewer words produces a single shingle, or none if it has no words.
        """
        words = Words.split(texts, NON_SPACE)
        # Zero-pad each text so shingles never cross text boundaries and a short text still fills one shingle.
        padded_offsets = lengths_to_offsets(words.counts + n_words - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
        counts = np.maximum(words.counts - n_words + 1, words.counts > 0)
        hashes = hash_ngrams(padded, n_words)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        unique_indices = find_run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return a digest of two 64-bit integers per set. Identical sets have identical digests."""
        return np.column_stack(
            [
                row_sums(self.hashes, self.bounds),
                row_sums(mix64(self.hashes), self.bounds),
            ]
        )

    def intersections(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``index``, which must be non-empty, with each set in ``other_indices``."""
        query_hashes = self.hashes[self.bounds[index] : self.bounds[index + 1]]
        other_hashes = self.hashes[
            concat_ranges(self.bounds[other_indices], self.sizes[other_indices])
        ]
        is_shared = (
            query_hashes.take(np.searchsorted(query_hashes, other_hashes), mode="clip")
            == other_hashes
        )
        return row_sums(is_shared, lengths_to_offsets(self.sizes[other_indices]))


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Attributes:
        shingle_words: the number of words in a shingle.
        threshold: the minimum Jaccard similarity for two shingle sets to be near duplicates.
        n_hashes: the number of MinHash values per set; must be a multiple of 64.
        bits: the number of low bits of each MinHash value stored in a signature.
        miss_rate: the maximum false negative rate for a pair exactly at the threshold, applied
            separately to LSH banding and signature filtering. It drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.n_hashes % 64 or not 0 < self.threshold <= 1:
            raise ValueError(
                "n_hashes must be a multiple of 64, and the threshold above 0 and at most 1"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss_rate``, which minimizes false positives."""
        miss_rates = {
            r: (1 - self.threshold**r) ** (self.n_hashes // r)
            for r in range(1, self.n_hashes + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff. A pair at the threshold falls below it with probability at most ``miss_rate``."""
        n = self.n_hashes
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        pmf = np.ones(1)
        for _ in range(n):
            pmf = np.convolve(pmf, [1 - match_prob, match_prob])
        return float(
            self._corrected(np.searchsorted(np.cumsum(pmf), self.miss_rate, "right"))
        )

    def minima(self, shingles: ShingleSets) -> np.ndarray:
        """Return one row of MinHash values per set, rehashed with ``mix64``."""
        values = (shingles.hashes >> 16).astype(np.uint32) | 1
        non_empty = shingles.sizes > 0
        multipliers = (
            mix64(
                np.arange(1, self.n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        starts = shingles.bounds[:-1][non_empty]
        permuted = np.empty_like(values)
        minima_per_hash = [
            np.minimum.reduceat(np.multiply(values, m, out=permuted), starts)
            for m in multipliers
        ]
        minima = np.zeros((len(non_empty), self.n_hashes), np.uint64)
        minima[non_empty] = np.column_stack(minima_per_hash)
        return mix64(minima)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key for each band of each row. Rows that share a key are candidate pairs."""
        n_bands = self.n_hashes // self.band_rows
        bands = minima[:, : n_bands * self.band_rows].reshape(
            len(minima), n_bands, self.band_rows
        )
        return hash_last_axis(bands, np.arange(n_bands))

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row's MinHash values into 64-bit words, one bit plane at a time."""
        low_bits = minima.astype(np.uint32)
        bit_planes = [
            np.packbits(low_bits >> bit & 1, axis=1) for bit in range(self.bits)
        ]
        return np.concatenate(bit_planes, axis=1).view(np.int64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for random collisions."""
        bit_planes = np.split((left ^ right).view(np.uint64), self.bits, axis=1)
        n_different = np.bitwise_count(np.bitwise_or.reduce(bit_planes)).sum(
            axis=1, dtype=np.int64
        )
        return self._corrected(self.n_hashes - n_different)

    def is_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
        return self._ratio.denominator * intersection >= self._ratio.numerator * union

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def _corrected(self, n_equal: np.ndarray) -> np.ndarray:
        collision_prob = 2.0**-self.bits
        return (n_equal / self.n_hashes - collision_prob) / (1 - collision_prob)
