"""Wavelet matrix: a sequence stored as bit-planes that support rank and select queries."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from corpusml.llm.arrays import lengths_to_offsets

# The rank index stores one count per block of this many bits, adding 12.5% memory overhead per plane.
BLOCK_BITS = 512
_BLOCK_BYTES = BLOCK_BITS // 8
_BLOCK_PREFIX_MASKS = np.packbits(
    np.tri(BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view(np.uint64)
_SELECT_BATCH_SIZE = 2**13


def plane_bytes(length: int) -> int:
    """Return the byte size of a ``length``-bit plane, padded to whole blocks with room for ``rank(length)``."""
    return (length // BLOCK_BITS + 1) * _BLOCK_BYTES


class BitPlane:
    """A packed bit vector with vectorised rank and select queries."""

    def __init__(self, packed: np.ndarray, length: int):
        self._packed = packed
        self._blocks = packed.view(np.uint64).reshape(-1, BLOCK_BITS // 64)
        self._length = length

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def n_zeros(self) -> int:
        return self._length - int(self._ones_before[-1])

    def unpack(self) -> np.ndarray:
        return np.unpackbits(self._packed, count=self._length, bitorder="little").view(
            bool
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        ones = np.bitwise_count(self._blocks[block] & _BLOCK_PREFIX_MASKS[bit_offset])
        return self._ones_before[block] + ones.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * BLOCK_BITS - block_ranks
        positions = []
        for batch in np.array_split(ranks, len(ranks) // _SELECT_BATCH_SIZE + 1):
            block = np.searchsorted(block_ranks, batch, "right") - 1
            bits = np.unpackbits(
                self._blocks[block].view(np.uint8), axis=1, bitorder="little"
            )
            is_before_target = (
                np.cumsum(bits == bit, axis=1, dtype=np.int16)
                <= (batch - block_ranks[block])[:, None]
            )
            positions.append(block * BLOCK_BITS + is_before_target.sum(axis=1))
        return np.concatenate(positions)

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bits to the next plane, which orders zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


class WaveletMatrix:
    """A token id sequence that supports access, rank and locate queries without a full decode.

    Attributes:
        alphabet: the distinct ids in descending order of frequency. The planes store indices into
            this array, so the high-order planes are mostly zeros and compress well.
        packed: the bytes of each plane, starting with the most significant plane.
        length: the number of tokens.
    """

    def __init__(self, alphabet: np.ndarray, packed: np.ndarray, length: int):
        self.alphabet = alphabet
        self.packed = packed
        self.length = length
        self._planes = [BitPlane(plane, length) for plane in packed]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        frequencies = np.bincount(ids)
        alphabet = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ]
        id_to_code = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes = id_to_code[ids]
        n_planes = max(len(alphabet) - 1, 0).bit_length()
        packed = np.zeros((n_planes, plane_bytes(len(ids))), np.uint8)
        for plane, shift in zip(packed, reversed(range(n_planes)), strict=True):
            bits = codes & (1 << shift) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype(ids.dtype), packed, len(ids))

    def decode(self) -> np.ndarray:
        """Decode all ids in order. Inverting each plane's permutation is much cheaper than an ``access`` per id."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.unpack()
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[: plane.n_zeros]
            parent_codes[np.flatnonzero(bits)] = codes[plane.n_zeros :] | (1 << shift)
            codes = parent_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def rank(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token_id`` before each position."""
        if token_id not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._descend(token_id, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def locate(self, token_id: int) -> np.ndarray:
        """Return all positions of ``token_id`` in ascending order."""
        if token_id not in self.alphabet:
            return np.zeros(0, np.int64)
        positions = np.arange(*self._descend(token_id, np.array([0, self.length])))
        for plane, bit in reversed(list(self._path(token_id))):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _descend(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token_id):
            positions = plane.descend(positions, bit)
        return positions

    def _path(self, token_id: int) -> Iterator[tuple[BitPlane, int]]:
        code = int(np.argmax(self.alphabet == token_id))
        for plane, shift in zip(
            self._planes, reversed(range(len(self._planes))), strict=True
        ):
            yield plane, code >> shift & 1
