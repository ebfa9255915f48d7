"""Vectorized tokenization and hashing of text batches, without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corpusml.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    to_list_array,
    mix64,
    concat_ranges,
    to_numpy,
)

# Words are read in 8-byte lanes. The mask at index n keeps the first n bytes of a lane.
_LANE_BYTES = 8
_LANE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables marking which bytes of lowercased UTF-8 text are part of a word.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9a-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored in order as offsets into a shared buffer.

    Attributes:
        data: the concatenated text bytes, with A-Z lowercased and a space before each text.
        text_starts: the byte offset of each text in ``data``.
        starts, ends: the start and end byte offsets of each word in ``data``.
        bounds: word index offsets; text ``i`` contains the words ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes) -> Words:
        """Tokenize texts into maximal runs of ``word_bytes``. Null texts produce no words."""
        texts = texts.fill_null("")
        data = b" ".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * _LANE_BYTES]
        ).lower()
        text_starts = lengths_to_offsets(to_numpy(pc.binary_length(texts)) + 1) + 1
        word_mask = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data, text_starts[:-1], starts, ends, np.searchsorted(starts, text_starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(
            self.prefixes(_LANE_BYTES) + self.sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_indices = np.flatnonzero(self.sizes > _LANE_BYTES)
        n_lanes = (self.sizes[long_word_indices] - 1) // _LANE_BYTES
        word_indices = np.repeat(long_word_indices, n_lanes)
        lane_offsets = concat_ranges(1, n_lanes) * _LANE_BYTES
        lanes = self._read(
            self.starts[word_indices] + lane_offsets,
            np.minimum(self.sizes[word_indices] - lane_offsets, _LANE_BYTES),
        )
        lane_hashes = mix64(mix64(lanes) + lane_offsets.view(np.uint64))
        hashes[long_word_indices] += np.add.reduceat(
            lane_hashes, lengths_to_offsets(n_lanes)[:-1]
        )
        return hashes

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` bytes (at most 8) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.sizes, n_bytes))

    def suffixes(self, n_bytes: int) -> np.ndarray:
        """Return the last ``n_bytes`` bytes (at most 8) of each word, packed into an integer."""
        sizes = np.minimum(self.sizes, n_bytes)
        return self._read(self.ends - sizes, sizes)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the given ranges of consecutive words as lists of strings."""
        word_indices = concat_ranges(start_indices, lengths)
        sizes = self.sizes[word_indices]
        utf8_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[word_indices], sizes)
        ]
        offsets = pa.py_buffer(lengths_to_offsets(sizes))
        strings = pa.LargeStringArray.from_buffers(
            len(word_indices), offsets, pa.py_buffer(utf8_bytes)
        )
        return to_list_array(strings, lengths_to_offsets(lengths))

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return offsets - np.searchsorted(self._continuation_bytes, offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)

    def _read(self, offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return lanes[offsets] & _LANE_MASKS[n_bytes]


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine consecutive word hashes into n-gram hashes, indexed by each n-gram's first word."""
    ngram_count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:ngram_count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + ngram_count]
    return mix64(ngram_hashes)
