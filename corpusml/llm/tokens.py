"""Encoding of text into token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from corpusml.llm.arrays import to_list_array, slice_by_weight, to_numpy

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Token ids are passed between operators as raw bytes of this dtype.
TOKEN_DTYPE = np.dtype("<u4")

# Bytes of text to encode per chunk. Larger chunks have a higher proportion of duplicate words.
ENCODING_BYTES = 2**22
MAX_REMEMBERED_WORDS = 2**20

_ID_LIST_TYPE = pa.list_(pa.uint32())
_TOKENIZER_BATCH_BYTES = 2**15
_WORDS_PER_PHRASE = 100
_SENTINEL = "\x01"
_PUNCTUATION = ".,;:!?"
_SPACING_PROBE = " One two\tthree's,\n\n4 5  é.\r\n(six)\x0b-\x0c- "


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is serialised with the tasks, so executors do not need the vocabulary file.

    Attributes:
        definition: the contents of the vocabulary file.
        specials_as_text: whether special token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str | None = None, specials_as_text: bool = False
    ) -> Encoder:
        """Load a vocabulary file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(file.read_text(encoding="utf-8"), specials_as_text)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and offsets, with ``end_id`` after each untruncated text. Nulls count as empty."""
        ids, offsets = _load_tokenizer(self).encode(
            texts.cast(pa.string()).fill_null("")
        )
        # Arrow's allocator would otherwise retain several times the memory in use.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], end_id).astype(
            TOKEN_DTYPE, copy=False
        ), offsets + np.arange(len(offsets))


class _CachingTokenizer:
    """Caches the token ids of each distinct word, provided the tokenizer ignores whitespace between words."""

    def __init__(self, encoder: Encoder):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(encoder.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = encoder.specials_as_text
        self._words = pa.array([], pa.string())
        self._word_ids = self._encode_each(self._words)
        text_ids, word_ids = (
            self._encode_each(pa.array(x))
            for x in ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        self._ignores_spacing = text_ids.flatten().equals(word_ids.flatten())
        self._passes_plain_words = _passes_plain_words(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._ignores_spacing:
            ids = self._encode_each(texts)
            return to_numpy(ids.flatten()), to_numpy(ids.offsets)
        words = pc.ascii_split_whitespace(texts)
        ids = self._look_up(words.flatten())
        return to_numpy(ids.flatten()), to_numpy(ids.offsets.take(words.offsets))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            # Evict the newest cache entries, since frequent words tend to be seen first.
            retained = slice(MAX_REMEMBERED_WORDS * 3 // 4)
            self._words, self._word_ids = (
                self._words[retained],
                self._word_ids[retained],
            )
        dict_encoded = words.dictionary_encode()
        # Build the hash table from the chunk's words and probe with the cached words to keep the table small.
        dict_indices = to_numpy(
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1)
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(cache_misses)]
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        return self._word_ids.take(cache_indices[to_numpy(dict_encoded.indices)])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, with a model-only fast path for plain words (ASCII letters plus any trailing punctuation)."""
        is_plain = (
            to_numpy(pc.ascii_is_alpha(pc.ascii_rtrim(words, _PUNCTUATION)))
            & self._passes_plain_words
        )
        plain = np.flatnonzero(is_plain)
        others = np.flatnonzero(~is_plain)
        ids = pa.concat_arrays(
            [
                self._encode_plain(words.take(plain)),
                self._encode_phrases(words.take(others)),
            ]
        )
        return ids.take(np.argsort(np.append(plain, others), kind="stable"))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = [], [0]
        for word in to_numpy(pc.ascii_lower(words)):
            letters = word.rstrip(_PUNCTUATION)
            ids += [token.id for token in tokenize(letters)]
            if punctuation := word[len(letters) :]:
                ids += [token.id for token in tokenize(punctuation)]
            offsets.append(len(ids))
        return to_list_array(np.array(ids, TOKEN_DTYPE), np.array(offsets))

    def _encode_phrases(self, words: pa.Array) -> pa.ListArray:
        """Encode words in sentinel-delimited batches to amortise the fixed overhead per text."""
        phrases = [
            f" {_SENTINEL} ".join([*batch, ""])
            for batch in batched(to_numpy(words), _WORDS_PER_PHRASE)
        ]
        encoded = self._encode_each(pa.array([_SENTINEL, *phrases]))
        sentinel_ids = encoded[0].as_py()
        ids = to_numpy(encoded[1:].flatten())
        sentinel_pos = np.flatnonzero(np.isin(ids, sentinel_ids))
        if len(sentinel_ids) != 1 or len(sentinel_pos) != len(words):
            return self._encode_each(words)
        return to_list_array(
            np.delete(ids, sentinel_pos),
            np.append(0, sentinel_pos - np.arange(len(sentinel_pos))),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = []
        for row_slice in slice_by_weight(
            to_numpy(pc.binary_length(texts)), _TOKENIZER_BATCH_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.chunked_array(encoded, _ID_LIST_TYPE).combine_chunks()


def _passes_plain_words(tokenizer: Tokenizer) -> bool:
    """Check whether preprocessing only lowercases plain words and splits off their trailing punctuation."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    if any(set(token) <= set(ascii_letters + _PUNCTUATION) for token in added_tokens):
        return False
    suffixes = ["", *_PUNCTUATION, _PUNCTUATION * 2]
    probe = tokenizer.normalizer.normalize_str(
        " ".join(ascii_letters + suffix for suffix in suffixes)
    )
    expected = [
        piece
        for suffix in suffixes
        for piece in (ascii_letters.lower(), suffix)
        if piece
    ]
    return [
        piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)
    ] == expected


_load_tokenizer = lru_cache(maxsize=1)(_CachingTokenizer)
