import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusml.llm.signatures import ShingleSets
from corpusml.llm.words import ALPHANUMERIC, Words
from tests.llm.helpers import ascii_lower, shingles

TEXTS = st.lists(st.none() | st.text("aaaaaAbÉ0😀\x00 \n.", max_size=60), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_split_matches_regex_and_assigns_one_hash_per_distinct_word(texts):
    words = Words.split(pa.array(texts, pa.string()), ALPHANUMERIC)
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert words.phrases(words.bounds[:-1], words.counts).to_pylist() == expected
    flat_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(flat_words, words.hashes, strict=True)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_chunk_order():
    chunk_a, chunk_b = "a" * 8, "b" * 8
    words = Words.split(
        pa.array([f"{chunk_a}{chunk_a}{chunk_b} {chunk_a}{chunk_b}{chunk_a}"]),
        ALPHANUMERIC,
    )
    assert words.hashes[0] != words.hashes[1]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_intersections_match_python_sets(texts, n_words):
    texts = ["a A a b a", *texts]
    actual = ShingleSets.of(pa.array(texts), n_words)
    expected = [shingles(text, n_words) for text in texts]
    assert actual.sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    assert actual.intersections(0, np.arange(len(texts))).tolist() == [
        len(expected[0] & shingle_set) for shingle_set in expected
    ]
