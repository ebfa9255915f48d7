"""Check job output against hand-computed results on small synthetic tables.

With ``TINY_WORD_LISTS``, the content words are "fire", "good" and "kindly".
"""

from datetime import date, datetime
from math import log

import pytest

from corpusml.cli import JOBS
from tests.samples import TINY_WORD_LISTS, write_tables

LATE = datetime(2024, 3, 1, 23, 59)
NEXT_DAY = datetime(2024, 3, 2)
TABLES = {
    "articles": [
        (1, "Post", None, None, "Very good", "fire", "fire"),
        (2, "Post", None, None, "not", "very", "good fire"),
        (3, "Post", None, None, None, "good", "good"),
        (4, None, None, None, "fire", "", "plain"),
        (5, None, None, None, "kindly", "good", "dull"),
        (6, "Wire", None, None, "the", "cat", "best"),
    ],
    "tweets_a": [
        (1, 7, LATE, "not good", 0, None),
        (1, 7, LATE, "The cat quickly left Paris, left fire", 0, None),
        (2, None, None, "fire", 0, None),
        (3, 8, NEXT_DAY, None, 0, None),
    ],
    "tweets_b": [(1, 8, NEXT_DAY, "good good", 0, None), (4, 8, NEXT_DAY, "", 0, None)],
    "authenticity_texts": [
        (1, "train", "Good, 2 fire!", "1"),
        (2, "train", "the", "1"),
        (3, "train", None, None),
        (4, "test", " ", None),
    ],
    "labelled_tweets": [
        (1, "train", None, None, "a", "1"),
        (2, "train", None, None, "a", "x"),
        (3, "train", None, None, "a", "x"),
        (4, "train", None, None, "a", None),
        (5, "train", None, None, None, "1"),
        (6, "test", None, None, "😀é", "1"),
    ],
    "documents": [
        (1, "a b b", "en"),
        (2, "A b", "en"),
        (3, "a1c", "en"),
        (4, "a b", "fr"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES, **TINY_WORD_LISTS)


def round_floats(rows):
    return [
        [round(value, 6) if isinstance(value, float) else value for value in row]
        for row in rows
    ]


def test_ambiguous_word_is_filtered_by_contextual_pos_tag(spark, tmp_path):
    unambiguous_tags = [
        ("good", "JJ", 1),
        ("fire", "NN", 1),
        ("sing", "VB", 1),
        ("now", "RB", 1),
    ]
    tags = [("well", "NN", 5), ("well", "RB", 5), *unambiguous_tags]
    texts = ["A good well", "Sing very well", "the", *["good fire", "sing now"] * 10]
    word_lists = TINY_WORD_LISTS | {
        "word_tags": tags,
        "dictionary_words": [("well",), ("good",), ("sing",)],
    }
    tweets = [
        (tweet_id, None, None, text, None, None) for tweet_id, text in enumerate(texts)
    ]
    cleaned_df = JOBS["clean_words_in_context"](
        spark, write_tables(tmp_path, tweets_a=tweets, tweets_b=[], **word_lists)
    )
    assert round_floats(sorted(cleaned_df.collect())[:3]) == [
        [0, 0, "good well", "good well", 0.7, "positive"],
        [0, 1, "sing well", "sing", 0.0, "neutral"],
        [0, 2, "", "", None, None],
    ]
