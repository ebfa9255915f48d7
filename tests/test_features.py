"""Test vocabularies, hashed features and naive Bayes against brute-force and Spark ML implementations."""

import math
import re
from collections import Counter

import pytest

from corpusml.operators import hashing
from corpusml.operators.cleaning import filter_content_documents
from corpusml.operators.lexicon import Lexicon
from corpusml.operators.vocabulary import TermWeights, Vocabulary
from corpusml.plans import labelled_tweets
from corpusml.sources.tables import read_table
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import read_rows, create_df

DOCS = [
    (1, ["b", "a", "b", "d"]),
    (2, ["a", "b", "c"]),
    (3, ["c", "a", "b"]),
    (4, ["a"]),
]


@pytest.fixture(scope="module")
def statement_words(spark, odd_data):
    statements_df = read_table(spark, odd_data, "authenticity_texts")
    cleaned_df = filter_content_documents(
        statements_df, "text", Lexicon.read(spark, odd_data)
    )
    return dict(cleaned_df.select("text_id", "words").collect())


def test_max_terms_keeps_most_frequent_terms(spark):
    docs_df = create_df(spark, "id int, words array<string>", *DOCS)
    vocabulary = Vocabulary.fit(docs_df, "words", max_terms=2)
    assert_rows_equal(vocabulary.indexed_terms, [("a", 0, 4, 4), ("b", 1, 4, 3)])

    first_doc_df = docs_df.where("id = 1")
    assert_rows_equal(
        vocabulary.with_count_vectors(first_doc_df, "words").drop("words"),
        [(1, 2, [0, 1], [1, 2])],
    )
    weights = vocabulary.with_tf_idf(first_doc_df, "words", "weights").first().weights
    assert_rows_equal(weights, [("a", 1, 4, 0.0), ("b", 2, 3, 2 * math.log(5 / 4))])


@pytest.mark.parametrize(
    ("use_idf", "expected"),
    [(True, {"b": 2 * math.log(5 / 4)}), (False, {"a": 1, "b": 2, "c": 0, "d": 1})],
)
def test_feature_vectors_have_a_slot_for_each_weighted_term(spark, use_idf, expected):
    docs_df = create_df(spark, "id int, words array<string>", *DOCS)
    weights = TermWeights.of(Vocabulary.fit(docs_df, "words").terms, len(DOCS), use_idf)
    features = weights.vectorizer.transform(docs_df.where("id = 1")).first().features
    assert dict(zip(weights.vectorizer.slots, features.toArray())) == pytest.approx(
        expected
    )


def test_hash_buckets_match_standard_murmur3(spark):
    assert [brute_force.bucket(word, 10) for word in "abc"] == [7, 5, 8]
    docs_df = create_df(spark, "words array<string>", (["a", "b", "c", "a"],), ([],))
    assert_rows_equal(
        hashing.hash_words(docs_df, "words", 10), [(["5", "7", "7", "8"],), ([],)]
    )


def test_compact_features_and_category_indices_match_reference(spark, odd_data):
    labelled_ids = {
        post_id
        for post_id, subset, *_, target in read_rows(odd_data, "labelled_tweets")
        if subset == "train" and target in ("0", "1")
    }
    counts = {}
    for row in labelled_tweets.clean_social_text(spark, odd_data).collect():
        if row.post_id in labelled_ids:
            tokens = (
                []
                if row.unknown_words.isspace()
                else re.split(r"\s", row.unknown_words.rstrip())
            )
            counts[row.post_id] = Counter(
                brute_force.bucket(token, 20) for token in tokens
            )

    expected_features, expected_slots = [], []
    for bucket in range(20):
        idf = math.log(
            (len(counts) + 1) / (sum(bucket in tf for tf in counts.values()) + 1)
        )
        distinct_weights = sorted({tf[bucket] * idf for tf in counts.values()})
        for post_id, tf in counts.items():
            weight = tf[bucket] * idf
            is_categorical = len(distinct_weights) <= 20
            expected_features.append((post_id, bucket, tf[bucket], weight))
            value = float(distinct_weights.index(weight)) if is_categorical else weight
            expected_slots.append((post_id, bucket, is_categorical, value))
    assert_rows_equal(
        labelled_tweets.compact_tweet_features(spark, odd_data), expected_features
    )
    assert_rows_equal(
        labelled_tweets.index_vector_slots(spark, odd_data), expected_slots
    )


@pytest.mark.parametrize(
    "job", [labelled_tweets.compact_tweet_features, labelled_tweets.index_vector_slots]
)
def test_empty_input_returns_no_compact_features(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
