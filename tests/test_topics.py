import math
import random
from collections import Counter
from itertools import combinations

import pytest

from corpusml.operators.topics import WeightedCorpus
from corpusml.plans import articles, corpora
from tests.brute_force import is_plausible_share
from tests.comparison import assert_rows_equal
from tests.samples import create_df, write_tables

TOPIC_WORDS = (
    ["sail", "mast", "keel", "deck", "helm"],
    ["oven", "loaf", "yeast", "crust", "flour"],
)


@pytest.fixture(scope="module")
def article_words(spark, odd_data):
    cleaned_rows = articles.clean_content_words(spark, odd_data).collect()
    return {row.article_id: row.content_words.split() for row in cleaned_rows}


def assert_topic_terms_ranked(rows, n_topics):
    rows = sorted(rows)
    assert [row[:2] for row in rows] == [
        (topic, rank) for topic in range(n_topics) for rank in range(1, 6)
    ]
    for topic in range(n_topics):
        terms, weights = zip(
            *((row.term, row.weight) for row in rows if row.topic == topic)
        )
        assert len(set(terms)) == 5
        assert list(weights) == sorted(weights, reverse=True) and 0 < sum(weights) <= 1


def test_recovers_synthetic_topics(spark):
    rng = random.Random(4)
    docs = [
        (i, ["everywhere", *rng.choices(TOPIC_WORDS[i % 2], k=300)]) for i in range(40)
    ]
    docs += [(-1, ["everywhere", "rare"])]
    model = WeightedCorpus.prepare(
        create_df(spark, "id int, words array<string>", *docs), "id"
    ).fit_topics(2)

    terms = {row.topic: set(row.terms) for row in model.describe().collect()}
    assert sorted(map(sorted, terms.values())) == sorted(map(sorted, TOPIC_WORDS))
    for row in model.mixtures().collect():
        if row.id == -1:
            assert (row.shares, row.main_topic) == ([0.5, 0.5], 0)
        else:
            assert terms[row.main_topic] == set(TOPIC_WORDS[row.id % 2])

    unseen_df = model.mixtures(
        create_df(
            spark, "words array<string>", *((words[:2],) for words in TOPIC_WORDS)
        )
    )
    assert all(set(row.words) < terms[row.main_topic] for row in unseen_df.collect())


def test_article_topic_terms_are_ranked_and_match_vocabulary(
    spark, odd_data, article_words
):
    rows = articles.article_topics(spark, odd_data).collect()
    assert_topic_terms_ranked(rows, 2)
    vocabulary = {
        row.term: row for row in articles.article_vocabulary(spark, odd_data).collect()
    }
    for row in rows:
        assert (row.term_index, row.n_docs) == (
            vocabulary[row.term].term_index,
            len(article_words),
        )
        assert vocabulary[row.term].n_docs >= 3


def test_topic_shares_and_tones_cover_all_articles(spark, odd_data, article_words):
    shares = sorted(articles.article_topic_mix(spark, odd_data).collect())
    assert [row[:3] for row in shares] == [
        (article_id, topic, len(words))
        for article_id, words in sorted(article_words.items())
        for topic in (0, 1)
    ]
    for first, second in zip(shares[::2], shares[1::2]):
        assert first.share + second.share == pytest.approx(1)
        assert (first.is_main, second.is_main) == (
            first.share >= second.share,
            first.share < second.share,
        )

    tone_counts = Counter(
        row.tone for row in articles.article_sentiment(spark, odd_data).collect()
    )
    crosstab = articles.topic_tone(spark, odd_data).collect()
    assert len(crosstab) == 6 and all(
        len(row.terms) == 5 and row.n_tone == tone_counts[row.tone] for row in crosstab
    )
    assert {
        tone: sum(row.n for row in crosstab if row.tone == tone) for tone in tone_counts
    } == tone_counts


def test_coherence_matches_umass_formula(spark, odd_data, article_words):
    def count_docs(*terms):
        return sum(
            all(term in words for term in terms) for words in article_words.values()
        )

    rows = sorted(articles.topic_coherence(spark, odd_data).collect())
    assert [row[:2] for row in rows] == [
        (k, topic) for k in (2, 6) for topic in range(k)
    ]
    for row in rows:
        expected = sum(
            math.log((count_docs(a, b) + 1) / count_docs(a))
            for a, b in combinations(row.terms, 2)
        )
        assert row.coherence == pytest.approx(expected)


def test_corpus_topics_use_20_percent_sample_of_cleaned_tweets(spark, odd_data):
    rows = corpora.corpus_topics(spark, odd_data).collect()
    assert_topic_terms_ranked(rows, 6)
    assert rows[0].n_rows == corpora.corpus_tone(spark, odd_data).count()
    assert is_plausible_share(rows[0].n_sample, rows[0].n_rows, 0.2)


def test_assigns_topic_to_every_cleaned_tweet_with_nonzero_term_weights(
    spark, odd_data
):
    rows = corpora.tweet_topics(spark, odd_data).collect()
    tones_df = corpora.corpus_tone(spark, odd_data).select("label", "tweet_id", "tone")
    assert_rows_equal(tones_df, [row[:3] for row in rows])
    assert {row[3:] for row in rows if row.topic is None} == {(None, None, None)}
    rows = [row for row in rows if row.topic is not None]
    assert all(1 / 6 - 1e-9 <= row.share <= 1 and len(row.terms) == 5 for row in rows)
    assert (
        len({(row.topic, *row.terms) for row in rows})
        == len({row.topic for row in rows})
        > 1
    )


def test_zero_weight_articles_yield_no_topics_and_uniform_mixture(
    spark, word_lists, tmp_path
):
    data_dir = write_tables(
        tmp_path, articles=[(1, None, None, None, "harbour", "", "")], **word_lists
    )
    for job in (articles.article_topics, articles.topic_tone, articles.topic_coherence):
        assert job(spark, data_dir).collect() == []
    assert_rows_equal(
        articles.article_topic_mix(spark, data_dir),
        [(1, 0, 1, 0.5, True), (1, 1, 1, 0.5, False)],
    )


def test_empty_corpus_yields_no_topics(spark, empty_data):
    assert corpora.corpus_topics(spark, empty_data).collect() == []
    assert corpora.tweet_topics(spark, empty_data).collect() == []
