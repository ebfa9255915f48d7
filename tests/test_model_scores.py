"""Test per-row scores, hyperparameter search and backtesting against a pure-Python naive Bayes."""

import hashlib
import math
from datetime import datetime
from statistics import mean

import pytest

from corpusml.operators.cleaning import filter_content_documents
from corpusml.operators.hashing import hash_words
from corpusml.operators.lexicon import Lexicon
from corpusml.plans import corpora
from corpusml.sources.tables import read_table
from tests.brute_force import auc, fit_reference_naive_bayes
from tests.comparison import assert_rows_equal
from tests.samples import create_df, write_tables


def assert_scores_match_comparison(comparison, scores, extract_words):
    for model, expected_auc, n_rows, n_train, _ in comparison:
        model_rows = [row for row in scores if row.model == model]
        assert (len(model_rows), sum(row.part == "train" for row in model_rows)) == (
            n_rows,
            n_train,
        )
        assert all(row.prediction == (row.probability > 0.5) for row in model_rows)
        assert all(
            (row.margin is None) == (model != "naive_bayes") for row in model_rows
        )
        score_col = "margin" if model == "naive_bayes" else "probability"
        assert auc(
            (row[score_col], row.label) for row in model_rows if row.part == "valid"
        ) == pytest.approx(expected_auc)

    bayes_rows = [row for row in scores if row.model == "naive_bayes"]
    margin, _ = fit_reference_naive_bayes(
        [(extract_words(row), row.label) for row in bayes_rows if row.part == "train"],
        width=262_144,
    )
    assert [row.margin for row in bayes_rows] == pytest.approx(
        [margin(extract_words(row)) for row in bayes_rows]
    )
    assert all(
        row.probability == pytest.approx((1 + math.tanh(row.margin / 2)) / 2)
        for row in bayes_rows
    )


def test_tweet_scores_reproduce_model_comparison_auc(spark, odd_data):
    scores = corpora.corpus_holdout_scores(spark, odd_data).collect()
    assert {row.part for row in scores} == {"train", "valid", "unsampled"}
    comparison = corpora.corpus_models(spark, odd_data).collect()
    assert_scores_match_comparison(
        comparison, scores, lambda row: row.content_words.split()
    )


@pytest.mark.parametrize("job", [corpora.corpus_holdout_scores])
def test_scores_are_null_without_both_classes(spark, one_class_data, job):
    assert {row[-3:] for row in job(spark, one_class_data).collect()} == {
        (None, None, None)
    }


def test_backtest_matches_daily_retraining(spark, odd_data):
    dated_df = corpora.read_corpora(spark, odd_data).dropna(subset="created_at")
    tweets = filter_content_documents(
        dated_df, "tweet", Lexicon.read(spark, odd_data)
    ).collect()
    expected = []
    for day in {row.created_at.date() for row in tweets}:
        train = [
            (row.words, row.label) for row in tweets if row.created_at.date() < day
        ]
        test = [row for row in tweets if row.created_at.date() == day]
        (margin, n_terms), metrics = fit_reference_naive_bayes(train), (None, None)
        if n_terms and len({label for _, label in train}) == 2:
            scored = [(round(margin(row.words), 6), row.label) for row in test]
            metrics = sum((score > 0) == label for score, label in scored), auc(scored)
        expected.append((day, len(train), len(test), n_terms, *metrics))
    assert_rows_equal(corpora.corpus_model_backtest(spark, odd_data), expected)


def test_backtest_requires_both_corpora_and_a_vocabulary(
    spark, word_lists, empty_data, tmp_path
):
    def create_tweets(*days):
        return [(1, None, datetime(2024, 3, day), "harbour", 0, None) for day in days]

    data_dir = write_tables(
        tmp_path,
        tweets_a=create_tweets(1, 2, 2, 4),
        tweets_b=create_tweets(3),
        **word_lists,
    )
    expected = [
        (0, 1, 0, None, None),
        (1, 2, 0, None, None),
        (3, 1, 1, None, None),
        (4, 1, 1, 1, None),
    ]
    assert_rows_equal(
        corpora.corpus_model_backtest(spark, data_dir).drop("day"), expected
    )
    assert corpora.corpus_model_backtest(spark, empty_data).collect() == []
