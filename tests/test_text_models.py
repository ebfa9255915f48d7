"""Tests for the text classifiers: holdout performance, label decoding and degenerate training data."""

import random

import pytest

from corpusml.plans import corpora, labelled_tweets
from tests.brute_force import is_plausible_share
from tests.samples import EDGE_CASE_TEXTS, write_tables

WORDS_BY_TARGET = {"0": ["xqzal", "xqzeb", "xqzic"], "1": ["vrkol", "vrkum", "vrkyn"]}


@pytest.fixture(scope="module")
def planted_tweets(word_lists, tmp_path_factory):
    """Write synthetic tweets with a distinct vocabulary per target. Target '0' is the minority class here."""
    rng = random.Random(6)
    train_rows = [
        (
            i,
            "train",
            None,
            None,
            " ".join(rng.choices(WORDS_BY_TARGET[target], k=12)),
            target,
        )
        for i, target in enumerate(rng.choices("01", [1, 2], k=400), 100)
    ]
    invalid_rows = [
        (90, "train", None, None, "xqzal", "yes"),
        (91, "train", None, None, None, "1"),
    ]
    unlabelled_rows = [(92, "train", None, None, "xqzal xqzeb", None)]
    test_texts = [" ".join(words * 4) for words in WORDS_BY_TARGET.values()] + [
        "xqzal " * 500,
        *EDGE_CASE_TEXTS,
    ]
    test_rows = [
        (i, "test", None, None, text, None) for i, text in enumerate(test_texts)
    ]
    rows = train_rows + invalid_rows + unlabelled_rows + test_rows
    return write_tables(
        tmp_path_factory.mktemp("planted"), labelled_tweets=rows, **word_lists
    )


def assert_predictions(rows):
    rows = sorted(rows, key=lambda row: row.post_id)
    assert len(rows) == 3 + sum(text is not None for text in EDGE_CASE_TEXTS)
    assert [row.predicted_target for row in rows[:2]] == list(WORDS_BY_TARGET)
    for row in rows:
        assert 0 <= row.probability <= 1
        assert row.probability == 0.5 or row.predicted_target == str(
            int(row.probability > 0.5)
        )


def test_corpus_models_train_on_20_percent_sample(spark, medium_data):
    rows = {
        row.model: row for row in corpora.corpus_models(spark, medium_data).collect()
    }
    assert set(rows) == {"naive_bayes", "random_forest"}
    _, auc, n_rows, n_train, n_valid = rows["naive_bayes"]
    assert auc > 0.65
    assert is_plausible_share(n_train + n_valid, n_rows, 0.2)
    assert is_plausible_share(n_valid, n_train + n_valid, 0.2)


def test_tree_models_and_word_modes_use_same_split(spark, medium_data):
    models = {
        row.model: row
        for row in labelled_tweets.indexed_tree_models(spark, medium_data).collect()
    }
    comparison_rows = labelled_tweets.dictionary_mode_comparison(
        spark, medium_data
    ).collect()
    modes = {row.word_mode: row for row in comparison_rows}
    assert set(models) == {"random_forest", "gradient_boosting"} and set(modes) == {
        "unknown",
        "known",
        "all",
    }
    assert {row.positive_target for row in models.values()} == {"1"}
    assert modes["unknown"].auc == models["random_forest"].auc
    for row in [*models.values(), *modes.values()]:
        assert row.auc > 0.6 and row.auc == round(row.auc, 3)
        assert row[-3:] == modes["all"][-3:]


def test_tree_predictions_are_decoded_and_stored(spark, planted_tweets, tmp_path):
    labelled_tweets.tweet_test_predictions(spark, planted_tweets, str(tmp_path))
    stored_rows = spark.read.parquet(f"{tmp_path}/predictions").collect()
    for model in ("random_forest", "gradient_boosting"):
        assert_predictions([row for row in stored_rows if row.model == model])


def test_mlp_separates_synthetic_classes(spark, planted_tweets):
    (row,) = labelled_tweets.embedding_mlp(spark, planted_tweets).collect()
    assert (row.model, row.n_rows) == ("embedding_mlp", 401)
    assert row.auc > 0.95


def test_saved_mlp_predicts_original_labels(spark, planted_tweets):
    assert_predictions(
        labelled_tweets.tweet_mlp_scores(spark, planted_tweets).collect()
    )


@pytest.mark.parametrize("data", ["one_class_data", "empty_data"])
@pytest.mark.parametrize(
    ("job", "n_models"),
    [
        (corpora.corpus_models, 2),
        (labelled_tweets.indexed_tree_models, 2),
        (labelled_tweets.dictionary_mode_comparison, 3),
        (labelled_tweets.embedding_mlp, 1),
    ],
)
def test_auc_is_null_without_both_classes(spark, request, data, job, n_models):
    assert [row.auc for row in job(spark, request.getfixturevalue(data)).collect()] == [
        None
    ] * n_models


@pytest.mark.parametrize(
    "job",
    [
        labelled_tweets.tweet_test_predictions,
        labelled_tweets.tweet_mlp_scores,
    ],
)
def test_predictions_are_null_without_both_classes(spark, one_class_data, job):
    assert {row[-2:] for row in job(spark, one_class_data).collect()} == {(None, None)}
