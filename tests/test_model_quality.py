"""Test model quality on the largest dataset. To skip these tests, pass ``-m "not slow"``."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from corpusml.plans import labelled_tweets, signals
from tests import brute_force
from tests.samples import read_rows

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def large_data(data_root):
    return str(data_root / "sf0.1")


def test_mlp_holdout_auc_exceeds_threshold(spark, large_data):
    assert labelled_tweets.embedding_mlp(spark, large_data).first().auc > 0.7


def test_cooccurring_stems_have_similar_vectors(spark, large_data):
    top_stems = (
        labelled_tweets.word_vectors(spark, large_data)
        .orderBy("n", ascending=False)
        .take(200)
    )
    vectors = {
        row.stem: np.array(row.vector) / np.linalg.norm(row.vector) for row in top_stems
    }
    train_ids = {
        row[0] for row in read_rows(large_data, "labelled_tweets") if row[1] == "train"
    }
    cleaned = labelled_tweets.clean_stemmed_text(spark, large_data).collect()
    sentences = [
        sorted(vectors.keys() & row.stems.split())
        for row in cleaned
        if row.post_id in train_ids
    ]
    doc_freq = Counter(stem for stems in sentences for stem in stems)
    pair_counts = Counter(
        pair for stems in sentences for pair in combinations(stems, 2)
    )

    similarities = {True: [], False: []}
    for a, b in combinations(sorted(vectors), 2):
        similarities[
            pair_counts[a, b] * len(sentences) > doc_freq[a] * doc_freq[b]
        ].append(vectors[a] @ vectors[b])
    assert np.mean(similarities[True]) > np.mean(similarities[False])


@pytest.mark.parametrize(
    "job", [labelled_tweets.tweet_test_predictions, labelled_tweets.tweet_mlp_scores]
)
def test_probabilities_correlate_with_training_token_positive_rates(
    spark, large_data, job
):
    tweets = {row[0]: row for row in read_rows(large_data, "labelled_tweets")}
    token_counts = Counter()
    positive_counts = Counter()
    for _, subset, _, _, text, target in tweets.values():
        if subset == "train" and text and target in ("0", "1"):
            token_counts.update(brute_force.tokens(text))
            positive_counts.update(brute_force.tokens(text) * int(target))

    pairs = []
    for row in job(spark, large_data).collect():
        known_tokens = [
            token
            for token in brute_force.tokens(tweets[row.post_id][4])
            if token in token_counts
        ]
        if known_tokens:
            pairs.append(
                (
                    row.probability,
                    np.mean(
                        [
                            positive_counts[token] / token_counts[token]
                            for token in known_tokens
                        ]
                    ),
                )
            )
    assert np.corrcoef(*zip(*pairs))[0, 1] > 0.3


def test_decision_tree_accuracy_exceeds_threshold(spark, large_data):
    leaves = (
        signals.signal_tree_nodes(spark, large_data).where("feature IS NULL").collect()
    )
    n_correct = sum(
        max(leaf.n_positive, leaf.n_rows - leaf.n_positive) for leaf in leaves
    )
    assert n_correct > 0.75 * sum(leaf.n_rows for leaf in leaves)


def test_clusters_explain_over_25_percent_of_variance(spark, large_data):
    clustered = signals.signal_clusters(spark, large_data).collect()
    points = {row[0]: row[2:5] for row in read_rows(large_data, "signals")}
    total_variance = np.var([points[row.reading_id] for row in clustered], axis=0).sum()
    assert np.mean([row.distance**2 for row in clustered]) < 0.75 * total_variance
