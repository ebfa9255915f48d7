"""Tests that high-dimensional vector operations and iterative jobs avoid unnecessary shuffles and writes."""

import random

import numpy as np
import pytest

from corpusml.operators import embeddings
from corpusml.operators.embeddings import WordEmbedding
from corpusml.operators.neighbours import with_nearest_words
from corpusml.plans import articles, corpora
from tests import costs
from tests.samples import create_df

DIMENSIONS = 500
VECTOR_BYTES = 4 * DIMENSIONS


def create_random_vectors_df(spark, n_words):
    matrix = (
        np.random.default_rng(3).normal(size=(n_words, DIMENSIONS)).astype(np.float32)
    )
    return create_df(
        spark,
        "word string, vector array<float>",
        *((str(i), row) for i, row in enumerate(matrix)),
    )


def test_neighbour_search_does_not_shuffle_vectors_to_every_block(spark):
    neighbours_df = with_nearest_words(
        create_random_vectors_df(spark, 600), 5, block_words=120
    )
    assert costs.measure_shuffle_bytes(neighbours_df) < 3 * 600 * VECTOR_BYTES


def test_embed_amortizes_vector_shuffle_across_sentences(spark):
    words_expr = "transform(sequence(0, 99), i -> string((id + i) % 200)) AS words"
    sentences_df = spark.range(20_000).selectExpr("id", words_expr)
    embedded_df = WordEmbedding(create_random_vectors_df(spark, 200), DIMENSIONS).embed(
        sentences_df, "words", "id"
    )
    assert (
        costs.measure_shuffle_bytes(embedded_df.select("n_known"))
        < 80 * 200 * VECTOR_BYTES
    )


def test_training_rounds_do_not_rewrite_unused_word_vectors(spark):
    sentences_df = spark.range(1000).selectExpr(
        "id", "array(string(id), string(-1 - id)) AS words"
    )
    bytes_written = costs.measure_bytes_written(
        spark, lambda: WordEmbedding.fit(sentences_df, "words", "id", block_tokens=350)
    )
    assert bytes_written < 5 * 2000 * VECTOR_BYTES


def test_embeddings_are_independent_of_block_to_task_assignment(spark, monkeypatch):
    rng = random.Random(7)
    rows = ((i, [str(rng.randrange(300)) for _ in range(6)]) for i in range(400))
    sentences_df = create_df(spark, "id int, words array<string>", *rows)

    def fit(n_tasks):
        monkeypatch.setattr(embeddings, "_USUAL_TEAMS", n_tasks)
        vectors_df = WordEmbedding.fit(
            sentences_df, "words", "id", 16, block_tokens=250, max_waves=2
        ).vectors
        return np.array([[row.n, *row.vector] for row in sorted(vectors_df.collect())])

    assert fit(2) == pytest.approx(fit(5), abs=1e-4)


def test_tweet_topics_avoids_long_shuffle_lineage(spark, small_data):
    assert (
        costs.measure_max_stages_per_job(
            spark, lambda: corpora.tweet_topics(spark, small_data).collect()
        )
        < 10
    )


def test_topic_tone_avoids_long_shuffle_lineage(spark, small_data):
    assert (
        costs.measure_max_stages_per_job(
            spark, lambda: articles.topic_tone(spark, small_data).collect()
        )
        < 10
    )


def test_topic_mix_avoids_long_shuffle_lineage(spark, small_data):
    assert (
        costs.measure_max_stages_per_job(
            spark, lambda: articles.article_topic_mix(spark, small_data).collect()
        )
        < 10
    )
