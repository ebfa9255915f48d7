import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from corpusml.operators.embeddings import WordEmbedding
from corpusml.operators.neighbours import with_nearest_words
from corpusml.plans import labelled_tweets
from tests.comparison import assert_rows_equal
from tests.samples import read_rows, create_df

TOPIC_WORDS = (["sail", "mast", "keel", "deck"], ["oven", "loaf", "yeast", "crust"])


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(5)
    topic_sentences = [rng.choices(TOPIC_WORDS[i % 2], k=8) for i in range(2000)]
    return [
        *topic_sentences,
        [],
        ["sail", "bilge", "mast", "jib"],
        ["oven", "scone", "loaf"],
        ["alone"],
    ]


def cosine_similarity(a, b):
    return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)


def create_sentences_df(spark, sentences):
    return create_df(spark, "id int, words array<string>", *enumerate(sentences))


@pytest.mark.parametrize(
    "blocks", [{}, {"block_tokens": 2000, "max_waves": 3}], ids=["one block", "waves"]
)
def test_each_word_has_distinct_vector_after_save_and_load(
    spark, sentences, blocks, tmp_path
):
    WordEmbedding.fit(
        create_sentences_df(spark, sentences), "words", "id", 200, **blocks
    ).save(f"{tmp_path}/model")
    embedding = WordEmbedding.load(spark, f"{tmp_path}/model")

    rows = embedding.vectors.collect()
    vectors = {row.word: np.array(row.vector) for row in rows}
    assert sorted(row[:2] for row in rows) == sorted(
        Counter(sum(sentences, [])).items()
    )
    assert len({tuple(vector) for vector in vectors.values()}) == len(vectors)
    assert all(vector.shape == (200,) and vector.any() for vector in vectors.values())

    embedded_df = embedding.embed(
        create_sentences_df(spark, [[], ["unseen"], ["sail", "jib", "jib", "unseen"]]),
        "words",
        "id",
    )
    for row in embedded_df.collect():
        known_vectors = [vectors[word] for word in row.words if word in vectors]
        assert row.n_known == len(known_vectors)
        mean = sum(known_vectors, np.zeros(200)) / max(len(row.words), 1)
        assert row.features.toArray() == pytest.approx(mean, abs=1e-6)

    within_topic = [
        cosine_similarity(vectors[a], vectors[b])
        for topic in TOPIC_WORDS
        for a, b in combinations(topic, 2)
    ]
    across_topics = [
        cosine_similarity(vectors[a], vectors[b])
        for a in TOPIC_WORDS[0]
        for b in TOPIC_WORDS[1]
    ]
    assert min(within_topic) > max(across_topics)
    assert cosine_similarity(vectors["bilge"], vectors["keel"]) > cosine_similarity(
        vectors["scone"], vectors["keel"]
    )


def test_trains_vectors_for_over_100k_single_occurrence_words(spark):
    rng = random.Random(6)
    sentences = [
        [
            *rng.choices(TOPIC_WORDS[i % 2], k=2),
            str(i),
            *rng.choices(TOPIC_WORDS[i % 2], k=2),
        ]
        for i in range(100_010)
    ]
    embedding = WordEmbedding.fit(
        create_sentences_df(spark, sentences), "words", "id", 32, max_waves=2
    )
    vectors = {row.word: np.array(row.vector) for row in embedding.vectors.collect()}
    topic_direction = vectors["oven"] - vectors["sail"]
    assert (
        np.mean(
            [(vectors[str(i)] @ topic_direction > 0) == i % 2 for i in range(100_010)]
        )
        > 0.9
    )


def test_vectors_are_independent_of_partitioning(spark, sentences):
    input_dfs = create_sentences_df(spark, sentences).coalesce(1), create_sentences_df(
        spark, sentences
    ).repartition(5)
    single_partition_df, multi_partition_df = (
        WordEmbedding.fit(df, "words", "id", 8, block_tokens=9000).vectors
        for df in input_dfs
    )
    assert_rows_equal(single_partition_df, multi_partition_df.collect())


@pytest.mark.parametrize("n_words", [1, 4, 300])
def test_nearest_words_match_brute_force_search(spark, n_words):
    matrix = np.random.default_rng(1).normal(size=(n_words, 12)).astype(np.float32)
    vectors_df = create_df(
        spark,
        "word string, vector array<float>",
        *((str(i), row) for i, row in enumerate(matrix)),
    )
    rows = with_nearest_words(vectors_df, 5, block_words=max(n_words // 4, 1)).collect()
    assert len(rows) == n_words
    for row in rows:
        similarities = {
            str(i): cosine_similarity(other, row.vector)
            for i, other in enumerate(matrix)
            if str(i) != row.word
        }
        assert (
            row.neighbours
            == sorted(similarities, key=similarities.get, reverse=True)[:5]
        )
        assert row.similarities == pytest.approx(
            [similarities[word] for word in row.neighbours], abs=1e-5
        )


def test_vector_jobs_cover_all_stems_and_tweets(spark, odd_data):
    cleaned = labelled_tweets.clean_stemmed_text(spark, odd_data).collect()
    stems = {row.post_id: row.stems.split() for row in cleaned}
    train_ids = [
        row[0] for row in read_rows(odd_data, "labelled_tweets") if row[1] == "train"
    ]
    counts = Counter(stem for post_id in train_ids for stem in stems.get(post_id, []))

    words = labelled_tweets.word_vectors(spark, odd_data).collect()
    assert sorted(row[:2] for row in words) == sorted(counts.items())
    assert len({tuple(row.vector) for row in words}) == len(counts)

    tweets = labelled_tweets.tweet_vectors(spark, odd_data).collect()
    assert sorted(row[:3] for row in tweets) == sorted(
        (post_id, len(post_stems), sum(stem in counts for stem in post_stems))
        for post_id, post_stems in stems.items()
    )
    assert all(any(row.vector) == (row.n_known > 0) for row in tweets)
    assert all(
        len(row.vector) == 500 and np.isfinite(row.vector).all()
        for row in words + tweets
    )


@pytest.mark.parametrize(
    "job",
    [
        labelled_tweets.word_vectors,
        labelled_tweets.tweet_vectors,
        labelled_tweets.similar_stems,
    ],
)
def test_empty_input_returns_no_vectors(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
