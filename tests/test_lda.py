import pickle
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA

from corpusml.functions.sampling import SEED
from corpusml.operators import lda
from corpusml.operators.holdout import repartition_for_training
from corpusml.operators.topics import EM_ITERATIONS, WeightedCorpus
from corpusml.sources.storage import get_shared_folder
from tests.samples import create_df


@pytest.mark.parametrize("n_topics", [2, 6])
def test_topics_and_distributions_match_spark_ml(spark, n_topics):
    rng = random.Random(8)
    docs = [
        (i, [f"w{i % 3 * 10 + rng.randrange(15)}" for _ in range(rng.randrange(80))])
        for i in range(600)
    ]
    corpus = WeightedCorpus.prepare(
        create_df(spark, "id int, words array<string>", *docs), "id"
    )
    vectors_df = corpus.weights.vectorizer.transform(
        repartition_for_training(corpus.docs, "id", len(docs))
    )
    reference_model = LDA(
        k=n_topics, optimizer="em", maxIter=EM_ITERATIONS, seed=SEED
    ).fit(vectors_df)

    model = corpus.fit_topics(n_topics)
    assert model.term_counts.T == pytest.approx(
        reference_model.topicsMatrix().toArray(), rel=1e-8
    )
    expected_distributions = dict(
        reference_model.transform(vectors_df)
        .select("id", "topicDistribution")
        .collect()
    )
    for row in model.mixtures().collect():
        assert row.has_weight == expected_distributions[row.id].toArray().any()
        if row.has_weight:
            assert row.shares == pytest.approx(
                expected_distributions[row.id].toArray(), abs=1e-3
            )


def test_iterations_do_not_recache_documents_or_leave_temp_files(spark, monkeypatch):
    n_docs = 400
    n_words = 200
    cached_bytes = []
    original_store = lda._store_and_add_up

    def store_and_record_size(state):
        counts = original_store(state)
        cached_bytes.append(len(pickle.dumps(state.collect())))
        return counts

    monkeypatch.setattr(lda, "_store_and_add_up", store_and_record_size)
    words_expr = (
        f"transform(sequence(1, {n_words}), i -> string((id + i) % 500)) AS words"
    )
    corpus = WeightedCorpus.prepare(
        spark.range(n_docs).selectExpr("id", words_expr), "id", use_idf=False
    )
    counts = lda.fit_term_counts(
        corpus.weights.vectorizer.transform(corpus.docs.coalesce(1)), 500, 2, 2, SEED
    )
    assert counts.sum() == pytest.approx(n_docs * n_words)
    assert max(cached_bytes) < n_docs * n_words
    assert not list(Path(get_shared_folder(spark)).glob("topics-*"))


def test_topic_inference_uses_less_memory_than_input_batch(spark, monkeypatch):
    monkeypatch.setattr(lda.F, "arrow_udf", lambda function, _: lambda _: function)
    infer = lda.infer_topic_distribution(
        "features", np.kron(np.eye(2), np.full(500, 100.0)) + 1
    )
    term_ids = [np.arange(500), np.arange(0), np.arange(500, 1000)] * 1500
    indices = pa.array(term_ids, pa.list_(pa.int32()))
    values = pa.array([np.ones(len(ids)) for ids in term_ids])
    vectors = pa.StructArray.from_arrays([indices, values], ["indices", "values"])
    single_row_results = [infer(vectors.slice(i, 1))[0].as_py() for i in range(3)]

    tracemalloc.start()
    try:
        distributions = infer(vectors)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < vectors.nbytes
    assert (
        single_row_results[0][0] > 0.9
        and single_row_results[1] == [0, 0]
        and single_row_results[2][1] > 0.9
    )
    assert distributions.to_pylist() == single_row_results * 1500
