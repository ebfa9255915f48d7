"""Latent Dirichlet allocation on TF-IDF weights, with topics labelled by their top terms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    col,
    count_if,
    get,
    lit,
    log,
    posexplode,
    when,
)

from corpusml.functions.arrays import nested_literal
from corpusml.functions.sampling import SEED
from corpusml.operators.frames import create_small_dataframe
from corpusml.operators.holdout import repartition_for_training
from corpusml.operators.lda import fit_term_counts, infer_topic_distribution
from corpusml.operators.vocabulary import TermWeights, Vocabulary
from corpusml.sources.storage import materialize

TERMS_PER_TOPIC = 5
EM_ITERATIONS = 20


@dataclass(frozen=True)
class WeightedCorpus:
    """Materialised documents with a ``words`` column, and the term weights used to fit topic models."""

    docs: DataFrame
    key: str
    vocabulary: Vocabulary
    weights: TermWeights

    @classmethod
    def prepare(cls, docs: DataFrame, key: str, use_idf: bool = True) -> WeightedCorpus:
        """Fit the vocabulary and term weights. If ``use_idf`` is false, weights are raw term counts."""
        docs = materialize(docs)
        vocabulary = Vocabulary.fit(docs, "words")
        return cls(
            docs,
            key,
            vocabulary,
            TermWeights.of(vocabulary.terms, vocabulary.n_docs, use_idf),
        )

    def fit_topics(self, n_topics: int, seed: int = SEED) -> TopicModel:
        """Fit by expectation maximisation, which keeps the documents distributed."""
        if not self.weights.n_terms:
            return TopicModel(self, n_topics, None)
        docs = repartition_for_training(self.docs, self.key, self.vocabulary.n_docs)
        vectors = self.weights.vectorizer.transform(docs)
        return TopicModel(
            self,
            n_topics,
            fit_term_counts(
                vectors, self.weights.n_terms, n_topics, EM_ITERATIONS, seed
            ),
        )


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model. If no term has a non-zero weight, ``term_counts`` is None and topics have no terms."""

    corpus: WeightedCorpus
    n_topics: int
    term_counts: np.ndarray | None

    @cached_property
    def top_terms(self) -> list[dict[str, float]]:
        """Each topic's top terms and their probabilities within the topic, in descending order."""
        if self.term_counts is None:
            return []
        terms = self.corpus.weights.vectorizer.slots
        return [
            {
                terms[index]: float(weights[index])
                for index in np.argsort(-weights, kind="stable")[:TERMS_PER_TOPIC]
            }
            for weights in self.term_counts
            / self.term_counts.sum(axis=1, keepdims=True)
        ]

    def terms_of(self, topic: Column) -> Column:
        """Look up the top terms of a topic by its index."""
        return get(
            nested_literal(list(map(list, self.top_terms)), "array<array<string>>"),
            topic,
        )

    def describe(self) -> DataFrame:
        """Return one ``(topic, terms)`` row per topic."""
        rows = enumerate(map(list, self.top_terms))
        return create_small_dataframe(
            self.corpus.docs.sparkSession, rows, "topic int, terms array<string>"
        )

    def ranked_terms(self) -> DataFrame:
        """Return one ``(topic, rank, term, weight)`` row per topic and top term. Ranks start at 1."""
        rows = [
            (topic, rank, *entry)
            for topic, terms in enumerate(self.top_terms)
            for rank, entry in enumerate(terms.items(), 1)
        ]
        schema = "topic int, rank int, term string, weight double"
        return create_small_dataframe(self.corpus.docs.sparkSession, rows, schema)

    def mixtures(self, docs: DataFrame | None = None) -> DataFrame:
        """Add each document's topic distribution ``shares`` and its argmax ``main_topic`` (lowest index on ties).

        ``docs`` defaults to the training documents and must have a ``words`` column. A document with
        no weighted terms gets a uniform distribution and a false ``has_weight``.
        """
        docs = self.corpus.docs if docs is None else docs
        distribution = array_repeat(lit(1 / self.n_topics), self.n_topics)
        has_weight = lit(False)
        if self.term_counts is not None:
            vectors = self.corpus.weights.vectorizer.transform(docs)
            docs = vectors.select(
                *docs.columns,
                infer_topic_distribution("features", self.term_counts).alias("shares"),
            )
            has_weight = array_max("shares") > 0
            distribution = when(has_weight, col("shares")).otherwise(distribution)
        main_topic = array_position("shares", array_max("shares")) - 1
        doc_topics = docs.withColumns(
            {"shares": distribution, "has_weight": has_weight}
        )
        return doc_topics.withColumn("main_topic", main_topic.cast("int"))

    def coherence(self) -> DataFrame:
        """Return ``(topic, terms, coherence)``, using :func:`umass_coherence` on the training documents."""
        scores = umass_coherence(self.corpus.docs, list(map(list, self.top_terms)))
        return scores.select(
            "topic", self.terms_of(col("topic")).alias("terms"), "coherence"
        )


def umass_coherence(docs: DataFrame, topics: Sequence[Sequence[str]]) -> DataFrame:
    """Compute each topic's UMass coherence from term co-occurrence in ``words`` (Mimno et al., 2011).

    ``coherence`` sums ``ln((D(a, b) + 1) / D(a))`` over term pairs with ``a`` listed before ``b``, where
    ``D`` is the document frequency. Each document is encoded as a bitmask with one bit per term, so
    only a count for each bitmask is shuffled.
    """
    if not topics:
        return create_small_dataframe(
            docs.sparkSession, [], "topic int, coherence double"
        )

    def build_bitmask(terms: Sequence[str]) -> Column:
        return sum(
            array_contains("words", term).cast("int") * 2**i
            for i, term in enumerate(terms)
        )

    def doc_frequency(mask: int) -> Column:
        return count_if(col("pattern").bitwiseAND(mask) == mask)

    n_terms = lit([len(terms) for terms in topics])[col("topic")]
    pair_scores = [
        when(
            n_terms > b, log((doc_frequency(2**a + 2**b) + 1) / doc_frequency(2**a))
        ).otherwise(0.0)
        for a, b in combinations(range(max(map(len, topics))), 2)
    ]
    bitmasks = docs.select(
        posexplode(array(*map(build_bitmask, topics))).alias("topic", "pattern")
    )
    return bitmasks.groupBy("topic").agg(sum(pair_scores, lit(0.0)).alias("coherence"))
