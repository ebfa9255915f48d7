"""Frequency-based vocabularies, count vectors and TF-IDF weights.

Only per-term counts are shuffled, after partial aggregation in each task. Per-document counts and
weights are computed within each row.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    log,
    sort_array,
    struct,
    when,
    zip_with,
)

from corpusml.functions.arrays import explode_computed, term_counts
from corpusml.operators.frames import create_small_dataframe
from corpusml.operators.ordering import with_row_index
from corpusml.operators.word_table import WordTable
from corpusml.sources.storage import materialize

MAX_TERMS = 262_144
MIN_DOCS = 3


def inverse_document_frequency(
    doc_freq: Column, n_docs: Column | int, min_docs: Column | int = MIN_DOCS
) -> Column:
    """Return ``ln((n_docs + 1) / (doc_freq + 1))``, or 0 for a term in fewer than ``min_docs`` documents."""
    return when(doc_freq >= min_docs, log((n_docs + 1) / (doc_freq + 1))).otherwise(0.0)


def term_frequencies(
    docs: DataFrame, words: Column | str, *keep_cols: str
) -> DataFrame:
    """Return one ``(term, tf)`` row per document and distinct word, along with ``keep_cols``.

    Each document also gets a sentinel row with a null term, so a single aggregation can count
    both terms and documents.
    """
    doc_sentinel = struct(lit(None).cast("string").alias("term"), lit(1).alias("tf"))
    return docs.select(
        *keep_cols, inline(array_append(term_counts(words), doc_sentinel))
    )


def count_terms(docs: DataFrame, words: Column | str) -> DataFrame:
    """Return occurrence and document counts as ``(term, n, n_docs)``. The null term counts all documents."""
    return (
        term_frequencies(docs, words)
        .groupBy("term")
        .agg(F.sum("tf").alias("n"), count("*").alias("n_docs"))
    )


def term_statistics(docs: DataFrame, words: Column | str) -> DataFrame:
    """Return each term's total count and document frequency as ``(term, n, n_docs)``."""
    return count_terms(docs, words).where(col("term").isNotNull())


def index_terms(statistics: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Return the ``max_terms`` most frequent terms with a ``term_index``, breaking ties by code point."""
    ranked_df = with_row_index(statistics, [desc("n"), "term"], "term_index")
    top_terms_df = ranked_df.where(col("term_index") < max_terms)
    return top_terms_df.select("term", col("term_index").cast("int"), "n", "n_docs")


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms of a corpus, with the statistics needed for TF-IDF weighting."""

    statistics: DataFrame
    n_docs: int
    n_distinct_terms: int
    max_terms: int = MAX_TERMS

    @classmethod
    def fit(
        cls, docs: DataFrame, words: Column | str, max_terms: int = MAX_TERMS
    ) -> Vocabulary:
        counts_df = materialize(count_terms(docs, words))
        is_term = col("term").isNotNull()
        n_docs, n_terms = counts_df.agg(F.max("n_docs"), count_if(is_term)).first()
        return cls(counts_df.where(is_term), n_docs or 0, n_terms, max_terms)

    @property
    def size(self) -> int:
        return min(self.n_distinct_terms, self.max_terms)

    @property
    def terms(self) -> DataFrame:
        """The vocabulary as ``(term, n, n_docs)``. Terms are ranked only if there are more than ``max_terms``."""
        is_within_limit = self.n_distinct_terms <= self.max_terms
        return (
            self.statistics
            if is_within_limit
            else self.indexed_terms.drop("term_index")
        )

    @cached_property
    def indexed_terms(self) -> DataFrame:
        """The vocabulary as ``(term, term_index, n, n_docs)``, indexed from 0 by descending frequency."""
        return index_terms(self.statistics, self.max_terms)

    def indices_of(self, terms: Collection[str]) -> DataFrame:
        """Return ``(term, term_index)`` for a few terms, counting higher-ranked terms to avoid a global sort."""
        counts = dict(
            self.statistics.where(col("term").isin(*terms))
            .select("term", "n")
            .collect()
        )
        sort_key = struct((-col("n")).alias("n"), "term")
        ranks = [
            count_if(sort_key < struct(lit(-n).alias("n"), lit(t).alias("term")))
            for t, n in counts.items()
        ]
        indices = self.statistics.agg(*ranks).first() if counts else []
        return create_small_dataframe(
            self.statistics.sparkSession,
            zip(counts, indices),
            "term string, term_index int",
        )

    def with_count_vectors(self, docs: DataFrame, words: Column | str) -> DataFrame:
        """Add a sparse count vector as ``size``, ascending ``indices`` and their ``counts``."""
        index_lookup = WordTable(self.indexed_terms, "term", col("term_index"))
        docs = index_lookup.look_up(docs, coalesce(words, array()), "_counts")
        docs = docs.withColumn("_counts", term_counts(array_compact("_counts")))
        return docs.withColumns(
            {
                "size": lit(self.size),
                "indices": col("_counts.term"),
                "counts": col("_counts.tf"),
            }
        ).drop("_counts")

    def with_tf_idf(
        self, docs: DataFrame, words: Column | str, output_col: str
    ) -> DataFrame:
        """Add an array of ``(term, tf, df, weight)`` for each document's vocabulary terms."""
        docs = docs.withColumn("_counts", term_counts(words))
        docs = WordTable(self.terms, "term", col("n_docs")).look_up(
            docs, "_counts.term", "_df"
        )

        def add_weight(entry: Column, doc_freq: Column) -> Column:
            weight = entry["tf"] * inverse_document_frequency(doc_freq, self.n_docs)
            return when(
                doc_freq.isNotNull(),
                entry.withField("df", doc_freq).withField("weight", weight),
            )

        weights = array_compact(zip_with("_counts", "_df", add_weight))
        return docs.withColumn(output_col, weights).drop("_counts", "_df")


@dataclass(frozen=True)
class TermWeights:
    """Positively weighted terms, used to build model features from the ``words`` column.

    Attributes:
        terms: ``(term, weight)`` rows, where ``weight`` applies per occurrence and is greater than 0.
    """

    terms: DataFrame
    n_terms: int

    @classmethod
    def of(
        cls, statistics: DataFrame, n_docs: int, use_idf: bool = True
    ) -> TermWeights:
        """Build IDF weights from ``(term, n_docs)``, or uniform weights if ``use_idf`` is False."""
        weight = (
            inverse_document_frequency(col("n_docs"), n_docs) if use_idf else lit(1.0)
        )
        terms_df = statistics.select("term", weight.alias("weight")).where("weight > 0")
        return cls(terms_df, terms_df.count())

    @cached_property
    def vectorizer(self) -> Vectorizer:
        if not 0 < self.n_terms <= MAX_TERMS:
            raise ValueError(
                f"A feature vector needs 1 to {MAX_TERMS} terms, not {self.n_terms}"
            )
        weights = dict(zip(*self.terms.toArrow().to_pydict().values()))
        # Fit on a single document containing all terms, since from_vocabulary makes one JVM call per term.
        vocab_df = create_small_dataframe(
            self.terms.sparkSession, [(sorted(weights),)], "words array<string>"
        )
        count_model = CountVectorizer(
            vocabSize=MAX_TERMS, inputCol="words", outputCol="_counts"
        ).fit(vocab_df)
        feature_names = count_model.vocabulary
        scaler = ElementwiseProduct(
            scalingVec=[weights[term] for term in feature_names],
            inputCol="_counts",
            outputCol="features",
        )
        return Vectorizer(feature_names, PipelineModel([count_model, scaler]))


@dataclass(frozen=True)
class Vectorizer:
    """Converts ``words`` to a sparse ``features`` vector; ``slots`` lists the term at each vector index."""

    slots: list[str]
    pipeline: PipelineModel

    def transform(self, docs: DataFrame) -> DataFrame:
        return self.pipeline.transform(docs).drop("_counts")


def top_weighted_terms(weights: Column | str, n_terms: int) -> Column:
    """Return a document's top ``n_terms`` ``(term, weight)`` entries by weight, excluding zero weights.

    Weights that differ only by floating-point noise are treated as equal. Ties are broken by code point.
    """
    sortable_entries = F.transform(
        F.filter(weights, lambda entry: entry["weight"] > 0),
        lambda entry: struct(
            (-F.round(entry["weight"], 9)).alias("order"),
            struct(entry["term"].alias("term"), entry["weight"].alias("weight")).alias(
                "entry"
            ),
        ),
    )
    return F.slice(sort_array(sortable_entries), 1, n_terms)["entry"]


def compute_term_log_ratios(
    docs: DataFrame, words: Column | str, is_group_b: Column
) -> DataFrame:
    """Return ``(term, n_a, n_b, log_ratio)``: the log ratio of smoothed term frequency in group b to group a."""
    counts_df = materialize(
        docs.select(is_group_b.alias("in_b"), explode_computed(words).alias("term"))
        .groupBy("term")
        .agg(count_if(~col("in_b")).alias("n_a"), count_if("in_b").alias("n_b"))
    )
    smoothed_a = col("n_a") + 1
    smoothed_b = col("n_b") + 1
    total_a, total_b = counts_df.agg(F.sum(smoothed_a), F.sum(smoothed_b)).first()
    return counts_df.withColumn(
        "log_ratio", log(smoothed_b / total_b) - log(smoothed_a / total_a)
    )
