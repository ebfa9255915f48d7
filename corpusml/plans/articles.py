"""News article jobs: text cleaning, keyword extraction, sentiment analysis and topic modeling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
    when,
)

from corpusml import reporting
from corpusml.functions.arrays import explode_computed, posexplode_computed
from corpusml.functions.sampling import SEED
from corpusml.functions.text import join_fields, join_words
from corpusml.operators.classifiers import run_concurrently
from corpusml.operators.cleaning import filter_content_documents, with_content_words
from corpusml.operators.frames import union_tables
from corpusml.operators.lexicon import Lexicon
from corpusml.operators.sentiment import (
    TONES,
    opinion_contributions,
    tone_counts,
    with_sentiment,
)
from corpusml.operators.topics import WeightedCorpus
from corpusml.operators.vocabulary import (
    Vocabulary,
    top_weighted_terms,
    index_terms,
    term_statistics,
)
from corpusml.sources.tables import Source, read_repartitioned

N_TOPICS = 2
COMPARED_TOPIC_COUNTS = (2, 6)
N_KEYWORDS = 5


def article_text() -> Column:
    """Concatenate title, description and content, returning null if any of them is missing."""
    return join_fields("title", "description", "content")


def score_articles(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return articles that have content ``words``, with ``sentiment`` and ``tone`` computed over all tokens."""
    return with_sentiment(
        filter_content_documents(articles, article_text(), lexicon),
        "tokens",
        lexicon.opinions,
    )


def clean_content_words(spark: SparkSession, source: Source) -> DataFrame:
    """Reduce each article to its dictionary nouns, adjectives and verbs of four or more letters."""
    return _read_cleaned_articles(spark, source).select(
        "article_id",
        join_words("words").alias("content_words"),
        size("words").alias("n_words"),
    )


def article_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Score each article's sentiment from -1 to 1 and label its tone positive, neutral or negative."""
    scored_df = _read_scored_articles(spark, source)
    reporting.log_preview(
        "cleaned articles", scored_df.select(join_words("words").alias("words")), 15
    )
    return scored_df.select("article_id", "sentiment", "tone")


def source_tone(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate article tone and sentiment by news source, including a count of unscored articles."""
    lexicon = Lexicon.read(spark, source)
    articles = with_content_words(
        read_repartitioned(spark, source, "articles"), article_text(), lexicon
    )
    scored_df = with_sentiment(
        articles, when(col("has_content"), col("tokens")), lexicon.opinions
    )
    return scored_df.groupBy("source_name").agg(
        count("*").alias("n_articles"),
        *tone_counts(),
        count_if(col("tone").isNull()).alias("n_unscored"),
        avg("sentiment").alias("mean_sentiment"),
    )


def sentiment_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Report each opinion word's contribution to article sentiment and how often it is negated or modified."""
    lexicon = Lexicon.read(spark, source)
    articles = filter_content_documents(
        read_repartitioned(spark, source, "articles"), article_text(), lexicon
    )
    return opinion_contributions(articles, "tokens", lexicon.opinions)


def article_vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Index the articles' content words deterministically by descending frequency."""
    return index_terms(term_statistics(_read_cleaned_articles(spark, source), "words"))


def tf_idf(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the TF-IDF weight of each content word in each article."""
    entries_df = _read_tf_idf_articles(spark, source).select(
        "article_id", explode_computed("weights").alias("entry")
    )
    return entries_df.select("article_id", "entry.*")


def article_keywords(spark: SparkSession, source: Source) -> DataFrame:
    """Return each article's top five terms by TF-IDF weight."""
    keywords = posexplode(top_weighted_terms("weights", N_KEYWORDS)).alias(
        "place", "entry"
    )
    ranked_df = _read_tf_idf_articles(spark, source).select("article_id", keywords)
    return ranked_df.select("article_id", (col("place") + 1).alias("rank"), "entry.*")


def article_topics(
    spark: SparkSession,
    source: Source,
    *,
    n_topics: int = N_TOPICS,
    use_idf: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Fit a topic model (two topics by default) and return each topic's top five terms by weight."""
    corpus = WeightedCorpus.prepare(
        _read_cleaned_articles(spark, source), "article_id", use_idf
    )
    model = corpus.fit_topics(n_topics, seed)
    terms_df = model.ranked_terms().join(
        corpus.vocabulary.indices_of(set().union(*model.top_terms)), "term"
    )
    return terms_df.select(
        "topic", "rank", "term_index", "term", "weight", _n_docs(corpus)
    )


def article_topic_mix(
    spark: SparkSession,
    source: Source,
    *,
    n_topics: int = N_TOPICS,
    use_idf: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Return each article's topic distribution (two topics by default) and flag its dominant topic."""
    corpus = WeightedCorpus.prepare(
        _read_cleaned_articles(spark, source), "article_id", use_idf
    )
    mixtures_df = (
        corpus.fit_topics(n_topics, seed)
        .mixtures()
        .withColumn("n_words", size("words"))
    )
    shares_df = mixtures_df.select(
        "*", posexplode_computed("shares").alias("topic", "share")
    )
    is_main = col("topic") == col("main_topic")
    return shares_df.select(
        "article_id", "topic", "n_words", "share", is_main.alias("is_main")
    )


def topic_tone(
    spark: SparkSession, source: Source, *, n_topics: int = N_TOPICS, seed: int = SEED
) -> DataFrame:
    """Count articles by dominant topic and tone to compare sentiment across topics."""
    articles = _read_scored_articles(spark, source).select(
        "article_id", "words", "tone"
    )
    model = WeightedCorpus.prepare(articles, "article_id").fit_topics(n_topics, seed)
    counts_by_topic = array(
        *(count_if(col("main_topic") == topic) for topic in range(n_topics))
    )
    counts_df = (
        model.mixtures()
        .groupBy("tone")
        .agg(counts_by_topic.alias("n"), count("*").alias("n_tone"))
    )
    topic_tones_df = model.describe().withColumn("tone", explode(lit(list(TONES))))
    return (
        topic_tones_df.join(counts_df, "tone", "left")
        .select("topic", "tone", "terms", get("n", "topic").alias("n"), "n_tone")
        .fillna(0)
    )


def topic_coherence(
    spark: SparkSession,
    source: Source,
    *,
    topic_counts: Sequence[int] = COMPARED_TOPIC_COUNTS,
    seed: int = SEED,
) -> DataFrame:
    """Compare models (two and six topics by default) by co-occurrence of each topic's top terms in articles."""
    corpus = WeightedCorpus.prepare(_read_cleaned_articles(spark, source), "article_id")
    models = run_concurrently(
        spark, {k: partial(corpus.fit_topics, k, seed) for k in topic_counts}
    )
    return union_tables(
        {k: model.coherence() for k, model in models.items()}, "k"
    ).select("*", _n_docs(corpus))


def _read_cleaned_articles(spark: SparkSession, source: Source) -> DataFrame:
    articles = read_repartitioned(spark, source, "articles")
    cleaned_df = filter_content_documents(
        articles, article_text(), Lexicon.read(spark, source)
    )
    return cleaned_df.select("article_id", "words")


def _read_scored_articles(spark: SparkSession, source: Source) -> DataFrame:
    return score_articles(
        read_repartitioned(spark, source, "articles"), Lexicon.read(spark, source)
    )


def _read_tf_idf_articles(spark: SparkSession, source: Source) -> DataFrame:
    articles = _read_cleaned_articles(spark, source)
    return Vocabulary.fit(articles, "words").with_tf_idf(articles, "words", "weights")


def _n_docs(corpus: WeightedCorpus) -> Column:
    return lit(corpus.vocabulary.n_docs).cast("bigint").alias("n_docs")


JOBS = (
    clean_content_words,
    article_sentiment,
    source_tone,
    sentiment_drivers,
    article_vocabulary,
    tf_idf,
    article_keywords,
    article_topics,
    article_topic_mix,
    topic_tone,
    topic_coherence,
)
