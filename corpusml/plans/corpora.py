"""Sentiment, vocabulary, topic modelling and classification jobs that compare two tweet corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    get,
    lit,
    size,
    to_date,
    when,
)

from corpusml import reporting
from corpusml.functions.arrays import posexplode_computed
from corpusml.functions.sampling import SEED, TRAIN, in_sample, assign_split
from corpusml.functions.text import join_words, tokenize
from corpusml.operators import classifiers, sketches
from corpusml.operators.bayes_trials import backtest_by_day
from corpusml.operators.cleaning import (
    FUNNEL_STAGES,
    filter_content_documents,
    compute_content_funnel,
    with_content_words,
    with_contextual_content_words,
    find_out_of_vocabulary_words,
)
from corpusml.operators.copies import with_copy_key
from corpusml.operators.frames import create_report_grid, union_tables
from corpusml.operators.hashing import WIDE_NUM_FEATURES
from corpusml.operators.holdout import Holdout
from corpusml.operators.lexicon import Lexicon
from corpusml.operators.sentiment import tone_counts, with_sentiment
from corpusml.operators.tagging import is_content_tag
from corpusml.operators.term_trees import MAX_TREE_ROWS
from corpusml.operators.text_models import HashedModels
from corpusml.operators.topics import WeightedCorpus
from corpusml.operators.vocabulary import compute_term_log_ratios
from corpusml.sources.tables import Source, read_table, spread

# Maps each class label to its corpus table.
CORPORA = {0: "tweets_a", 1: "tweets_b"}

UNSAMPLED = "unsampled"
SAMPLE_FRACTION = 0.2
VALID_FRACTION = 0.2
N_TOPICS = 6
FREQUENT_SHARE = 0.001
FREQUENT_TOLERANCE = 0.0002


def read_corpora(spark: SparkSession, source: Source) -> DataFrame:
    """Union both corpora with a ``label`` column, dropping null tweets and keeping duplicates."""
    corpora = {
        label: read_table(spark, source, table) for label, table in CORPORA.items()
    }
    for label, tweets in corpora.items():
        reporting.log_row_count(CORPORA[label], tweets)
    return union_tables(corpora, "label").where(col("tweet").isNotNull())


def score_tweets(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Filter to tweets with content ``words`` and compute ``sentiment`` and ``tone`` from those words only."""
    return with_sentiment(
        filter_content_documents(tweets, "tweet", lexicon), "words", lexicon.opinions
    )


def union_corpora(spark: SparkSession, source: Source) -> DataFrame:
    """Union the two corpora, labelling rows by source corpus and dropping null tweets."""
    return read_corpora(spark, source).select("label", "tweet_id", "tweet")


def corpus_sample(
    spark: SparkSession,
    source: Source,
    *,
    sample_fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Take a reproducible random sample of tweets (20% by default), sampling duplicates independently."""
    tweets = with_copy_key(read_corpora(spark, source), "row_key")
    return tweets.where(in_sample("row_key", sample_fraction, seed)).select(
        "label", "tweet_id", "tweet"
    )


def corpus_tone(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each tweet's content words and compute their sentiment score and tone."""
    tweets = _read_tweets(spark, source)
    scored = score_tweets(tweets, Lexicon.read(spark, source)).select(
        "label",
        "tweet_id",
        join_words("words").alias("content_words"),
        "sentiment",
        "tone",
    )
    reporting.log_preview("raw tweets", tweets.select("tweet"))
    reporting.log_preview("cleaned tweets", scored.select("content_words"), 15)
    return scored


def clean_words_in_context(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each tweet's content words using contextual part-of-speech tags, and score their sentiment."""
    lexicon = Lexicon.read(spark, source)
    cleaned = with_contextual_content_words(
        _read_tweets(spark, source), "tweet", lexicon
    )
    scored = with_sentiment(
        cleaned, when(size("words") > 0, col("words")), lexicon.opinions
    ).select(
        "label",
        "tweet_id",
        join_words("candidates").alias("candidates"),
        join_words("words").alias("content_words"),
        "sentiment",
        "tone",
    )
    reporting.log_preview("cleaned tweets", scored.select("content_words"), 15)
    return scored


def daily_corpus_tone(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate tone counts and mean sentiment by corpus and UTC posting date."""
    scored = score_tweets(_read_tweets(spark, source), Lexicon.read(spark, source))
    return scored.groupBy("label", to_date("created_at").alias("day")).agg(
        *tone_counts(), avg("sentiment").alias("mean_sentiment")
    )


def user_tone(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's tweet count and net sentiment (positive minus negative share) per corpus."""
    tweets = _read_tweets(spark, source).where(col("user_id").isNotNull())
    polarity = (
        when(col("tone") == "positive", 1)
        .when(col("tone") == "negative", -1)
        .otherwise(0)
    )
    polarity_a, polarity_b = (
        when(col("label") == label, col("leaning")) for label in CORPORA
    )
    return (
        score_tweets(tweets, Lexicon.read(spark, source))
        .withColumn("leaning", polarity)
        .groupBy("user_id")
        .agg(
            count(polarity_a).alias("n_a"),
            count(polarity_b).alias("n_b"),
            avg(polarity_a).alias("net_a"),
            avg(polarity_b).alias("net_b"),
        )
    )


def tone_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often a tweet's tone changes when only its content words are scored."""
    lexicon = Lexicon.read(spark, source)
    content_scores = score_tweets(
        _read_tweets(spark, source), lexicon
    ).withColumnRenamed("tone", "content_tone")
    return (
        with_sentiment(content_scores, "tokens", lexicon.opinions)
        .groupBy("label", col("tone").alias("full_tone"), "content_tone")
        .agg(count("*").alias("n"))
    )


def corpus_models(
    spark: SparkSession,
    source: Source,
    *,
    sample_fraction: float = SAMPLE_FRACTION,
    valid_fraction: float = VALID_FRACTION,
    hash_width: int = WIDE_NUM_FEATURES,
    max_tree_rows: int = MAX_TREE_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Compare naive Bayes and a random forest, both trained on a sample to predict a tweet's corpus."""
    split_tweets = _sample_and_split_tweets(
        spark, source, sample_fraction, valid_fraction, seed
    )
    return _corpus_classifiers(hash_width, max_tree_rows, seed).compare(
        _materialize_sample(split_tweets)
    )


def corpus_holdout_scores(
    spark: SparkSession,
    source: Source,
    *,
    sample_fraction: float = SAMPLE_FRACTION,
    valid_fraction: float = VALID_FRACTION,
    hash_width: int = WIDE_NUM_FEATURES,
    max_tree_rows: int = MAX_TREE_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Predict the corpus of every tweet, sampled or not, with both classifiers."""
    split_tweets = _sample_and_split_tweets(
        spark, source, sample_fraction, valid_fraction, seed
    )
    holdout = Holdout.split(split_tweets, "row_key", col("part"))
    tweets = holdout.rows.withColumn("content_words", join_words("words"))
    scored = _corpus_classifiers(hash_width, max_tree_rows, seed).fit_and_score(
        holdout, tweets
    )
    return scored.select(
        "model",
        "label",
        "tweet_id",
        "content_words",
        "part",
        "margin",
        "probability",
        "prediction",
    )


def corpus_model_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the corpus classifier on each day's tweets, training only on earlier days."""
    dated_tweets = (
        _read_tweets(spark, source)
        .withColumn("day", to_date("created_at"))
        .dropna(subset="created_at")
    )
    return backtest_by_day(
        filter_content_documents(dated_tweets, "tweet", Lexicon.read(spark, source))
    )


def corpus_topics(
    spark: SparkSession,
    source: Source,
    *,
    n_topics: int = N_TOPICS,
    sample_fraction: float = SAMPLE_FRACTION,
    use_idf: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Fit a topic model (six topics by default) on a sample and list each topic's top five terms by weight."""
    sample = _materialize_sample(
        _sample_and_split_tweets(spark, source, sample_fraction, 0.0, seed)
    )
    model = WeightedCorpus.prepare(sample.part(TRAIN), "row_key", use_idf).fit_topics(
        n_topics, seed
    )
    sizes = sample.size_columns()
    return model.ranked_terms().withColumns(
        {"n_rows": sizes["n_rows"], "n_sample": sizes["n_train"]}
    )


def tweet_topics(
    spark: SparkSession,
    source: Source,
    *,
    n_topics: int = N_TOPICS,
    sample_fraction: float = SAMPLE_FRACTION,
    use_idf: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Assign a tone and dominant topic to every tweet, using a topic model fitted on a sample.

    ``topic``, ``share`` and ``terms`` are null if a tweet has no term with a non-zero weight.
    """
    sample = _materialize_sample(
        _sample_and_split_tweets(spark, source, sample_fraction, 0.0, seed).where(
            col("part") == TRAIN
        )
    )
    model = WeightedCorpus.prepare(sample.part(TRAIN), "row_key", use_idf).fit_topics(
        n_topics, seed
    )
    topic = when(col("has_weight"), col("main_topic"))
    return model.mixtures(
        score_tweets(_read_tweets(spark, source), Lexicon.read(spark, source))
    ).select(
        "label",
        "tweet_id",
        "tone",
        topic.alias("topic"),
        get("shares", topic).alias("share"),
        model.terms_of(topic).alias("terms"),
    )


def distinctive_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the log ratio of each content word's relative frequency in the second corpus to the first."""
    tweets = with_content_words(
        _read_tweets(spark, source), "tweet", Lexicon.read(spark, source)
    )
    return compute_term_log_ratios(tweets, "words", col("label") == 1)


def cleaning_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the tweets, tokens and terms remaining after each cleaning stage, per corpus."""
    funnel = compute_content_funnel(
        _read_tweets(spark, source), "tweet", Lexicon.read(spark, source), "label"
    )
    stages = create_report_grid(spark, label=CORPORA, stage=FUNNEL_STAGES)
    return (
        stages.join(funnel, ["label", "stage"], "left")
        .fillna(0)
        .withColumnRenamed("n_docs", "n_tweets")
    )


def dictionary_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the out-of-vocabulary words that pass every cleaning filter except the dictionary lookup."""
    oov_words = find_out_of_vocabulary_words(
        _read_tweets(spark, source), "tweet", Lexicon.read(spark, source)
    )
    return oov_words.withColumnRenamed("n_docs", "n_tweets")


def pos_tags_in_context(spark: SparkSession, source: Source) -> DataFrame:
    """Assign part-of-speech tags using neighbouring tokens as context, and flag content words."""
    lexicon = Lexicon.read(spark, source)
    tweets = _read_tweets(spark, source).select(
        "label", "tweet_id", tokenize("tweet").alias("tokens")
    )
    tagged = lexicon.stop_words.look_up(
        lexicon.tagger.tag_in_context(tweets, "tokens"), "tokens", "stops"
    )
    tag = get("tags", "position")
    return tagged.select(
        "*", posexplode_computed("tokens").alias("position", "token")
    ).select(
        "label",
        "tweet_id",
        "position",
        "token",
        get("usual_tags", "position").alias("usual_tag"),
        tag.alias("tag"),
        (is_content_tag(tag) & get("stops", "position").isNull()).alias("is_kept"),
    )


def approx_vocabulary_size(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the daily and cumulative vocabulary size of each corpus."""
    tweets = _read_tweets(spark, source).where(col("created_at").isNotNull())
    tokens = tweets.withColumn("day", to_date("created_at")).select(
        "label", "day", explode(tokenize("tweet")).alias("term")
    )
    vocabulary_sizes = sketches.distinct_terms_by_period(tokens, "label", "day")
    return vocabulary_sizes.withColumnRenamed("period_terms", "day_terms")


def approx_frequent_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Find stop word candidates: terms that account for roughly 0.1% or more of all tokens."""
    tokens = _read_tweets(spark, source).select(
        explode(tokenize("tweet")).alias("term")
    )
    frequent_terms = sketches.frequent_terms(tokens, FREQUENT_SHARE, FREQUENT_TOLERANCE)
    stop_words = Lexicon.read(spark, source).stop_list().distinct().toDF("term")
    return frequent_terms.join(
        stop_words.withColumn("is_stop_word", lit(True)), "term", "left"
    ).fillna(False)


def _read_tweets(spark: SparkSession, source: Source) -> DataFrame:
    return spread(read_corpora(spark, source))


def _sample_and_split_tweets(
    spark: SparkSession,
    source: Source,
    sample_fraction: float,
    valid_fraction: float,
    seed: int,
) -> DataFrame:
    """Return tweets with content ``words``, setting ``part`` to their split or to ``UNSAMPLED``."""
    keyed_tweets = with_copy_key(read_corpora(spark, source), "row_key")
    is_sampled = in_sample("row_key", sample_fraction, seed)
    split = when(is_sampled, assign_split("row_key", valid_fraction, seed)).otherwise(
        UNSAMPLED
    )
    cleaned = filter_content_documents(
        keyed_tweets, "tweet", Lexicon.read(spark, source)
    )
    return cleaned.select("row_key", "label", "tweet_id", "words", split.alias("part"))


def _materialize_sample(split_tweets: DataFrame) -> Holdout:
    """Materialize the sample, keeping unsampled rows with null keys and words to count them in the same pass."""
    masked_columns = {
        name: when(col("part") != UNSAMPLED, col(name)) for name in ("row_key", "words")
    }
    sample = Holdout.split(
        split_tweets.drop("tweet_id").withColumns(masked_columns),
        "row_key",
        col("part"),
    )
    reporting.log_metric(
        "sampled tweets", sample.sizes.total() - sample.size(UNSAMPLED)
    )
    return sample


def _corpus_classifiers(hash_width: int, max_tree_rows: int, seed: int) -> HashedModels:
    return HashedModels(
        {"random_forest": classifiers.random_forest(seed=seed)},
        hash_width,
        max_tree_rows,
    )


JOBS = (
    union_corpora,
    corpus_sample,
    corpus_tone,
    clean_words_in_context,
    daily_corpus_tone,
    user_tone,
    tone_shift,
    corpus_models,
    corpus_holdout_scores,
    corpus_model_backtest,
    corpus_topics,
    tweet_topics,
    distinctive_terms,
    cleaning_funnel,
    dictionary_gaps,
    pos_tags_in_context,
    approx_vocabulary_size,
    approx_frequent_terms,
)
