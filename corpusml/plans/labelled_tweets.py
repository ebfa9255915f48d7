"""Cleaning, feature extraction, word embedding and classification jobs for hand-labelled tweets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
)

from corpusml import reporting
from corpusml.functions.sampling import SEED, assign_split
from corpusml.functions.stemming import stem_text
from corpusml.functions.text import drop_short_words, join_words, tokenize
from corpusml.operators import classifiers
from corpusml.operators.cleaning import with_social_words, with_stems
from corpusml.operators.embeddings import DIMENSIONS, WordEmbedding
from corpusml.operators.frames import union_tables
from corpusml.operators.holdout import Holdout
from corpusml.operators.labels import filter_binary_targets, with_frequency_index
from corpusml.operators.lexicon import MIN_CONTENT_WORD_LENGTH, Lexicon
from corpusml.operators.neighbours import with_nearest_words
from corpusml.operators.tagging import is_content_tag
from corpusml.operators.text_models import (
    CompactTrees,
    EmbeddingNetwork,
    compact_feature_table,
)
from corpusml.sources.storage import materialize, new_run_folder, write_table
from corpusml.sources.tables import Source, read_repartitioned, read_table

TABLE = "labelled_tweets"

# Maps each word mode to the cleaned text column used for feature extraction.
WORD_MODES = {"unknown": "unknown_words", "known": "known_words", "all": "all_words"}
FEATURE_TEXT = WORD_MODES["unknown"]

MISSING_TARGET = "0"
TREE_VALID_FRACTION = 0.3
NETWORK_VALID_FRACTION = 0.2
AUC_DECIMALS = 3
N_NEIGHBOURS = 5


def remove_stop_words(spark: SparkSession, source: Source) -> DataFrame:
    """Remove stop words from each tweet, returning the ordered tokens with and without short words."""
    tweets = read_repartitioned(spark, source, TABLE).withColumn(
        "tokens", tokenize("text")
    )
    return (
        Lexicon.read(spark, source)
        .stop_words.drop(tweets, "tokens", "kept")
        .select(
            "post_id",
            "kept",
            drop_short_words("kept", MIN_CONTENT_WORD_LENGTH).alias("long_words"),
            (array_size("tokens") - array_size("kept")).alias("n_stop_words"),
        )
    )


def pos_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a part-of-speech tag to every token, and flag nouns, adjectives and verbs."""
    tweets = read_repartitioned(spark, source, TABLE).select(
        "post_id", tokenize("text").alias("token")
    )
    tagged = Lexicon.read(spark, source).tagger.tag_documents(tweets, "token")
    token_structs = arrays_zip(
        "token", col("tags").alias("tag"), col("tag_sources").alias("tag_source")
    )
    return (
        tagged.select("post_id", posexplode(token_structs).alias("position", "word"))
        .select("post_id", "position", "word.*")
        .withColumn("is_content", is_content_tag("tag"))
    )


def stem_vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Map every distinct token to its stem."""
    tokens = read_repartitioned(spark, source, TABLE).select(
        explode(tokenize("text")).alias("word")
    )
    counts = tokens.groupBy("word").agg(count("*").alias("n"))
    return counts.select("word", stem_text("word").alias("stem"), "n")


def clean_social_text(spark: SparkSession, source: Source) -> DataFrame:
    """Strip URLs, symbols, digits and stop words, then separate dictionary and out-of-vocabulary words."""
    cleaned = with_social_words(
        _read_tweets(spark, source), "text", Lexicon.read(spark, source)
    )
    return cleaned.select("post_id", "stripped", "known_words", "unknown_words")


def clean_stemmed_text(spark: SparkSession, source: Source) -> DataFrame:
    """Strip tags, punctuation, digits, stop words and short words, then stem the remaining tokens."""
    return _read_stemmed_tweets(spark, source).select(
        "post_id", join_words("stems").alias("stems"), size("stems").alias("n_stems")
    )


def index_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Number the training targets by falling frequency, and decode the numbers again."""
    train = _filter_subset(read_table(spark, source, TABLE), "train").where(
        col("text").isNotNull()
    )
    indexed = with_frequency_index(
        train.select("post_id", "target").fillna(MISSING_TARGET), "target"
    )
    return indexed.select("post_id", "label_index", "decoded")


def compact_tweet_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute TF-IDF weights over 20 hash buckets for each labelled tweet."""
    return _build_compact_features(spark, source).select(
        "post_id", "bucket", "tf", "weight"
    )


def index_vector_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Encode hash buckets with at most 20 distinct weights as categorical features."""
    return _build_compact_features(spark, source).select(
        "post_id", "bucket", "categorical", "value"
    )


def indexed_tree_models(
    spark: SparkSession,
    source: Source,
    *,
    valid_fraction: float = TREE_VALID_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Compare a random forest and gradient-boosted trees on the 20 indexed features by hold-out AUC."""
    ensembles = classifiers.tree_ensembles(seed)
    holdout = _split_tree_holdout(
        _read_tweets_with_social_words(spark, source),
        FEATURE_TEXT,
        valid_fraction=valid_fraction,
        seed=seed,
    )
    reporting.log_preview("cleaned tweets", holdout.rows.select(FEATURE_TEXT))

    def score_validation() -> DataFrame:
        scored = _predict_validation_set(
            CompactTrees.fit(holdout, FEATURE_TEXT, ensembles), holdout
        )
        reporting.log_preview(
            "predictions",
            scored.select("model", "post_id", "target", "predicted_target"),
        )
        return scored

    minority_class = min("1", "0", key=holdout.class_size)
    return classifiers.compare(ensembles, holdout, score_validation).select(
        "model",
        F.round("auc", AUC_DECIMALS).alias("auc"),
        lit(minority_class).alias("positive_target"),
        *holdout.size_columns(),
    )


def dictionary_mode_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare random forests trained on out-of-vocabulary words, dictionary words and all words."""
    holdout = _split_tree_holdout(
        _read_tweets_with_social_words(spark, source), *WORD_MODES.values()
    )

    def score_validation() -> DataFrame:
        fit_tasks = {
            mode: partial(
                CompactTrees.fit,
                holdout,
                text_column,
                {mode: classifiers.random_forest()},
            )
            for mode, text_column in WORD_MODES.items()
        }
        forests = classifiers.run_concurrently(spark, fit_tasks)
        return union_tables(
            {
                mode: _predict_validation_set(forest, holdout)
                for mode, forest in forests.items()
            },
            "mode",
        )

    results = classifiers.compare(WORD_MODES, holdout, score_validation)
    return results.withColumn("auc", F.round("auc", AUC_DECIMALS)).withColumnRenamed(
        "model", "word_mode"
    )


def tweet_test_predictions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score the test tweets with a random forest and gradient-boosted trees, and write the predictions."""
    tweets = _read_tweets_with_social_words(spark, source)
    holdout = Holdout.train_only(
        _select_labelled_tweets(tweets, FEATURE_TEXT), "post_id", "target"
    )
    test = _filter_subset(tweets, "test").select("post_id", FEATURE_TEXT)
    if holdout.can_train:
        scored = CompactTrees.fit(
            holdout, FEATURE_TEXT, classifiers.tree_ensembles()
        ).predict(test)
    else:
        scored = _null_predictions(test, *classifiers.tree_ensembles())
    predictions = scored.select("model", "post_id", "probability", "predicted_target")
    return write_table(
        predictions, f"{output or new_run_folder(spark, 'tweet-trees')}/predictions"
    )


def word_vectors(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: int = DIMENSIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit skip-gram embeddings (500 dimensions by default) for the stems in the training tweets."""
    return _fit_stem_embedding(
        _read_stemmed_tweets(spark, source), dimensions, seed
    ).vectors.withColumnRenamed("word", "stem")


def similar_stems(
    spark: SparkSession,
    source: Source,
    *,
    n_neighbours: int = N_NEIGHBOURS,
    dimensions: int = DIMENSIONS,
    seed: int = SEED,
) -> DataFrame:
    """List each stem's nearest neighbours in embedding space (five by default) to find related words."""
    vectors = _fit_stem_embedding(
        _read_stemmed_tweets(spark, source), dimensions, seed
    ).vectors
    return with_nearest_words(vectors, n_neighbours).withColumnRenamed("word", "stem")


def tweet_vectors(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: int = DIMENSIONS,
    seed: int = SEED,
) -> DataFrame:
    """Embed every training and test tweet as the mean vector of its stems."""
    tweets = materialize(
        _read_stemmed_tweets(spark, source).select("post_id", "subset", "stems")
    )
    embedded = _fit_stem_embedding(tweets, dimensions, seed).embed(
        tweets, "stems", "post_id"
    )
    vector = vector_to_array("features", "float32").alias("vector")
    return embedded.select("post_id", size("stems").alias("n_stems"), "n_known", vector)


def embedding_mlp(
    spark: SparkSession,
    source: Source,
    *,
    valid_fraction: float = NETWORK_VALID_FRACTION,
    dimensions: int = DIMENSIONS,
    hidden_layers: Sequence[int] = classifiers.HIDDEN_LAYERS,
    seed: int = SEED,
) -> DataFrame:
    """Fit word embeddings, train a multilayer perceptron (MLP) on them and evaluate it by hold-out AUC."""
    labelled_tweets = _select_labelled_tweets(
        _read_stemmed_tweets(spark, source), "stems", missing=MISSING_TARGET
    )
    holdout = Holdout.split(
        labelled_tweets,
        "post_id",
        assign_split("post_id", valid_fraction, seed),
        "target",
    )

    def score_validation() -> DataFrame:
        return _predict_validation_set(
            EmbeddingNetwork.fit(holdout, dimensions, hidden_layers, seed), holdout
        )

    results = classifiers.compare([EmbeddingNetwork.NAME], holdout, score_validation)
    return results.withColumn("auc", F.round("auc", AUC_DECIMALS))


def tweet_mlp_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    dimensions: int = DIMENSIONS,
    hidden_layers: Sequence[int] = classifiers.HIDDEN_LAYERS,
    seed: int = SEED,
) -> DataFrame:
    """Fit, save and reload the embeddings and MLP, then score the test tweets and write the predictions."""
    output = output or new_run_folder(spark, "tweet-network")
    tweets = _read_stemmed_tweets(spark, source)
    holdout = Holdout.train_only(
        _select_labelled_tweets(tweets, "stems", missing=MISSING_TARGET),
        "post_id",
        "target",
    )
    test = _filter_subset(tweets, "test").select(
        "post_id", "stems", size("stems").alias("n_stems")
    )
    if holdout.can_train:
        EmbeddingNetwork.fit(holdout, dimensions, hidden_layers, seed).save(
            f"{output}/model"
        )
        scored = EmbeddingNetwork.load(spark, f"{output}/model").predict(test)
    else:
        scored = _null_predictions(test, EmbeddingNetwork.NAME)
    predictions = scored.select("post_id", "n_stems", "probability", "predicted_target")
    return write_table(predictions, f"{output}/predictions")


def _read_tweets(spark: SparkSession, source: Source) -> DataFrame:
    tweets = read_repartitioned(spark, source, TABLE)
    reporting.log_value_counts(
        "training targets", _filter_subset(tweets, "train"), "target"
    )
    return tweets.where(col("text").isNotNull())


def _read_tweets_with_social_words(spark: SparkSession, source: Source) -> DataFrame:
    return with_social_words(
        _read_tweets(spark, source), "text", Lexicon.read(spark, source)
    )


def _read_stemmed_tweets(spark: SparkSession, source: Source) -> DataFrame:
    return with_stems(_read_tweets(spark, source), "text", Lexicon.read(spark, source))


def _filter_subset(tweets: DataFrame, subset: str) -> DataFrame:
    return tweets.where(col("subset") == subset)


def _select_labelled_tweets(
    tweets: DataFrame, *columns: str, missing: str | None = None
) -> DataFrame:
    return filter_binary_targets(_filter_subset(tweets, "train"), missing).select(
        "post_id", "target", *columns
    )


def _build_compact_features(spark: SparkSession, source: Source) -> DataFrame:
    tweets = materialize(
        _select_labelled_tweets(
            _read_tweets_with_social_words(spark, source), FEATURE_TEXT
        )
    )
    return compact_feature_table(tweets, "post_id", FEATURE_TEXT)


def _fit_stem_embedding(tweets: DataFrame, dimensions: int, seed: int) -> WordEmbedding:
    return WordEmbedding.fit(
        _filter_subset(tweets, "train"), "stems", "post_id", dimensions, seed
    )


def _split_tree_holdout(
    tweets: DataFrame,
    *text_columns: str,
    valid_fraction: float = TREE_VALID_FRACTION,
    seed: int = SEED,
) -> Holdout:
    return Holdout.split(
        _select_labelled_tweets(tweets, *text_columns),
        "post_id",
        assign_split("post_id", valid_fraction, seed),
        "target",
    )


def _predict_validation_set(
    model: CompactTrees | EmbeddingNetwork, holdout: Holdout
) -> DataFrame:
    return model.predict(model.target_index.transform(holdout.valid()))


def _null_predictions(tweets: DataFrame, *model_names: str) -> DataFrame:
    null_scores = classifiers.score_with_nulls(model_names, tweets)
    return null_scores.withColumn("predicted_target", lit(None).cast("string"))


JOBS = (
    remove_stop_words,
    pos_tags,
    stem_vocabulary,
    clean_social_text,
    clean_stemmed_text,
    index_labels,
    compact_tweet_features,
    index_vector_slots,
    indexed_tree_models,
    dictionary_mode_comparison,
    tweet_test_predictions,
    word_vectors,
    similar_stems,
    tweet_vectors,
    embedding_mlp,
    tweet_mlp_scores,
)
