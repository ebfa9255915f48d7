"""Streaming jobs that score or aggregate rows as new files arrive.

Each job takes an ``output`` folder, processes the input files not yet recorded in its checkpoint
there, and returns the result table. With ``follow``, it keeps waiting for new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from corpusml.operators import classifiers
from corpusml.operators.cleaning import filter_content_documents
from corpusml.operators.frames import union_tables
from corpusml.operators.lexicon import Lexicon
from corpusml.operators.naive_bayes import TermBayes
from corpusml.operators.readings import aggregate_sensor_counts
from corpusml.operators.sentiment import tone_counts
from corpusml.operators.vocabulary import count_terms, inverse_document_frequency
from corpusml.plans.articles import score_articles
from corpusml.plans.authenticity import score_test_statements, training_statements
from corpusml.plans.corpora import CORPORA, score_tweets
from corpusml.plans.signals import N_BOOSTED_TREES, split_readings
from corpusml.sources.storage import FileSystem, cached, new_run_folder
from corpusml.sources.tables import Source, read_repartitioned
from corpusml.streaming.feeds import feed_into, read_table_stream
from corpusml.streaming.sinks import BatchTable, MergedTable, write_if_absent

ARTICLE_TONES_SCHEMA = (
    "article_id bigint, source_name string, sentiment float, tone string"
)
PREDICTIONS_SCHEMA = "text_id bigint, margin double, prediction int"
HOURLY_TONES_SCHEMA = "label int, day date, hour int, n_positive bigint, n_neutral bigint, n_negative bigint"
TERM_COUNTS_SCHEMA = "term string, n bigint, n_docs bigint"
SENSOR_COUNTS_SCHEMA = (
    "sensor_id bigint, n_scored bigint, n_rejected bigint, n_labelled bigint, "
    "n_predicted_one bigint, n_correct bigint"
)


def stream_article_tone(
    spark: SparkSession, source: Source, output: str | None = None, follow: bool = False
) -> DataFrame:
    """Score incoming articles and append each article's tone to a table exactly once."""
    table = BatchTable(
        spark, output or new_run_folder(spark, "article-tones"), ARTICLE_TONES_SCHEMA
    )
    lexicon = Lexicon.read(spark, source)
    stream_df = read_table_stream(spark, source, "articles").drop("published_at", "url")
    return feed_into(
        table, stream_df, lambda batch_df: score_articles(batch_df, lexicon), follow
    )


def stream_hourly_tone(
    spark: SparkSession, source: Source, output: str | None = None, follow: bool = False
) -> DataFrame:
    """Maintain tone counts per UTC hour for both tweet feeds, including arbitrarily late data."""
    path = output or new_run_folder(spark, "hourly-tones")
    table = MergedTable(
        spark, path, HOURLY_TONES_SCHEMA, _sum_by("label", "day", "hour")
    )
    lexicon = Lexicon.read(spark, source)
    stream_df = union_tables(
        {
            label: read_table_stream(spark, source, name)
            for label, name in CORPORA.items()
        },
        "label",
    )
    valid_df = stream_df.select("label", "created_at", "tweet").dropna()

    def count_tones(batch_df: DataFrame) -> DataFrame:
        day = to_date("created_at").alias("day")
        hour = F.hour("created_at").alias("hour")
        return (
            score_tweets(batch_df, lexicon)
            .groupBy("label", day, hour)
            .agg(*tone_counts())
        )

    return feed_into(table, valid_df, count_tones, follow)


def stream_term_idf(
    spark: SparkSession, source: Source, output: str | None = None, follow: bool = False
) -> DataFrame:
    """Maintain term counts and inverse document frequencies for the first tweet feed.

    Only counts are stored, with the total document count in the row whose term is null. Every new
    document changes every term's ``idf``, so it is computed on read.
    """
    path = output or new_run_folder(spark, "term-counts")
    table = MergedTable(spark, path, TERM_COUNTS_SCHEMA, _sum_by("term"))
    lexicon = Lexicon.read(spark, source)
    stream_df = read_table_stream(spark, source, CORPORA[0]).select("tweet")

    def count_batch_terms(batch_df: DataFrame) -> DataFrame:
        return count_terms(
            filter_content_documents(batch_df, "tweet", lexicon), "words"
        )

    counts_df = feed_into(
        table, stream_df, count_batch_terms, follow
    ).withColumnRenamed("n_docs", "df")
    n_docs = counts_df.where(col("term").isNull()).agg(F.sum("df")).scalar()
    terms_df = counts_df.where(col("term").isNotNull())
    return terms_df.withColumn("idf", inverse_document_frequency(col("df"), n_docs))


def stream_authenticity_scores(
    spark: SparkSession, source: Source, output: str | None = None, follow: bool = False
) -> DataFrame:
    """Score incoming test statements with a saved model and append each prediction exactly once.

    The first run fits the model on the available training rows; later runs reuse it.
    """
    output = output or new_run_folder(spark, "authenticity-feed")
    lexicon = Lexicon.read(spark, source)

    def fit_and_save(path: str) -> None:
        train_df = training_statements(
            read_repartitioned(spark, source, "authenticity_texts"), lexicon
        )
        TermBayes.fit(train_df, "words").save(path)

    model = TermBayes.load(spark, write_if_absent(spark, output, "model", fit_and_save))
    table = BatchTable(spark, f"{output}/predictions", PREDICTIONS_SCHEMA)
    stream_df = read_table_stream(spark, source, "authenticity_texts").where(
        col("subset") == "test"
    )
    return feed_into(
        table,
        stream_df,
        lambda batch_df: score_test_statements(batch_df, model, lexicon),
        follow,
    )


def stream_signal_monitor(
    spark: SparkSession, source: Source, output: str | None = None, follow: bool = False
) -> DataFrame:
    """Classify incoming readings with a saved model, counting correct predictions and rejected rows per sensor.

    The first run fits gradient-boosted trees on the available readings; later runs reuse the model.
    If a class was missing from the training data, readings are counted but not classified.
    """
    output = output or new_run_folder(spark, "signal-monitor")

    def fit_and_save(path: str) -> None:
        holdout = split_readings(read_repartitioned(spark, source, "signals"))
        if holdout.can_train:
            with cached(holdout.train()) as train_df:
                classifiers.gradient_boosting(N_BOOSTED_TREES).fit(train_df).save(
                    f"{path}/trees"
                )

    model_path = write_if_absent(spark, output, "model", fit_and_save) + "/trees"
    model = (
        GBTClassificationModel.load(model_path)
        if FileSystem(spark, model_path).exists(model_path)
        else None
    )
    table = MergedTable(
        spark, f"{output}/sensors", SENSOR_COUNTS_SCHEMA, _sum_by("sensor_id")
    )
    stream_df = read_table_stream(spark, source, "signals").drop("reading_id")
    return feed_into(
        table,
        stream_df,
        lambda batch_df: aggregate_sensor_counts(batch_df, model),
        follow,
    )


def _sum_by(*key: str) -> Callable[[DataFrame], DataFrame]:
    def sum_counts(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(column).alias(column)
            for column in counts_df.columns
            if column not in key
        )
        return counts_df.groupBy(*key).agg(*sum_exprs)

    return sum_counts


JOBS = (
    stream_article_tone,
    stream_hourly_tone,
    stream_term_idf,
    stream_authenticity_scores,
    stream_signal_monitor,
)
