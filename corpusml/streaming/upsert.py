"""Incrementally upsert each day's collected tweets into a table with one current row per tweet."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date, when

from corpusml import reporting
from corpusml.operators.frames import create_small_dataframe, union_tables
from corpusml.operators.lexicon import Lexicon
from corpusml.plans.corpora import CORPORA, score_tweets
from corpusml.sources.storage import new_run_folder, scratch_folder, write_table
from corpusml.sources.tables import Source, list_files, read_files, spread
from corpusml.streaming.sinks import BatchTable, MergedTable

DAYS_PER_BATCH = 10

CURRENT_TWEETS_SCHEMA = (
    "label int, tweet_id bigint, collected_at timestamp_ntz, likes bigint, tweet string, "
    "sentiment float, tone string"
)
MERGED_FILES_SCHEMA = "label int, path string, length bigint, modified bigint"
MERGED_DAYS_SCHEMA = "delivery string, day date"


def tweet_tone_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Upsert unprocessed files into a table of each tweet's latest likes and tone.

    New and changed files are detected from the file listing alone. They are read once and partitioned by
    collection date, so each batch reads only its own partitions. Completed days and files are checkpointed,
    so an interrupted run can resume. The merge is idempotent: an older row never replaces a newer one.
    """
    output = output or new_run_folder(spark, "current-tweets")
    table = MergedTable(
        spark, f"{output}/tweets", CURRENT_TWEETS_SCHEMA, latest_versions
    )
    merged_files = BatchTable(spark, f"{output}/merged_files", MERGED_FILES_SCHEMA)
    files_df = union_tables(
        {label: list_files(spark, source, name) for label, name in CORPORA.items()},
        "label",
    )
    if new_files := sorted(files_df.subtract(merged_files.read()).collect()):
        merged_days = BatchTable(spark, f"{output}/merged_days", MERGED_DAYS_SCHEMA)
        _merge(spark, source, new_files, table, merged_days, days_per_batch)
        merged_files.commit(
            create_small_dataframe(spark, new_files, MERGED_FILES_SCHEMA),
            merged_files.next_batch(),
        )
    return table.read().select("label", "tweet_id", "likes", "sentiment", "tone")


def latest_versions(tweets: DataFrame) -> DataFrame:
    """Return the most recently collected row per tweet, breaking ties by likes, then text, both descending."""
    version = struct("collected_at", "likes", "tweet", "sentiment", "tone")
    latest_df = tweets.groupBy("label", "tweet_id").agg(F.max(version).alias("version"))
    return latest_df.select("label", "tweet_id", "version.*")


def _merge(
    spark: SparkSession,
    source: Source,
    files: list[Row],
    table: MergedTable,
    merged_days: BatchTable,
    days_per_batch: int,
) -> None:
    delivery_id = hashlib.sha256(repr(files).encode()).hexdigest()
    lexicon = Lexicon.read(spark, source)
    paths_by_label = {
        label: [file.path for file in files if file.label == label] for label in CORPORA
    }
    dfs = {
        label: read_files(spark, source, CORPORA[label], paths)
        for label, paths in paths_by_label.items()
        if paths
    }
    tweets = (
        union_tables(dfs, "label")
        .where(col("tweet").isNotNull())
        .drop("user_id", "created_at")
    )

    with scratch_folder(spark, "tweets-by-day") as staging_dir:
        dated_df = tweets.withColumn("day", to_date("collected_at"))
        staged_df = write_table(dated_df, f"{staging_dir}/tweets", partition_by="day")
        completed_df = (
            merged_days.read().where(col("delivery") == delivery_id).select("day")
        )
        pending_days = [
            day
            for (day,) in staged_df.select("day")
            .subtract(completed_df)
            .orderBy("day")
            .collect()
        ]
        for days in batched(pending_days, days_per_batch):
            table.commit(
                score_tweets(spread(staged_df.where(_is_in_days(days))), lexicon),
                table.next_batch(),
            )
            checkpoint_df = create_small_dataframe(
                spark, [(delivery_id, day) for day in days], MERGED_DAYS_SCHEMA
            )
            merged_days.commit(checkpoint_df.coalesce(1), merged_days.next_batch())
            reporting.log_metric("merged the days", ", ".join(map(str, days)))


def _is_in_days(days: Sequence[date | None]) -> Column:
    day_col = col("day")
    return when(day_col.isNull(), None in days).otherwise(
        day_col.isin([day for day in days if day])
    )


JOBS = (tweet_tone_upsert,)
