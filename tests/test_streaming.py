"""Incremental jobs match the batch result regardless of arrival order or failure point."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from corpusml.plans import signals
from corpusml.sources.storage import FileSystem
from corpusml.streaming import jobs, tables_sql, upsert
from corpusml.streaming.feeds import feed_into, read_table_stream
from corpusml.streaming.sinks import RETAINED_SNAPSHOTS, BatchTable, MergedTable
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.samples import read_rows, create_df, write_rows, write_tables


class Stopped(Exception):
    """Raised to simulate a job crash."""


def write_input_part(
    data_dir: Path, table_name: str, part: int, rows: list[tuple]
) -> None:
    """Write a part file with an mtime 30 days before the previous part's, as can happen in a backfill."""
    path = data_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
    mtime = time.time() - part * 30 * 86_400
    write_rows(path, table_name, rows)
    os.utime(path, (mtime, mtime))


def inject_publish_failure(
    patch: pytest.MonkeyPatch, after: bool, n_allowed: int = 0
) -> None:
    """Let ``n_allowed`` publishes succeed, then fail just before the next one, or just after it if ``after``."""
    original_publish = FileSystem.publish
    published_paths = []

    def failing_publish(fs, staging_path, target_path):
        is_allowed = len(published_paths) < n_allowed
        if is_allowed or after:
            original_publish(fs, staging_path, target_path)
            published_paths.append(target_path)
        if not is_allowed:
            raise Stopped

    patch.setattr(FileSystem, "publish", failing_publish)


@pytest.mark.parametrize(
    ("job", "sql", "names"),
    [
        (jobs.stream_article_tone, tables_sql.STREAM_ARTICLE_TONE, ["articles"]),
        (
            jobs.stream_hourly_tone,
            tables_sql.STREAM_HOURLY_TONE,
            ["tweets_a", "tweets_b"],
        ),
        (jobs.stream_term_idf, tables_sql.STREAM_TERM_IDF, ["tweets_a", "tweets_b"]),
        (
            jobs.stream_authenticity_scores,
            tables_sql.STREAM_AUTHENTICITY_SCORES,
            ["authenticity_texts"],
        ),
    ],
    ids=["article_tone", "hourly_tone", "term_idf", "authenticity_scores"],
)
def test_stream_matches_batch_result_after_out_of_order_data_and_crashes(
    spark, odd_data, word_lists, tmp_path, job, sql, names
):
    input_dir = tmp_path / "feed"
    output_path = str(tmp_path / "output")
    rng = random.Random(7)
    source = write_tables(input_dir, **word_lists)
    late_rows = {}
    for name in names:
        rows = [
            (row[1] == "train" or rng.random() < 0.5, row)
            for row in read_rows(odd_data, name)
        ]
        write_input_part(
            input_dir, name, 0, [row for is_early, row in rows if is_early]
        )
        late_rows[name] = [row for is_early, row in rows if not is_early]
    job(spark, source, output_path)

    for name in names:
        write_input_part(input_dir, name, 1, late_rows[name])
    for after in (False, True):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            inject_publish_failure(patch, after)
            job(spark, source, output_path)
    assert_matches_sql(job(spark, source, output_path), sql, input_dir)


def test_monitor_reuses_initial_model_and_accumulates_new_readings(
    spark, odd_data, tmp_path
):
    readings = read_rows(odd_data, "signals")
    output_path = str(tmp_path / "output")
    write_input_part(tmp_path, "signals", 0, readings[::-1])
    initial = {
        row.sensor_id: row
        for row in jobs.stream_signal_monitor(
            spark, str(tmp_path), output_path
        ).collect()
    }

    statuses = dict(
        signals.signal_feature_vectors(spark, odd_data)
        .select("reading_id", "status")
        .collect()
    )
    gbt_scores_df = signals.signal_holdout_scores(spark, odd_data).where(
        "model = 'gradient_boosting'"
    )
    correct_ids = {
        row.reading_id for row in gbt_scores_df.where("prediction = class").collect()
    }
    assert set(initial) == {row[1] for row in readings}
    for sensor, counts in initial.items():
        reading_ids = [row[0] for row in readings if row[1] == sensor]
        sensor_statuses = [statuses[reading_id] for reading_id in reading_ids]
        n_rejected = sensor_statuses.count("bad_features")
        assert counts[1:4] == (
            len(sensor_statuses) - n_rejected,
            n_rejected,
            sensor_statuses.count("ok"),
        )
        assert counts.n_correct == len(correct_ids.intersection(reading_ids))

    # Resend the readings with flipped classes, so the initial model gets exactly one of each pair right.
    write_input_part(
        tmp_path,
        "signals",
        1,
        [(-row[0], *row[1:5], {0: 1, 1: 0}.get(row[5])) for row in readings],
    )
    expected = [
        (sensor, *(2 * n for n in counts[1:5]), counts.n_labelled)
        for sensor, counts in initial.items()
    ]
    assert_rows_equal(
        jobs.stream_signal_monitor(spark, str(tmp_path), output_path), expected
    )


def test_monitor_counts_readings_without_a_model(spark, one_class_data):
    counts = jobs.stream_signal_monitor(spark, one_class_data).collect()
    assert sum(row.n_scored + row.n_rejected for row in counts) == len(
        read_rows(one_class_data, "signals")
    )
    assert {row[-2:] for row in counts} == {(None, None)}


def test_backlog_is_written_to_parquet_in_multiple_micro_batches(spark, tmp_path):
    for page_id in range(3):
        write_input_part(tmp_path, "pages", page_id, [(page_id, None, None)])
    sink = BatchTable(spark, f"{tmp_path}/output", "page_id bigint")
    feed_into(
        sink,
        read_table_stream(spark, str(tmp_path), "pages", files_per_batch=1),
        lambda df: df,
        False,
    )
    stored_rows = spark.read.parquet(sink.path).collect()
    assert (
        sorted(row.page_id for row in stored_rows)
        == sorted(row.batch for row in stored_rows)
        == [0, 1, 2]
    )


def test_follow_mode_ingests_newly_arrived_files(spark, tmp_path):
    write_input_part(tmp_path, "pages", 0, [(0, None, None)])
    write_rows(tmp_path / "finished.parquet", "pages", [(1, None, None)])
    sink = BatchTable(spark, f"{tmp_path}/output", "page_id bigint")
    stream_df = read_table_stream(spark, str(tmp_path), "pages")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(feed_into, sink, stream_df, lambda df: df, follow=True)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "finished.parquet").rename(
                tmp_path / "pages.parquet" / "part-1.parquet"
            )
            deadline = time.monotonic() + 60
            while sink.next_batch() < 2 and time.monotonic() < deadline:
                query.processAllAvailable()
        finally:
            query.stop()
        assert_rows_equal(future.result(), [(0,), (1,)])


@pytest.mark.parametrize("always_rewrite_bytes", [2**20, 0], ids=["small", "large"])
def test_merged_table_commits_are_idempotent(spark, tmp_path, always_rewrite_bytes):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergedTable(
        spark, str(tmp_path), "key bigint, n bigint", sum_by_key, always_rewrite_bytes
    )
    table.commit(
        spark.range(500, numPartitions=1).select(
            col("id").alias("key"), lit(0).alias("n")
        ),
        0,
    )
    for batch_id in [1, 2, 2, 3, 4, 1, 5, 6, 7]:
        table.commit(
            create_df(spark, "key bigint, n bigint", (1, 1), (1, 1), (-batch_id, 0)),
            batch_id,
        )
    assert_rows_equal(table.read(), [(key, 14 * (key == 1)) for key in range(-7, 500)])

    n_snapshots, n_batches = (
        len(list(tmp_path.glob(f"{prefix}=*"))) for prefix in ("snapshot", "batch")
    )
    if always_rewrite_bytes:
        assert (n_snapshots, n_batches) == (RETAINED_SNAPSHOTS, 0)
    else:
        assert 1 < n_snapshots < n_batches


@pytest.mark.parametrize(
    "n_published", [1, 2], ids=["within a batch", "between batches"]
)
def test_upsert_resumes_after_crash(spark, odd_data, tmp_path, n_published):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        inject_publish_failure(patch, after=False, n_allowed=n_published)
        upsert.tweet_tone_upsert(spark, odd_data, str(tmp_path))
    result_df = upsert.tweet_tone_upsert(
        spark, odd_data, str(tmp_path), days_per_batch=40
    )
    assert_matches_sql(result_df, tables_sql.TWEET_TONE_UPSERT, odd_data)


def test_upsert_scores_only_new_rows_and_ignores_stale_updates(
    spark, word_lists, tmp_path, monkeypatch
):
    def make_tweet(tweet_id, likes, day):
        return tweet_id, None, None, "splendid", likes, datetime(2024, 3, day, 23, 59)

    source = write_tables(tmp_path, tweets_b=[], **word_lists)
    scored_likes = []
    original_score_tweets = upsert.score_tweets

    def score_tweets_spy(tweets, lexicon):
        scored_likes.append(sorted(row.likes for row in tweets.collect()))
        return original_score_tweets(tweets, lexicon)

    monkeypatch.setattr(upsert, "score_tweets", score_tweets_spy)
    batches = [
        [make_tweet(1, 10, 5), make_tweet(2, 20, 5)],
        [make_tweet(1, 11, 4), make_tweet(2, 2, 6)],
        [],
        [make_tweet(3, 30, 6)],
    ]
    for part, rows in enumerate(batches):
        write_input_part(tmp_path, "tweets_a", part, rows)
        result_df = upsert.tweet_tone_upsert(spark, source, f"{tmp_path}/output")
    assert_rows_equal(result_df.select("tweet_id", "likes"), [(1, 10), (2, 2), (3, 30)])
    assert scored_likes == [[10, 20], [2, 11], [30]]


def test_upsert_runs_one_batch_per_day_and_skips_processed_files(
    spark, word_lists, tmp_path
):
    source = write_tables(tmp_path, tweets_b=[], **word_lists)
    output_path = tmp_path / "output"
    timestamps = [None, *(datetime(2024, 3, day) for day in range(1, 6))]
    write_input_part(
        tmp_path,
        "tweets_a",
        0,
        [(i, None, None, "splendid", 0, ts) for i, ts in enumerate(timestamps)],
    )
    merged_rows = upsert.tweet_tone_upsert(
        spark, source, str(output_path), days_per_batch=1
    ).collect()
    assert (
        len(merged_rows)
        == len(list(output_path.glob("merged_days/batch=*")))
        == len(timestamps)
    )

    # Corrupt the file but preserve its size and mtime, so any attempt to reread it fails.
    (input_file,) = tmp_path.glob("tweets_a.parquet/*")
    original_stat = input_file.stat()
    input_file.write_bytes(bytes(original_stat.st_size))
    os.utime(input_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert_rows_equal(
        upsert.tweet_tone_upsert(spark, source, str(output_path)), merged_rows
    )


def test_scheduled_runs_do_not_accumulate_a_snapshot_per_run(spark, tmp_path):
    for _ in range(10):
        table = MergedTable(
            spark, str(tmp_path), "n bigint", lambda df: df.agg(F.sum("n").alias("n"))
        )
        table.commit(create_df(spark, "n bigint", (1,)), table.next_batch())
    assert_rows_equal(table.read(), [(10,)])
    assert len(list(tmp_path.glob("snapshot=*"))) <= 3
    superseded = table.superseded_folders()
    assert f"{tmp_path}/snapshot=0" in superseded
    assert not any(
        folder + "/" in file
        for folder in superseded
        for file in table.read().inputFiles()
    )
