"""Tests for running jobs from the CLI on exported files."""

import csv
import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpusml import cli, reporting
from corpusml.plans import articles, corpora, labelled_tweets
from corpusml.sources.schemas import SCHEMAS
from corpusml.sources.tables import Inputs, read_table
from corpusml.streaming import jobs as streams
from tests.comparison import assert_rows_equal
from tests.samples import read_rows, write_tables


@pytest.fixture
def run(spark, caplog, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession and returns the captured logs."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(*args):
        with caplog.at_level(logging.INFO, reporting.logger.name):
            cli.main(list(map(str, args)))
        return caplog.text

    return run_cli


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n").writerows(
            [header, *rows]
        )
    return str(path)


def export_table(data_dir, table_name, output_dir):
    header = [column.split()[0] for column in SCHEMAS[table_name].split(", ")]
    return write_csv(
        output_dir / f"{table_name}.csv", header, read_rows(data_dir, table_name)
    )


def build_input_args(exports):
    return [f"--input={table}={path}" for table, path in exports.items()]


def normalize_empty_fields(rows):
    """Replace empty strings with None, since CSV does not distinguish empty fields from nulls."""
    return [tuple(None if value == "" else value for value in row) for row in rows]


def test_article_sentiment_matches_for_csv_and_parquet(
    spark, run, odd_data, word_lists, tmp_path
):
    parquet_dir = write_tables(
        tmp_path,
        articles=normalize_empty_fields(read_rows(odd_data, "articles")),
        **word_lists,
    )
    csv_path = export_table(odd_data, "articles", tmp_path)
    output_dir = f"{tmp_path}/out"
    report = run(
        "article_sentiment",
        "--data",
        odd_data,
        "--input",
        f"articles={csv_path}",
        "--output",
        output_dir,
    )
    assert_rows_equal(
        spark.read.parquet(output_dir),
        articles.article_sentiment(spark, parquet_dir).collect(),
    )
    assert "title, description, content" in report
    assert report.partition("cleaned articles:")[2].count("\n  '") == 15


def test_csv_corpora_preserve_text_and_timestamps(spark, run, odd_data, tmp_path):
    exports = {
        name: export_table(odd_data, name, tmp_path)
        for name in corpora.CORPORA.values()
    }
    expected = normalize_empty_fields(read_rows(odd_data, "tweets_a"))
    assert_rows_equal(read_table(spark, Inputs(exports=exports), "tweets_a"), expected)

    report = run("corpus_tone", "--data", odd_data, *build_input_args(exports))
    assert f"tweets_b: {len(read_rows(odd_data, 'tweets_b'))} rows" in report
    assert "raw tweets" in report and "cleaned tweets" in report


@pytest.mark.parametrize(
    ("job", "name", "expected"),
    [
        (
            "indexed_tree_models",
            "labelled_tweets",
            ["training targets", "cleaned tweets"],
        ),
    ],
)
def test_loads_train_and_test_files_without_ids(
    spark, run, odd_data, tmp_path, job, name, expected
):
    train_rows = [
        ("splendid\nharbour", "1"),
        ("splendid\nharbour", "1"),
        ("harbour", "maybe"),
        ("harbour", None),
    ]
    exports = {
        f"{name}.train": write_csv(
            tmp_path / "train.csv", ["Text", "TARGET"], train_rows
        ),
        f"{name}.test": write_csv(tmp_path / "test.csv", ["text"], [("tepid",)]),
    }
    df = read_table(spark, Inputs(exports=exports), name)
    assert len({row[0] for row in df.collect()}) == 5
    expected_rows = [*(("train", *row) for row in train_rows), ("test", "tepid", None)]
    assert_rows_equal(df.select("subset", "text", "target"), expected_rows)

    report = run(job, "--data", odd_data, *build_input_args(exports))
    assert all(
        line in report for line in ["columns Text, TARGET", "'maybe' | 1", *expected]
    )


def test_reads_signals_with_different_types_and_uppercase_columns(spark, run, tmp_path):
    axes = {axis: pa.array([0.5, 1.5], pa.float32()) for axis in "XYZ"}
    pq.write_table(pa.table({**axes, "CLASS": [1, 1]}), tmp_path / "readings.parquet")
    report = run("signal_models", "--input", f"signals={tmp_path}/readings.parquet")
    assert "1 | 2 | 2" in report
    assert spark.sql("SELECT sum(X), count(Class) FROM signal_readings").first() == (
        2.0,
        2,
    )


def test_reads_one_record_per_line_when_multiline_is_disabled(spark, tmp_path):
    path = write_csv(tmp_path / "tweets.csv", ["tweet"], [("one\ntwo",), ("three",)])
    assert (
        read_table(
            spark, Inputs(exports={"tweets_a": path}, multiline=False), "tweets_a"
        ).count()
        == 3
    )


def test_replaces_invalid_or_missing_ids_with_unique_ids(spark, tmp_path):
    path = write_csv(
        tmp_path / "tweets.csv",
        ["tweet_id", "tweet"],
        [("7", "a"), ("1.3e18", "b"), (None, "c")],
    )
    tweets_df = read_table(spark, Inputs(exports={"tweets_a": path}), "tweets_a")
    ids = {row.tweet_id for row in tweets_df.collect()}
    assert len(ids - {None}) == 3 and 7 in ids


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown input tables: artikles"):
        Inputs(exports={"artikles": "a.csv"})
    with pytest.raises(ValueError, match="No path was given for the table articles"):
        read_table(spark, Inputs(), "articles")
    with pytest.raises(ValueError, match="lacks the columns: description, content"):
        read_table(
            spark,
            Inputs(exports={"articles": write_csv(tmp_path / "a.csv", ["title"], [])}),
            "articles",
        )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)


def test_supports_builtin_stop_words_and_plain_text_dictionary(spark, tmp_path):
    (tmp_path / "words.txt").write_text("harbour\n\nours \nharbour\n")
    exports = {
        "labelled_tweets.train": write_csv(
            tmp_path / "a.csv", ["text", "target"], [("Our xqz harbour", "1")]
        ),
        "stop_words": "builtin:english",
        "dictionary_words": f"{tmp_path}/words.txt",
    }
    cleaned_row = labelled_tweets.clean_social_text(
        spark, Inputs(exports=exports)
    ).first()
    assert (cleaned_row.known_words, cleaned_row.unknown_words) == ("harbour", "xqz")


def test_stream_ingests_csv_directory(spark, run, small_data, tmp_path):
    input_dir = tmp_path / "feed"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    inputs = Inputs(
        small_data, {"articles": export_table(small_data, "articles", input_dir)}
    )
    for _ in range(2):
        run(
            "stream_article_tone",
            "--data",
            small_data,
            f"--input=articles={input_dir}",
            "--output",
            output_dir,
        )
    output_df = spark.read.parquet(output_dir).select("article_id", "sentiment", "tone")
    assert_rows_equal(output_df, articles.article_sentiment(spark, inputs).collect())


def test_stream_matches_batch_for_csv_with_missing_and_reordered_columns(
    spark, odd_data, tmp_path
):
    rows = [
        ("splendid", "harbour", "a"),
        ("dour", "harbour", "b"),
        (None, "harbour", "c"),
    ]
    inputs = Inputs(
        odd_data,
        {
            "articles": write_csv(
                tmp_path / "a.csv", ["Content", "title", "description"], rows
            )
        },
    )
    expected = (
        articles.article_sentiment(spark, inputs).select("sentiment", "tone").collect()
    )
    assert len(expected) == 2
    assert_rows_equal(
        streams.stream_article_tone(spark, inputs).select("sentiment", "tone"), expected
    )


def test_job_parameters_are_exposed_as_cli_options(spark, run, small_data, tmp_path):
    run(
        "corpus_topics",
        "--data",
        small_data,
        "--output",
        tmp_path / "a",
        "--n-topics=3",
        "--sample-fraction=1",
    )
    topics = spark.read.parquet(f"{tmp_path}/a").collect()
    assert {row.topic for row in topics} == {0, 1, 2} and topics[0].n_sample == topics[
        0
    ].n_rows

    options = cli._build_parser().parse_args(
        ["embedding_mlp", "--hidden-layers", "8", "4", "--seed=1"]
    )
    assert (options.hidden_layers, options.seed, options.dimensions) == ([8, 4], 1, 500)
    assert (
        not cli._build_parser().parse_args(["article_topics", "--no-use-idf"]).use_idf
    )


def test_truncated_report_counts_omitted_values(spark, caplog):
    with caplog.at_level(logging.INFO, reporting.logger.name):
        reporting.log_value_counts(
            "values", spark.range(120).selectExpr("id % 60 AS value"), "value"
        )
    assert "10 other values | 20" in caplog.text
