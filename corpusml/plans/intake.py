"""Ingestion jobs: load delivered files, and validate and profile inputs before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from corpusml import reporting
from corpusml.functions.text import collapse_whitespace, strip_tags, tokenize
from corpusml.operators import deliveries
from corpusml.operators.frames import union_tables
from corpusml.operators.lexicon import derive_word_list
from corpusml.operators.profiling import text_profile, value_shares
from corpusml.sources.exports import is_csv, read_lines
from corpusml.sources.schemas import SPLIT_TABLES
from corpusml.sources.storage import new_run_folder, write_table
from corpusml.sources.tables import Source, as_inputs, read_repartitioned, read_table

TEXT_COLUMNS = {
    "articles": ("title", "description", "content"),
    "authenticity_texts": ("text",),
    "labelled_tweets": ("text",),
    "tweets_a": ("tweet",),
    "tweets_b": ("tweet",),
}


def csv_load_validated(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load delivered CSV files, preserving multi-line fields and quarantining invalid records.

    A single pass writes valid records to ``<output>/verdict=accepted`` and invalid records, with
    their status, file and raw text, to ``<output>/verdict=quarantined``. Both partitions are returned.
    """
    is_valid = col("status") == deliveries.STATUS_OK
    records = deliveries.validate_records(
        read_table(spark, source, "tweet_files")
    ).withColumns(
        {
            "record": when(~is_valid, col("record")),
            "verdict": when(is_valid, "accepted").otherwise("quarantined"),
        }
    )
    written_records = write_table(
        records, output or new_run_folder(spark, "delivered-tweets"), "verdict"
    )
    reporting.log_value_counts("records by status", written_records, "status")
    return written_records.select("file_id", *deliveries.FIELDS, "status")


def csv_scan_by_line(spark: SparkSession, source: Source) -> DataFrame:
    """Parse delivered CSV files permissively, one record per physical line, keeping malformed lines."""
    path = as_inputs(source).exports.get("tweet_files")
    if path and is_csv(spark, path):
        records = deliveries.parse_split_file_records(read_lines(spark, path))
    else:
        records = deliveries.parse_records_by_line(
            read_table(spark, source, "tweet_files")
        )
    return records.select(
        "file_id",
        "record_number",
        *deliveries.FIELDS,
        "is_malformed",
        col("record").alias("line"),
    )


def csv_header_listing(spark: SparkSession, source: Source) -> DataFrame:
    """List the header columns of the delivered CSV files and count the files containing each."""
    return deliveries.count_header_columns(read_table(spark, source, "tweet_files"))


def input_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each input text column: row, null and empty-string counts, and maximum length."""
    profiles = {
        table: text_profile(read_table(spark, source, table), columns)
        for table, columns in TEXT_COLUMNS.items()
    }
    return union_tables(profiles, "table_name")


def class_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the raw target distribution of both training sets, including null and malformed values."""
    distributions = {
        table: value_shares(
            read_table(spark, source, table).where(col("subset") == "train"), "target"
        )
        for table in SPLIT_TABLES
    }
    return union_tables(distributions, "table_name")


def strip_markup(spark: SparkSession, source: Source) -> DataFrame:
    """Strip HTML tags from raw pages and collapse whitespace."""
    plain_text = collapse_whitespace(strip_tags("html"))
    return read_repartitioned(spark, source, "pages").select(
        "page_id", plain_text.alias("plain")
    )


def corpus_word_list(spark: SparkSession, source: Source) -> DataFrame:
    """Derive a per-language dictionary from a corpus, for use when none is supplied."""
    return derive_word_list(
        read_repartitioned(spark, source, "documents"), tokenize("text"), "lang"
    )


JOBS = (
    csv_load_validated,
    csv_scan_by_line,
    csv_header_listing,
    input_profile,
    class_distribution,
    strip_markup,
    corpus_word_list,
)
