"""Parse and validate incoming CSV files of labelled tweets.

``files_df`` has one ``(file_id, file_name, body)`` row per file. Each file is parsed using its own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    first,
    floor,
    from_csv,
    get,
    inline,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from corpusml.functions import csv_text
from corpusml.functions.arrays import bind, posexplode_computed
from corpusml.functions.validation import is_binary_target
from corpusml.operators.joins import LookupJoin
from corpusml.sources.storage import materialize

FIELDS = ("post_id", "keyword", "place", "text", "target")
STATUS_OK = "ok"
RECORDS_PER_CHUNK = 64


def count_header_columns(files_df: DataFrame) -> DataFrame:
    """Count files by header position and column name, returning ``(position, column_name, n_files)``."""
    header_cols = posexplode(csv_text.split_fields(csv_text.first_line("body")))
    return (
        files_df.select(header_cols.alias("position", "column_name"))
        .groupBy("position", "column_name")
        .agg(count("*").alias("n_files"))
    )


def validate_records(files_df: DataFrame) -> DataFrame:
    """Return one row per record, preserving multiline fields, with the first validation error as ``status``.

    A record with the wrong number of fields cannot be mapped to the header, so its fields are
    null. ``record`` always contains the raw record.
    """
    records_df = _explode_records_with_header(files_df, csv_text.split_records("body"))
    records_df = records_df.withColumn("fields", csv_text.split_fields("record"))
    field_count_matches = size("fields") == size("header")
    field_exprs = {
        name: when(
            field_count_matches, csv_text.get_field_by_name("fields", "header", name)
        )
        for name in FIELDS
    }
    status = (
        when(~field_count_matches, "wrong_field_count")
        .when(
            col("post_id").isNull() | ~col("post_id").rlike(r"\A[0-9]{1,18}\z"),
            "bad_id",
        )
        .when(
            col("target").isNotNull() & ~is_binary_target(col("target")), "bad_target"
        )
        .otherwise(STATUS_OK)
    )
    return (
        records_df.withColumns(field_exprs)
        .withColumn("status", status)
        .drop("header", "fields")
    )


def parse_records_by_line(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty physical line after the header into one row, even if it is malformed.

    Missing fields are null and extra fields are ignored; ``is_malformed`` flags both cases. A record
    with a multiline field is split across several rows.
    """
    headers_df = files_df.select(
        csv_text.split_fields(csv_text.first_line("body")).alias("header")
    )
    return _parse_csv_permissive(
        _explode_records_with_header(files_df, csv_text.split_lines("body")), headers_df
    )


def parse_split_file_records(lines_df: DataFrame) -> DataFrame:
    """Parse lines like :func:`parse_records_by_line`, for files read as multiple input splits.

    A first pass finds each split's first line and line count. These determine the file header and
    starting record number for every split, which avoids sorting the lines themselves.
    """
    lines_df = lines_df.withColumn("stretch", struct("file_id", "split"))
    split_stats_df = lines_df.groupBy("stretch").agg(
        count("*").alias("n"),
        F.min("place").alias("first"),
        min_by("record", "place").alias("opening"),
    )
    cumulative_window = Window.partitionBy("stretch.file_id").orderBy("stretch.split")
    base_offset = col("first") + col("n") - F.sum("n").over(cumulative_window)
    split_metadata_df = split_stats_df.select(
        "stretch",
        base_offset.alias("origin"),
        first("opening").over(cumulative_window).alias("header"),
    )
    split_metadata_df = materialize(
        split_metadata_df.withColumn("header", csv_text.split_fields("header"))
    )
    joined_df = LookupJoin(split_metadata_df, "stretch").attach(lines_df, "stretch")
    numbered_df = joined_df.withColumn(
        "record_number", col("place") - col("origin")
    ).where("record_number > 0")
    return _parse_csv_permissive(
        numbered_df.drop("stretch", "split", "place", "origin"), split_metadata_df
    )


def _parse_csv_permissive(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse each ``record`` with Spark's permissive CSV parser, using the column count of its ``header``."""

    def build_parse_expr(n_columns: int) -> Column:
        field_names = [f"field{index}" for index in range(n_columns)]
        schema = ", ".join(f"{name} string" for name in [*field_names, "misfit"])

        def to_parse_result(row: Column) -> Column:
            fields = array(*(row[name] for name in field_names))
            return struct(
                fields.alias("fields"), row["misfit"].isNotNull().alias("is_malformed")
            )

        parsed = from_csv(
            "record", schema, {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
        )
        return when(size("header") == n_columns, bind(parsed, to_parse_result))

    column_counts = [
        n_columns
        for (n_columns,) in headers_df.select(array_size("header"))
        .dropna()
        .distinct()
        .collect()
    ]
    parsed_df = lines_df.select(
        "*", inline(array(coalesce(*map(build_parse_expr, column_counts or [1]))))
    )
    field_exprs = {
        name: csv_text.get_field_by_name("fields", "header", name) for name in FIELDS
    }
    return parsed_df.withColumns(field_exprs).drop("header", "fields")


def _explode_records_with_header(files_df: DataFrame, records: Column) -> DataFrame:
    """Explode each file into one row per data ``record``, numbered from 1, with the file's ``header``.

    A file's record boundaries must be found by a single task. The records are then repartitioned in
    chunks so that a large file can be parsed, validated and written in parallel.
    """
    with_header_df = files_df.select(
        "file_id", "file_name", records.alias("records")
    ).withColumn("header", csv_text.split_fields(get("records", 0)))
    numbered_records = posexplode_computed("records").alias("record_number", "record")
    exploded_df = with_header_df.select(
        "file_id", "file_name", "header", numbered_records
    ).where("record_number > 0")
    repartitioned_df = exploded_df.repartition(
        "file_id", floor(col("record_number") / RECORDS_PER_CHUNK)
    )
    return repartitioned_df.withColumn(
        "record_number", col("record_number").cast("bigint")
    )
