"""Read files exported by other systems and conform them to a table's declared schema."""

from __future__ import annotations

import re

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    trim,
    xxhash64,
)
from pyspark.sql.types import StructType

from corpusml.sources.schemas import DATA_TABLE_SCHEMAS, OPTIONAL_COLUMNS, SCHEMAS
from corpusml.sources.storage import FileSystem, materialize

BUILTIN = "builtin:"

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    "enforceSchema": False,
}
_CSV_NAME = re.compile(r"\.csv(\.(gz|bz2|zst))?/?$", re.IGNORECASE)


def read_export(
    spark: SparkSession, path: str, table: str, multiline: bool
) -> DataFrame:
    """Read an export with its source columns, inferring the format from the file extension."""
    if table == "stop_words" and (path.endswith(".txt") or path.startswith(BUILTIN)):
        return read_plain_words(spark, path).withColumn(
            "list_name", explode(lit(["basic", "extended"]))
        )
    if table == "dictionary_words" and path.endswith(".txt"):
        return read_plain_words(spark, path)
    if not is_csv(spark, path):
        return spark.read.parquet(path)
    return (
        read_whole_files(spark, path)
        if table == "tweet_files"
        else read_csv(spark, path, multiline)
    )


def conform_to_schema(export_df: DataFrame, table: str) -> DataFrame:
    """Cast an export to the declared schema and generate any missing row IDs.

    Streaming rows cannot be numbered, so their missing IDs are filled with a hash of the row.
    """
    export_df = with_lower_case_names(export_df)
    schema = StructType.fromDDL(SCHEMAS[table])
    id_cols = schema.names[:1] if table in DATA_TABLE_SCHEMAS else []
    missing_cols = [name for name in schema.names if name not in export_df.columns]
    if missing_required := [
        name
        for name in missing_cols
        if name not in OPTIONAL_COLUMNS and name not in id_cols
    ]:
        raise ValueError(
            f"The export of {table} lacks the columns: {', '.join(missing_required)}"
        )
    needs_row_numbers = (
        bool(set(id_cols) & set(missing_cols)) and not export_df.isStreaming
    )

    def build_column(name: str) -> Column:
        col = lit(None) if name in missing_cols else F.col(name)
        if name not in id_cols:
            return col
        return (
            monotonically_increasing_id()
            if needs_row_numbers
            else coalesce(col.try_cast("bigint"), xxhash64("*"))
        )

    df = export_df.select(
        *(
            build_column(name).try_cast(schema[name].dataType).alias(name)
            for name in schema.names
        )
    )
    # Checkpoint the generated IDs so that they cannot change when a task is retried.
    return materialize(df) if needs_row_numbers else df


def with_lower_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(column.lower() for column in df.columns))


def read_plain_words(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct words from a file with one word per line, or from ``builtin:<language>``."""
    if path.startswith(BUILTIN):
        stop_words = StopWordsRemover.loadDefaultStopWords(path.removeprefix(BUILTIN))
        lines_df = spark.range(1).select(explode(lit(stop_words)).alias("value"))
    else:
        lines_df = spark.read.text(path)
    return (
        lines_df.select(trim("value").alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def read_csv(
    spark: SparkSession, path: str | list[str], multiline: bool = True
) -> DataFrame:
    """Read CSV with a header as strings. Empty fields become null; ragged records are padded or truncated."""
    return spark.read.csv(path, multiLine=multiline, **CSV_OPTIONS)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each text file in a folder as one ``(file_id, file_name, body)`` row, stripping any byte-order mark."""
    body = regexp_replace("value", r"\A\uFEFF", "")
    return spark.read.text(path, wholetext=True).select(
        *_file_columns(), body.alias("body")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines of text files as ``(file_id, file_name, split, place, record)``.

    Large files are split across tasks. ``split`` is the byte offset of the input split in its file,
    and ``place`` increases by one per line within a split.
    """
    lines_df = spark.read.text(path, lineSep="\n").where(~F.col("value").isin("", "\r"))
    return lines_df.select(
        *_file_columns(),
        F.col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        regexp_replace("value", r"\r\z", "").alias("record"),
    )


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether a path refers to CSV files, or a folder of them, rather than Parquet."""
    if _CSV_NAME.search(path):
        return True
    visible_names = (
        name
        for name in FileSystem(spark, path).names_in(path)
        if not name.startswith(("_", "."))
    )
    return bool(_CSV_NAME.search(next(visible_names, "")))


def _file_columns() -> list[Column]:
    return [
        xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
    ]
