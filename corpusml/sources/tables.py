"""Locate and read the input tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id, unix_micros

from corpusml import reporting
from corpusml.sources.exports import (
    conform_to_schema,
    is_csv,
    read_csv,
    read_export,
    with_lower_case_names,
)
from corpusml.sources.schemas import DATA_TABLE_SCHEMAS, SCHEMAS, SPLIT_TABLES, SUBSETS


@dataclass(frozen=True)
class Inputs:
    """Locations and read options for a job's input tables.

    Attributes:
        folder: contains ``<table>.parquet``, in the declared schema, for each table not in ``exports``.
        exports: paths of CSV (with header) or Parquet exports, keyed by table name. Training and test files
            use the keys ``<table>.train`` and ``<table>.test``. Stop words and the dictionary may
            also be ``.txt`` files with one word per line, and ``builtin:english`` selects Spark's stop words.
        multiline: whether quoted CSV fields may contain line breaks. Multiline files are not
            splittable, so disable this for large exports that have one record per line.
    """

    folder: str | None = None
    exports: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = True

    def __post_init__(self) -> None:
        subset_keys = {
            f"{table}.{subset}" for table in SPLIT_TABLES for subset in SUBSETS
        }
        if unknown_tables := set(self.exports) - set(SCHEMAS) - subset_keys:
            raise ValueError(
                f"Unknown input tables: {', '.join(sorted(unknown_tables))}"
            )

    def path(self, table: str) -> str:
        if table in self.exports:
            return self.exports[table]
        if self.folder is None:
            raise ValueError(f"No path was given for the table {table}")
        return f"{self.folder.rstrip('/')}/{table}.parquet"


Source = str | Inputs


def as_inputs(source: Source) -> Inputs:
    return source if isinstance(source, Inputs) else Inputs(str(source))


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table with its declared schema, from its export if configured or else from the data folder."""
    inputs = as_inputs(source)
    export_df = load_table_exports(
        inputs, table, lambda path: read_export(spark, path, table, inputs.multiline)
    )
    if export_df is not None:
        return conform_to_schema(export_df, table)
    df = spark.read.schema(SCHEMAS[table]).parquet(inputs.path(table))
    if table in DATA_TABLE_SCHEMAS:
        reporting.columns(table, df)
    return df


def list_files(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Return ``(path, length, modified)`` for each file of a table, without reading file contents."""
    files_df = spark.read.format("binaryFile").load(
        as_inputs(source).path(table), recursiveFileLookup=True
    )
    return files_df.select(
        "path", "length", unix_micros("modificationTime").alias("modified")
    )


def read_files(
    spark: SparkSession, source: Source, table: str, paths: list[str]
) -> DataFrame:
    """Read a subset of the files returned by :func:`list_files`, using the table's declared schema."""
    inputs = as_inputs(source)
    patterns = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    if table not in inputs.exports:
        return spark.read.schema(SCHEMAS[table]).parquet(*patterns)
    as_csv = is_csv(spark, paths[0])
    return conform_to_schema(
        (
            read_csv(spark, patterns, inputs.multiline)
            if as_csv
            else spark.read.parquet(*patterns)
        ),
        table,
    )


def read_repartitioned(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning if needed to use all cores."""
    return spread(read_table(spark, source, table))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan that would leave most cores idle. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions > 2 * n_cores:
        return df
    if 2 * n_partitions > n_cores:
        # Check for skew: each Parquet row group is read by a single split, so most splits may be empty.
        partition_sizes = [
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        ]
        if max(partition_sizes, default=0) * n_cores < 2 * sum(partition_sizes):
            return df
    return df.repartition(n_cores)


def load_table_exports(
    inputs: Inputs, table: str, reader: Callable[[str], DataFrame]
) -> DataFrame | None:
    """Load a table's export, or the union of its training and test exports. Return None if it has none."""

    def load_export(name: str) -> DataFrame:
        df = reader(inputs.exports[name])
        reporting.columns(name, df)
        return with_lower_case_names(df)

    if table in inputs.exports:
        return load_export(table)
    subset_dfs = [
        load_export(f"{table}.{subset}").withColumn("subset", lit(subset))
        for subset in SUBSETS
        if f"{table}.{subset}" in inputs.exports
    ]
    if not subset_dfs:
        return None
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        subset_dfs,
    )
