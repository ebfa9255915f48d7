"""DataFrame utilities shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without evaluating them twice.

    Predicate pushdown moves a ``where`` below a projection by copying the projection's expressions
    into it. A generator that yields zero or one row has the same effect but is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def with_projection_barrier(df: DataFrame) -> DataFrame:
    """Add an optimiser barrier so that existing columns are evaluated once per row.

    The optimiser inlines a column that is referenced once, even into the lambda of an array
    function, where it would be re-evaluated for every element.
    """
    return filter_without_pushdown(df, lit(True))


def union_tables(tables: Mapping[object, DataFrame], source_col: str) -> DataFrame:
    """Union the tables by column name, keeping duplicates and adding each table's key as ``source_col``."""
    labelled_dfs = (
        df.select(lit(key).alias(source_col), "*") for key, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def create_report_grid(spark: SparkSession, **values: Iterable[object]) -> DataFrame:
    """Create a report's fixed rows as the Cartesian product of the given column values."""
    df = spark.range(1, numPartitions=1)
    for name, column_values in values.items():
        df = df.withColumn(name, explode(lit(list(column_values))))
    return df.select(*values)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
