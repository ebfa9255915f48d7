"""Input data profiling: missing text values and class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)


def text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``(column_name, n_rows, n_null, n_empty, max_length)`` for each text column in one scan."""
    profiles = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(col(column).isNull()).alias("n_null"),
            count_if(col(column) == "").alias("n_empty"),
            F.max(length(column)).alias("max_length"),
        )
        for column in columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Return the row count ``n`` and the ``share`` of all rows for each distinct value, including null."""
    counts = df.groupBy(column).agg(count("*").alias("n"))
    return counts.withColumn("share", col("n") / counts.agg(F.sum("n")).scalar())
