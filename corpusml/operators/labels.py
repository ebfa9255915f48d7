"""Label encoding for raw target values."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from corpusml.functions.validation import (
    is_binary_label,
    is_binary_target,
    parse_integer,
)
from corpusml.operators.joins import LookupJoin
from corpusml.operators.ordering import with_row_index
from corpusml.sources.storage import materialize


def with_integer_label(df: DataFrame, fill_value: int) -> DataFrame:
    """Parse ``target`` into an integer ``label``, using ``fill_value`` for null targets.

    Also adds the flags ``was_filled`` and ``usable`` (the label is 0 or 1). A non-integer target
    produces a null label.
    """
    was_filled = col("target").isNull()
    df = df.withColumn(
        "label", when(was_filled, fill_value).otherwise(parse_integer("target"))
    )
    return df.withColumns(
        {"was_filled": was_filled, "usable": is_binary_label(col("label"))}
    )


def filter_binary_targets(df: DataFrame, fill_value: str | None = None) -> DataFrame:
    """Keep the rows whose ``target`` is ``'0'`` or ``'1'``, after filling nulls with ``fill_value``."""
    filled_df = df if fill_value is None else df.fillna({"target": fill_value})
    return filled_df.where(is_binary_target(col("target")))


def with_frequency_index(df: DataFrame, input_col: str) -> DataFrame:
    """Index a column's values by descending frequency, breaking ties by code point.

    Adds ``label_index`` and its ``decoded`` value from the index table. That table stays
    distributed because unvalidated input may have arbitrarily high cardinality.
    """
    ranked_df = with_row_index(
        df.groupBy(input_col).count(), [desc("count"), input_col], "label_index"
    )
    index_df = ranked_df.select(
        input_col, col("label_index").cast("int"), col(input_col).alias("decoded")
    )
    return LookupJoin(materialize(index_df), input_col).attach(df, input_col)


def fit_target_index(df: DataFrame) -> StringIndexerModel:
    """Fit an indexer from binary targets to ``label``: 0 for the majority class, 1 for the minority."""
    return StringIndexer(inputCol="target", outputCol="label").fit(df)


def decode_predictions(scored_df: DataFrame, indexer: StringIndexerModel) -> DataFrame:
    """Add ``predicted_target`` and convert ``probability`` to the probability of target ``'1'``."""
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_target", labels=indexer.labels
    )
    probability = (
        col("probability") if indexer.labels[1] == "1" else 1 - col("probability")
    )
    return decoder.transform(scored_df).withColumn("probability", probability)
