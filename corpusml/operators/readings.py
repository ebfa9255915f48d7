"""Validate labelled numeric readings and assemble them into feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from corpusml.functions.validation import is_binary_label, is_finite

AXES = ("x", "y", "z")


def has_finite_features(features: Sequence[str] = AXES) -> Column:
    return reduce(and_, (is_finite(col(feature)) for feature in features))


def has_binary_class() -> Column:
    return is_binary_label(col("class"))


def reading_status(features: Sequence[str] = AXES) -> Column:
    """Return the validation status: ``bad_features``, ``bad_class`` or ``ok``, in that order of precedence."""
    return (
        when(~has_finite_features(features), "bad_features")
        .when(~has_binary_class(), "bad_class")
        .otherwise("ok")
    )


def filter_valid_readings(
    readings: DataFrame, features: Sequence[str] = AXES
) -> DataFrame:
    """Keep readings with finite features and a binary class, renaming ``class`` to ``label``."""
    valid_readings = readings.where(has_finite_features(features) & has_binary_class())
    return valid_readings.select("reading_id", *features, col("class").alias("label"))


def with_feature_vector(
    readings: DataFrame, features: Sequence[str] = AXES
) -> DataFrame:
    """Assemble finite feature values into the ``features`` vector column."""
    # Adding 0 turns -0.0 into 0.0, which tree models would otherwise bin on opposite sides of a split.
    readings = readings.withColumns(
        {feature: col(feature) + 0.0 for feature in features}
    )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        readings
    )


def aggregate_sensor_counts(readings: DataFrame, model: Model | None) -> DataFrame:
    """Count scored, rejected and labelled readings, and positive and correct predictions, per sensor.

    The prediction counts are null without a model. Rejected readings are zero-filled for inference and
    their predictions ignored, so that all counts are computed in a single pass.
    """
    is_scored = col("is_scored")
    readings = readings.withColumn("is_scored", has_finite_features())
    n_predicted_one = n_correct = lit(None).cast("bigint")
    if model is not None:
        imputed_features = {
            axis: when(is_scored, col(axis)).otherwise(0.0) for axis in AXES
        }
        readings = model.transform(
            with_feature_vector(readings.withColumns(imputed_features))
        )
        n_predicted_one = count_if(is_scored & (col("prediction") == 1))
        n_correct = count_if(is_scored & (col("prediction") == col("class")))
    return readings.groupBy("sensor_id").agg(
        count_if(is_scored).alias("n_scored"),
        count_if(~is_scored).alias("n_rejected"),
        count_if(is_scored & has_binary_class()).alias("n_labelled"),
        n_predicted_one.alias("n_predicted_one"),
        n_correct.alias("n_correct"),
    )
