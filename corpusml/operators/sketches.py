"""Approximate aggregations in bounded memory.

Each task builds a sketch of its own partition. Sketches are merged in two stages, so that no single
task has to merge all of them, even when one group spans the whole input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from corpusml.operators.frames import create_small_dataframe

# 2**14 retained hashes give a standard error below 0.8%, and exact counts up to that cardinality.
DISTINCT_SKETCH_BITS = 14

MERGE_SHARDS = 512
RANK_ERROR = 0.0005


def distinct_terms_by_period(
    tokens: DataFrame, group_col: str, period_col: str
) -> DataFrame:
    """Return ``n_tokens`` and approximate distinct counts ``period_terms`` and ``terms_so_far`` per group and period.

    Each period's sketch of ``term`` is merged into a cumulative sketch, so tokens are scanned only once.
    A theta sketch retains the smallest hashes, so its estimate is independent of row order, unlike an
    HLL sketch's default estimate.
    """
    sketch_union = theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    shards = _group_by_shard(tokens, group_col, period_col).agg(
        count("*").alias("n_tokens"),
        theta_sketch_agg("term", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    periods = shards.groupBy(group_col, period_col).agg(
        F.sum("n_tokens").alias("n_tokens"), sketch_union.alias("sketch")
    )
    running_window = (
        Window.partitionBy(group_col)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return periods.select(
        group_col,
        period_col,
        "n_tokens",
        theta_sketch_estimate("sketch").alias("period_terms"),
        theta_sketch_estimate(sketch_union.over(running_window)).alias("terms_so_far"),
    )


def frequent_terms(tokens: DataFrame, min_share: float, tolerance: float) -> DataFrame:
    """Return ``(term, n_estimate)`` for terms that make up at least ``min_share`` of the tokens.

    The count error is less than ``tolerance / 2`` times the total token count. The threshold is lowered
    by that margin, so there are no false negatives, and false positives are at most ``tolerance``
    below ``min_share``.
    """
    max_error = tolerance / 2
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its input size.
    n_counters = math.ceil(3.5 / max_error)
    n_candidates = math.ceil(1 / (min_share - tolerance))
    shards = _group_by_shard(tokens).agg(
        count("*").alias("n_tokens"),
        expr(f"approx_top_k_accumulate(term, {n_counters}) AS sketch"),
    )
    # Group by a constant so that empty input produces no rows; Spark cannot combine zero sketches.
    merged = shards.groupBy(lit(True)).agg(
        F.sum("n_tokens").alias("n_tokens"),
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
    )
    frequent_items = F.filter(
        expr(f"approx_top_k_estimate(sketch, {n_candidates})"),
        lambda candidate: candidate["count"]
        >= (min_share - max_error) * col("n_tokens"),
    )
    return merged.select(inline(frequent_items)).toDF("term", "n_estimate")


def compute_quantile_bins(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Return approximate quantile bin edges as ``(feature, edge, boundary, n)``; ``n`` is the non-null count."""
    probabilities = [edge / n_bins for edge in range(1, n_bins)]
    quantiles = df.approxQuantile(list(features), probabilities, RANK_ERROR)
    counts = df.agg(*map(count, features)).first()
    edges = [
        (feature, edge, boundary, n)
        for feature, boundaries, n in zip(features, quantiles, counts)
        for edge, boundary in enumerate(boundaries, 1)
    ]
    return create_small_dataframe(
        df.sparkSession, edges, "feature string, edge int, boundary double, n bigint"
    )


def _group_by_shard(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_shard", spark_partition_id() % MERGE_SHARDS).groupBy(
        *keys, "_shard"
    )
