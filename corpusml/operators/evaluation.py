"""ROC curves and area under the curve (AUC).

Rows are first counted per distinct score, which pre-aggregates ties and duplicates before any
shuffle. The scores are then range-partitioned and aggregated in parallel, so neither a skewed group
nor the whole table is ever sorted in a single task.

Scores must be finite and labels 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    get,
    inline,
    lit,
    struct,
    try_divide,
)

from corpusml.functions.arrays import nested_literal
from corpusml.operators.ordering import (
    RANGE_ID_COLUMN,
    partition_by_range,
    with_running_totals,
)
from corpusml.sources.storage import materialize

SCORE_RANGES = 1_000


def area_under_roc(
    scored_df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``auc``, ``n_positive`` and ``n_negative`` for each group.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null if there are no such pairs.
    """
    counts_df = partition_by_range(
        _count_classes(scored_df, label_col, *group_cols, score_col),
        [*group_cols, score_col],
    )
    range_counts_df = _merge_ordered_counts(
        counts_df, score_col, [*group_cols, RANGE_ID_COLUMN]
    )
    # Each group now has at most one row per range, regardless of its number of distinct scores.
    return _auc_from_counts(
        _merge_ordered_counts(range_counts_df, RANGE_ID_COLUMN, group_cols), group_cols
    )


def binned_area_under_roc(
    df: DataFrame,
    score_cols: Sequence[str],
    label_col: str,
    name_col: str,
    n_ranges: int = SCORE_RANGES,
) -> DataFrame:
    """Estimate the ``auc`` of each score column, identified in ``name_col``. Null scores are skipped.

    Only ``n_ranges`` counts per score column are shuffled. Each quantile value gets its own bin, as
    does each interval between quantiles, so the estimate is robust to heavy ties and outliers: the
    error is at most about ``2 / n_ranges``.
    """
    n_quantiles = n_ranges // 2
    probabilities = [(i + 1) / (n_quantiles + 1) for i in range(n_quantiles)]
    quantiles = df.approxQuantile(list(score_cols), probabilities, 0.1 / n_quantiles)

    bin_structs = []
    for score_col, bounds in zip(score_cols, quantiles):
        splits = [
            float("-inf"),
            *sorted({bound + 0.0 for bound in bounds or [0.0]}),
            float("inf"),
        ]
        bucket_col = f"_{score_col}_bucket"
        df = df.withColumn(score_col, col(score_col) + 0.0)
        df = Bucketizer(
            splits=splits, inputCol=score_col, outputCol=bucket_col
        ).transform(df)
        bucket_index = col(bucket_col).cast("int")
        lower_bound = get(
            nested_literal(splits[1:-1], "array<double>"), bucket_index - 1
        )
        range_id = 2 * bucket_index - col(score_col).eqNullSafe(lower_bound).cast("int")
        bin_structs.append(
            struct(lit(score_col).alias(name_col), range_id.alias(RANGE_ID_COLUMN))
        )

    binned_df = df.select(label_col, inline(array(*bin_structs))).where(
        col(RANGE_ID_COLUMN).isNotNull()
    )
    counts_df = _count_classes(binned_df, label_col, name_col, RANGE_ID_COLUMN)
    return _auc_from_counts(
        _merge_ordered_counts(counts_df, RANGE_ID_COLUMN, [name_col]), [name_col]
    )


def roc_points(scored_df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return true and false positive counts, rates and precision at each distinct score ``threshold`` (inclusive)."""
    thresholds_df = scored_df.withColumnRenamed(score_col, "threshold")
    counts_df = materialize(_count_classes(thresholds_df, label_col, "threshold"))
    n_positive, n_negative = counts_df.agg(
        F.sum("n_positive"), F.sum("n_negative")
    ).first()
    totals = {"true_pos": col("n_positive"), "false_pos": col("n_negative")}
    return with_running_totals(counts_df, [desc("threshold")], totals).select(
        "threshold",
        "true_pos",
        "false_pos",
        try_divide("true_pos", lit(n_positive or 0)).alias("tpr"),
        try_divide("false_pos", lit(n_negative or 0)).alias("fpr"),
        (col("true_pos") / (col("true_pos") + col("false_pos"))).alias("precision"),
    )


def confusion_counts(prediction_col: str, label_col: str) -> list[Column]:
    """Return aggregate expressions for the four confusion matrix cells, with 1 as the positive class."""
    cells = {
        "true_pos": (1, 1),
        "false_pos": (1, 0),
        "true_neg": (0, 0),
        "false_neg": (0, 1),
    }
    return [
        count_if((col(prediction_col) == predicted) & (col(label_col) == actual)).alias(
            cell
        )
        for cell, (predicted, actual) in cells.items()
    ]


def _count_classes(scored_df: DataFrame, label_col: str, *group_cols: str) -> DataFrame:
    """Count positives and negatives per group. Rows in a group are tied, so each pair adds 0.5 to ``wins``."""
    counts_df = scored_df.groupBy(*group_cols).agg(
        count_if(col(label_col) == 1).alias("n_positive"),
        count_if(col(label_col) == 0).alias("n_negative"),
    )
    return counts_df.withColumn("wins", col("n_positive") / 2 * col("n_negative"))


def _merge_ordered_counts(
    counts_df: DataFrame, order_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Merge partial counts per group. Each pair of a positive and a lower-ranked negative adds 1 to ``wins``."""
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lower_negatives = F.sum("n_negative").over(cumulative_window) - col("n_negative")
    wins = col("wins") + col("n_positive").cast("double") * lower_negatives
    return (
        counts_df.withColumn("wins", wins)
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("wins", "n_positive", "n_negative")
            )
        )
    )


def _auc_from_counts(totals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    return totals_df.select(
        *group_cols,
        try_divide("wins", n_pairs).alias("auc"),
        "n_positive",
        "n_negative",
    )
