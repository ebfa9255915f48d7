"""Diagnostics for fitted tree models and cross-validation of tree depth."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from corpusml.functions.sampling import assign_fold
from corpusml.operators.classifiers import decision_tree, run_concurrently, score_all
from corpusml.operators.evaluation import area_under_roc
from corpusml.operators.frames import create_small_dataframe, union_tables
from corpusml.operators.holdout import repartition_for_training
from corpusml.sources.storage import cached, materialize, scratch_folder

NODE_SCHEMA = "node_id int, feature string, threshold double, n_rows bigint, n_positive bigint, prediction int"


def describe_tree_nodes(
    spark: SparkSession,
    tree: DecisionTreeClassificationModel | None,
    feature_names: Sequence[str],
) -> DataFrame:
    """Return each node's split rule and training row counts, or no rows if ``tree`` is None.

    Node ``k`` sends rows with ``feature <= threshold`` to node ``2k`` and the others to ``2k + 1``.
    """
    if tree is None:
        return create_small_dataframe(spark, [], NODE_SCHEMA)
    # PySpark exposes tree nodes only through the saved model data.
    with scratch_folder(spark, "tree") as temp_dir:
        tree.save(f"{temp_dir}/model")
        nodes = {
            node["id"]: node
            for node in spark.read.parquet(f"{temp_dir}/model/data").collect()
        }

    def traverse(node: Row, node_id: int) -> Iterator[tuple]:
        n_rows = round(sum(node["impurityStats"]))
        n_positive = round(sum(node["impurityStats"][1:]))
        stats = (n_rows, n_positive, int(2 * n_positive > n_rows))
        if node["leftChild"] not in nodes:
            yield node_id, None, None, *stats
            return
        split = node["split"]
        yield node_id, feature_names[split["featureIndex"]], split[
            "leftCategoriesOrThreshold"
        ][0], *stats
        yield from traverse(nodes[node["leftChild"]], 2 * node_id)
        yield from traverse(nodes[node["rightChild"]], 2 * node_id + 1)

    return create_small_dataframe(spark, traverse(nodes[0], 1), NODE_SCHEMA)


def log_loss_by_tree(model: GBTClassificationModel, df: DataFrame) -> list[float]:
    """Return the mean log loss, ``-ln(probability of the true label)``, after each boosting iteration."""
    # Spark's boosting loss is the deviance, which is twice the log loss.
    return [deviance / 2 for deviance in model.evaluateEachIteration(df)]


def cross_validate_depth(
    df: DataFrame, key_col: str, depths: Sequence[int], n_folds: int
) -> DataFrame:
    """Cross-validate decision tree depths and return ``(depth, fold, auc, is_best, n_rows, n_valid)``.

    ``auc`` is null if a fold's validation or training set is missing a class. The best depth has the
    highest mean ``auc``, with ties broken by the smallest depth.
    """
    spark = df.sparkSession
    df = materialize(
        df.select(
            key_col, "features", "label", assign_fold(key_col, n_folds).alias("part")
        )
    )
    fold_counts = [[0, 0] for _ in range(n_folds)]
    for fold, label, n in df.groupBy("part", "label").count().collect():
        fold_counts[fold][label] = n
    class_totals = [sum(class_counts) for class_counts in zip(*fold_counts)]
    usable_folds = [
        fold
        for fold in range(n_folds)
        if all(0 < n < total for n, total in zip(fold_counts[fold], class_totals))
    ]

    with cached(
        repartition_for_training(df, key_col, sum(class_totals))
    ) as repartitioned_df:
        fit_tasks = {
            (fold, depth): partial(
                decision_tree(depth).fit, repartitioned_df.where(col("part") != fold)
            )
            for fold in usable_folds
            for depth in depths
        }
        trees = run_concurrently(spark, fit_tasks)

    auc = {}
    if usable_folds:
        scores_by_fold = {
            fold: score_all(
                {d: trees[fold, d] for d in depths}, df.where(col("part") == fold)
            )
            for fold in usable_folds
        }
        auc_df = area_under_roc(
            union_tables(scores_by_fold, "fold"), "score", "label", ["fold", "model"]
        )
        auc = {(row["fold"], row["model"]): row["auc"] for row in auc_df.collect()}
    best_depth = max(
        sorted(depths), key=lambda depth: sum(auc[fold, depth] for fold in usable_folds)
    )
    report_rows = [
        (
            depth,
            fold,
            auc.get((fold, depth)),
            bool(usable_folds) and depth == best_depth,
            sum(class_totals),
            sum(counts),
        )
        for depth in depths
        for fold, counts in enumerate(fold_counts)
    ]
    schema = "depth int, fold int, auc double, is_best boolean, n_rows bigint, n_valid bigint"
    return create_small_dataframe(spark, report_rows, schema)
