"""Binary classifiers with default hyperparameters, and helpers to fit and compare several at once.

All classifiers read the ``features`` and ``label`` columns.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import MaxAbsScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from corpusml.functions.sampling import SEED
from corpusml.operators.evaluation import area_under_roc
from corpusml.operators.frames import create_report_grid
from corpusml.operators.holdout import Holdout

N_TREES = 20
TREE_DEPTH = 5
TREE_BINS = 32
BOOSTING_STEP = 0.1
HIDDEN_LAYERS = (250, 250)
MAX_CONCURRENT_FITS = 4

Name = TypeVar("Name", bound=Hashable)
Fitted = TypeVar("Fitted")


def logistic_regression(max_iterations: int = 10) -> Pipeline:
    """Build a logistic regression pipeline. Scaling prevents variance overflow without changing the fit."""
    scaler = MaxAbsScaler(inputCol="features", outputCol="_scaled")
    return Pipeline(
        stages=[
            scaler,
            LogisticRegression(featuresCol="_scaled", maxIter=max_iterations),
        ]
    )


def decision_tree(max_depth: int = TREE_DEPTH) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=TREE_BINS, seed=SEED
    )


def random_forest(n_trees: int = N_TREES, seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=n_trees, maxDepth=TREE_DEPTH, maxBins=TREE_BINS, seed=seed
    )


def gradient_boosting(n_trees: int = N_TREES, seed: int = SEED) -> GBTClassifier:
    return GBTClassifier(
        maxIter=n_trees,
        stepSize=BOOSTING_STEP,
        maxDepth=TREE_DEPTH,
        maxBins=TREE_BINS,
        seed=seed,
    )


def tree_ensembles(seed: int = SEED) -> dict[str, Estimator]:
    return {
        "random_forest": random_forest(seed=seed),
        "gradient_boosting": gradient_boosting(seed=seed),
    }


def perceptron(
    n_inputs: int,
    hidden_layers: Iterable[int] = HIDDEN_LAYERS,
    max_iterations: int = 100,
    seed: int = SEED,
) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        layers=[n_inputs, *hidden_layers, 2],
        maxIter=max_iterations,
        blockSize=128,
        seed=seed,
    )


def run_concurrently(
    spark: SparkSession, fit_funcs: Mapping[Name, Callable[[], Fitted]]
) -> dict[Name, Fitted]:
    """Run independent fits concurrently, since a single fit leaves the cluster idle between passes."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(fit))
            for name, fit in fit_funcs.items()
        }
        return {name: future.result() for name, future in futures.items()}


def fit_all(
    estimators: Mapping[str, Estimator], train_df: DataFrame
) -> dict[str, Model]:
    fit_funcs = {
        name: partial(estimator.fit, train_df) for name, estimator in estimators.items()
    }
    return run_concurrently(train_df.sparkSession, fit_funcs)


def score_all(models: Mapping[Hashable, Model], df: DataFrame) -> DataFrame:
    """Score each row with each model in one pass.

    Returns all input columns except ``features``, plus ``model``, the ``probability`` of label 1,
    the ``prediction``, and a ranking ``score``.
    """
    passthrough_cols = [column for column in df.columns if column != "features"]
    result_cols = []
    for name, model in models.items():
        result_cols.append(f"_verdict_{len(result_cols)}")
        result = struct(
            lit(name).alias("model"),
            vector_to_array(col("probability"))[1].alias("probability"),
            col("prediction").cast("int").alias("prediction"),
            _ranking_score(model).alias("score"),
        )
        df = model.transform(df).withColumn(result_cols[-1], result)
        df = df.drop("rawPrediction", "probability", "prediction")
    return df.select(*passthrough_cols, inline(array(*result_cols)))


def score_with_nulls(model_names: Iterable[str], df: DataFrame) -> DataFrame:
    """Return null predictions in the :func:`score_all` schema, as a fallback when no model could be fitted."""
    return df.drop("features").select(
        "*",
        explode(lit(list(model_names))).alias("model"),
        lit(None).cast("double").alias("probability"),
        lit(None).cast("int").alias("prediction"),
        lit(None).cast("double").alias("score"),
    )


def compare(
    model_names: Iterable[str],
    holdout: Holdout,
    score_validation: Callable[[], DataFrame],
) -> DataFrame:
    """Return ``(model, auc, n_rows, n_train, n_valid)`` for models evaluated on the same holdout split.

    ``score_validation`` fits the models and returns ``(model, score, label)``. If the training or
    validation set is missing a class, it is not called and every ``auc`` is null.
    """
    if holdout.can_validate:
        results_df = area_under_roc(
            score_validation(), "score", "label", ["model"]
        ).select("model", "auc")
    else:
        results_df = create_report_grid(holdout.rows.sparkSession, model=model_names)
        results_df = results_df.withColumn("auc", lit(None).cast("double"))
    return results_df.withColumns(holdout.size_columns())


def _ranking_score(model: Model) -> Column:
    """Return the probability of label 1, or its log-odds for an MLP, whose probabilities saturate."""
    if isinstance(model, MultilayerPerceptronClassificationModel):
        logits = vector_to_array(col("rawPrediction"))
        return logits[1] - logits[0]
    return vector_to_array(col("probability"))[1]
