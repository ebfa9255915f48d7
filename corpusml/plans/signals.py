"""Classification, clustering and ROC analysis jobs for three-axis sensor readings."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from corpusml import reporting
from corpusml.functions.sampling import SEED, assign_split
from corpusml.functions.validation import is_finite
from corpusml.operators import classifiers, evaluation, tree_reports
from corpusml.operators.clusters import with_clusters
from corpusml.operators.frames import create_report_grid, create_small_dataframe
from corpusml.operators.holdout import Holdout
from corpusml.operators.logistic import fit_logistic_coefficients
from corpusml.operators.readings import (
    AXES,
    has_binary_class,
    has_finite_features,
    reading_status,
    filter_valid_readings,
    with_feature_vector,
)
from corpusml.operators.sketches import compute_quantile_bins
from corpusml.sources.storage import cached
from corpusml.sources.tables import Source, read_repartitioned, read_table, spread

TABLE = "signals"
VIEW = "signal_readings"

VALID_FRACTION = 0.3
N_BOOSTED_TREES = 10
COMPARED_DEPTHS = (3, 5, 7)
N_FOLDS = 3
N_CLUSTERS = 2

CLASS_COUNTS_QUERY = f"""
    SELECT class, count(class) AS n_labelled, count(*) AS n_rows
    FROM {VIEW}
    GROUP BY class
"""


def signal_estimators() -> dict[str, Estimator]:
    return {
        "logistic_regression": classifiers.logistic_regression(),
        "decision_tree": classifiers.decision_tree(),
        "gradient_boosting": classifiers.gradient_boosting(N_BOOSTED_TREES),
    }


def split_readings(
    readings: DataFrame, valid_fraction: float = VALID_FRACTION, seed: int = SEED
) -> Holdout:
    """Return a train/validation split (70/30 by default) of valid readings with ``features`` and ``label``."""
    return Holdout.split(
        _prepare_examples(readings),
        "reading_id",
        assign_split("reading_id", valid_fraction, seed),
    )


def signal_class_counts_sql(spark: SparkSession, source: Source) -> DataFrame:
    """Register the ``signal_readings`` temporary view and count readings per class."""
    read_table(spark, source, TABLE).createOrReplaceTempView(VIEW)
    return spark.sql(CLASS_COUNTS_QUERY)


def signal_feature_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Assemble each reading's three axes into a feature vector and report its validation status."""
    return read_table(spark, source, TABLE).select(
        "reading_id",
        when(has_finite_features(), array(*AXES)).alias("features"),
        "class",
        reading_status().alias("status"),
    )


def train_valid_split(spark: SparkSession, source: Source) -> DataFrame:
    """Assign readings to a deterministic 70/30 train/validation split."""
    split = assign_split("reading_id", VALID_FRACTION)
    return read_table(spark, source, TABLE).select("reading_id", split.alias("part"))


def signal_models(
    spark: SparkSession,
    source: Source,
    *,
    valid_fraction: float = VALID_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Compare logistic regression, a decision tree and gradient-boosted trees by hold-out AUC."""
    readings = read_table(spark, source, TABLE)
    readings.createOrReplaceTempView(VIEW)
    reporting.log_preview("readings", spark.sql(f"SELECT * FROM {VIEW}"))
    reporting.log_preview(
        "readings per class", spark.sql(CLASS_COUNTS_QUERY), reporting.MAX_LISTED_GROUPS
    )
    reporting.log_value_counts(
        "readings by status",
        readings.select(reading_status().alias("status")),
        "status",
    )

    holdout = split_readings(spread(readings), valid_fraction, seed)
    return classifiers.compare(
        signal_estimators(), holdout, lambda: _fit_and_score(holdout, holdout.valid())
    )


def signal_holdout_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every valid reading with all three classifiers for error analysis."""
    holdout = split_readings(read_repartitioned(spark, source, TABLE))
    return _fit_and_score(holdout, holdout.rows).select(
        "model",
        "reading_id",
        col("label").alias("class"),
        "part",
        "probability",
        "prediction",
    )


def signal_logistic_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Fit logistic regression to convergence on all valid readings and return its coefficients."""
    examples = Holdout.train_only(
        filter_valid_readings(read_repartitioned(spark, source, TABLE)), "reading_id"
    )
    terms = ("intercept", *AXES)
    coefficients = (
        fit_logistic_coefficients(examples.rows, AXES)
        if examples.can_train
        else [None] * len(terms)
    )
    report = create_small_dataframe(
        spark, zip(terms, coefficients), "term string, coefficient double"
    )
    return report.withColumn("n_rows", examples.size_columns()["n_rows"])


def signal_tree_nodes(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a decision tree on all valid readings and list the decision rule at each node."""
    examples = Holdout.train_only(
        _prepare_examples(read_repartitioned(spark, source, TABLE)), "reading_id"
    )
    with cached(examples.train()) as train:
        tree = classifiers.decision_tree().fit(train) if examples.sizes else None
    return tree_reports.describe_tree_nodes(spark, tree, AXES)


def boosting_round_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the training and validation log loss after each boosting round."""
    holdout = split_readings(read_repartitioned(spark, source, TABLE))
    losses = [[None] * N_BOOSTED_TREES] * 2
    if holdout.can_validate:
        with cached(holdout.train()) as train:
            model = classifiers.gradient_boosting(N_BOOSTED_TREES).fit(train)
            losses = [
                tree_reports.log_loss_by_tree(model, split)
                for split in (train, holdout.valid())
            ]
    rows = zip(range(1, N_BOOSTED_TREES + 1), *losses)
    curve = create_small_dataframe(
        spark, rows, "n_trees int, train_loss double, valid_loss double"
    )
    return curve.withColumns(holdout.size_columns()).drop("n_train")


def signal_cross_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Choose the decision tree's depth by three-fold cross-validated AUC."""
    examples = _prepare_examples(read_repartitioned(spark, source, TABLE))
    return tree_reports.cross_validate_depth(
        examples, "reading_id", COMPARED_DEPTHS, N_FOLDS
    )


def signal_clusters(
    spark: SparkSession,
    source: Source,
    *,
    n_clusters: int = N_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Run k-means on the features only, and return each reading's cluster assignment and class."""
    readings = read_table(spark, source, TABLE).drop("sensor_id")
    reporting.log_row_count(
        "readings rejected for unusable features",
        readings.where(~has_finite_features()),
    )
    clustered = with_clusters(
        readings.where(has_finite_features()), AXES, "reading_id", n_clusters, seed
    )
    return clustered.select("reading_id", "class", "cluster", "centre", "distance")


def roc_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC of each axis, using its value as the classification score."""
    scores = (
        _read_finite_axes(spark, source)
        .where(has_binary_class())
        .unpivot("class", AXES, "feature", "score")
    )
    return _fill_missing_axes(
        evaluation.area_under_roc(scores.dropna(), "score", "class", ["feature"])
    )


def roc_auc_binned(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each axis's AUC from about 1,000 score bins to avoid sorting the scores."""
    readings = _read_finite_axes(spark, source).where(has_binary_class())
    return _fill_missing_axes(
        evaluation.binned_area_under_roc(readings, AXES, "class", "feature")
    )


def roc_auc_by_sensor(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact AUC of the x axis per sensor to identify where it is a poor predictor."""
    return evaluation.area_under_roc(
        _read_valid_x_readings(spark, source), "x", "class", ["sensor_id"]
    )


def roc_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the full ROC curve of the x axis, with precision, for threshold selection."""
    return evaluation.roc_points(_read_valid_x_readings(spark, source), "x", "class")


def approx_signal_bins(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the boundaries of 32 approximate quantile bins for each axis."""
    return compute_quantile_bins(
        _read_finite_axes(spark, source), AXES, classifiers.TREE_BINS
    )


def _prepare_examples(readings: DataFrame) -> DataFrame:
    return with_feature_vector(filter_valid_readings(readings)).select(
        "reading_id", "features", "label"
    )


def _fit_and_score(holdout: Holdout, examples: DataFrame) -> DataFrame:
    if not holdout.can_train:
        return classifiers.score_with_nulls(signal_estimators(), examples)
    with cached(holdout.train()) as train:
        return classifiers.score_all(
            classifiers.fit_all(signal_estimators(), train), examples
        )


def _read_finite_axes(spark: SparkSession, source: Source) -> DataFrame:
    finite_axes = {axis: when(is_finite(col(axis)), col(axis)) for axis in AXES}
    return read_table(spark, source, TABLE).withColumns(finite_axes)


def _read_valid_x_readings(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, TABLE).where(
        has_finite_features(["x"]) & has_binary_class()
    )


def _fill_missing_axes(results: DataFrame) -> DataFrame:
    axes = create_report_grid(results.sparkSession, feature=AXES)
    return axes.join(results, "feature", "left").fillna(0, ["n_positive", "n_negative"])


JOBS = (
    signal_class_counts_sql,
    signal_feature_vectors,
    train_valid_split,
    signal_models,
    signal_holdout_scores,
    signal_logistic_coefficients,
    signal_tree_nodes,
    boosting_round_curve,
    signal_cross_validation,
    signal_clusters,
    roc_auc,
    roc_auc_binned,
    roc_auc_by_sensor,
    roc_curve,
    approx_signal_bins,
)
