from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from corpusml.operators import classifiers
from corpusml.operators.lbfgs import minimize
from corpusml.operators.perceptron import fit_perceptron
from corpusml.sources.storage import get_shared_folder
from tests import costs
from tests.samples import create_df


@pytest.fixture(scope="module")
def examples(spark):
    points = np.random.default_rng(2).normal(size=(1280, 6))
    labelled_rows = (
        (point.tolist(), float(point[0] * point[1] + point[2] > 0)) for point in points
    )
    df = create_df(spark, "features array<double>, label double", *labelled_rows)
    return df.withColumn("features", array_to_vector("features"))


@pytest.mark.parametrize("n_partitions", [1, 20])
def test_fitted_weights_match_spark_ml(examples, n_partitions):
    estimator = classifiers.perceptron(6, (8, 4), max_iterations=6)
    expected = estimator.fit(examples.coalesce(1)).weights.toArray()
    model = fit_perceptron(estimator, examples.repartition(n_partitions))
    assert model.weights.toArray() == pytest.approx(expected, abs=1e-3)


def test_iterations_do_not_reread_rows_through_jvm_or_leave_temp_files(spark, examples):
    estimator = classifiers.perceptron(6, (8, 4), max_iterations=6)
    fit_perceptron(classifiers.perceptron(6, (8, 4), max_iterations=1), examples)
    assert (
        costs.measure_bytes_read(spark, lambda: fit_perceptron(estimator, examples))
        < 2 * examples.count() * 6 * 4
    )
    assert not list(Path(get_shared_folder(spark)).glob("perceptron-*"))


def test_lbfgs_minimizes_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x**2) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x**2), 200 * (y - x**2)]
        )

    assert minimize(rosenbrock, np.array([-1.2, 1.0]), 100, 1e-9) == pytest.approx(
        [1, 1], abs=1e-5
    )
