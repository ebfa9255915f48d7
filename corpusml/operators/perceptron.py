"""Train Spark ML's multilayer perceptron with native matrix multiplication.

The architecture, initial weights and solver settings come from Spark ML, and training is full-batch.
The rows are written once as float32 matrices, which tasks multiply with NumPy, many times faster than
the JVM's own BLAS. Tasks read the matrices directly from shared storage, because transferring them
from the JVM on every pass takes longer than multiplying them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_repeat, col, lit

from corpusml.operators.lbfgs import minimize
from corpusml.sources.shipping import ship_library
from corpusml.sources.storage import FileSystem, scratch_folder
from corpusml.sources.task_files import open_input_file, new_file

_ROWS_PER_MATRIX = 500
# Smaller errors would underflow to subnormal floats, which CPUs process very slowly.
_ERROR_EPSILON = 1e-20


def fit_perceptron(
    estimator: MultilayerPerceptronClassifier, examples: DataFrame
) -> MultilayerPerceptronClassificationModel:
    """Minimise the mean cross-entropy over all rows of ``features`` and ``label``. The input must not be empty.

    Each pass is one Spark job, in which each core returns one summed gradient regardless of the row count.
    """
    spark = examples.sparkSession
    layers = estimator.getLayers()
    ship_library(spark)
    train_df = examples.select(
        vector_to_array("features", "float32").alias("features"),
        col("label").cast("int"),
    )
    initial_weights = _create_initial_model(spark, estimator).weights.toArray()

    with scratch_folder(spark, "perceptron") as folder:
        write_batches = partial(_write_matrices, FileSystem(spark, folder).uri(folder))
        files = train_df.mapInArrow(write_batches, "uri string, n bigint").collect()
        n_rows = sum(file.n for file in files)
        task_uris = _assign_files_to_tasks(files, spark.sparkContext.defaultParallelism)
        tasks = spark.sparkContext.parallelize(task_uris, len(task_uris))

        def mean_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            losses, gradients = zip(
                *tasks.map(
                    partial(_sum_loss_and_gradient, layers, weights.astype(np.float32))
                ).collect()
            )
            return sum(losses) / n_rows, sum(gradients) / n_rows

        weights = minimize(
            mean_loss_and_gradient,
            initial_weights,
            estimator.getMaxIter(),
            estimator.getTol(),
        )
    return _create_initial_model(
        spark, estimator.copy({estimator.initialWeights: Vectors.dense(weights)})
    )


def _create_initial_model(
    spark: SparkSession, estimator: MultilayerPerceptronClassifier
) -> MultilayerPerceptronClassificationModel:
    """Create a model with the estimator's initial weights. Spark ML requires a fit, so run zero iterations."""
    zeros = array_to_vector(array_repeat(lit(0.0), estimator.getLayers()[0]))
    dummy_df = spark.range(1, numPartitions=1).select(
        zeros.alias("features"), lit(0.0).alias("label")
    )
    model = estimator.fit(dummy_df, {estimator.maxIter: 0})
    model.clear(model.initialWeights)
    model.set(model.maxIter, estimator.getMaxIter())
    return model


def _write_matrices(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one matrix file per batch, with labels in the last column, and yield its URI and row count."""
    for features, labels in (batch.columns for batch in batches if len(batch)):
        inputs = features.flatten().to_numpy().reshape(len(labels), -1)
        with new_file(folder) as (uri, file):
            file.write(np.column_stack([inputs, labels.to_numpy().astype(np.float32)]))
        yield pa.record_batch({"uri": [uri], "n": [len(labels)]})


def _read_matrices(
    uris: Sequence[str], n_inputs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield features and labels in batches. The buffer is reused, so each matrix overwrites the previous one."""
    buffer = np.empty((_ROWS_PER_MATRIX, n_inputs + 1), np.float32)
    for uri in uris:
        with open_input_file(uri) as file:
            while n_bytes := file.readinto(buffer):
                rows = buffer.ravel()[: n_bytes // buffer.itemsize].reshape(
                    -1, n_inputs + 1
                )
                yield rows[:, :-1], rows[:, -1].astype(np.int32)


def _assign_files_to_tasks(files: Sequence[Row], max_tasks: int) -> list[list[str]]:
    """Return the file URIs for each task, assigned greedily to balance row counts."""
    task_uris = [[] for _ in files[:max_tasks]]
    row_counts = np.zeros(len(task_uris))
    for file in sorted(files, key=lambda file: -file.n):
        task = row_counts.argmin()
        task_uris[task].append(file.uri)
        row_counts[task] += file.n
    return task_uris


def _sum_loss_and_gradient(
    layers: Sequence[int], weights: np.ndarray, uris: Sequence[str]
) -> tuple[float, np.ndarray]:
    loss = 0.0
    total_gradient = np.zeros(len(weights))
    batch_gradient = np.empty_like(weights)
    layer_weights = _split_weights_by_layer(weights, layers)
    layer_gradients = _split_weights_by_layer(batch_gradient, layers)
    for inputs, labels in _read_matrices(uris, layers[0]):
        loss += _backpropagate(layer_weights, inputs, labels, layer_gradients)
        total_gradient += batch_gradient
    return loss, total_gradient


def _split_weights_by_layer(
    weights: np.ndarray, layers: Sequence[int]
) -> list[np.ndarray]:
    """Split Spark ML's flat weights into per-layer views, with one row per input and a final bias row."""
    end_offsets = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(layers)])
    return [
        part.reshape(-1, n_out)
        for part, n_out in zip(np.split(weights, end_offsets[:-1]), layers[1:])
    ]


def _backpropagate(
    layer_weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    layer_gradients: list[np.ndarray],
) -> float:
    """Return the summed loss for sigmoid hidden layers and a softmax output. Fills ``layer_gradients`` in place."""
    activations = [inputs]
    for layer in layer_weights[:-1]:
        activation = activations[-1] @ layer[:-1]
        activation += layer[-1]
        activation *= 0.5
        np.tanh(activation, out=activation)
        activation *= 0.5
        activation += 0.5
        activations.append(activation)
    log_probs = (activations[-1] @ layer_weights[-1][:-1]).astype(
        np.float64
    ) + layer_weights[-1][-1]
    log_probs -= np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
    label_indices = np.arange(len(labels)), labels
    errors = np.exp(log_probs)
    errors[label_indices] -= 1
    errors = np.where(np.abs(errors) < _ERROR_EPSILON, 0, errors).astype(np.float32)
    for layer, gradient, activation in reversed(
        list(zip(layer_weights, layer_gradients, activations))
    ):
        np.matmul(activation.T, errors, out=gradient[:-1])
        gradient[-1] = errors.sum(axis=0)
        if activation is not inputs:
            errors = errors @ layer[:-1].T
            errors *= activation
            errors *= np.subtract(1, activation, out=activation)
    return -log_probs[label_indices].sum()
