"""Maximum-likelihood logistic regression for a small number of features.

Spark ML's solver stops when the loss plateaus. A single extreme outlier can stop it well short of the
optimum, which barely affects ranking but gives incorrect coefficients. Newton's method is invariant
to feature scale and needs only a few iterations, each a single aggregation.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from corpusml.functions.arrays import nested_literal

MAX_PASSES = 200

# Per-row thresholds: a smaller improvement is rounding noise, and a smaller loss indicates perfect separation.
_CONVERGENCE_TOLERANCE = 1e-22
_LOSS_TOLERANCE = 1e-10


def fit_logistic_coefficients(
    df: DataFrame, feature_cols: Sequence[str]
) -> list[float]:
    """Fit a logistic regression and return the intercept followed by the feature coefficients.

    Features must be finite and ``label`` 0 or 1. ``df`` is scanned once per iteration, so it should
    be materialised. If there is no unique maximum, one of the near-optimal solutions is returned.
    Warns if the fit has not converged after ``MAX_PASSES`` passes.
    """
    max_abs_values = df.agg(
        *(F.max(F.abs(feature)) for feature in feature_cols)
    ).first()
    scales = np.array([1.0, *(value or 1.0 for value in max_abs_values)])
    scaled_features = [
        col(feature) / float(scale) for feature, scale in zip(feature_cols, scales[1:])
    ]
    design_df = df.select(
        (2 * col("label") - 1).alias("sign"),
        array(lit(1.0), *scaled_features).alias("x"),
    )

    coefficients = np.zeros(len(scales))
    step = np.zeros(len(scales))
    best_loss = np.inf
    for _ in range(MAX_PASSES):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            design_df, coefficients + step
        )
        if not loss <= best_loss * (1 + 1e-12):
            step /= 2
            continue
        coefficients = coefficients + step
        best_loss = loss
        step = _solve_least_squares(hessian, -gradient)
        if -gradient @ step < _CONVERGENCE_TOLERANCE or loss < _LOSS_TOLERANCE:
            break
    else:
        warnings.warn(
            f"The coefficients had not converged after {MAX_PASSES} passes",
            stacklevel=2,
        )
    return (coefficients / scales).tolist()


def _compute_loss_and_derivatives(
    design_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian."""
    indices = range(len(coefficients))
    margin_sql = " + ".join(f"b[{i}] * x[{i}]" for i in indices)
    loss, *derivatives = (
        design_df.withColumn(
            "b", nested_literal(coefficients.tolist(), "array<double>")
        )
        .withColumn("margin", expr(f"sign * ({margin_sql})"))
        .withColumn("p_wrong", expr("1 / (1 + exp(margin))"))
        .selectExpr(
            "avg(greatest(-margin, 0) + log1p(exp(-abs(margin))))",
            *(f"avg(-sign * p_wrong * x[{i}])" for i in indices),
            *(
                f"avg(p_wrong * (1 - p_wrong) * x[{i}] * x[{j}])"
                for i, j in combinations_with_replacement(indices, 2)
            ),
        )
        .first()
    )
    hessian = np.zeros((len(indices), len(indices)))
    upper_indices = np.triu_indices(len(indices))
    hessian[upper_indices] = hessian.T[upper_indices] = derivatives[len(indices) :]
    return loss, np.array(derivatives[: len(indices)]), hessian


def _solve_least_squares(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve by least squares after scaling the matrix to a unit diagonal. Tolerates collinear features."""
    scales = np.sqrt(np.diag(matrix))
    scales[scales == 0] = 1
    return (
        np.linalg.lstsq(matrix / scales / scales[:, None], vector / scales, rcond=None)[
            0
        ]
        / scales
    )
