"""K-means clustering of readings."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, hypot, lit, struct

from corpusml.functions.sampling import SEED
from corpusml.operators.holdout import repartition_for_training
from corpusml.operators.readings import with_feature_vector
from corpusml.sources.storage import materialize

MAX_ITERATIONS = 500
# Convergence threshold: iteration stops when no centroid moves further than this.
TOLERANCE = 1e-4


def with_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    key_col: str,
    n_clusters: int,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means and add each row's nearest ``cluster``, its ``centre`` and the ``distance``. Features must be finite.

    The number of clusters is capped by the number of distinct points. Ties go to the lowest cluster ID.
    """
    df = materialize(df)
    centroids = [[0.0] * len(feature_cols)]
    if n_rows := df.count():
        train_df = with_feature_vector(
            repartition_for_training(df, key_col, n_rows), feature_cols
        )
        model = KMeans(
            k=n_clusters, maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=seed
        ).fit(train_df)
        if model.summary.numIter == MAX_ITERATIONS:
            warnings.warn(
                f"The centres had not settled after {MAX_ITERATIONS} iterations",
                stacklevel=2,
            )
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())

    def build_candidate(cluster_id: int, centroid: list[float]) -> Column:
        deltas = (
            col(feature) - value
            for feature, value in zip(feature_cols, centroid, strict=True)
        )
        distance = reduce(hypot, deltas, lit(0.0))
        return struct(
            distance.alias("distance"),
            lit(cluster_id).alias("cluster"),
            lit(centroid).alias("centre"),
        )

    nearest = array_min(
        array(
            *(
                build_candidate(*indexed_centroid)
                for indexed_centroid in enumerate(centroids)
            )
        )
    )
    return df.withColumns(
        {name: nearest[name] for name in ("cluster", "centre", "distance")}
    )
