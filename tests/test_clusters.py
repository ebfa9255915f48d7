import math

import numpy as np
import pytest

from corpusml.plans import signals
from tests.comparison import assert_rows_equal
from tests.samples import read_rows, write_tables


def test_assigns_readings_to_nearest_centroid_and_centroids_match_cluster_means(
    spark, odd_data
):
    readings = {
        row[0]: row for row in read_rows(odd_data, "signals") if None not in row[2:5]
    }
    points = {
        reading_id: row[2:5]
        for reading_id, row in readings.items()
        if np.isfinite(row[2:5]).all()
    }
    rows = signals.signal_clusters(spark, odd_data).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (reading_id, readings[reading_id][5]) for reading_id in points
    )

    centroids = {row.cluster: row.centre for row in rows}
    assert set(centroids) == {0, 1}
    for cluster, centroid in centroids.items():
        cluster_points = [
            points[row.reading_id] for row in rows if row.cluster == cluster
        ]
        assert math.dist(np.mean(cluster_points, axis=0), centroid) < 0.001
    min_distances = [
        min(
            math.dist(points[row.reading_id], centroid)
            for centroid in centroids.values()
        )
        for row in rows
    ]
    assert [row.distance for row in rows] == pytest.approx(min_distances)


def test_identical_points_form_one_cluster_and_empty_input_returns_no_rows(
    spark, empty_data, tmp_path
):
    data_dir = write_tables(
        tmp_path, signals=[(i, None, 1.0, 2.0, 3.0, None) for i in range(3)]
    )
    assert_rows_equal(
        signals.signal_clusters(spark, data_dir),
        [(i, None, 0, [1.0, 2.0, 3.0], 0.0) for i in range(3)],
    )
    assert signals.signal_clusters(spark, empty_data).collect() == []
