import random

import pytest

from corpusml.operators.evaluation import (
    area_under_roc,
    binned_area_under_roc,
    roc_points,
)
from corpusml.plans import signals
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import create_df


def test_auc_counts_tied_scores_as_half(spark):
    scores_df = create_df(
        spark, "score double, label int", (0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)
    )
    assert_rows_equal(area_under_roc(scores_df, "score", "label"), [(0.875, 2, 2)])


def test_grouped_auc_across_range_partitions(spark, many_partitions):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, 1, 1, 1, rng.randrange(40)]),
            round(rng.gauss(label, 1), 2),
            label,
        )
        for label in rng.choices([0, 1], k=1500)
    ]
    rows += [(99, 1.0, 1)]
    groups = {group for group, *_ in rows}
    expected = [
        (group, brute_force.auc(row[1:] for row in rows if row[0] == group))
        for group in groups
    ]
    scores_df = create_df(spark, "group int, score double, label int", *rows)
    result_df = area_under_roc(scores_df, "score", "label", ["group"])
    assert_rows_equal(result_df.select("group", "auc"), expected)


def test_roc_curve_with_single_class(spark, many_partitions):
    scores_df = create_df(
        spark, "score double, label int", (2.0, 1), (0.0, 1), (-0.0, 1)
    )
    expected = [(2.0, 1, 0, 1 / 3, None, 1.0), (0.0, 3, 0, 1.0, None, 1.0)]
    assert_rows_equal(roc_points(scores_df, "score", "label"), expected)


def test_binned_auc_is_robust_to_outliers_and_ties(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.gauss(label, 1) * (1e12 if i % 500 == 0 else 1),
            (
                0.0
                if label == 0 or i % 3 == 0
                else rng.choice([-1, 1, 1]) * rng.random() * 1e-9
            ),
            None,
            label,
        )
        for i, label in enumerate(rng.choices([0, 1], [999, 1], k=20_000))
    ]
    scores_df = create_df(
        spark, "outlying double, tied double, absent double, label int", *rows
    )
    binned = binned_area_under_roc(
        scores_df, ["outlying", "tied", "absent"], "label", "name"
    ).collect()
    exact = {
        name: area_under_roc(scores_df, name, "label").first().auc
        for name in ("outlying", "tied")
    }
    assert {row.name: row.auc for row in binned} == pytest.approx(exact, abs=0.005)


@pytest.mark.parametrize(
    "data", ["odd_data", "medium_data", "one_class_data", "empty_data"]
)
def test_binned_auc_job_approximates_exact_auc(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = sorted(signals.roc_auc(spark, data_dir).collect())
    binned = sorted(signals.roc_auc_binned(spark, data_dir).collect())
    assert [tuple(row) for row in binned] == [
        pytest.approx(tuple(row), abs=0.005) for row in exact
    ]
