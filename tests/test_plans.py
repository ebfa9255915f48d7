"""Test the query plan optimizations that jobs need to scale: column pruning and predicate pushdown."""

import re

import pytest

from corpusml.cli import JOBS
from tests.comparison import get_query_plan


@pytest.mark.parametrize(
    ("job", "columns", "pushed"),
    [
        ("user_tone", "user_id:bigint,tweet:string", "IsNotNull(user_id)"),
        (
            "roc_auc_by_sensor",
            "sensor_id:bigint,x:double,class:int",
            "In(class, [0,1])",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, small_data, job, columns, pushed
):
    plan = get_query_plan(JOBS[job](spark, small_data))
    assert f"ReadSchema: struct<{columns}>" in plan and pushed in plan
