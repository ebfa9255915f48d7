"""Test that every job with an SQL equivalent matches DuckDB's results on edge-case and empty tables."""

import pytest

from corpusml.cli import JOBS
from corpusml.plans import (
    articles_sql,
    authenticity_sql,
    corpora_sql,
    intake_sql,
    labelled_tweets_sql,
    signals_sql,
)
from corpusml.streaming import tables_sql
from tests.comparison import assert_matches_sql

SQL_MODULES = (
    articles_sql,
    authenticity_sql,
    corpora_sql,
    intake_sql,
    labelled_tweets_sql,
    signals_sql,
    tables_sql,
)
STATEMENTS = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.lower() in JOBS
}


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(JOBS[job](spark, data_dir), STATEMENTS[job], data_dir)
