from __future__ import annotations

import os
from pathlib import Path

import pytest

from corpusml.operators.lexicon import Lexicon
from corpusml.operators.word_table import MAX_INLINE_WORDS
from corpusml.session import build_session
from corpusml.sources.schemas import DATA_TABLE_SCHEMAS, SCHEMAS, WORD_LIST_SCHEMAS
from tests import samples

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("corpusml tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def word_lists(small_data) -> dict[str, list[tuple]]:
    return {
        name: samples.read_rows(small_data, name) + samples.EDGE_CASE_ROWS[name]
        for name in WORD_LIST_SCHEMAS
    }


@pytest.fixture(scope="session")
def odd_data(small_data, word_lists, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with edge-case rows appended."""
    tables = {
        name: samples.read_rows(small_data, name) + samples.EDGE_CASE_ROWS[name]
        for name in DATA_TABLE_SCHEMAS
    }
    return samples.write_tables(tmp_path_factory.mktemp("odd"), **tables, **word_lists)


@pytest.fixture(scope="session")
def empty_data(word_lists, tmp_path_factory) -> str:
    tables = {name: [] for name in DATA_TABLE_SCHEMAS}
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), **tables, **word_lists
    )


@pytest.fixture(scope="session")
def one_class_data(small_data, word_lists, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset filtered to a single class, except for the test split."""
    tables = {
        name: [
            row
            for row in samples.read_rows(small_data, name)
            if row[-1] == label or row[1] == "test"
        ]
        for name, label in {
            "authenticity_texts": "1",
            "labelled_tweets": "0",
            "signals": 0,
        }.items()
    }
    corpora = {"tweets_a": samples.read_rows(small_data, "tweets_a"), "tweets_b": []}
    return samples.write_tables(
        tmp_path_factory.mktemp("one_class"), **tables, **corpora, **word_lists
    )


@pytest.fixture(scope="session", params=[MAX_INLINE_WORDS, 0], ids=["inline", "joined"])
def max_inline_words(request) -> int:
    """Run a test once with word tables inlined in the query plan and once with them joined."""
    return request.param


@pytest.fixture(scope="session")
def lexicon(spark, max_inline_words) -> Lexicon:
    """Return a lexicon small enough to compute expected results by hand."""
    return Lexicon(
        lambda name: samples.create_df(
            spark, SCHEMAS[name], *samples.TINY_WORD_LISTS[name]
        ),
        max_inline_words,
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so that plans run as they would at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
