"""Test data and helpers for reading and writing it. All texts, including the corrupted ones, are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from corpusml.operators.frames import create_small_dataframe
from corpusml.sources.schemas import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,3)": pa.decimal128(4, 3),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n",
    "1234 !?",
    "the and of",
    "NOT very splendid. Never, really dour; not not splendid, utter splendid",
    "splendid\u00a0harbour\u200bdour\x1cdour\x85dour\u3000dour\x0bdour",
    "caf\u00e9 cafe\u0301 it\u2019s \U0001f525\U0001f525\U0001f525\U0001f525 \U0001f525\U0001f525",
    "har\u0663bour har12bour harbour\uff12\uff14 \u041c\u0418\u0420\u042b",
    "<b>harbour</b> <> a<b\nc> &amp; <open harbour http://x.example/1?a=b HTTP://X http",
    "  The  tepid   harbour \r\n",
    "tepid tepid tepid hardly splendid",
    'a "quoted" back\\slash ' + "z" * 900,
    "harbour dour " * 3000 + "splendid",
]

_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 23, 59, 59, 999_999),
    datetime(1969, 12, 31, 23),
]
_EDGE_CASE_TARGETS = [
    "0",
    "1",
    None,
    "",
    " 1",
    "01",
    "+1",
    "-0",
    "1.0",
    "1\n",
    "\u00a01",
    "\u0661",
    "2147483648",
    "x",
]
_EDGE_CASE_TWEETS = [
    (
        i % 4,
        i % 3 or None,
        _EDGE_CASE_TIMESTAMPS[i % 4],
        text,
        i % 5 or None,
        _EDGE_CASE_TIMESTAMPS[i % 3],
    )
    for i, text in enumerate(EDGE_CASE_TEXTS)
]
_EDGE_CASE_LABELLED_TWEETS = [
    *(("train", text, str(i % 2)) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *(("test", text, "1") for text in EDGE_CASE_TEXTS),
    *(("train", "dour harbour", target) for target in _EDGE_CASE_TARGETS),
    ("other", "splendid harbour", "1"),
]

EDGE_CASE_FILES = [
    "",
    "\n\r\n",
    "post_id,keyword,place,text,target",
    '\r\n"post_id","text"\r\n1,"a\r\nb"\r\n\r\n2,""\r\n""\r\n3,"say ""hi"", \\"\r\n',
    "target,text,post_id,,extra\n1,moved,7,,x\n2,bad target,8,,\n0,bad id,1234567890123456789,,\n0,, 9,,\n",
    'post_id,text\n1\n1,a,b\n,no id\n5,lone\rreturn\n5,lone\rreturn\n"6\n",ends in a break\n \n7,"\n\n"',
    'post_id,text\n1,"' + 'long ""text"",\n' * 8000 + '"\n',
]

EDGE_CASE_ROWS = {
    "articles": [
        *(
            (i, None if i % 2 else "Wire", None, None, "not", "", text)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (100, "Unscored Post", None, None, None, "harbour", "harbour"),
    ],
    "authenticity_texts": [
        (i, *row) for i, row in enumerate(_EDGE_CASE_LABELLED_TWEETS, -3)
    ],
    "labelled_tweets": [
        (i, subset, None, None, *row)
        for i, (subset, *row) in enumerate(_EDGE_CASE_LABELLED_TWEETS)
    ],
    "tweets_a": _EDGE_CASE_TWEETS + _EDGE_CASE_TWEETS[5:9],
    "tweets_b": _EDGE_CASE_TWEETS[::2],
    "tweet_files": [
        (i, f"train_{i}.csv", body) for i, body in enumerate(EDGE_CASE_FILES)
    ],
    "signals": [
        (1, None, 0.0, 0.0, 0.0, 0),
        (2, None, -0.0, -0.0, -0.0, 1),
        (3, 1, NAN, 1.0, 1.0, 1),
        (4, 1, 1.0, INFINITY, 1.0, 0),
        (5, 2, -INFINITY, 1.0, None, 0),
        (6, 3, 1.0, 1.0, 1.0, None),
        (7, 3, 1.0, 1.0, 1.0, 2),
        (8, 4, 40.0, -40.0, 5e-324, 1),
    ],
    "documents": [(-i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS, 1)],
    "pages": [(-i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS, 1)],
    "stop_words": [("Harbour", "basic"), ("tepid", "unused")],
    "dictionary_words": [
        (word,)
        for word in "harbour harbour splendid dour tepid hardly caf\u00e9 Quoted".split()
    ],
    "word_tags": [
        ("harbour", "VB", 3),
        ("harbour", "NN", 3),
        ("hardly", "JJ", 1),
        ("tepid", "JJ", 9),
    ],
    "suffix_tags": [("dour", "JJ")],
    "sentiment_words": [
        ("splendid", Decimal("0.9"), None, False),
        ("dour", Decimal("-0.333"), None, False),
        ("tepid", Decimal("0.1"), None, False),
        ("hardly", Decimal("0"), Decimal("0.501"), True),
    ],
}

TINY_WORD_LISTS = {
    "stop_words": [
        ("the", "basic"),
        ("not", "basic"),
        ("very", "basic"),
        ("the", "extended"),
    ],
    "dictionary_words": [
        (word,) for word in "fire fire cat Paris good very quickly kindly above".split()
    ],
    "word_tags": [
        ("above", "IN", 5),
        ("above", "JJ", 5),
        ("good", "JJ", 9),
        ("good", "NN", 1),
    ],
    "suffix_tags": [("ly", "RB"), ("ndly", "JJ")],
    "sentiment_words": [
        ("good", Decimal("0.7"), None, False),
        ("best", Decimal("1"), None, False),
        ("fine", Decimal("0.3"), None, False),
        ("dull", Decimal("-0.1"), None, False),
        ("plain", Decimal("0"), None, False),
        ("very", None, Decimal("1.3"), False),
        ("not", None, None, True),
    ],
}


def create_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def read_rows(data_dir: str | Path, table_name: str) -> list[tuple]:
    columns = pq.read_table(
        f"{data_dir}/{table_name}.parquet",
        columns=_build_arrow_schema(table_name).names,
    ).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    schema = _build_arrow_schema(table_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    for table_name, rows in tables.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def _build_arrow_schema(table_name: str) -> pa.Schema:
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in columns])
