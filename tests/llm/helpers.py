"""Synthetic corpus generators and simple reference implementations of the operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from corpusml.llm.tokens import DEFAULT_VOCABULARY
from corpusml.operators.frames import create_small_dataframe

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "İstanbul ΣΟΦΟΣ é ́x a b c\x1fd\x85e nul\x00byte 😀 日本語",
    "it's <|endoftext|> 12,5% don't<|startoftext|>x",
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row key block bucket count label score spans position length offset sequence_id blob host kept "
    "component_id text_hash judgement flagged place digest vector anchors ids start piece _key _range"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        _generate_vocabulary()[int(5000 * rng.random() ** 2)] for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, n_words: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def expected_near_duplicate_rows(
    texts: dict[int, str | None], n_words: int
) -> list[tuple]:
    sets = {doc_id: shingles(text, n_words) for doc_id, text in texts.items()}
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap and 5 * overlap >= 4 * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return sorted(
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(sets, edges).items()
    )


def token_ids(text: str | None, vocabulary: str = DEFAULT_VOCABULARY) -> list[int]:
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def vocabulary_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def _generate_vocabulary() -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(1, 12)))
        for _ in range(5000)
    ]
