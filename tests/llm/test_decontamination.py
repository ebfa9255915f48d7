import hashlib
import random
import re
from collections import defaultdict

import pytest

from corpusml.llm import jobs
from corpusml.llm.decontamination import drop_contaminated, find_contamination
from corpusml.operators.frames import create_small_dataframe
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
)


def create_benchmark(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id bigint, text string")
    )


def extract_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_search(rows, items):
    """Yield ``(doc_id, n_words, matched word positions, matched item ids)`` for each row."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = extract_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]] - {None}
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_ids)
        )


def assert_matches_brute_force(spark, rows, items, **kwargs):
    result = find_contamination(
        documents(spark, rows), create_benchmark(spark, items), **kwargs
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            [pos for span in r.spans for pos in range(*span)],
            r.item_ids,
        )
        for r in result
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_search(rows, items), key=repr)


@pytest.mark.parametrize("gram_words", [1, 4, 7, 10])
def test_finds_all_shared_ngrams_with_ties(spark, many_partitions, gram_words):
    rng = random.Random(gram_words)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=6 + item_id)))
        for item_id in range(2, 13)
    ]
    assert_matches_brute_force(spark, rows, items, gram_words=gram_words)


def test_edge_case_documents_and_benchmark_items(spark):
    passage = generate_text(1, 30)
    words = passage.split()
    items = [
        (1, passage),
        (1, passage),
        (10, passage),
        (2, "ONE!"),
        (3, None),
        (4, "..."),
        (None, "nul byte"),
    ]
    texts = [
        " ".join(words[:9]),
        " ".join(words[9:18]),
        f"{generate_text(2, 60_000)} {', '.join(words[5:15])}",
        f"{passage}\n{passage} gap {' '.join(words[:12])}",
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), (None, passage), (0, passage), (0, passage)], items
    )


def test_only_contaminated_rows_are_dropped(spark):
    passage = generate_text(1, 30)
    df = documents(
        spark,
        [(1, passage), (1, "clean"), (None, passage), (None, None), (2, "x"), (2, "x")],
    )
    clean_df = drop_contaminated(df, create_benchmark(spark, [(1, passage)]))
    assert clean_df.columns == df.columns
    assert sorted(str(row.text) for row in clean_df.collect()) == [
        "None",
        "clean",
        "x",
        "x",
    ]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])


def test_report_on_sample_corpus(spark, medium_data):
    rows = jobs.read(spark, medium_data, "documents").select("doc_id", "text").collect()
    items = jobs.read(spark, medium_data, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in brute_force_search(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert sorted(jobs.benchmark_contamination(spark, medium_data).collect()) == sorted(
        expected
    )
