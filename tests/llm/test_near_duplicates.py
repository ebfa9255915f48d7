import numpy as np
import pyarrow as pa
import pytest

from corpusml.llm import jobs
from corpusml.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from corpusml.llm.signatures import MinHash, ShingleSets
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    expected_near_duplicate_rows,
    generate_text,
)


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(("shift", "similarity"), [(90, 0.0), (30, 0.5), (10, 0.8)])
def test_estimates_are_unbiased_and_pairs_at_threshold_are_candidates(
    bits, shift, similarity
):
    minhash = MinHash(shingle_words=1, bits=bits)
    left, right = (
        minhash.minima(
            ShingleSets.of(
                pa.array(
                    [make_numbered_text(i, i + 90) for i in range(start, 10**6, 1000)]
                ),
                1,
            )
        )
        for start in (0, shift)
    )
    estimates = minhash.estimate(minhash.signatures(left), minhash.signatures(right))
    assert minhash.signatures(left).nbytes == 1000 * 256 * bits // 8
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    is_candidate = (minhash.band_keys(left) == minhash.band_keys(right)).any(axis=1)
    pass_rate = np.mean(is_candidate & (estimates >= minhash.least_estimate))
    assert pass_rate == 1 if similarity == 0.8 else pass_rate < 0.05


@pytest.mark.parametrize("block_rows", [8, 512])
def test_components_match_brute_force(spark, many_partitions, block_rows):
    original = generate_text(1, 150)
    long_text = generate_text(2, 30_000)
    cluster = [
        apply_random_edits(
            apply_random_edits(original, seed % 5, seed % 15), seed % 4, seed
        )
        for seed in range(150)
    ]
    chain = [make_numbered_text(start, start + 100) for start in range(0, 200, 8)]
    near_threshold = [
        make_numbered_text(1000, 1103),
        make_numbered_text(1000, 1083),
        make_numbered_text(2000, 2103),
        make_numbered_text(2000, 2082),
    ]
    shared_prefix = [
        f"{generate_text(3, 60)} {generate_text(seed, seed % 20)}"
        for seed in range(100, 160)
    ]
    short_texts = [
        "ONE",
        "one\n",
        "one two",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
        "a a a",
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
        long_text,
        apply_random_edits(long_text, 300, 1),
        long_text[: len(long_text) // 2],
    ]
    corpus = [
        *cluster,
        *chain,
        *near_threshold,
        *shared_prefix,
        *edge_cases,
        *[generate_text(4, 30)] * 100,
    ]
    texts = {(index * 7919) % 1009 - 500: text for index, text in enumerate(corpus)}
    result_df = find_near_duplicates(
        documents(spark, texts.items()), MinHash(4), block_rows
    )
    assert sorted(result_df.collect()) == expected_near_duplicate_rows(texts, 4)


def test_duplicate_and_null_ids(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, "a"),
        (5, "b"),
        (6, None),
        (7, None),
    ]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        2,
        5,
        6,
        7,
    ]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_report_on_sample_corpus(spark, small_data):
    texts = dict(
        jobs.read(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        jobs.near_duplicates(spark, small_data).collect()
    ) == expected_near_duplicate_rows(texts, 4)
