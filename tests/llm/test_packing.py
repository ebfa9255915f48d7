import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusml.llm import jobs
from corpusml.llm.bin_patterns import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from corpusml.llm.packing import assemble_sequences, tokenize_and_split, pack
from corpusml.llm.tokens import TOKEN_DTYPE, Encoder
from corpusml.operators.frames import create_small_dataframe
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, generate_text, token_ids

CAPACITY = 30
DOCUMENT_SIZES = st.integers(1, CAPACITY) | st.integers(7, 16)


@cache
def fewest_bins(sizes: tuple[int, ...], loads: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(loads)
    candidates = [
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(bins)))
        for bins in candidates
        if max(bins) <= CAPACITY
    )


def n_bins(patterns) -> int:
    return sum(pattern.n_bins for pattern in patterns)


def assert_contiguous_offsets(packed_rows, capacity):
    for _, group in groupby(
        sorted(packed_rows, key=lambda r: (r.sequence_id, r.offset)),
        lambda r: r.sequence_id,
    ):
        pieces = list(group)
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity


@settings(deadline=None, max_examples=400)
@given(st.lists(DOCUMENT_SIZES, max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(Counter(sizes), CAPACITY)
    assert n_bins(fixed) + fewest_bins(
        tuple(Counter(remaining).elements())
    ) == fewest_bins(tuple(sorted(sizes)))


@settings(deadline=None)
@given(st.lists(DOCUMENT_SIZES, max_size=200))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= CAPACITY), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + size,
        ]
    patterns = best_fit_decreasing(Counter(sizes), CAPACITY)
    assert sorted(
        pattern.load for pattern in patterns for _ in range(pattern.n_bins)
    ) == sorted(loads)


@settings(deadline=None)
@given(st.dictionaries(DOCUMENT_SIZES, st.integers(1, 10**12)))
def test_plan_packs_all_items_with_bounded_pattern_count(histogram):
    patterns = plan_bins(histogram, CAPACITY)
    packed_counts = Counter()
    for contents, bin_count in patterns:
        for size, item_count in contents:
            packed_counts[size] += item_count * bin_count
    assert packed_counts == histogram
    assert len(patterns) <= 4 * CAPACITY and all(
        0 < pattern.load <= CAPACITY for pattern in patterns
    )


def test_reduction_fixes_single_items_pairs_and_triples():
    fixed, remaining = reduce_by_dominance(
        {29: 1, 20: 4, 10: 4, 12: 1, 9: 1, 8: 1}, CAPACITY
    )
    assert fixed == [
        (((29, 1),), 1),
        (((20, 1), (10, 1)), 4),
        (((12, 1), (9, 1), (8, 1)), 1),
    ]
    assert remaining == {}


def test_packing_preserves_all_document_tokens(spark, many_partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 9000),
        *(generate_text(seed, seed % 14) for seed in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]
    packed_df = pack(
        tokenize_and_split(documents(spark, rows), Encoder.from_file(), 0, capacity=64),
        capacity=64,
    )
    packed_rows = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 0], TOKEN_DTYPE)
        expected.update(
            (doc_id, i // 64, i, ids[i : i + 64].tobytes())
            for i in range(0, len(ids), 64)
        )
    assert (
        Counter((row.doc_id, row.piece, row.start, row.ids) for row in packed_rows)
        == expected
    )
    assert_contiguous_offsets(packed_rows, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_invalid_lengths_conflicting_columns_and_empty_table(spark):
    schema = "doc_id bigint, piece int, length int, position string, offset string"
    df = create_small_dataframe(
        spark,
        [(1, 0, None, "a", "x"), (2, 0, 0, "b", "x"), (3, None, 5, "c", "x")],
        schema,
    )
    assert sorted(
        pack(df, 5).select("position", "sequence_id", "offset").collect()
    ) == [
        ("a", None, None),
        ("b", None, None),
        ("c", 0, 0),
    ]
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack(df, 4)
    assert jobs.packing_plan(documents(spark, [])).count() == 0


def test_sequence_count_is_within_one_percent_of_lower_bound(spark, medium_data):
    packed_rows = jobs.packed_pieces(spark, medium_data).collect()
    assert_contiguous_offsets(packed_rows, 2048)
    assert (
        len({row.sequence_id for row in packed_rows})
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )
    texts = dict(
        jobs.read(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    ids = {
        doc_id: np.array([*token_ids(text), 0], "<u4") for doc_id, text in texts.items()
    }
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][:2048])
        for row in packed_rows
    )
