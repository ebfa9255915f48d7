"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken).

In each window of words, the k-gram with the minimum hash is selected as an anchor. Two texts that
share a window therefore share its anchor. Anchors are joined on their hash and extended word by
word in both directions, so every shared window is found with no false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    monotonically_increasing_id,
    reverse,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from corpusml.llm.arrays import to_list_array, concat_ranges, to_numpy
from corpusml.llm.tasks import Columns, select_id_and_text, map_texts
from corpusml.llm.words import ALPHANUMERIC, Words, hash_ngrams
from corpusml.operators.joins import LookupJoin
from corpusml.sources.storage import materialize, materialize_summary

WINDOW_WORDS = 10
GRAM_WORDS = 7

# Filter bits per benchmark anchor, capped at 32 MB in total. A fuller filter only yields more false positives.
_FILTER_BITS_PER_ANCHOR = 1024
_MAX_FILTER_BITS = 2**28

_ANCHOR_SCHEMA = (
    "anchors array<struct<fingerprint: bigint, position: bigint, window: bigint, "
    "before: array<string>, gram: array<string>, after: array<string>>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return one row of ``(doc_id, n_words, spans, item_ids)`` per row of ``documents``.

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lower-cased.
    A window is ``window_words`` consecutive words of an item in ``benchmark``, or all of a shorter item.
    ``spans`` are the document ranges covered by matching windows, as ``(start, end)`` word offsets
    with an exclusive end. ``item_ids`` are the sorted ids of the matched items, as strings.

    Texts are never truncated. Null and empty texts have no words, and such items match nothing.
    Duplicate rows and rows with null ids each get their own result. Duplicate items are listed once, and
    items with a null id contribute spans but are not listed. Other columns are ignored.
    """
    benchmark_anchors = materialize_summary(
        _extract_benchmark_anchors(benchmark, window_words, gram_words)
    )
    window_sizes = [
        window_size
        for (window_size,) in benchmark_anchors.select("item.window")
        .distinct()
        .collect()
    ]
    fingerprint_filter = _FingerprintFilter.of(benchmark_anchors)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], ALPHANUMERIC)
        anchors = _extract_anchors(
            words,
            dict.fromkeys(window_sizes, True),
            gram_words,
            fingerprint_filter.admits,
        )
        return batch["doc_id"], words.counts, anchors

    scanned = map_texts(
        select_id_and_text(documents),
        scan_batch,
        f"doc_id bigint, n_words bigint, {_ANCHOR_SCHEMA}",
    )
    indexed = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    anchors = indexed.select("row", inline("anchors"))
    matches = _find_matching_spans(
        LookupJoin(benchmark_anchors, "fingerprint").attach(
            anchors, "fingerprint", "inner"
        )
    )
    array_columns = (
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    )
    return indexed.join(matches, "row", "left").select(
        "doc_id", "n_words", *array_columns
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop each row whose own text contains a benchmark window, preserving all columns."""
    keyed = documents.select(
        xxhash64("doc_id", "text").alias("doc_id"), struct("*").alias("row")
    )
    results = find_contamination(
        keyed.select("doc_id", "row.text"), benchmark, window_words
    )
    contaminated = materialize_summary(
        results.where(F.size("spans") > 0).select("doc_id").distinct()
    )
    return (
        LookupJoin(contaminated, "doc_id")
        .attach(keyed, "doc_id", "left_anti")
        .select("row.*")
    )


def winnow(
    hashes: np.ndarray, window_starts: np.ndarray, grams_per_window: int
) -> np.ndarray:
    """Return the distinct indices of the minimum hash in each window. Ties go to the rightmost index."""
    n_windows = max(len(hashes) - grams_per_window + 1, 0)
    min_hashes = hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.uint16)
    for shift in range(1, grams_per_window):
        candidates = hashes[shift : shift + n_windows]
        min_offsets = np.maximum(
            min_offsets, (candidates <= min_hashes) * np.uint16(shift)
        )
        min_hashes = np.minimum(min_hashes, candidates)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[window_starts + min_offsets[window_starts]] = True
    return np.flatnonzero(is_selected)


@dataclass(frozen=True)
class _FingerprintFilter:
    """A bitmap of benchmark fingerprints that filters out almost all non-matching anchors before the join."""

    bits: np.ndarray

    @classmethod
    def of(cls, anchors: DataFrame) -> _FingerprintFilter:
        n_bits = min(
            _FILTER_BITS_PER_ANCHOR << anchors.count().bit_length(), _MAX_FILTER_BITS
        )
        slots = anchors.select(col("fingerprint").bitwiseAND(n_bits - 1).alias("slot"))
        bitmap_words = slots.groupBy(expr("slot div 64")).agg(
            expr("bit_or(shiftleft(1L, int(slot % 64)))")
        )
        indices, values = map(to_numpy, bitmap_words.toArrow().columns)
        bits = np.zeros(n_bits // 64, np.int64)
        bits[indices] = values
        return cls(bits)

    def admits(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            self.bits[fingerprints >> 6 & (len(self.bits) - 1)] >> (fingerprints & 63)
            & 1
            == 1
        )


def _extract_anchors(
    words: Words,
    masks_by_window_size: dict[int, np.ndarray | bool],
    gram_words: int,
    prefilter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.Array:
    """Return each text's anchors, with enough context words on either side to cover their windows."""

    def iter_anchors() -> Iterator[tuple[np.ndarray, pa.StructArray]]:
        for window_size, text_mask in masks_by_window_size.items():
            k = min(gram_words, window_size)
            hashes = (hash_ngrams(words.hashes, k) + np.uint64(window_size)).view(
                np.int64
            )
            window_starts = concat_ranges(
                words.bounds[:-1],
                np.maximum(words.counts - window_size + 1, 0) * text_mask,
            )
            selected = winnow(hashes, window_starts, window_size - k + 1)
            if prefilter:
                selected = selected[prefilter(hashes[selected])]
            text_indices = words.text_of(selected)
            position = selected - words.bounds[text_indices]
            n_before, n_after = np.minimum(
                [position, words.counts[text_indices] - position - k], window_size - k
            )
            fields = {
                "fingerprint": hashes[selected],
                "position": position,
                "window": np.full_like(selected, window_size),
                "before": words.phrases(selected - n_before, n_before),
                "gram": words.phrases(selected, np.full_like(selected, k)),
                "after": words.phrases(selected + k, n_after),
            }
            yield text_indices, pa.record_batch(fields).to_struct_array()

    if not masks_by_window_size:
        return pa.nulls(len(words.counts))
    index_arrays, anchor_arrays = zip(*iter_anchors(), strict=True)
    text_indices = np.concatenate(index_arrays)
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(len(words.bounds)))
    return to_list_array(pa.concat_arrays(anchor_arrays).take(order), offsets)


def _extract_benchmark_anchors(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], ALPHANUMERIC)
        window_sizes = np.minimum(words.counts, window_words)
        masks_by_window_size = {
            size: window_sizes == size for size in set(window_sizes.tolist()) - {0}
        }
        return batch["item_id"], _extract_anchors(
            words, masks_by_window_size, gram_words
        )

    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    anchors = map_texts(
        items, scan_batch, f"item_id string, {_ANCHOR_SCHEMA}"
    ).withColumn("item", explode("anchors"))
    return anchors.select("item.fingerprint", "item_id", "item")


def _find_matching_spans(candidates: DataFrame) -> DataFrame:
    """Extend each pair of equal anchors and aggregate matches of at least one window by document."""
    start = col("position") - _common_prefix_length(
        reverse("before"), reverse("item.before")
    )
    end = (
        col("position")
        + F.size("gram")
        + _common_prefix_length(col("after"), col("item.after"))
    )
    extended = candidates.where("gram = item.gram").withColumn(
        "words", sequence(start, end - 1)
    )
    by_document = (
        extended.where("size(words) >= item.window")
        .groupBy("row")
        .agg(
            sort_array(array_distinct(flatten(collect_set("words")))).alias("words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )

    def find_bounds(step: int) -> Column:
        return F.filter(
            "words",
            lambda position, i: ~get("words", i + step).eqNullSafe(position + step),
        )

    spans = zip_with(
        find_bounds(-1),
        find_bounds(1),
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )
    return by_document.select("row", spans.alias("spans"), "item_ids")


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1
