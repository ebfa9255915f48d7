"""Weak supervision: derive word-level labels from document labels for corpora without span annotations.

A cue is a word or prefix that is far more frequent in flagged documents than in unflagged ones.
Words that match a cue in a flagged document are labelled positive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    flatten,
    log,
    when,
    xxhash64,
)

from corpusml.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    find_run_offsets,
    to_numpy,
)
from corpusml.llm.crf import same_text_mask, hash_words_and_prefixes, split_words
from corpusml.llm.tasks import Columns, map_partitions, map_texts
from corpusml.llm.words import Words
from corpusml.sources.storage import materialize, materialize_summary

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

MIN_RATE_RATIO = 20
MIN_DOCUMENTS = 2
# A cue that shares this fraction of its documents with a stronger cue may be a spurious correlation.
MAX_OVERLAP = 0.85

_COUNT_CHUNK_BYTES = 2**22
_CANDIDATE_SCHEMA = "key bigint, evidence double, misses bigint, holders binary"


def label_words(labelled_df: DataFrame, cue_batch_size: int = 4096) -> DataFrame:
    """Convert a training sample of distinct ``(text, flagged)`` rows into ``(text, spans)`` examples.

    All significant cues are evaluated in batches of ``cue_batch_size``, which does not affect the
    result. Each cue needs one bit per flagged document, so the sample size must be bounded.
    """
    cues_df = _find_significant_cues(labelled_df)
    keys = (
        []
        if cues_df is None
        else _select_independent_cues(
            _with_document_bitmap(cues_df, labelled_df), cue_batch_size
        )
    )
    cue_hashes = np.array(keys, np.int64).view(np.uint64)

    def label_chunk(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        flagged_mask = np.repeat(to_numpy(chunk["flagged"]), words.counts)
        return chunk["text"], labels_to_spans(
            words,
            np.isin(hash_words_and_prefixes(words), cue_hashes).any(axis=0)
            & flagged_mask,
        )

    return map_texts(labelled_df, label_chunk, f"text string, spans {SPANS_TYPE}")


def labels_to_spans(words: Words, labels: np.ndarray) -> pa.ListArray:
    """Return each text's runs of positive words as ``(start, end)`` code point offsets, end exclusive."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = labels[:-1] & labels[1:] & same_text_mask(words)
    first_indices = np.flatnonzero(labels & ~continues_span[:-1])
    last_indices = np.flatnonzero(labels & ~continues_span[1:])
    text_offsets = words.code_points(words.text_starts[words.text_of(first_indices)])
    span_offsets = [
        words.code_points(offsets) - text_offsets
        for offsets in (words.starts[first_indices], words.ends[last_indices])
    ]
    spans = pa.StructArray.from_arrays(span_offsets, ["start", "end"])
    return to_list_array(spans, np.searchsorted(first_indices, words.bounds))


def _count_keys(chunk: pa.RecordBatch) -> Columns:
    """Count each key's occurrences per class, deduplicating words within each document."""
    words = split_words(chunk["text"])
    doc_indices = offsets_to_row_indices(words.bounds)
    _, unique_indices = np.unique(
        words.hashes + doc_indices.view(np.uint64), return_index=True
    )
    keys = hash_words_and_prefixes(words)[:, unique_indices]
    flagged_mask = to_numpy(chunk["flagged"])[doc_indices[unique_indices]]
    unique_keys, n_total = np.unique(keys, return_counts=True)
    flagged_keys, counts = np.unique(keys[:, flagged_mask], return_counts=True)
    n_flagged = np.zeros_like(n_total)
    n_flagged[np.searchsorted(unique_keys, flagged_keys)] = counts
    return unique_keys.view(np.int64), n_flagged, n_total - n_flagged


def _find_significant_cues(labelled_df: DataFrame) -> DataFrame | None:
    """Return ``(key, evidence, misses)`` for statistically significant keys, or None if a class has nothing to test."""
    chunk_counts_df = map_texts(
        labelled_df,
        _count_keys,
        "key bigint, hits bigint, misses bigint",
        _COUNT_CHUNK_BYTES,
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("hits", "misses")]
    counts_df = materialize_summary(chunk_counts_df.groupBy("key").agg(*sum_exprs))
    hits, misses = col("hits"), col("misses")
    total_hits, total_misses, n_tested = counts_df.agg(
        *sum_exprs, count_if(hits >= MIN_DOCUMENTS)
    ).first()
    if not (n_tested and total_misses):
        return None

    def deviance(count: Column, total: int) -> Column:
        expected = (hits + misses) * (total / (total_hits + total_misses))
        return when(count > 0, count * log(count / expected)).otherwise(0.0)

    log_likelihood_ratio = deviance(hits, total_hits) + deviance(misses, total_misses)
    meets_rate_ratio = hits / total_hits >= MIN_RATE_RATIO * misses / total_misses
    cues_df = counts_df.where(
        meets_rate_ratio & (log_likelihood_ratio > math.log(n_tested))
    )
    return cues_df.select("key", log_likelihood_ratio.alias("evidence"), "misses")


def _with_document_bitmap(cues_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Add ``holders``, a bitmap of the flagged documents that contain the cue."""
    flagged_df = labelled_df.where("flagged").select(
        "text", xxhash64("text").alias("digest")
    )
    digests = np.unique(to_numpy(flagged_df.select("digest").toArrow()["digest"]))

    def build_inverted_index(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        hashes = hash_words_and_prefixes(words)
        word_doc_ids = np.repeat(
            np.searchsorted(digests, to_numpy(chunk["digest"])), words.counts
        )
        keys = hashes.ravel().view(np.int64)
        doc_ids = np.tile(word_doc_ids.astype(np.int32), len(hashes))
        order = np.lexsort((doc_ids, keys))
        unique_indices = order[find_run_offsets(keys[order], doc_ids[order])[:-1]]
        offsets = find_run_offsets(keys[unique_indices])
        return keys[unique_indices[offsets[:-1]]], to_list_array(
            doc_ids[unique_indices], offsets
        )

    def to_bitmap(doc_ids: pa.ListScalar) -> bytes:
        mask = np.zeros(len(digests), bool)
        mask[to_numpy(doc_ids.values)] = True
        return np.packbits(mask).tobytes()

    def encode_bitmaps(batch: pa.RecordBatch) -> Columns:
        return (
            batch["key"],
            batch["evidence"],
            batch["misses"],
            list(map(to_bitmap, batch["numbers"])),
        )

    postings_df = map_texts(
        flagged_df, build_inverted_index, "key bigint, numbers array<int>"
    ).join(cues_df, "key")
    merged_df = postings_df.groupBy(*cues_df.columns).agg(
        flatten(collect_list("numbers")).alias("numbers")
    )
    return materialize_summary(
        map_partitions(merged_df, partial(map, encode_bitmaps), _CANDIDATE_SCHEMA)
    )


@dataclass
class _CueCoverage:
    """The documents covered by each accepted cue, and their union, stored as integer bitsets."""

    holders: dict[int, int] = field(default_factory=dict)
    explained: int = 0

    def admits(self, bitmap: bytes, n_misses: int) -> bool:
        doc_bitset = int.from_bytes(bitmap)
        if (doc_bitset & ~self.explained).bit_count() >= MIN_DOCUMENTS + n_misses:
            return True
        n_documents = doc_bitset.bit_count()
        overlaps = ((doc_bitset & other).bit_count() for other in self.holders.values())
        return n_documents >= MIN_DOCUMENTS and all(
            overlap < MAX_OVERLAP * n_documents for overlap in overlaps
        )

    def add(self, key: int, bitmap: bytes) -> None:
        self.holders[key] = int.from_bytes(bitmap)
        self.explained |= self.holders[key]


def _select_independent_cues(
    candidates_df: DataFrame, cue_batch_size: int
) -> list[int]:
    """Drop cues that merely co-occur with a stronger cue, such as rare words in a heavily duplicated document.

    A rejected cue stays rejected regardless of which cues are accepted later. After each batch of
    top-scoring cues, executors can therefore filter out all ineligible candidates, including that batch.
    """
    coverage = _CueCoverage()

    def filter_eligible(batch: pa.RecordBatch) -> Columns:
        return batch.filter(
            list(
                map(
                    coverage.admits,
                    batch["holders"].to_pylist(),
                    batch["misses"].to_pylist(),
                )
            )
        ).columns

    while top_cues := candidates_df.orderBy(desc("evidence"), "key").take(
        cue_batch_size
    ):
        for cue in top_cues:
            if coverage.admits(cue.holders, cue.misses):
                coverage.add(cue.key, cue.holders)
        if len(top_cues) < cue_batch_size:
            break
        candidates_df = materialize(
            map_partitions(
                candidates_df, partial(map, filter_eligible), _CANDIDATE_SCHEMA
            )
        )
    return list(coverage.holders)
