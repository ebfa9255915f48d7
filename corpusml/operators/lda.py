"""Latent Dirichlet allocation (LDA) by expectation maximisation, without shuffling documents.

Priors, seeding and updates match Spark ML's EM optimiser, so the topics are the same. Spark ML shuffles
a graph with one edge per document-term pair in every iteration. This implementation transfers only the
topic-term counts, whose size is bounded by the vocabulary. Each partition's documents are written once
to shared storage, and tasks read them directly, bypassing the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, unwrap_udt

from corpusml.sources.shipping import ship_library
from corpusml.sources.storage import FileSystem, scratch_folder
from corpusml.sources.task_files import open_input_file, new_file

TERM_SMOOTHING = 0.1
# Total smoothing per document, divided equally among the topics.
DOCUMENT_SMOOTHING = 50.0
INFERENCE_TOLERANCE = 1e-3

_BLOCK_ENTRIES = 2**16
_BLOCK_SCHEMA = pa.schema(
    {
        "lengths": pa.list_(pa.int32()),
        "slots": pa.list_(pa.int32()),
        "weights": pa.list_(pa.float64()),
    }
)
_REDUCE_FAN_IN = 16


class _DocumentBlock(NamedTuple):
    """Non-empty sparse vectors concatenated into flat arrays."""

    lengths: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> _DocumentBlock:
        indices = vectors.field("indices")
        weights = vectors.field("values")
        lengths = indices.value_lengths().to_numpy()
        return cls(
            lengths[lengths > 0],
            indices.flatten().to_numpy(),
            weights.flatten().to_numpy(),
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            entry_values, np.cumsum(self.lengths) - self.lengths, axis=1
        )

    def spread(self, document_values: np.ndarray) -> np.ndarray:
        return np.repeat(document_values, self.lengths, axis=-1)

    def deal(self, topic_scores: np.ndarray) -> np.ndarray:
        """Normalise each entry's topic scores in place so that they sum to the entry's weight."""
        topic_scores *= self.weights / (topic_scores.sum(axis=0) + 1e-100)
        return topic_scores


class _PartitionState(NamedTuple):
    """A partition's block file URI, smoothed document-topic counts per block, and partial topic-term counts."""

    uri: str
    document_counts: list[np.ndarray]
    term_counts: np.ndarray


def fit_term_counts(
    docs: DataFrame, n_terms: int, n_topics: int, n_iterations: int, seed: int
) -> np.ndarray:
    """Fit LDA on the sparse ``features`` vectors and return the ``(n_topics, n_terms)`` count matrix.

    Each iteration runs one job, which caches only document-topic counts and aggregates topic-term
    counts. Lost partitions are recomputed from the broadcasts of earlier iterations.
    """
    if n_topics < 2:
        raise ValueError(f"A topic model needs at least 2 topics, not {n_topics}")
    spark = docs.sparkSession
    ship_library(spark)
    with scratch_folder(spark, "topics") as folder:
        write_partition = partial(_write_blocks, FileSystem(spark, folder).uri(folder))
        files = docs.select(unwrap_udt("features")).mapInArrow(
            write_partition, "uri string"
        )
        return _run_em(
            files.rdd.mapPartitionsWithIndex(
                partial(_start, (n_topics, n_terms), seed)
            ),
            n_iterations,
        )


def infer_topic_distribution(
    features_col: Column | str, term_counts: np.ndarray
) -> Column:
    """Estimate a sparse vector's topic distribution by variational inference. Empty vectors yield all zeros."""
    n_topics = len(term_counts)
    exp_elog_beta = np.exp(
        _digamma(term_counts) - _digamma(term_counts.sum(axis=1, keepdims=True))
    )

    def infer(vectors: pa.Array) -> pa.Array:
        distributions = np.zeros((len(vectors), n_topics))
        if block_distributions := [
            _infer_block_topics(block, exp_elog_beta) for block in _blocks(vectors)
        ]:
            distributions[vectors.field("indices").value_lengths().to_numpy() > 0] = (
                np.hstack(block_distributions).T
            )
        return pa.ListArray.from_arrays(
            np.arange(len(distributions) + 1, dtype=np.int32) * n_topics,
            distributions.ravel(),
        )

    return arrow_udf(infer, "array<double>")(unwrap_udt(features_col))


def _blocks(vectors: pa.StructArray) -> Iterator[_DocumentBlock]:
    """Split the non-empty vectors into blocks that fit in CPU cache, preserving order."""
    block_ids = (
        np.cumsum(vectors.field("indices").value_lengths().to_numpy()) // _BLOCK_ENTRIES
    )
    _, offsets, sizes = np.unique(block_ids, return_index=True, return_counts=True)
    return (
        block
        for block in map(_DocumentBlock.of, map(vectors.slice, offsets, sizes))
        if len(block.lengths)
    )


def _write_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with new_file(folder) as (uri, file), pa.ipc.new_stream(
        file, _BLOCK_SCHEMA
    ) as writer:
        for batch in batches:
            for block in _blocks(batch.column(0)):
                writer.write_batch(
                    pa.record_batch(
                        [[values] for values in block], schema=_BLOCK_SCHEMA
                    )
                )
    yield pa.record_batch({"uri": [uri]})


def _read_blocks(uri: str) -> Iterator[_DocumentBlock]:
    with open_input_file(uri) as file:
        for batch in pa.ipc.open_stream(file):
            yield _DocumentBlock(
                *(column.values.to_numpy() for column in batch.columns)
            )


def _run_em(state: RDD[_PartitionState], n_iterations: int) -> np.ndarray:
    broadcasts = []
    try:
        counts = _store_and_add_up(state)
        for _ in range(n_iterations):
            smoothed = counts + TERM_SMOOTHING
            broadcasts.append(
                state.context.broadcast(smoothed / smoothed.sum(axis=1, keepdims=True))
            )
            previous_state, state = state, state.map(
                partial(_run_em_step, broadcasts[-1])
            )
            counts = _store_and_add_up(state)
            previous_state.unpersist()
        return counts
    finally:
        state.unpersist()
        for broadcast in broadcasts:
            broadcast.destroy()


def _start(
    shape: tuple[int, int], seed: int, partition: int, files: Iterator[Row]
) -> Iterator[_PartitionState]:
    rng = _JavaRandom(seed + partition)
    for (uri,) in files:
        yield _compute_partition_state(
            uri,
            (
                (block, rng.doubles(len(block.slots), shape[0]).T)
                for block in _read_blocks(uri)
            ),
            shape,
        )


def _run_em_step(term_odds: Broadcast, state: _PartitionState) -> _PartitionState:
    blocks = zip(_read_blocks(state.uri), state.document_counts, strict=True)
    scored_blocks = (
        (block, term_odds.value.take(block.slots, axis=1) * block.spread(counts))
        for block, counts in blocks
    )
    return _compute_partition_state(state.uri, scored_blocks, term_odds.value.shape)


def _compute_partition_state(
    uri: str,
    scored_blocks: Iterable[tuple[_DocumentBlock, np.ndarray]],
    shape: tuple[int, int],
) -> _PartitionState:
    state = _PartitionState(uri, [], np.zeros(shape))
    for block, topic_scores in scored_blocks:
        expected_counts = block.deal(topic_scores)
        for term_counts, entry_counts in zip(state.term_counts, expected_counts):
            term_counts += np.bincount(block.slots, entry_counts, len(term_counts))
        state.document_counts.append(
            block.sums(expected_counts) + DOCUMENT_SMOOTHING / len(expected_counts)
        )
    return state


def _store_and_add_up(state: RDD[_PartitionState]) -> np.ndarray:
    term_counts = state.persist(StorageLevel.MEMORY_AND_DISK).map(
        lambda partition: partition.term_counts
    )
    return term_counts.treeReduce(
        np.add, max(math.ceil(math.log(state.getNumPartitions(), _REDUCE_FAN_IN)), 1)
    )


def _infer_block_topics(block: _DocumentBlock, exp_elog_beta: np.ndarray) -> np.ndarray:
    """Infer topic distributions. Convergence is checked per document, so results do not depend on other documents."""
    n_topics = len(exp_elog_beta)
    gamma = np.ones((n_topics, len(block.lengths)))
    active_indices = np.arange(len(block.lengths))
    entry_scores = exp_elog_beta.take(block.slots, axis=1)
    while len(active_indices):
        previous_gamma = gamma.take(active_indices, axis=1)
        expected_counts = block.deal(
            block.spread(np.exp(_digamma(previous_gamma))) * entry_scores
        )
        gamma[:, active_indices] = updated_gamma = block.sums(expected_counts) + (
            DOCUMENT_SMOOTHING / n_topics + 1
        )
        unconverged = (
            np.abs(updated_gamma - previous_gamma).mean(axis=0) > INFERENCE_TOLERANCE
        )
        if not unconverged.all():
            entry_mask = block.spread(unconverged)
            block = _DocumentBlock(
                block.lengths[unconverged],
                block.slots[entry_mask],
                block.weights[entry_mask],
            )
            active_indices = active_indices[unconverged]
            entry_scores = entry_scores.compress(entry_mask, axis=1)
    return gamma / gamma.sum(axis=0)


def _digamma(values: np.ndarray) -> np.ndarray:
    """Approximate digamma using its asymptotic series at ``values + 6`` and the recurrence relation."""
    inverse = 1 / (values + 6)
    inverse_sq = inverse * inverse
    series = (
        -np.log(inverse)
        - inverse / 2
        - inverse_sq * (1 / 12 - inverse_sq * (1 / 120 - inverse_sq / 252))
    )
    with np.errstate(divide="ignore", over="ignore"):
        return series - sum(1 / (values + offset) for offset in range(6))


class _JavaRandom:
    """Reproduces ``java.util.Random.nextDouble``, so a seed yields the same topics as in Spark ML."""

    _FACTOR, _INCREMENT, _MASK = 0x5DEECE66D, 11, 2**48 - 1

    def __init__(self, seed: int):
        self._state = np.uint64((seed ^ self._FACTOR) & self._MASK)

    def doubles(self, *shape: int) -> np.ndarray:
        powers = np.cumprod(np.full(2 * math.prod(shape), self._FACTOR, np.uint64))
        states = (
            powers * self._state + (np.cumsum(powers) - powers + 1) * self._INCREMENT
        ) & self._MASK
        self._state = states[-1]
        return (((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2**53).reshape(
            shape
        )
