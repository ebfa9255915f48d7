"""Linear-chain conditional random field (CRF) for binary word tagging, trained on Spark.

A binary label sequence ``y`` scores ``sum(y[t] * e[t]) + coupling * sum(y[t-1] * y[t])``,
where the emission ``e[t]`` is a bias plus the weights of word ``t``'s hashed features.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from corpusml.llm.arrays import GOLDEN_GAMMA, mix64, find_run_offsets, to_numpy
from corpusml.llm.groups import map_contiguous_groups
from corpusml.llm.tasks import Columns, iter_text_chunks
from corpusml.llm.words import ALPHANUMERIC, Words
from corpusml.sources.storage import materialize, n_summary_files

FEATURE_BITS = 20
PREFIX_BYTES = (4, 5, 6, 7, 8)
SUFFIX_BYTES = 4
SHARD_BYTES = 2**23

# Indices of the bias and coupling weights, stored after the hashed feature weights.
_BIAS = 2**FEATURE_BITS
_COUPLING = 2**FEATURE_BITS + 1
_N_WEIGHTS = _COUPLING + 1
_INITIAL_BIAS = -7.0
_MAX_EMISSION = 30.0

_LEARNING_RATE = 1.0
_STEP_BYTES = 2**15
_MIN_STEPS = 32
_MIN_WEIGHT_DELTA = 0.005


def split_words(texts: pa.Array) -> Words:
    """Split texts into lower-case runs of Unicode letters and digits, preserving code point offsets."""
    cleaned_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return Words.split(cleaned_texts, ALPHANUMERIC)


def hash_words_and_prefixes(words: Words) -> np.ndarray:
    """Return 64-bit hashes of each word and its prefixes, with one row per feature type and one column per word."""
    salts = np.array(PREFIX_BYTES, np.uint64) * GOLDEN_GAMMA
    prefix_hashes = (
        mix64(words.prefixes(size) + salt)
        for size, salt in zip(PREFIX_BYTES, salts, strict=True)
    )
    return np.stack([words.hashes, *prefix_hashes])


def forward_backward(
    emissions: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact marginal probabilities that each word, and each adjacent pair, is labelled positive.

    ``couplings[t]`` is the transition score between words ``t`` and ``t + 1``. It is 0 at text boundaries,
    which makes the texts independent, so a batch can be processed as one chain.
    """
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    transitions = np.exp(couplings)
    ones = np.ones_like(odds)
    forward = _solve_recurrence(odds * np.append(1.0, transitions), odds, ones)
    backward = _solve_recurrence(
        (odds * np.append(transitions, 1.0))[::-1], odds[::-1], ones
    )[::-1]
    word_odds = forward * backward / odds
    pair_scores = transitions * forward[:-1] * backward[1:]
    return word_odds / (1 + word_odds), pair_scores / (
        1 + forward[:-1] + backward[1:] + pair_scores
    )


@dataclass(frozen=True)
class TrainingSet:
    """Deduplicated labelled texts, pre-partitioned by shard so that training never has to shuffle them."""

    rows: DataFrame
    n_shards: int

    @classmethod
    def of(cls, examples: DataFrame, shard_bytes: int = SHARD_BYTES) -> TrainingSet:
        """Deduplicate and shard rows of ``text`` and ``spans``, an array of ``(start, end)`` code point offsets.

        Words that overlap a span are labelled positive and all others negative; null spans are ignored.
        Shards are assigned by content hash, so the fitted model is independent of file layout and cluster size.
        """
        n_files = n_summary_files(examples.sparkSession)
        distinct_df = materialize(
            examples.select("text", "spans").distinct().coalesce(n_files)
        )
        n_shards = (
            distinct_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // shard_bytes + 1
        row_hash = xxhash64("text", "spans")
        sharded_df = distinct_df.withColumns(
            {"order": row_hash, "shard": pmod(row_hash, lit(n_shards)).cast("int")}
        )
        return cls(
            materialize(
                sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
                    "order"
                )
            ),
            n_shards,
        )

    def where(self, condition: Column) -> TrainingSet:
        return TrainingSet(self.rows.where(condition), self.n_shards)


@dataclass(frozen=True)
class CrfTagger:
    """A fitted CRF model. Its weights take 4 MB regardless of the training set size."""

    weights: np.ndarray

    @classmethod
    def fit(cls, examples: TrainingSet, n_passes: int = 3) -> CrfTagger:
        """Fit the model by maximum likelihood, using iterative parameter mixing.

        Each pass runs AdaGrad on every shard and averages the resulting weights.
        """
        weights = np.zeros(_N_WEIGHTS, np.float32)
        weights[_BIAS] = _INITIAL_BIAS
        for _ in range(n_passes):
            deltas_df = map_contiguous_groups(
                examples.rows,
                ["shard"],
                partial(_train_on_shards, weights),
                "slot int, change float",
            )
            indices, delta_sums = (
                deltas_df.groupBy("slot").sum("change").toArrow().columns
            )
            weights[to_numpy(indices)] += to_numpy(delta_sums) / examples.n_shards
        return cls(weights)

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's probability of a positive label, given its whole text."""
        return _compute_marginals(
            self.weights, _extract_features(words), same_text_mask(words)
        )[0]


def same_text_mask(words: Words) -> np.ndarray:
    """Return a mask of the adjacent word pairs that belong to the same text."""
    same_text = np.ones(len(words) + 1, bool)
    same_text[words.bounds] = False
    return same_text[1:-1]


def _extract_features(words: Words) -> np.ndarray:
    """Return hashed feature indices for each word, its prefixes, its suffix and its two neighbours."""
    same_text = same_text_mask(words)
    prev_hashes, next_hashes = np.zeros((2, len(words)), np.uint64)
    prev_hashes[1:], next_hashes[:-1] = (
        words.hashes[:-1] * same_text,
        words.hashes[1:] * same_text,
    )
    extra_hashes = (
        np.stack([~words.suffixes(SUFFIX_BYTES), prev_hashes + 1, next_hashes + 2])
        * GOLDEN_GAMMA
    )
    return (
        np.concatenate([hash_words_and_prefixes(words), extra_hashes])
        >> (64 - FEATURE_BITS)
    ).astype(np.int32)


def _compute_marginals(
    weights: np.ndarray, features: np.ndarray, same_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    emissions = weights.take(features).sum(axis=0, dtype=np.float64) + weights[_BIAS]
    return forward_backward(emissions, same_text * float(weights[_COUPLING]))


def _train_on_shards(weights: np.ndarray, shards: pa.RecordBatch) -> Columns:
    """Train on each shard and return weight indices with their summed deltas, omitting negligible ones."""
    shard_ranges = pairwise(find_run_offsets(to_numpy(shards["shard"])))
    deltas = sum(
        _adagrad(weights, shards[start:stop]) - weights for start, stop in shard_ranges
    )
    indices = np.flatnonzero(np.abs(deltas) > _MIN_WEIGHT_DELTA)
    return indices, deltas[indices]


def _adagrad(initial_weights: np.ndarray, examples: pa.RecordBatch) -> np.ndarray:
    minibatches = [
        _prepare_minibatch(chunk) for chunk in iter_text_chunks([examples], _STEP_BYTES)
    ]
    counts, gradient = np.zeros((2, _N_WEIGHTS), np.float32)
    for features, _, _ in minibatches:
        np.add.at(counts, features.ravel(), np.float32(1))
    # Freeze features that occur only once: they would overfit at the expense of features that generalise.
    learning_rates = np.float32(_LEARNING_RATE) * (counts > 1)
    weights = initial_weights.copy()
    grad_sq_sums = np.ones_like(initial_weights)
    learning_rates[[_BIAS, _COUPLING]] = _LEARNING_RATE

    for features, same_text, labels in islice(
        cycle(minibatches), max(len(minibatches), _MIN_STEPS)
    ):
        word_probs, pair_probs = _compute_marginals(weights, features, same_text)
        errors = (word_probs - labels).astype(np.float32)
        for indices in features:
            np.add.at(gradient, indices, errors)
        gradient[_BIAS] = errors.sum()
        gradient[_COUPLING] = (pair_probs - (labels[:-1] & labels[1:]))[same_text].sum()
        active_indices = np.append(features, [_BIAS, _COUPLING])
        active_grads = gradient[active_indices]
        grad_sq_sums[active_indices] += active_grads**2
        weights[active_indices] -= (
            learning_rates[active_indices]
            * active_grads
            / np.sqrt(grad_sq_sums[active_indices])
        )
        gradient[active_indices] = 0
    return weights


def _prepare_minibatch(
    examples: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word features, same-text mask and word labels for a batch of examples."""
    words = split_words(examples["text"])
    spans = examples["spans"]
    text_indices = np.repeat(
        np.arange(len(spans)), to_numpy(spans.value_lengths().fill_null(0))
    )
    text_offsets = words.code_points(words.text_starts)[text_indices]
    text_lengths = to_numpy(pc.utf8_length(examples["text"]).fill_null(0))[text_indices]
    starts, ends = (
        text_offsets
        + np.clip(
            to_numpy(pc.struct_field(spans.flatten(), field).fill_null(0)),
            0,
            text_lengths,
        )
        for field in ("start", "end")
    )
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(
        coverage_deltas,
        np.searchsorted(words.code_points(words.ends), starts[starts < ends], "right"),
        1,
    )
    np.add.at(
        coverage_deltas,
        np.searchsorted(words.code_points(words.starts), ends[starts < ends]),
        -1,
    )
    return (
        _extract_features(words),
        same_text_mask(words),
        np.cumsum(coverage_deltas[:-1]) > 0,
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute all terms of ``r[t] = (a[t] * r[t-1] + b[t]) / (c[t] * r[t-1] + 1)``, starting from 0.

    Two consecutive steps compose into one of the same form, so a vectorised prefix scan that
    recursively halves the chain replaces a loop over the words.
    """
    if len(b) <= 1:
        return b
    (a1, b1, c1), (a2, b2, c2) = (x[:-1:2] for x in (a, b, c)), (
        x[1::2] for x in (a, b, c)
    )
    scale = 1 / (c2 * b1 + 1)
    terms = np.empty(len(b))
    terms[0] = b[0]
    terms[1::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    prev_terms = terms[1:-1:2]
    terms[2::2] = (a[2::2] * prev_terms + b[2::2]) / (c[2::2] * prev_terms + 1)
    return terms
