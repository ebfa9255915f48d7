"""Task-local skip-gram training and mean pooling on sentence blocks, using only their words' vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 5
NEGATIVES_PER_PAIR = 5
NOISE_EXPONENT = 0.75
LEARNING_RATE = 0.5

_STEP_TOKENS = 128
_NEGATIVES_PER_STEP = 32


def vectors_to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow column to a matrix with one row per non-null vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def deserialize_states(
    states: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Deserialise a binary column into a matrix with one row per state."""
    return np.frombuffer(b"".join(states.to_pylist()), np.float32).reshape(
        -1, 2 * dimensions
    )


def train_blocks(
    sentences: pa.Table, known_states: pa.Table, dimensions: int, seed: int
) -> pa.Table:
    """Train each ``block`` of one ``team`` independently from ``known_states``; return ``(team, word, n, state)``.

    A ``state`` is a serialised word vector followed by its context vector. The returned state is the
    mean of the per-block results, weighted by the word's count in each block.
    """
    sentences = sentences.sort_by([("block", "ascending"), ("order", "ascending")])
    vocabulary = pa.table(
        {"word": pc.unique(pc.list_flatten(sentences["words"]))}
    ).sort_by("word")
    token_ids, sentence_ids = _index_tokens(sentences, vocabulary)
    block_ids = sentences["block"].to_numpy()[sentence_ids]
    total_counts = np.bincount(token_ids)
    initial_states = _initialize_states(
        vocabulary["word"], known_states, dimensions, seed
    )
    mean_states = np.zeros_like(initial_states)
    for block in np.unique(block_ids):
        word_ids, local_token_ids, counts = np.unique(
            token_ids[block_ids == block], return_inverse=True, return_counts=True
        )
        states = initial_states[word_ids]
        _train_block(states, local_token_ids, sentence_ids[block_ids == block], seed)
        states *= (counts / total_counts[word_ids]).astype(np.float32)[:, None]
        mean_states[word_ids] += states
    team_ids = pa.repeat(sentences["team"][0], len(vocabulary))
    return pa.table(
        {
            "team": team_ids,
            "word": vocabulary["word"],
            "n": total_counts,
            "state": _serialize_states(mean_states),
        }
    )


def with_mean_states(words: pa.Table, trained: pa.Table, dimensions: int) -> pa.Table:
    """Add each word's ``state``, averaged over the ``team`` groups that trained it and weighted by word count."""
    word_ids = pc.index_in(trained["word"], words["word"]).to_numpy()
    counts = trained["n"].to_numpy()
    weights = (counts / np.bincount(word_ids, counts)[word_ids]).astype(np.float32)
    mean_states = np.zeros((len(words), 2 * dimensions), np.float32)
    team_ids = trained["team"].to_numpy()
    for team in np.unique(team_ids):
        mask = team_ids == team
        mean_states[word_ids[mask]] += (
            deserialize_states(trained["state"].filter(mask), dimensions)
            * weights[mask, None]
        )
    return words.append_column("state", _serialize_states(mean_states))


def _train_block(
    states: np.ndarray, token_ids: np.ndarray, sentence_ids: np.ndarray, seed: int
) -> None:
    """Run one pass of skip-gram with negative sampling, updating ``states`` in place.

    All pairs in a mini-batch of tokens share their negative samples, which reduces each step to
    three small matrix multiplications. The learning rate is scaled per word as in AdaGrad, so that
    even a word that occurs once gets a meaningful update.
    """
    word_vectors, context_vectors = np.hsplit(states, 2)
    counts = np.bincount(token_ids)
    cumulative_noise = np.cumsum(counts**NOISE_EXPONENT)
    rng = np.random.default_rng([seed, len(token_ids)])
    word_accumulator, context_accumulator = np.ones((2, len(states)), np.float32)
    offsets = np.r_[-WINDOW:0, 1 : WINDOW + 1]

    for start in range(0, len(token_ids), _STEP_TOKENS):
        positions = np.arange(start, min(start + _STEP_TOKENS, len(token_ids)))[:, None]
        context_positions = np.clip(positions + offsets, 0, len(token_ids) - 1)
        is_pair = (context_positions == positions + offsets) & (
            sentence_ids[context_positions] == sentence_ids[positions]
        )
        negative_ids = np.searchsorted(
            cumulative_noise, rng.random(_NEGATIVES_PER_STEP) * cumulative_noise[-1]
        )
        word_ids = np.unique(token_ids[positions])
        context_ids = np.union1d(token_ids[context_positions], negative_ids)

        # Weight closer words more heavily, matching the expected effect of a randomly sampled window size.
        positive_weights = np.zeros((len(word_ids), len(context_ids)), np.float32)
        pair_indices = np.searchsorted(word_ids, token_ids[positions]), np.searchsorted(
            context_ids, token_ids[context_positions]
        )
        np.add.at(
            positive_weights,
            pair_indices,
            is_pair * (WINDOW + 1 - np.abs(offsets)) / WINDOW,
        )
        negative_counts = np.bincount(
            np.searchsorted(context_ids, negative_ids), minlength=len(context_ids)
        ).astype(np.float32)
        negative_weights = np.outer(
            positive_weights.sum(axis=1),
            negative_counts * (NEGATIVES_PER_PAIR / _NEGATIVES_PER_STEP),
        )

        word_batch = word_vectors[word_ids]
        context_batch = context_vectors[context_ids]
        # Offset the logits by the prior log-odds of a positive pair, so that vectors do not all drift in one direction.
        probabilities = (
            1
            + np.tanh(
                (word_batch @ context_batch.T - np.float32(np.log(NEGATIVES_PER_PAIR)))
                / 2
            )
        ) / 2
        errors = positive_weights - probabilities * (
            positive_weights + negative_weights
        )
        _apply_adagrad_update(
            word_vectors, word_accumulator, word_ids, errors @ context_batch
        )
        _apply_adagrad_update(
            context_vectors, context_accumulator, context_ids, errors.T @ word_batch
        )


def mean_vectors(
    sentences: pa.Table, vocabulary: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's mean vector and in-vocabulary token count. Unknown words count as zero vectors."""
    embeddings = vocabulary.drop_null()
    vectors, (token_ids, sentence_ids) = vectors_to_matrix(
        embeddings["vector"], dimensions
    ), _index_tokens(sentences, embeddings)
    n_known = np.bincount(sentence_ids, minlength=len(sentences))
    ids_by_sentence = np.split(token_ids, np.cumsum(n_known)[:-1])
    sums = np.array(
        [vectors[ids].sum(axis=0, dtype=np.float64) for ids in ids_by_sentence]
    )
    lengths = pc.list_value_length(sentences["words"]).to_numpy()
    return sums / np.maximum(lengths, 1)[:, None], n_known


def _index_tokens(
    sentences: pa.Table, vocabulary: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and sentence index of each in-vocabulary token."""
    token_ids = pc.index_in(pc.list_flatten(sentences["words"]), vocabulary["word"])
    sentence_ids = pc.list_parent_indices(
        sentences["words"].combine_chunks()
    ).to_numpy()
    return (
        token_ids.drop_null().to_numpy(),
        sentence_ids[token_ids.is_valid().to_numpy()],
    )


def _serialize_states(states: np.ndarray) -> pa.Array:
    return pa.array(
        (state.tobytes() for state in states), pa.binary(), size=len(states)
    )


def _initialize_states(
    words: pa.ChunkedArray, known_states: pa.Table, dimensions: int, seed: int
) -> np.ndarray:
    """Load known states and give new words pseudorandom vectors of roughly unit norm, identical across tasks."""
    states = np.empty((len(words), 2 * dimensions), np.float32)
    is_new = np.ones(len(words), bool)
    known_ids = pc.index_in(known_states["word"], words).to_numpy()
    states[known_ids], is_new[known_ids] = (
        deserialize_states(known_states["state"], dimensions),
        False,
    )
    new_words = words.filter(is_new).to_pylist()
    hash_bytes = b"".join(
        hashlib.shake_128(f"{seed}:{word}".encode()).digest(2 * dimensions)
        for word in new_words
    )
    uniform = np.frombuffer(hash_bytes, "<i2").reshape(-1, dimensions) / 2**15
    states[is_new] = np.tile(uniform * np.sqrt(3 / dimensions), 2)
    return states


def _apply_adagrad_update(
    matrix: np.ndarray, accumulator: np.ndarray, rows: np.ndarray, gradients: np.ndarray
) -> None:
    accumulator[rows] += (gradients**2).sum(axis=1)
    matrix[rows] += gradients * (LEARNING_RATE / np.sqrt(accumulator[rows]))[:, None]
