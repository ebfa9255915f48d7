"""Repeatable random choices, drawn by hashing a row's key.

``DataFrame.sample`` and ``randomSplit`` depend on how rows are laid out in partitions. A hash gives
the same answer in any row order, after a task retry, and without a sort. Each kind of choice has
its own salt, so splitting a sample is independent of drawing it even under one seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    floor,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

SEED = 100
TRAIN = "train"
VALID = "valid"


def hash_uniform(key: Column | str, purpose: str, seed: int = SEED) -> Column:
    """A number in [0, 1) that depends only on the key, the purpose and the seed."""
    return shiftrightunsigned(xxhash64(lit(f"{purpose}:{seed}"), key), 11) / float(
        2**53
    )


def in_sample(key: Column | str, fraction: float, seed: int = SEED) -> Column:
    """True for about ``fraction`` of the keys."""
    return hash_uniform(key, "sample", seed) < fraction


def assign_split(key: Column | str, valid_fraction: float, seed: int = SEED) -> Column:
    """``'valid'`` for about ``valid_fraction`` of the keys and ``'train'`` for the others."""
    return when(hash_uniform(key, "split", seed) < valid_fraction, VALID).otherwise(
        TRAIN
    )


def portable_hash(key: Column | str, seed: int = SEED) -> Column:
    """The first eight hex digits of ``md5('split:<seed>:<key>')`` as a number, which any system can redo."""
    digest = md5(concat_ws(":", lit("split"), lit(seed), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def assign_portable_split(
    key: Column | str, valid_fraction: float, seed: int = SEED
) -> Column:
    """Like :func:`split_part`, but by :func:`portable_draw` modulo 10,000; the highest places validate."""
    place = portable_hash(key, seed) % 10_000
    return when(place < round(10_000 * (1 - valid_fraction)), TRAIN).otherwise(VALID)


def assign_fold(key: Column | str, n_folds: int, seed: int = SEED) -> Column:
    """One of ``n_folds`` equally likely folds, numbered from 0."""
    return floor(hash_uniform(key, "fold", seed) * n_folds).cast("int")
