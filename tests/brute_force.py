"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cache

from corpusml.functions.stemming import (
    DERIVATIONAL_SUFFIXES,
    DOUBLE_SUFFIXES,
    FINAL_SUFFIXES,
)


def tokens(text: str) -> list[str]:
    cleaned = "".join(
        " " if char in string.punctuation or char.isdecimal() else char for char in text
    )
    return cleaned.lower().split()


def stems(text: str, stop_words: Collection[str]) -> list[str]:
    without_tags = re.sub("<[^>]+>", "", text)
    cleaned = "".join(
        " " if char in string.punctuation else char for char in without_tags
    )
    words = re.sub("[0-9]", "", cleaned).split()
    return [
        stem(word.lower())
        for word in words
        if word not in stop_words and len(word) >= 3
    ]


def stem(word: str) -> str:
    """Stem a word with the Porter algorithm, applying each rule as described in the paper."""
    if len(word) <= 2:
        return word
    word = _replace_longest_suffix(
        word, {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}, min_measure=0
    )
    word = _strip_tense_suffix(word)
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_longest_suffix(word, DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_longest_suffix(word, DERIVATIONAL_SUFFIXES, min_measure=1)
    suffixes = (
        [*FINAL_SUFFIXES, "ion"] if word.endswith(("sion", "tion")) else FINAL_SUFFIXES
    )
    word = _replace_longest_suffix(word, dict.fromkeys(suffixes, ""), min_measure=2)
    if word.endswith("e") and _porter_measure(word[:-1]) >= (
        2 if _ends_with_cvc(word[:-1]) else 1
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _porter_measure(word) > 1 else word


@cache
def bucket(word: str, width: int) -> int:
    """Return the word's signed 32-bit MurmurHash3 (seed 42) modulo ``width``, as a non-negative index."""
    mask = 2**32 - 1

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) & mask

    data, state = word.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    state ^= state >> 16
    return (state - 2**32 * (state >> 31)) % width


def auc(scores_and_labels: Iterable[tuple[float, int]]) -> float | None:
    counts = Counter(map(tuple, scores_and_labels))
    positives, negatives = (
        [(s, n) for (s, label), n in counts.items() if label == target]
        for target in (1, 0)
    )
    if not positives or not negatives:
        return None
    u_statistic = sum(
        m * n * ((a > b) + (a == b) / 2) for a, m in positives for b, n in negatives
    )
    return u_statistic / sum(m for _, m in positives) / sum(n for _, n in negatives)


def fit_reference_naive_bayes(
    train: Sequence[tuple[list, int]], min_df: int = 3, width: int | None = None
) -> tuple[Callable[[list], float], int]:
    """Fit Naive Bayes on TF-IDF weights of ``(words, label)`` pairs, using feature hashing if ``width`` is set.

    Return a function that computes the log-odds margin, and the number of features.
    """

    def to_terms(words: list) -> list:
        return [bucket(word, width) for word in words] if width else words

    doc_freq = Counter(term for words, _ in train for term in set(to_terms(words)))
    counts = [
        Counter(term for words, y in train if y == label for term in to_terms(words))
        for label in (0, 1)
    ]

    def idf(term: object) -> float:
        return math.log((len(train) + 1) / (doc_freq[term] + 1)) * (
            doc_freq[term] >= min_df
        )

    n_terms = width or sum(n >= min_df for n in doc_freq.values())
    totals = [
        sum(n * idf(term) for term, n in term_freq.items()) + n_terms
        for term_freq in counts
    ]
    n_positives = sum(label for _, label in train)

    def weighted_log_ratio(term: object) -> float:
        p_neg, p_pos = (
            (term_freq[term] * idf(term) + 1) / total
            for term_freq, total in zip(counts, totals)
        )
        return idf(term) * math.log(p_pos / p_neg)

    def margin(words: list) -> float:
        return math.log((n_positives + 1) / (len(train) - n_positives + 1)) + sum(
            map(weighted_log_ratio, to_terms(words))
        )

    return margin, n_terms


def is_plausible_share(count: int, total: int, expected_fraction: float) -> bool:
    return abs(count - expected_fraction * total) <= 2 * math.sqrt(total)


def _consonant_vowel_pattern(word: str) -> str:
    pattern = ""
    for char in word:
        pattern += (
            "v" if char in "aeiou" or (char == "y" and pattern.endswith("c")) else "c"
        )
    return pattern


def _porter_measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_longest_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    suffix = max(
        (suffix for suffix in rules if word.endswith(suffix)), key=len, default=None
    )
    if suffix is None or _porter_measure(word.removesuffix(suffix)) < min_measure:
        return word
    return word.removesuffix(suffix) + rules[suffix]


def _strip_tense_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_longest_suffix(word, {"eed": "ee"}, min_measure=1)
    base = re.sub(r"(ed|ing)\Z", "", word)
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-1:] == base[-2:-1] and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _porter_measure(base) == 1 and _ends_with_cvc(base) else base
