"""Lexicon-based sentiment analysis with intensifiers and negation, following De Smedt and Daelemans (2012).

An opinion word's score is its polarity times the intensity of the preceding word, clamped to [-1, 1].
A negator directly before the word, or before its intensifier, multiplies the score by -0.5. A document's
sentiment is the mean score of its opinion words.

Scores are fixed-point integers in units of 1e-7. This makes sums exact, so a document on a tone
threshold is classified deterministically.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from corpusml.functions.arrays import array_sum
from corpusml.operators.word_table import WordTable

TONES = ("positive", "neutral", "negative")
TONE_THRESHOLD = 0.1
NEGATION_FACTOR = -0.5

_LEXICON_SCALE = 1_000
_SCORE_SCALE = 10_000_000


class _OpinionOccurrence(NamedTuple):
    score: Column
    is_modified: Column
    is_negated: Column


def opinion_entry() -> Column:
    """Build the lookup struct for a sentiment lexicon row, with polarity and intensity in thousandths."""
    return struct(
        (col("polarity") * _LEXICON_SCALE).cast("bigint").alias("polarity"),
        (col("intensity") * _LEXICON_SCALE).cast("bigint").alias("intensity"),
        "negator",
    )


def with_sentiment(
    docs: DataFrame, words: Column | str, lexicon: WordTable
) -> DataFrame:
    """Add ``sentiment`` and ``tone`` for a word array. They are 0 and neutral if it has no opinion words."""
    scores = transform(
        "_opinions",
        lambda entry, i: when(
            entry["polarity"].isNotNull(), _score_occurrence(entry, i).score
        ),
    )
    scored = lexicon.look_up(docs, words, "_opinions").withColumn(
        "_scores", array_compact(scores)
    )
    n_scores = greatest(size("_scores"), lit(1)).cast("bigint")
    scored = scored.withColumn(
        "_mean", array_sum("_scores", "bigint") / (n_scores * _SCORE_SCALE)
    )
    return scored.withColumns(
        {"sentiment": col("_mean").cast("float"), "tone": classify_tone(col("_mean"))}
    ).drop("_opinions", "_scores", "_mean")


def classify_tone(sentiment: Column) -> Column:
    """Classify a score as ``positive`` (>= 0.1), ``negative`` (<= -0.1) or ``neutral``, preserving nulls."""
    return (
        when(sentiment >= TONE_THRESHOLD, "positive")
        .when(sentiment <= -TONE_THRESHOLD, "negative")
        .when(sentiment.isNotNull(), "neutral")
    )


def tone_counts() -> list[Column]:
    """Return aggregate expressions that count rows per ``tone``, aliased ``n_<tone>``."""
    return [count_if(col("tone") == tone).alias(f"n_{tone}") for tone in TONES]


def opinion_contributions(
    docs: DataFrame, words_col: str, lexicon: WordTable
) -> DataFrame:
    """Return each opinion word's total, modified and negated occurrence counts, and its total score."""

    def build_occurrence(entry: Column, i: Column) -> Column:
        fields = (
            field.alias(name)
            for name, field in _score_occurrence(entry, i)._asdict().items()
        )
        return when(
            entry["polarity"].isNotNull(),
            struct(get(words_col, i).alias("word"), *fields),
        )

    occurrences = lexicon.look_up(docs, words_col, "_opinions").select(
        inline(array_compact(transform("_opinions", build_occurrence)))
    )
    total_score = F.sum(col("score").cast("decimal(18,0)")) / _SCORE_SCALE
    return occurrences.groupBy("word").agg(
        count("*").alias("n"),
        count_if("is_modified").alias("n_modified"),
        count_if("is_negated").alias("n_negated"),
        total_score.cast("decimal(28,7)").alias("total_score"),
    )


def _score_occurrence(entry: Column, i: Column) -> _OpinionOccurrence:
    """Score the opinion word at index ``i`` of the ``_opinions`` column using the two preceding entries."""
    previous = get("_opinions", i - 1)
    second_previous = get("_opinions", i - 2)
    is_modified = previous["intensity"].isNotNull()
    is_negated = coalesce(
        previous["negator"] | (is_modified & second_previous["negator"]), lit(False)
    )

    strength_scale = _LEXICON_SCALE**2
    strength = entry["polarity"] * coalesce(previous["intensity"], lit(_LEXICON_SCALE))
    clamped = greatest(least(strength, lit(strength_scale)), lit(-strength_scale))
    rescale_factor = _SCORE_SCALE // strength_scale
    factor = when(is_negated, round(NEGATION_FACTOR * rescale_factor)).otherwise(
        rescale_factor
    )
    return _OpinionOccurrence(clamped * factor, is_modified, is_negated)
