"""Part-of-speech tagging based on suffix rules and tag counts from a tagged corpus."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    min_by,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from corpusml.functions.arrays import nested_literal
from corpusml.operators.frames import with_projection_barrier
from corpusml.operators.word_table import MAX_INLINE_WORDS, WordTable

DEFAULT_TAG = "NN"

# First letters of the Penn Treebank tags of nouns, adjectives and verbs.
CONTENT_TAG_INITIALS = ("N", "J", "V")

# Far larger than any tag set in use; bounds the size of the tag bigram table held by each task.
MAX_TAGS = 500


def is_content_tag(tag: Column | str) -> Column:
    return substring(tag, 1, 1).isin(*CONTENT_TAG_INITIALS)


class Tagger:
    """Assign each word its most frequent tag, backing off to its longest known suffix and then to ``NN``.

    Args:
        word_tags: ``(word, tag, n)``, the count of each word-tag pair.
        suffix_tags: ``(suffix, tag)``, the fallback tag for each suffix.
    """

    def __init__(
        self,
        word_tags: DataFrame,
        suffix_tags: DataFrame,
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        self._word_tags = word_tags
        self._max_inline_words = max_inline_words
        self._suffixes = WordTable(suffix_tags, "suffix", col("tag"), max_inline_words)

    def tag_documents(self, docs: DataFrame, tokens_col: str) -> DataFrame:
        """Add the tokens' ``tags``, and their ``tag_sources``: ``word``, ``suffix`` or ``default``."""
        return self._fill_unlisted(
            self._usual_tags.look_up(docs, tokens_col, "_listed"), tokens_col
        )

    def tag_vocabulary(self, vocabulary: DataFrame) -> DataFrame:
        """Deduplicate the vocabulary rows and add the ``tag`` of each ``word``."""
        candidates = vocabulary.join(
            self._word_tags.withColumnRenamed("n", "_n"), "word", "left"
        )
        lexicon_tags = candidates.groupBy(*vocabulary.columns).agg(
            array(_most_frequent_tag("_n")).alias("_listed")
        )
        tagged = self._fill_unlisted(lexicon_tags, array("word"))
        return tagged.select(*vocabulary.columns, col("tags")[0].alias("tag"))

    def tag_in_context(self, docs: DataFrame, tokens_col: str) -> DataFrame:
        """Add context-independent ``usual_tags``, and ``tags`` disambiguated by the neighbouring words.

        No tagged sentences are needed. Tag bigram affinities are estimated from adjacent words in the
        input documents that each have a single known tag. A word with several known tags is assigned
        the one that maximises its word-tag count times the affinities to the previous and next tags.
        Ambiguous and unknown neighbours are ignored.
        """

        def tag_if_unambiguous(lexicon_tag: Column, candidates: Column) -> Column:
            return when(candidates.isNull(), lexicon_tag)

        docs = self._readings.look_up(
            self._usual_tags.look_up(docs, tokens_col, "_listed"),
            tokens_col,
            "_readings",
        )
        docs = docs.withColumn(
            "_certain", zip_with("_listed", "_readings", tag_if_unambiguous)
        )
        affinities = _tag_affinities(docs, "_certain")

        def get_affinity(first: Column, second: Column) -> Column:
            return coalesce(affinities[first][second], lit(1.0))

        def select_tag(candidates: Column, i: Column) -> Column:
            def sort_key(candidate: Column) -> Column:
                tag = candidate["tag"]
                context_score = get_affinity(
                    get("_certain", i - 1), tag
                ) * get_affinity(tag, get("_certain", i + 1))
                return struct(
                    (-candidate["n"] * context_score).alias("order"), tag.alias("tag")
                )

            return coalesce(
                array_min(transform(candidates, sort_key))["tag"], get("usual_tags", i)
            )

        docs = (
            self._fill_unlisted(docs, tokens_col)
            .withColumnRenamed("tags", "usual_tags")
            .drop("tag_sources")
        )
        return (
            with_projection_barrier(docs)
            .withColumn("tags", transform("_readings", select_tag))
            .drop("_readings", "_certain")
        )

    @cached_property
    def _usual_tags(self) -> WordTable:
        most_frequent = self._word_tags.groupBy("word").agg(
            _most_frequent_tag("n").alias("tag")
        )
        return WordTable(most_frequent, "word", col("tag"), self._max_inline_words)

    @cached_property
    def _readings(self) -> WordTable:
        """Lookup table of candidate tags and counts for words with more than one tag."""
        candidates = self._word_tags.groupBy("word").agg(
            collect_list(struct("tag", "n")).alias("tags")
        )
        return WordTable(
            candidates.where(size("tags") > 1),
            "word",
            col("tags"),
            self._max_inline_words,
        )

    def _fill_unlisted(self, docs: DataFrame, words: Column | str) -> DataFrame:
        unknown_words = zip_with(
            words, "_listed", lambda word, lexicon_tag: when(lexicon_tag.isNull(), word)
        )

        def resolve_tag(lexicon_tag: Column, suffix_tag: Column) -> Column:
            return coalesce(lexicon_tag, suffix_tag, lit(DEFAULT_TAG))

        def resolve_source(lexicon_tag: Column, suffix_tag: Column) -> Column:
            return (
                when(lexicon_tag.isNotNull(), "word")
                .when(suffix_tag.isNull(), "default")
                .otherwise("suffix")
            )

        return (
            self._suffixes.look_up_ending(docs, unknown_words, "_suggested")
            .withColumn("tags", zip_with("_listed", "_suggested", resolve_tag))
            .withColumn(
                "tag_sources", zip_with("_listed", "_suggested", resolve_source)
            )
            .drop("_listed", "_suggested")
        )


def _most_frequent_tag(count_col: str) -> Column:
    return min_by("tag", struct(-col(count_col), "tag"))


def _tag_affinities(docs: DataFrame, tags_col: str) -> Column:
    """Build a nested map literal of each tag bigram's smoothed ratio of observed to expected count."""
    bigrams = transform(
        tags_col,
        lambda tag, i: struct(tag.alias("first"), get(tags_col, i + 1).alias("second")),
    )
    bigram_counts = (
        docs.select(inline(bigrams)).dropna().groupBy("first", "second").count()
    )
    counts = bigram_counts.take(MAX_TAGS**2 + 1)
    if len(counts) > MAX_TAGS**2:
        raise ValueError(
            f"Tagging in context needs a tag set of at most {MAX_TAGS} tags"
        )

    first_counts, second_counts = Counter(), Counter()
    for first, second, n in counts:
        first_counts[first] += n
        second_counts[second] += n
    n_bigrams = first_counts.total()
    affinities = defaultdict(dict)
    for first, second, n in counts:
        affinities[first][second] = (n + 1) / (
            first_counts[first] * second_counts[second] / n_bigrams + 1
        )
    return nested_literal(affinities, "map<string,map<string,double>>")
