"""Lookup tables built from a language's word lists."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, length

from corpusml.functions.arrays import explode_computed
from corpusml.operators.frames import filter_without_pushdown
from corpusml.operators.sentiment import opinion_entry
from corpusml.operators.tagging import Tagger, is_content_tag
from corpusml.operators.word_table import MAX_INLINE_WORDS, WordTable
from corpusml.sources.tables import Source, read_table

MIN_CONTENT_WORD_LENGTH = 4


class Lexicon:
    """Lazily loaded stop words, dictionary, part-of-speech tags and sentiment words.

    Args:
        load_word_list: returns a table by name, matching ``corpusml.sources.schemas.WORD_LIST_SCHEMAS``.
        max_inline_words: size threshold for joining a list instead of inlining it in the query plan.
    """

    def __init__(
        self,
        load_word_list: Callable[[str], DataFrame],
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        self._word_list = load_word_list
        self._max_inline_words = max_inline_words

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> Lexicon:
        return cls(partial(read_table, spark, source))

    def stop_list(self, list_name: str = "basic") -> DataFrame:
        return (
            self._word_list("stop_words")
            .where(col("list_name") == list_name)
            .select("word")
        )

    @cached_property
    def dictionary_entries(self) -> DataFrame:
        return self._word_list("dictionary_words").distinct()

    @cached_property
    def stop_words(self) -> WordTable:
        return self._table(self.stop_list("basic"))

    @cached_property
    def extended_stop_words(self) -> WordTable:
        return self._table(self.stop_list("extended"))

    @cached_property
    def dictionary(self) -> WordTable:
        """Case-sensitive dictionary lookup: a capitalised entry never matches a lower-case token."""
        return self._table(self.dictionary_entries)

    @cached_property
    def tagger(self) -> Tagger:
        word_tags = self._word_list("word_tags")
        suffix_tags = self._word_list("suffix_tags")
        return Tagger(word_tags, suffix_tags, self._max_inline_words)

    @cached_property
    def content_words(self) -> WordTable:
        """The dictionary's nouns, adjectives and verbs, excluding short words and stop words.

        These filters depend only on the word, so applying them to the dictionary up front means
        each corpus token needs just one lookup.
        """
        return self._table(self.content_candidates(self._word_list("dictionary_words")))

    @cached_property
    def opinions(self) -> WordTable:
        return self._table(self._word_list("sentiment_words"), opinion_entry())

    def content_candidates(self, vocabulary_df: DataFrame) -> DataFrame:
        """Return distinct rows whose ``word`` qualifies as a content word, ignoring dictionary membership."""
        long_words_df = vocabulary_df.where(length("word") >= MIN_CONTENT_WORD_LENGTH)
        tagged_df = self.tagger.tag_vocabulary(
            long_words_df.join(self.stop_list(), "word", "left_anti")
        )
        return filter_without_pushdown(tagged_df, is_content_tag("tag")).select(
            *vocabulary_df.columns
        )

    def _table(self, entries_df: DataFrame, value: Column | None = None) -> WordTable:
        return WordTable(entries_df, "word", value, self._max_inline_words)


def derive_word_list(
    docs: DataFrame, tokens_col: Column | str, group_col: str, min_docs: int = 3
) -> DataFrame:
    """Build a per-group dictionary of the words that appear in at least ``min_docs`` documents."""
    return (
        docs.select(
            group_col, explode_computed(array_distinct(tokens_col)).alias("word")
        )
        .groupBy(group_col, "word")
        .agg(count("*").alias("n_docs"))
        .where(col("n_docs") >= min_docs)
    )
