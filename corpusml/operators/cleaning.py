"""The three text cleaning pipelines, and reports on what they filter out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    lower,
    split,
    transform,
    when,
)

from corpusml.functions import text as T
from corpusml.functions.arrays import posexplode_computed
from corpusml.functions.stemming import stem_text
from corpusml.operators.frames import with_projection_barrier, filter_without_pushdown
from corpusml.operators.lexicon import MIN_CONTENT_WORD_LENGTH, Lexicon
from corpusml.operators.tagging import is_content_tag
from corpusml.operators.vocabulary import term_statistics

MIN_STEMMED_WORD_LENGTH = 3

# Content word filters, in the order the funnel applies them.
FUNNEL_STAGES = ("tokens", "stop_words", "word_class", "dictionary", "length")


def filter_content_documents(
    docs_df: DataFrame, text_col: Column | str, lexicon: Lexicon
) -> DataFrame:
    """Return documents that contain content words, adding their ``tokens`` and content ``words``."""
    docs_df = with_content_words(docs_df, text_col, lexicon)
    return filter_without_pushdown(docs_df, col("has_content")).drop("has_content")


def with_content_words(
    docs_df: DataFrame, text_col: Column | str, lexicon: Lexicon
) -> DataFrame:
    """Add each text's ``tokens``, its content ``words`` and a ``has_content`` flag."""
    docs_df = docs_df.withColumn("tokens", T.tokenize(text_col))
    return lexicon.content_words.keep(
        docs_df, "tokens", "words", any_into="has_content"
    )


def with_contextual_content_words(
    docs_df: DataFrame, text_col: Column | str, lexicon: Lexicon
) -> DataFrame:
    """Add ``candidates``, which pass all but the contextual POS filter, and ``words``, which also pass it.

    Stop words are removed before tagging, so a word's context is the nearest non-stop words on either side.
    """

    def is_candidate(token: Column, index: Column) -> Column:
        return get("_is_listed", index) & (length(token) >= MIN_CONTENT_WORD_LENGTH)

    def is_content_word(token: Column, index: Column) -> Column:
        return is_candidate(token, index) & is_content_tag(get("tags", index))

    filtered_df = lexicon.stop_words.drop(docs_df, T.tokenize(text_col), "_tokens")
    tagged_df = lexicon.dictionary.look_up(
        lexicon.tagger.tag_in_context(filtered_df, "_tokens"), "_tokens", "_is_listed"
    )
    candidates = F.filter("_tokens", is_candidate)
    words = F.filter("_tokens", is_content_word)
    return with_projection_barrier(tagged_df).select(
        *docs_df.columns, candidates.alias("candidates"), words.alias("words")
    )


def with_social_words(
    docs_df: DataFrame, text_col: Column | str, lexicon: Lexicon
) -> DataFrame:
    """Strip links, symbols and digits, drop stop words and split the rest by dictionary membership.

    Adds the ``stripped`` text and three lowercase string columns: ``all_words``, ``known_words`` and
    ``unknown_words``. Text is split on each space and empty tokens are kept, so that the gaps left
    by removed links and symbols also become features.
    """
    docs_df = docs_df.withColumn(
        "stripped", T.strip_digits(T.strip_symbols(T.strip_links(text_col)))
    )
    docs_df = lexicon.stop_words.drop(
        docs_df, split(lower("stripped"), " "), "all_words"
    )
    docs_df = lexicon.dictionary.keep(docs_df, "all_words", "known_words")
    docs_df = lexicon.dictionary.drop(docs_df, "all_words", "unknown_words")
    return docs_df.withColumns(
        {
            words_col: T.join_words(words_col)
            for words_col in ("all_words", "known_words", "unknown_words")
        }
    )


def with_stems(
    docs_df: DataFrame, text_col: Column | str, lexicon: Lexicon
) -> DataFrame:
    """Add ``stems`` after removing tags, punctuation, digits, stop words and short words.

    Stop words are removed before lowercasing, so capitalised stop words are kept.
    """
    words = T.split_words(
        T.strip_digits(T.punctuation_to_space(T.strip_tags(text_col)))
    )
    docs_df = lexicon.extended_stop_words.drop(docs_df, words, "stems")
    long_words = T.drop_short_words("stems", MIN_STEMMED_WORD_LENGTH)
    return docs_df.withColumn(
        "stems", T.split_at_spaces(stem_text(T.join_words(long_words)))
    )


def compute_content_funnel(
    docs_df: DataFrame, text_col: str, lexicon: Lexicon, group_col: str
) -> DataFrame:
    """Count the documents, tokens and distinct terms remaining after each stage, per ``group_col``.

    Stages with no remaining tokens are omitted. Each token is labelled with the last stage it
    passes, and each document is counted at its token with the highest stage, so a single
    token-level aggregation produces all three counts.
    """
    docs_df = lexicon.tagger.tag_documents(
        docs_df.select(group_col, T.tokenize(text_col).alias("token")), "token"
    )
    docs_df = lexicon.stop_words.look_up(docs_df, "token", "is_stop_word")
    docs_df = lexicon.dictionary.look_up(docs_df, "token", "is_listed")

    def get_last_passed_stage(word: Column) -> Column:
        return (
            when(word["is_stop_word"], 0)
            .when(~is_content_tag(word["tags"]), 1)
            .when(word["is_listed"].isNull(), 2)
            .when(length(word["token"]) < MIN_CONTENT_WORD_LENGTH, 3)
            .otherwise(4)
        )

    words = arrays_zip("token", "tags", "is_stop_word", "is_listed")
    docs_df = docs_df.withColumn("stages", transform(words, get_last_passed_stage))
    docs_df = docs_df.withColumn(
        "survivor", array_position("stages", array_max("stages")) - 1
    )
    stage_counts_df = (
        docs_df.select(
            group_col,
            "stages",
            "survivor",
            posexplode_computed("token").alias("position", "term"),
        )
        .groupBy(group_col, get("stages", "position").alias("last_stage"))
        .agg(
            count_if(col("position") == col("survivor")).alias("n_docs"),
            count("*").alias("n_tokens"),
            count_distinct("term").alias("n_terms"),
        )
    )
    passed_stages = F.slice(lit(list(FUNNEL_STAGES)), 1, col("last_stage") + 1)
    return (
        stage_counts_df.withColumn("stage", explode(passed_stages))
        .groupBy(group_col, "stage")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("n_docs", "n_tokens", "n_terms")
            )
        )
    )


def find_out_of_vocabulary_words(
    docs_df: DataFrame, text_col: Column | str, lexicon: Lexicon
) -> DataFrame:
    """Return ``(word, n, n_docs, other_case)`` for words that fail only the dictionary filter.

    ``other_case`` flags words that appear in the dictionary with different casing.
    """
    long_words = T.drop_short_words(T.tokenize(text_col), MIN_CONTENT_WORD_LENGTH)
    vocabulary_df = term_statistics(docs_df, long_words).withColumnRenamed(
        "term", "word"
    )
    dictionary_df = lexicon.dictionary_entries
    lowercase_df = dictionary_df.select(
        lower("word").alias("word"), lit(True).alias("other_case")
    )
    return (
        lexicon.content_candidates(
            vocabulary_df.join(dictionary_df, "word", "left_anti")
        )
        .join(lowercase_df.distinct(), "word", "left")
        .fillna({"other_case": False})
    )
