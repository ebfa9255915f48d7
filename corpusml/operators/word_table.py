"""Matching document tokens against a word lookup table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    find_in_set,
    get,
    ifnull,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from corpusml.functions.arrays import nested_literal
from corpusml.operators.joins import LookupJoin
from corpusml.sources.storage import materialize

MAX_INLINE_WORDS = 300_000
MAX_INLINE_WORD_BYTES = 2_000
MAX_INLINE_BYTES = 16 * 2**20


class WordTable:
    """A lookup table of distinct words with optional non-null values, matched against word arrays.

    A table within the inline limits is embedded in the query plan as a literal, so lookups run
    within each row: nothing is exploded or shuffled, and frequent words cannot cause
    skew. A larger table is joined to the exploded words instead, with the same results.

    All methods preserve word order and duplicates, and return null for a null array.
    """

    def __init__(
        self,
        entries: DataFrame,
        word: str = "word",
        value: Column | None = None,
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        value = lit(True) if value is None else value
        self._entries = entries.select(col(word).alias("word"), value.alias("value"))
        self._max_inline_words = max_inline_words

    def look_up(
        self, docs: DataFrame, words: Column | str, output_col: str
    ) -> DataFrame:
        """Add an array with the value of each word, or null for words not in the table."""
        if self._inline is None:
            return self._join(docs, words, output_col, col("_matches.value"))
        return docs.withColumn(output_col, transform(words, self._inline.value_of))

    def look_up_ending(
        self, docs: DataFrame, words: Column | str, output_col: str
    ) -> DataFrame:
        """Add an array with the value of each word's longest matching suffix, or null if none matches."""
        if self._inline is not None:
            return docs.withColumn(
                output_col, transform(words, self._inline.value_of_ending)
            )

        def extract_suffixes(length: int) -> Column:
            return transform(words, lambda word: _word_suffix(word, length))

        docs = docs.withColumn("_longest", array_repeat(lit(None), array_size(words)))
        for (length,) in sorted(
            self._entries.select(F.length("word")).distinct().collect()
        ):
            docs = self.look_up(docs, extract_suffixes(length), "_longer")
            docs = docs.withColumn(
                "_longest", zip_with("_longer", "_longest", ifnull)
            ).drop("_longer")
        return docs.withColumnRenamed("_longest", output_col)

    def keep(
        self,
        docs: DataFrame,
        words: Column | str,
        output_col: str,
        any_into: str | None = None,
    ) -> DataFrame:
        """Add an array of the words found in the table and, as ``any_into``, an optional any-match flag.

        The flag short-circuits on the first match, so it is cheap when the array is unused.
        """
        if self._inline is None:
            matched_df = self._join(docs, words, output_col, _matched_words(isnotnull))
            return (
                matched_df.withColumn(any_into, array_size(output_col) > 0)
                if any_into
                else matched_df
            )
        flag_cols = {any_into: exists(words, self._inline.holds)} if any_into else {}
        return docs.withColumns(
            {output_col: F.filter(words, self._inline.holds), **flag_cols}
        )

    def drop(self, docs: DataFrame, words: Column | str, output_col: str) -> DataFrame:
        """Add an array of the words not found in the table."""
        if self._inline is None:
            return self._join(docs, words, output_col, _matched_words(isnull))
        return docs.withColumn(
            output_col, F.filter(words, lambda word: ~self._inline.holds(word))
        )

    @cached_property
    def _inline(self) -> _InlineHashTable | None:
        """The table as a literal, or None if it is too large. The limits also bound the data collected here."""
        bounded_word = when(octet_length("word") <= MAX_INLINE_WORD_BYTES, col("word"))
        probe_df = self._entries.select(
            bounded_word.alias("word"), F.hash("word"), "value"
        )
        arrow_table = probe_df.limit(self._max_inline_words + 1).toArrow()
        is_complete = (
            len(arrow_table) <= self._max_inline_words
            and not arrow_table["word"].null_count
        )
        if not is_complete or arrow_table.nbytes > MAX_INLINE_BYTES:
            return None
        value_type = self._entries.schema["value"].dataType.simpleString()
        return _InlineHashTable(
            *(column.to_pylist() for column in arrow_table.columns), value_type
        )

    @cached_property
    def _lookup_join(self) -> LookupJoin:
        return LookupJoin(materialize(self._entries), "word")

    def _join(
        self, docs: DataFrame, words: Column | str, output_col: str, output_expr: Column
    ) -> DataFrame:
        """Add ``output_expr``, evaluated over ``_matches``, which holds each row's words and joined values."""
        # Materialize so that the generated row IDs cannot change when a task is retried.
        indexed_df = materialize(
            docs.withColumns(
                {"_row": monotonically_increasing_id(), "_sought": concat(words)}
            )
        )
        tokens_df = indexed_df.select(
            "_row", posexplode("_sought").alias("position", "word")
        )
        sorted_matches = sort_array(collect_list(struct("position", "word", "value")))
        matches_df = (
            self._lookup_join.attach(tokens_df, "word")
            .groupBy("_row")
            .agg(sorted_matches.alias("_found"))
        )
        matches_expr = when(col("_sought").isNotNull(), coalesce("_found", array()))
        return (
            indexed_df.join(matches_df, "_row", "left")
            .withColumn("_matches", matches_expr)
            .withColumn(output_col, output_expr)
            .drop("_row", "_sought", "_found", "_matches")
        )


class _InlineHashTable:
    """A hash table built from two array literals, because Spark map lookups are linear scans.

    Each bucket stores its few words as one comma-separated string for ``find_in_set``. Small tables
    can afford a low load factor, so most lookups short-circuit on an empty bucket. If any word
    contains a comma, all words are hex-encoded for comparison.
    """

    def __init__(
        self,
        words: Sequence[str],
        hashes: Sequence[int],
        values: Sequence,
        value_type: str,
    ):
        self._lengths = sorted(set(map(len, words)), reverse=True)
        self._n_buckets = (
            2 ** max(len(words) // 4, min(4 * len(words), 2048)).bit_length()
        )
        self._in_hex = any("," in word for word in words)
        self._value_type = value_type

        keys = defaultdict(list)
        self._bucket_values = defaultdict(list)
        for word, word_hash, value in zip(words, hashes, values):
            keys[word_hash % self._n_buckets].append(
                word.encode().hex().upper() if self._in_hex else word
            )
            self._bucket_values[word_hash % self._n_buckets].append(value)
        bucket_strings = [
            ",".join(keys[bucket]) if bucket in keys else None
            for bucket in range(self._n_buckets)
        ]
        self._sets = nested_literal(bucket_strings, "array<string>")

    def holds(self, word: Column) -> Column:
        return coalesce(self._place(word), lit(0)) > 0

    def value_of(self, word: Column) -> Column:
        return get(get(self._values, self._bucket(word)), self._place(word) - 1)

    def value_of_ending(self, word: Column) -> Column:
        suffix_values = (
            self.value_of(_word_suffix(word, length)) for length in self._lengths or [0]
        )
        return when(word.isNotNull(), coalesce(*suffix_values))

    @cached_property
    def _values(self) -> Column:
        values_by_bucket = [
            self._bucket_values.get(bucket) for bucket in range(self._n_buckets)
        ]
        return nested_literal(values_by_bucket, f"array<array<{self._value_type}>>")

    def _bucket(self, word: Column) -> Column:
        return F.hash(word).bitwiseAND(self._n_buckets - 1)

    def _place(self, word: Column) -> Column:
        """Return the word's 1-based position in its bucket, or 0 or null if it is not found."""
        return find_in_set(
            F.hex(word) if self._in_hex else word, get(self._sets, self._bucket(word))
        )


def _word_suffix(word: Column, length: int) -> Column:
    return substring(word, -length, length)


def _matched_words(predicate: Callable[[Column], Column]) -> Column:
    return F.filter("_matches", lambda match: predicate(match["value"]))["word"]
