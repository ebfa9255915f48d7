"""Text cleaning and tokenisation. All functions propagate nulls and run in linear time."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    split,
    when,
)

# Unicode whitespace and the four ASCII separator control characters. Java's \s only matches ASCII.
WHITESPACE = r"[\s\x1C-\x1F\x85\p{Z}]"

# Listed individually, these characters compile to a bit set, which Java matches several times faster
# than a union of named classes. The second pattern is only needed for non-ASCII text.
_ASCII_SEPARATORS = (
    re.escape(string.punctuation) + string.digits + r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F"
)
_NON_ASCII_SEPARATOR = r"[\x85-\x{10FFFF}&&[\x85\p{Nd}\p{Z}]]"


def join_fields(*fields: Column | str) -> Column:
    """Concatenate fields with single spaces, returning null if any field is null."""
    parts = [part for field in fields for part in (lit(" "), field)]
    return concat(*parts[1:])


def strip_links(text: Column | str) -> Column:
    """Remove URLs, matched from a lower-case ``http`` up to the next ASCII whitespace."""
    return regexp_replace(text, r"http\S+", "")


def strip_tags(text: Column | str) -> Column:
    """Remove ``<...>`` tags. Entities, script bodies, ``<>`` and an unclosed ``<`` are preserved."""
    # Match an unclosed trailing tag once and restore it, to avoid rescanning from each '<' inside it.
    return regexp_replace(text, r"<[^>]++>|(<[^>]*+\z)", "$1")


def strip_symbols(text: Column | str) -> Column:
    """Remove everything except ASCII letters, digits and whitespace, without inserting spaces."""
    return regexp_replace(text, r"[^a-zA-Z0-9\s]+", "")


def strip_digits(text: Column | str) -> Column:
    """Remove ASCII digits without inserting spaces."""
    return regexp_replace(text, "[0-9]+", "")


def punctuation_to_space(text: Column | str) -> Column:
    """Replace each of the 32 ASCII punctuation characters with a space."""
    return regexp_replace(text, r"\p{Punct}", " ")


def digits_to_space(text: Column | str) -> Column:
    """Replace each run of Unicode decimal digits with a space."""
    return regexp_replace(text, r"\p{Nd}+", " ")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with one space, without trimming."""
    return regexp_replace(text, f"{WHITESPACE}+", " ")


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return regexp_replace(
        text, rf"\A{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z", ""
    )


def replace_double_spaces(text: Column | str) -> Column:
    """Replace each pair of spaces with one space in a single pass, so three or four become two."""
    return replace(text, lit("  "), lit(" "))


def normalize(text: Column | str) -> Column:
    """Lower-case the text, replace punctuation and digits with spaces, trim it and reduce double spaces."""
    return replace_double_spaces(
        trim_whitespace(digits_to_space(lower(punctuation_to_space(text))))
    )


def split_words(text: Column | str) -> Column:
    """Split on whitespace, dropping empty tokens."""
    return split_at_spaces(regexp_replace(text, f"[[^ -~]&&{WHITESPACE}]", " "))


def split_at_spaces(text: Column | str) -> Column:
    """Split on the space character only, dropping empty tokens."""
    return array_remove(split(text, " "), "")


def tokenize(text: Column | str) -> Column:
    """Split text into lower-case tokens on ASCII punctuation, digits and whitespace."""
    has_non_ascii = octet_length(text) > length(text)
    text = coalesce(
        when(has_non_ascii, regexp_replace(text, _NON_ASCII_SEPARATOR, " ")), text
    )
    space_delimited = regexp_replace(
        text, f"[{_ASCII_SEPARATORS}][{_ASCII_SEPARATORS} ]*", " "
    )
    return split_at_spaces(lower(space_delimited))


def drop_short_words(words: Column | str, min_length: int) -> Column:
    """Drop words shorter than ``min_length`` code points, preserving order."""
    return F.filter(words, lambda word: length(word) >= min_length)


def join_words(words: Column | str) -> Column:
    return array_join(words, " ")
