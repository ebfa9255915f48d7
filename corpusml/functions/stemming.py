"""Porter stemmer (1980), implemented as a chain of substitutions over the whole text.

Each step rewrites every word in one pass and references its input once, so the expression stays
small, supports codegen, and needs neither a vocabulary nor a shuffle. Three standard departures
from the paper apply: words of up to two characters are unchanged, the ``bli`` rule replaces the
``abli`` rule, and ``logi`` becomes ``log``.

The steps run on reversed text. Each suffix then directly follows a space, so rules fail fast on
most words and stem conditions are simple lookaheads.

The input is lower-cased, so upper-case letters can serve as markers: ``Y`` is a consonant y, a
trailing ``K`` protects a word from stemming, and a trailing ``X`` flags it for a follow-up rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    trim,
)

# Step 2: double suffixes and their single-suffix replacements.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}

# Step 3: derivational suffixes and their replacements.
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}

# Step 4: suffixes removed from stems with measure > 1; "ion" is removed only after s or t.
FINAL_SUFFIXES = (
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split()
)

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy ]"

# Conditions matched against the reversed stem. The measure is the number of vowel-consonant sequences.
_HAS_VOWEL = f"{_CONSONANT}*+{_VOWEL}"
_MEASURE_AT_LEAST_1 = f"{_VOWEL}*+{_CONSONANT}++{_VOWEL}"
_MEASURE_AT_LEAST_2 = _MEASURE_AT_LEAST_1 * 2
_SHORT_SYLLABLE = f"[^aeiouywxY ]{_VOWEL}{_CONSONANT}++ "
_DOUBLED_CONSONANT = r"([^aeiouylsz ])(?=\1)|Y(?=y)"


def stem_text(text: Column | str) -> Column:
    """Lower-case the text and stem each space-separated word."""
    padded = concat(lit(" "), lower(text), lit(" "))
    words = reverse(regexp_replace(padded, "([ aeiouy])y", "$1Y"))
    words = _mark_matches(words, "K", "[^ ]{1,2} ")

    words = _strip_inflections(words)
    words = _reduce_suffixes(words, DOUBLE_SUFFIXES)
    words = _reduce_suffixes(words, DERIVATIONAL_SUFFIXES)
    words = _strip_final_suffixes(words)

    unmarked = replace(replace(words, lit("Y"), lit("y")), lit("K"), lit(""))
    return trim(reverse(unmarked))


def _strip_inflections(words: Column) -> Column:
    """Step 1: strip plural, past-tense and participle suffixes, fix up the stem, and replace a final y with i."""
    words = _replace_suffixes(
        words,
        _build_suffix_pattern("es", stem=_build_suffix_pattern("ss", "i")),
        _build_suffix_pattern("s", stem="(?!s)"),
    )
    words = _replace_suffixes(
        words, _build_suffix_pattern("eed", stem=_MEASURE_AT_LEAST_1), to="ee"
    )
    words = _replace_suffixes(
        words,
        _build_suffix_pattern("ed", stem=f"(?!e){_HAS_VOWEL}"),
        _build_suffix_pattern("ing", stem=_HAS_VOWEL),
        to="X",
    )
    words = _replace_suffixes(
        words,
        _build_suffix_pattern(
            "X", stem=f"{_build_suffix_pattern('at', 'bl', 'iz')}|{_SHORT_SYLLABLE}"
        ),
        to="e",
    )
    words = _replace_suffixes(words, f"X(?:{_DOUBLED_CONSONANT})?")
    return _replace_suffixes(
        words, _build_suffix_pattern("y", "Y", stem=_HAS_VOWEL), to="i"
    )


def _reduce_suffixes(words: Column, replacements: Mapping[str, str]) -> Column:
    """Steps 2 and 3: mark matching words with one regex, then rewrite their suffixes with literal replacements."""
    words = _mark_matches(
        words, "X", _build_suffix_pattern(*replacements, stem=_MEASURE_AT_LEAST_1)
    )
    for suffix in sorted(replacements, key=len, reverse=True):
        words = replace(
            words, lit(f" X{suffix[::-1]}"), lit(f" {replacements[suffix][::-1]}")
        )
    return words


def _strip_final_suffixes(words: Column) -> Column:
    """Steps 4 and 5: strip the last suffix and final e from long stems, and reduce a final ll to l."""
    ion_pattern = _build_suffix_pattern("ion", stem=f"(?=[st]){_MEASURE_AT_LEAST_2}")
    words = _replace_suffixes(
        words,
        _build_suffix_pattern(*FINAL_SUFFIXES, stem=_MEASURE_AT_LEAST_2),
        ion_pattern,
    )
    words = _replace_suffixes(
        words,
        _build_suffix_pattern("e", stem=f"(?!{_SHORT_SYLLABLE}){_MEASURE_AT_LEAST_1}"),
    )
    return _replace_suffixes(
        words, _build_suffix_pattern("l", stem=f"(?=l){_MEASURE_AT_LEAST_2}")
    )


def _build_suffix_pattern(*suffixes: str, stem: str = "") -> str:
    """Build a regex for the longest matching suffix. Shorter suffixes are not tried if ``stem`` fails to match."""
    longest_first = sorted(suffixes, key=len, reverse=True)
    return f"(?>{'|'.join(suffix[::-1] for suffix in longest_first)})(?={stem})"


def _replace_suffixes(words: Column, *patterns: str, to: str = "") -> Column:
    return regexp_replace(words, f" (?:{'|'.join(patterns)})", f" {to[::-1]}")


def _mark_matches(words: Column, marker: str, pattern: str) -> Column:
    return _replace_suffixes(words, f"(?={pattern})", to=marker)
