from collections import Counter
from itertools import product

from corpusml.functions.stemming import (
    DERIVATIONAL_SUFFIXES,
    DOUBLE_SUFFIXES,
    FINAL_SUFFIXES,
    stem_text,
)
from corpusml.plans import labelled_tweets
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import read_rows, create_df

# Word and final stem pairs: examples from Porter's paper, plus cases for the algorithm's three amendments.
KNOWN_STEMS = """
    caresses caress  ponies poni  ties ti  cats cat  feed feed  agreed agre  plastered plaster  bled bled
    motoring motor  sing sing  conflated conflat  troubled troubl  sized size  hopping hop  falling fall
    hissing hiss  fizzed fizz  failing fail  filing file  happy happi  sky sky  relational relat
    conditional condit  rational ration  valenci valenc  hesitanci hesit  digitizer digit
    conformabli conform  radicalli radic  differentli differ  vileli vile  analogousli analog
    vietnamization vietnam  predication predic  operator oper  feudalism feudal  decisiveness decis
    hopefulness hope  callousness callous  formaliti formal  sensitiviti sensit  sensibiliti sensibl
    triplicate triplic  formative form  formalize formal  electriciti electr  electrical electr
    goodness good  revival reviv  allowance allow  inference infer  airliner airlin  gyroscopic gyroscop
    adjustable adjust  defensible defens  irritant irrit  replacement replac  adjustment adjust
    dependent depend  adoption adopt  homologou homolog  communism commun  activate activ
    angulariti angular  effective effect  bowdlerize bowdler  probate probat  rate rate  cease ceas
    controll control  roll roll  generalizations gener  oscillators oscil  agreement agreement
    as as  possibly possibl  archaeology archaeolog
""".split()


def stem_all(spark, words):
    return (
        create_df(spark, "text string", (" ".join(words),))
        .select(stem_text("text"))
        .first()[0]
        .split(" ")
    )


def test_known_stems(spark):
    assert stem_all(spark, KNOWN_STEMS[::2]) == KNOWN_STEMS[1::2]


def test_suffix_combinations_match_reference_stemmer(spark):
    roots = [
        "",
        "b",
        "a",
        "y",
        "ay",
        "by",
        "byy",
        "tr",
        "hop",
        "hopp",
        "box",
        "eat",
        "oper",
        "contr\u00f6ll",
    ]
    inner_suffixes = [
        "",
        "ion",
        "sion",
        "at",
        "bl",
        "iz",
        *DOUBLE_SUFFIXES,
        *DERIVATIONAL_SUFFIXES,
        *FINAL_SUFFIXES,
    ]
    outer_suffixes = [
        "",
        "s",
        "es",
        "ies",
        "sses",
        "ed",
        "eed",
        "ing",
        "ings",
        "y",
        "ly",
        "e",
        "l",
        "ness",
        "al",
    ]
    words = [
        word
        for word in map("".join, product(roots, inner_suffixes, outer_suffixes))
        if word
    ]
    assert stem_all(spark, words) == list(map(brute_force.stem, words))


def test_all_short_words_match_reference_stemmer(spark):
    words = [
        "".join(chars)
        for n in range(1, 6)
        for chars in product("aeysdl\U0001f525", repeat=n)
    ]
    assert stem_all(spark, words) == list(map(brute_force.stem, words))


def test_handles_null_empty_and_uppercase_text(spark):
    texts_df = create_df(spark, "text string", (None,), ("",), ("KAYAKS BoXing",))
    assert_rows_equal(
        texts_df.select(stem_text("text")), [(None,), ("",), ("kayak box",)]
    )


def test_stem_vocabulary(spark, odd_data):
    texts = [text for *_, text, _ in read_rows(odd_data, "labelled_tweets") if text]
    counts = Counter(token for text in texts for token in brute_force.tokens(text))
    expected = [(word, brute_force.stem(word), n) for word, n in counts.items()]
    assert_rows_equal(labelled_tweets.stem_vocabulary(spark, odd_data), expected)


def test_clean_stemmed_text(spark, odd_data):
    stop_words = {
        word for word, name in read_rows(odd_data, "stop_words") if name == "extended"
    }
    stems = {
        post_id: brute_force.stems(text, stop_words)
        for post_id, *_, text, _ in read_rows(odd_data, "labelled_tweets")
        if text is not None
    }
    expected = [
        (post_id, " ".join(words), len(words)) for post_id, words in stems.items()
    ]
    assert_rows_equal(labelled_tweets.clean_stemmed_text(spark, odd_data), expected)
