"""Tests for text cleaning, POS tagging and sentiment scoring against hand-computed results."""

import pytest

from corpusml.functions.text import tokenize
from corpusml.operators.cleaning import (
    filter_content_documents,
    with_social_words,
    with_stems,
)
from corpusml.operators.sentiment import with_sentiment
from corpusml.operators.tagging import Tagger
from corpusml.plans import corpora
from corpusml.sources.schemas import SCHEMAS
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import read_rows, create_df


def create_text_df(spark, *texts):
    return create_df(spark, "text string", *zip(texts))


def test_content_words_pass_all_four_filters(spark, lexicon):
    docs_df = create_text_df(
        spark,
        "The FIRE, very good fire: cat Paris quickly kindly above smoke",
        "the cat",
        "",
        None,
    )
    cleaned_df = filter_content_documents(docs_df, "text", lexicon)
    assert_rows_equal(
        cleaned_df.select("words"), [(["fire", "good", "fire", "kindly"],)]
    )


def test_social_cleaning_preserves_empty_tokens(spark, lexicon):
    cleaned_df = with_social_words(
        create_text_df(spark, "The  F1ire http://a.example xqz\ncat", "the"),
        "text",
        lexicon,
    )
    expected = [
        ("The  Fire  xqz\ncat", " fire  xqz\ncat", "fire", "  xqz\ncat"),
        ("the", "", "", ""),
    ]
    assert_rows_equal(cleaned_df.drop("text"), expected)


def test_stemming_stop_word_filter_is_case_sensitive(spark, lexicon):
    cleaned_df = with_stems(
        create_text_df(spark, "The <b>pon1ies</b> of the hopping-cats", "of"),
        "text",
        lexicon,
    )
    assert_rows_equal(
        cleaned_df.select("stems"), [(["the", "poni", "hop", "cat"],), ([],)]
    )


def test_tagger_falls_back_from_word_lookup_to_longest_suffix(spark, lexicon):
    expected = [
        ("above", "IN", "word"),
        ("good", "JJ", "word"),
        ("kindly", "JJ", "suffix"),
        ("ly", "RB", "suffix"),
        ("y", "NN", "default"),
    ]
    docs_df = create_df(
        spark, "tokens array<string>", ([token for token, *_ in expected],)
    )
    assert (
        list(zip(*lexicon.tagger.tag_documents(docs_df, "tokens").first())) == expected
    )


def test_sentiment_rules(spark, lexicon):
    expected = {
        "good": (0.7, "positive"),
        "Not. GOOD": (-0.35, "negative"),
        "very good": (0.91, "positive"),
        "very best": (1.0, "positive"),
        "not very best": (-0.5, "negative"),
        "not not good": (-0.35, "negative"),
        "not a good": (0.7, "positive"),
        "fine dull": (0.1, "positive"),
        "dull": (-0.1, "negative"),
        "dull plain": (-0.05, "neutral"),
        "table": (0.0, "neutral"),
        None: (None, None),
    }
    scored_rows = with_sentiment(
        create_text_df(spark, *expected), tokenize("text"), lexicon.opinions
    ).collect()
    assert {
        text: (pytest.approx(score), tone) for text, score, tone in scored_rows
    } == expected


def test_tagger_disambiguates_words_by_context(spark):
    tag_counts = [
        ("the", "DT", 9),
        ("we", "PRP", 9),
        ("cat", "NN", 9),
        ("eat", "VB", 9),
    ]
    tag_counts += [("fish", "NN", 6), ("fish", "VB", 4)]
    tagger = Tagger(
        create_df(spark, SCHEMAS["word_tags"], *tag_counts),
        create_df(spark, SCHEMAS["suffix_tags"]),
    )
    docs_df = create_text_df(
        spark, *["the cat", "we eat"] * 10, "we fish", "the fish", "fish", "xqz fish"
    )
    tagged_rows = tagger.tag_in_context(
        docs_df.withColumn("tokens", tokenize("text")), "tokens"
    ).collect()
    assert_rows_equal(
        [
            (row.text, row.usual_tags[-1], row.tags[-1])
            for row in tagged_rows
            if "fish" in row.text
        ],
        [
            ("we fish", "NN", "VB"),
            ("the fish", "NN", "NN"),
            ("fish", "NN", "NN"),
            ("xqz fish", "NN", "NN"),
        ],
    )


def test_contextual_tagging_assigns_valid_tag_to_every_token(spark, odd_data):
    tagged_rows = corpora.pos_tags_in_context(spark, odd_data).collect()
    expected = [
        (corpus, tweet_id, position, token)
        for corpus, table_name in corpora.CORPORA.items()
        for tweet_id, _, _, tweet, *_ in read_rows(odd_data, table_name)
        for position, token in enumerate(brute_force.tokens(tweet or ""))
    ]
    assert_rows_equal([row[:4] for row in tagged_rows], expected)

    known_word_tags = {(word, tag) for word, tag, _ in read_rows(odd_data, "word_tags")}
    changed_word_tags = {
        (row.token, row.tag) for row in tagged_rows if row.tag != row.usual_tag
    }
    assert changed_word_tags and changed_word_tags <= known_word_tags
    stop_words = {
        word
        for word, list_name in read_rows(odd_data, "stop_words")
        if list_name == "basic"
    }
    assert all(
        row.is_kept == (row.tag[0] in "NJV" and row.token not in stop_words)
        for row in tagged_rows
    )
