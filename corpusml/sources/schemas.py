"""Schemas of the input tables."""

# Timestamps are timezone-naive UTC, so results do not depend on the session time zone.
_TWEET_SCHEMA = (
    "tweet_id bigint, user_id bigint, created_at timestamp_ntz, tweet string, likes bigint, "
    "collected_at timestamp_ntz"
)

# Tables that scale with data volume. The first column of each is its ID.
DATA_TABLE_SCHEMAS = {
    "articles": (
        "article_id bigint, source_name string, published_at timestamp_ntz, url string, "
        "title string, description string, content string"
    ),
    "authenticity_texts": "text_id bigint, subset string, text string, target string",
    "labelled_tweets": (
        "post_id bigint, subset string, keyword string, place string, text string, target string"
    ),
    "tweets_a": _TWEET_SCHEMA,
    "tweets_b": _TWEET_SCHEMA,
    "tweet_files": "file_id bigint, file_name string, body string",
    "signals": "reading_id bigint, sensor_id bigint, x double, y double, z double, class int",
    "documents": "doc_id bigint, text string, lang string",
    "pages": "page_id bigint, url string, html string",
}

WORD_LIST_SCHEMAS = {
    "stop_words": "word string, list_name string",
    "dictionary_words": "word string",
    "word_tags": "word string, tag string, n bigint",
    "suffix_tags": "suffix string, tag string",
    "sentiment_words": "word string, polarity decimal(4,3), intensity decimal(4,3), negator boolean",
}

SCHEMAS = {**DATA_TABLE_SCHEMAS, **WORD_LIST_SCHEMAS}

# Tables that may be exported as separate training and test files.
SPLIT_TABLES = ("authenticity_texts", "labelled_tweets")
SUBSETS = ("train", "test")

# Metadata columns that default to null when missing from an export.
OPTIONAL_COLUMNS = frozenset(
    "source_name published_at url keyword place user_id created_at likes collected_at sensor_id lang".split()
)
