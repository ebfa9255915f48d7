"""DuckDB SQL equivalents of the ingestion jobs that do not parse CSV."""

from corpusml.plans.text_sql import WHITESPACE, build_tokenize_sql


def _build_profile_query(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS n_null, count(*) FILTER (length({column}) = 0) AS n_empty,
        max(length({column}))::INT AS max_length
    FROM {table}
    """


INPUT_PROFILE = "UNION ALL".join(
    [
        _build_profile_query("articles", "title"),
        _build_profile_query("articles", "description"),
        _build_profile_query("articles", "content"),
        _build_profile_query("authenticity_texts", "text"),
        _build_profile_query("labelled_tweets", "text"),
        _build_profile_query("tweets_a", "tweet"),
        _build_profile_query("tweets_b", "tweet"),
    ]
)

CLASS_DISTRIBUTION = """
    SELECT table_name, target, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
    FROM (
        SELECT 'authenticity_texts' AS table_name, subset, target FROM authenticity_texts
        UNION ALL SELECT 'labelled_tweets', subset, target FROM labelled_tweets
    )
    WHERE subset = 'train'
    GROUP BY table_name, target
"""

STRIP_MARKUP = f"""
    SELECT page_id,
        regexp_replace(regexp_replace(html, '<[^>]+>', '', 'g'), '[{WHITESPACE}]+', ' ', 'g') AS plain
    FROM pages
"""

CORPUS_WORD_LIST = f"""
    SELECT lang, word, count(DISTINCT doc_id) AS n_docs
    FROM (SELECT doc_id, lang, unnest({build_tokenize_sql("text")}) AS word FROM documents)
    GROUP BY ALL
    HAVING n_docs >= 3
"""
