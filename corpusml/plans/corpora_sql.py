"""DuckDB SQL equivalents of the tweet corpus jobs that produce exact results."""

from corpusml.plans.text_sql import (
    TONE_COUNTS,
    build_cleaning_ctes,
    build_sentiment_ctes,
)

_TWEETS = """
    (SELECT 0 AS label, * FROM tweets_a UNION ALL SELECT 1, * FROM tweets_b) WHERE tweet IS NOT NULL
"""
CLEANED_CTES = build_cleaning_ctes(
    f"SELECT row_number() OVER () AS doc, tweet AS text, * FROM {_TWEETS}"
)
SCORED = f"{CLEANED_CTES}, {build_sentiment_ctes('scored', 'content')}"

UNION_CORPORA = f"SELECT label, tweet_id, tweet FROM {_TWEETS}"

CORPUS_TONE = (
    f"WITH {SCORED} SELECT label, tweet_id, content_words, sentiment, tone FROM scored"
)

DAILY_CORPUS_TONE = f"""
    WITH {SCORED}
    SELECT label, created_at::DATE AS day, {TONE_COUNTS}, avg(sentiment) AS mean_sentiment
    FROM scored GROUP BY ALL
"""

USER_TONE = f"""
    WITH {SCORED}
    SELECT user_id, count(*) FILTER (label = 0) AS n_a, count(*) FILTER (label = 1) AS n_b,
        sum(leaning) FILTER (label = 0) / n_a AS net_a, sum(leaning) FILTER (label = 1) / n_b AS net_b
    FROM (SELECT *, (tone = 'positive')::INT - (tone = 'negative')::INT AS leaning FROM scored)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
"""

TONE_SHIFT = f"""
    WITH {SCORED}, {build_sentiment_ctes("whole", "tokens")}
    SELECT scored.label, whole.tone AS full_tone, scored.tone AS content_tone, count(*) AS n
    FROM scored JOIN whole USING (doc) GROUP BY ALL
"""

DISTINCTIVE_TERMS = f"""
    WITH {CLEANED_CTES}
    SELECT *, ln(((n_b + 1) / sum(n_b + 1) OVER ()) / ((n_a + 1) / sum(n_a + 1) OVER ())) AS log_ratio
    FROM (
        SELECT token AS term, count(*) FILTER (label = 0) AS n_a, count(*) FILTER (label = 1) AS n_b
        FROM content JOIN docs USING (doc) GROUP BY token
    )
"""

CLEANING_FUNNEL = f"""
    WITH {CLEANED_CTES},
    survivors AS (
        SELECT 'tokens' AS stage, * FROM tokens
        UNION ALL SELECT 'stop_words', * FROM tokens WHERE NOT is_stop_word
        UNION ALL SELECT 'word_class', * FROM tokens WHERE NOT is_stop_word AND is_content
        UNION ALL SELECT 'dictionary', * FROM tokens WHERE NOT is_stop_word AND is_content AND is_listed
        UNION ALL SELECT 'length', * FROM content
    ),
    stages AS (
        SELECT label, unnest(['tokens', 'stop_words', 'word_class', 'dictionary', 'length']) AS stage
        FROM (VALUES (0), (1)) corpora (label)
    )
    SELECT label, stage, count(DISTINCT doc) AS n_tweets, count(token) AS n_tokens,
        count(DISTINCT token) AS n_terms
    FROM stages LEFT JOIN (survivors JOIN docs USING (doc)) USING (label, stage)
    GROUP BY ALL
"""

DICTIONARY_GAPS = f"""
    WITH {CLEANED_CTES}
    SELECT token AS word, count(*) AS n, count(DISTINCT doc) AS n_tweets,
        token IN (SELECT lower(d.word) FROM dictionary_words d) AS other_case
    FROM tokens WHERE is_content AND NOT is_stop_word AND is_long AND NOT is_listed
    GROUP BY token
"""
