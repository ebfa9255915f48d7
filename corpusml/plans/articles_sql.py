"""DuckDB reference queries for the exactly reproducible article jobs."""

from corpusml.plans.text_sql import (
    TONE_COUNTS,
    build_cleaning_ctes,
    build_idf_sql,
    build_sentiment_ctes,
)

_CLEANED_CTES = build_cleaning_ctes(
    "SELECT article_id AS doc, source_name, title || ' ' || description || ' ' || content AS text "
    "FROM articles"
)
SCORED_CTES = f"{_CLEANED_CTES}, {build_sentiment_ctes('scored', 'tokens')}"

_TF_IDF_CTES = f"""{_CLEANED_CTES},
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY n DESC, term) - 1)::INT AS term_index, n, n_docs
        FROM (SELECT term, sum(tf)::BIGINT AS n, count(*) AS n_docs FROM term_counts GROUP BY term)
        QUALIFY term_index < 262144
    ),
    weighted AS (
        SELECT doc AS article_id, term, tf::INT AS tf, n_docs AS df,
            tf * {build_idf_sql("n_docs", "(SELECT count(*) FROM cleaned)")} AS weight
        FROM term_counts JOIN vocabulary USING (term)
    )"""

CLEAN_CONTENT_WORDS = f"""
    WITH {_CLEANED_CTES}
    SELECT doc AS article_id, content_words, n_words::INT AS n_words FROM cleaned
"""

ARTICLE_SENTIMENT = (
    f"WITH {SCORED_CTES} SELECT doc AS article_id, sentiment, tone FROM scored"
)

SOURCE_TONE = f"""
    WITH {SCORED_CTES}
    SELECT docs.source_name, count(*) AS n_articles, {TONE_COUNTS},
        count(*) FILTER (tone IS NULL) AS n_unscored, avg(sentiment) AS mean_sentiment
    FROM docs LEFT JOIN scored USING (doc)
    GROUP BY ALL
"""

SENTIMENT_DRIVERS = f"""
    WITH {SCORED_CTES}
    SELECT token AS word, count(*) AS n, count(*) FILTER (is_modified) AS n_modified,
        count(*) FILTER (is_negated) AS n_negated, sum(score)::DECIMAL(28, 7) AS total_score
    FROM scored_scores SEMI JOIN cleaned USING (doc)
    GROUP BY token
"""

ARTICLE_VOCABULARY = f"WITH {_TF_IDF_CTES} SELECT * FROM vocabulary"

TF_IDF = f"WITH {_TF_IDF_CTES} SELECT * FROM weighted"

ARTICLE_KEYWORDS = f"""
    WITH {_TF_IDF_CTES}
    SELECT article_id,
        (row_number() OVER (PARTITION BY article_id ORDER BY round(weight, 9) DESC, term))::INT AS rank,
        term, weight
    FROM weighted
    WHERE weight > 0
    QUALIFY rank <= 5
"""
