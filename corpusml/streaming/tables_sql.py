"""DuckDB SQL for the expected output of the incremental jobs once all input has been processed."""

from corpusml.plans import articles_sql, authenticity_sql, corpora_sql
from corpusml.plans.text_sql import TONE_COUNTS, build_idf_sql

STREAM_ARTICLE_TONE = f"""
    WITH {articles_sql.SCORED_CTES}
    SELECT doc AS article_id, source_name, sentiment, tone FROM scored
"""

STREAM_AUTHENTICITY_SCORES = authenticity_sql.AUTHENTICITY_TEST_SCORES

STREAM_HOURLY_TONE = f"""
    WITH {corpora_sql.SCORED}
    SELECT label, created_at::DATE AS day, hour(created_at)::INT AS hour, {TONE_COUNTS}
    FROM scored WHERE created_at IS NOT NULL GROUP BY ALL
"""

STREAM_TERM_IDF = f"""
    WITH {corpora_sql.CLEANED_CTES}
    SELECT term, sum(tf)::BIGINT AS n, count(*) AS df,
        {build_idf_sql("count(*)", "(SELECT count(*) FROM cleaned WHERE label = 0)")} AS idf
    FROM term_counts JOIN docs USING (doc) WHERE label = 0 GROUP BY term
"""

TWEET_TONE_UPSERT = f"""
    WITH {corpora_sql.SCORED}
    SELECT label, tweet_id, likes, sentiment, tone FROM scored
    QUALIFY row_number() OVER (
        PARTITION BY label, tweet_id
        ORDER BY collected_at DESC NULLS LAST, likes DESC NULLS LAST, tweet DESC
    ) = 1
"""
