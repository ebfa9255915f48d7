"""DuckDB SQL fragments for tokenization, cleaning and sentiment scoring, shared by the ``*_sql`` modules.

Unlike the Spark jobs, they use joins and window functions over one row per token, so the two
implementations are unlikely to share a bug.
"""

WHITESPACE = r"\s\x0B\x1C-\x1F\x85\p{Z}"


def build_tokenize_sql(text_expr: str) -> str:
    normalized_expr = (
        rf"regexp_replace({text_expr}, '[[:punct:]\p{{Nd}}{WHITESPACE}]', ' ', 'g')"
    )
    return f"list_filter(string_split(lower({normalized_expr}), ' '), lambda token: token <> '')"


def build_idf_sql(doc_freq: str, n_docs: str) -> str:
    return f"CASE WHEN {doc_freq} < 3 THEN 0 ELSE ln(({n_docs} + 1) / ({doc_freq} + 1)) END"


def build_cleaning_ctes(documents_query: str) -> str:
    """Build the text cleaning CTEs over a query that returns ``doc`` (a unique key) and ``text``.

    ``tokens`` holds every token with a flag for each filter, ``content`` holds the content words, and
    ``cleaned`` holds the documents with at least one content word.
    """
    return f"""
    docs AS MATERIALIZED ({documents_query}),
    plain_tokens AS (
        SELECT doc, unnest(words) AS token, generate_subscripts(words, 1) - 1 AS position
        FROM (SELECT doc, {build_tokenize_sql("text")} AS words FROM docs)
    ),
    listed_tags AS (SELECT word AS token, first(tag ORDER BY n DESC, tag) AS tag FROM word_tags GROUP BY 1),
    ending_tags AS (
        SELECT token, arg_max(tag, length(suffix)) AS tag
        FROM (SELECT DISTINCT token FROM plain_tokens) JOIN suffix_tags ON ends_with(token, suffix)
        GROUP BY token
    ),
    tokens AS (
        SELECT doc, position, token,
            coalesce(l.tag, e.tag, 'NN') AS word_class,
            CASE WHEN l.tag IS NOT NULL THEN 'word' WHEN e.tag IS NOT NULL THEN 'suffix'
                ELSE 'default' END AS tag_source,
            left(word_class, 1) IN ('N', 'J', 'V') AS is_content,
            token IN (SELECT word FROM stop_words WHERE list_name = 'basic') AS is_stop_word,
            token IN (SELECT word FROM dictionary_words) AS is_listed,
            length(token) >= 4 AS is_long
        FROM plain_tokens LEFT JOIN listed_tags l USING (token) LEFT JOIN ending_tags e USING (token)
    ),
    content AS (SELECT * FROM tokens WHERE is_content AND NOT is_stop_word AND is_listed AND is_long),
    cleaned AS (
        SELECT * FROM docs JOIN (
            SELECT doc, string_agg(token, ' ' ORDER BY position) AS content_words, count(*) AS n_words
            FROM content GROUP BY doc
        ) USING (doc)
    ),
    term_counts AS (SELECT doc, token AS term, count(*) AS tf FROM content GROUP BY ALL)"""


def build_sentiment_ctes(name: str, tokens_table: str) -> str:
    """Build the CTEs ``<name>_scores`` (per opinion word in ``tokens_table``) and ``<name>`` (per cleaned document)."""
    return f"""
    {name}_scores AS (
        SELECT doc, token, factor IS NOT NULL AS is_modified, is_negated,
            greatest(least(polarity::DECIMAL(12, 3) * coalesce(factor, 1), 1), -1)
                * CASE WHEN is_negated THEN -0.5 ELSE 1.0 END AS score
        FROM (
            SELECT doc, token, polarity, lag(intensity) OVER text_order AS factor,
                coalesce(lag(negator) OVER text_order, false)
                    OR (factor IS NOT NULL AND coalesce(lag(negator, 2) OVER text_order, false))
                    AS is_negated
            FROM {tokens_table} LEFT JOIN sentiment_words ON token = word
            WINDOW text_order AS (PARTITION BY doc ORDER BY position)
        )
        WHERE polarity IS NOT NULL
    ),
    {name} AS (
        SELECT cleaned.*, coalesce(total::DOUBLE / n, 0)::FLOAT AS sentiment,
            CASE WHEN total >= 0.1 * n THEN 'positive' WHEN total <= -0.1 * n THEN 'negative'
                ELSE 'neutral' END AS tone
        FROM cleaned LEFT JOIN (
            SELECT doc, sum(score) AS total, count(*) AS n FROM {name}_scores GROUP BY doc
        ) USING (doc)
    )"""


TONE_COUNTS = """
    count(*) FILTER (tone = 'positive') AS n_positive,
    count(*) FILTER (tone = 'neutral') AS n_neutral,
    count(*) FILTER (tone = 'negative') AS n_negative"""
