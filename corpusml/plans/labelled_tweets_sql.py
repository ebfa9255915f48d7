"""DuckDB SQL equivalents of the labelled-tweet jobs that do not require stemming or hashing."""

from corpusml.plans.text_sql import build_cleaning_ctes

_CLEANED = build_cleaning_ctes("SELECT post_id AS doc, text FROM labelled_tweets")

REMOVE_STOP_WORDS = f"""
    WITH {_CLEANED},
    lists AS (
        SELECT doc,
            coalesce(list(token ORDER BY position) FILTER (NOT is_stop_word), []) AS kept,
            coalesce(list(token ORDER BY position) FILTER (NOT is_stop_word AND is_long), [])
                AS long_words,
            (count(*) FILTER (is_stop_word))::INT AS n_stop_words
        FROM docs LEFT JOIN tokens USING (doc) WHERE text IS NOT NULL GROUP BY doc
    )
    SELECT doc AS post_id, kept, long_words, n_stop_words FROM docs LEFT JOIN lists USING (doc)
"""

POS_TAGS = f"""
    WITH {_CLEANED}
    SELECT doc AS post_id, position::INT AS position, token, word_class AS tag, tag_source, is_content
    FROM tokens
"""

CLEAN_SOCIAL_TEXT = r"""
    WITH texts AS (
        SELECT post_id,
            regexp_replace(regexp_replace(text, 'http[^\s\x0B]+', '', 'g'), '[^a-zA-Z\s\x0B]', '', 'g')
                AS stripped,
            string_split(lower(stripped), ' ') AS pieces
        FROM labelled_tweets WHERE text IS NOT NULL
    ),
    sorted AS (
        SELECT post_id,
            string_agg(piece, ' ' ORDER BY position) FILTER (is_listed) AS known_words,
            string_agg(piece, ' ' ORDER BY position) FILTER (NOT is_listed) AS unknown_words
        FROM (
            SELECT *, piece IN (SELECT word FROM dictionary_words) AS is_listed
            FROM (SELECT post_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS position
                FROM texts)
        )
        WHERE piece NOT IN (SELECT word FROM stop_words WHERE list_name = 'basic')
        GROUP BY post_id
    )
    SELECT post_id, stripped, coalesce(known_words, '') AS known_words,
        coalesce(unknown_words, '') AS unknown_words
    FROM texts LEFT JOIN sorted USING (post_id)
"""

INDEX_LABELS = """
    SELECT post_id, (dense_rank() OVER (ORDER BY n DESC, decoded) - 1)::INT AS label_index, decoded
    FROM (
        SELECT post_id, coalesce(target, '0') AS decoded, count(*) OVER (PARTITION BY decoded) AS n
        FROM labelled_tweets WHERE subset = 'train' AND text IS NOT NULL
    )
"""
