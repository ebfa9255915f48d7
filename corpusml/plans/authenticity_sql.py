"""DuckDB reference queries for the exactly reproducible authenticity jobs."""

from corpusml.plans.text_sql import (
    WHITESPACE,
    build_cleaning_ctes,
    build_idf_sql,
    build_tokenize_sql,
)

_CLEANED_CTES = build_cleaning_ctes(
    "SELECT text_id AS doc, subset, text FROM authenticity_texts"
)

WORD_TOKENS = (
    f"SELECT text_id, {build_tokenize_sql('text')} AS tokens FROM authenticity_texts"
)

NORMALIZE_TEXT = rf"""
    SELECT text_id,
        replace(regexp_replace(spaced, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g'), '  ', ' ')
            AS normalized
    FROM (
        SELECT text_id,
            regexp_replace(lower(regexp_replace(text, '[[:punct:]]', ' ', 'g')), '\p{{Nd}}+', ' ', 'g')
                AS spaced
        FROM authenticity_texts WHERE text IS NOT NULL
    )
"""

STATEMENT_CLEANING_STAGES = f"""
    WITH {_CLEANED_CTES}
    SELECT text_id, docs.text,
        lower(regexp_replace(docs.text, '[[:punct:]]', ' ', 'g')) AS without_punctuation,
        normalized AS without_digits, content_words
    FROM docs JOIN ({NORMALIZE_TEXT}) ON doc = text_id LEFT JOIN cleaned USING (doc)
"""

PREPARE_LABELS = r"""
    SELECT text_id,
        CASE WHEN target IS NULL THEN 1
            ELSE try_cast(regexp_extract(target, '^[\s\x0B]*([+-]?[0-9]+)[\s\x0B]*$', 1) AS INT)
        END AS label,
        target IS NULL AS was_filled,
        coalesce(label IN (0, 1), false) AS usable
    FROM authenticity_texts WHERE subset = 'train'
"""

COUNT_VECTORS = f"""
    WITH {_CLEANED_CTES},
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INT AS term_index
        FROM term_counts JOIN docs USING (doc) WHERE subset = 'train'
        GROUP BY term
        QUALIFY term_index < 262144
    ),
    vectors AS (
        SELECT doc, list(term_index ORDER BY term_index) AS indices,
            list(tf::INT ORDER BY term_index) AS counts
        FROM term_counts JOIN vocabulary USING (term) GROUP BY doc
    )
    SELECT doc AS text_id, (SELECT count(*)::INT FROM vocabulary) AS size,
        coalesce(indices, []) AS indices, coalesce(counts, []) AS counts
    FROM docs LEFT JOIN vectors USING (doc) WHERE subset = 'test'
"""


def _build_naive_bayes_ctes(train_predicate: str) -> str:
    """Build CTEs that fit ``model`` on labelled rows matching the predicate and score all documents in ``margins``."""
    return f"""{_CLEANED_CTES},
    labelled AS (
        SELECT doc, label, {train_predicate} AS trains
        FROM cleaned JOIN ({PREPARE_LABELS}) ON doc = text_id WHERE usable
    ),
    train AS (SELECT * FROM labelled WHERE trains),
    vocabulary AS (
        SELECT term, {build_idf_sql("count(*)", "(SELECT count(*) FROM train)")} AS idf
        FROM term_counts JOIN train USING (doc)
        GROUP BY term
        HAVING count(*) >= 3 AND (SELECT count(DISTINCT label) FROM train) = 2
    ),
    priors AS (
        SELECT label, ln((count(*) + 1) / (sum(count(*)) OVER () + 2)) AS log_prior
        FROM train GROUP BY label
    ),
    class_weights AS (
        SELECT label, term, idf, coalesce(n, 0) * idf AS weight
        FROM (SELECT *, unnest([0, 1]) AS label FROM vocabulary)
        LEFT JOIN (
            SELECT label, term, sum(tf) AS n FROM term_counts JOIN train USING (doc) GROUP BY ALL
        ) USING (label, term)
    ),
    model AS (
        SELECT label, term, idf, log_prior, 2 * label - 1 AS sign,
            ln((weight + 1) / sum(weight + 1) OVER (PARTITION BY label)) AS log_likelihood
        FROM class_weights JOIN priors USING (label)
    ),
    margins AS (
        SELECT doc, subset,
            (SELECT sum(sign * log_prior) FROM (SELECT DISTINCT sign, log_prior FROM model))
                + coalesce(evidence, 0) AS margin
        FROM docs LEFT JOIN (
            SELECT doc, sum(sign * tf * idf * log_likelihood) AS evidence
            FROM term_counts JOIN model USING (term) GROUP BY doc
        ) USING (doc)
    )"""


NAIVE_BAYES_WEIGHTS = f"""
    WITH {_build_naive_bayes_ctes("true")}
    SELECT label, term, log_likelihood, log_prior FROM model
"""

AUTHENTICITY_TEST_SCORES = f"""
    WITH {_build_naive_bayes_ctes("true")}
    SELECT doc AS text_id, margin, (margin > 0)::INT AS prediction
    FROM margins WHERE subset = 'test'
"""

NAIVE_BAYES_KEYED_HOLDOUT = f"""
    WITH {_build_naive_bayes_ctes("('0x' || left(md5('split:100:' || doc), 8))::BIGINT % 10000 < 8000")},
    valid AS (
        SELECT label, (margin > 0)::INT AS prediction,
            rank() OVER (ORDER BY round(margin, 6))
                + (count(*) OVER (PARTITION BY round(margin, 6)) - 1) / 2 AS mid_rank
        FROM labelled JOIN margins USING (doc) WHERE NOT trains
    ),
    totals AS (
        SELECT (SELECT max(1) FROM model) AS if_fitted,
            count(*) FILTER (label = 1) AS n_positive,
            count(*) FILTER (label = 0) AS n_negative,
            sum(mid_rank) FILTER (label = 1) AS rank_sum,
            count(*) FILTER (prediction = 1 AND label = 1) AS hits,
            count(*) FILTER (prediction = 1 AND label = 0) AS false_alarms
        FROM valid
    )
    SELECT if_fitted * (rank_sum - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc,
        (SELECT count(*) FROM train) AS n_train,
        n_positive + n_negative AS n_valid,
        if_fitted * hits AS true_pos,
        if_fitted * false_alarms AS false_pos,
        if_fitted * (n_negative - false_alarms) AS true_neg,
        if_fitted * (n_positive - hits) AS false_neg
    FROM totals
"""
