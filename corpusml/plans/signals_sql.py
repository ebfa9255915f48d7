"""DuckDB SQL equivalents of the signal jobs that produce exact results."""

_SCORED_BY_X = "SELECT sensor_id, x + 0.0 AS score, class FROM signals WHERE isfinite(x) AND class IN (0, 1)"

_SCORED_BY_AXIS = """
    SELECT * FROM (
        SELECT unnest(['x', 'y', 'z']) AS feature, unnest([x, y, z]) + 0.0 AS score, class FROM signals
    )
    WHERE isfinite(score) AND class IN (0, 1)
"""


def _build_rank_sum_auc_query(scores_query: str, group_col: str) -> str:
    return f"""
    SELECT {group_col},
        (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc,
        n_positive, n_negative
    FROM (
        SELECT {group_col}, sum(mid_rank) FILTER (class = 1) AS rank_sum,
            count(*) FILTER (class = 1) AS n_positive, count(*) FILTER (class = 0) AS n_negative
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_col} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_col}, score) - 1) / 2 AS mid_rank
            FROM ({scores_query})
        )
        GROUP BY {group_col}
    )"""


SIGNAL_CLASS_COUNTS_SQL = """
    SELECT class, count(class) AS n_labelled, count(*) AS n_rows FROM signals GROUP BY class
"""

SIGNAL_FEATURE_VECTORS = """
    SELECT reading_id,
        CASE WHEN isfinite(x) AND isfinite(y) AND isfinite(z) THEN [x, y, z] END AS features,
        class,
        CASE WHEN features IS NULL THEN 'bad_features' WHEN class IN (0, 1) THEN 'ok'
            ELSE 'bad_class' END AS status
    FROM signals
"""

ROC_AUC = f"""
    SELECT feature, auc, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative
    FROM (VALUES ('x'), ('y'), ('z')) axes (feature)
    LEFT JOIN ({_build_rank_sum_auc_query(_SCORED_BY_AXIS, "feature")}) USING (feature)
"""

ROC_AUC_BY_SENSOR = _build_rank_sum_auc_query(_SCORED_BY_X, "sensor_id")

ROC_CURVE = f"""
    SELECT *, true_pos / nullif(max(true_pos) OVER (), 0) AS tpr,
        false_pos / nullif(max(false_pos) OVER (), 0) AS fpr,
        true_pos / (true_pos + false_pos) AS precision
    FROM (
        SELECT DISTINCT score AS threshold,
            count(*) FILTER (class = 1) OVER (ORDER BY score DESC) AS true_pos,
            count(*) FILTER (class = 0) OVER (ORDER BY score DESC) AS false_pos
        FROM ({_SCORED_BY_X})
    )
"""
