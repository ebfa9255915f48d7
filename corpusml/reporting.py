"""Helpers for logging column names, previews and counts while a job runs.

Reports go to the ``corpusml.report`` logger at INFO level. Most of them trigger a Spark job, so they
are computed only when that level is enabled, as it is in the CLI.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

logger = logging.getLogger("corpusml.report")

MAX_LISTED_GROUPS = 50


def columns(title: str, df: DataFrame) -> None:
    logger.info("%s: columns %s", title, ", ".join(df.columns))


def log_metric(title: str, value: object) -> None:
    logger.info("%s: %s", title, value)


def log_row_count(title: str, df: DataFrame) -> None:
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %d rows", title, df.count())


def log_preview(title: str, df: DataFrame, n_rows: int = 5) -> None:
    """Log up to ``n_rows`` rows without truncation, followed by an ellipsis if there are more."""
    if logger.isEnabledFor(logging.INFO):
        lines = [" | ".join(map(repr, row)) for row in df.take(n_rows + 1)]
        lines[n_rows:] = ["..."] * len(lines[n_rows:])
        logger.info("%s:\n  %s", title, "\n  ".join([" | ".join(df.columns), *lines]))


def log_value_counts(title: str, df: DataFrame, column: str) -> None:
    """Log row counts for a column's most frequent values, including null, and one total for the rest."""
    if logger.isEnabledFor(logging.INFO):
        counts_df = df.groupBy(column).count().orderBy(desc("count"), column)
        log_preview(title, counts_df, MAX_LISTED_GROUPS)
        n_values, n_rows = counts_df.agg(count("*"), F.sum("count")).first()
        if n_values > MAX_LISTED_GROUPS:
            n_listed_rows = sum(n for _, n in counts_df.take(MAX_LISTED_GROUPS))
            logger.info(
                "  %d other values | %d",
                n_values - MAX_LISTED_GROUPS,
                n_rows - n_listed_rows,
            )
