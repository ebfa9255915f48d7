"""Evaluate many naive Bayes models on overlapping training sets at roughly the cost of one.

Naive Bayes depends on its training data only through counts, so these are aggregated once by fold or
by day and then summed for each model. Documents must have ``words`` and a ``label`` of 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    inline,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    struct,
    when,
)

from corpusml.functions.arrays import term_counts
from corpusml.operators.evaluation import area_under_roc
from corpusml.operators.frames import create_report_grid, union_tables
from corpusml.operators.hashing import with_bucket_counts
from corpusml.operators.joins import LookupJoin
from corpusml.operators.naive_bayes import LABELS, MARGIN_DECIMALS, SMOOTHING
from corpusml.operators.vocabulary import MIN_DOCS, inverse_document_frequency
from corpusml.sources.storage import materialize

AUC_DECIMALS = 6

# A term's document frequency and its occurrence count for each label.
_COUNT_COLUMNS = ("df", "n0", "n1")


def grid_search_hashing_params(
    docs_df: DataFrame,
    fold: Column,
    n_folds: int,
    widths: Sequence[int],
    min_doc_freqs: Sequence[int],
) -> DataFrame:
    """Cross-validate each setting and return ``(width, min_df, fold, auc, is_best, n_train, n_valid)``.

    The best setting has the highest mean AUC; ties go to the smaller width, then the smaller ``min_df``.
    """
    widths, min_doc_freqs, folds = (
        sorted(set(widths)),
        sorted(set(min_doc_freqs)),
        list(range(n_folds)),
    )
    docs_df = _with_row_id(
        docs_df.select("words", "label", fold.cast("int").alias("fold"))
    )
    hashed_df = union_tables(
        {
            width: with_bucket_counts(docs_df, "words", "counts", width)
            for width in widths
        },
        "width",
    )
    term_freqs_df = hashed_df.select(
        "doc", "label", "fold", "width", inline("counts").alias("term", "tf")
    )

    def sum_training_folds(
        counts_df: DataFrame, group_cols: Sequence[str], count_cols: Sequence[str]
    ) -> DataFrame:
        fold_pairs_df = counts_df.withColumnRenamed("fold", "own").withColumn(
            "fold", explode(lit(folds))
        )
        sum_exprs = (
            F.sum(col(name) * expr("int(own != fold)")).alias(name)
            for name in count_cols
        )
        return fold_pairs_df.groupBy(*group_cols, "fold").agg(*sum_exprs)

    class_counts_df = sum_training_folds(
        _count_docs_by_class(docs_df, "fold"), [], ["docs0", "docs1"]
    )
    terms_df = materialize(
        sum_training_folds(
            _count_terms(term_freqs_df, "width", "fold"),
            ["width", "term"],
            _COUNT_COLUMNS,
        )
        .join(broadcast(class_counts_df), "fold")
        .withColumn("min_df", explode(lit(min_doc_freqs)))
        .withColumn(
            "idf", inverse_document_frequency(col("df"), _n_train(), col("min_df"))
        )
    )
    trial_keys = ["width", "min_df", "fold"]
    totals_df = terms_df.groupBy(trial_keys).agg(
        *(F.sum(col(f"n{c}") * col("idf")).alias(f"total{c}") for c in LABELS)
    )
    models_df = terms_df.join(broadcast(totals_df), trial_keys).withColumn(
        "n_terms", col("width")
    )
    metrics_df = _evaluate_trials(
        term_freqs_df, models_df, ["width", "fold", "term"], trial_keys
    )

    grid_df = create_report_grid(
        docs_df.sparkSession, width=widths, min_df=min_doc_freqs, fold=folds
    )
    results_df = materialize(
        grid_df.join(metrics_df, trial_keys, "left")
        .join(class_counts_df, "fold", "left")
        .fillna(0, ["docs0", "docs1"])
    )
    mean_auc_df = (
        results_df.groupBy("width", "min_df")
        .agg(F.round(avg("auc"), AUC_DECIMALS).alias("mean"))
        .dropna()
    )
    best = mean_auc_df.orderBy(desc("mean"), "width", "min_df").first()
    is_best = (
        (col("width") == best.width) & (col("min_df") == best.min_df)
        if best
        else lit(False)
    )
    n_valid = (docs_df.count() - _n_train()).alias("n_valid")
    return results_df.select(
        *trial_keys,
        "auc",
        is_best.alias("is_best"),
        _n_train().alias("n_train"),
        n_valid,
    )


def backtest_by_day(docs_df: DataFrame) -> DataFrame:
    """Return ``(day, n_train, n_test, n_terms, n_correct, auc)``, training each day's model on all prior days.

    A term has rows only for the days on which it occurs. Vocabulary-wide totals are computed
    incrementally from those rows' deltas, which avoids a cross join of terms and days.
    """
    docs_df = _with_row_id(docs_df.select("words", "label", "day"))
    term_freqs_df = docs_df.select("doc", "label", "day", inline(term_counts("words")))
    daily_counts_df = _count_terms(term_freqs_df, "day").withColumnsRenamed(
        {name: f"new_{name}" for name in _COUNT_COLUMNS}
    )
    terms_df = materialize(
        daily_counts_df.withColumns(
            {
                name: _sum_over_prior_days(f"new_{name}", "term")
                for name in _COUNT_COLUMNS
            }
        )
    )

    def compute_contributions(doc_freq: Column, *counts: Column) -> dict[str, Column]:
        """Return a term's contribution to each total. The total weight is ``tokens * log(n_train + 1) - logs``."""
        tokens = {f"tokens{c}": counts[c] for c in LABELS}
        logs = {f"logs{c}": counts[c] * log1p(doc_freq) for c in LABELS}
        values = {"n_terms": lit(1), **tokens, **logs}
        return {
            name: when(doc_freq >= MIN_DOCS, value).otherwise(0)
            for name, value in values.items()
        }

    previous = compute_contributions(*map(col, _COUNT_COLUMNS))
    updated = compute_contributions(
        *(col(name) + col(f"new_{name}") for name in _COUNT_COLUMNS)
    )
    deltas_df = terms_df.groupBy("day").agg(
        *(F.sum(updated[name] - previous[name]).alias(name) for name in previous)
    )
    daily_stats_df = materialize(
        deltas_df.join(_count_docs_by_class(docs_df, "day"), "day")
        .withColumn("n_test", col("docs0") + col("docs1"))
        .withColumns(
            {name: _sum_over_prior_days(name) for name in (*previous, "docs0", "docs1")}
        )
        .withColumns(
            {
                f"total{c}": col(f"tokens{c}") * log1p(_n_train()) - col(f"logs{c}")
                for c in LABELS
            }
        )
    )
    models_df = LookupJoin(daily_stats_df.where("n_terms > 0"), "day").attach(
        terms_df, "day", "inner"
    )
    weighted_df = models_df.withColumn(
        "idf", inverse_document_frequency(col("df"), _n_train())
    )
    results_df = daily_stats_df.join(
        _evaluate_trials(term_freqs_df, weighted_df, ["day", "term"], ["day"]),
        "day",
        "left",
    )
    return results_df.select(
        "day", _n_train().alias("n_train"), "n_test", "n_terms", "n_correct", "auc"
    )


def _with_row_id(docs_df: DataFrame) -> DataFrame:
    return materialize(docs_df.withColumn("doc", monotonically_increasing_id()))


def _n_train() -> Column:
    return col("docs0") + col("docs1")


def _sum_over_prior_days(count_col: str, *partition_cols: str) -> Column:
    """Return the cumulative sum over prior days. Assumes at most one row per day in each window partition."""
    prior_days_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(count_col).over(prior_days_window), lit(0))


def _count_docs_by_class(docs_df: DataFrame, group_col: str) -> DataFrame:
    return docs_df.groupBy(group_col).agg(
        *(count_if(col("label") == c).alias(f"docs{c}") for c in LABELS)
    )


def _count_terms(term_freqs_df: DataFrame, *group_cols: str) -> DataFrame:
    counts_by_label = (
        F.sum(col("tf") * (col("label") == c).cast("int")).alias(f"n{c}")
        for c in LABELS
    )
    return term_freqs_df.groupBy(*group_cols, "term").agg(
        count("*").alias("df"), *counts_by_label
    )


def _evaluate_trials(
    term_freqs_df: DataFrame,
    models_df: DataFrame,
    join_keys: list[str],
    trial_keys: list[str],
) -> DataFrame:
    """Compute ``auc`` and ``n_correct`` from per-term model statistics for each trial trained on both labels."""
    log_likelihoods = [
        log(
            (col(f"n{c}") * col("idf") + SMOOTHING)
            / (col(f"total{c}") + SMOOTHING * col("n_terms"))
        )
        for c in LABELS
    ]
    weights_df = models_df.where("docs0 > 0 AND docs1 > 0").select(
        struct(*join_keys).alias("slot"),
        *(name for name in trial_keys if name not in join_keys),
        (col("idf") * (log_likelihoods[1] - log_likelihoods[0])).alias("evidence"),
        log((col("docs1") + SMOOTHING) / (col("docs0") + SMOOTHING)).alias("prior"),
    )
    keyed_df = term_freqs_df.withColumn("slot", struct(*join_keys))
    weighted_df = LookupJoin(materialize(weights_df), "slot").attach(
        keyed_df, "slot", "inner"
    )
    margin = F.round(
        first("prior") + F.sum(col("tf") * col("evidence")), MARGIN_DECIMALS
    )
    scored_df = materialize(
        weighted_df.groupBy(*trial_keys, "doc", "label").agg(margin.alias("margin"))
    )
    correct_counts_df = scored_df.groupBy(trial_keys).agg(
        count_if(expr("int(margin > 0) = label")).alias("n_correct")
    )
    return (
        area_under_roc(scored_df, "margin", "label", trial_keys)
        .select(*trial_keys, "auc")
        .join(correct_counts_df, trial_keys)
    )
