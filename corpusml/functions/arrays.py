"""Array helpers for processing a document within a single row, without a shuffle."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)


def nested_literal(value: object, sql_type: str) -> Column:
    """Build a single literal from nested lists and dicts.

    ``lit`` would create an expression node per element, which is slow to build and plan.
    The optimiser constant-folds this expression before any task runs.
    """
    encoded = json.dumps(value, separators=(",", ":"))
    return from_json(lit(encoded), sql_type, {"mode": "FAILFAST"})


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is referenced."""
    return transform(F.array(value), func)[0]


def explode_computed(array: Column | str) -> Column:
    """Explode a computed column without re-evaluating it.

    Exploding a bare column makes the optimiser infer a non-empty filter and push it below the
    projection, which evaluates the column three times. No filter is inferred for an expression.
    """
    return explode(coalesce(array, F.array()))


def posexplode_computed(array: Column | str) -> Column:
    """Apply ``posexplode`` to a computed column without re-evaluating it; see :func:`explode_computed`."""
    return posexplode(coalesce(array, F.array()))


def array_sum(values: Column | str, sql_type: str) -> Column:
    """Sum an array, returning 0 if it is empty. The array must not contain nulls."""
    return aggregate(values, lit(0).cast(sql_type), lambda acc, x: acc + x)


def term_counts(terms: Column | str) -> Column:
    """Count the occurrences of each array element, returning ``(term, tf)`` structs in ascending term order."""

    def run_length_encode(sorted_terms: Column) -> Column:
        run_ends = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i + 1),
        )
        return bind(
            array_compact(run_ends),
            lambda ends: transform(
                ends,
                lambda end, run_index: struct(
                    get(sorted_terms, end - 1).alias("term"),
                    (end - coalesce(get(ends, run_index - 1), lit(0))).alias("tf"),
                ),
            ),
        )

    return bind(sort_array(terms), run_length_encode)
