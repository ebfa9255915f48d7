"""Global ranks and running totals, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, spark_partition_id

from corpusml.functions.arrays import nested_literal
from corpusml.sources.storage import materialize, n_summary_files

RANGE_ID_COLUMN = "_range"


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID, which follows that order, as ``RANGE_ID_COLUMN``.

    Partition boundaries may differ between evaluations, so use the result once or materialise it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COLUMN, spark_partition_id()
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total for each count in ``totals``. ``order_by`` must have no ties.

    Each range partition is summed by its own task. Only one subtotal per range is collected to
    the driver, to compute the starting offsets of the later ranges.
    """
    partitioned = materialize(
        partition_by_range(df, order_by).coalesce(n_summary_files(df.sparkSession))
    )
    sums = [F.sum(count).alias(name) for name, count in totals.items()]
    subtotals = {
        row[RANGE_ID_COLUMN]: row
        for row in partitioned.groupBy(RANGE_ID_COLUMN).agg(*sums).collect()
    }
    range_ids = range(max(subtotals, default=0))
    running_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def running_total(name: str) -> Column:
        offsets = accumulate(
            (subtotals[i][name] if i in subtotals else 0 for i in range_ids), initial=0
        )
        offset = get(nested_literal(list(offsets), "array<bigint>"), RANGE_ID_COLUMN)
        return offset + F.sum(totals[name]).over(running_window)

    return partitioned.withColumns({name: running_total(name) for name in totals}).drop(
        RANGE_ID_COLUMN
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index. ``order_by`` must have no ties."""
    return with_running_totals(df, order_by, {output_col: lit(1)}).withColumn(
        output_col, col(output_col) - 1
    )
