"""Validation expressions for raw labels and measurements. None of them raises on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, ignoring surrounding whitespace; null if invalid."""
    return regexp_extract(text, r"\A\s*+([+-]?[0-9]++)\s*+\z", 1).try_cast("int")


def is_binary_label(label: Column) -> Column:
    """Return whether an integer label is 0 or 1; false for null."""
    return label.isNotNull() & label.isin(0, 1)


def is_binary_target(target: Column) -> Column:
    """Return whether a raw target is exactly ``'0'`` or ``'1'``; false for null."""
    return target.isNotNull() & target.isin("0", "1")


def is_finite(value: Column) -> Column:
    """Return whether a value is finite; false for null, NaN and positive or negative infinity."""
    # Spark orders NaN above infinity.
    return value.isNotNull() & (F.abs(value) < float("inf"))
