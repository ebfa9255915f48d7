"""Parse raw CSV text into records and fields.

Spark's CSV reader applies one schema to all files and cannot distinguish a missing field from an
empty one. Validating incoming files requires each file's header and each record's actual field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_substr,
    replace,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"\G({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_LINE_PATTERN = r"(?:[^\r\n]++|\r(?!\n))++"


def split_records(content: Column | str) -> Column:
    """Split file content into non-empty records. A line break inside quotes does not end a record."""
    return array_remove(regexp_extract_all(content, lit(_RECORD_PATTERN), 1), "")


def split_lines(content: Column | str) -> Column:
    """Split file content into non-empty physical lines, without LF or CRLF terminators."""
    return regexp_extract_all(content, lit(_LINE_PATTERN), 0)


def first_line(content: Column | str) -> Column:
    """Return the first non-empty physical line of a file, or null if there is none."""
    return regexp_substr(content, lit(_LINE_PATTERN))


def split_fields(record: Column | str) -> Column:
    """Split a record into unquoted fields. Fields with malformed quoting are left unchanged."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return transform(fields, _unquote)


def get_field_by_name(fields: Column | str, header: Column | str, name: str) -> Column:
    """Look up a field by header name, returning null if it is empty or missing."""
    return nullif(get(fields, array_position(header, name).cast("int") - 1), lit(""))


def _unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_PATTERN}\z")
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
